"""Declared schemas of the tables these jobs read and write.

Schemas are fixed, never inferred from values: lexicons are converted from
CSV with declared types, and stream sources must declare theirs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    FloatType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ACCESS_LINES = StructType(
    [
        StructField("file", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
    ]
)

FEED_PACKETS = StructType(
    [
        StructField("packet_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("attributes", MapType(StringType(), StringType())),
    ]
)

POLARITY_LEXICON = StructType(
    [
        StructField("word", StringType()),
        StructField("negative", FloatType()),
        StructField("positive", FloatType()),
    ]
)

AFFECT_LEXICON = StructType(
    [
        StructField("word", StringType()),
        StructField("valence_mean", FloatType()),
        StructField("valence_sd", FloatType()),
        StructField("arousal_mean", FloatType()),
        StructField("arousal_sd", FloatType()),
    ]
)

# Header line of a loadable affective-norms CSV, in the column order of
# AFFECT_LEXICON (the original Portuguese column names).
AFFECT_CSV_HEADER = "palavra,valencia_media,valencia_dp,alerta_media,alerta_dp"

# Packet attribute keys of an RSS item, in item-field order, and the English
# names used for them.  The state key keeps its original misspelling.
FEED_ITEM_KEYS = [
    ("outlet", "nomePeriodico"),
    ("section", "secaoPeriodico"),
    ("state", "estadoPeridodico"),
    ("title", "titulo"),
    ("description", "descricao"),
    ("published", "dataPublicacao"),
]
