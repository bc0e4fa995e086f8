"""Preparation of a document corpus for language-model training.

Each stage takes the session, the documents that the stage before it kept and
the folder of stored tables.  All but the last return documents again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sentinela.llm.common import stored
from sentinela.llm.language_id import keep_known_languages
from sentinela.llm.mixing import mix_documents
from sentinela.llm.ngram_join import keep_one_per_group
from sentinela.llm.packing import pack_documents
from sentinela.llm.personal_data import mask_personal_data
from sentinela.sources.tables import read_table

# Documents in one training sequence, at most: more would be scraps without context.
SEQUENCE_DOCUMENTS = 32


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts in no recognizable language."""
    return keep_known_languages(docs)


def duplicates_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def personal_data_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks personal data."""
    return mask_personal_data(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources meet their weights."""
    return mix_documents(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs token ids into training sequences of a bounded number of documents."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, most_pieces=SEQUENCE_DOCUMENTS)


STAGES = [
    ("language", language_stage),
    ("duplicates", duplicates_stage),
    ("personal_data", personal_data_stage),
    ("mixing", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the stored documents; each result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents", spread=False)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
