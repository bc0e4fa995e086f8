"""Per-document text operators as jobs: accent folding, the three
tokenizers, stop-word removal and reproducible row ids.

Token outputs are long form (``doc_id, pos, token``) so they can be joined
and aggregated without array columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.functions.text import fold_accents, letter_tokens, whitespace_tokens, without_words
from sentinela.operators.lookup import drop_listed
from sentinela.operators.row_ids import assign_row_ids
from sentinela.plans.annotation import load_stop_words
from sentinela.sources.tables import read_lookup, read_table


def token_rows(df: DataFrame, tokens, key: str = "doc_id") -> DataFrame:
    """``key, pos, token``: one row per element of a token array, with its
    0-based position."""
    return df.select(key, F.posexplode(tokens).alias("pos", "token")).withColumn("pos", F.col("pos").cast("int"))


def strip_accents(spark: SparkSession, root: str) -> DataFrame:
    clippings = read_table(spark, root, "clippings")
    return clippings.select("doc_id", fold_accents("text").alias("text_folded"))


def tokenize_whitespace(spark: SparkSession, root: str) -> DataFrame:
    return token_rows(read_table(spark, root, "clippings"), whitespace_tokens("text"))


def tokenize_letters(spark: SparkSession, root: str) -> DataFrame:
    return token_rows(read_table(spark, root, "clippings"), letter_tokens("text", 1))


def tokenize_letters_min3(spark: SparkSession, root: str) -> DataFrame:
    return token_rows(read_table(spark, root, "clippings"), letter_tokens("text", 3))


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    stops = load_stop_words(read_lookup(spark, root, "stop_words"))
    kept = without_words(letter_tokens("text", 1), stops)
    if not isinstance(stops, DataFrame):
        return token_rows(read_table(spark, root, "clippings"), kept)
    clippings = read_table(spark, root, "clippings", row_id="_row")
    rows = drop_listed(clippings.select("doc_id", "_row", F.posexplode(kept).alias("_pos", "token")), "token", stops)
    # Positions count the tokens that are left of a clipping.
    place = F.row_number().over(Window.partitionBy("_row").orderBy("_pos")) - 1
    return rows.select("doc_id", place.alias("pos"), "token")


CLIPPING_ORDER = ["doc_id", "date", "cat", "sub_cat", "text"]


def assign_clipping_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every clipping with a 0-based id from the order doc_id, date, cat,
    sub_cat, text (NULLs first); identical rows take consecutive ids."""
    clippings = read_table(spark, root, "clippings").select(*CLIPPING_ORDER)
    order = [F.col(c).asc_nulls_first() for c in CLIPPING_ORDER]
    with_ids = assign_row_ids(clippings, order, "row_id")
    return with_ids.select("row_id", "date", "doc_id", "cat", "sub_cat", "text")


# ---------------------------------------------------------------------------
# Expected results in DuckDB SQL over the stored tables, used by the tests.

STRIP_ACCENTS_SQL = """
SELECT doc_id, regexp_replace(strip_accents(text), '[^\\x00-\\x7F]', '', 'g') AS text_folded FROM clippings
"""

TOKENIZE_WHITESPACE_SQL = """
WITH t AS (
  SELECT doc_id, CASE WHEN text IS NULL THEN []
                      WHEN text = '' THEN ['']
                      WHEN regexp_replace(lower(text), '[ \\t\\n\\r\\f\\x0B]+$', '') = '' THEN []
                      ELSE regexp_split_to_array(regexp_replace(lower(text), '[ \\t\\n\\r\\f\\x0B]+$', ''),
                                                 '[ \\t\\n\\r\\f\\x0B]') END AS toks
  FROM clippings
)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token FROM t, range(1, len(toks) + 1) r(i)
"""

TOKENIZE_LETTERS_SQL = """
WITH t AS (SELECT doc_id, regexp_extract_all(text, '[a-zA-Z'']+', 0) AS toks FROM clippings)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token FROM t, range(1, len(toks) + 1) r(i)
"""

TOKENIZE_LETTERS_MIN3_SQL = """
WITH t AS (SELECT doc_id, regexp_extract_all(text, '[a-zA-Z'']{3,}', 0) AS toks FROM clippings)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token FROM t, range(1, len(toks) + 1) r(i)
"""

REMOVE_STOP_WORDS_SQL = """
WITH stops AS (SELECT list(DISTINCT lower(value)) AS s FROM stop_words),
t AS (SELECT doc_id, list_filter(regexp_extract_all(text, '[a-zA-Z'']+', 0), lambda x: NOT list_contains(stops.s, lower(x))) AS toks
      FROM clippings, stops)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token FROM t, range(1, len(toks) + 1) r(i)
"""

ASSIGN_ROW_IDS_SQL = """
SELECT row_number() OVER (ORDER BY doc_id NULLS FIRST, date NULLS FIRST, cat NULLS FIRST, sub_cat NULLS FIRST,
                                   text NULLS FIRST) - 1 AS row_id,
       date, doc_id, cat, sub_cat, text
FROM clippings
"""
