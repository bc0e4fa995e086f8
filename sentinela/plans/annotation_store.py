"""A stored word-level annotation that lexicon deliveries bring up to date.

Annotating the whole archive again for a few changed words would read and cut
every text.  The annotation is therefore stored in parts by word, and an update
rewrites only the parts that hold a word whose scores change.

Layout below the table's folder: ``rows/run=R/part=P`` holds what one run wrote,
and ``runs`` names, for each finished run, the parts that it replaced.  A part's
current rows are those of the last finished run that wrote it.  Nothing is
overwritten, so a run that fails midway leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sentinela.functions.text import letter_tokens, without_words
from sentinela.operators.explode import explode_tokens
from sentinela.operators.lookup import drop_listed, keyed_join
from sentinela.plans.annotation import load_stop_words
from sentinela.plans.lexicons import POLARITY_UPDATE_CSV, lexicon_records, merge_lexicon
from sentinela.session import fresh_folder
from sentinela.sources.tables import exists, read_lookup, read_table, read_written

COLUMNS = ["date", "doc_id", "cat", "sub_cat", "word", "negative", "positive"]
ROWS_SCHEMA = (
    "date string, doc_id bigint, cat string, sub_cat string, word string, negative float, positive float, "
    "entry int, run string, part int"
)
RUNS_SCHEMA = "version int, run string, part int, parts int"

# Parts of a new table.  More parts mean fewer rows to rewrite for each word.
PARTS = 64


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("word"), F.lit(parts)).cast("int")


def polarity_annotation(clippings: DataFrame, lexicon: DataFrame, stop_words: list[str] | DataFrame) -> DataFrame:
    """``COLUMNS`` and ``entry`` for every word of three or more letters that is no
    stop word: one row per lexicon row of the word, numbered from 1 by ``entry``,
    or one row of NULL scores."""
    tokens = without_words(letter_tokens(F.col("text"), 3), stop_words)
    words = explode_tokens(clippings, F.col("text"), tokens, COLUMNS[:4])
    words = drop_listed(words, "word", stop_words)
    entry = F.row_number().over(Window.partitionBy("word").orderBy("negative", "positive"))
    entries = lexicon.where("word IS NOT NULL").select(F.col("word").alias("_lex_word"), "negative", "positive", entry.alias("entry"))
    scored = keyed_join(words, entries, "word", "_lex_word", salt_by=[F.col("_pos"), F.col("word")])
    return scored.select(*COLUMNS, F.coalesce("entry", F.lit(1)).alias("entry"))


def _finished(spark: SparkSession, path: str) -> DataFrame:
    return read_written(spark, f"{path}/runs", RUNS_SCHEMA)


def _write(rows: DataFrame, path: str, replaced: list[int], parts: int) -> None:
    """Store ``rows`` as the new content of the parts ``replaced``."""
    spark, run = rows.sparkSession, uuid.uuid4().hex
    last = _finished(spark, path).agg(F.max("version")).first()[0]
    # Rows of one part come together in few files; the part of a frequent word is split.
    placed = rows.select(*COLUMNS, "entry", _part(parts).alias("part")).hint("rebalance", "part")
    placed.write.mode("errorifexists").partitionBy("part").parquet(f"{path}/rows/run={run}")
    entries = spark.range(parts).where(F.col("id").isin(replaced)).select(
        F.lit((last or 0) + 1).alias("version"), F.lit(run).alias("run"), F.col("id").cast("int").alias("part"), F.lit(parts).alias("parts"))
    entries.coalesce(1).write.mode("append").parquet(f"{path}/runs")


def store_annotation(annotated: DataFrame, path: str, parts: int = PARTS) -> None:
    """Store the result of ``polarity_annotation`` as a new table."""
    if exists(annotated.sparkSession, f"{path}/runs"):
        raise ValueError(f"{path} holds an annotation already")
    _write(annotated, path, list(range(parts)), parts)


def stored_annotation(spark: SparkSession, path: str, parts: list[int] | None = None) -> DataFrame:
    """The current rows of a stored annotation, or of some of its parts only."""
    latest = _finished(spark, path).groupBy("part").agg(F.max_by("run", "version").alias("run"))
    by_run = defaultdict(list)
    for row in latest.collect():  # one row per part
        if parts is None or row.part in parts:
            by_run[row.run].append(row.part)
    current = F.lit(False)
    for run, numbers in by_run.items():
        current = current | ((F.col("run") == run) & F.col("part").isin(numbers))
    return read_written(spark, f"{path}/rows", ROWS_SCHEMA).where(current)


def update_annotation(spark: SparkSession, path: str, changes: DataFrame) -> list[int]:
    """Give the words of ``changes`` (``word, negative, positive``, one row per
    word) their new scores, and return the numbers of the rewritten parts.

    Every occurrence of a changed word has one row afterwards, however many rows
    the lexicon had for it.  An update that is already in the table rewrites
    nothing.
    """
    parts = _finished(spark, path).agg(F.max("parts")).first()[0]
    touched = [r.part for r in changes.select(_part(parts).alias("part")).distinct().collect()]
    new = changes.select(F.col("word").alias("_word"), F.col("negative").alias("_negative"), F.col("positive").alias("_positive"), F.lit(True).alias("_new"))
    salts = [F.col("doc_id"), F.col("date")]

    same = F.col("negative").eqNullSafe(F.col("_negative")) & F.col("positive").eqNullSafe(F.col("_positive"))
    met = keyed_join(stored_annotation(spark, path, touched), new, "word", "_word", "inner", salts)
    outdated = sorted(r.part for r in met.where((F.col("entry") > 1) | ~same).select("part").distinct().collect())
    if not outdated:
        return []

    rows = keyed_join(stored_annotation(spark, path, outdated), new, "word", "_word", "left", salts)
    scores = [F.when(F.col("_new"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in COLUMNS[5:]]
    rows = rows.where("_new IS NULL OR entry = 1").select(*COLUMNS[:5], *scores, "entry")
    _write(rows, path, outdated, parts)
    return outdated


# ---------------------------------------------------------------------------
# Jobs over a folder of stored tables.


def annotation_lexicon_update(
    spark: SparkSession,
    root: str,
    delivery: str = POLARITY_UPDATE_CSV,
    output: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Bring the stored annotation of the clippings up to date with a delivered
    lexicon file; it is made with the stored lexicon first where there is none.

    Unreadable records go to a quarantine table, each once.
    """
    path = output or fresh_folder(spark, "polarity_annotation")
    rejects = quarantine or fresh_folder(spark, "polarity_annotation_quarantine")
    lexicon = read_lookup(spark, root, "polarity_lexicon")
    if not exists(spark, f"{path}/runs"):
        stops = load_stop_words(read_lookup(spark, root, "stop_words"))
        store_annotation(polarity_annotation(read_table(spark, root, "clippings"), lexicon, stops), path)

    lines = read_lookup(spark, root, "term_lines").where(F.col("file") == delivery)
    records = lexicon_records(lines)
    bad = records.where("NOT good").select("file", "line_no", "value").distinct()
    known = read_written(spark, rejects, bad.schema)
    bad.join(known, ["file", "line_no"], "left_anti").write.mode("append").parquet(rejects)
    changes = merge_lexicon(lexicon, records, [delivery]).where(F.col("source") == delivery)
    update_annotation(spark, path, changes)
    return stored_annotation(spark, path).select(*COLUMNS)


# Expected result in DuckDB SQL over the stored tables, for deliveries without
# quoted fields.
ANNOTATION_LEXICON_UPDATE_SQL = r"""
WITH records AS (
  SELECT line_no, regexp_extract(value, '^([^",]+),([+-]?[0-9]*\.?[0-9]+),([+-]?[0-9]*\.?[0-9]+)$', ['w', 'n', 'p']) AS r
  FROM term_lines WHERE file = 'lexicons/polarity_update.csv' AND line_no > 1
),
changes AS (
  SELECT r.w AS word, CAST(arg_max(r.n, line_no) AS FLOAT) AS negative, CAST(arg_max(r.p, line_no) AS FLOAT) AS positive
  FROM records WHERE r.w <> '' GROUP BY r.w
),
lexicon AS (
  SELECT word, negative, positive FROM polarity_lexicon WHERE word NOT IN (SELECT word FROM changes)
  UNION ALL SELECT * FROM changes
),
words AS (
  SELECT date, doc_id, cat, sub_cat, unnest(regexp_extract_all(text, '[a-zA-Z'']{3,}', 0)) AS word FROM clippings
)
SELECT w.date, w.doc_id, w.cat, w.sub_cat, w.word, l.negative, l.positive
FROM words w LEFT JOIN lexicon l ON l.word = w.word
WHERE lower(w.word) NOT IN (SELECT lower(value) FROM stop_words WHERE value IS NOT NULL)
"""
