"""Word-level sentiment annotation of text.

The annotation attaches to every remaining word occurrence of a text the
scores of every polarity-lexicon row and every affect-lexicon row whose word
equals it exactly (case-sensitive, untrimmed).  Lexicon keys are not unique,
so a word with two rows doubles its occurrences; a word with no row keeps one
row of NULL scores.  No document score is computed here; the reports in
``sentinela.plans.reports`` aggregate these rows.

Every function is free of actions on the text side, so the same plan runs on
a stored table and on a stream (the lexicons are static tables).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.dates import publication_day
from sentinela.functions.text import fold_accents, letter_tokens, whitespace_tokens, without_words
from sentinela.operators.explode import explode_tokens, text_tasks
from sentinela.operators.lookup import drop_listed, keyed_join, word_list
from sentinela.session import fresh_folder, session_with
from sentinela.sources.tables import read_lookup, read_table, read_written, with_row_key

AFFECT_SCORES = ["valence_mean", "valence_sd", "arousal_mean", "arousal_sd"]
POLARITY_SCORES = ["negative", "positive"]
# A clipping's text stands on each of its rows.  Snappy looks back 64 KB at most,
# Zstandard further.  The smallest and largest text of a file help no reader, and to
# find them the writer compares the whole text of every row.
REPEATED_TEXTS = {"spark.sql.parquet.compression.codec": "zstd", "parquet.column.statistics.enabled#text": "false"}
# The stored annotation is read file by file: a task then has the few texts that
# were written together.  Days are written side by side instead of sorting the
# token rows, each with its whole text, by day.
STORED_BY_FILE = {"spark.sql.files.openCostInBytes": str(1 << 40), "spark.sql.maxConcurrentOutputFileWriters": "16"}
CLIPPING_COLUMNS = ["date", "doc_id", "cat", "sub_cat", "text"]


def _q(name: str) -> Column:
    """A column by its exact name, whatever characters it contains."""
    return F.col("`" + name.replace("`", "``") + "`")


def load_stop_words(stop_words: DataFrame, column: str = "value") -> list[str] | DataFrame:
    """The stop list, lower-cased, for case-insensitive removal; a very long
    one stays a table."""
    return word_list(stop_words, column, lower=True)


def load_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, list[str] | DataFrame]:
    """Polarity lexicon, affect lexicon and stop list, read from stored tables."""
    polarity = read_lookup(spark, root, "polarity_lexicon")
    affect = read_lookup(spark, root, "affect_lexicon")
    stops = load_stop_words(read_lookup(spark, root, "stop_words"))
    return polarity, affect, stops


def attach_lexicons(
    tokens: DataFrame,
    polarity: DataFrame | None,
    affect: DataFrame | None,
    affect_scores: Sequence[str] = AFFECT_SCORES,
    how: str = "left",
    salt_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Join token rows (column ``word``) to the lexicons, bag semantics.

    With ``how='left'`` a token without a match keeps one row of NULLs; with
    ``how='inner'`` it disappears.  Each lexicon is broadcast when its size
    is proven small, else joined with salted shuffles (see ``keyed_join``).
    """
    out = tokens
    if polarity is not None:
        pol = polarity.select(F.col("word").alias("_lex_word"), *POLARITY_SCORES)
        out = keyed_join(out, pol, "word", "_lex_word", how, salt_by=salt_by)
    if affect is not None:
        aff = affect.select(F.col("word").alias("_lex_word"), *affect_scores)
        out = keyed_join(out, aff, "word", "_lex_word", how, salt_by=salt_by)
    return out


def annotate_text(
    df: DataFrame,
    text_col: str,
    polarity: DataFrame,
    affect: DataFrame,
    stop_words: Sequence[str] | DataFrame,
    min_length: int = 3,
    affect_scores: Sequence[str] = ("valence_mean", "arousal_mean"),
    fold: bool = False,
    lowercase: bool = False,
    spread: bool = True,
    tasks: tuple[int, int] | None = None,
) -> DataFrame:
    """Annotate any table's text column word by word, passing every input
    column through.

    Tokens are maximal runs of ASCII letters and apostrophes of at least
    ``min_length`` characters, case kept; stop words are dropped ignoring
    case.  ``fold`` removes accents and ``lowercase`` capitals before the text is
    cut into words, so that ``Ação`` is one word and meets ``acao`` in the
    lexicons, whose words are taken as stored.  ``spread`` deals the texts of a
    stored table out to tasks by their amount; without it they stay in the
    partitions they are in.  ``tasks`` are their ``text_tasks``, if known.  Output: the input columns, then ``word``, ``negative``,
    ``positive`` and the affect scores.  Rows without tokens vanish.
    """
    outputs = ["word", *POLARITY_SCORES, *affect_scores]
    reserved = {"_pos", "_salt", "_tokens", "_chunk", "_no", "_p", "_row"}
    clash = [c for c in df.columns if c in outputs or c.startswith("_lex_") or c in reserved]
    if clash:
        raise ValueError(f"input columns collide with annotation columns: {clash}")
    text = fold_accents(_q(text_col)) if fold else _q(text_col)
    kept = without_words(letter_tokens(F.lower(text) if lowercase else text, min_length), stop_words)
    exploded = drop_listed(explode_tokens(df, _q(text_col), kept, df.columns, spread=spread, tasks=tasks), "word", stop_words)
    joined = attach_lexicons(exploded, polarity, affect, affect_scores, salt_by=[F.col("_pos"), F.col("word")])
    return joined.select(*[_q(c) for c in df.columns], *outputs)


def annotate_clippings(
    clippings: DataFrame,
    polarity: DataFrame,
    affect: DataFrame,
    stop_words: Sequence[str] | DataFrame,
    carry: Sequence[str] = (),
    spread: bool = True,
    tasks: tuple[int, int] | None = None,
) -> DataFrame:
    """The batch annotation job; ``carry`` names further columns to keep.

    Each clipping row gets a new ``doc_id`` (unique per input row, shared by
    its token rows; the supplier id is dropped), tokens of any length are
    kept, and all four affect scores are attached.
    """
    renumbered = with_row_key(clippings).select(
        F.col("_row").alias("doc_id"), "date", "cat", "sub_cat", "text", *carry
    )
    annotated = annotate_text(renumbered, "text", polarity, affect, stop_words, 1, AFFECT_SCORES, spread=spread, tasks=tasks)
    scores = [*POLARITY_SCORES, *AFFECT_SCORES]
    return annotated.select("doc_id", "date", "cat", "sub_cat", "text", "word", *scores, *carry)


def write_annotation(annotated: DataFrame, path: str) -> None:
    """Store annotated tokens as Parquet; an existing target is an error."""
    annotated.write.mode("errorifexists").parquet(path)


def whitespace_token_rows(clippings: DataFrame, keep_text: bool = True) -> DataFrame:
    """One row per lower-cased whitespace token (``word``) of each clipping."""
    cols = ["date", "doc_id", "cat", "sub_cat"] + (["text"] if keep_text else [])
    return explode_tokens(clippings, F.col("text"), whitespace_tokens("text"), cols, spread=keep_text)


def affect_token_matches(clippings: DataFrame, affect: DataFrame) -> DataFrame:
    """Whitespace tokens found in the affect lexicon, with the four scores."""
    tokens = whitespace_token_rows(clippings)
    joined = attach_lexicons(tokens, None, affect, how="inner", salt_by=[F.col("_pos"), F.col("word")])
    return joined.select(*CLIPPING_COLUMNS, "word", *AFFECT_SCORES)


def polarity_token_annotation(clippings: DataFrame, polarity: DataFrame) -> DataFrame:
    """Every whitespace token with its polarity scores (NULL when unlisted)."""
    tokens = whitespace_token_rows(clippings)
    joined = attach_lexicons(tokens, polarity, None, how="left", salt_by=[F.col("_pos"), F.col("word")])
    return joined.select(*CLIPPING_COLUMNS, "word", *POLARITY_SCORES)


# ---------------------------------------------------------------------------
# Jobs over a folder of stored tables.


def text_annotation(spark: SparkSession, root: str) -> DataFrame:
    """Clipping texts annotated word by word (tokens of 3+ letters)."""
    spark = session_with(spark, REPEATED_TEXTS)
    polarity, affect, stops = load_inputs(spark, root)
    return annotate_text(read_table(spark, root, "clippings", spread=False), "text", polarity, affect, stops)


def text_annotation_normalized(spark: SparkSession, root: str) -> DataFrame:
    """As ``text_annotation``, with accents and capitals removed first."""
    spark = session_with(spark, REPEATED_TEXTS)
    polarity, affect, stops = load_inputs(spark, root)
    return annotate_text(read_table(spark, root, "clippings", spread=False), "text", polarity, affect, stops, fold=True, lowercase=True)


def clippings_annotation(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Run the batch annotation job, store it at ``output`` (a new folder by
    default) and return the stored table."""
    path = output or fresh_folder(spark, "clippings_annotation")
    spark = session_with(spark, REPEATED_TEXTS)
    polarity, affect, stops = load_inputs(spark, root)
    clippings = read_table(spark, root, "clippings", row_id="_row", spread=False)
    write_annotation(annotate_clippings(clippings, polarity, affect, stops), path)
    return session_with(spark, REPEATED_TEXTS | STORED_BY_FILE).read.parquet(path)


def clippings_annotation_by_day(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The batch annotation stored in one partition per publication day (of
    clippings without one: NULL), so that a day's report reads that day only.

    Clippings, not their many token rows, are brought together by day first;
    each day is then written by few tasks and has few files.
    """
    path = output or fresh_folder(spark, "clippings_annotation_by_day")
    spark = session_with(spark, REPEATED_TEXTS | STORED_BY_FILE)
    polarity, affect, stops = load_inputs(spark, root)
    clippings = read_table(spark, root, "clippings", row_id="_row", spread=False)
    dated = clippings.withColumn("publication_day", publication_day(F.col("date")))
    # Counted before the clippings are moved, or they would be moved once more for it.
    tasks = text_tasks(dated, F.col("text"))
    by_day = dated.repartitionByRange(tasks[0], "publication_day", "_row")
    annotated = annotate_clippings(by_day, polarity, affect, stops, carry=["publication_day"], spread=False, tasks=tasks)
    annotated.write.mode("errorifexists").partitionBy("publication_day").parquet(path)
    return read_written(spark, path, annotated.schema)


def affect_token_matches_job(spark: SparkSession, root: str) -> DataFrame:
    spark = session_with(spark, REPEATED_TEXTS)
    return affect_token_matches(read_table(spark, root, "clippings", spread=False), read_lookup(spark, root, "affect_lexicon"))


def polarity_token_annotation_job(spark: SparkSession, root: str) -> DataFrame:
    spark = session_with(spark, REPEATED_TEXTS)
    return polarity_token_annotation(read_table(spark, root, "clippings", spread=False), read_lookup(spark, root, "polarity_lexicon"))


# Expected results in DuckDB SQL over the stored tables, used by the tests.
LETTER_TOKENS_MIN3_SQL = "regexp_extract_all(text, '[a-zA-Z'']{3,}', 0)"

CLIPPINGS_ANNOTATION_SQL = """
WITH stops AS (SELECT DISTINCT lower(value) AS w FROM stop_words),
toks AS (
  SELECT row_number() OVER () AS r, c.date, c.cat, c.sub_cat, c.text,
         regexp_extract_all(c.text, '[a-zA-Z'']+', 0) AS words
  FROM clippings c
),
kept AS (SELECT r, date, cat, sub_cat, text, unnest(words) AS word FROM toks)
SELECT k.r AS doc_id, k.date, k.cat, k.sub_cat, k.text, k.word, p.negative, p.positive,
       a.valence_mean, a.valence_sd, a.arousal_mean, a.arousal_sd
FROM (SELECT * FROM kept WHERE lower(word) NOT IN (SELECT w FROM stops)) k
LEFT JOIN polarity_lexicon p ON p.word = k.word
LEFT JOIN affect_lexicon a ON a.word = k.word
"""

TEXT_ANNOTATION_SQL = """
WITH stops AS (SELECT DISTINCT lower(value) AS w FROM stop_words),
toks AS (
  SELECT c.date, c.doc_id, c.cat, c.sub_cat, c.text, unnest(regexp_extract_all(c.text, '[a-zA-Z'']{3,}', 0)) AS word
  FROM clippings c
),
kept AS (SELECT * FROM toks WHERE lower(word) NOT IN (SELECT w FROM stops))
SELECT k.date, k.doc_id, k.cat, k.sub_cat, k.text, k.word, p.negative, p.positive, a.valence_mean, a.arousal_mean
FROM kept k
LEFT JOIN polarity_lexicon p ON p.word = k.word
LEFT JOIN affect_lexicon a ON a.word = k.word
"""

_FOLDED_SQL = "lower(regexp_replace(strip_accents(text), '[^\\x00-\\x7F]', '', 'g'))"
TEXT_ANNOTATION_NORMALIZED_SQL = TEXT_ANNOTATION_SQL.replace(
    "regexp_extract_all(c.text,", f"regexp_extract_all({_FOLDED_SQL},"
)

AFFECT_TOKEN_MATCHES_SQL = """
WITH toks AS (
  SELECT date, doc_id, cat, sub_cat, text,
         unnest(CASE WHEN text IS NULL THEN []
                     WHEN text = '' THEN ['']
                     WHEN regexp_replace(lower(text), '[ \\t\\n\\r\\f\\x0B]+$', '') = '' THEN []
                     ELSE regexp_split_to_array(regexp_replace(lower(text), '[ \\t\\n\\r\\f\\x0B]+$', ''), '[ \\t\\n\\r\\f\\x0B]') END) AS word
  FROM clippings
)
SELECT t.date, t.doc_id, t.cat, t.sub_cat, t.text, t.word, a.valence_mean, a.valence_sd, a.arousal_mean, a.arousal_sd
FROM toks t JOIN affect_lexicon a ON a.word = t.word
"""

POLARITY_TOKEN_ANNOTATION_SQL = """
WITH toks AS (
  SELECT date, doc_id, cat, sub_cat, text,
         unnest(CASE WHEN text IS NULL THEN []
                     WHEN text = '' THEN ['']
                     WHEN regexp_replace(lower(text), '[ \\t\\n\\r\\f\\x0B]+$', '') = '' THEN []
                     ELSE regexp_split_to_array(regexp_replace(lower(text), '[ \\t\\n\\r\\f\\x0B]+$', ''), '[ \\t\\n\\r\\f\\x0B]') END) AS word
  FROM clippings
)
SELECT t.date, t.doc_id, t.cat, t.sub_cat, t.text, t.word, p.negative, p.positive
FROM toks t LEFT JOIN polarity_lexicon p ON p.word = t.word
"""
