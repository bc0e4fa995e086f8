"""Preparation of word lists and lexicons.

Raw word lists and affective norms are folded to lower-case ASCII without
spaces, line by line; CSV lexicons are parsed with a declared schema, failing
on an unreadable number, and stored as Parquet.  Input lines come from a
table of raw lines (``file``, ``line_no``, ``value``), one row per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from sentinela.functions.formats import shortest_float_text
from sentinela.functions.text import normalize_term
from sentinela.operators.guards import fail_unless, force_evaluation
from sentinela.schemas import AFFECT_CSV_HEADER, AFFECT_LEXICON, POLARITY_LEXICON
from sentinela.session import fresh_folder
from sentinela.sources.csv import as_text, is_number, with_types
from sentinela.sources.tables import read_lookup, read_table
from sentinela.sources.text import write_single_text_file

STOP_WORDS_RAW = "lists/stopwords_raw.txt"
AFFECT_NORMS_RAW = "norms/affect_raw.txt"
POLARITY_CSV = "lexicons/polarity_extra.csv"
POLARITY_UPDATE_CSV = "lexicons/polarity_update.csv"


def file_lines(term_lines: DataFrame, file: str) -> DataFrame:
    return term_lines.where(F.col("file") == F.lit(file)).select("line_no", "value")


def normalize_lines(lines: DataFrame) -> DataFrame:
    """``line_no, value`` with each line folded (NFD, non-ASCII deleted),
    lower-cased and stripped of every space; order and repeats kept."""
    return lines.select("line_no", normalize_term("value").alias("value"))


def with_header(normalized: DataFrame, header: str = AFFECT_CSV_HEADER) -> DataFrame:
    """Prepends a header row (line number 0) to normalized lines."""
    spark = normalized.sparkSession
    head = spark.range(1).select(F.lit(0).cast("bigint").alias("line_no"), F.lit(header).alias("value"))
    return head.unionByName(normalized)


def _score(field: Column) -> Column:
    return F.when(field == "", F.lit(None).cast("float")).otherwise(field.cast("float"))


def parse_affect_norms(normalized: DataFrame) -> DataFrame:
    """Five comma-separated fields per normalized line, bound by position.

    An empty field is NULL.  The job fails on a line with other than five
    fields or with a score that is not a plain decimal number, quoting it.
    """
    fields = F.split(F.col("value"), ",", -1)
    ok = F.size(fields) == 5
    for i in range(1, 5):
        ok = ok & ((fields[i] == "") | is_number(fields[i]))
    message = F.concat(F.lit("Malformed affective-norms line "), F.col("line_no").cast("string"), F.lit(": "), F.col("value"))
    guarded = fail_unless(normalized.withColumn("_f", fields), ok, message)
    f = F.col("_f")
    names = [field.name for field in AFFECT_LEXICON.fields]
    return guarded.select(
        F.when(f[0] == "", F.lit(None).cast("string")).otherwise(f[0]).alias(names[0]),
        *[_score(f[i]).alias(names[i]) for i in range(1, 5)],
    )


def parse_csv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse one CSV record per line with a declared schema, columns bound by
    position; the line with the lowest number is the header and is skipped.

    Comma separator, double-quote quoting with doubled quotes inside, empty
    and quoted-empty fields read as NULL, nothing trimmed.  A value that does
    not fit its type fails the job (FAILFAST).
    """
    first = lines.agg(F.min("line_no")).scalar()
    body = lines.where(F.col("line_no") > first)
    options = {"mode": "FAILFAST", "sep": ",", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": ""}
    parsed = body.select(F.from_csv(F.col("value"), as_text(schema).simpleString(), options).alias("_r"))
    return with_types(parsed.select("_r.*"), schema)


def lexicon_records(lines: DataFrame, schema: StructType = POLARITY_LEXICON) -> DataFrame:
    """``file, line_no, value, good`` and the record's fields for every CSV line
    after its file's header (line 1).  A good record has all fields, a
    non-empty word and numbers for scores."""
    record = as_text(schema).add("_broken", StringType())
    options = {"mode": "PERMISSIVE", "sep": ",", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": ""}
    options["columnNameOfCorruptRecord"] = "_broken"
    body = lines.where(F.col("line_no") > 1)
    parsed = body.select("file", "line_no", "value", F.from_csv("value", record.simpleString(), options).alias("_r"))
    word, *scores = [F.col("_r")[field.name] for field in schema.fields]
    good = F.col("_r._broken").isNull() & word.isNotNull()
    for score in scores:
        good = good & is_number(score)
    typed = [F.col("_r")[field.name].try_cast(field.dataType).alias(field.name) for field in schema.fields]
    return parsed.select("file", "line_no", "value", F.coalesce(good, F.lit(False)).alias("good"), *typed)


def merge_lexicon(lexicon: DataFrame, records: DataFrame, deliveries: Sequence[str]) -> DataFrame:
    """``word, negative, positive, source``: each word's last good record (later
    delivery, then later line), and the lexicon's rows of all other words."""
    order = F.array_position(F.array(*[F.lit(file) for file in deliveries]), F.col("file"))
    last = F.max(F.struct(order.alias("at"), "line_no", "negative", "positive", "file")).alias("_last")
    updates = records.where("good").groupBy("word").agg(last)
    kept = lexicon.join(updates, "word", "left_anti").select("word", "negative", "positive", F.lit("lexicon").alias("source"))
    new = updates.select("word", "_last.negative", "_last.positive", F.col("_last.file").alias("source"))
    return kept.unionByName(new)


def write_validated_parquet(df: DataFrame, path: str) -> None:
    """Evaluate every row first (guards and strict parsing fire before any
    file is created), then write; an existing target is an error."""
    force_evaluation(df)
    df.write.mode("errorifexists").parquet(path)


def listing(lexicon: DataFrame, position: int = 1, prefix: str = "Name: ") -> DataFrame:
    """One line per lexicon row: ``prefix`` and the column at ``position`` as
    text (the shortest decimal that reads back as the same float), or
    ``prefix + 'null'``."""
    column = F.col(lexicon.columns[position])
    return lexicon.select(F.concat(F.lit(prefix), F.coalesce(shortest_float_text(column), F.lit("null"))).alias("line"))


# ---------------------------------------------------------------------------
# Jobs over a folder of stored tables.


def word_list_normalize(spark: SparkSession, root: str, file: str = STOP_WORDS_RAW, output: str | None = None) -> DataFrame:
    """Normalize a raw word list and write it as one text file in line order."""
    normalized = normalize_lines(file_lines(read_table(spark, root, "term_lines"), file))
    write_single_text_file(normalized, "line_no", output or fresh_folder(spark, "word_list"))
    return normalized


def affect_norms_with_header(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The raw affective norms as a loadable CSV: header, then normalized lines."""
    lines = with_header(normalize_lines(file_lines(read_table(spark, root, "term_lines"), AFFECT_NORMS_RAW)))
    write_single_text_file(lines, "line_no", output or fresh_folder(spark, "affect_norms_csv"))
    return lines


def affect_norms_to_parquet(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Build and store the typed affect lexicon from the raw norms list."""
    path = output or fresh_folder(spark, "affect_lexicon")
    normalized = normalize_lines(file_lines(read_table(spark, root, "term_lines"), AFFECT_NORMS_RAW))
    write_validated_parquet(parse_affect_norms(normalized), path)
    return spark.read.parquet(path)


def lexicon_csv_to_parquet(spark: SparkSession, root: str, file: str = POLARITY_CSV, output: str | None = None) -> DataFrame:
    """Convert a polarity CSV held as raw lines into a typed Parquet table."""
    path = output or fresh_folder(spark, "polarity_lexicon")
    parsed = parse_csv_lines(file_lines(read_table(spark, root, "term_lines"), file), POLARITY_LEXICON)
    write_validated_parquet(parsed, path)
    return spark.read.parquet(path)


def polarity_lexicon_merge(
    spark: SparkSession,
    root: str,
    deliveries: Sequence[str] = (POLARITY_CSV, POLARITY_UPDATE_CSV),
    output: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Store the polarity lexicon brought up to date from delivered CSV files as
    a new table; unreadable records go to a quarantine table."""
    path = output or fresh_folder(spark, "polarity_lexicon_merged")
    lines = read_lookup(spark, root, "term_lines").where(F.col("file").isin(*deliveries))
    records = lexicon_records(lines)
    rejects = quarantine or fresh_folder(spark, "polarity_lexicon_quarantine")
    records.where("NOT good").select("file", "line_no", "value").write.mode("errorifexists").parquet(rejects)
    merge_lexicon(read_lookup(spark, root, "polarity_lexicon"), records, deliveries).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def lexicon_listing(spark: SparkSession, root: str) -> DataFrame:
    return listing(read_table(spark, root, "polarity_lexicon"))


# ---------------------------------------------------------------------------
# Expected results in DuckDB SQL over the stored tables, used by the tests.

_NORMALIZED_SQL = (
    "replace(lower(regexp_replace(strip_accents(value), '[^\\x00-\\x7F]', '', 'g')), ' ', '')"
)

WORD_LIST_NORMALIZE_SQL = f"""
SELECT line_no, {_NORMALIZED_SQL} AS value FROM term_lines WHERE file = 'lists/stopwords_raw.txt'
"""

AFFECT_NORMS_WITH_HEADER_SQL = f"""
SELECT CAST(0 AS BIGINT) AS line_no, '{AFFECT_CSV_HEADER}' AS value
UNION ALL
SELECT line_no, {_NORMALIZED_SQL} AS value FROM term_lines WHERE file = 'norms/affect_raw.txt'
"""

AFFECT_NORMS_TO_PARQUET_SQL = f"""
WITH f AS (SELECT string_split({_NORMALIZED_SQL}, ',') AS p FROM term_lines WHERE file = 'norms/affect_raw.txt')
SELECT nullif(p[1], '') AS word, CAST(nullif(p[2], '') AS FLOAT) AS valence_mean,
       CAST(nullif(p[3], '') AS FLOAT) AS valence_sd, CAST(nullif(p[4], '') AS FLOAT) AS arousal_mean,
       CAST(nullif(p[5], '') AS FLOAT) AS arousal_sd
FROM f
"""

LEXICON_LISTING_SQL = """
SELECT 'Name: ' || coalesce(CAST(negative AS VARCHAR), 'null') AS line FROM polarity_lexicon
"""
