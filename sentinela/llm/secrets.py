"""Secrets in documents, judged by who owns them across the corpus.

Patterns find candidates.  The hash of each candidate's value is counted by
the distinct repositories and owners that hold it: a key that many owners have
is an example copied around, one that a single owner has looks live.  Values
of known token formats count as secrets only if they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.llm.common import prepare_session, stored
from sentinela.sources.tables import read_table

ASSIGNMENT = "((?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
# Access tokens of code hosts, payment, chat and cloud services, and signed web tokens.
TOKEN_FORMATS = (
    "gh[pousr]_[A-Za-z0-9]{36,}|sk_(?:live|test)_[A-Za-z0-9]{16,}|xox[abprs]-[A-Za-z0-9-]{10,}"
    "|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]{8,}\\.[A-Za-z0-9_-]{8,}\\.[A-Za-z0-9_-]{8,}"
)
# Kind, text that every match contains, pattern, group with the value, its
# least length, and whether each match is a secret whoever owns it.  Runs of
# hexadecimal digits are matched from 32 on: shorter ones never overlap them.
KINDS = (
    ("assign", "[:=]", ASSIGNMENT, 2, 8, True),
    ("access", "AKIA", "AKIA[A-Z0-9]+", 0, 16, True),
    ("hex", "[0-9a-f]{32}", "[0-9a-f]{32,}", 0, 32, True),
    ("token", "gh[pousr]_|sk_|xox|AIza|eyJ", TOKEN_FORMATS, 0, 16, False),
)
# A value is a copied example from so many distinct owners on, or if two owners
# hold it in so many repositories.
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 3, 6

SPAN = "struct<start: int, kind: int, end: int, value: string>"


def kind_parts(text: Column, number: int) -> Column:
    """What lies between the matches of a kind, and the matches: ``kind, gap, size,
    value`` with lengths in characters and the value's hash."""
    _, marker, pattern, group, least, _ = KINDS[number]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), matches.alias("match"), values.alias("value"))
    described = F.transform(parts, lambda p: F.struct(
        F.lit(number).alias("kind"), F.length(p["gap"]).alias("gap"), F.length(p["match"]).alias("size"),
        F.when(F.length(p["value"]) >= least, F.sha2(p["value"], 256)).alias("value")))
    none = F.array().cast("array<struct<kind: int, gap: int, size: int, value: string>>")
    return F.when(text.rlike(marker), described).otherwise(none)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """``doc_id, base, spans, examples`` for every row of ``docs``.

    ``base`` are the matches of the patterns that always count, ``spans`` these
    and the live-looking tokens, ``examples`` the spans whose value many owners
    hold; each in the order of start and kind.  NULL and empty texts have
    none.  Documents without an owner count as those of one owner.
    """
    prepare_session(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(owner, F.lit("")).alias("owner"), F.coalesce(repository, F.lit("")).alias("repository"),
        F.concat(*[kind_parts(text, number) for number in range(len(KINDS))]).alias("parts"),
    )
    found = stored(found, "secret_candidates")
    # The lengths of all parts up to a match add up to its end.
    parts = found.select("row", "owner", "repository", F.posexplode("parts").alias("number", "part")).select("row", "owner", "repository", "number", "part.*")
    end = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(Window.partitionBy("row", "kind").orderBy("number")).cast("int")
    spans = parts.withColumn("end", end).where("value IS NOT NULL").select("row", "owner", "repository", (F.col("end") - F.col("size")).alias("start"), "kind", "end", "value")
    spans = stored(spans, "secret_spans")

    holders = spans.select("value", "owner", "repository").distinct()
    by_owner = holders.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    counts = by_owner.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    copied = (F.col("owners") >= EXAMPLE_OWNERS) | ((F.col("owners") > 1) & (F.col("repositories") >= EXAMPLE_REPOSITORIES))
    judged = spans.join(counts.select("value", copied.alias("copied")), "value")

    # A token within a match that always counts is no span of its own.
    in_base = F.col("kind").isin([number for number, kind in enumerate(KINDS) if kind[5]])
    # Both windows grow from their first row on, which takes linear time.
    reached = F.max(F.when(in_base, F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
    following = F.min(F.when(in_base, F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start")))
    overlaps = F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))
    chosen = judged.withColumn("overlaps", overlaps).where(in_base | (~F.col("copied") & ~F.col("overlaps")))
    span = F.struct("start", "kind", "end", "value")
    lists = {"base": in_base, "spans": F.lit(True), "examples": F.col("copied")}
    by_row = chosen.groupBy("row").agg(*[F.sort_array(F.collect_list(F.when(chosen_here, span))).alias(name) for name, chosen_here in lists.items()])
    return found.select("row", "doc_id").join(by_row, "row", "left").select("doc_id", *[F.coalesce(name, F.array().cast(f"array<{SPAN}>")).alias(name) for name in lists])


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in the documents.  A source owns its documents, and those in one
    language are one of its repositories."""
    docs = read_table(spark, tables, "documents", spread=False)
    found = find_secrets(docs, F.col("source"), F.concat_ws("/", "source", "lang"))
    count = lambda number: F.size(F.filter("base", lambda s: s["kind"] == number)).cast("bigint")
    return found.select(
        "doc_id", *[count(number).alias(f"n_{KINDS[number][0]}") for number in range(3)],
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"),
        F.size("examples").cast("bigint").alias("n_examples"),
    )
