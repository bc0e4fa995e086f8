"""URL filtering by rules and, where no rule fits, by the link graph.

Hosts with more pages that the rules allow than such that they block are trusted
seeds.  Hosts whose pages are blocked for the most part are distrusted ones.  Trust follows links (personalised PageRank), distrust goes
against them: who links to blocked hosts becomes suspect.  A host is blocked
if the share of distrust in its score reaches a threshold.

Links are reduced to weighted host pairs first, so the iterations work on a
graph of hosts.  Everything is joins, sums and column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.common import prepare_session, stored
from sentinela.sources.tables import read_table

# Verdict, host and path prefix.  A rule fits its host and all subdomains.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
FOLLOWED = 0.85  # share of a score that links pass on; the rest returns to the seeds
TOLERANCE = 0.001  # walks end once no host's score grows by a larger share of itself
BLOCK_FROM = 0.5  # share of distrust
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased;
    empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``verdict`` and ``rule`` of the longest rule that fits, or NULL."""
    found = None
    for verdict, domain, prefix in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r)):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        value = F.struct(F.lit(verdict).alias("verdict"), F.lit(domain + prefix).alias("rule"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found if found is not None else F.lit(None).cast("struct<verdict: string, rule: string>")


def page_links(pages: DataFrame) -> DataFrame:
    """``from_url, to_url``: absolute links in the pages' HTML."""
    links = F.regexp_extract_all("html", F.lit("(?i)href\\s*=\\s*[\"']?((?:https?:)?//[^\\s\"'<>]+)"), F.lit(1))
    found = pages.where(F.contains("html", F.lit("//"))).select(F.col("url").alias("from_url"), F.explode(links).alias("link"))
    return found.select("from_url", F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link")).alias("to_url"))


def host_distrust(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """``host, distrust``: the share of distrust in each reached host's score.

    ``hosts``: ``host, trust, distrust``, the seeds' weights.

    Scores add up what arrives at a host after each number of links.  The growth
    is compared with the host's own score, so hosts far from every seed, whose
    scores are small, are reached and settled too.
    """
    pairs = links.select(url_host(F.col("from_url")).alias("a"), url_host(F.col("to_url")).alias("b")).where("a <> b AND a <> '' AND b <> ''")
    pairs = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    # One table serves both walks: trust from a to b, distrust from b to a.
    steps = stored(pairs.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("a").alias("source"), F.col("b").alias("target"), "n"),
        F.struct(F.lit("distrust").alias("kind"), F.col("b").alias("source"), F.col("a").alias("target"), "n"),
    )).alias("s")).select("s.*"), "host_links")
    totals = steps.groupBy("kind", "source").agg(F.sum("n").alias("total"))
    steps = stored(steps.join(totals, ["kind", "source"]).select("kind", "source", "target", (F.col("n") / F.col("total")).alias("share")), "host_steps")
    seeds = hosts.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), "host", F.col("trust").cast("double").alias("score")),
        F.struct(F.lit("distrust").alias("kind"), "host", F.col("distrust").cast("double").alias("score")),
    )).alias("s")).select("s.*").where("score > 0")
    weights = seeds.groupBy("kind").agg(F.sum("score").alias("all"))
    seeds = stored(seeds.join(F.broadcast(weights), "kind").select("kind", "host", (F.col("score") / F.col("all")).alias("score")), "host_seeds")
    # ``arrived`` is the part of the score that the next step passes on.
    scores, growing = seeds.withColumn("arrived", F.col("score")), True
    while growing:
        for _ in range(4):
            moving = scores.where("arrived > 0").select("kind", F.col("host").alias("source"), "arrived")
            arrived = FOLLOWED * F.col("share") * F.col("arrived")
            passed = steps.join(moving, ["kind", "source"]).select("kind", F.col("target").alias("host"), arrived.alias("score"), arrived.alias("arrived"))
            settled = scores.withColumn("arrived", F.lit(0.0))
            scores = settled.unionByName(passed).groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("arrived").alias("arrived"))
        scores = stored(scores.where("score > 0"), "host_scores")
        growing = not scores.where(F.col("arrived") > TOLERANCE * F.col("score")).isEmpty()
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0))
    return scores.groupBy("host").agg((of("distrust") / F.sum("score")).alias("distrust"))


def judge_pages(pages: DataFrame, links: DataFrame | None = None, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, distrust`` for every page.

    The longest fitting rule decides; otherwise the host's share of distrust
    does, and a host that no link connects to a seed is allowed.  URLs that are
    NULL or without ``://`` have an empty host and path.  ``links``
    (``from_url, to_url``) are by default those in the pages' HTML.
    """
    prepare_session(pages.sparkSession)
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = urls.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = lambda verdict: F.count_if(F.col("found.verdict") == verdict)
    hosts = judged.where("host <> ''").groupBy("host").agg(
        by_rule("allow").alias("allowed"), by_rule("block").alias("blocked"), F.count(F.lit(1)).alias("pages"))
    # A host's other pages weigh against its blocked ones.
    hosts = hosts.select(
        "host", F.greatest(F.col("allowed") - F.col("blocked"), F.lit(0)).alias("trust"),
        F.greatest(2 * F.col("blocked") - F.col("pages"), F.lit(0)).alias("distrust"))
    distrust = host_distrust(hosts, page_links(pages) if links is None else links)
    suspect = F.when(F.col("distrust") >= BLOCK_FROM, "block").otherwise("allow")
    return judged.join(distrust, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", suspect).alias("verdict"), "distrust"
    )


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts on the stored pages, by the rules and the links in their HTML."""
    return judge_pages(read_table(spark, tables, "pages", spread=False))
