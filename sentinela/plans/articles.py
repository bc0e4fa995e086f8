"""One table of articles from clippings and feed items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.dates import feed_day, publication_day
from sentinela.session import fresh_folder
from sentinela.sources.tables import read_table, read_written, same_partitions

ARTICLE = ["source", "article_id", "day", "outlet", "section", "title", "text"]


def clipping_articles(clippings: DataFrame) -> DataFrame:
    """One article per distinct row; ``_key`` is a digest of the whole row."""
    row = F.to_json(F.struct("date", "doc_id", "cat", "sub_cat", "text"), {"ignoreNullFields": "false"})
    articles = clippings.select(
        F.lit("clipping").alias("source"),
        F.col("doc_id").alias("article_id"),
        publication_day(F.col("date")).alias("day"),
        F.col("sub_cat").alias("outlet"),
        F.col("cat").alias("section"),
        F.lit(None).cast("string").alias("title"),
        "text",
        F.sha2(row, 256).alias("_key"),
    )
    return articles.dropDuplicates(["_key"])


def feed_articles(packets: DataFrame) -> DataFrame:
    """One article per packet id, from the attributes that arrived first."""
    values = {
        "outlet": F.col("attributes")["nomePeriodico"],
        "section": F.col("attributes")["secaoPeriodico"],
        "title": F.col("attributes")["titulo"],
        "text": F.col("attributes")["descricao"],
        "published": F.col("attributes")["dataPublicacao"],
    }
    unknown = F.col("received_at").isNull().alias("unknown")  # comes last
    first = F.min(F.struct(unknown, "received_at", *[value.alias(name) for name, value in values.items()])).alias("_first")
    items = packets.groupBy("packet_id").agg(first)
    return items.select(
        F.lit("feed").alias("source"),
        F.col("packet_id").alias("article_id"),
        feed_day(F.col("_first.published")).alias("day"),
        *[F.col(f"_first.{name}").alias(name) for name in ("outlet", "section", "title", "text")],
        F.col("packet_id").cast("string").alias("_key"),
    )


def archive_articles(articles: DataFrame, table: str) -> None:
    """Append the articles that ``table``, partitioned by day, lacks.  Only the
    days that ``articles`` has are read there."""
    stored = same_partitions(read_written(articles.sparkSession, table, articles.schema), articles, "day")
    fresh = articles.join(stored.select("source", "_key"), ["source", "_key"], "left_anti")
    fresh.repartitionByRange("day", "_key").write.mode("append").partitionBy("day").parquet(table)


def news_archive(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Bring stored clippings and feed items into the article table at ``table``
    (a new one by default), each article once, and return the table."""
    path = table or fresh_folder(spark, "news_archive")
    clippings = clipping_articles(read_table(spark, root, "clippings"))
    articles = clippings.unionByName(feed_articles(read_table(spark, root, "feed_packets")))
    archive_articles(articles, path)
    return read_written(spark, path, articles.schema).select(*ARTICLE)
