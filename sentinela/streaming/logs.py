"""Structured Streaming jobs over access-log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentinela.functions.logs import event_time
from sentinela.plans.logs import with_parsed
from sentinela.schemas import ACCESS_LINES
from sentinela.session import fresh_folder
from sentinela.sources.tables import read_written, spread_if_narrow, stream_table
from sentinela.streaming.sinks import RUN_ONCE, read_batches, run, write_batch

LOG_TRIGGER = {"processingTime": "1 minute"}


def _source(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, root, "access_lines", ACCESS_LINES)


# ---------------------------------------------------------------------------
# Running size statistics with a quarantine.


def batch_size_partial(lines: DataFrame) -> DataFrame:
    """One row of mergeable statistics for a set of lines: row counts, exact
    size sum, minimum and maximum."""
    parsed = with_parsed(lines)
    valid = F.col("_rec.valid")
    size = F.when(valid, F.col("_rec.content_size"))
    return parsed.agg(
        F.count_if(valid).alias("valid_lines"),
        F.count_if(~valid).alias("rejected_lines"),
        F.sum(size.cast("decimal(38,0)")).alias("size_sum"),
        F.min(size).alias("min_size"),
        F.max(size).alias("max_size"),
    )


def merge_size_partials(partials: DataFrame) -> DataFrame:
    """The statistics over every batch so far, from the per-batch rows."""
    merged = partials.agg(
        F.coalesce(F.sum("valid_lines"), F.lit(0)).cast("bigint").alias("valid_lines"),
        F.coalesce(F.sum("rejected_lines"), F.lit(0)).cast("bigint").alias("rejected_lines"),
        F.sum("size_sum").alias("_sum"),
        F.min("min_size").alias("min_size"),
        F.max("max_size").alias("max_size"),
    )
    return merged.select(
        "valid_lines",
        "rejected_lines",
        F.when(F.col("valid_lines") > 0, F.expr("_sum div valid_lines")).cast("bigint").alias("avg_size"),
        "min_size",
        "max_size",
    )


def start_size_stats(lines: DataFrame, stats_root: str, quarantine: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch: quarantine the rejected lines and store one partial
    statistics row, each in the batch's own partition, so that a replay after
    a restart replaces rather than recounts."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = spread_if_narrow(batch)
        batch.persist()
        try:
            rejected = with_parsed(batch).where(~F.col("_rec.valid")).select("file", "line_no", "value")
            write_batch(rejected, quarantine, batch_id)
            write_batch(batch_size_partial(batch), stats_root, batch_id)
        finally:
            batch.unpersist()

    return (
        lines.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LOG_TRIGGER))
        .start()
    )


def access_log_stream_stats(
    spark: SparkSession, root: str, work: str | None = None
) -> DataFrame:
    folder = work or fresh_folder(spark, "access_log_stream_stats")
    source = _source(spark, root)
    run(start_size_stats(source, folder + "/stats", folder + "/quarantine", folder + "/checkpoint", RUN_ONCE))
    return merge_size_partials(read_batches(spark, folder + "/stats", batch_size_partial(source).schema))


# ---------------------------------------------------------------------------
# Hourly traffic, finalized by a watermark.


def hourly_traffic(lines: DataFrame, lateness: str = "4 days") -> DataFrame:
    """Requests and bytes per event-time hour of the valid lines.  An hour is
    final once the watermark (latest event time seen minus ``lateness``) has
    passed its end; lines later than that are not counted.  The default
    covers lines written up to three calendar days after their event, the
    most ``plans.logs.access_log_lateness`` finds in the stored logs."""
    parsed = with_parsed(lines).where(F.col("_rec.valid"))
    timed = parsed.select(
        event_time(F.col("_rec.date_time")).alias("event_time"), F.col("_rec.content_size").alias("content_size")
    ).where(F.col("event_time").isNotNull())
    return (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("bytes"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests", "bytes")
    )


def start_hourly_traffic(lines: DataFrame, table: str, checkpoint: str, lateness: str = "4 days", trigger: dict | None = None) -> StreamingQuery:
    return (
        hourly_traffic(lines, lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LOG_TRIGGER))
        .start(table)
    )


def access_log_hourly_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The finalized hours of the stored lines.  The last days, which late lines
    may still change, are not among them."""
    folder = work or fresh_folder(spark, "access_log_hourly")
    source = _source(spark, root)
    run(start_hourly_traffic(source, folder + "/hours", folder + "/checkpoint", trigger=RUN_ONCE))
    return read_written(spark, folder + "/hours", hourly_traffic(source).schema)
