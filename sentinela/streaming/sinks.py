"""Idempotent micro-batch outputs and helpers to run a stream to completion.

``foreachBatch`` may replay a batch after a failure.  Writing each batch's
rows to its own ``batch_id=N`` partition with dynamic partition overwrite
makes the replay replace exactly what the first attempt wrote, and a batch
without rows writes no folder at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from sentinela.sources.tables import exists, read_written

# Processing-time trigger of the feed jobs: one micro-batch every 10 minutes.
FEED_TRIGGER = {"processingTime": "10 minutes"}
RUN_ONCE = {"availableNow": True}


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace partition ``batch_id=<batch_id>`` of the Parquet table at
    ``root`` with ``df``.  An empty batch writes nothing, unless it replays one
    that had rows: then the partition is emptied."""
    partition = f"{root}/batch_id={batch_id}"
    if exists(df.sparkSession, partition):
        df.write.mode("overwrite").parquet(partition)
        return
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(root)
    )


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All batches that ``write_batch`` has stored, with their ``batch_id``."""
    return read_written(spark, root, StructType([*schema.fields]).add("batch_id", LongType()))


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The current value of every key from a log of per-batch changes: for
    each key, the row of the highest ``batch_id``."""
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v." + c).alias(c) for c in values])


def run(query: StreamingQuery) -> None:
    """Block until a stream started with ``availableNow`` has drained its
    input, and surface its failure if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
