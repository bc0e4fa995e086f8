"""Reproducible, gap-free row ids from a sort order.

``monotonically_increasing_id`` is unique but depends on how the input is
split, and a window without ``PARTITION BY`` ranks every row in one task.
Here the rows are range-partitioned and sorted in parallel, the sorted result
is checkpointed (so that both passes below see exactly the same partitions,
even after a lost executor), each partition's row count is taken, and a
running offset per partition (one row per partition, so a bounded broadcast)
is added to the row's position inside its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.session import ensure_checkpoint_dir


def assign_row_ids(df: DataFrame, order: Sequence[Column], id_col: str = "row_id") -> DataFrame:
    """Add ``id_col``: the 0-based position of each row in ``order``.

    Rows equal in every ordering column may take their consecutive ids in
    either order; if ``order`` covers all columns the ids are fully
    reproducible however the input is partitioned.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # A unique tie-breaker lets the range partitioner split a large group of
    # rows equal in every ordering column (otherwise one partition would hold
    # it whole); such rows may take their consecutive ids in either order.
    sorted_rows = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .orderBy(*order, F.col("_tie"))
        .drop("_tie")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # Position inside the partition: monotonically_increasing_id puts the
    # partition index in the upper 31 bits and the record number below.
    positioned = sorted_rows.withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    )
    counts = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    # One row per partition of the sort: a size-bounded broadcast.
    with_ids = positioned.join(F.broadcast(offsets), "_pid").withColumn(
        id_col, (F.col("_offset") + F.col("_pos")).cast("bigint")
    )
    return with_ids.drop("_pid", "_mid", "_pos", "_offset")
