"""Top-k selection with deterministic tie-breaking.

Global top-k uses ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k plus a merge of k rows per partition, so no task sees
more than its own partition.  Per-group top-k splits each group into salted
sub-groups first: the global top k of a group is among the top k of its
sub-groups, so even a group holding a third of all rows is ranked by many
tasks, and only ``k * salt_buckets`` candidates per group meet in the final
window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must be a total order), ranked 1..k.

    The rank is computed on the at most ``k`` surviving rows only.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    k: int,
    order: Sequence[Column],
    split_by: Sequence[str],
    salt_buckets: int = 16,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k.

    ``split_by`` names columns that spread a group's rows over sub-groups
    (a word, for instance); ``order`` must be a total order within a group.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in split_by]), F.lit(salt_buckets))
    staged = df.withColumn("_part", salt)
    w_part = Window.partitionBy(*group_cols, "_part").orderBy(*order)
    candidates = (
        staged.withColumn("_r", F.row_number().over(w_part)).where(F.col("_r") <= k).drop("_r", "_part")
    )
    w_group = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(w_group).cast("int")).where(
        F.col(rank_col) <= k
    )
