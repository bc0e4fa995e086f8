"""Size-checked small-table access: broadcast joins and driver-side word lists.

A side is broadcast, or a list is brought to the driver, only after a count
proves it small: each task counts its own rows and sends one number, whatever
the table's size.  Beyond the bound the join
falls back to a shuffle join whose hot keys are split by salting, and a word
list that is too long stays a table, whose words are dropped by an anti join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows below which a lexicon-sized table is broadcast to every task
# (about 50 bytes per lexicon row, so about 100 MB at the bound).
BROADCAST_MAX_ROWS = 2_000_000

# Upper bound on a word list inlined into expressions (stop words).
WORD_LIST_MAX = 100_000

# Salt buckets of the shuffle-join fallback: a hot word's occurrences are
# spread over this many tasks, and the small side is replicated this many times.
SALT_BUCKETS = 32


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has at most ``rows`` rows."""
    return df.count() <= rows


def word_list(df: DataFrame, column: str, max_words: int | None = None, lower: bool = False) -> list[str] | DataFrame:
    """Distinct non-NULL values of a word-list column: a list, or above
    ``max_words`` (``WORD_LIST_MAX`` by default) a table with column ``w``."""
    max_words = WORD_LIST_MAX if max_words is None else max_words
    c = F.lower(F.col(column)) if lower else F.col(column)
    words = df.select(c.alias("w")).where(F.col("w").isNotNull()).distinct()
    rows = words.limit(max_words + 1).collect()
    if len(rows) > max_words:
        return words
    return sorted(r.w for r in rows)


def drop_listed(rows: DataFrame, column: str, words: Iterable[str] | DataFrame) -> DataFrame:
    """``rows`` without those whose ``column`` is a word of a list that is kept
    as a table, ignoring case.

    Shorter lists leave ``rows`` as they are: ``functions.text.without_words``
    has applied them to the tokens already.
    """
    if not isinstance(words, DataFrame):
        return rows
    return rows.join(words.select(F.col("w").alias("_listed")), F.lower(column) == F.col("_listed"), "left_anti")


def keyed_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    salt_by: Sequence[Column] | None = None,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Equi-join ``left[left_key] = right[right_key]`` with bag semantics.

    ``right`` is the small side (a lexicon).  When it has at most
    ``broadcast_max_rows`` rows it is broadcast and ``left`` is never
    shuffled.  Otherwise both sides are shuffled on (key, salt): each left row
    takes a salt from a hash of ``salt_by`` (deterministic, so a recomputed
    task gets the same salt) and each right row is replicated once per salt,
    so a key holding a large share of the rows is spread over
    ``salt_buckets`` tasks (``salt_by`` defaults to every left column).  The
    right key column is dropped from the result.
    """
    if how not in ("left", "inner"):
        raise ValueError("keyed_join supports inner and left joins")
    if "_salt" in left.columns or "_salt" in right.columns:
        raise ValueError("the column name _salt is reserved for the salted join")
    if has_at_most(right, broadcast_max_rows):
        joined = left.join(F.broadcast(right), left[left_key] == right[right_key], how)
        return joined.drop(right[right_key])
    # Without explicit salt columns the whole left row is hashed, so rows that
    # share a hot key still differ in salt unless they are identical.
    salt_cols = list(salt_by) if salt_by else [
        F.col(f"`{c}`") for c, t in left.dtypes if not t.startswith("map")
    ]
    salted_left = left.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)).cast("int")
    )
    salted_right = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
    )
    cond = (salted_left[left_key] == salted_right[right_key]) & (
        salted_left["_salt"] == salted_right["_salt"]
    )
    joined = salted_left.join(salted_right, cond, how)
    return joined.drop(salted_right[right_key]).drop(salted_left["_salt"]).drop(salted_right["_salt"])
