"""Helpers shared by the corpus operators: storing intermediate results,
splitting and hashing words inside tasks, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.session import fresh_folder

# Java regex for one or more ASCII white space characters (space, tab to CR).
WHITE_SPACE = "[ \\x09-\\x0D]+"

# Distinct words that a Python worker remembers before it starts afresh.
WORD_CACHE = 300_000


def prepare_session(spark: SparkSession) -> None:
    """Settings these jobs rely on: Arrow batches bounded by size, since texts
    may be very long, and shuffle files removed as soon as a result is stored."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet below the session's checkpoint folder and read
    again: lineage ends there, so a lost executor costs no recomputation."""
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


class WordHashes(dict):
    """64-bit hash of each word (bytes); remembers a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_CACHE:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = WordHashes()
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x100000001B3)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    values = (values ^ (values >> np.uint64(31))) * _FACTOR
    values = (values ^ (values >> np.uint64(29))) * _FACTOR
    return values ^ (values >> np.uint64(32))


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes, by start.

    The polynomial of a run is built by doubling, so a long run costs a few
    vector operations per word rather than one per position."""
    if len(words) < length:
        return words[:0]
    total, covered = np.zeros(len(words), np.uint64), 0
    block, size = words.copy(), 1  # polynomial of the `size` words from each start
    for bit in range(length.bit_length()):
        if length >> bit & 1:
            power = np.uint64(pow(int(_BASE), size, 1 << 64))
            kept = len(words) - covered - size + 1
            total = total[:kept] * power + block[covered : covered + kept]
            covered += size
        if length >> (bit + 1):
            power = np.uint64(pow(int(_BASE), size, 1 << 64))
            block = block[: len(block) - size] * power + block[size:]
            size *= 2
    return mix(total)


def map_texts(
    docs: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str
) -> DataFrame:
    """``function`` applied to every Arrow batch of ``docs``.

    Workers outlive their tasks, so what a task remembered is given up with it."""
    prepare_session(docs.sparkSession)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in source:
                result = function(batch) if batch.num_rows else None
                if result is not None:
                    yield result
        finally:
            _HASHES.clear()
            pa.default_memory_pool().release_unused()

    return docs.mapInArrow(batches, schema)


def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """``id, component`` for every id on an edge; ``component`` is the smallest
    id reachable.

    Alternates two star operations: every vertex hands its larger, then its
    smaller neighbours to its smallest neighbour, which turns each component
    into a star around its smallest id in a logarithmic number of steps.  Each
    step is a grouped minimum and an equi-join, and its result is stored.
    """
    stars = stored(
        edges.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
        .where("u <> v")
        .distinct(),
        "components",
    )
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x")).first()
        if before == state or state.n == 0:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                stars.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        before = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (
            both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = stored(
            smaller.unionByName(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct(), "components"
        )
