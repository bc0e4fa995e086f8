"""Near-duplicate vectors by binary codes of randomly rotated vectors.

A random rotation turns each unit vector into one of the corners of a cube: a
code of one bit per dimension.  Its inner product with the vector is stored as
a correction factor, which makes the inner product with any other vector an
unbiased estimate with a known error.

1. *Groups.*  Vectors meet that agree on a group of code bits.  The number of
   bits grows with the number of vectors, so groups keep their size, and the
   number of groups follows from the share of pairs that may be missed.  Groups
   over a size limit are dealt out as pairs of parts.
2. *Bits.*  A group compares codes only, and keeps the vectors that differ from
   another one in few enough bits.
3. *Vectors.*  Only these are brought together in full.  Pairs whose estimate comes
   near the threshold are computed exactly.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.common import connected_components, map_texts, stored
from sentinela.sources.tables import read_table

# Chance that no group brings a pair at the threshold together.
MISSED = 1e-5
GROUP_VECTORS = 256  # wanted mean size of a group
MOST_VECTORS = 4_000  # searched by one task
# Estimates are off by more than this many standard errors for less than one
# pair in a million.
ERRORS = 5.0
ROWS = 512  # vectors compared with a group at a time
PLACE = ["id", "group", "key", "part", "low", "high"]  # a vector's place in a group
PAIRS = 1 << 14  # computed at a time where few pairs of a block are wanted


@functools.lru_cache(maxsize=8)
def rotation(size: int, number: int) -> np.ndarray:
    """A random orthogonal matrix, the same everywhere."""
    return np.linalg.qr(np.random.default_rng([size, number]).normal(size=(size, size)))[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def group_keys(vectors: np.ndarray, bits: int, groups: int) -> np.ndarray:
    """For each vector and group, the code bits that the group looks at."""
    size = vectors.shape[1]
    bits = min(bits, size)
    per_rotation, keys = size // bits, []
    for number in range(-(-groups // per_rotation)):
        signs = vectors @ rotation(size, number) > 0
        for k in range(min(per_rotation, groups - len(keys))):
            keys.append(signs[:, k * bits : (k + 1) * bits] @ (1 << np.arange(bits)))
    return np.stack(keys, axis=1)


def codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code bits, packed into 64-bit words, and correction factor of each vector."""
    turned = vectors @ rotation(vectors.shape[1], 0)
    packed = np.packbits(turned > 0, axis=1)
    packed = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))
    return packed.view(np.uint64), np.abs(turned).sum(axis=1) / math.sqrt(vectors.shape[1])


def most_different_bits(size: int, least: float) -> int:
    """Code bits in which a pair with a cosine of ``least`` differs at most, but for
    a chance of ``MISSED``: each bit differs with the share of their angle in pi."""
    share = math.acos(least) / math.pi
    if share == 0:
        return 0
    tail, bits = 0.0, size
    while bits > 0:
        ways = math.lgamma(size + 1) - math.lgamma(bits + 1) - math.lgamma(size - bits + 1)
        tail += math.exp(ways + bits * math.log(share) + (size - bits) * math.log1p(-share))
        if tail > MISSED:
            break
        bits -= 1
    return bits


def close_codes(packed: np.ndarray, keys: np.ndarray, part: np.ndarray, start: int, most: int, across: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one of the ``ROWS`` codes from ``start`` and a later one that differ in
    at most ``most`` bits.

    Each pair counts once: pairs that agree on a key of an earlier group
    (``keys``) are left to it, and with ``across`` both must be of different parts.
    """
    rows = packed[start : start + ROWS]
    different = np.zeros((len(rows), len(packed)), np.uint16)
    for word in range(packed.shape[1]):
        different += np.bitwise_count(rows[:, word, None] ^ packed[None, :, word])
    one, other = np.nonzero(different <= most)
    one += start
    wanted = one < other
    if across:
        wanted &= part[one] != part[other]
    one, other = one[wanted], other[wanted]
    for key in keys.T:
        new = key[one] != key[other]
        one, other = one[new], other[new]
    return one, other


def products(left: np.ndarray, right: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products of the rows ``one`` (ascending) and ``other``: of whole blocks
    where many of their pairs are wanted."""
    if not len(one):
        return np.zeros(0)
    low, high = one[0], one[-1] + 1
    if 8 * len(one) >= (high - low) * len(right):
        return (left[low:high] @ right.T)[one - low, other]
    slices = [slice(at, at + PAIRS) for at in range(0, len(one), PAIRS)]
    return np.concatenate([np.einsum("ij,ij->i", left[one[s]], right[other[s]]) for s in slices])


def near_pairs(vectors: np.ndarray, packed: np.ndarray, factors: np.ndarray, one: np.ndarray, other: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Those of the given pairs that have a cosine of at least ``least``."""
    size = vectors.shape[1]
    corners = (np.unpackbits(packed.view(np.uint8), axis=1, count=size) * np.float32(2) - 1) / np.float32(math.sqrt(size))
    turned = (vectors @ rotation(size, 0)).astype(np.float32)
    errors = np.sqrt(np.maximum(1 - factors**2, 0)) / factors / math.sqrt(max(size - 1, 1))
    near = products(corners, turned, one, other) / factors[one] >= least - ERRORS * errors[one] - 1e-5
    one, other = one[near], other[near]
    exact = products(vectors, vectors, one, other) >= least
    return one[exact], other[exact]


def unpacked(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, bool]:
    """Codes of a group, its members' keys in earlier groups, and whether only
    pairs across two parts are wanted."""
    packed = np.stack([np.frombuffer(c, np.uint64) for c in group["code"]])
    keys = np.stack([np.frombuffer(k, np.int64) for k in group["keys"]])
    table, low, high = (int(group[c].iloc[0]) for c in ("group", "low", "high"))
    return packed, keys[:, :table], low != high


def with_close_codes(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """The members of a group whose code is close to another one's."""
    packed, keys, across = unpacked(group)
    part, found = group["part"].to_numpy(), np.zeros(len(group), bool)
    most = most_different_bits(int(group["size"].iloc[0]), least)
    for start in range(0, len(group), ROWS):
        for side in close_codes(packed, keys, part, start, most, across):
            found[side] = True
    return group.loc[found, PLACE]


def search_group(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Numbers of near vectors (``id, n``) and links that connect them
    (``id, other``)."""
    group = group.sort_values("id")
    packed, keys, across = unpacked(group)
    ids, weights, part, factors = (group[c].to_numpy() for c in ("id", "copies", "part", "factor"))
    vectors = unit(np.stack(group["vector"].to_numpy()).astype(np.float64))
    most = most_different_bits(vectors.shape[1], least)
    counts, labels, links = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
    for start in range(0, len(ids), ROWS):
        one, other = close_codes(packed, keys, part, start, most, across)
        one, other = near_pairs(vectors, packed, factors, one, other, least)
        np.add.at(counts, one, weights[other])
        np.add.at(counts, other, weights[one])
        places = np.flatnonzero(np.diff(one, prepend=-1))
        for first, near in zip(one[places], np.split(other, places[1:])):
            # One link to each component that the vector does not belong to yet.
            reached, at = np.unique(labels[near], return_index=True)
            links += [(ids[first], ids[near[k]], 0) for r, k in zip(reached, at) if r != labels[first]]
            if len(reached) > 1 or reached[0] != labels[first]:
                joined = np.append(reached, labels[first])
                labels[np.isin(labels, joined)] = joined.min()
    found = [(i, i, n) for i, n in zip(ids, counts) if n]
    return pd.DataFrame(found + links, columns=["id", "other", "n"], dtype="int64")


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95) -> DataFrame:
    """``id, n_links, component`` for every row: the number of other vectors with
    a cosine of at least ``least``, and the smallest id that links reach.

    Equal vectors are compared as one.  Vectors that are NULL, empty, zero or
    hold NULL or non-finite components link with nothing, and vectors of
    different lengths do not link.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    classes = stored(usable.groupBy("vector").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("copies")), "vector_classes")
    total = classes.count()
    bits = max(2, math.ceil(math.log2(max(total, 1) / GROUP_VECTORS + 1)))
    agree = (1 - math.acos(least) / math.pi) ** bits
    groups = math.ceil(math.log(MISSED) / math.log(1 - agree))

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, values = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        out: dict[str, list] = {"id": [], "size": [], "keys": [], "code": [], "factor": []}
        sizes = np.array([len(v) for v in values])
        for size in np.unique(sizes):
            of_size = np.flatnonzero(sizes == size)
            scaled = unit(np.array([values[i] for i in of_size]))
            packed, factors = codes(scaled)
            out["id"] += ids[of_size].tolist()
            out["size"] += [size] * len(of_size)
            out["keys"] += (group_keys(scaled, bits, groups) + (int(size) << 40)).tolist()
            out["code"] += [c.tobytes() for c in packed]
            out["factor"] += factors.tolist()
        out["packed_keys"] = [np.array(k, np.int64).tobytes() for k in out["keys"]]
        types = (pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.float64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)], list(out))

    encoded = map_texts(classes.select("leader", "vector"), encode,
                        "id bigint, size int, keys array<bigint>, code binary, factor double, packed_keys binary")
    encoded = stored(encoded, "vector_codes")
    keyed = encoded.select("id", F.posexplode("keys").alias("group", "key"))
    sizes = keyed.groupBy("group", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    fill = F.col("n") / MOST_VECTORS
    parts = F.when(fill <= 1, 1).otherwise(F.ceil(2 * fill)).cast("int")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    placed = keyed.join(sizes.select("group", "key", parts.alias("parts")), ["group", "key"]).withColumn("part", part)
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = placed.select("id", "group", "key", "part", others.alias("other"))
    placed = placed.select("id", "group", "key", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    coded = encoded.select("id", "size", "code", "factor", F.col("packed_keys").alias("keys"))
    close = placed.join(coded.drop("factor").hint("merge"), "id").groupBy("group", "key", "low", "high").applyInPandas(
        lambda g: with_close_codes(g, least), "id bigint, group int, key bigint, part int, low int, high int")
    close = stored(close, "vector_candidates")
    data = classes.withColumnRenamed("leader", "id").join(coded, "id")
    found = close.join(data, "id").groupBy("group", "key", "low", "high").applyInPandas(
        lambda g: search_group(g, least), "id bigint, other bigint, n bigint")
    found = stored(found, "vector_links")

    counts = found.where("id = other").groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(found.where("id <> other"), "id", "other")
    judged = classes.select("vector", F.col("leader").alias("id"), "copies").join(counts, "id", "left").join(components, "id", "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    whole = F.when(finite, F.col("vector"))
    return rows.withColumn("vector", whole).join(judged, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate embeddings, of which the first is kept."""
    found = near_vectors(read_table(spark, tables, "embeddings", spread=False))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
