"""Hard negatives for contrastive training, by exact integer inner products.

For an anchor and one of its positives, a hard negative is a row of another
label that scores high, but clearly below the positive.  All anchors are
compared with all rows, in cells of bounded size that are dealt over the
cluster.  A cell multiplies int64 matrices by Strassen's recursion and keeps
the best rows per anchor; such short lists can be merged in any order.

Two passes are made: which negatives fit depends on the positives' scores.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.llm.common import map_texts, stored

# Vectors are scaled by this and rounded down to integers.
SCALE = 256
# Squared length of a scaled vector, at most: scores and their percentages then fit 64 bits.
MOST_SQUARED = 2.0**55
# Anchors and rows that meet in one task, at most about.
CELL_ANCHORS, CELL_ROWS = 4096, 65_536
# Anchors multiplied at a time within a cell.
TILE = 256
# Matrices with a side up to this are multiplied directly.
LEAF = 32
LOWEST = np.iinfo(np.int64).min


def multiply_directly(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b``: in doubles where they hold every partial sum exactly."""
    if a.size and b.size and a.shape[1] * float(np.abs(a).max()) * float(np.abs(b).max()) < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of int64 matrices by Strassen's seven products of halves; odd
    sides are padded with zeros."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return multiply_directly(a, b)
    if m % 2 or k % 2 or n % 2:
        a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    h, i, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:h, :i], a[:h, i:], a[h:, :i], a[h:, i:]
    b11, b12, b21, b22 = b[:i, :j], b[:i, j:], b[i:, :j], b[i:, j:]
    p1, p2, p3 = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11), multiply(a11, b12 - b22)
    p4, p5 = multiply(a22, b21 - b11), multiply(a11 + a12, b22)
    p6, p7 = multiply(a21 - a11, b11 + b12), multiply(a12 - a22, b21 + b22)
    product = np.empty((2 * h, 2 * j), np.int64)
    product[:h, :j], product[:h, j:] = p1 + p4 - p5 + p7, p3 + p5
    product[h:, :j], product[h:, j:] = p2 + p4, p1 - p2 + p3 + p6
    return product[:m, :n]


def best_places(scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores above ``LOWEST``, highest first;
    ties go to the earlier place."""
    if len(scores) > most:
        least = np.partition(scores, -most)[-most]
        above = np.flatnonzero(scores > least)
        places = np.concatenate([above, np.flatnonzero(scores == least)[: most - len(above)]])
    else:
        places = np.arange(len(scores))
    places = places[scores[places] > LOWEST]
    return places[np.lexsort((places, -scores[places]))]


def matrix(vectors: pd.Series) -> np.ndarray:
    """Encoded vectors as rows of a matrix; shorter ones are padded with zeros."""
    size = max(map(len, vectors), default=0)
    return np.frombuffer(b"".join(v.ljust(size, b"\0") for v in vectors), "<i4").reshape(len(vectors), size // 4).astype(np.int64)


def scored_tiles(group: pd.DataFrame):
    """The rows of a cell by ascending id, and per anchor its own row and its
    scores with all of them."""
    anchors, rows = group[group["anchor"]], group[~group["anchor"]].sort_values(["id", "row"])
    both = matrix(pd.concat([anchors["vector"], rows["vector"]]))
    left, right = both[: len(anchors)], np.ascontiguousarray(both[len(anchors) :].T)
    return rows, (
        (anchor, scores)
        for start in range(0, len(anchors), TILE)
        for anchor, scores in zip(anchors.iloc[start : start + TILE].itertuples(), multiply(left[start : start + TILE], right))
    )


def encode_vectors(vectors: DataFrame, is_anchor: Column, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, is_anchor, vector, row`` of the rows that take part."""
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.col(vector_col).cast("array<double>").alias("vector"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & whole)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        scaled = [np.floor(SCALE * np.array(v, np.float64)) for v in batch.column(3).to_pylist()]
        fits = pa.array([bool(v @ v < MOST_SQUARED) for v in scaled], pa.bool_())
        data = pa.array([v.astype("<i4").tobytes() if ok else None for v, ok in zip(scaled, fits.to_pylist())], pa.binary())
        return pa.RecordBatch.from_arrays([*batch.columns[:3], data], ["id", "label", "is_anchor", "vector"]).filter(fits)

    encoded = map_texts(rows, encode, "id bigint, label bigint, is_anchor boolean, vector binary")
    return stored(encoded.withColumn("row", F.monotonically_increasing_id()), "scaled_vectors")


def best_of(found: DataFrame, group: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    The rows for which ``is_anchor`` holds are the anchors.  An anchor's
    positives are the ``positives`` other rows of its label that score highest.
    For each of them, the ``negatives`` highest-scoring rows of other labels are
    returned whose score is ``least_percent`` to ``most_percent`` of the
    positive's.  Ties go to the smaller id.

    Rows without an id, a label or a vector, with a NULL or non-finite component
    or a vector longer than 740,000 take no part.  Rows that repeat an id count
    each by itself.  Shorter vectors are compared as if padded with zeros.
    """
    rows = encode_vectors(vectors, is_anchor, id_col, vector_col, label_col)
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    anchor_cells = max(1, math.ceil(size.anchors / CELL_ANCHORS))
    spark = rows.sparkSession
    row_cells = max(math.ceil(size.rows / CELL_ROWS), 4 * spark.sparkContext.defaultParallelism)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)

    def cells(anchors: DataFrame) -> DataFrame:
        """Every anchor beside every row, grouped into cells."""
        own = F.pmod(F.xxhash64("row"), F.lit(anchor_cells))
        all_cells = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        left = anchors.withColumns({"anchor": F.lit(True), "a": own.cast("int")}).withColumn("c", all_cells(row_cells))
        right = rows.drop("is_anchor").withColumns({"anchor": F.lit(False), "c": F.pmod(F.xxhash64("row"), F.lit(row_cells)).cast("int")})
        both = left.unionByName(right.withColumn("a", all_cells(anchor_cells)), allowMissingColumns=True)
        # A cell is small but takes long, so cells are not to be put together by size.
        return both.repartition(tasks, "a", "c").groupBy("a", "c")

    def find_positives(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, of_label in group.groupby("label"):  # only rows of one label are multiplied
            if of_label["anchor"].any():
                others, tiles = scored_tiles(of_label)
                ids, numbers = others["id"].to_numpy(), others["row"].to_numpy()
                for anchor, scores in tiles:
                    scores[numbers == anchor.row] = LOWEST
                    found += [(anchor.row, ids[k], numbers[k], scores[k]) for k in best_places(scores, positives)]
        return pd.DataFrame(found, columns=["anchor_row", "id", "row", "score"], dtype="int64")

    anchors = rows.where("is_anchor").drop("is_anchor")
    near = cells(anchors).applyInPandas(find_positives, "anchor_row bigint, id bigint, row bigint, score bigint")
    near = stored(best_of(near, ["anchor_row"], positives), "positives")

    def find_negatives(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        others, tiles = scored_tiles(group)
        ids, numbers, labels = (others[c].to_numpy() for c in ("id", "row", "label"))
        for anchor, scores in tiles:
            scores[labels == anchor.label] = LOWEST
            for number, score in enumerate(anchor.scores):
                least, most = -(-least_percent * int(score) // 100), most_percent * int(score) // 100
                fitting = np.where((scores >= least) & (scores <= most), scores, LOWEST)
                found += [(anchor.row, number, ids[k], numbers[k], scores[k]) for k in best_places(fitting, negatives)]
        return pd.DataFrame(found, columns=["anchor_row", "number", "id", "row", "score"], dtype="int64")

    pairs = near.groupBy("anchor_row").agg(F.array_sort(F.collect_list(F.struct("rank", "score", "id"))).alias("positives"))
    numbered = anchors.join(pairs, anchors["row"] == pairs["anchor_row"]).drop("anchor_row")
    with_scores = numbered.withColumn("scores", F.col("positives.score")).drop("positives")
    far = cells(with_scores).applyInPandas(find_negatives, "anchor_row bigint, number bigint, id bigint, row bigint, score bigint")
    positive = F.col("positives")[F.col("number").cast("int")]
    return best_of(far, ["anchor_row", "number"], negatives).join(
        numbered.select(F.col("row").alias("anchor_row"), F.col("id").alias("anchor_id"), "positives"), "anchor_row"
    ).select(
        "anchor_id", positive["id"].alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
