"""Hard negatives against a brute-force version."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentinela.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, row string, score string, anchor string"


def brute_force(rows, every):
    good = [
        (i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v) and math.hypot(*v) < 1e5
    ]
    score = lambda a, b: sum(x * y for x, y in zip(a[1], b[1]))
    found = []
    for n, a in enumerate(good):
        if a[0] % every:
            continue
        scored = sorted((-score(a, b), b[0], b[2] == a[2]) for m, b in enumerate(good) if m != n)
        for positive, p, _ in [s for s in scored if s[2]][:5]:
            fitting = [s for s in scored if not s[2] and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            found += [(a[0], p, rank, s[1], -positive, -s[0]) for rank, s in enumerate(fitting, 1)]
    return sorted(found)


@pytest.mark.parametrize("cell_anchors,cell_rows,tile", [(4096, 65_536, 256), (3, 20, 2)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, cell_anchors, cell_rows, tile):
    for name, value in (("CELL_ANCHORS", cell_anchors), ("CELL_ROWS", cell_rows), ("TILE", tile)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(1)
    centre = rng.normal(size=(4, 40))
    rows = [(i, (centre[i % 4] + rng.normal(size=40)).tolist(), int(i % 4 if i % 5 else i % 3)) for i in range(260)]
    one = rows[10][1]
    odd = [None, [], [None, *one[1:]], [math.nan, *one[1:]], [math.inf, *one[1:]], one[:7], [0.0] * 40, one, one, [1e9] * 40]
    rows += [(500 + i, v, 1) for i, v in enumerate(odd)] + [(None, one, 1), (10, one, None), rows[20], rows[20], rows[21]]
    frame = spark.createDataFrame([(*r, "r", "s", "a") for r in rows], SCHEMA)
    got = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 10)


def test_no_vectors(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 64, 129), (131, 77, 200), (33, 33, 33)])
@pytest.mark.parametrize("most", [1 << 8, 1 << 27])
def test_products_are_exact(shape, most):
    m, k, n = shape
    rng = np.random.default_rng(2)
    a, b = rng.integers(-most, most, (m, k)), rng.integers(-most, most, (k, n))
    assert (hard_negatives.multiply(a, b) == a @ b).all()
