"""Hard negatives against a plain version.  All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from logpulse.llm.negatives import encode, hard_negatives, intervals

SCHEMA = "vec_id long, embedding array<double>, label string, x string"


def plain(rows, anchors, positives=5, negatives=3):
    ids, labels = [r[0] for r in rows], [r[2] for r in rows]
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    out = set()
    for a in [i for i, n in enumerate(ids) if n in anchors]:
        score = (x @ x[a]).tolist()
        order = sorted(range(len(ids)), key=lambda i: (-score[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:positives]:
            band = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(ids[a], ids[p], k + 1, ids[i], score[p], score[i]) for k, i in enumerate(band[:negatives])}
    return out


def made(n: int, length: int, near: float) -> list[tuple]:
    """Vectors around a few centres, with a third of them equal."""
    draw = np.random.default_rng(n)
    centres = draw.normal(size=(6, length))
    x = centres[draw.integers(0, 6, n)] + near * draw.normal(size=(n, length))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[: n // 3] = x[0]
    ids, labels = draw.permutation(n), draw.choice(["a", "b", "c"], n)
    return [(int(i), v.tolist(), str(c), "") for i, v, c in zip(ids, x, labels)]


@pytest.mark.parametrize(("n", "length", "near", "block"), [(900, 64, 0.4, 250), (500, 100, 3.0, 10_000), (300, 3, 0.2, 100)])
def test_matches_a_plain_version(spark, n, length, near, block):
    rows = made(n, length, near)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, block=block)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, set(range(0, n, 10)))


def test_no_inner_product_leaves_its_interval():
    draw = np.random.default_rng(6)
    for length in (1, 7, 64, 130):
        x = np.floor(256 * draw.normal(size=(400, length)) * draw.choice([0, 0.01, 1, 50], (400, 1)))
        low, high = intervals(x[:90], *encode(x))
        exact = x[:90] @ x.T
        assert (low <= exact).all() and (exact <= high).all()
    assert (high - low).mean() < 1.5 * np.outer(np.linalg.norm(x[:90], axis=1), np.linalg.norm(x, axis=1)).mean()


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0], "a", ""), (1, [1.0, 0.1], "a", ""), (2, [0.8, 0.0], "b", ""), (2, [0.8, 0.0], "b", ""), (3, [0.9, 0.0], None, ""), (4, None, "b", ""), (5, [], "b", ""),
            (6, [nan, 0.0], "b", ""), (7, [None, 0.0], "b", ""), (8, [0.8], "b", ""), (None, [0.8, 0.0], "b", ""), (10, [-1.0, 0.0], "c", ""), (20, [1.0, 0.0], "c", "")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 1, 2, 65536, 52224), (0, 1, 2, 2, 65536, 52224)]
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
