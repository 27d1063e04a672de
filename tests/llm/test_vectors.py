"""Vector links against brute force, and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from logpulse.llm.vectors import audit, near_vectors, prune
from logpulse.sources.tables import read_table
from tests.support import data_folder

SCHEMA = "vec_id long, embedding array<float>, label int, usable string"


def plain_links(ids, vectors, labels, least=0.93) -> dict[int, int]:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= least) & (labels[:, None] == labels[None, :])
    return dict(zip(ids.tolist(), (near.sum(axis=1) - 1).tolist()))


@pytest.mark.parametrize("shard", [4000, 60])
def test_recall(spark, shard):
    table = read_table(spark, data_folder("sf0.1"), "embeddings").toPandas()
    vectors = np.stack(table["embedding"]).astype(float)
    draw = np.random.default_rng(3)
    close = vectors[:300] + draw.normal(0, 0.25, vectors[:300].shape) * np.abs(vectors[:300]).mean()
    ids = np.arange(len(vectors) + 600)
    labels = np.concatenate([table["label"], table["label"][:300], table["label"][:300]]).astype(int)
    vectors = np.concatenate([vectors, close, vectors[:300]]).astype(np.float32)
    rows = [(int(i), v.tolist(), int(x), "") for i, v, x in zip(ids, vectors, labels)]
    got = {r.vec_id: r.n_links for r in near_vectors(spark.createDataFrame(rows, SCHEMA), shard=shard).collect()}
    want = plain_links(ids, vectors.astype(float), labels)
    assert set(got) == set(want) and sum(want.values()) >= 600
    assert all(got[i] <= want[i] for i in got)
    assert sum(got.values()) >= 0.97 * sum(want.values())


@pytest.mark.parametrize("block", [300, 8192])
def test_large_group_of_different_near_copies(spark, monkeypatch, block):
    monkeypatch.setattr("logpulse.llm.vectors.BLOCK", block)
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(6000, 64))
    vectors[:2000] = vectors[0] + draw.normal(0, 0.25, (2000, 64))
    ids, labels = np.arange(6000), np.zeros(6000, int)
    vectors = vectors.astype(np.float32)
    rows = [(int(i), v.tolist(), 0, "") for i, v in zip(ids, vectors)]
    found = near_vectors(spark.createDataFrame(rows, SCHEMA), shard=60).collect()
    want = plain_links(ids, vectors.astype(float), labels)
    assert sum(want.values()) > 1_000_000 and {r.vec_id: r.n_links for r in found} == want
    assert all(r.component_id == (0 if want[r.vec_id] else r.vec_id) for r in found)


def test_pairs_in_a_crowded_shard(spark, monkeypatch):
    monkeypatch.setattr("logpulse.llm.vectors.SHARD", 40)
    draw = np.random.default_rng(4)
    vectors = np.repeat(draw.normal(size=(300, 64)), 2, axis=0) + draw.normal(0, 0.1, (600, 64))
    rows = [(i, v.tolist(), 0, "") for i, v in enumerate(vectors)]
    found = near_vectors(spark.createDataFrame(rows, SCHEMA), shard=4000).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(i, 1, i - i % 2) for i in range(600)}


def test_pruned_edges_keep_crowds_together():
    draw = np.random.default_rng(9)
    vectors = draw.normal(size=(6, 16))[draw.integers(0, 6, 500)] + draw.normal(0, 0.3, (500, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = vectors @ vectors.T
    np.fill_diagonal(near, -3)
    near[near < 0.93] = -3
    a, b = prune(near, vectors)
    edges = np.zeros(near.shape, dtype=bool)
    edges[a, b] = edges[b, a] = True
    assert len(a) < (near > 0).sum() / 3 and (near[a, b] > 0).all()

    def reach(graph):
        seen = np.eye(len(graph), dtype=bool) | graph
        while True:
            more = (seen.astype(float) @ seen) > 0
            if (more == seen).all():
                return seen
            seen = more

    assert (reach(edges) == reach(near > 0)).all()


def test_audit_notices_missing_links(spark):
    vectors = [[1.0, 0.0], [1.0, 0.1], [1.0, 0.2], [0.0, 1.0]]
    equal = spark.createDataFrame([(i, v, 1, 2, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int, length int, copies long")
    for found, share in (([(0, 2), (1, 2), (2, 2)], 1.0), ([(0, 1), (1, 2)], 0.5), ([], 0.0)):
        assert audit(equal, spark.createDataFrame(found, "a long, others long"), 0.93) == share


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 1, "x"), (2, [2.0, 0.1], 1, "x"), (3, [1.0, 0.0], 2, "x"), (4, [1.0, 0.0], None, "x"), (5, None, 1, "x"), (6, [0.0, 0.0], 1, "x"),
            (7, [float("nan"), 1.0], 1, "x"), (8, [None, 1.0], 1, "x"), (9, [], 1, "x"), (None, [1.0, 0.0], 1, "x"), (10, [1.0, 0.0], 1, "x"), (10, [1.0, 0.0], 1, "x")]
    got = sorted(((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == [(0, 0, None, True), (1, 3, 1, True), (2, 3, 1, False), *((i, 0, i, True) for i in range(3, 10)), (10, 3, 1, False), (10, 3, 1, False)]
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    mixed = [(1, [1.0, 0.0], 1, "x"), (2, [1.0, 0.0, 0.0], 1, "x"), (3, [1.0, 0.1], 1, "x")]
    assert {r.vec_id: r.n_links for r in near_vectors(spark.createDataFrame(mixed, SCHEMA)).collect()} == {1: 1, 2: 0, 3: 1}
