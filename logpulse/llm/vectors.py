"""Near-duplicate vectors through a pruned neighbour graph.

Each vector joins the shards of its nearest cluster centres, so shards overlap.
Inside a shard it is tied to near vectors in different directions (robust
pruning): a few edges, even in a dense crowd.  A large shard is cut into blocks,
and every two blocks meet, so its size loses no edge.  The edges of all shards
united form one flat graph.  The search widens along them, for all vectors at
once, until no near vector is left outside.  That gives regions, and links are
only sought within one: its members are compared exactly, in blocks, so each
pair meets once and a task returns sums and a tree of links, never all pairs.

An audit compares some vectors with all others.  Where links were missed, the
graph is built again with shards that overlap more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.grid import finite, matrix
from logpulse.llm.rows import prepare, sent_if_small
from logpulse.operators.components import components

#: Vectors that place the cluster centres, vectors per shard on average, and centres on each of two levels at most.
SAMPLE = 20_000
SHARD = 4_000
CENTRES = 1_024

#: Vectors in a block at most, about; a task compares two blocks.
BLOCK = 8_192

#: Vectors that the audit compares with all others, and the share of their links that must be found.
AUDITED = 2_000
RECALL = 0.98

_STEP = 512


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = matrix(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, clusters: int, rounds: int = 8) -> np.ndarray:
    """Points that stand for ``clusters`` regions of the sample (k-means)."""
    draw = np.random.default_rng(5)
    centres = sample[draw.choice(len(sample), min(clusters, len(sample)), replace=False)]
    for _ in range(rounds):
        near = _nearest(sample, centres, 1)[:, 0]
        size = np.bincount(near, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, near, sample)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` nearest centres of each point, nearest first."""
    away = (centres**2).sum(axis=1) - 2 * (points @ centres.T)
    return np.argsort(away, axis=1, kind="stable")[:, :count]


def shards_of(points: np.ndarray, levels: tuple[np.ndarray, np.ndarray], overlap: int) -> list[list[int]]:
    """The shards of each point: its ``overlap`` nearest centres, each with the nearest of what is left on the second level."""
    first, second = levels
    near = _nearest(points, first, overlap)
    found = [near[:, [i]] * len(second) + _nearest(points - first[near[:, i]], second, overlap) for i in range(near.shape[1])]
    return np.concatenate(found, axis=1).tolist()


def prune(near: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each row of ``near`` to unit vectors in range, as positions of both.

    ``near`` has the cosine to every vector, or -3 where it is out of range.  The
    nearest one gets an edge, and those that are nearer to it than to the row need
    none; then the nearest of the rest, and so on.  What was connected by pairs in
    range stays connected by edges.
    """
    row, left = np.arange(len(near)), near.copy()
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while True:
        nearest = left.argmax(axis=1)
        live = left[np.arange(len(left)), nearest] > -2
        if not live.any():
            return np.concatenate(a), np.concatenate(b)
        row, nearest, near, left = row[live], nearest[live], near[live], left[live]
        a.append(row)
        b.append(nearest)
        left[vectors[nearest] @ vectors.T >= near] = -3
        left[np.arange(len(left)), nearest] = -3


def _tie(part: pa.Table, least: float) -> pa.Table:
    """The edges between blocks ``i`` and ``j`` of a shard, from vectors to others within range."""
    ids, block = part["vec_id"].to_numpy(), part["block"].to_numpy()
    i, j = part["i"][0].as_py(), part["j"][0].as_py()
    vectors = _unit(part["embedding"]).astype(np.float32)  # edges only lead the way
    first, second = np.flatnonzero(block == i), np.flatnonzero(block == j)
    facing = vectors[second]
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(first), _STEP):
        rows = first[at : at + _STEP]
        near = vectors[rows] @ facing.T
        if i == j:
            near[np.arange(len(rows)), np.arange(at, at + len(rows))] = -3
        near[near < least - 1e-5] = -3
        row, other = prune(near, facing)
        a.append(ids[rows[row]])
        b.append(ids[second[other]])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def _compare(part: pa.Table, least: float) -> pa.Table:
    """Per vector with links between blocks ``i`` and ``j`` of a region: how many rows it meets, and one that stands for all it is connected to."""
    part = part.sort_by("region")
    region = part["region"].to_numpy()
    cuts = np.flatnonzero(np.diff(region)) + 1
    found = [_compare_region(part.slice(at, to - at), least) for at, to in zip(np.append(0, cuts), np.append(cuts, len(region)))]
    return pa.concat_tables(found)


def _compare_region(part: pa.Table, least: float) -> pa.Table:
    ids, copies, block = (part[c].to_numpy() for c in ("vec_id", "copies", "block"))
    i, j = part["i"][0].as_py(), part["j"][0].as_py()
    vectors = _unit(part["embedding"])
    first, second = np.flatnonzero(block == i), np.flatnonzero(block == j)
    others, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    facing = vectors[second].T
    for at in range(0, len(first), _STEP):
        rows = first[at : at + _STEP]
        near = vectors[rows] @ facing >= least
        if i == j:
            near[np.arange(len(rows)), np.arange(at, at + len(rows))] = False
        else:
            others[second] += copies[rows] @ near
        others[rows] += near @ copies[second]
        for row in np.flatnonzero(near.any(axis=1)):
            met, own = root[second[near[row]]], root[rows[row]]
            if (met != own).any():
                root[np.isin(root, met)] = own
    linked = others > 0
    return pa.table({"a": ids[linked], "b": ids[root[linked]], "others": others[linked]})


def _graph(equal: DataFrame, levels: dict[int, tuple[np.ndarray, np.ndarray]], overlap: int, least: float) -> DataFrame:
    """The united edges of all shards."""

    def dealt(column: pa.Array) -> pa.Array:
        lengths = np.diff(column.offsets.to_numpy())
        out: list[list[int]] = [[]] * len(column)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            for row, shards in zip(rows, shards_of(_unit(column.take(pa.array(rows))), levels[length], overlap)):
                out[row] = shards
        return pa.array(out, pa.list_(pa.int32()))

    keys = ["label", "length", "shard"]
    spread = equal.select("label", "length", "vec_id", "embedding", F.explode(F.arrow_udf(dealt, "array<int>")("embedding")).alias("shard"))
    sizes = spread.groupBy(*keys).agg(F.ceil(F.count("*") / (2 * SHARD)).alias("blocks")).where("blocks > 1").checkpoint()
    placed = spread.join(sent_if_small(sizes), keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    return _facing(placed).groupBy(*keys, "i", "j").applyInArrow(lambda t: _tie(t, least), "a long, b long").distinct()


def _facing(rows: DataFrame) -> DataFrame:
    """Rows dealt to ``blocks`` blocks, each repeated so that every two blocks ``i`` and ``j`` meet."""
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    facing = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    parts = rows.select("*", block.alias("block"), facing.alias("facing"))
    return parts.select("*", F.least("block", "facing").alias("i"), F.greatest("block", "facing").alias("j"))


def _links(equal: DataFrame, regions: DataFrame, least: float) -> DataFrame:
    """Exact links within regions."""
    blocks = regions.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).checkpoint()
    members = regions.join(sent_if_small(blocks), "component").select(F.col("node").alias("vec_id"), F.col("component").alias("region"), "blocks").checkpoint()
    # Small regions share tasks; of a large one, every two blocks meet in one.
    tasks = max(16, members.count() // BLOCK * 4)
    parts = _facing(equal.join(members, "vec_id").select("vec_id", "embedding", "copies", "region", "blocks"))
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("region"), F.lit(tasks))).otherwise(F.xxhash64("region", "i", "j"))
    return parts.withColumn("task", task).groupBy("task").applyInArrow(lambda t: _compare(t, least), "a long, b long, others long")


def audit(equal: DataFrame, found: DataFrame, least: float, audited: int = AUDITED) -> float:
    """Share of the links of ``audited`` vectors that ``found`` (``a``, ``others``) has; 1 if they have none."""
    sample = equal.orderBy(F.xxhash64("vec_id", F.lit(3))).limit(audited).join(found.withColumnRenamed("a", "vec_id"), "vec_id", "left").toArrow()
    if not len(sample):
        return 1.0
    labels, lengths = sample["label"].to_pylist(), sample["length"].to_pylist()
    groups = {key: np.flatnonzero([k == key for k in zip(labels, lengths)]) for key in set(zip(labels, lengths))}
    queries = {key: _unit(sample["embedding"].take(pa.array(rows))) for key, rows in groups.items()}

    def count(batches):
        total = 0
        for batch in batches:
            copies, keys = batch["copies"].to_numpy(), list(zip(batch["label"].to_pylist(), batch["length"].to_pylist()))
            for key in set(keys) & set(queries):
                rows = np.flatnonzero([k == key for k in keys])
                total += int(((queries[key] @ _unit(batch["embedding"].take(pa.array(rows))).T >= least) @ copies[rows]).sum())
        yield pa.record_batch({"n": pa.array([total], pa.int64())})

    every = equal.select("label", "length", "embedding", "copies").mapInArrow(count, "n long").agg(F.sum("n")).first()[0]
    true = every - sum(sample["copies"].to_pylist())  # each sampled vector also met itself and its copies
    return sum(n or 0 for n in sample["others"].to_pylist()) / true if true > 0 else 1.0


def near_vectors(vectors: DataFrame, least: float = 0.93, shard: int = SHARD, overlap: int = 2, recall: float = RECALL) -> DataFrame:
    """Vectors of equal label whose cosine is ``least`` or more, for rows of ``vec_id``, ``embedding`` and ``label``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable, itself included) and
    ``kept`` (it is that row).  Rows with a null label, or whose vector is null,
    zero, empty or holds null or non-finite numbers, link with nothing; so does
    a row without an id, whose component is null.  Equal vectors are compared
    once.  Only vectors of one length are compared.  No link is below ``least``;
    at least ``recall`` of the links of a sample are found, or else the graph is
    built again with more ``overlap``.
    """
    prepare(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    equal = rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    equal = equal.withColumn("length", F.size("embedding")).checkpoint()

    levels = {}
    for length, most in equal.groupBy("length", "label").count().groupBy("length").agg(F.max("count")).collect():
        sample = _unit(equal.where(F.col("length") == length).orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()["embedding"])
        wanted = -(-most // shard)
        first = fit_centres(sample, min(wanted, CENTRES))
        left = sample - first[_nearest(sample, first, 1)[:, 0]]
        levels[length] = (first, fit_centres(left, min(-(-wanted // CENTRES), CENTRES)))
    widest = max((len(first) for first, _ in levels.values()), default=1)
    while True:
        regions = components(_graph(equal, levels, overlap, least))
        links = _links(equal, regions, least).checkpoint()
        others = links.groupBy("a").agg(F.sum("others").alias("others")).checkpoint()
        if overlap >= widest or audit(equal, others, least) >= recall:
            break
        overlap *= 2

    found = components(links.select("a", "b"))
    first = equal.select("label", "embedding", F.col("vec_id").alias("first_id"), "copies")
    of = rows.join(first, ["label", "embedding"], "left").join(others, F.col("first_id") == F.col("a"), "left").join(found, F.col("first_id") == F.col("node"), "left")
    linked = F.col("usable") & F.col("first_id").isNotNull()
    component = F.when(linked, F.coalesce("component", "first_id")).otherwise(F.col("vec_id"))
    return of.select(
        "vec_id", F.when(linked, F.col("copies") - 1 + F.coalesce("others", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
