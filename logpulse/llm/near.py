"""Near-duplicate documents by MinHash with one permutation.

One permutation deals the shingles of a text into slots, and empty slots copy
filled ones (optimal densification).  Texts that agree in a whole band of slots
meet in a bucket.  A bucket links its texts to its smallest document only, so
it makes a star of links and never all pairs.  Stars that touch form a candidate
group, which therefore holds every pair that met anywhere.  Inside a group the
full shingle sets decide.  Equal sets are one member of it, so a text that is
copied a million times costs as much as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.rows import prepare, sent_if_small, text_key
from logpulse.llm.shingles import band_keys, shingle_sets
from logpulse.llm.words import mix
from logpulse.operators.components import components

#: Shingles that one task compares at a time.  Larger candidate groups are dealt out in blocks.
GROUP_SHINGLES = 4 << 20

#: Posting entries counted at a time, which bounds memory.
_STEP = 4 << 20


def _digest(hashes: np.ndarray, bounds: np.ndarray, salt: int) -> np.ndarray:
    """One value per set that depends on all its members."""
    total = np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(salt)), dtype=np.uint64))
    return mix(total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Per document: size and digest of its shingle set, and its band keys."""
    for batch in batches:
        for sets in shingle_sets(batch["text"], size):
            n = np.diff(sets.bounds)
            keys = band_keys(sets)
            ends = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
            yield pa.record_batch({
                "doc_id": batch["doc_id"].slice(sets.first, len(n)),
                "text_key": batch["text_key"].slice(sets.first, len(n)),
                "n_shingles": n,
                "set_a": _digest(sets.hashes, sets.bounds, 1),
                "set_b": _digest(sets.hashes, sets.bounds, 2),
                "bands": pa.ListArray.from_arrays(ends, keys.ravel()),
            })


def _gather(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The shingle sets themselves, as binaries."""
    for batch in batches:
        for sets in shingle_sets(batch["text"], size):
            n = len(sets.bounds) - 1
            ends = (sets.bounds * 8).astype(np.int32)
            data = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(sets.hashes)])
            rest = {c: batch[c].slice(sets.first, n) for c in ("doc_id", "group", "part")}
            yield pa.record_batch(rest | {"shingles": data})


class _Postings:
    """Which of some sets hold each shingle."""

    def __init__(self, of: np.ndarray, value: np.ndarray, bounds: np.ndarray, values: int):
        size = np.diff(bounds)[of]
        places = np.arange(size.sum()) + np.repeat(bounds[of] - np.cumsum(size) + size, size)
        held = value[places]
        self.of = of
        self.owner = np.repeat(np.arange(len(of)), size)[np.argsort(held, kind="stable")]
        self.times = np.bincount(held, minlength=values)
        self.start = np.cumsum(self.times) - self.times

    def _owners(self, shingles: np.ndarray) -> np.ndarray:
        many = self.times[shingles]
        return self.owner[np.arange(many.sum()) + np.repeat(self.start[shingles] - np.cumsum(many) + many, many)]

    def common(self, mine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sets that share shingles with ``mine``, and how many."""
        reach = np.cumsum(self.times[mine])
        if reach[-1] * 8 < len(self.of):
            found, count = np.unique(self._owners(mine), return_counts=True)
            return self.of[found], count
        total, at = np.zeros(len(self.of), np.int64), 0
        while at < len(mine):
            to = max(at + 1, int(np.searchsorted(reach, (reach[at - 1] if at else 0) + _STEP, side="right")))
            total += np.bincount(self._owners(mine[at:to]), minlength=len(total))
            at = to
        found = np.flatnonzero(total)
        return self.of[found], total[found]


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its connected component, by exact similarity.

    A set is only compared with those that have no component yet, so a crowd of
    near copies is settled about as fast as it is read.
    """
    size = np.array([len(s) for s in sets])
    bounds = np.append(0, np.cumsum(size))
    values, value = np.unique(np.concatenate(sets), return_inverse=True)
    root = np.full(len(sets), -1)
    open_, settled = _Postings(np.arange(len(sets)), value, bounds, len(values)), 0
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed], settled, waiting = seed, settled + 1, [seed]
        while waiting:
            if settled * 2 > len(open_.of):
                open_, settled = _Postings(np.flatnonzero(root < 0), value, bounds, len(values)), 0
            i = waiting.pop()
            other, common = open_.common(value[bounds[i] : bounds[i + 1]])
            near = other[(root[other] < 0) & (100 * common >= percent * (size[other] + size[i] - common))]
            root[near] = seed
            settled += len(near)
            waiting += near.tolist()
    return root


def _confirm(members: pa.Table, percent: int) -> pa.Table:
    """Links of each candidate group in the table: every document to one of its component."""
    members = members.sort_by([("group", "ascending"), ("doc_id", "ascending")])
    group, ids = members["group"].to_numpy(), members["doc_id"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in members["shingles"]]
    cuts = np.flatnonzero(np.diff(group)) + 1
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at, to in zip(np.append(0, cuts), np.append(cuts, len(group))):
        if to - at > 1:
            a.append(ids[at:to])
            b.append(ids[at + _linked(sets[at:to], percent)])
    a, b = np.concatenate(a), np.concatenate(b)
    return pa.table({"a": a[a != b], "b": b[a != b]})


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 85, group_shingles: int = GROUP_SHINGLES, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``percent`` of their union or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct
    ``size``-word shingles, A-Z lower-cased), ``component_id`` (the smallest id
    reachable by links, itself included), ``kept`` (it is that document) and
    ``text_key`` (a hash of id and text).  A
    text with fewer words counts as one shingle.  A null, empty or blank text
    links with nothing, and so does a row without an id, whose component is
    null and which is kept.  Rows that repeat an id are grouped by their texts.
    Other columns are not read.  An empty table gives an empty result.

    Two documents at the threshold miss each other in all 32 bands with a
    probability below one in ten million.
    """
    prepare(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_key(doc_id, text).alias("text_key"), F.col(text).alias("text"))
    signed = texts.mapInArrow(lambda b: _sign(b, size), "doc_id long, text_key long, n_shingles long, set_a long, set_b long, bands array<long>").checkpoint()

    linkable = signed.where("doc_id is not null and n_shingles > 0")
    sets = linkable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    met = sets.select("first_id", F.explode("bands").alias("band"))
    stars = met.groupBy("band").agg(F.min("first_id").alias("centre"), F.count("*").alias("n")).where("n > 1").checkpoint()
    groups = components(met.join(stars, "band").select(F.col("first_id").alias("a"), F.col("centre").alias("b")))

    sized = sets.select(F.col("first_id").alias("node"), "n").join(groups, "node")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n") / group_shingles).alias("blocks"))
    members = groups.join(blocks, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("group"), "blocks")
    # A group that fits is compared whole, beside others; of a larger one, every two blocks meet in a task.
    spread = max(1, int((sized.agg(F.sum("n")).first()[0] or 0) / group_shingles * 4)) * 16
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda j: F.struct(F.least(j, block).alias("i"), F.greatest(j, block).alias("j")))
    parts = F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("group"), F.lit(spread)))).otherwise(
        F.transform(F.filter(pairs, lambda p: (p.i != p.j)), lambda p: F.xxhash64("group", p.i, p.j))
    )
    gathered = texts.join(members, "doc_id").select("doc_id", "text", "group", parts.alias("parts")).select("doc_id", "text", "group", F.explode("parts").alias("part"))
    links = (
        gathered.mapInArrow(lambda b: _gather(b, size), "doc_id long, group long, part long, shingles binary")
        .groupBy("part").applyInArrow(lambda t: _confirm(t, percent), "a long, b long")
    )
    found = components(links)

    first = sets.select("set_a", "set_b", "first_id").checkpoint()  # Spark can then split the join for a text copied very often
    labelled = signed.drop("bands").join(first, ["set_a", "set_b"], "left").join(found, F.col("first_id") == F.col("node"), "left")
    component = F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id"))).otherwise(F.col("doc_id"))
    return labelled.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"), "text_key"
    )


def without_copies(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, unchanged; of a repeated row, one copy."""
    found = near_duplicates(docs, size, percent, doc_id=doc_id, text=text)
    marked = found.groupBy("text_key").agg(F.min("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1").checkpoint()
    rows = docs.select(F.struct("*").alias("row"), text_key(doc_id, text).alias("text_key"))
    single = rows.join(sent_if_small(marked), "text_key", "left_anti")
    repeated = rows.join(sent_if_small(marked.where("kept")), "text_key", "left_semi").dropDuplicates(["text_key"])
    return single.union(repeated).select(*[F.col("row")[c].alias(c) for c in docs.columns])
