"""Hard negatives: per anchor and positive, the closest rows of another label in a band below the positive.

Every vector is rotated at random and stored with one bit per dimension, and
with how far it lies along the direction that those bits stand for.  Against a
query, counting common bits then estimates the inner product.  What the bits
leave out lies at a right angle, so the Cauchy-Schwarz inequality limits the
error for certain.  Only vectors whose interval reaches what is sought are
scored, in whole numbers; the filter never costs a result.

Anchors and vectors meet in blocks, each pair of blocks in one task, and a task
returns only its best few rows per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logpulse.llm.grid import GRID, finite, matrix, on_grid
from logpulse.llm.rows import prepare

#: Vectors, or anchors, in a block.
BLOCK = 16_384

#: Anchors and vectors compared at a time, which bounds memory.
_ANCHORS, _VECTORS = 256, 2_048

#: Bits per dimension of a query.
_QUERY_BITS = 6

#: Above this, a float does not hold every whole number.
_EXACT = 2.0**53

_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


@lru_cache(maxsize=4)
def _rotation(length: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(11).normal(size=(length, length)))
    return q * np.sign(np.diag(r))


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as 64-bit words."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bits each row of ``a`` has in common with each row of ``b``."""
    return sum(np.bitwise_count(a[:, None, w] & b[None, :, w]).astype(np.int32) for w in range(a.shape[1]))


def encode(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign bits of the rotated rows, their length along the direction of the bits, and the length of the rest."""
    turned = x @ _rotation(x.shape[1])
    along = np.abs(turned).sum(axis=1) / np.sqrt(x.shape[1])
    return _words(turned > 0), along, np.sqrt(np.maximum((turned**2).sum(axis=1) - along**2, 0))


def intervals(queries: np.ndarray, codes: np.ndarray, along: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible inner product of each query with each encoded row."""
    turned = queries @ _rotation(queries.shape[1])
    low = turned.min(axis=1, keepdims=True)
    step = (turned.max(axis=1, keepdims=True) - low) / (2**_QUERY_BITS - 1)
    levels = np.rint((turned - low) / np.where(step > 0, step, 1)).astype(np.int64)
    rounded = low + step * levels
    inside = sum(_common(_words(levels >> b & 1 == 1), codes) << b for b in range(_QUERY_BITS))
    ones = np.bitwise_count(codes).sum(axis=1)
    toward = (2 * (low * ones + step * inside) - rounded.sum(axis=1, keepdims=True)) / np.sqrt(queries.shape[1])
    off = np.linalg.norm(turned - rounded, axis=1, keepdims=True)  # limits the rounding error of `toward`
    length = np.linalg.norm(turned, axis=1, keepdims=True)
    across = np.sqrt(np.maximum(length**2 - np.maximum(np.abs(toward) - off, 0) ** 2, 0))
    reach = along * off + rest * across + 1e-12 * length * (along + rest) + 1e-6
    middle = along * toward
    return middle - reach, middle + reach


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < _EXACT:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _first(scores: np.ndarray, fits: np.ndarray, count: int) -> np.ndarray:
    """Marks the ``count`` highest fitting scores of each row; of equal ones, the first."""
    scores = np.where(fits, scores, _LOWEST)
    at = max(scores.shape[1] - count, 0)
    edge = np.partition(scores, at, axis=1)[:, at : at + 1]
    above, level = scores > edge, scores == edge
    return fits & (above | level & (np.cumsum(level, axis=1) <= count - above.sum(axis=1, keepdims=True)))


def _nearest(anchors: pa.Table, rows: pa.Table, same: bool, count: int) -> pa.Table:
    """Per anchor and band, its ``count`` nearest rows of the same label, or of others, in this block.

    ``low`` and ``high`` of an anchor list its bands; of equal scores, smaller ids come first.
    """
    rows = rows.sort_by([("id", "ascending"), ("place", "ascending")])
    labels = pc.dictionary_encode(pa.chunked_array([*anchors["label"].chunks, *rows["label"].chunks]).combine_chunks()).indices.to_numpy()
    own, theirs = labels[: len(anchors)], labels[len(anchors) :]
    queries, x = matrix(anchors["x"].combine_chunks()), matrix(rows["x"].combine_chunks())
    codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(len(rows), -1)
    along, rest, place, selves = (t.to_numpy() for t in (rows["along"], rows["rest"], rows["place"], anchors["place"]))
    lows, highs = anchors["low"].to_pylist(), anchors["high"].to_pylist()
    most = max(map(len, lows))
    # No score fits the bands that pad a shorter list.
    low = np.array([b + [_HIGHEST] * (most - len(b)) for b in lows])
    high = np.array([b + [_LOWEST] * (most - len(b)) for b in highs])
    found = []
    for at in range(0, len(queries), _ANCHORS):
        q = np.arange(at, min(at + _ANCHORS, len(queries)))
        least = low[q].copy()  # rises as good rows are found
        for start in range(0, len(x), _VECTORS):
            r = np.arange(start, min(start + _VECTORS, len(x)))
            wanted = (own[q][:, None] == theirs[r]) == same
            if same:
                wanted &= selves[q][:, None] != place[r]
            r, wanted = r[wanted.any(axis=0)], wanted[:, wanted.any(axis=0)]
            bottom, top = intervals(queries[q], codes[r], along[r], rest[r])
            wanted &= (top >= least.min(axis=1, keepdims=True)) & (bottom <= high[q].max(axis=1, keepdims=True))
            r, wanted = r[wanted.any(axis=0)], wanted[:, wanted.any(axis=0)]
            if not len(r):
                continue
            scores = _scores(queries[q], x[r])
            for band in range(most):
                fits = wanted & (scores >= least[:, band, None]) & (scores <= high[q, band, None])
                i, j = np.nonzero(_first(scores, fits, count))
                found.append((q[i], np.full(len(i), band), r[j], scores[i, j]))
                full = np.flatnonzero(np.bincount(i, minlength=len(q)) == count)
                worst = np.full(len(q), _HIGHEST)
                np.minimum.at(worst, i, scores[i, j])
                least[full, band] = np.maximum(least[full, band], worst[full])
    q, band, r, score = (np.concatenate(c) if found else np.zeros(0, np.int64) for c in (zip(*found) if found else [()] * 4))
    order = np.lexsort((r, -score, band, q))
    q, band, r, score = q[order], band[order], r[order], score[order]
    begins = np.flatnonzero(np.append(True, (np.diff(q) != 0) | (np.diff(band) != 0))[: len(q)])
    rank = np.arange(len(q)) - np.repeat(begins, np.diff(np.append(begins, len(q))))
    q, band, r, score = (c[rank < count] for c in (q, band, r, score))
    return pa.table({"place": selves[q], "band": band.astype(np.int32), "id": rows["id"].to_numpy()[r], "score": score})


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each batch with their codes, by vector length."""
    for batch in batches:
        lengths = pc.list_value_length(batch["x"]).to_numpy()
        for length in np.unique(lengths):
            part = batch.take(pa.array(np.flatnonzero(lengths == length)))
            code, along, rest = encode(matrix(part["x"]).astype(float))
            yield pa.record_batch(
                {c: part[c] for c in part.schema.names}
                | {"length": pa.repeat(pa.scalar(int(length), pa.int32()), len(part)), "code": pa.array([c.tobytes() for c in code], pa.binary()), "along": along, "rest": rest}
            )


def _search(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], same: bool, count: int) -> DataFrame:
    """The best ``count`` rows for each ``place`` and ``band`` of the anchors, over all blocks."""
    across, down = (F.sequence(F.lit(0), F.lit(n - 1)) for n in blocks)
    left = anchors.select("*", F.pmod("place", F.lit(blocks[0])).cast("int").alias("i"), F.explode(down).alias("j"))
    right = rows.select("*", F.explode(across).alias("i"), F.pmod("place", F.lit(blocks[1])).cast("int").alias("j"))

    def nearest(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(anchors) or not len(rows):
            return pa.table({"place": pa.array([], pa.int64()), "band": pa.array([], pa.int32()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        return _nearest(anchors, rows, same, count)

    keys = ["length", "i", "j"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(nearest, "place long, band int, id long, score long")
    best = Window.partitionBy("place", "band").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    grid: int = GRID,
    block: int = BLOCK,
) -> DataFrame:
    """Triplets for contrastive training: for each anchor, its nearest rows of one label, and hard rows of other labels for each.

    ``anchors`` is a condition on the rows of ``vectors``.  Scores are inner
    products of the vectors on a grid of ``1 / grid``, exact whole numbers.  The
    positives of an anchor are its ``positives`` highest-scoring other rows of the
    same label.  For each, the negatives are the ``negatives`` highest-scoring
    rows of other labels whose score lies between ``band`` percent of the
    positive's, so rows that may be unlabelled positives are left out.  Of equal
    scores, the smaller id comes first.  There are fewer results where fewer rows
    fit, and none below a negative positive score.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id or label take
    no part, nor do null and empty vectors and those with null or non-finite
    components.  Only vectors of one length are compared.  Repeated rows count each
    time.  Other columns are not read, except by ``anchors``.  An empty table
    gives an empty result.  Scores must fit a long.
    """
    prepare(vectors.sparkSession)
    rows = vectors.where(finite(F.col(embedding)) & F.col(label).isNotNull() & F.col(vec_id).isNotNull()).select(
        F.monotonically_increasing_id().alias("place"), F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"), on_grid(F.col(embedding), grid).alias("x"),
    )
    schema = T.StructType([*rows.schema.fields]).add("length", "integer").add("code", "binary").add("along", "double").add("rest", "double")
    coded = rows.mapInArrow(_encoded, schema).checkpoint()  # fixes the row numbers
    sizes = coded.agg(F.count_if("anchor").alias("anchors"), F.count("*").alias("rows")).first()
    blocks = (max(1, -(-sizes.anchors // block)), max(1, -(-sizes.rows // block)))
    queries = coded.where("anchor").select("place", "id", "label", "x", "length")

    everything = queries.select("*", F.array(F.lit(_LOWEST + 1)).alias("low"), F.array(F.lit(_HIGHEST)).alias("high"))
    near = _search(everything, coded.drop("anchor"), blocks, True, positives)
    bands = near.groupBy("place").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    sought = queries.join(bands, "place").select(
        "*",
        F.transform("positives", lambda p: F.ceil(p.score * F.lit(band[0]).cast("decimal(3,0)") / 100).cast("long")).alias("low"),
        F.transform("positives", lambda p: F.floor(p.score * F.lit(band[1]).cast("decimal(3,0)") / 100).cast("long")).alias("high"),
    ).checkpoint()
    hard = _search(sought.drop("positives"), coded.drop("anchor"), blocks, False, negatives)
    of = sought.select("place", F.col("id").alias("anchor_id"), F.posexplode("positives").alias("band", "positive"))
    return hard.join(of, ["place", "band"]).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"),
    )
