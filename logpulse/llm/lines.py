"""Removal of text lines that an earlier document already has.

Every line becomes a 128-bit hash of its key.  The hashes are range-partitioned
and sorted by hash, document and position, so a line that a third of all
documents share is spread over many tasks.  Each task streams its sorted rows
and tells first occurrences from repeats.  Only where a hash continues from one
partition into the next does a task not know the first document; those rows are
settled afterwards from one or two rows per partition.

The result is a compressed bitmap of kept lines per document.  Texts are not
moved until :func:`keep_lines` applies the bitmaps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.rows import prepare, text_key

#: Stripped at both ends of a line before it is compared.
BLANKS = " \t\n\x0b\x0c\r"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: What a streamed row says: a repeat for certain, one only if an earlier partition has the line, or just where a line begins.
_REPEAT, _UNSURE, _BEGINS = 0, 1, 2


def line_keys(text: Column) -> Column:
    """The lines of ``text`` as they are compared: without blanks at the ends, A-Z lower-cased."""
    plain = F.octet_length(text) == F.length(text)  # lower() changes other letters too
    folded = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.transform(F.split(folded, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among the sorted rows of one partition, and what its neighbours must know."""
    head = begun = None  # the partition's first hash with its first document, and the current one
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, doc = (batch[c].to_numpy() for c in ("hash_a", "hash_b", "doc_id"))
        starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        first = doc[starts].copy()
        if begun is not None and begun[:2] == (a[0], b[0]):
            first[0] = begun[2]
        earliest = np.repeat(first, np.diff(np.append(starts, len(a))))
        if head is None:
            head = (a[0], b[0], doc[0])
        kind = np.where(doc > earliest, _REPEAT, -1)
        kind[(a == head[0]) & (b == head[1]) & (doc == head[2])] = _UNSURE
        begun = (a[-1], b[-1], first[-1])
        last = batch.slice(batch.num_rows - 1)
        found = np.flatnonzero(kind >= 0)
        yield pa.record_batch({c: batch[c].take(pa.array(found)) for c in batch.schema.names} | {"kind": kind[found].astype(np.int32)})
    if last is not None:
        yield pa.record_batch({c: last[c] for c in last.schema.names} | {"doc_id": pa.array([begun[2]], pa.int64()), "kind": pa.array([_BEGINS], pa.int32())})


def pack_keep(dropped: np.ndarray) -> bytes:
    """A compressed bitmap with a set bit for each kept line.  Lines after its end are kept."""
    keep = np.ones(int(dropped.max()) // 8 * 8 + 8, dtype=bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def kept_lines(text: str, keep: bytes) -> str:
    """``text`` with only the lines that the bitmap ``keep`` marks."""
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).tolist()
    return "\n".join([line for line, bit in zip(lines, bits) if bit] + lines[len(bits) :])


def line_bitmaps(docs: DataFrame, least: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Which lines to keep, for each document that has lines of a document with a smaller id.

    Lines are equal if they differ only in blanks at their ends and in the case
    of A-Z; lines of fewer than ``least`` characters never count.  Of a line that
    several documents have, the one with the smallest id keeps all its copies.
    Returns ``doc_id``, ``text_key`` (tells rows apart that repeat an id),
    ``n_dropped`` and ``keep``, a bitmap for :func:`kept_lines`.  Documents that
    lose nothing have no row, among them null and empty texts and rows without
    an id.  Rows that repeat an id count as one document.  Other columns are not
    read.  An empty table gives an empty result.
    """
    prepare(docs.sparkSession)
    rows = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc_id"), text_key(doc_id, text).alias("text_key"), F.posexplode(line_keys(F.col(text))).alias("line", "key")
    )
    hashed = rows.where(F.length("key") >= least).select(
        F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b"), "doc_id", "text_key", "line"
    ).checkpoint()  # range partitioning reads its input twice
    order = ["hash_a", "hash_b", "doc_id", "text_key", "line"]
    schema = "hash_a long, hash_b long, doc_id long, text_key long, line int, kind int"
    found = hashed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_stream, schema).checkpoint()

    edges = found.where(F.col("kind") != _REPEAT).groupBy("hash_a", "hash_b").agg(F.min("doc_id").alias("first_id"))  # two per partition at most
    unsure = found.where(F.col("kind") == _UNSURE).join(F.broadcast(edges), ["hash_a", "hash_b"]).where("doc_id > first_id")
    dropped = found.where(F.col("kind") == _REPEAT).select("doc_id", "text_key", "line").union(unsure.select("doc_id", "text_key", "line"))

    def pack(lines: pa.Array) -> pa.Array:
        return pa.array([pack_keep(np.asarray(x.values)) for x in lines], pa.binary())

    lines = dropped.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines"))
    return lines.select("doc_id", "text_key", F.size("lines").alias("n_dropped"), F.arrow_udf(pack, "binary")("lines").alias("keep"))


def keep_lines(docs: DataFrame, bitmaps: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs``, with only the lines that ``bitmaps`` keeps in its text.

    Returns ``row`` (the input row as a struct), ``text`` (null stays null),
    ``n_lines`` before dropping (a null or empty text has one) and ``n_dropped``.
    """

    def apply(texts: pa.Array, keeps: pa.Array) -> pa.Array:
        return pa.array([None if k is None else kept_lines(t, k) for t, k in zip(texts.to_pylist(), keeps.to_pylist())], pa.string())

    marked = bitmaps.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "n_dropped", "keep").checkpoint()
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).cast("long").alias("id"), text_key(doc_id, text).alias("key"))
    joined = rows.join(marked, ["id", "key"], "left")
    whole = F.col("row")[text]
    shortened = F.arrow_udf(apply, "string")(F.when(F.col("keep").isNotNull(), whole), "keep")
    return joined.select(
        "row",
        F.when(F.col("keep").isNotNull(), shortened).otherwise(whole).alias("text"),
        F.size(F.split(F.coalesce(whole, F.lit("")), "\n")).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
