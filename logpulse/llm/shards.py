"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a key that keeps equal texts together.  Counting the
exact bytes below candidate boundaries, in finer and finer steps around each
wanted one, finds the keys that split the order evenly.  Then the rows are
exchanged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.rows import prepare

#: Bits of the key that one count resolves.
STEP_BITS = 12

#: A boundary is good enough if its bytes differ from the wanted ones by this share of a shard.
TOLERANCE = 0.001

#: Bytes of text numbered by one task.
SLICE_BYTES = 64 << 20


def _above(key: str, bits: int) -> Column:
    """The first ``bits`` bits of ``key``."""
    return F.shiftrightunsigned(key, 64 - bits)


def split_keys(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """``shards - 1`` ascending boundaries over the unsigned 64-bit ``key`` that divide ``size`` evenly.

    A row belongs to the shard given by how many boundaries its key reaches.
    Each round sends at most 4,096 sums per boundary to the driver.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    wanted = {i: total * i / shards for i in range(1, shards)}
    found = {i: 0 for i in wanted}
    slack = max(1.0, total / shards * tolerance)
    inside: dict[int, tuple[int, int]] = {i: (0, 0) for i in wanted}  # the bin that holds the boundary, and the bytes below it
    bits = 0
    while inside and total:
        before, bits = bits, min(64, bits + STEP_BITS)
        rows = keys.where(_above("key", before).isin({b for b, _ in inside.values()})) if before else keys
        sums = sorted((r.bin & ((1 << bits) - 1), r.bytes) for r in rows.groupBy(_above("key", bits).alias("bin")).agg(F.sum("size").alias("bytes")).collect())
        for i, (parent, below) in list(inside.items()):
            for bin_, size in sums:
                if bin_ >> (bits - before) != parent:
                    continue
                if below + size > wanted[i]:
                    break
                below += size
            low = below <= wanted[i] and wanted[i] - below <= below + size - wanted[i]
            found[i] = (bin_ if low or bits == 64 else bin_ + 1) << (64 - bits)
            if min(wanted[i] - below, below + size - wanted[i]) <= slack or bits == 64:
                del inside[i]
            else:
                inside[i] = (bin_, below)
    return sorted(found.values())


def shard_documents(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    A row's size is the UTF-8 bytes of its text plus one; a null text has none.
    Equal texts share a shard, except where a group is so large that a boundary
    must cut it to keep the shards even.  Rows that repeat both id and text
    stay together.  Columns of ``docs`` that have the new names are replaced.
    """
    prepare(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    key = F.shiftleft(_above_hash(F.xxhash64(whole)), 32).bitwiseOR(_above_hash(F.xxhash64(F.col(doc_id), F.lit(1))))
    size = (F.octet_length(whole) + 1).cast("long")
    keys = docs.select(key.alias("key"), size.alias("size")).checkpoint()
    cuts = split_keys(keys, shards)

    flip = -(1 << 63)  # orders unsigned keys as signed ones
    shard = sum([F.when(F.col("_key").bitwiseXOR(F.lit(flip)) >= F.lit(c + flip), 1).otherwise(0) for c in cuts], F.lit(0)).cast("int")
    slices = int((keys.agg(F.sum("size")).first()[0] or 0) / shards / SLICE_BYTES) + 4
    own = ["size", "text_crc32", "shard", "slot"]
    rows = docs.withColumns({"_key": key, "_crc": F.crc32(whole), "_size": size}).drop(*own).withColumns({"shard": shard, "_slice": F.pmod(F.xxhash64("_key"), F.lit(slices))})
    counted = keys.withColumnRenamed("key", "_key").select(shard.alias("shard"), F.pmod(F.xxhash64("_key"), F.lit(slices)).alias("_slice"))
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.groupBy("shard", "_slice").count().select("shard", "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_slice").orderBy("_key"))
    numbered = rows.withColumn("_place", place).join(starts, ["shard", "_slice"])
    return numbered.select(
        *[c for c in docs.columns if c not in own],
        F.col("_size").alias("size"), F.col("_crc").alias("text_crc32"), "shard", (F.col("_start") + F.col("_place") - 1).alias("slot"),
    )


def _above_hash(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 32)
