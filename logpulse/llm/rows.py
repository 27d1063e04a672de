"""Telling rows apart, and taking rows out of a table without moving its texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.session import checkpoint_root

#: Rows of 8-byte keys that may be sent to every executor; a larger table is joined by a shuffle.
SENT_ROWS = 1_000_000


def text_key(doc_id: str, text: str) -> Column:
    """A hash that tells rows apart by id and text; repeated rows share it."""
    return F.xxhash64(F.col(doc_id).cast("long"), F.coalesce(F.col(text), F.lit("")))


def sent_if_small(keys: DataFrame, rows: int = SENT_ROWS) -> DataFrame:
    """``keys``, marked for a broadcast join if it has ``rows`` rows at most.  Counts them first, so pass a checkpointed table."""
    return F.broadcast(keys) if keys.count() <= rows else keys


def prepare(spark: SparkSession) -> None:
    """Set the shared checkpoint folder, and Arrow batches small enough for long texts."""
    checkpoint_root(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
