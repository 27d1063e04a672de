"""Arrival stamps and the defaults of the stored table.

The stored table's columns are not nullable: missing text is '' and missing
numbers are 0.  ``ingested_at`` is the arrival time, stamped before the write
so that a replayed write stores the same stamp again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions.time import ts_literal
from logpulse.schema import EVENT_FIELDS, LOG_COLUMNS, TEXT_FIELDS


def clock(as_of=None) -> Column:
    """The arrival clock: ``as_of`` if given, else the query's current time.

    Truncated to milliseconds.  In a streaming query ``current_timestamp``
    is fixed per micro-batch, so every line of one message gets one stamp.
    """
    now = ts_literal(as_of) if as_of is not None else F.current_timestamp()
    return F.timestamp_millis(F.unix_millis(now))


def stamp_ingest(events: DataFrame, as_of=None) -> DataFrame:
    """The 8 event fields with ``ingested_at`` added as column two."""
    return events.select(
        F.col("event_time"),
        clock(as_of).alias("ingested_at"),
        *[F.col(c) for c in EVENT_FIELDS[1:]],
    )


def default_ingested_at(df: DataFrame, as_of=None) -> DataFrame:
    """Fill a missing ``ingested_at`` with the load clock; keep supplied stamps."""
    if "ingested_at" not in df.columns:
        return stamp_ingest(df, as_of)
    stamp = F.coalesce(F.col("ingested_at"), clock(as_of)).alias("ingested_at")
    return df.select(*[stamp if c == "ingested_at" else F.col(c) for c in LOG_COLUMNS])


def with_table_defaults(df: DataFrame, as_of=None) -> DataFrame:
    """Null text becomes '', null status 0, null latency 0.0, null stamp the clock."""
    filled = {name: F.coalesce(F.col(name), F.lit("")) for name in TEXT_FIELDS}
    filled["status_code"] = F.coalesce(F.col("status_code"), F.lit(0))
    filled["latency_ms"] = F.coalesce(F.col("latency_ms"), F.lit(0.0).cast("float"))
    filled["ingested_at"] = F.coalesce(F.col("ingested_at"), clock(as_of))
    filled["event_time"] = F.col("event_time")
    return df.select(*[filled[c].alias(c) for c in LOG_COLUMNS])


def split_direct_inserts(df: DataFrame, as_of=None) -> tuple[DataFrame, DataFrame]:
    """(rows to store with table defaults, rows rejected for no event_time)."""
    rows = with_table_defaults(df.where(F.col("event_time").isNotNull()), as_of)
    rejects = df.where(F.col("event_time").isNull()).withColumn("reason", F.lit("missing_event_time"))
    return rows, rejects
