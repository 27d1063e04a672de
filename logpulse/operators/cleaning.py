"""Cleaning passes: severity reconciliation, message fill, latency clamp.

Each pass changes one column and keeps every row, repeats included.  All are
idempotent, so the combined pass can be rerun safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions.status import clean_latency_value, status_class

#: Text for empty messages whose status class has no catalogue entry.
FALLBACK_MESSAGE = "request processed"


def _replace(df: DataFrame, name: str, value) -> DataFrame:
    cols = [value.alias(name) if c == name else F.col(c) for c in df.columns]
    return df.select(*cols)


def normalized_level(level=None, status=None):
    """Class 5 is 'ERROR'; class 4 logged exactly as 'INFO' is 'WARN'."""
    level = F.col("level") if level is None else level
    cls = status_class(status)
    return F.when(cls == 5, F.lit("ERROR")).when((cls == 4) & (level == "INFO"), F.lit("WARN")).otherwise(level)


def normalize_level(df: DataFrame) -> DataFrame:
    """Reconcile severity with HTTP status; nothing is downgraded."""
    return _replace(df, "level", normalized_level())


def first_messages(status_messages: DataFrame) -> DataFrame:
    """(status_class, fill_message): the lowest-position text of each class."""
    return status_messages.groupBy("status_class").agg(
        F.min_by("message", "position").alias("fill_message")
    )


def fill_messages(df: DataFrame, status_messages: DataFrame) -> DataFrame:
    """Fill null or '' messages with their status class's first text.

    The catalogue is reduced to one row per class before the join, so the
    join never multiplies log rows; it is tiny and Spark broadcasts it.
    """
    catalogue = first_messages(status_messages)
    keyed = df.withColumn("_cls", status_class())
    joined = keyed.join(catalogue, keyed["_cls"] == catalogue["status_class"], "left")
    empty = F.col("message").isNull() | (F.col("message") == "")
    filled = F.when(empty, F.coalesce(F.col("fill_message"), F.lit(FALLBACK_MESSAGE))).otherwise(
        F.col("message")
    )
    return joined.select(*[filled.alias(c) if c == "message" else F.col(c) for c in df.columns])


def clean_latency(df: DataFrame, floor: float = 1.0) -> DataFrame:
    """Clamp latency to ``floor`` and round to 2 decimals (ties to even)."""
    return _replace(df, "latency_ms", clean_latency_value(F.col("latency_ms"), floor))


def clean_logs(df: DataFrame, status_messages: DataFrame, floor: float = 1.0) -> DataFrame:
    """One pass: reconcile levels, fill empty messages, clamp latencies."""
    return clean_latency(fill_messages(normalize_level(df), status_messages), floor)



# --- reference SQL (DuckDB), used by the tests ------------------------------

_CLASS = "CAST(floor(status_code / 100.0) AS INTEGER)"
_LEVEL = f"CASE WHEN {_CLASS} = 5 THEN 'ERROR' WHEN {_CLASS} = 4 AND level = 'INFO' THEN 'WARN' ELSE level END"
_LATENCY = (
    "CAST(CASE WHEN latency_ms IS NULL THEN NULL "
    "ELSE round_even(greatest(CAST(latency_ms AS DOUBLE), 1.0), 2) END AS FLOAT)"
)
_FILL = f"""
LEFT JOIN (SELECT status_class, arg_min(message, position) AS fill FROM status_messages GROUP BY 1) c
  ON c.status_class = {_CLASS.replace('status_code', 'l.status_code')}
"""
_MESSAGE = "CASE WHEN l.message IS NULL OR l.message = '' THEN coalesce(c.fill, 'request processed') ELSE l.message END"

#: Logs with severity reconciled to the status class.
NORMALIZE_LEVEL_SQL = f"""
SELECT event_time, ingested_at, service, {_LEVEL} AS level, status_code, latency_ms, message, host, trace_id
FROM logs
"""

#: Logs with empty messages filled from the status catalogue.
FILL_MESSAGES_SQL = f"""
SELECT l.event_time, l.ingested_at, l.service, l.level, l.status_code, l.latency_ms, {_MESSAGE} AS message,
       l.host, l.trace_id
FROM logs l {_FILL}
"""

#: Logs with latency clamped to 1.0 and rounded to 2 decimals.
CLEAN_LATENCY_SQL = f"""
SELECT event_time, ingested_at, service, level, status_code, {_LATENCY} AS latency_ms, message, host, trace_id
FROM logs
"""

#: All three cleaning passes together.
CLEAN_LOGS_SQL = f"""
SELECT l.event_time, l.ingested_at, l.service,
       {_LEVEL.replace('status_code', 'l.status_code').replace('level', 'l.level')} AS level,
       l.status_code, {_LATENCY.replace('latency_ms', 'l.latency_ms')} AS latency_ms, {_MESSAGE} AS message,
       l.host, l.trace_id
FROM logs l {_FILL}
"""
