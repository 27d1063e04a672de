"""Ingest lag: how long rows took from event to storage.

``ingested_at - event_time`` in whole milliseconds is pipeline lag, not the
request latency stored in ``latency_ms``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions.quantiles import quantiles
from logpulse.functions.quantiles import sql_quantile as _q
from logpulse.functions.time import lag_ms, minute_of
from logpulse.operators.metrics import SQL_MINUTE as _MINUTE

#: The ingest target of the dashboard: lag below 2 seconds.
TARGET_MS = 2000


def newest_rows(df: DataFrame, n: int = 1000) -> DataFrame:
    """The newest ``n`` rows by event time (ties: trace_id, then ingested_at).

    Sort-plus-limit plans as ``TakeOrderedAndProject``: each task keeps its
    own top ``n`` and one task merges at most ``n`` rows per input task.
    """
    return df.orderBy(
        F.col("event_time").desc(), F.col("trace_id").desc(), F.col("ingested_at").desc()
    ).limit(n)


def ingestion_latency(df: DataFrame, n: int = 1000) -> DataFrame:
    """The newest ``n`` rows with their ingest lag in ms (may be negative)."""
    top = newest_rows(df.select("event_time", "ingested_at", "trace_id"), n)
    return top.select(
        "event_time", "ingested_at", lag_ms(F.col("event_time"), F.col("ingested_at")).alias("latency_ms")
    )


def ingestion_latency_series(df: DataFrame, n: int = 1000) -> DataFrame:
    """Dashboard panel: lag of the newest ``n`` rows in ascending time order."""
    lat = ingestion_latency(df, n)
    return lat.select(
        F.col("event_time").alias("time"), F.col("latency_ms").alias("ingestion_latency_ms")
    ).orderBy("time", "ingestion_latency_ms")


def ingestion_latency_summary(df: DataFrame, n: int = 1000) -> DataFrame:
    """Median, p95 and worst lag of the newest ``n`` rows; all null when empty."""
    lat = ingestion_latency(df, n)
    return lat.agg(
        quantiles(F.col("latency_ms"), [0.5, 0.95]).alias("_q"),
        F.max("latency_ms").alias("max_ms"),
    ).select(F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), "max_ms")


def ingestion_slo(df: DataFrame, target_ms: int = TARGET_MS) -> DataFrame:
    """Per minute: rows, rows with lag >= target, and the share within target."""
    lag = lag_ms(F.col("event_time"), F.col("ingested_at"))
    agg = df.groupBy(minute_of(F.col("event_time")).alias("minute")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag >= F.lit(target_ms)).alias("breaches"),
    )
    return agg.withColumn(
        "within_target_rate",
        F.try_divide((F.col("events") - F.col("breaches")).cast("double"), F.col("events").cast("double")),
    )


def ingest_lag_1m(df: DataFrame, exact: bool = True) -> DataFrame:
    """Per minute of event time: rows, median, p95 and worst ingest lag."""
    lag = lag_ms(F.col("event_time"), F.col("ingested_at"))
    agg = df.groupBy(minute_of(F.col("event_time")).alias("minute")).agg(
        F.count(F.lit(1)).alias("events"),
        quantiles(lag, [0.5, 0.95], exact=exact).alias("_q"),
        F.max(lag).alias("max_lag_ms"),
    )
    return agg.select(
        "minute",
        "events",
        F.col("_q")[0].alias("p50_lag_ms"),
        F.col("_q")[1].alias("p95_lag_ms"),
        "max_lag_ms",
    )


# --- reference SQL (DuckDB), used by the tests ------------------------------


_LAG = "(epoch_ms(ingested_at) - epoch_ms(event_time))"

#: The newest 1000 rows with their ingest lag.
INGESTION_LATENCY_SQL = f"""
SELECT event_time, ingested_at, {_LAG} AS latency_ms
FROM logs ORDER BY event_time DESC, trace_id DESC, ingested_at DESC LIMIT 1000
"""

#: Lag of the newest 1000 rows in time order.
INGESTION_LATENCY_SERIES_SQL = f"""
SELECT event_time AS time, latency_ms AS ingestion_latency_ms FROM ({INGESTION_LATENCY_SQL})
ORDER BY time
"""

#: Median, p95 and worst lag of the newest 1000 rows.
INGESTION_LATENCY_SUMMARY_SQL = f"""
SELECT {_q('v', 'n', 0.5)} AS p50_ms, {_q('v', 'n', 0.95)} AS p95_ms, max_ms
FROM (
  SELECT list_sort(list(CAST(latency_ms AS DOUBLE))) AS v, count(*) AS n, max(latency_ms) AS max_ms
  FROM ({INGESTION_LATENCY_SQL})
)
"""

#: Per minute: rows, breaches of the 2 s target, share within it.
INGESTION_SLO_SQL = f"""
SELECT minute, events, breaches, (events - breaches) / CAST(events AS DOUBLE) AS within_target_rate
FROM (
  SELECT {_MINUTE} AS minute, count(*) AS events, count(*) FILTER (WHERE {_LAG} >= 2000) AS breaches
  FROM logs GROUP BY 1
)
"""

#: Per minute: median, p95 and worst lag over all rows.
INGEST_LAG_1M_SQL = f"""
SELECT minute, events, {_q('v', 'events', 0.5)} AS p50_lag_ms, {_q('v', 'events', 0.95)} AS p95_lag_ms,
       max_lag_ms
FROM (
  SELECT {_MINUTE} AS minute, count(*) AS events, list_sort(list(CAST({_LAG} AS DOUBLE))) AS v,
         max({_LAG}) AS max_lag_ms
  FROM logs GROUP BY 1
)
"""
