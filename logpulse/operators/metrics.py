"""Minute metrics and the dashboard's series, stats and top-k table.

Every aggregation here is a plain ``groupBy``: Spark runs a partial
aggregate in each scan task and shuffles only one buffer per group, so a hot
service is combined map-side before the shuffle.  Time filters are plain
comparisons on ``event_time`` and reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions.quantiles import quantiles
from logpulse.functions.quantiles import sql_quantile as _q
from logpulse.functions.status import health_band, is_error
from logpulse.functions.time import MICROS_PER_MINUTE, minute_of, ts_literal
from logpulse.sources.store import in_range

METRIC_COLUMNS = [
    "minute",
    "service",
    "total_requests",
    "error_count",
    "error_rate",
    "p95_latency_ms",
    "p50_latency_ms",
]


def error_rate(errors: Column, total: Column) -> Column:
    """errors / total as a fraction; null (not NaN) when total is 0."""
    return F.try_divide(errors.cast("double"), total.cast("double"))


def metrics_1m(df: DataFrame, exact: bool = True) -> DataFrame:
    """Per minute and service: requests, errors, error rate, p95 and p50 latency.

    ``service`` is grouped on its exact text.  ``exact=False`` uses a
    bounded-size quantile sketch instead of exact percentiles.
    """
    q = quantiles(F.col("latency_ms"), [0.95, 0.5], exact=exact)
    agg = df.groupBy(minute_of(F.col("event_time")).alias("minute"), F.col("service")).agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(is_error()).alias("error_count"),
        q.alias("_q"),
    )
    return agg.select(
        "minute",
        "service",
        "total_requests",
        "error_count",
        error_rate(F.col("error_count"), F.col("total_requests")).alias("error_rate"),
        F.col("_q")[0].alias("p95_latency_ms"),
        F.col("_q")[1].alias("p50_latency_ms"),
    )


def minute_range(df: DataFrame, start, end) -> DataFrame:
    """Rows whose minute bucket starts in [start, end], both inclusive.

    Expressed on ``event_time`` so the bound reaches the scan: a bucket that
    starts before ``start`` is dropped whole, the bucket holding ``end`` is
    kept whole.
    """
    start_c = ts_literal(start)
    end_c = ts_literal(end)
    first = F.timestamp_micros(
        F.unix_micros(start_c) + F.pmod(-F.unix_micros(start_c), F.lit(MICROS_PER_MINUTE))
    )
    stop = F.timestamp_micros(F.unix_micros(minute_of(end_c)) + F.lit(MICROS_PER_MINUTE))
    return in_range(df, first, stop)


def trailing(df: DataFrame, minutes: int, as_of) -> DataFrame:
    """Rows with ``event_time >= as_of - minutes``: inclusive, no upper bound."""
    since = F.timestamp_micros(F.unix_micros(ts_literal(as_of)) - F.lit(minutes * MICROS_PER_MINUTE))
    return in_range(df, since)


def p95_latency_series(df: DataFrame, start, end) -> DataFrame:
    """Dashboard panel: p95 latency per minute and service in [start, end]."""
    m = metrics_1m(minute_range(df, start, end))
    return m.select(F.col("minute").alias("time"), "service", "p95_latency_ms").orderBy(
        "time", "service"
    )


def error_rate_series(df: DataFrame, start, end) -> DataFrame:
    """Dashboard panel: error rate per minute and service in [start, end]."""
    m = _counts_1m(minute_range(df, start, end))
    return m.select(F.col("minute").alias("time"), "service", "error_rate").orderBy(
        "time", "service"
    )


def _counts_1m(df: DataFrame) -> DataFrame:
    """Minute metrics without the quantiles (no per-value state needed)."""
    agg = df.groupBy(minute_of(F.col("event_time")).alias("minute"), F.col("service")).agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(is_error()).alias("error_count"),
    )
    return agg.withColumn("error_rate", error_rate(F.col("error_count"), F.col("total_requests")))


def total_requests(df: DataFrame, minutes: int, as_of) -> DataFrame:
    """One row, ``total``: rows in the trailing window (0 on no rows)."""
    return trailing(df, minutes, as_of).agg(F.count(F.lit(1)).alias("total"))


def overall_error_rate(df: DataFrame, minutes: int, as_of) -> DataFrame:
    """One row: errors / rows over all services in the trailing window."""
    return trailing(df, minutes, as_of).agg(
        error_rate(F.count_if(is_error()), F.count(F.lit(1))).alias("error_rate")
    )


def overall_error_band(df: DataFrame, minutes: int, as_of) -> DataFrame:
    """The trailing error rate with the dashboard's health colour."""
    rate = overall_error_rate(df, minutes, as_of)
    return rate.select("error_rate", health_band(F.col("error_rate")).alias("band"))


def errors_by_service(df: DataFrame, minutes: int, as_of) -> DataFrame:
    """Error count and mean latency per service in the trailing window.

    Both are of error rows only; services without errors are absent.  Mean
    latency is rounded to 1 decimal, ties to even.
    """
    errors = trailing(df, minutes, as_of).where(is_error())
    return errors.groupBy("service").agg(
        F.count(F.lit(1)).alias("errors"),
        F.bround(F.avg(F.col("latency_ms").cast("double")), 1).alias("avg_latency_ms"),
    )


def top_error_services(df: DataFrame, minutes: int, as_of) -> DataFrame:
    """All services of :func:`errors_by_service`, most errors first."""
    return errors_by_service(df, minutes, as_of).orderBy(F.desc("errors"), F.asc("service"))


def error_rate_bands(df: DataFrame) -> DataFrame:
    """Every minute-and-service error rate with its health band."""
    m = _counts_1m(df)
    return m.select("minute", "service", "error_rate", health_band(F.col("error_rate")).alias("band"))


def latency_quantiles(
    df: DataFrame, probs: Sequence[float] = (0.5, 0.95, 0.99), exact: bool = False
) -> DataFrame:
    """Per service: exact row count and p50/p95/p99 latency (sketch by default)."""
    q = quantiles(F.col("latency_ms"), probs, exact=exact)
    agg = df.groupBy("service").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
    names = [f"p{round(p * 100):02d}_latency_ms" for p in probs]
    return agg.select(
        "service", "events", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def series_by_service(series: DataFrame, value: str, services: Sequence[str]) -> DataFrame:
    """Pivot a (time, service, value) series to one column per service."""
    return series.groupBy("time").pivot("service", list(services)).agg(F.max(value)).orderBy("time")


def active_services(catalog: DataFrame) -> list[str]:
    """Names of the catalogue's services that are not retired, sorted.

    The catalogue is a small dimension table (one row per service); the
    names become column labels, so they are read to the driver.
    """
    rows = catalog.where(F.col("retired_on").isNull()).select("service").distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def error_rate_by_team(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per minute, owning team and tier: requests, errors and error rate.

    Rows are counted per minute and service first, so the join to the
    catalogue runs over one row per minute and service instead of one per
    event, and a hot service is combined before any shuffle.  Services the
    catalogue does not list keep null team and tier; no row is dropped.
    """
    counts = df.groupBy(minute_of(F.col("event_time")).alias("minute"), F.col("service")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(is_error()).alias("_e"),
    )
    owners = catalog.select("service", "team", "tier")
    joined = counts.join(owners, "service", "left")
    agg = joined.groupBy("minute", "team", "tier").agg(
        F.sum("_n").alias("total_requests"),
        F.sum("_e").alias("error_count"),
    )
    return agg.withColumn("error_rate", error_rate(F.col("error_count"), F.col("total_requests")))


# --- reference SQL (DuckDB), used by the tests ------------------------------


#: Minute bucket of event_time as TIMESTAMPTZ, without consulting a zone.
SQL_MINUTE = "(event_time - to_microseconds(epoch_us(event_time) % 60000000))"


def metrics_sql(source: str) -> str:
    """Minute metrics over the relation ``source`` (exact quantiles)."""
    return f"""
SELECT minute, service, total_requests, error_count,
       error_count / CAST(total_requests AS DOUBLE) AS error_rate,
       {_q('v', 'total_requests', 0.95)} AS p95_latency_ms,
       {_q('v', 'total_requests', 0.5)} AS p50_latency_ms
FROM (
  SELECT {SQL_MINUTE} AS minute, service, count(*) AS total_requests,
         count(*) FILTER (WHERE status_code >= 500) AS error_count,
         list_sort(list(CAST(latency_ms AS DOUBLE))) AS v
  FROM {source} GROUP BY 1, 2
)
"""


#: Per minute and service over the whole logs table.
METRICS_1M_SQL = metrics_sql("logs")

_RANGE = (
    "event_time >= TIMESTAMPTZ '2026-12-14 23:30:00+00' AND event_time < TIMESTAMPTZ '2026-12-15 00:01:00+00'"
)

#: p95 latency per minute and service for minutes starting 23:30 to 00:00.
P95_LATENCY_SERIES_SQL = f"""
SELECT minute AS time, service, p95_latency_ms
FROM ({metrics_sql(f"(SELECT * FROM logs WHERE {_RANGE})")})
"""

#: Error rate per minute and service for minutes starting 23:30 to 00:00.
ERROR_RATE_SERIES_SQL = f"""
SELECT {SQL_MINUTE} AS time, service,
       count(*) FILTER (WHERE status_code >= 500) / CAST(count(*) AS DOUBLE) AS error_rate
FROM logs WHERE {_RANGE} GROUP BY 1, 2
"""

_SINCE_5M = "event_time >= TIMESTAMPTZ '2026-12-14 23:55:00+00'"
_SINCE_1M = "event_time >= TIMESTAMPTZ '2026-12-14 23:59:00+00'"
_SINCE_15M = "event_time >= TIMESTAMPTZ '2026-12-14 23:45:00+00'"

#: Rows in the 5 minutes up to 2026-12-15 00:00 and later.
TOTAL_REQUESTS_5M_SQL = f"SELECT count(*) AS total FROM logs WHERE {_SINCE_5M}"

#: Rows in the minute up to 2026-12-15 00:00 and later.
EVENTS_LAST_1M_SQL = f"SELECT count(*) AS total FROM logs WHERE {_SINCE_1M}"

#: One error ratio over the last 5 minutes; null on no rows.
ERROR_RATE_5M_SQL = f"""
SELECT count(*) FILTER (WHERE status_code >= 500) / CAST(nullif(count(*), 0) AS DOUBLE) AS error_rate
FROM logs WHERE {_SINCE_5M}
"""

#: The 5-minute error ratio with its health band.
ERROR_RATE_BAND_5M_SQL = f"""
SELECT error_rate,
       CASE WHEN error_rate IS NULL THEN NULL WHEN error_rate >= 0.05 THEN 'red'
            WHEN error_rate >= 0.02 THEN 'orange' ELSE 'green' END AS band
FROM ({ERROR_RATE_5M_SQL})
"""

#: Services by error count in the last 15 minutes, with mean error latency.
TOP_ERROR_SERVICES_15M_SQL = f"""
SELECT service, count(*) AS errors, round_even(avg(CAST(latency_ms AS DOUBLE)), 1) AS avg_latency_ms
FROM logs WHERE status_code >= 500 AND {_SINCE_15M}
GROUP BY service ORDER BY errors DESC, service
"""

#: Every minute-and-service error rate with its health band.
ERROR_RATE_BANDS_SQL = f"""
SELECT minute, service, error_rate,
       CASE WHEN error_rate >= 0.05 THEN 'red' WHEN error_rate >= 0.02 THEN 'orange' ELSE 'green' END AS band
FROM (
  SELECT {SQL_MINUTE} AS minute, service,
         count(*) FILTER (WHERE status_code >= 500) / CAST(count(*) AS DOUBLE) AS error_rate
  FROM logs GROUP BY 1, 2
)
"""


#: Per minute, team and tier: summed counts of the services each owns.
ERROR_RATE_BY_TEAM_SQL = f"""
WITH c AS (
  SELECT {SQL_MINUTE} AS minute, service, count(*) AS n, count(*) FILTER (WHERE status_code >= 500) AS e
  FROM logs GROUP BY 1, 2
)
SELECT c.minute, k.team, k.tier, CAST(sum(c.n) AS BIGINT) AS total_requests,
       CAST(sum(c.e) AS BIGINT) AS error_count, sum(c.e) / CAST(sum(c.n) AS DOUBLE) AS error_rate
FROM c LEFT JOIN service_catalog k ON c.service = k.service
GROUP BY 1, 2, 3
"""
