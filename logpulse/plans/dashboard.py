"""One refresh of the six-panel service-health dashboard as a long result.

Panels over the same rows share one aggregate, so a refresh reads the recent
rows three times and, for the newest arrivals, the whole input once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.status import is_error
from logpulse.operators import lag, metrics
from logpulse.plans.reports import DASHBOARD_RANGE_MINUTES, REPORT_AS_OF, _logs, _minus_minutes


def _panels(df: DataFrame, time: str | None = None, service: str | None = None, **values: str) -> DataFrame:
    """``(panel, time, service, value)`` rows; ``values`` names the column of each panel."""
    panels = [F.struct(F.lit(p).alias("panel"), F.col(c).cast("double").alias("value")) for p, c in values.items()]
    return df.select(
        (F.col(time) if time else F.lit(None).cast("timestamp")).alias("time"),
        (F.col(service) if service else F.lit(None).cast("string")).alias("service"),
        F.inline(F.array(*panels)),
    ).select("panel", "time", "service", "value")


def dashboard_panels(df: DataFrame, as_of, range_minutes: int = DASHBOARD_RANGE_MINUTES) -> DataFrame:
    """All six panels at ``as_of``, as ``(panel, time, service, value)`` rows in no particular order."""
    start = _minus_minutes(str(as_of), range_minutes)
    minutes = metrics.metrics_1m(metrics.minute_range(df, start, as_of))
    recent = metrics.trailing(df, 5, as_of).agg(F.count(F.lit(1)).alias("total"), F.count_if(is_error()).alias("errors"))
    rate = recent.withColumn("rate", metrics.error_rate(F.col("errors"), F.col("total")))
    parts = [
        _panels(minutes, "minute", "service", p95_latency="p95_latency_ms", error_rate="error_rate"),
        _panels(rate, total_requests="total", overall_error_rate="rate"),
        _panels(metrics.errors_by_service(df, 15, as_of), None, "service", top_errors="errors", top_errors_latency="avg_latency_ms"),
        _panels(lag.ingestion_latency(df), "event_time", ingestion_latency="latency_ms"),
    ]
    return reduce(DataFrame.unionByName, parts)


def dashboard_refresh(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """One dashboard refresh over the stored logs in ``folder``."""
    return dashboard_panels(_logs(spark, folder), as_of)


# --- reference SQL (DuckDB), used by the tests ------------------------------

#: The six panels at 2026-12-15 00:00 as one long result.
DASHBOARD_PANELS_SQL = f"""
SELECT 'p95_latency' AS panel, time, service, p95_latency_ms AS value FROM ({metrics.P95_LATENCY_SERIES_SQL})
UNION ALL SELECT 'error_rate', time, service, error_rate FROM ({metrics.ERROR_RATE_SERIES_SQL})
UNION ALL SELECT 'total_requests', CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS VARCHAR), CAST(total AS DOUBLE) FROM ({metrics.TOTAL_REQUESTS_5M_SQL})
UNION ALL SELECT 'overall_error_rate', NULL, NULL, error_rate FROM ({metrics.ERROR_RATE_5M_SQL})
UNION ALL SELECT 'top_errors', NULL, service, CAST(errors AS DOUBLE) FROM ({metrics.TOP_ERROR_SERVICES_15M_SQL})
UNION ALL SELECT 'top_errors_latency', NULL, service, avg_latency_ms FROM ({metrics.TOP_ERROR_SERVICES_15M_SQL})
UNION ALL SELECT 'ingestion_latency', time, NULL, CAST(ingestion_latency_ms AS DOUBLE) FROM ({lag.INGESTION_LATENCY_SERIES_SQL})
"""
