"""Data-quality audits over a log table.

Each audit is one aggregation pass with ``count_if`` columns; per-service
audits group on the exact service text, so case and white-space variants are
reported as the separate services they are stored as.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.schema import EVENT_FIELDS, TEXT_FIELDS

KNOWN_LEVELS = ["INFO", "WARN", "ERROR"]

RULES = ["fields_present", "known_service", "known_level", "status_range", "positive_latency"]


def audit_contract(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows breaking each of the five event-shape rules; a null breaks a rule.

    ``catalog`` lists known services (retired ones included).  It is reduced
    to distinct names first, so the left join cannot multiply log rows.
    """
    known = catalog.select(F.col("service").alias("_known")).distinct()
    joined = df.join(known, df["service"] == known["_known"], "left")
    present = F.lit(True)
    for name in EVENT_FIELDS:
        present = present & F.col(name).isNotNull()
    for name in TEXT_FIELDS:
        present = present & (F.col(name) != "")
    checks = {
        "fields_present": present,
        "known_service": F.col("_known").isNotNull(),
        "known_level": F.col("level").isin(KNOWN_LEVELS),
        "status_range": (F.col("status_code") >= 0) & (F.col("status_code") < 600),
        "positive_latency": F.col("latency_ms") > 0,
    }
    counts = joined.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(~F.coalesce(rule, F.lit(False))).alias(name) for name, rule in checks.items()],
    )
    return counts.unpivot("total", RULES, "rule", "violations").select(
        "rule", F.col("violations").cast("bigint").alias("violations"), "total"
    )


def audit_levels(df: DataFrame) -> DataFrame:
    """Per service: 5xx rows not at 'ERROR', 4xx rows at neither 'WARN' nor 'ERROR'."""
    status = F.col("status_code")
    level = F.col("level")
    bad_5xx = (status >= 500) & ~F.coalesce(level == "ERROR", F.lit(False))
    bad_4xx = (status >= 400) & (status < 500) & ~F.coalesce(level.isin("WARN", "ERROR"), F.lit(False))
    return df.groupBy("service").agg(
        F.count_if(bad_5xx).alias("bad_5xx"),
        F.count_if(bad_4xx).alias("bad_4xx"),
        F.count(F.lit(1)).alias("total"),
    )


def level_mix(df: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Per service: exact level counts and whether the ERROR share is above ``threshold``."""
    level = F.col("level")
    agg = df.groupBy("service").agg(
        F.count_if(level == "INFO").alias("info"),
        F.count_if(level == "WARN").alias("warn"),
        F.count_if(level == "ERROR").alias("error"),
        F.count(F.lit(1)).alias("_total"),
    )
    share = F.try_divide(F.col("error").cast("double"), F.col("_total").cast("double"))
    return agg.select(
        "service", "info", "warn", "error", share.alias("error_share"), (share > threshold).alias("elevated")
    )


def service_coverage(df: DataFrame, catalog: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Expected (active) services and observed services, with their shares.

    Counting happens before the join, so the join and the share window run
    over one row per service, not per event.
    """
    observed = df.groupBy("service").agg(F.count(F.lit(1)).alias("_events"))
    expected = (
        catalog.where(F.col("retired_on").isNull())
        .select(F.col("service").alias("_svc"))
        .distinct()
        .withColumn("_expected", F.lit(True))
    )
    both = observed.join(expected, observed["service"] == expected["_svc"], "full_outer")
    events = F.coalesce(F.col("_events"), F.lit(0)).cast("bigint")
    service = F.coalesce(F.col("service"), F.col("_svc"))
    flagged = both.select(
        service.alias("service"),
        events.alias("events"),
        F.coalesce(F.col("_expected"), F.lit(False)).alias("expected"),
    ).withColumn("_all", F.sum("events").over(Window.partitionBy()))
    share = F.try_divide(F.col("events").cast("double"), F.col("_all").cast("double"))
    return flagged.select(
        "service",
        "events",
        share.alias("share"),
        "expected",
        (F.col("expected") & F.coalesce(share > min_share, F.lit(False))).alias("ok"),
    )


# --- reference SQL (DuckDB), used by the tests ------------------------------

_PRESENT = (
    "event_time IS NOT NULL AND status_code IS NOT NULL AND latency_ms IS NOT NULL"
    " AND coalesce(service <> '' AND level <> '' AND message <> '' AND host <> '' AND trace_id <> '', false)"
)

#: Violations of each of the five event-shape rules.
AUDIT_CONTRACT_SQL = f"""
WITH j AS (
  SELECT l.*, k.known FROM logs l
  LEFT JOIN (SELECT DISTINCT service AS known FROM service_catalog) k ON l.service = k.known
)
SELECT 'fields_present' AS rule, count(*) FILTER (WHERE NOT coalesce({_PRESENT}, false)) AS violations,
       count(*) AS total FROM j
UNION ALL SELECT 'known_service', count(*) FILTER (WHERE known IS NULL), count(*) FROM j
UNION ALL SELECT 'known_level', count(*) FILTER (WHERE NOT coalesce(level IN ('INFO', 'WARN', 'ERROR'), false)),
       count(*) FROM j
UNION ALL SELECT 'status_range', count(*) FILTER (WHERE NOT coalesce(status_code >= 0 AND status_code < 600, false)),
       count(*) FROM j
UNION ALL SELECT 'positive_latency', count(*) FILTER (WHERE NOT coalesce(latency_ms > 0, false)), count(*) FROM j
"""

#: Per service: level disagreeing with the status class.
AUDIT_LEVELS_SQL = """
SELECT service,
       count(*) FILTER (WHERE status_code >= 500 AND NOT coalesce(level = 'ERROR', false)) AS bad_5xx,
       count(*) FILTER (WHERE status_code >= 400 AND status_code < 500
                        AND NOT coalesce(level IN ('WARN', 'ERROR'), false)) AS bad_4xx,
       count(*) AS total
FROM logs GROUP BY service
"""

#: Per service: exact level counts and whether the ERROR share exceeds 0.2.
LEVEL_MIX_SQL = """
SELECT service, info, warn, error, error / CAST(n AS DOUBLE) AS error_share, error / CAST(n AS DOUBLE) > 0.2 AS elevated
FROM (
  SELECT service, count(*) FILTER (WHERE level = 'INFO') AS info, count(*) FILTER (WHERE level = 'WARN') AS warn,
         count(*) FILTER (WHERE level = 'ERROR') AS error, count(*) AS n
  FROM logs GROUP BY service
)
"""

#: Expected (active) and observed services with their share of events.
SERVICE_COVERAGE_SQL = """
WITH o AS (SELECT service, count(*) AS events FROM logs GROUP BY service),
e AS (SELECT DISTINCT service FROM service_catalog WHERE retired_on IS NULL),
b AS (
  SELECT coalesce(o.service, e.service) AS service, CAST(coalesce(o.events, 0) AS BIGINT) AS events,
         e.service IS NOT NULL AS expected
  FROM o FULL OUTER JOIN e ON o.service = e.service
)
SELECT service, events, events / CAST(sum(events) OVER () AS DOUBLE) AS share, expected,
       expected AND events / CAST(sum(events) OVER () AS DOUBLE) > 0.1 AS ok
FROM b
"""
