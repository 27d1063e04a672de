"""SQL access: the logs database, the stored table and the two analytic views.

After :func:`register_views` users can run, for example::

    SELECT * FROM logs_db.logs_metrics_1m_by_day
    WHERE event_date >= current_date() - 1 AND minute >= now() - INTERVAL 30 MINUTES
    SELECT percentile(latency_ms, 0.5), max(latency_ms) FROM logs_db.ingestion_latency

The views are plain SQL over the table, so Catalyst inlines them and pushes
column pruning into the scan.  A filter on ``minute`` alone reads every day;
``logs_metrics_1m_by_day`` has the same rows with their ``event_date``, and a
filter on that reads only the days asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.sources.store import create_logs

#: Per minute and service: requests, errors, error rate, p95 and p50 latency.
METRICS_1M_VIEW = """
CREATE VIEW IF NOT EXISTS {db}.{name} AS
SELECT {day}minute, service, total_requests, error_count,
       try_divide(CAST(error_count AS DOUBLE), CAST(total_requests AS DOUBLE)) AS error_rate,
       q[0] AS p95_latency_ms, q[1] AS p50_latency_ms
FROM (
  SELECT event_date,
         timestamp_micros(unix_micros(event_time) - pmod(unix_micros(event_time), 60000000)) AS minute,
         service,
         count(1) AS total_requests,
         count_if(status_code >= 500) AS error_count,
         percentile(CAST(latency_ms AS DOUBLE), array(0.95, 0.5)) AS q
  FROM {db}.logs
  GROUP BY 1, 2, 3
)
"""

#: The newest 1000 rows by event time with their ingest lag in milliseconds.
INGESTION_LATENCY_VIEW = """
CREATE VIEW IF NOT EXISTS {db}.ingestion_latency AS
SELECT event_time, ingested_at, unix_millis(ingested_at) - unix_millis(event_time) AS latency_ms
FROM {db}.logs
ORDER BY event_time DESC, trace_id DESC, ingested_at DESC
LIMIT 1000
"""


def register_views(spark: SparkSession, location: str, database: str = "logs_db", replace: bool = False) -> None:
    """Create the database, its ``logs`` and the analytic views if absent.

    They follow every later load and maintenance run.  Registering again changes
    nothing.  If ``logs`` shows another store, that is an error, or with
    ``replace`` it is switched to this one; no rows are touched.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    logs = f"SELECT * FROM {create_logs(spark, location)}"
    if spark.catalog.tableExists(f"{database}.logs"):
        text = next(r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {database}.logs").collect() if r[0] == "View Text")
        if text != logs and not replace:
            raise ValueError(f"{database}.logs already shows another store: {text}")
        spark.sql(f"ALTER VIEW {database}.logs AS {logs}")
    else:
        spark.sql(f"CREATE VIEW {database}.logs AS {logs}")
    spark.sql(METRICS_1M_VIEW.format(db=database, name="logs_metrics_1m", day=""))
    spark.sql(METRICS_1M_VIEW.format(db=database, name="logs_metrics_1m_by_day", day="event_date, "))
    spark.sql(INGESTION_LATENCY_VIEW.format(db=database))


def metrics_view(spark: SparkSession, database: str = "logs_db") -> DataFrame:
    return spark.table(f"{database}.logs_metrics_1m")


def ingestion_latency_view(spark: SparkSession, database: str = "logs_db") -> DataFrame:
    return spark.table(f"{database}.ingestion_latency")
