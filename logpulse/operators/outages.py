"""Outages: incident windows of several services that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.status import is_error
from logpulse.operators.components import components
from logpulse.operators.incidents import INCIDENT_WINDOWS_SQL, errors_in_windows
from logpulse.operators.traces import traced


def outages(logs: DataFrame, windows: DataFrame) -> DataFrame:
    """Incident windows joined into outages wherever one request failed in several of them.

    ``windows`` are the incident windows of ``logs``; pass a written table, whose
    size Spark knows.  A window is named by its start and service, so the smallest
    name in an outage says when and where it began.
    """
    name = F.struct("start", "service")
    rows = errors_in_windows(logs.where(is_error()).select("service", "event_time", "trace_id"), windows)
    hits = rows.groupBy(name.alias("window"), "end", "trace_id").agg(F.count("*").alias("errors"))
    sizes = hits.groupBy("window", "end").agg(F.sum("errors").alias("errors"))
    # A trace meets a window at most once here, so a long trace costs no more than there are windows.
    first = F.min("window").over(Window.partitionBy("trace_id"))
    links = traced(hits).select(F.col("window").alias("a"), first.alias("b"))
    joined = sizes.join(components(links), F.col("window") == F.col("node"), "left")
    outage = F.coalesce("component", "window").alias("outage")
    services = joined.groupBy(outage, "window.service").agg(F.max("end").alias("end"), F.count("*").alias("windows"), F.sum("errors").alias("errors"))
    return services.groupBy("outage").agg(
        F.max("end").alias("ended_at"), F.count("*").alias("services"), F.sum("windows").alias("windows"), F.sum("errors").alias("errors")
    ).select(F.col("outage.start").alias("started_at"), F.col("outage.service").alias("origin_service"), "ended_at", "services", "windows", "errors")


# --- reference SQL (DuckDB), used by the tests ------------------------------

#: Outages over the logs table: the earliest window reachable from each, by following shared traces.
OUTAGES_SQL = f"""
WITH RECURSIVE w AS ({INCIDENT_WINDOWS_SQL}),
e AS (
  SELECT w.service, w.start, w."end", l.trace_id
  FROM logs l JOIN w ON w.service = l.service AND l.event_time >= w.start AND l.event_time < w."end" WHERE l.status_code >= 500
),
t AS (SELECT DISTINCT service, start, trace_id FROM e WHERE trace_id NOT IN ('', '00000000-0000-0000-0000-000000000000')),
l AS (SELECT DISTINCT a.service AS s1, a.start AS t1, b.service AS s2, b.start AS t2 FROM t a JOIN t b USING (trace_id)),
reach(service, start, s, t) AS (
  SELECT service, start, service, start FROM w
  UNION
  SELECT r.service, r.start, l.s2, l.t2 FROM reach r JOIN l ON l.s1 = r.s AND l.t1 = r.t
),
o AS (SELECT service, start, min((t, s)) AS first FROM reach GROUP BY ALL),
n AS (SELECT service, start, "end", count(*) AS errors FROM e GROUP BY ALL)
SELECT first[1] AS started_at, first[2] AS origin_service, max("end") AS ended_at,
       count(DISTINCT service) AS services, count(*) AS windows, CAST(sum(errors) AS BIGINT) AS errors
FROM o JOIN n USING (service, start) GROUP BY first
"""
