"""Reports that follow requests across services, and services over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.status import is_error
from logpulse.functions.time import ts_literal
from logpulse.operators.incidents import INCIDENT_WINDOWS_SQL
from logpulse.operators.metrics import METRICS_1M_SQL, metrics_1m

#: Trace ids of requests that carry no trace.
NO_TRACE = ["", "00000000-0000-0000-0000-000000000000"]


def traced(logs: DataFrame) -> DataFrame:
    """Rows that belong to a request trace."""
    return logs.where(F.col("trace_id").isNotNull() & ~F.col("trace_id").isin(NO_TRACE))


def trace_failures(logs: DataFrame) -> DataFrame:
    """One row per trace with an error: when it began, how long it took, how many services it met, and where it failed first."""
    failed = F.when(is_error(), F.struct(F.col("event_time").alias("at"), F.col("service").alias("service")))
    found = traced(logs).groupBy("trace_id").agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("last_at"),
        F.size(F.collect_set("service")).cast("long").alias("services"),
        F.min(failed).alias("first"),
    )
    return found.where(F.col("first").isNotNull()).select(
        "trace_id", "started_at", (F.unix_millis("last_at") - F.unix_millis("started_at")).alias("duration_ms"),
        "services", F.col("first.at").alias("first_error_at"), F.col("first.service").alias("origin_service"),
    )


def service_map(logs: DataFrame) -> DataFrame:
    """Pairs of services that handle the same traces: how many, and in how many of them both failed.

    Each trace is first reduced to one row per service, so pairs grow with the
    services of a trace and not with its rows.
    """
    part = traced(logs).groupBy("trace_id", "service").agg(F.max(is_error()).alias("failed"))
    services = part.groupBy("trace_id").agg(F.array_sort(F.collect_list(F.struct("service", "failed"))).alias("s")).where(F.size("s") > 1)
    first = services.select("s", F.posexplode("s").alias("i", "a"))
    pairs = first.select("a", F.explode(F.slice("s", F.col("i") + 2, F.size("s"))).alias("b"))
    return pairs.groupBy(F.col("a.service").alias("service_a"), F.col("b.service").alias("service_b")).agg(
        F.count("*").alias("traces"), F.count_if(F.col("a.failed") & F.col("b.failed")).alias("failed_together")
    )


def slow_minutes(logs: DataFrame) -> DataFrame:
    """Minute p95 latency of each service beside the median of its own preceding hour; slow if more than twice as high."""
    minutes = metrics_1m(logs).select("minute", "service", "p95_latency_ms", F.unix_seconds("minute").alias("_s"))
    hour = Window.partitionBy("service").orderBy("_s").rangeBetween(-3600, -60)
    past = F.array_sort(F.collect_list("p95_latency_ms").over(hour))  # sixty values at most
    low, high = F.floor((F.size("_past") - 1) / 2).cast("int"), F.floor(F.size("_past") / 2).cast("int")
    middle = F.when(F.size("_past") > 0, (F.get("_past", low) + F.get("_past", high)) / 2)
    rows = minutes.withColumn("_past", past).withColumn("baseline_ms", middle)
    slow = F.coalesce(F.col("p95_latency_ms") > 2 * F.col("baseline_ms"), F.lit(False))
    return rows.select("minute", "service", "p95_latency_ms", "baseline_ms", slow.alias("slow"))


def silent_spells(logs: DataFrame, catalog: DataFrame, as_of, longer_than_s: int = 60) -> DataFrame:
    """Stretches without a log row of an active catalogued service, from the first event of all (or its listing) to ``as_of``.

    Rows are first reduced to the earliest and latest of each service and
    minute: longer gaps lie between minutes or beside them, so the window per
    service holds minutes and not rows.
    """
    if longer_than_s < 60:
        raise ValueError("gaps inside a minute are not looked for")
    end = ts_literal(as_of)
    begin = logs.agg(F.min(F.unix_micros("event_time"))).first()[0]
    begin = end if begin is None else F.timestamp_micros(F.lit(begin))
    listed = F.timestamp_seconds(F.datediff("listed_on", F.lit("1970-01-01").cast("date")).cast("long") * 86_400)
    watched = catalog.where("retired_on is null").select("service", F.greatest(begin, listed).alias("begin")).where(F.col("begin") < end)
    known = F.broadcast(watched) if catalog.limit(10_001).count() <= 10_000 else watched
    inside = logs.join(known, "service").where((F.col("event_time") >= F.col("begin")) & (F.col("event_time") <= end))
    minutes = inside.groupBy("service", F.floor(F.unix_micros("event_time") / 60_000_000).alias("m")).agg(F.min("event_time").alias("a"), F.max("event_time").alias("b"))
    marks = minutes.select("service", "a", "b").union(watched.select("service", "begin", "begin")).union(watched.select("service", end, end))
    following = F.lead("a").over(Window.partitionBy("service").orderBy("a", "b"))
    spells = marks.select("service", F.col("b").alias("silent_from"), following.alias("silent_to"))
    return spells.where(F.unix_micros("silent_to") - F.unix_micros("silent_from") > longer_than_s * 1_000_000)


def burst_hosts(logs: DataFrame, windows: DataFrame) -> DataFrame:
    """Per incident window, the fewest hosts that together hold more than half of its error rows.

    ``windows`` has ``service``, ``start`` and ``end``.
    """
    hour = 3_600_000_000
    bins = F.sequence(F.floor(F.unix_micros("start") / hour), F.floor((F.unix_micros("end") - 1) / hour))
    spans = windows.select("service", "start", "end", F.explode(bins).alias("bin"))
    errors = logs.where(is_error()).groupBy("service", "host", "event_time").agg(F.count("*").alias("n"))
    binned = errors.withColumn("bin", F.floor(F.unix_micros("event_time") / hour))
    inside = binned.join(spans, ["service", "bin"]).where((F.col("event_time") >= F.col("start")) & (F.col("event_time") < F.col("end")))
    hosts = inside.groupBy("service", "start", "end", "host").agg(F.sum("n").alias("errors"))
    window = Window.partitionBy("service", "start", "end")
    before = F.sum("errors").over(window.orderBy(F.desc("errors"), "host").rowsBetween(Window.unboundedPreceding, -1))
    ranked = hosts.withColumns({"_all": F.sum("errors").over(window), "_before": F.coalesce(before, F.lit(0))})
    return ranked.where(2 * F.col("_before") <= F.col("_all")).select("service", "start", "end", "host", "errors", (F.col("errors") / F.col("_all")).alias("share"))


# --- reference SQL (DuckDB), used by the tests ------------------------------

_TRACED_SQL = "(SELECT DISTINCT trace_id, service, event_time, status_code FROM logs WHERE trace_id NOT IN ('', '00000000-0000-0000-0000-000000000000'))"

#: Failed traces with their length and first failing service.
TRACE_FAILURES_SQL = f"""
WITH t AS {_TRACED_SQL},
e AS (
  SELECT trace_id, event_time, service, row_number() OVER (PARTITION BY trace_id ORDER BY event_time, service) AS n
  FROM t WHERE status_code >= 500
)
SELECT t.trace_id, min(t.event_time) AS started_at,
       epoch_ms(max(t.event_time)) - epoch_ms(min(t.event_time)) AS duration_ms,
       count(DISTINCT t.service) AS services, any_value(e.event_time) AS first_error_at, any_value(e.service) AS origin_service
FROM t JOIN e ON e.trace_id = t.trace_id AND e.n = 1 GROUP BY t.trace_id
"""

#: Pairs of services in the same traces.
SERVICE_MAP_SQL = f"""
WITH s AS (SELECT trace_id, service, bool_or(status_code >= 500) AS failed FROM {_TRACED_SQL} GROUP BY ALL)
SELECT a.service AS service_a, b.service AS service_b, count(*) AS traces,
       count(*) FILTER (WHERE a.failed AND b.failed) AS failed_together
FROM s a JOIN s b ON a.trace_id = b.trace_id AND a.service < b.service GROUP BY ALL
"""

#: Minutes much slower than the hour before.
SLOW_MINUTES_SQL = f"""
WITH m AS ({METRICS_1M_SQL}),
b AS (
  SELECT m.minute, m.service, any_value(m.p95_latency_ms) AS p95_latency_ms, median(o.p95_latency_ms) AS baseline_ms
  FROM m LEFT JOIN m o ON o.service = m.service AND o.minute < m.minute AND o.minute >= m.minute - INTERVAL 60 MINUTES
  GROUP BY m.minute, m.service
)
SELECT *, coalesce(p95_latency_ms > 2 * baseline_ms, false) AS slow FROM b
"""

#: Silent stretches over a minute long, up to 2026-12-15.
SILENT_SPELLS_SQL = """
WITH w AS (
  SELECT service, greatest((SELECT min(event_time) FROM logs), to_timestamp(0) + to_days(CAST(listed_on - DATE '1970-01-01' AS INTEGER))) AS t,
         TIMESTAMPTZ '2026-12-15 00:00:00+00' AS until
  FROM service_catalog WHERE retired_on IS NULL
),
m AS (
  SELECT service, t FROM w WHERE t < until UNION ALL SELECT service, until FROM w WHERE t < until
  UNION ALL SELECT l.service, l.event_time FROM logs l JOIN w ON w.service = l.service AND l.event_time BETWEEN w.t AND w.until
),
n AS (SELECT service, t AS silent_from, lead(t) OVER (PARTITION BY service ORDER BY t) AS silent_to FROM m)
SELECT * FROM n WHERE silent_to - silent_from > INTERVAL 60 SECONDS
"""

#: Hosts that carry most errors of each incident window.
ERROR_BURST_HOSTS_SQL = f"""
WITH w AS ({INCIDENT_WINDOWS_SQL}),
h AS (
  SELECT w.service, w.start, w."end", l.host, count(*) AS errors
  FROM w JOIN logs l ON l.service = w.service AND l.event_time >= w.start AND l.event_time < w."end" AND l.status_code >= 500
  GROUP BY ALL
),
r AS (
  SELECT *, sum(errors) OVER (PARTITION BY service, start) AS total,
         coalesce(sum(errors) OVER (PARTITION BY service, start ORDER BY errors DESC, host ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM h
)
SELECT service, start, "end", host, errors, errors / CAST(total AS DOUBLE) AS share FROM r WHERE 2 * before <= total
"""
