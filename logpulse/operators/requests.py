"""Following single requests: the logs of those that failed, the routes they take, and which to archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.status import is_error
from logpulse.functions.time import lag_ms, minute_of, ts_literal
from logpulse.operators.traces import NO_TRACE, traced
from logpulse.schema import LOG_COLUMNS

#: Up to so many traces are looked up by their ids, which file filters can check; more are joined.
LOOKED_UP = 1_000
#: One in so many requests without a failure is archived.
ARCHIVED_ONE_IN = 10


def failed_request_logs(logs: DataFrame, as_of, minutes: int = 15, most: int = LOOKED_UP) -> DataFrame:
    """All rows of the requests that had an error in the last ``minutes`` before ``as_of``, or after it.

    ``offset_ms`` is the time since the request's first row.  Reads the recent
    rows for the trace ids first.  A few ids reach the scan of the whole table as
    a filter, so that bloom filters of a stored table rule out other files.  Of
    many ids nearly every file holds one, so those are joined.
    """
    since = F.timestamp_micros(F.unix_micros(ts_literal(as_of)) - F.lit(minutes * 60_000_000))
    recent = logs.where(F.col("event_time") >= since)
    if "event_date" in logs.columns:
        recent = recent.where(F.col("event_date") >= F.to_date(since))
    wanted = traced(recent).where(is_error()).select("trace_id").distinct()
    ids = [r[0] for r in wanted.limit(most + 1).collect()]
    few = len(ids) <= most
    rows = logs.select(*LOG_COLUMNS)
    rows = rows.where(F.col("trace_id").isin(ids)) if few else rows.join(wanted, "trace_id", "left_semi")
    starts = rows.groupBy("trace_id").agg(F.min("event_time").alias("_start"))
    found = rows.join(F.broadcast(starts) if few else starts, "trace_id")
    return found.select(*LOG_COLUMNS, lag_ms(F.col("_start"), F.col("event_time")).alias("offset_ms"))


def request_paths(logs: DataFrame) -> DataFrame:
    """Per route through the services: how many requests took it, how many failed, and the p95 of their durations.

    A route names the services in time order, each once per stay.  Rows are first
    reduced within each minute of a trace, so that a trace id that very many rows
    share is spread over tasks, and only changes of service are gathered.
    """
    rows = traced(logs).select("trace_id", "event_time", "service", is_error().alias("failed"))
    order = Window.partitionBy("trace_id", minute_of(F.col("event_time"))).orderBy("event_time", "service")
    failed_before = F.max("failed").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marks = {
        "_moved": ~F.col("service").eqNullSafe(F.lag("service").over(order)),
        "_failed": F.col("failed") & ~F.coalesce(failed_before, F.lit(False)),
        "_last": F.lead("event_time").over(order).isNull(),
    }
    steps = rows.withColumns(marks).where("_moved or _failed or _last")
    trace = steps.groupBy("trace_id").agg(
        F.array_sort(F.collect_list(F.struct("event_time", "service"))).alias("s"),
        F.max("failed").alias("failed"),
        lag_ms(F.min("event_time"), F.max("event_time")).alias("duration_ms"),
    )
    names = F.col("s.service")
    moves = F.filter(names, lambda name, i: (i == 0) | (name != F.get(names, i - 1)))
    return trace.select(F.array_join(moves, " > ").alias("path"), "failed", "duration_ms").groupBy("path").agg(
        F.count("*").alias("traces"), F.count_if("failed").alias("failed"), F.percentile("duration_ms", 0.95).alias("p95_duration_ms")
    )


def failed_trace_ids(logs: DataFrame) -> DataFrame:
    """The ids of all traces with an error."""
    return traced(logs).where(is_error()).select("trace_id").distinct()


def archive_rows(logs: DataFrame, failed: DataFrame, one_in: int = ARCHIVED_ONE_IN) -> DataFrame:
    """All rows of failed requests, and of about one in ``one_in`` others, with the number of requests each stands for.

    ``failed`` holds the :func:`failed_trace_ids` of ``logs``; pass a written
    table, whose size Spark knows.  Others are chosen by a hash of the trace id,
    or of the whole row if it has none.  So requests are kept or dropped whole,
    and a rerun makes the same choice.
    """

    def chosen(*columns: str):
        return F.pmod(F.xxhash64(*columns), F.lit(one_in)) == 0

    rows = logs.select(*LOG_COLUMNS)
    ids = failed.select(F.col("trace_id").alias("_failed"))
    whole = traced(rows).join(ids, F.col("trace_id") == F.col("_failed"), "left")
    whole = whole.select(*LOG_COLUMNS, F.col("_failed").isNotNull().alias("_all"), chosen("trace_id").alias("_chosen"))
    single = rows.where(F.col("trace_id").isNull() | F.col("trace_id").isin(NO_TRACE))
    single = single.select(*LOG_COLUMNS, F.coalesce(is_error(), F.lit(False)).alias("_all"), chosen(*LOG_COLUMNS).alias("_chosen"))
    return whole.union(single).where("_all or _chosen").select(*LOG_COLUMNS, F.when(F.col("_all"), 1).otherwise(one_in).alias("weight"))


# --- reference SQL (DuckDB), used by the tests ------------------------------

_TRACED_SQL = "(SELECT * FROM logs WHERE trace_id NOT IN ('', '00000000-0000-0000-0000-000000000000'))"

#: Rows of requests that failed from 2026-12-14 23:45 on.
FAILED_REQUEST_LOGS_SQL = f"""
WITH t AS {_TRACED_SQL},
w AS (SELECT trace_id FROM t GROUP BY trace_id HAVING bool_or(status_code >= 500 AND event_time >= TIMESTAMPTZ '2026-12-14 23:45:00+00'))
SELECT event_time, ingested_at, service, level, status_code, latency_ms, message, host, trace_id,
       epoch_ms(event_time) - epoch_ms(min(event_time) OVER (PARTITION BY trace_id)) AS offset_ms
FROM t WHERE trace_id IN (SELECT trace_id FROM w)
"""

#: Routes of requests.
REQUEST_PATHS_SQL = f"""
WITH s AS (
  SELECT *, lag(service) OVER (PARTITION BY trace_id ORDER BY event_time, service) AS before FROM {_TRACED_SQL}
),
t AS (
  SELECT string_agg(service, ' > ' ORDER BY event_time, service) FILTER (WHERE before IS DISTINCT FROM service) AS path,
         bool_or(status_code >= 500) AS failed, epoch_ms(max(event_time)) - epoch_ms(min(event_time)) AS ms
  FROM s GROUP BY trace_id
)
SELECT path, count(*) AS traces, count(*) FILTER (WHERE failed) AS failed, quantile_cont(CAST(ms AS DOUBLE), 0.95) AS p95_duration_ms
FROM t GROUP BY path
"""
