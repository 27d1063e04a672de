"""Loads into the store and jobs over the stored table.

Library functions (``load_messages``, ``load_direct_inserts``,
``refresh_metrics``, ``write_cleaned``, ``write_jsonl``) take their input
DataFrames and target folders.  The ``(spark, folder)`` jobs below read the
tables in ``folder``, stage the store in a fresh folder under the session's
checkpoint root, run the library function and read the result back.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.functions.time import MICROS_PER_MINUTE, minute_of, utc_date
from logpulse.operators import cleaning, metrics, requests, summaries
from logpulse.operators.metrics import METRICS_1M_SQL, metrics_sql
from logpulse.schema import EVENT_FIELDS, LOG_COLUMNS, METRICS_1M
from logpulse.session import configure, scratch_dir
from logpulse.sources import catalog, maintenance, wire
from logpulse.sources.days import DayTable
from logpulse.sources.ingest import split_direct_inserts, stamp_ingest
from logpulse.sources.store import RETAINED_ROWS_SQL, SQL_EVENT_DATE, append_logs, read_logs, scan_logs, write_logs
from logpulse.sources.wire import DECODED_LINES_CTES
from logpulse.sources.tables import read_table

#: Arrival clock of the packaged one-off loads.
DUMP_CLOCK = "2026-12-15 00:30:00"
#: Load clock for direct inserts that carry no arrival stamp.
LOAD_CLOCK = "2026-12-15 00:00:00"
#: Retention instant and length of the packaged expiry job.
EXPIRY_AS_OF = "2026-12-15 12:00:00"
RETENTION_DAYS = 30
#: Days before this date are closed and may be compacted.
CLOSED_BEFORE = "2026-12-15"

#: Touched minutes this near are read in one stretch, and how many stretches one refresh reads at most.
NEAR_MINUTES = 10
MOST_STRETCHES = 100

STORED_EVENT_COLUMNS = EVENT_FIELDS + ["ingested_at", "event_date"]
STORED_LOG_COLUMNS = LOG_COLUMNS + ["event_date"]


# --- library functions -----------------------------------------------------


def load_messages(
    raw: DataFrame, root: str, quarantine: str, batch_id: str, as_of=None, stream: str | None = None, again: bool = True
) -> None:
    """Decode raw messages, stamp arrival, append to the store, quarantine rejects.

    Both writes replace what the same ``batch_id`` wrote before, so running the
    same load again leaves one copy.  The decoded lines are persisted so
    the messages are parsed once for both outputs.  Messages that carry
    ``arrived_at`` are stamped with it instead of ``as_of``.  A batch of a
    ``stream`` is added to that stream's partitions; ``again`` says that it may
    have been written before.
    """
    decoded = wire.decode(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stamped = [c for c in ("arrived_at",) if c in raw.columns]
        events = wire.accepted(decoded, stamped)
        rows = stamp_ingest(events, F.col("arrived_at") if stamped else as_of)
        if stream:
            append_logs(rows, root, batch_id, stream, again)
        else:
            write_logs(rows, root, batch_id)
        write_quarantine(wire.rejected(decoded), quarantine, batch_id)
    finally:
        decoded.unpersist()


def write_quarantine(rejects: DataFrame, quarantine: str, batch_id: str) -> None:
    """Append rejected lines or rows with their reason, replacing this batch's own."""
    (
        rejects.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(quarantine)
    )


def load_direct_inserts(
    df: DataFrame, root: str, quarantine: str, batch_id: str, as_of=None
) -> None:
    """Append typed rows that bypass the topic, with the table's defaults.

    Rows without ``event_time`` cannot be placed in a day and are written to
    the quarantine instead.
    """
    rows, rejects = split_direct_inserts(df, as_of)
    write_logs(rows, root, batch_id)
    write_quarantine(rejects, quarantine, batch_id)


def read_metrics(spark: SparkSession, metrics_root: str) -> DataFrame:
    """The stored minute-metrics table."""
    return DayTable(metrics_root).read(spark, METRICS_1M)


def refresh_metrics(spark: SparkSession, root: str, table: DayTable, new_rows: DataFrame) -> int:
    """Bring the stored minute metrics up to date after ``new_rows`` were stored.

    Every minute touched by ``new_rows`` is recomputed from the whole store
    (late rows included) and takes the place of the stored one.  Only the touched
    stretches of time are read, so one late row costs its own minute.  An empty
    table is built from the whole store.  Returns the number of touched days.
    """
    if not table.exists(spark):
        return table.upsert(_dated(metrics.metrics_1m(read_logs(spark, root))), ["minute", "service"])
    touched = new_rows.select(minute_of(F.col("event_time")).alias("minute")).distinct().persist()
    try:
        rows = in_stretches(read_logs(spark, root), touched_stretches(touched))
        fresh = metrics.metrics_1m(rows.join(touched, minute_of(F.col("event_time")) == touched["minute"], "left_semi"))
        return table.upsert(_dated(fresh), ["minute", "service"])
    finally:
        touched.unpersist()


def touched_stretches(minutes: DataFrame, most: int = MOST_STRETCHES) -> list[tuple[int, int]]:
    """The stretches of time that ``minutes`` cover, as first and last minute in microseconds.

    Minutes at most :data:`NEAR_MINUTES` apart share a stretch, and where there are
    more than ``most`` stretches, the nearest ones are joined.
    """
    at = F.unix_micros("minute")
    order = Window.partitionBy(utc_date(F.col("minute"))).orderBy("minute")
    gap = at - F.lag(at).over(order)
    begins = F.coalesce(gap > NEAR_MINUTES * MICROS_PER_MINUTE, F.lit(True)).cast("int")
    marked = minutes.select("minute", utc_date(F.col("minute")).alias("day"), begins.alias("begins"))
    runs = marked.select("*", F.sum("begins").over(order).alias("run")).groupBy("day", "run").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    found = sorted((r["first"], r["last"]) for r in runs.collect())  # at most 24 * 60 / NEAR_MINUTES per day
    gaps = sorted(b[0] - a[1] for a, b in zip(found, found[1:]))
    limit = gaps[len(found) - most - 1] if len(found) > most else -1
    joined: list[tuple[int, int]] = []
    for first, last in found:
        if joined and first - joined[-1][1] <= limit:
            joined[-1] = (joined[-1][0], last)
        else:
            joined.append((first, last))
    return joined


def in_stretches(logs: DataFrame, stretches: list[tuple[int, int]]) -> DataFrame:
    """Stored rows within ``stretches``; both days and times reach the scan as filters."""
    within = F.lit(False)
    for first, last in stretches:
        start, end = F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last + MICROS_PER_MINUTE))
        days = F.col("event_date").between(utc_date(start), utc_date(F.timestamp_micros(F.lit(last))))
        within |= days & (F.col("event_time") >= start) & (F.col("event_time") < end)
    return logs.where(within)


def _dated(minutes: DataFrame) -> DataFrame:
    return minutes.withColumn("day", utc_date(F.col("minute")))


def consolidate(*sources: DataFrame) -> DataFrame:
    """Each event of the stored-log frames ``sources`` once, with its earliest arrival.

    Rows are one event if all their event fields are equal.  Copies are merged
    before the shuffle, so an event delivered very often is no hot spot.
    """
    rows = reduce(DataFrame.unionByName, [s.select(*LOG_COLUMNS) for s in sources])
    return rows.groupBy(*EVENT_FIELDS).agg(F.min("ingested_at").alias("ingested_at")).select(*LOG_COLUMNS)


def write_cleaned(df: DataFrame, status_messages: DataFrame, path: str) -> None:
    """Write the cleaned rows as a table partitioned by event day."""
    _write_by_day(cleaning.clean_logs(df, status_messages), path)


def write_archive(logs: DataFrame, path: str) -> None:
    """Write failed requests whole, and a tenth of the others, as a table partitioned by event day.

    The ids of failed traces are written first, so that Spark knows their number
    before it joins them to the logs.
    """
    spark = logs.sparkSession
    ids = f"{scratch_dir(spark, 'failed-traces')}/ids"
    requests.failed_trace_ids(logs).write.parquet(ids)
    _write_by_day(requests.archive_rows(logs, spark.read.parquet(ids)), path)


def _write_by_day(rows: DataFrame, path: str) -> None:
    dated = rows.withColumn("event_date", utc_date(F.col("event_time")))
    (
        dated.repartitionByRange("event_date", "service", "event_time")
        .sortWithinPartitions("event_date", "service", "event_time")
        .write.mode("overwrite")
        .partitionBy("event_date")
        .parquet(path)
    )


def write_jsonl(df: DataFrame, path: str) -> None:
    """Export rows as JSON-lines text files, one event per line.

    Spark's commit protocol stages task output and publishes it at job
    commit, so the folder holds no partial files when the job ends.
    """
    wire.encode_logs(df).write.mode("overwrite").text(path)


# --- jobs over a folder of tables -----------------------------------------


def _stored(spark: SparkSession, folder: str, label: str) -> str:
    configure(spark)
    root = f"{scratch_dir(spark, label)}/logs"
    write_logs(read_table(spark, folder, "logs"), root, "load-logs")
    return root


def store_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Store every logs row and read the table back (9 columns + event_date)."""
    root = _stored(spark, folder, "store")
    return read_logs(spark, root).select(*STORED_LOG_COLUMNS)


def service_range(spark: SparkSession, folder: str) -> DataFrame:
    """One hour of two services, read from the stored table with pruning."""
    root = _stored(spark, folder, "scan")
    return scan_logs(
        spark, root, "2026-12-14 23:00:00", "2026-12-15 00:00:00", ["billing-service", "cart-service"]
    ).select(*LOG_COLUMNS)


def expired_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store the logs, apply the 30-day expiry and read what is left."""
    root = _stored(spark, folder, "expire")
    maintenance.expire_logs(spark, root, EXPIRY_AS_OF, RETENTION_DAYS)
    return read_logs(spark, root).select(*LOG_COLUMNS)


def compacted_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store the logs, compact the closed days and read the whole table."""
    root = _stored(spark, folder, "compact")
    maintenance.compact_days(spark, root, CLOSED_BEFORE)
    return read_logs(spark, root).select(*STORED_LOG_COLUMNS)


def registered_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Register the store in SQL and read the minute-metrics view."""
    root = _stored(spark, folder, "views")
    catalog.register_views(spark, root, replace=True)
    return catalog.metrics_view(spark)


def failed_request_report(spark: SparkSession, folder: str, as_of: str = "2026-12-15 00:00:00") -> DataFrame:
    """All stored rows of the requests that failed in the last 15 minutes."""
    return requests.failed_request_logs(read_logs(spark, _stored(spark, folder, "failed-requests")), as_of)


def archived_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the logs: failed requests whole, one in ten of the others."""
    configure(spark)
    path = f"{scratch_dir(spark, 'archive')}/traces"
    write_archive(read_table(spark, folder, "logs"), path)
    return spark.read.parquet(path).select(*LOG_COLUMNS, "weight")


def message_dump_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the topic dump once; return the rows it stored."""
    configure(spark)
    base = scratch_dir(spark, "dump")
    root, quarantine = f"{base}/logs", f"{base}/quarantine"
    batch = "dump-log_lines"
    load_messages(read_table(spark, folder, "log_lines"), root, quarantine, batch, DUMP_CLOCK)
    return read_logs(spark, root).where(F.col("batch_id") == batch).select(*STORED_EVENT_COLUMNS)


def direct_insert_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the direct inserts to a store; return the rows it stored."""
    configure(spark)
    base = scratch_dir(spark, "backfill")
    root, quarantine = f"{base}/logs", f"{base}/quarantine"
    batch = "backfill-direct_inserts"
    load_direct_inserts(read_table(spark, folder, "direct_inserts"), root, quarantine, batch, LOAD_CLOCK)
    return read_logs(spark, root).where(F.col("batch_id") == batch).select(*STORED_LOG_COLUMNS)


def consolidated_store(spark: SparkSession, folder: str) -> DataFrame:
    """One store of the logs, the topic dump and the direct inserts, each event once."""
    configure(spark)
    base = scratch_dir(spark, "consolidated")
    root, batch = f"{base}/logs", "consolidated"
    decoded = wire.decode(read_table(spark, folder, "log_lines")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        inserts, undated = split_direct_inserts(read_table(spark, folder, "direct_inserts"), LOAD_CLOCK)
        lines = stamp_ingest(wire.accepted(decoded), DUMP_CLOCK)
        write_logs(consolidate(read_table(spark, folder, "logs"), lines, inserts), root, batch)
        write_quarantine(wire.rejected(decoded), f"{base}/rejected_lines", batch)
        write_quarantine(undated, f"{base}/rejected_inserts", batch)
    finally:
        decoded.unpersist()
    return read_logs(spark, root).select(*STORED_EVENT_COLUMNS)


def materialized_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Materialise minute metrics over the logs, then refresh after the dump load."""
    configure(spark)
    base = scratch_dir(spark, "metrics")
    root, quarantine, table = f"{base}/logs", f"{base}/quarantine", DayTable(f"{base}/metrics_1m")
    logs = read_table(spark, folder, "logs")
    write_logs(logs, root, "load-logs")
    refresh_metrics(spark, root, table, logs)
    batch = "dump-log_lines"
    load_messages(read_table(spark, folder, "log_lines"), root, quarantine, batch, DUMP_CLOCK)
    new_rows = read_logs(spark, root).where(F.col("batch_id") == batch)
    refresh_metrics(spark, root, table, new_rows)
    return table.read(spark, METRICS_1M)


def long_range_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store minute summaries of the logs, then build hours and days from them."""
    configure(spark)
    table = DayTable(f"{scratch_dir(spark, 'summaries')}/summary_1m")
    table.replace(summaries.minute_summaries(read_table(spark, folder, "logs")), ["service", "minute"])
    return summaries.long_range_metrics(table.read(spark, summaries.SUMMARY_1M))


def cleaned_store(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the logs into a day-partitioned table and read it back."""
    configure(spark)
    path = f"{scratch_dir(spark, 'clean')}/clean_logs"
    write_cleaned(read_table(spark, folder, "logs"), read_table(spark, folder, "status_messages"), path)
    return spark.read.parquet(path).select(*LOG_COLUMNS)


def jsonl_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the logs as JSON-lines files and read the lines back."""
    configure(spark)
    path = f"{scratch_dir(spark, 'jsonl')}/export"
    write_jsonl(read_table(spark, folder, "logs"), path)
    return spark.read.text(path)


# --- reference SQL (DuckDB), used by the tests ------------------------------

_TEXT_DEFAULTS = (
    "coalesce(service, '') AS service, coalesce(level, '') AS level, coalesce(status_code, 0) AS status_code, "
    "coalesce(latency_ms, CAST(0.0 AS FLOAT)) AS latency_ms, coalesce(message, '') AS message, "
    "coalesce(host, '') AS host, coalesce(trace_id, '') AS trace_id"
)

#: Every logs row with its UTC event date, as stored and read back.
STORE_LOGS_SQL = f"SELECT *, {SQL_EVENT_DATE} AS event_date FROM logs"

#: One hour of billing-service and cart-service, exact names.
SCAN_SERVICE_RANGE_SQL = """
SELECT * FROM logs
WHERE event_time >= TIMESTAMPTZ '2026-12-14 23:00:00+00' AND event_time < TIMESTAMPTZ '2026-12-15 00:00:00+00'
  AND service IN ('billing-service', 'cart-service')
"""

#: The rows left after the 30-day expiry at 2026-12-15 12:00.
EXPIRE_LOGS_SQL = RETAINED_ROWS_SQL

#: Compaction changes no row: the stored rows with their event date.
COMPACT_DAYS_SQL = STORE_LOGS_SQL

#: The minute-metrics view equals the minute metrics of the stored rows.
REGISTER_VIEWS_SQL = METRICS_1M_SQL

#: Accepted topic lines stored with the dump's arrival clock.
INGEST_BATCH_SQL = f"""
WITH {DECODED_LINES_CTES}
SELECT event_time, service, level, status_code, latency_ms, message, host, trace_id,
       TIMESTAMPTZ '2026-12-15 00:30:00+00' AS ingested_at, {SQL_EVENT_DATE} AS event_date
FROM accepted
"""

#: Direct inserts with missing arrival stamps set to the load clock.
DEFAULT_INGESTED_AT_SQL = """
SELECT event_time, coalesce(ingested_at, TIMESTAMPTZ '2026-12-15 00:00:00+00') AS ingested_at,
       service, level, status_code, latency_ms, message, host, trace_id
FROM direct_inserts
"""

#: Direct inserts as stored: table defaults, event date, no null event time.
BACKFILL_DIRECT_INSERTS_SQL = f"""
SELECT event_time, coalesce(ingested_at, TIMESTAMPTZ '2026-12-15 00:00:00+00') AS ingested_at,
       {_TEXT_DEFAULTS}, {SQL_EVENT_DATE} AS event_date
FROM direct_inserts WHERE event_time IS NOT NULL
"""

#: Each event of all three sources once, with its earliest arrival.
CONSOLIDATE_STORE_SQL = f"""
WITH {DECODED_LINES_CTES}, deliveries AS (
  SELECT * FROM logs
  UNION ALL BY NAME SELECT *, TIMESTAMPTZ '2026-12-15 00:30:00+00' AS ingested_at FROM accepted
  UNION ALL BY NAME SELECT event_time, coalesce(ingested_at, TIMESTAMPTZ '2026-12-15 00:00:00+00') AS ingested_at, {_TEXT_DEFAULTS}
  FROM direct_inserts WHERE event_time IS NOT NULL
)
SELECT event_time, service, level, status_code, latency_ms, message, host, trace_id,
       min(ingested_at) AS ingested_at, {SQL_EVENT_DATE} AS event_date
FROM deliveries GROUP BY ALL
"""

#: Minute metrics over the logs plus every accepted topic line.
LOGS_AND_LINES_METRICS_SQL = f"""
WITH {DECODED_LINES_CTES}
{metrics_sql("(SELECT event_time, service, status_code, latency_ms FROM logs UNION ALL "
             "SELECT event_time, service, status_code, latency_ms FROM accepted)")}
"""

#: Minute metrics over the accepted topic lines alone.
LINES_METRICS_SQL = f"WITH {DECODED_LINES_CTES} {metrics_sql('accepted')}"
