"""Streaming jobs run over a folder of tables until the stream is drained.

Each job opens the folder's ``log_lines`` (or ``logs``) file as a stream,
runs the live job with its checkpoint and state under a fresh folder of
the session's checkpoint root, waits until every message is processed,
stops, and reads the job's output table back.  On a live deployment the
same ``start_*`` functions run over :func:`read_topic` instead and are
never drained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.operators.incidents import incident_windows_sql
from logpulse.operators.metrics import METRIC_COLUMNS
from logpulse.operators.summaries import long_range_metrics
from logpulse.operators.throughput import running_progress, throughput_progress_sql
from logpulse.plans.loads import (
    LINES_METRICS_SQL,
    LOGS_AND_LINES_METRICS_SQL,
    STORED_EVENT_COLUMNS,
    read_metrics,
    refresh_metrics,
)
from logpulse.schema import METRICS_1M
from logpulse.session import configure, scratch_dir
from logpulse.sources.days import DayTable
from logpulse.sources.store import read_logs, write_logs
from logpulse.sources.tables import read_table
from logpulse.sources.wire import DECODED_LINES_CTES
from logpulse.streaming import aggregates, incidents, replay, summaries
from logpulse.streaming.ingest import start_ingest
from logpulse.streaming.sinks import run_until_drained
from logpulse.streaming.sources import read_message_files

#: File of the topic's messages inside a table folder.
MESSAGES_FILE = "log_lines.parquet"
#: File of the stored log rows inside a table folder.
LOGS_FILE = "logs.parquet"


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_message_files(spark, folder, MESSAGES_FILE)


def _start(spark: SparkSession, label: str) -> str:
    configure(spark)
    return scratch_dir(spark, label)


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the message stream into a store; return the stored rows."""
    base = _start(spark, "stream-ingest")
    root = f"{base}/logs"
    query = start_ingest(_messages(spark, folder), root, f"{base}/quarantine", f"{base}/checkpoint")
    run_until_drained(query)
    return read_logs(spark, root).select(*STORED_EVENT_COLUMNS)


def stream_minute_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Minute metrics kept by the unbounded streaming aggregation."""
    base = _start(spark, "stream-metrics")
    root = f"{base}/metrics_1m"
    query = aggregates.start_minute_metrics(_messages(spark, folder), root, f"{base}/checkpoint")
    run_until_drained(query)
    return read_metrics(spark, root).select(*METRIC_COLUMNS)


def stream_long_range(spark: SparkSession, folder: str) -> DataFrame:
    """Hours and days of the message stream, from minute summaries that it keeps current."""
    base = _start(spark, "stream-summaries")
    root = f"{base}/summary_1m"
    run_until_drained(summaries.start_summaries(_messages(spark, folder), root, f"{base}/checkpoint"))
    return long_range_metrics(summaries.read_summaries(spark, root))


def stream_closed_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes closed by the watermark and appended once each."""
    base = _start(spark, "stream-watermarked")
    path = f"{base}/closed_minutes"
    query = aggregates.start_watermarked_metrics(_messages(spark, folder), path, f"{base}/checkpoint")
    run_until_drained(query)
    return spark.read.schema(METRICS_1M).parquet(path).select(*METRIC_COLUMNS)


class _RefreshMetrics:
    """After each stored micro-batch, refresh the minutes it touched."""

    def __init__(self, table: DayTable):
        self.table = table

    def __call__(self, spark: SparkSession, root: str, batch: str) -> None:
        stream = F.col("writer").startswith(batch.rpartition("-")[0])  # chooses partitions
        new_rows = read_logs(spark, root).where(stream & (F.col("batch_id") == batch))
        refresh_metrics(spark, root, self.table, new_rows)


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store the logs, then ingest the stream; late rows revise stored minutes."""
    base = _start(spark, "stream-late")
    root, table = f"{base}/logs", DayTable(f"{base}/metrics_1m")
    logs = read_table(spark, folder, "logs")
    write_logs(logs, root, "load-logs")
    refresh_metrics(spark, root, table, logs)
    query = start_ingest(
        _messages(spark, folder),
        root,
        f"{base}/quarantine",
        f"{base}/checkpoint",
        after=_RefreshMetrics(table),
    )
    run_until_drained(query)
    return table.read(spark, METRICS_1M).select(*METRIC_COLUMNS)


def stream_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incident windows kept as state over the message stream."""
    base = _start(spark, "stream-incidents")
    state = f"{base}/state"
    query = incidents.start_incident_windows(_messages(spark, folder), state, f"{base}/checkpoint")
    run_until_drained(query)
    return incidents.read_windows(spark, state)


def stream_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Running event count and rate per 5 seconds, from streamed bucket counts."""
    base = _start(spark, "stream-progress")
    root = f"{base}/buckets"
    query = aggregates.start_bucket_counts(_messages(spark, folder), root, f"{base}/checkpoint")
    run_until_drained(query)
    return running_progress(DayTable(root).read(spark, aggregates.BUCKETS).select("bucket_us", "events"))


def stream_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute ingest lag of the stream against the 2-second target."""
    base = _start(spark, "stream-lag")
    root = f"{base}/ingest_lag_1m"
    query = aggregates.start_ingest_lag(_messages(spark, folder), root, f"{base}/checkpoint")
    run_until_drained(query)
    return DayTable(root).read(spark, aggregates.LAG_1M)


def replayed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the logs into JSON-lines files and read the lines back."""
    base = _start(spark, "replay")
    path = f"{base}/replay"
    replay.replay_logs(spark, folder, f"{base}/checkpoint", path=path, pattern=LOGS_FILE)
    return spark.read.text(path)


# --- reference SQL (DuckDB), used by the tests ------------------------------

#: Drained unbounded minute metrics equal the minute metrics of all accepted lines.
STREAM_METRICS_1M_SQL = LINES_METRICS_SQL

#: Stored logs plus every accepted line, repeats counted each time.
STREAM_LATE_EVENTS_SQL = LOGS_AND_LINES_METRICS_SQL

#: The latch over all accepted lines in event-time order.
STREAM_INCIDENT_WINDOWS_SQL = incident_windows_sql("accepted", ctes=DECODED_LINES_CTES)

#: Throughput progress over all accepted lines.
STREAM_THROUGHPUT_PROGRESS_SQL = throughput_progress_sql("accepted", ctes=DECODED_LINES_CTES)
