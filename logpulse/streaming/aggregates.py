"""Streaming aggregations over the decoded message stream.

The unbounded jobs (no watermark) keep one state entry per group, so a
late row updates its old minute whenever it arrives; every trigger emits
the changed groups (update mode), which a
:class:`~logpulse.sources.days.DayTable` merges by key.  The watermarked job bounds state instead: a
minute is emitted once, when the watermark passes its end, to an
append-only file sink, and rows for closed minutes are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logpulse.functions.quantiles import quantiles
from logpulse.functions.status import is_error
from logpulse.functions.time import MICROS_PER_SECOND, floor_time, lag_ms, minute_of, utc_date
from logpulse.operators import metrics
from logpulse.operators.lag import TARGET_MS
from logpulse.operators.metrics import error_rate
from logpulse.sources import wire
from logpulse.sources.days import DayTable
from logpulse.sources.ingest import clock
from logpulse.streaming.ingest import TRIGGER

#: How long the watermarked job waits for late rows before closing a minute.
ALLOWED_LATENESS = "2 minutes"

#: Columns of the live ingest-lag table.
LAG_1M = (
    T.StructType()
    .add("minute", "timestamp")
    .add("events", "long")
    .add("breaches", "long")
    .add("within_target_rate", "double")
    .add("p50_lag_ms", "double")
    .add("p95_lag_ms", "double")
    .add("max_lag_ms", "long")
)

#: Columns of the live bucket counts.
BUCKETS = T.StructType().add("bucket_us", "long").add("bucket", "timestamp").add("events", "long")

#: How far an event may be dated after its message reached the topic to count in the watermarked job.
ALLOWED_AHEAD = "2 minutes"


class UpsertBatch:
    """foreachBatch writer merging changed groups into a keyed table."""

    def __init__(self, root: str, keys: Sequence[str], day_of: str):
        self.table = DayTable(root)
        self.keys = list(keys)
        self.day_of = day_of

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        self.table.upsert(updates.withColumn("day", utc_date(F.col(self.day_of))), self.keys)


def _start_upserts(
    updates: DataFrame, root: str, keys: Sequence[str], day_of: str, checkpoint: str, trigger: str, name: str
) -> StreamingQuery:
    return (
        updates.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(UpsertBatch(root, keys, day_of))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger)
        .start()
    )


def start_minute_metrics(
    messages: DataFrame, root: str, checkpoint: str, trigger: str = TRIGGER
) -> StreamingQuery:
    """Keep the minute metrics of the message stream current in ``root``."""
    updates = metrics.metrics_1m(wire.decode_logs(messages))
    return _start_upserts(updates, root, ["minute", "service"], "minute", checkpoint, trigger, "metrics-1m")


def windowed_metrics(events: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Minute metrics grouped by an event-time window under a watermark."""
    q = quantiles(F.col("latency_ms"), [0.95, 0.5])
    agg = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 minute").alias("w"), F.col("service"))
        .agg(
            F.count(F.lit(1)).alias("total_requests"),
            F.count_if(is_error()).alias("error_count"),
            q.alias("_q"),
        )
    )
    return agg.select(
        F.col("w.start").alias("minute"),
        "service",
        "total_requests",
        "error_count",
        error_rate(F.col("error_count"), F.col("total_requests")).alias("error_rate"),
        F.col("_q")[0].alias("p95_latency_ms"),
        F.col("_q")[1].alias("p50_latency_ms"),
    )


def start_watermarked_metrics(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    lateness: str = ALLOWED_LATENESS,
    trigger: str = TRIGGER,
    ahead: str = ALLOWED_AHEAD,
) -> StreamingQuery:
    """Append each closed minute once to the Parquet folder ``path``.

    One event dated far in the future would close all minutes before it.  So
    events dated more than ``ahead`` after their message's topic timestamp are
    left to the unbounded job, and the watermark stays near the topic's clock.

    The file sink records committed batches in its own log, so readers of
    ``path`` see every closed minute exactly once.
    """
    events = wire.accepted(wire.decode(messages), ["kafka_ts"])
    dated = events.where(F.col("event_time") <= F.col("kafka_ts") + F.expr(f"INTERVAL {ahead}"))
    closed = windowed_metrics(dated.drop("kafka_ts"), lateness)
    return (
        closed.writeStream.queryName("metrics-1m-watermarked")
        .outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger)
        .start()
    )


def arrival_lag_1m(stamped: DataFrame, target_ms: int = TARGET_MS) -> DataFrame:
    """Per minute of event time: rows, target breaches, share within target, lag quantiles.

    Quantiles use the bounded sketch: state per minute stays small however
    many rows the minute holds.
    """
    lag = lag_ms(F.col("event_time"), F.col("ingested_at"))
    agg = stamped.groupBy(minute_of(F.col("event_time")).alias("minute")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag >= F.lit(target_ms)).alias("breaches"),
        quantiles(lag, [0.5, 0.95], exact=False).alias("_q"),
        F.max(lag).alias("max_lag_ms"),
    )
    return agg.select(
        "minute",
        "events",
        "breaches",
        F.try_divide((F.col("events") - F.col("breaches")).cast("double"), F.col("events").cast("double")).alias(
            "within_target_rate"
        ),
        F.col("_q")[0].alias("p50_lag_ms"),
        F.col("_q")[1].alias("p95_lag_ms"),
        "max_lag_ms",
    )


def start_ingest_lag(
    messages: DataFrame, root: str, checkpoint: str, trigger: str = TRIGGER, target_ms: int = TARGET_MS
) -> StreamingQuery:
    """Keep per-minute ingest lag of the stream, stamped at arrival, in ``root``."""
    events = wire.decode_logs(messages).withColumn("ingested_at", clock())
    updates = arrival_lag_1m(events, target_ms)
    return _start_upserts(updates, root, ["minute"], "minute", checkpoint, trigger, "ingest-lag-1m")


def bucket_updates(events: DataFrame, every_s: int = 5) -> DataFrame:
    """Events per epoch-aligned bucket of ``every_s`` seconds of event time."""
    step = every_s * MICROS_PER_SECOND
    start = floor_time(F.col("event_time"), step)
    return events.groupBy(start.alias("bucket")).agg(F.count(F.lit(1)).alias("events")).select(
        F.unix_micros("bucket").alias("bucket_us"), "bucket", "events"
    )


def start_bucket_counts(
    messages: DataFrame, root: str, checkpoint: str, every_s: int = 5, trigger: str = TRIGGER
) -> StreamingQuery:
    """Keep event counts per bucket of event time current in ``root``."""
    updates = bucket_updates(wire.decode_logs(messages), every_s)
    return _start_upserts(updates, root, ["bucket_us"], "bucket", checkpoint, trigger, "throughput-buckets")
