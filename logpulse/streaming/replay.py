"""Replaying stored logs to a sink, and publishing rows to the topic.

Messages are the 8-key JSON text of :func:`logpulse.sources.wire.encode_logs`
with no key, published with the producer settings of the live pipeline:
acknowledged by the partition leader only, lingering 20 ms to fill batches
of up to 32 KiB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse.sources import wire
from logpulse.streaming.sinks import run_until_drained
from logpulse.streaming.sources import read_log_files

#: Producer settings of the topic writers.
PRODUCER_OPTIONS = {
    "kafka.acks": "1",
    "kafka.linger.ms": "20",
    "kafka.batch.size": "32768",
}

#: Default pacing of a replay: new files per micro-batch and trigger interval.
FILES_PER_TRIGGER = 1
INTERVAL = "1 second"


def topic_records(df: DataFrame) -> DataFrame:
    """``(key, value)`` records of log rows: null key, JSON message value."""
    return df.select(F.lit(None).cast("binary").alias("key"), wire.encode_value(df).alias("value"))


def publish(df: DataFrame, brokers: str, topic: str) -> None:
    """Publish every row of ``df`` to ``topic`` as one keyless message."""
    writer = topic_records(df).write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic)
    for key, value in PRODUCER_OPTIONS.items():
        writer = writer.option(key, value)
    writer.save()


def start_replay(
    logs: DataFrame,
    checkpoint: str,
    path: str | None = None,
    brokers: str | None = None,
    topic: str | None = None,
    interval: str = INTERVAL,
) -> StreamingQuery:
    """Start writing the stream of log rows ``logs`` as messages.

    With ``path`` the sink is a folder of JSON-lines text files (one line
    per row; the file sink's log makes each batch visible exactly once);
    with ``brokers`` and ``topic`` it is the topic.
    """
    records = topic_records(logs)
    if path is not None:
        writer = records.select("value").writeStream.format("text").option("path", path)
    elif brokers is not None and topic is not None:
        writer = records.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic)
        for key, value in PRODUCER_OPTIONS.items():
            writer = writer.option(key, value)
    else:
        raise ValueError("give a sink: path, or brokers and topic")
    return (
        writer.queryName("replay-logs")
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )


def replay_logs(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    path: str | None = None,
    brokers: str | None = None,
    topic: str | None = None,
    pattern: str | None = None,
    files_per_trigger: int = FILES_PER_TRIGGER,
    interval: str = INTERVAL,
    duration_s: float = 0,
) -> None:
    """Replay the log files of ``folder`` into the sink, throttled.

    Each micro-batch takes at most ``files_per_trigger`` files, one batch
    per ``interval``.  The replay runs until every file is written or,
    when ``duration_s`` is above 0, until that many seconds have passed;
    stopping commits the last finished batch and leaves nothing partial.
    """
    logs = read_log_files(spark, folder, pattern, files_per_trigger)
    query = start_replay(logs, checkpoint, path, brokers, topic, interval)
    run_until_drained(query, duration_s)
