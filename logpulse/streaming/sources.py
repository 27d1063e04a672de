"""Stream sources: the topic itself, or files holding its messages.

Both come out with the raw message schema (topic, partition, offset,
timestamp, value), so the same decoding runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.schema import LOGS, RAW

#: Upper bound of messages read from the topic in one micro-batch.
MAX_OFFSETS_PER_TRIGGER = 65536
#: Lower bound of parallel readers over the topic's partitions.
MIN_READERS = 3


def read_topic(
    spark: SparkSession,
    brokers: str,
    topic: str,
    group: str,
    starting_offsets: str = "earliest",
    max_offsets: int = MAX_OFFSETS_PER_TRIGGER,
    min_readers: int = MIN_READERS,
) -> DataFrame:
    """The topic as a stream of raw messages, read under consumer group ``group``.

    Offsets are tracked in the query's checkpoint (not committed to the
    group), which is what lets a restart resume exactly where it stopped.
    ``minPartitions`` splits large topic partitions across at least
    ``min_readers`` tasks; ``maxOffsetsPerTrigger`` bounds a micro-batch.
    """
    stream = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("kafka.group.id", group)
        .option("startingOffsets", starting_offsets)
        .option("minPartitions", str(min_readers))
        .option("maxOffsetsPerTrigger", str(max_offsets))
        .option("failOnDataLoss", "true")
        .load()
    )
    return stream.select(
        "topic",
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_message_files(
    spark: SparkSession,
    folder: str,
    pattern: str | None = None,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Parquet files of raw messages landing in ``folder``, as a stream.

    ``pattern`` limits the stream to matching file names; each micro-batch
    takes at most ``max_files_per_trigger`` new files, oldest first.
    """
    reader = spark.readStream.schema(RAW).option("maxFilesPerTrigger", str(max_files_per_trigger))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def read_log_files(
    spark: SparkSession,
    folder: str,
    pattern: str | None = None,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Parquet files of log rows in ``folder`` as a stream (for replays)."""
    reader = spark.readStream.schema(LOGS).option("maxFilesPerTrigger", str(max_files_per_trigger))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)
