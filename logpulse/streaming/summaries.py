"""Minute summaries of the stream, kept without any streaming state.

Each micro-batch is summed up by itself and merged into the stored summaries,
whose latency sketches can be merged at any time.  So late rows revise their
minute however old it is, and the stream remembers nothing between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse.operators.summaries import SUMMARY_1M, minute_summaries
from logpulse.sources import wire
from logpulse.sources.days import DayTable
from logpulse.streaming.ingest import TRIGGER, batch_name

_MICROS_PER_HOUR = 3_600_000_000


class MergeBatch:
    """foreachBatch writer that merges a micro-batch into the stored summaries, hour by hour.

    An hour is swapped in one step and its rows name the last batch that changed
    them.  A batch that runs again therefore skips the hours that have it already.
    """

    def __init__(self, root: str):
        self.table = DayTable(root, by="hour")

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        batch = batch_name(spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch", batch_id)
        hour = F.floor(F.unix_micros("minute") / _MICROS_PER_HOUR).cast("int")
        new = minute_summaries(wire.decode_logs(messages)).withColumns({"batch": F.lit(batch), "hour": hour}).persist()
        try:
            hours = {r[0] for r in new.select("hour").distinct().collect()}
            rows = new
            if hours and self.table.exists(spark):
                stored = self.table.table.read(spark).where(F.col("hour").isin(list(hours)))
                hours -= {r[0] for r in stored.where(F.col("batch") == batch).select("hour").distinct().collect()}
                rows = _merged(stored.unionByName(new).where(F.col("hour").isin(list(hours))), batch)
            if hours:
                self.table.replace(rows, ["service", "minute"])
        finally:
            new.unpersist()


def _merged(rows: DataFrame, batch: str) -> DataFrame:
    return rows.groupBy("minute", "service").agg(
        F.sum("total_requests").alias("total_requests"),
        F.sum("error_count").alias("error_count"),
        F.kll_merge_agg_double("latency").alias("latency"),
        F.first("day").alias("day"),
        F.coalesce(F.max(F.when(F.col("batch") == batch, batch)), F.max("batch")).alias("batch"),
        F.first("hour").alias("hour"),
    )


def start_summaries(messages: DataFrame, root: str, checkpoint: str, trigger: str = TRIGGER) -> StreamingQuery:
    """Keep the minute summaries of the message stream current in ``root``.  One stream at a time per table."""
    return (
        messages.writeStream.queryName("summaries-1m")
        .foreachBatch(MergeBatch(root))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger)
        .start()
    )


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The stored summaries, as :func:`~logpulse.operators.summaries.long_range_metrics` takes them."""
    return DayTable(root, by="hour").read(spark, SUMMARY_1M)
