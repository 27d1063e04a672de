"""Incident windows kept as live state across micro-batches and restarts.

The state of the latch lives in two Parquet tables under one folder:

* ``triggers``: distinct ``(service, t)`` trigger times, partitioned by
  day and store batch id, so a replayed micro-batch rewrites its own part;
* ``windows``: ``(service, start_us)`` of every window so far, partitioned
  by the day of its start.

A service's latch depends only on its earlier triggers.  For a batch whose
earliest trigger of a service is at ``t``, every window that starts before
``p`` is final, where ``p`` is the start of the window holding ``t`` (or
``t`` when no window holds it): no window is open at ``p``.  The batch
therefore reruns the latch, per touched service, only over the stored
triggers at or after ``p``, and replaces the windows from ``p`` on.  Rows
arriving in event order reopen only the newest window; a late trigger
reopens only the span after it.  The result equals the latch over all
triggers in event-time order, whatever order they arrived in.

Recomputed days are rewritten whole.  A day that had windows also gets one
marker row (null service), so if its windows all moved, it is replaced by an
empty day instead of keeping them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logpulse.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND
from logpulse.operators.incidents import HOLD_SECONDS, trigger_times, window_openers
from logpulse.sources import wire
from logpulse.sources.days import DayTable
from logpulse.streaming.ingest import TRIGGER, batch_name

WINDOW_STATE = T.StructType(
    [
        T.StructField("service", T.StringType()),
        T.StructField("start_us", T.LongType()),
        T.StructField("day", T.LongType()),
    ]
)
TRIGGER_LOG = T.StructType(
    [
        T.StructField("service", T.StringType()),
        T.StructField("t", T.LongType()),
        T.StructField("day", T.LongType()),
        T.StructField("batch", T.StringType()),
    ]
)


def _day(us: F.Column) -> F.Column:
    return F.floor(us / F.lit(MICROS_PER_DAY)).cast("long")


def _overwrite(df: DataFrame, root: str, *partitions: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(root)
    )


def _read(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("basePath", root).parquet(root)


class IncidentState:
    """foreachBatch writer that advances the per-service latch state."""

    def __init__(self, state: str, hold_s: int = HOLD_SECONDS, name: str = "incidents"):
        self.triggers = f"{state}/triggers"
        self.windows = DayTable(f"{state}/windows")
        self.hold = hold_s * MICROS_PER_SECOND
        self.hold_s = hold_s
        self.name = name

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        name = batch_name(self.name, batch_id)
        new = (
            trigger_times(wire.decode_logs(messages))
            .select("service", "t", _day(F.col("t")).alias("day"), F.lit(name).alias("batch"))
            .persist()
        )
        try:
            earliest = new.agg(F.min("t")).first()[0]
            if earliest is not None:
                _overwrite(new, self.triggers, "day", "batch")
                self._advance(new.groupBy("service").agg(F.min("t").alias("t_min")), earliest)
        finally:
            new.unpersist()

    def _advance(self, firsts: DataFrame, earliest: int) -> None:
        """Rerun the latch of each service from its earliest new trigger on."""
        spark = firsts.sparkSession
        windows = self.windows.read(spark, WINDOW_STATE)
        # A window holding t started after t - hold: read only from that day on.
        holding = (
            windows.where((F.col("day") >= _day(F.lit(earliest - self.hold))) & F.col("service").isNotNull())
            .join(firsts, "service")
            .where((F.col("start_us") <= F.col("t_min")) & (F.col("t_min") < F.col("start_us") + F.lit(self.hold)))
            .select("service", F.col("start_us").alias("_held"))
        )
        points = (
            firsts.join(holding, "service", "left")
            .select("service", F.coalesce(F.col("_held"), F.col("t_min")).alias("p"))
            .persist()
        )
        try:
            from_day = points.agg(F.min("p")).first()[0] // MICROS_PER_DAY
            stored = _read(spark, self.triggers, TRIGGER_LOG).where(F.col("day") >= F.lit(from_day))
            rerun = stored.join(points, "service").where(F.col("t") >= F.col("p")).select("service", "t").distinct()
            fresh = window_openers(rerun, self.hold_s).select("service", "start_us")

            old = windows.where(F.col("day") >= F.lit(from_day))
            kept = (
                old.where(F.col("service").isNotNull())
                .join(points, "service", "left")
                .where(F.col("p").isNull() | (F.col("start_us") < F.col("p")))
                .select("service", "start_us")
            )
            dated = kept.unionByName(fresh).withColumn("day", _day(F.col("start_us")))
            markers = old.select("day").distinct().select(
                F.lit(None).cast("string").alias("service"), F.lit(None).cast("long").alias("start_us"), "day"
            )
            self.windows.replace(dated.unionByName(markers), ["service", "start_us"])
        finally:
            points.unpersist()


def read_windows(spark: SparkSession, state: str, hold_s: int = HOLD_SECONDS) -> DataFrame:
    """The current windows: ``service``, ``start``, ``end``."""
    hold = hold_s * MICROS_PER_SECOND
    return (
        DayTable(f"{state}/windows").read(spark, WINDOW_STATE)
        .where(F.col("service").isNotNull())
        .select(
            "service",
            F.timestamp_micros("start_us").alias("start"),
            F.timestamp_micros(F.col("start_us") + F.lit(hold)).alias("end"),
        )
    )


def start_incident_windows(
    messages: DataFrame,
    state: str,
    checkpoint: str,
    hold_s: int = HOLD_SECONDS,
    trigger: str = TRIGGER,
) -> StreamingQuery:
    """Keep the incident windows of the message stream in the folder ``state``."""
    return (
        messages.writeStream.queryName("incident-windows")
        .foreachBatch(IncidentState(state, hold_s))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger)
        .start()
    )
