"""Metrics over hours and days from stored minute summaries.

Quantiles of minutes can't be averaged into those of an hour.  So a summary
keeps a KLL sketch of the latencies instead, a few kilobytes however many
requests the minute had.  Sketches merge, and the merged one has the same
accuracy as one made from all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logpulse.functions.status import is_error
from logpulse.functions.time import minute_of, utc_date
from logpulse.operators.metrics import error_rate

#: Sketch size.  Quantiles are then off by less than half a percent of the ranks.
SKETCH_K = 800

#: Stored minute summaries, by day.
SUMMARY_1M = (
    T.StructType()
    .add("minute", "timestamp")
    .add("service", "string")
    .add("total_requests", "long")
    .add("error_count", "long")
    .add("latency", "binary")
    .add("day", "date")
)

SPANS = ("hour", "day")


def minute_summaries(logs: DataFrame) -> DataFrame:
    """Per minute and service: requests, errors and a latency sketch."""
    return logs.groupBy(minute_of(F.col("event_time")).alias("minute"), "service").agg(
        F.count("*").alias("total_requests"),
        F.count_if(is_error()).alias("error_count"),
        F.kll_sketch_agg_double(F.col("latency_ms").cast("double"), SKETCH_K).alias("latency"),
    ).withColumn("day", utc_date(F.col("minute")))


def long_range_metrics(summaries: DataFrame) -> DataFrame:
    """Per span ("hour" or "day"), its start and service: requests, errors, error rate, p95 and p50 latency.

    Takes the rows of :func:`minute_summaries`.  Days are built from the hours.
    """

    def rolled(rows: DataFrame, span: str) -> DataFrame:
        start = F.timestamp_micros(F.unix_micros("start") - F.pmod(F.unix_micros("start"), F.lit((3_600 if span == "hour" else 86_400) * 1_000_000)))
        return rows.groupBy(start.alias("start"), "service").agg(
            F.sum("total_requests").alias("total_requests"), F.sum("error_count").alias("error_count"), F.kll_merge_agg_double("latency").alias("latency")
        )

    hours = rolled(summaries.withColumnRenamed("minute", "start"), "hour")
    both = hours.select(F.lit("hour").alias("span"), "*").union(rolled(hours, "day").select(F.lit("day").alias("span"), "*"))
    quantiles = F.kll_sketch_get_quantile_double("latency", F.array(F.lit(0.95), F.lit(0.5)))
    return both.withColumn("q", quantiles).select(
        "span", "start", "service", "total_requests", "error_count", error_rate(F.col("error_count"), F.col("total_requests")).alias("error_rate"),
        F.col("q")[0].alias("p95_latency_ms"), F.col("q")[1].alias("p50_latency_ms"),
    )
