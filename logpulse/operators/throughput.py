"""Event throughput over event time.

The progress report is a running total over 5-second buckets.  A running sum
over one global window would move every bucket into a single task, so the
prefix sum is done in two levels: per-day totals (one row per day) give each
day its offset, and the in-day running sum is partitioned by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, floor_time


def throughput_summary(df: DataFrame) -> DataFrame:
    """Events, seconds from first to last event, and events per second.

    The divisor is floored at 0.001 s; on no rows events is 0, the rest null.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("events"),
        F.min(F.unix_micros("event_time")).alias("_lo"),
        F.max(F.unix_micros("event_time")).alias("_hi"),
    )
    elapsed = (F.col("_hi") - F.col("_lo")) / F.lit(float(MICROS_PER_SECOND))
    return agg.select(
        "events",
        elapsed.alias("elapsed_s"),
        (F.col("events") / F.greatest(elapsed, F.lit(0.001))).alias("avg_rate"),
    )


def bucket_counts(df: DataFrame, every_s: int = 5) -> DataFrame:
    """Rows per epoch-aligned bucket of ``every_s`` seconds (non-empty only)."""
    step = every_s * MICROS_PER_SECOND
    return df.groupBy(F.unix_micros(floor_time(F.col("event_time"), step)).alias("bucket_us")).agg(
        F.count(F.lit(1)).alias("events")
    )


def running_progress(buckets: DataFrame, every_s: int = 5) -> DataFrame:
    """Running total and mean rate over (bucket_us, events) rows."""
    step = every_s * MICROS_PER_SECOND
    b = buckets.withColumn("_day", F.floor(F.col("bucket_us") / F.lit(MICROS_PER_DAY)))
    days = b.groupBy("_day").agg(
        F.sum("events").alias("_day_events"), F.min("bucket_us").alias("_day_first")
    )
    day_order = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(
        "_day",
        F.coalesce(F.sum("_day_events").over(day_order), F.lit(0)).alias("_before"),
        F.min("_day_first").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)).alias(
            "_first"
        ),
    )
    first_bucket = F.min("_first").over(Window.partitionBy(F.lit(0)))
    in_day = Window.partitionBy("_day").orderBy("bucket_us").rowsBetween(Window.unboundedPreceding, 0)
    joined = b.join(offsets.withColumn("_origin", first_bucket), "_day")
    sent = F.col("_before") + F.sum("events").over(in_day)
    end_us = F.col("bucket_us") + F.lit(step)
    seconds = (end_us - F.col("_origin")) / F.lit(float(MICROS_PER_SECOND))
    return joined.select(
        F.timestamp_micros(end_us).alias("bucket_end"),
        F.col("events").cast("bigint").alias("events"),
        sent.cast("bigint").alias("sent"),
        (sent / seconds).alias("avg_rate"),
    )


def throughput_progress(df: DataFrame, every_s: int = 5) -> DataFrame:
    """Every ``every_s`` seconds of event time: events, running total, mean rate.

    The mean rate is measured from the first bucket's start to this bucket's
    end; empty buckets have no row.
    """
    return running_progress(bucket_counts(df, every_s), every_s)


# --- reference SQL (DuckDB), used by the tests ------------------------------


def throughput_summary_sql(source: str) -> str:
    return f"""
SELECT count(*) AS events,
       (max(epoch_us(event_time)) - min(epoch_us(event_time))) / 1e6 AS elapsed_s,
       count(*) / greatest((max(epoch_us(event_time)) - min(epoch_us(event_time))) / 1e6, 0.001) AS avg_rate
FROM {source}
"""


def throughput_progress_sql(source: str, ctes: str = "") -> str:
    lead = f"{ctes}," if ctes else ""
    return f"""
WITH {lead} b AS (
  SELECT epoch_us(event_time) - epoch_us(event_time) % 5000000 AS bucket_us, count(*) AS events
  FROM {source} GROUP BY 1
),
r AS (
  SELECT bucket_us, events,
         sum(events) OVER (ORDER BY bucket_us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sent,
         min(bucket_us) OVER () AS origin
  FROM b
)
SELECT to_timestamp(0) + to_microseconds(bucket_us + 5000000) AS bucket_end, events,
       CAST(sent AS BIGINT) AS sent, sent / ((bucket_us + 5000000 - origin) / 1e6) AS avg_rate
FROM r
"""


#: Events, elapsed seconds and mean rate over all logs rows.
THROUGHPUT_SUMMARY_SQL = throughput_summary_sql("logs")

#: Per 5-second bucket: events, running total and running mean rate.
THROUGHPUT_PROGRESS_SQL = throughput_progress_sql("logs")
