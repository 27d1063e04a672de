"""Alerts on error rates that stay open until a service is healthy again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.status import health_band, is_error
from logpulse.functions.time import MICROS_PER_MINUTE


def health_alerts(logs: DataFrame, over_minutes: int = 5) -> DataFrame:
    """Per service, when its error rate turned red and when it was green again.

    The rate of a minute covers the last ``over_minutes``.  Between the two
    thresholds an alert stays as it is, so it doesn't flap.  A service without
    rows in that time has no rate, which ends its alert.  Rows are first counted
    by minute, so the windows per service hold minutes and not rows.
    """
    minute = F.floor(F.unix_micros("event_time") / MICROS_PER_MINUTE)
    counts = logs.groupBy("service", minute.alias("m")).agg(F.count("*").alias("n"), F.count_if(is_error()).alias("e"))
    last = logs.agg(F.floor(F.unix_micros(F.max("event_time")) / MICROS_PER_MINUTE)).first()[0]
    each = counts.select("service", F.explode(F.sequence(F.col("m"), F.col("m") + over_minutes - 1)).alias("m"), "n", "e")
    rates = each.where(F.col("m") <= F.lit(last)).groupBy("service", "m").agg((F.sum("e") / F.sum("n")).alias("rate"))

    order = Window.partitionBy("service").orderBy("m")
    following = F.lead("m").over(order)
    # The first minute without a rate stands for all up to the next rate.
    silent = (F.coalesce(following, F.lit(last) + 1) > F.col("m") + 1)
    here, after = F.struct("m", "rate"), F.struct((F.col("m") + 1).alias("m"), F.lit(None).cast("double").alias("rate"))
    judged = rates.select("service", F.when(silent, F.array(here, after)).otherwise(F.array(here)).alias("j")).select("service", F.inline("j"))

    band = health_band(F.col("rate"))
    turn = F.when(band == "red", True).when(band.isNull() | (band == "green"), False)
    state = judged.withColumn("open", F.coalesce(F.last(turn, ignorenulls=True).over(order), F.lit(False)))
    raised = F.col("open") & ~F.lag("open", 1, False).over(order)
    numbered = state.withColumn("raised", raised).withColumn("alert", F.sum(F.col("raised").cast("int")).over(order)).where("alert > 0")

    def at(open_: bool):
        return F.timestamp_micros(F.min(F.when(F.col("open") == open_, F.col("m"))) * MICROS_PER_MINUTE)

    peak = F.max(F.when(F.col("open"), F.col("rate")))
    alerts = numbered.groupBy("service", "alert").agg(at(True).alias("raised_at"), at(False).alias("cleared_at"), peak.alias("peak_error_rate"))
    return alerts.drop("alert")


# --- reference SQL (DuckDB), used by the tests ------------------------------

#: Alerts over five minutes, judged minute by minute.
HEALTH_ALERTS_SQL = """
WITH RECURSIVE c AS (
  SELECT service, epoch_us(event_time) // 60000000 AS m, count(*) AS n, count(*) FILTER (WHERE status_code >= 500) AS e FROM logs GROUP BY ALL
),
g AS (
  SELECT service, unnest(range(min(m), (SELECT max(m) + 1 FROM c))) AS m FROM c GROUP BY service
),
r AS (
  SELECT service, m, sum(e) OVER w / sum(n) OVER w AS rate FROM g LEFT JOIN c USING (service, m)
  WINDOW w AS (PARTITION BY service ORDER BY m ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
red AS (SELECT service, m FROM r WHERE rate >= 0.05),
well AS (SELECT service, m FROM r WHERE rate < 0.02 OR rate IS NULL),
a(service, up, down) AS (
  SELECT service, up, (SELECT min(m) FROM well WHERE well.service = f.service AND m > up)
  FROM (SELECT service, min(m) AS up FROM red GROUP BY service) f
  UNION ALL
  SELECT service, up, (SELECT min(m) FROM well WHERE well.service = f.service AND m > up)
  FROM (SELECT a.service, (SELECT min(m) FROM red WHERE red.service = a.service AND m > a.down) AS up FROM a WHERE a.down IS NOT NULL) f
  WHERE up IS NOT NULL
)
SELECT a.service, to_timestamp(0) + to_microseconds(up * 60000000) AS raised_at,
       to_timestamp(0) + to_microseconds(down * 60000000) AS cleared_at, max(rate) AS peak_error_rate
FROM a JOIN r ON r.service = a.service AND r.m >= up AND (down IS NULL OR r.m < down) GROUP BY ALL
"""
