"""Error messages grouped by what they say, whatever their numbers and stack traces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions.status import is_error


def message_pattern(message: Column) -> Column:
    """The first line of ``message``, trimmed, with each run of digits as one ``#``; '' for null."""
    line = F.btrim(F.substring_index(F.coalesce(message, F.lit("")), "\n", 1), F.lit(" \t\r"))
    return F.regexp_replace(line, "[0-9]+", "#")


def error_patterns(logs: DataFrame) -> DataFrame:
    """Per service and pattern of its error rows: how many, first and last time, and one whole message (the smallest)."""
    return logs.where(is_error()).groupBy("service", message_pattern(F.col("message")).alias("pattern")).agg(
        F.count(F.lit(1)).alias("errors"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.min("message").alias("example"),
    )


# --- reference SQL (DuckDB), used by the tests ------------------------------

#: Error rows per service and message pattern.
ERROR_PATTERNS_SQL = """
SELECT service, regexp_replace(trim(split_part(coalesce(message, ''), chr(10), 1), ' ' || chr(9) || chr(13)), '[0-9]+', '#', 'g') AS pattern,
       count(*) AS errors, min(event_time) AS first_seen, max(event_time) AS last_seen, min(message) AS example
FROM logs WHERE status_code >= 500 GROUP BY ALL
"""
