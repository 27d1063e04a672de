"""Status, severity and latency expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Error-rate thresholds of the dashboard's health colours.
WARN_RATE = 0.02
CRITICAL_RATE = 0.05


def is_error(status: Column | None = None) -> Column:
    """A request is an error when its HTTP status is 500 or above."""
    status = F.col("status_code") if status is None else status
    return status >= 500


def status_class(status: Column | None = None) -> Column:
    """HTTP status divided by 100, rounded down (5 for 503)."""
    status = F.col("status_code") if status is None else status
    return F.floor(status / F.lit(100)).cast("int")


def health_band(rate: Column, warn: float = WARN_RATE, critical: float = CRITICAL_RATE) -> Column:
    """'green' below ``warn``, 'orange' from ``warn``, 'red' from ``critical``."""
    return (
        F.when(rate.isNull(), F.lit(None).cast("string"))
        .when(rate >= critical, F.lit("red"))
        .when(rate >= warn, F.lit("orange"))
        .otherwise(F.lit("green"))
    )


def clean_latency_value(latency: Column, floor: float = 1.0) -> Column:
    """Clamp latency to ``floor`` and round to 2 decimals, ties to even.

    ``greatest`` skips nulls, so a null latency is guarded to stay null.
    """
    clamped = F.greatest(latency.cast("double"), F.lit(float(floor)))
    return F.when(latency.isNull(), F.lit(None)).otherwise(F.bround(clamped, 2)).cast("float")
