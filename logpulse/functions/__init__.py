"""Column expressions shared by batch and streaming jobs."""

from logpulse.functions.status import (
    clean_latency_value,
    health_band,
    is_error,
    status_class,
)
from logpulse.functions.time import (
    floor_time,
    format_event_time,
    lag_ms,
    minute_of,
    parse_event_time,
    to_millis,
    ts_literal,
    utc_date,
)

__all__ = [
    "clean_latency_value",
    "floor_time",
    "format_event_time",
    "health_band",
    "is_error",
    "lag_ms",
    "minute_of",
    "parse_event_time",
    "status_class",
    "to_millis",
    "ts_literal",
    "utc_date",
]
