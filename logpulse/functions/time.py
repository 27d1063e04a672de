"""Time expressions: event-time parsing and formatting, buckets, lag.

Buckets and dates are computed from epoch microseconds, so they are UTC
whatever the session time zone is, and stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def ts_literal(value) -> Column:
    """A TIMESTAMP literal for a UTC instant given as text or datetime.

    Text such as ``'2026-12-15 00:00:00'`` is read as UTC.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        micros = int(value.timestamp()) * MICROS_PER_SECOND + value.microsecond
        return F.timestamp_micros(F.lit(micros))
    text = str(value).strip().replace("T", " ")
    parsed = _dt.datetime.fromisoformat(text)
    return ts_literal(parsed)


def to_utc(value: str | _dt.datetime) -> _dt.datetime:
    """A UTC instant given as text or datetime, as an aware UTC datetime."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.strip().replace("T", " "))
    if value.tzinfo is None:
        return value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def to_millis(value) -> int:
    """Epoch milliseconds of a UTC instant given as text or datetime."""
    return int(to_utc(value).timestamp() * 1000)


def floor_time(ts: Column, step_micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``step_micros`` holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_micros)))


def minute_of(ts: Column) -> Column:
    """``ts`` truncated to the minute, in UTC."""
    return floor_time(ts, MICROS_PER_MINUTE)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts`` (the partition key of the store)."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def lag_ms(start: Column, end: Column) -> Column:
    """Whole milliseconds from ``start`` to ``end``; negative under clock skew."""
    return F.unix_millis(end) - F.unix_millis(start)


def truncate_to_millis(ts: Column) -> Column:
    return F.timestamp_millis(F.unix_millis(ts))


# Accepted event_time text forms.  `\z` is the very end; `$` would let a final newline pass.
_SPACE_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"
_ISO_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})\z"
_DATE_FORM = r"^\d{4}-\d{2}-\d{2}\z"
_EPOCH_SECONDS = r"^\d{10}\z"
_EPOCH_MILLIS = r"^\d{13}\z"


def parse_event_time(text: Column) -> Column:
    """Lenient event-time parsing, truncated to milliseconds, as UTC.

    Accepts ``yyyy-MM-dd HH:mm:ss[.fraction]`` (UTC), ISO 8601 with ``T``
    and ``Z`` or an offset, a date alone (midnight), and 10-digit (seconds)
    or 13-digit (milliseconds) epochs.  Anything else gives null.
    """
    fraction = F.regexp_extract(text, r"^[^.]*\.(\d+)", 1)
    fraction_ms = F.when(fraction == "", F.lit(0)).otherwise(
        F.rpad(F.substring(fraction, 1, 3), 3, "0").cast("int")
    )
    zone = F.regexp_extract(text, r"(Z|[+-]\d{2}:?\d{2})$", 1)
    offset = F.when(zone == "Z", F.lit("+00:00")).otherwise(
        F.regexp_replace(zone, r"^([+-]\d{2})(\d{2})$", "$1:$2")
    )
    clock = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))
    space_base = F.try_to_timestamp(
        F.concat(clock, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")
    )
    iso_base = F.try_to_timestamp(F.concat(clock, offset), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    date_base = F.try_to_timestamp(
        F.concat(text, F.lit(" 00:00:00+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")
    )

    def with_fraction(base: Column) -> Column:
        return F.timestamp_millis(F.unix_millis(base) + fraction_ms)

    return (
        F.when(text.rlike(_SPACE_FORM), with_fraction(space_base))
        .when(text.rlike(_ISO_FORM), with_fraction(iso_base))
        .when(text.rlike(_DATE_FORM), date_base)
        .when(text.rlike(_EPOCH_SECONDS), F.timestamp_seconds(text.try_cast("bigint")))
        .when(text.rlike(_EPOCH_MILLIS), F.timestamp_millis(text.try_cast("bigint")))
    )


def format_event_time(ts: Column) -> Column:
    """UTC text with three fraction digits, truncated: the wire format.

    ``date_format`` renders in the session zone, so the instant is first
    shifted by that zone's offset; under a UTC session this is a no-op.
    """
    return F.date_format(
        F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSS"
    )
