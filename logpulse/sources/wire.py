"""The JSON-lines wire format of log events.

Decoding is lenient in the way the store's row format is: one message may
hold several objects on separate lines, numbers may arrive quoted, missing
or null fields take their type's default ('' or 0) and unknown keys are
ignored.  Lines that cannot be decoded are not dropped silently and do not
fail the batch: they come out with a reason, for a quarantine.

Everything runs as built-in column expressions (split, from_json, regex
tests, casts), so decoding stays in the JVM and in whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logpulse.functions.time import format_event_time, parse_event_time
from logpulse.schema import EVENT_FIELDS, TEXT_FIELDS, WIRE_TEXT
from logpulse.session import checkpoint_root, configure

#: Reasons a line is rejected, in the order the rules are checked.
REASONS = ["malformed_json", "bad_event_time", "bad_status_code", "bad_latency"]

#: Strict JSON: the lenient extras of Spark's reader are switched off.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
}

_BLANK = r"^\s*$"
_DIGITS = r"^\d+\z"
_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
MAX_STATUS = 65535


def split_lines(raw: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per non-blank line of each message, with its line number.

    A null message has no lines; blank and white-space lines are skipped.
    """
    keep = [c for c in (keep if keep is not None else raw.columns) if c != value]
    exploded = raw.select(
        *keep, F.posexplode(F.split(F.col(value), "\n", -1)).alias("line_no", "line")
    )
    return exploded.where(~F.col("line").rlike(_BLANK))


def _status_ok(text: Column) -> Column:
    return text.isNull() | (text.rlike(_DIGITS) & F.coalesce(text.try_cast("bigint") <= MAX_STATUS, F.lit(False)))


def _latency_ok(text: Column) -> Column:
    return text.isNull() | text.rlike(_NUMBER)


def decode_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed event columns plus ``reason`` (null when the line is accepted).

    Other columns of ``lines`` pass through unchanged.
    """
    # The reader stops where its value ends.  As the first of two elements of an
    # array, an object must be all there is on the line for the second to follow.
    # The second holds the line's own hash, which no line can contain.
    end = F.md5(F.encode(F.col(line), "utf-8"))
    both = F.from_json(F.concat(F.lit("["), F.col(line), F.lit(',{"trace_id":"'), end, F.lit('"}]')), T.ArrayType(WIRE_TEXT), JSON_OPTIONS)
    parsed = lines.withColumn("_all", both).withColumn("_j", F.get("_all", F.lit(0)))
    f = {name: F.col("_j").getField(name) for name in EVENT_FIELDS}
    event_time = parse_event_time(f["event_time"])
    malformed = (
        F.col("_j").isNull()
        | (F.size("_all") != 2)
        | ~F.get("_all", F.lit(1)).getField("trace_id").eqNullSafe(end)
        | F.col("_j").getField("_corrupt").isNotNull()
    )
    reason = (
        F.when(malformed, F.lit("malformed_json"))
        .when(event_time.isNull(), F.lit("bad_event_time"))
        .when(~_status_ok(f["status_code"]), F.lit("bad_status_code"))
        .when(~_latency_ok(f["latency_ms"]), F.lit("bad_latency"))
    )
    typed = {
        "event_time": event_time,
        "status_code": F.coalesce(f["status_code"].try_cast("int"), F.lit(0)),
        "latency_ms": F.coalesce(f["latency_ms"].try_cast("float"), F.lit(0.0).cast("float")),
    }
    for name in TEXT_FIELDS:
        typed[name] = F.coalesce(f[name], F.lit(""))
    passthrough = [F.col(c) for c in lines.columns]
    return parsed.select(
        *passthrough,
        *[F.when(reason.isNull(), typed[name]).alias(name) for name in EVENT_FIELDS],
        reason.alias("reason"),
    )


def decode(raw: DataFrame, value: str = "value") -> DataFrame:
    """Split and decode raw messages: every non-blank line, accepted or not."""
    keep = [c for c in raw.columns if c != value]
    return decode_lines(split_lines(raw, value, keep))


def _rows_where(decoded: DataFrame, cond: Column, *cols: Column) -> DataFrame:
    """``cols`` of the rows where ``cond`` holds.

    Written as the explode of a zero- or one-element array instead of a
    filter: a filter would be pushed below the decoding projection with the
    JSON parse copied into it, parsing every line twice.
    """
    picked = F.when(cond, F.array(F.struct(*cols)))
    return decoded.select(F.explode(picked).alias("_row")).select("_row.*")


def accepted(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 8 typed event fields of accepted lines, and the message's columns named in ``keep``."""
    return _rows_where(decoded, F.col("reason").isNull(), *[F.col(c) for c in [*EVENT_FIELDS, *keep]])


def rejected(decoded: DataFrame) -> DataFrame:
    """``(value, reason)`` for every rejected line, the line as it stands."""
    return _rows_where(decoded, F.col("reason").isNotNull(), F.col("line").alias("value"), F.col("reason"))


def decode_logs(raw: DataFrame, value: str = "value") -> DataFrame:
    """Raw JSON-lines messages to typed log events (accepted lines only)."""
    return accepted(decode(raw, value))


def decode_rejects(raw: DataFrame, value: str = "value") -> DataFrame:
    """Every raw line that cannot be decoded, with the first failing rule."""
    return rejected(decode(raw, value))


def reject_summary(raw: DataFrame, value: str = "value") -> DataFrame:
    """Rejected lines per reason, with their share of all non-blank lines."""
    decoded = decode(raw, value)
    per_reason = decoded.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
    # One row per reason plus one for accepted lines: the total comes from
    # that tiny result, not from a second pass over the messages.
    total = F.sum("lines").over(Window.partitionBy())
    return (
        per_reason.withColumn("_all", total)
        .where(F.col("reason").isNotNull())
        .select("reason", "lines", (F.col("lines") / F.col("_all")).alias("share"))
    )


def topic_fields(raw: DataFrame, value: str = "value", at: str = "kafka_ts") -> DataFrame:
    """Which top-level fields clients send, with which JSON types, how often and since when.

    Counts every line that is a JSON object, whether or not its event is accepted.
    A field given twice in one line counts once per type.
    """
    lines = decode(raw.select(F.col(value), F.col(at).alias("_at")), value)
    objects = _rows_where(lines, ~F.col("reason").eqNullSafe("malformed_json"), F.col("line"), F.col("_at"))
    # Texts keep their quotes only in a variant, so "503" and 503 stay apart.
    entries = F.map_entries(F.from_json("line", T.MapType(T.StringType(), T.VariantType()), JSON_OPTIONS))
    sent = F.transform(entries, lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("type")))
    # One entry without a field per line, so that the total comes out of the same pass.
    line = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("type")))
    each = objects.select("_at", F.explode(F.concat(line, F.array_distinct(sent))).alias("s"))
    checkpoint_root(configure(raw.sparkSession))
    counts = each.groupBy("s.field", "s.type").agg(F.count("*").alias("lines"), F.min("_at").alias("first_seen"), F.max("_at").alias("last_seen")).checkpoint()
    total = counts.where(F.col("field").isNull()).select(F.col("lines").alias("_all")).first()
    share = F.col("lines") / F.lit(total[0] if total else None)
    return counts.where(F.col("field").isNotNull()).select("field", "type", "lines", share.alias("share"), "first_seen", "last_seen")


def json_type(value: Column) -> Column:
    """The JSON type of a variant: string, number, boolean, null, object or array."""
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (kind == "VOID"), "null")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def encode_value(df: DataFrame) -> Column:
    """The 8-key JSON message of each row, keys in wire order."""
    fields = [format_event_time(F.col("event_time")).alias("event_time")] + [
        F.col(name) for name in EVENT_FIELDS[1:]
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def encode_logs(df: DataFrame) -> DataFrame:
    """Serialise rows to the wire message; ``ingested_at`` is not written."""
    return df.select(encode_value(df).alias("value"))


# --- reference SQL (DuckDB), used by the tests ------------------------------

#: Common table expressions decoding ``log_lines`` into typed rows
#: (``decoded``: reason null when accepted).  Epoch milliseconds are built
#: from text without consulting any time zone.
DECODED_LINES_CTES = r"""
lines AS (
  SELECT line FROM (SELECT unnest(string_split(value, chr(10))) AS line FROM log_lines)
  WHERE NOT regexp_matches(line, '^[ \t\r\f\x0B]*$')
),
objects AS (
  SELECT line,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
  FROM lines
),
texts AS (
  SELECT line, is_object,
         CASE WHEN is_object THEN json_extract_string(line, '$.event_time') END AS et,
         CASE WHEN is_object THEN json_extract_string(line, '$.service') END AS service,
         CASE WHEN is_object THEN json_extract_string(line, '$.level') END AS level,
         CASE WHEN is_object THEN json_extract_string(line, '$.status_code') END AS sc,
         CASE WHEN is_object THEN json_extract_string(line, '$.latency_ms') END AS lat,
         CASE WHEN is_object THEN json_extract_string(line, '$.message') END AS message,
         CASE WHEN is_object THEN json_extract_string(line, '$.host') END AS host,
         CASE WHEN is_object THEN json_extract_string(line, '$.trace_id') END AS trace_id
  FROM objects
),
times AS (
  SELECT *,
    CASE
      WHEN regexp_matches(et, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$')
        THEN epoch_ms(try_strptime(substr(et, 1, 19), '%Y-%m-%d %H:%M:%S'))
             + coalesce(TRY_CAST(nullif(rpad(substr(regexp_extract(et, '\.(\d+)', 1), 1, 3), 3, '0'), '000') AS BIGINT), 0)
      WHEN regexp_matches(et, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})$')
        THEN epoch_ms(try_strptime(replace(substr(et, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S'))
             + coalesce(TRY_CAST(nullif(rpad(substr(regexp_extract(et, '\.(\d+)', 1), 1, 3), 3, '0'), '000') AS BIGINT), 0)
             - CASE WHEN regexp_extract(et, '(Z|[+-]\d{2}:?\d{2})$', 1) = 'Z' THEN 0
                    ELSE (CASE WHEN regexp_extract(et, '([+-])\d{2}:?\d{2}$', 1) = '-' THEN -1 ELSE 1 END)
                         * (TRY_CAST(regexp_extract(et, '[+-](\d{2}):?\d{2}$', 1) AS BIGINT) * 60
                            + TRY_CAST(regexp_extract(et, '[+-]\d{2}:?(\d{2})$', 1) AS BIGINT)) * 60000
               END
      WHEN regexp_matches(et, '^\d{4}-\d{2}-\d{2}$')
        THEN epoch_ms(try_strptime(et, '%Y-%m-%d'))
      WHEN regexp_matches(et, '^\d{10}$') THEN TRY_CAST(et AS BIGINT) * 1000
      WHEN regexp_matches(et, '^\d{13}$') THEN TRY_CAST(et AS BIGINT)
    END AS et_ms
  FROM texts
),
decoded AS (
  SELECT line,
    CASE
      WHEN NOT is_object THEN 'malformed_json'
      WHEN et_ms IS NULL THEN 'bad_event_time'
      WHEN sc IS NOT NULL AND NOT (regexp_matches(sc, '^\d+$') AND TRY_CAST(sc AS BIGINT) <= 65535)
        THEN 'bad_status_code'
      WHEN lat IS NOT NULL AND NOT regexp_matches(lat, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
        THEN 'bad_latency'
    END AS reason,
    to_timestamp(0) + to_milliseconds(et_ms) AS event_time,
    coalesce(service, '') AS service,
    coalesce(level, '') AS level,
    CASE WHEN regexp_matches(sc, '^\d+$') THEN TRY_CAST(sc AS INTEGER) ELSE 0 END AS status_code,
    CASE WHEN regexp_matches(lat, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
         THEN TRY_CAST(lat AS FLOAT) ELSE CAST(0.0 AS FLOAT) END AS latency_ms,
    coalesce(message, '') AS message,
    coalesce(host, '') AS host,
    coalesce(trace_id, '') AS trace_id
  FROM times
),
accepted AS (
  SELECT event_time, service, level, status_code, latency_ms, message, host, trace_id
  FROM decoded WHERE reason IS NULL
)
"""

#: Typed events of the accepted lines of ``log_lines``.
DECODE_LOGS_SQL = f"WITH {DECODED_LINES_CTES} SELECT * FROM accepted"

#: Every rejected line of ``log_lines`` with its reason.
DECODE_REJECTS_SQL = (
    f"WITH {DECODED_LINES_CTES} SELECT line AS value, reason FROM decoded WHERE reason IS NOT NULL"
)

#: Rejected lines per reason with their share of all non-blank lines.
REJECT_SUMMARY_SQL = f"""
WITH {DECODED_LINES_CTES}
SELECT reason, count(*) AS lines,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM decoded) AS share
FROM decoded WHERE reason IS NOT NULL GROUP BY reason
"""
