"""Wire, table and result schemas."""

from __future__ import annotations

from pyspark.sql import types as T

#: The eight fields of one log event, in wire order.
EVENT_FIELDS = [
    "event_time",
    "service",
    "level",
    "status_code",
    "latency_ms",
    "message",
    "host",
    "trace_id",
]

#: Text fields of an event; missing values are stored as ''.
TEXT_FIELDS = ["service", "level", "message", "host", "trace_id"]

#: Columns of the stored log table, in table order.
LOG_COLUMNS = [
    "event_time",
    "ingested_at",
    "service",
    "level",
    "status_code",
    "latency_ms",
    "message",
    "host",
    "trace_id",
]

LOGS = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("service", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("latency_ms", T.FloatType()),
        T.StructField("message", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("trace_id", T.StringType()),
    ]
)

#: Stored table: the log columns, the batch a row came in, and the two partition columns.
STORED = T.StructType(
    LOGS.fields
    + [
        T.StructField("batch_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("writer", T.StringType()),
    ]
)

#: Raw messages as delivered by the topic (or a dump of it).
RAW = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

#: Each JSON field is first read as text so that quoted numbers, epochs and
#: bad values can be judged one by one instead of failing the record.
WIRE_TEXT = T.StructType(
    [T.StructField(name, T.StringType()) for name in EVENT_FIELDS]
    + [T.StructField("_corrupt", T.StringType())]
)

SERVICE_CATALOG = T.StructType(
    [
        T.StructField("service", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("tier", T.IntegerType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("retired_on", T.DateType()),
    ]
)

STATUS_MESSAGES = T.StructType(
    [
        T.StructField("status_class", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("message", T.StringType()),
    ]
)

METRICS_1M = T.StructType(
    [
        T.StructField("minute", T.TimestampType()),
        T.StructField("service", T.StringType()),
        T.StructField("total_requests", T.LongType()),
        T.StructField("error_count", T.LongType()),
        T.StructField("error_rate", T.DoubleType()),
        T.StructField("p95_latency_ms", T.DoubleType()),
        T.StructField("p50_latency_ms", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "logs": LOGS,
    "direct_inserts": LOGS,
    "log_lines": RAW,
    "service_catalog": SERVICE_CATALOG,
    "status_messages": STATUS_MESSAGES,
}
