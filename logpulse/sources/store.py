"""The stored log table: day-partitioned Parquet laid out for time-range reads.

The catalogue holds one partition per UTC day of ``event_time`` and writer.  A
writer is a load, or one arrival day of a stream.  Only the writer adds rows to
its partitions, and maintenance rewrites them once the writer is done.  So a
partition is always replaced as a whole, in one step (see :mod:`.parts`), and a
load that runs again takes the place of its own rows, before and after
maintenance.

Within a file rows are sorted by ``(service, event_time)``; timestamps are written
as INT64 micros, so min/max statistics let per-service time-range filters skip
files and row groups.  Bloom filters on ``trace_id`` do the same for one trace.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.time import MICROS_PER_SECOND, floor_time, to_utc, ts_literal, utc_date
from logpulse.schema import LOG_COLUMNS, STORED
from logpulse.session import configure
from logpulse.sources.parts import Part, PartTable

ORDER_COLUMNS = ["event_date", "writer", "service", "event_time"]

#: One trace is looked up by its id alone, which min/max statistics can't help with.
FILE_OPTIONS = {"parquet.bloom.filter.enabled#trace_id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def log_parts(root: str) -> PartTable:
    """The catalogue's partitions of the store at ``root``."""
    return PartTable(root, ["event_date", "writer"], FILE_OPTIONS)


def create_logs(spark: SparkSession, root: str) -> str:
    """Create the table of the store if absent, and the view that readers use; returns the view's name."""
    configure(spark)
    parts = log_parts(root)
    view = parts.name(spark, "logs")
    if not spark.catalog.tableExists(view):
        spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {_visible(parts.create(spark, STORED))}")
    return view


def _visible(table: str, condition: str = "true") -> str:
    return f"SELECT {', '.join(STORED.names)} FROM {table} WHERE {condition}"


def hide_before(spark: SparkSession, root: str, cut: _dt.datetime) -> None:
    """From now on, readers see no row with an event time before ``cut``."""
    view = create_logs(spark, root)
    condition = f"event_time >= timestamp_micros({int(cut.timestamp()) * 1_000_000}) AND event_date >= DATE '{cut.date()}'"
    spark.sql(f"ALTER VIEW {view} AS {_visible(log_parts(root).name(spark), condition)}")


def stored_rows(df: DataFrame, batch_id: str, writer: str | Column | None = None) -> DataFrame:
    """The log columns with the batch they came in, their day and the writer of their partition."""
    return df.select(
        *LOG_COLUMNS,
        F.lit(batch_id).alias("batch_id"),
        utc_date(F.col("event_time")).alias("event_date"),
        (writer if isinstance(writer, Column) else F.lit(writer or batch_id)).alias("writer"),
    )


def layout(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Range-partition and sort rows by day, writer, service and event time.

    Range partitioning samples the keys, so a service holding a large share
    of the rows is split across many tasks (and files) instead of one.
    """
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *ORDER_COLUMNS)
    return ranged.sortWithinPartitions(*ORDER_COLUMNS)


def write_logs(df: DataFrame, root: str, batch_id: str, partitions: int | None = None) -> None:
    """Add ``df`` to the store at ``root`` as load ``batch_id``, in place of an earlier run of that load."""
    create_logs(df.sparkSession, root)
    log_parts(root).put(layout(stored_rows(df, batch_id), partitions))


def append_logs(df: DataFrame, root: str, batch_id: str, writer: str, again: bool = True) -> None:
    """Add ``df`` as one batch of the stream ``writer``, whose batches of one arrival day share partitions.

    ``again`` says that the batch may have been written before, whole or in part;
    such rows are replaced.  Only one process may write as ``writer`` at a time.
    """
    spark = df.sparkSession
    create_logs(spark, root)
    parts = log_parts(root)
    if again:
        own = parts.read(spark).where(F.col("writer").startswith(f"{writer}-"))
        touched = own.where(F.col("batch_id") == batch_id).select("event_date", "writer").distinct().collect()
        replace_rows(spark, root, [(str(r.event_date), r.writer) for r in touched], F.col("batch_id") != batch_id)
    day = F.concat(F.lit(f"{writer}-"), utc_date(F.col("ingested_at")).cast("string"))
    parts.append(layout(stored_rows(df, batch_id, day)))


def rows_of(spark: SparkSession, root: str, chosen: Sequence[Part]) -> DataFrame:
    """The stored rows of some partitions, whatever readers may see of them."""
    wanted = [f"{day}/{writer}" for day, writer in chosen]
    days = sorted({_dt.date.fromisoformat(day) for day, _ in chosen})
    return log_parts(root).read(spark).where(F.col("event_date").isin(days) & F.concat_ws("/", F.col("event_date").cast("string"), "writer").isin(wanted))


def replace_rows(spark: SparkSession, root: str, chosen: Sequence[Part], keep: Column, files: int | None = None, label: str = "load") -> None:
    """Write some partitions anew with only the rows that ``keep`` selects; one that has none left is dropped."""
    if chosen:
        written = log_parts(root).put(layout(rows_of(spark, root, chosen).where(keep), files), label)
        log_parts(root).drop(spark, [part for part in chosen if part not in written])


def stored_days(spark: SparkSession, root: str) -> list[_dt.date]:
    """The days that the store has rows for, in order."""
    create_logs(spark, root)
    return sorted({_dt.date.fromisoformat(day) for day, _ in log_parts(root).parts(spark) if day[:1].isdigit()})


def read_logs(spark: SparkSession, root: str, first: _dt.date | None = None, last: _dt.date | None = None) -> DataFrame:
    """The stored table, with ``event_date``, ``writer`` and ``batch_id``.

    With ``first`` or ``last``, only the days in that range are listed and read.
    """
    view = create_logs(spark, root)
    spark.catalog.refreshTable(log_parts(root).name(spark))  # another session may have added files
    logs = spark.table(view)
    if first:
        logs = logs.where(F.col("event_date") >= F.lit(first))
    return logs.where(F.col("event_date") <= F.lit(last)) if last else logs


def find_trace(spark: SparkSession, root: str, trace_id: str) -> DataFrame:
    """All rows of one request.  Bloom filters rule out most files without reading them."""
    return read_logs(spark, root).where(F.col("trace_id") == trace_id)


def newest_days(spark: SparkSession, root: str, n: int) -> DataFrame:
    """The newest days of the store that hold at least ``n`` rows together; all days if there are fewer rows.

    For reports on the newest ``n`` rows: the days read double until they suffice.
    """
    days, taken = stored_days(spark, root), 1
    while taken < len(days) and read_logs(spark, root, days[-taken]).limit(n).count() < n:
        taken *= 2
    return read_logs(spark, root, days[-taken] if taken < len(days) else None)


def in_range(df: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with ``start <= event_time < end``; prunes days when partitioned."""
    partitioned = "event_date" in df.columns
    if start is not None:
        df = df.where(F.col("event_time") >= ts_literal(start))
        if partitioned:
            df = df.where(F.col("event_date") >= utc_date(ts_literal(start)))
    if end is not None:
        df = df.where(F.col("event_time") < ts_literal(end))
        if partitioned:
            last = F.timestamp_micros(F.unix_micros(ts_literal(end)) - F.lit(1))
            df = df.where(F.col("event_date") <= utc_date(last))
    return df


def scan_logs(
    spark: SparkSession, root: str, start=None, end=None, services=None
) -> DataFrame:
    """Read one time range ``[start, end)`` of chosen services from the store.

    ``start`` and ``end`` are UTC instants as text or datetime.  Only the days in
    range are listed; the ``event_time`` and ``service`` predicates are pushed to
    the Parquet reader.  Service names match exactly: case and white space matter.
    """
    first, last = (None if t is None else to_utc(t).date() for t in (start, end))
    df = in_range(read_logs(spark, root, first, last), start, end)
    if services is not None:
        df = df.where(F.col("service").isin(list(services)))
    return df


def retention_cut(as_of, days: int = 30) -> Column:
    """The earliest event time a row may have to be kept at ``as_of``.

    A row is kept while its event time, truncated to the second, plus
    ``days`` is later than ``as_of``; that holds exactly for
    ``event_time >= floor_second(as_of - days) + 1 s``.
    """
    shifted = F.timestamp_micros(F.unix_micros(ts_literal(as_of)) - F.lit(days * 86_400 * MICROS_PER_SECOND))
    return F.timestamp_micros(F.unix_micros(floor_time(shifted, MICROS_PER_SECOND)) + F.lit(MICROS_PER_SECOND))


def retention_cut_value(as_of, days: int = 30) -> _dt.datetime:
    """:func:`retention_cut` as a Python UTC datetime, for planning maintenance."""
    shifted = to_utc(as_of) - _dt.timedelta(days=days)
    return shifted.replace(microsecond=0) + _dt.timedelta(seconds=1)


def retained(df: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Read-side retention: the rows a reader may see under the ``days`` rule.

    The cut is a plain lower bound on ``event_time`` (pushed to the scan),
    plus an ``event_date`` bound when the frame is partitioned.  Future rows
    are kept.
    """
    cut = retention_cut(as_of, days)
    df = df.where(F.col("event_time") >= cut)
    if "event_date" in df.columns:
        df = df.where(F.col("event_date") >= utc_date(cut))
    return df


# --- reference SQL (DuckDB), used by the tests ------------------------------

#: UTC date of event_time, without consulting a zone.
SQL_EVENT_DATE = "CAST(make_timestamp(epoch_us(event_time)) AS DATE)"

#: Logs rows kept at 2026-12-15 12:00 under the 30-day rule.
RETAINED_ROWS_SQL = """
SELECT * FROM logs
WHERE event_time - to_microseconds(epoch_us(event_time) % 1000000) + to_seconds(30 * 86400)
      > TIMESTAMPTZ '2026-12-15 12:00:00+00'
"""
