"""Helpers shared by the tests: table folders, DuckDB views and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["logs", "log_lines", "direct_inserts", "service_catalog", "status_messages"]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def data_folder(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``odd``) under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows of ``df`` with timestamps as epoch micros and dates as text."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(field.dataType, T.DateType):
            c = c.cast("string")
        elif isinstance(field.dataType, T.FloatType):
            c = c.cast("double")
        cols.append(c.alias(field.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def _canon(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return (value - EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [tuple(_canon(v) for v in row) for row in con.execute(sql).fetchall()]


def _key(row: tuple):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, int(v)))
        elif isinstance(v, int):
            out.append((2, v))
        elif isinstance(v, float):
            out.append((2, float(f"{v:.6g}")))
        else:
            out.append((3, str(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def mismatches(left: Iterable[tuple], right: Iterable[tuple], limit: int = 5) -> list[str]:
    """Differences between two multisets of rows (empty when they agree)."""
    a = sorted((tuple(_canon(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_canon(v) for v in r) for r in right), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(u, v) for u, v in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) >= limit:
                break
    return problems


def assert_matches_sql(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    problems = mismatches(spark_rows(df), duck_rows(con, sql))
    assert not problems, "\n".join(problems)
