"""Tables kept current by day: keyed updates, crashes, replays and old versions.  All rows are made up."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import types as T

from logpulse.sources.days import DayTable
from logpulse.sources.parts import PartTable

ROW = T.StructType().add("day", "integer").add("k", "string").add("v", "integer")


def rows(spark, *values):
    return spark.createDataFrame(list(values), ROW)


def content(spark, table):
    return sorted((r["k"], r["v"]) for r in table.read(spark, ROW).collect())


@pytest.fixture
def table(spark):
    made = DayTable(os.path.join(tempfile.mkdtemp(prefix="logpulse-days-test-"), "t"), keep_s=0)
    assert content(spark, made) == []
    made.upsert(rows(spark, (1, "a", 10), (1, "b", 15), (2, "c", 20)), ["k"])
    return made


def test_upsert_replaces_keys_and_keeps_the_rest(spark, table):
    for _ in range(2):
        assert table.upsert(rows(spark, (1, "a", 11)), ["k"]) == 1
        assert content(spark, table) == [("a", 11), ("b", 15), ("c", 20)]
    assert table.upsert(rows(spark), ["k"]) == 0


def test_only_the_current_versions_stay(spark, table):
    for v in range(4):
        table.upsert(rows(spark, (1, "a", v)), ["k"])
    assert len(glob.glob(f"{table.table.root}/*/day=1")) == 1
    assert content(spark, table) == [("a", 3), ("b", 15), ("c", 20)]


def test_replay_after_a_crash_between_two_days_loses_nothing(spark, table, monkeypatch):
    update = rows(spark, (1, "a", 11), (2, "d", 21))
    spec = PartTable._spec

    def stop(self, part):
        if part == (crashed,):
            raise OSError("stopped before this day was swapped")
        return spec(self, part)

    for crashed in ("1", "2"):
        monkeypatch.setattr(PartTable, "_spec", stop)
        with pytest.raises(OSError):
            table.upsert(update, ["k"])
        monkeypatch.undo()
        got = content(spark, DayTable(table.table.root))
        assert got in ([("a", 10), ("b", 15), ("c", 20)], [("a", 11), ("b", 15), ("c", 20)], [("a", 10), ("b", 15), ("c", 20), ("d", 21)], [("a", 11), ("b", 15), ("c", 20), ("d", 21)])
    again = DayTable(table.table.root)
    again.upsert(update, ["k"])
    assert content(spark, again) == [("a", 11), ("b", 15), ("c", 20), ("d", 21)]
