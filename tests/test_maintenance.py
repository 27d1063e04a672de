"""Maintenance beside live loads: nothing lost, nothing doubled, nothing hidden.  All events are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from logpulse.operators.metrics import metrics_1m, minute_range, trailing
from logpulse.schema import LOG_COLUMNS
from logpulse.sources import catalog, maintenance
from logpulse.sources.parts import PartTable
from logpulse.sources.store import find_trace, log_parts, read_logs, write_logs
from logpulse.sources.tables import read_table
from tests.support import data_folder, mismatches, spark_rows

BEFORE = "2026-12-15"


@pytest.fixture
def loads(spark):
    logs = read_table(spark, data_folder("sf0.001"), "logs").where("event_time >= '2026-12-13'")
    return [logs.where(F.pmod(F.hash("trace_id", "event_time"), F.lit(3)) == i) for i in range(3)]


def store(loads, files: int = 2) -> str:
    root = tempfile.mkdtemp(prefix="logpulse-maintenance-test-") + "/logs"
    for i, rows in enumerate(loads):
        write_logs(rows, root, f"load-{i}", files)
    return root


def same(spark, root, *loads) -> bool:
    want = loads[0]
    for rows in loads[1:]:
        want = want.union(rows)
    return not mismatches(spark_rows(read_logs(spark, root).select(*LOG_COLUMNS)), spark_rows(want.select(*LOG_COLUMNS)))


def test_load_again_after_compaction_leaves_one_copy(spark, loads):
    root = store(loads)
    report = maintenance.compact_days(spark, root, BEFORE)
    assert report.rewritten_days and same(spark, root, *loads)
    assert maintenance.compact_days(spark, root, BEFORE).rewritten_days == []
    write_logs(loads[1], root, "load-1", 2)
    assert same(spark, root, *loads)
    assert maintenance.retire_replaced(spark, root) == 0
    assert maintenance.retire_replaced(spark, root, older_than_s=0) > 0 and same(spark, root, *loads)


def test_a_day_of_several_target_files_is_compacted_once(spark, loads):
    root = store(loads, files=12)
    assert maintenance.compact_days(spark, root, BEFORE, target_file_bytes=20_000).rewritten_days
    assert maintenance.compact_days(spark, root, BEFORE, target_file_bytes=20_000).rewritten_days == []


def test_rows_that_arrive_during_compaction_stay_and_readers_see_all(spark, loads, monkeypatch):
    root = store(loads[:2])
    put = PartTable.put

    def late(self, rows, label="load"):
        if label != "load":
            write_logs(loads[2], root, "load-2", 2)  # arrives after the partitions were chosen
            assert same(spark, root, *loads)  # a reader just before the swap
        return put(self, rows, label)

    monkeypatch.setattr(PartTable, "put", late)
    held = read_logs(spark, root)
    assert maintenance.compact_days(spark, root, BEFORE).rewritten_days
    assert same(spark, root, *loads) and held.count() == sum(rows.count() for rows in loads)


def test_load_again_after_expiry_brings_nothing_back(spark, loads):
    root = store(loads)
    as_of = dt.datetime(2027, 1, 13, 22, 30)
    kept = [rows.where("event_time >= '2026-12-14 22:30:01'") for rows in loads]
    report = maintenance.expire_logs(spark, root, as_of)
    assert report.rewritten_days == [dt.date(2026, 12, 14)] and same(spark, root, *kept)
    write_logs(loads[0], root, "load-0", 2)
    assert same(spark, root, *kept)


def test_expired_rows_vanish_at_once(spark, loads, monkeypatch):
    root = store(loads)
    monkeypatch.setattr(maintenance, "replace_rows", lambda *_: None)  # as if the job had stopped before the rewrite
    maintenance.expire_logs(spark, root, dt.datetime(2027, 1, 13, 22, 30))
    assert same(spark, root, *[rows.where("event_time >= '2026-12-14 22:30:01'") for rows in loads])


def test_one_trace_is_found_without_reading_the_rest(spark):
    root = tempfile.mkdtemp(prefix="logpulse-trace-test-") + "/logs"
    logs = read_table(spark, data_folder("sf0.01"), "logs")
    write_logs(logs, root, "load", 12)
    trace = logs.where("trace_id <> '' and trace_id not like '00000000-%'").groupBy("trace_id").count().orderBy("trace_id").first()
    found = find_trace(spark, root, trace["trace_id"])
    assert found.count() == trace["count"]
    plan = found._jdf.queryExecution().executedPlan()
    found._jdf.queryExecution().toRdd().count()
    scan = plan.collectLeaves().head()
    assert scan.metrics().get("numOutputRows").get().value() < logs.count() / 2


def test_a_store_that_the_catalogue_lost_is_an_error(spark, loads):
    root = store(loads[:1])
    spark.sql(f"DROP VIEW {log_parts(root).name(spark, 'logs')}")
    spark.sql(f"DROP TABLE {log_parts(root).name(spark)}")
    with pytest.raises(ValueError, match="catalogue"):
        read_logs(spark, root)


def test_dashboard_ranges_read_only_their_days(spark, loads, capsys):
    logs = read_logs(spark, store(loads))
    for rows in (trailing(logs, 5, "2026-12-15 00:00:00"), minute_range(logs, "2026-12-14 23:30:00", "2026-12-15 00:00:00")):
        rows.explain("formatted")
        filters = next(line for line in capsys.readouterr().out.splitlines() if "PartitionFilters" in line)
        assert "event_date" in filters and ">= 2026-12-14" in filters


def test_views_register_twice_follow_maintenance_and_prune(spark, loads, capsys):
    root, database = store(loads[:2]), "maintenance_test"
    catalog.register_views(spark, root, database)
    write_logs(loads[2], root, "load-2", 2)
    maintenance.compact_days(spark, root, BEFORE)  # the views follow without registering again
    want = spark_rows(metrics_1m(loads[0].union(loads[1]).union(loads[2])))
    assert not mismatches(want, spark_rows(catalog.metrics_view(spark, database)))
    catalog.register_views(spark, root, database)
    assert not mismatches(want, spark_rows(catalog.metrics_view(spark, database)))
    assert catalog.ingestion_latency_view(spark, database).count() == min(1000, sum(r.count() for r in loads))
    spark.table(f"{database}.logs_metrics_1m_by_day").where("event_date = '2026-12-14'").explain("formatted")
    assert "event_date" in next(line for line in capsys.readouterr().out.splitlines() if "PartitionFilters" in line)
    other = store(loads[:1])
    with pytest.raises(ValueError):
        catalog.register_views(spark, other, database)
    catalog.register_views(spark, other, database, replace=True)
    assert not mismatches(spark_rows(catalog.metrics_view(spark, database)), spark_rows(metrics_1m(loads[0])))
