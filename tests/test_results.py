"""What row-by-row comparison cannot show: order, sketch accuracy, files read, topic settings and deadlines."""

from __future__ import annotations

import bisect
import math
import os
import tempfile
from collections import defaultdict
from types import SimpleNamespace

import pytest

from logpulse.operators.lag import ingestion_latency
from logpulse.plans import loads, reports, streams
from logpulse.schema import EVENT_FIELDS
from logpulse.sources.store import newest_days, read_logs, scan_logs, write_logs
from logpulse.sources.tables import read_table
from logpulse.sources.wire import decode_logs
from logpulse.streaming import replay
from logpulse.streaming.sources import read_topic
from tests.support import data_folder, mismatches, spark_rows


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.001")


@pytest.mark.parametrize(
    "report,key",
    [
        (reports.p95_latency_panel, lambda r: (r["time"], r["service"])),
        (reports.error_rate_panel, lambda r: (r["time"], r["service"])),
        (reports.top_error_services_last_15m, lambda r: (-r["errors"], r["service"])),
        (reports.newest_ingest_lag_panel, lambda r: r["time"]),
    ],
)
def test_panels_come_in_order(spark, folder, report, key):
    keys = [key(r) for r in report(spark, folder).collect()]
    assert len(keys) > 1 and keys == sorted(keys)


def near_rank(values: list[float], found: float, p: float) -> bool:
    """Whether ``found`` lies within one place and 0.2% of the rank ``p`` in the sorted ``values``."""
    slack = 1 + 0.002 * len(values)
    return bisect.bisect_left(values, found) - slack <= p * len(values) <= bisect.bisect_right(values, found) + slack


def test_sketches_are_close_in_rank(spark, folder):
    by_service, by_minute = defaultdict(list), defaultdict(list)
    for r in read_table(spark, folder, "logs").select("event_time", "service", "latency_ms").collect():
        by_service[r["service"]].append(r["latency_ms"])
        by_minute[r["event_time"].replace(second=0, microsecond=0), r["service"]].append(r["latency_ms"])
    for values in (*by_service.values(), *by_minute.values()):
        values.sort()
    services = reports.service_latency_quantiles(spark, folder).collect()
    assert {r["service"]: r["events"] for r in services} == {s: len(v) for s, v in by_service.items()}
    for r in services:
        for p in (50, 95, 99):
            assert near_rank(by_service[r["service"]], r[f"p{p}_latency_ms"], p / 100)
    minutes = reports.minute_metrics_approx(spark, folder).collect()
    assert {(r["minute"], r["service"]): r["total_requests"] for r in minutes} == {k: len(v) for k, v in by_minute.items()}
    for r in minutes:
        for p in (50, 95):
            assert near_rank(by_minute[r["minute"], r["service"]], r[f"p{p}_latency_ms"], p / 100)


def assert_long_range(logs, report):
    """``report`` has every hour and day of ``logs``, with exact counts and quantiles within one percent of the ranks."""
    spans = defaultdict(list)
    for r in logs.select("event_time", "service", "latency_ms", "status_code").collect():
        hour = r["event_time"].replace(minute=0, second=0, microsecond=0)
        for span in (("hour", hour, r["service"]), ("day", hour.replace(hour=0), r["service"])):
            spans[span].append((r["latency_ms"], r["status_code"] >= 500))
    found = report.collect()
    assert {(r["span"], r["start"], r["service"]) for r in found} == set(spans) and len(found) == len(spans)
    for r in found:
        rows = spans[r["span"], r["start"], r["service"]]
        values, n, errors = sorted(v for v, _ in rows), len(rows), sum(e for _, e in rows)
        assert (r["total_requests"], r["error_count"], r["error_rate"]) == (n, errors, errors / n)
        for p, got in ((0.95, r["p95_latency_ms"]), (0.5, r["p50_latency_ms"])):
            low, high = (min(max(math.floor(p * n - 0.01 * n - 1), 1), n), min(max(math.ceil(p * n + 0.01 * n + 1), 1), n))
            assert values[low - 1] <= got <= values[high - 1]


def test_hours_and_days_from_minute_summaries(spark):
    folder = data_folder("sf0.01")
    assert_long_range(read_table(spark, folder, "logs"), loads.long_range_report(spark, folder))


def test_exported_lines_decode_to_the_stored_events(spark, folder):
    events = decode_logs(loads.jsonl_export(spark, folder))
    assert not mismatches(spark_rows(events), spark_rows(read_table(spark, folder, "logs").select(*EVENT_FIELDS)))


def test_reads_of_the_store_list_only_their_days(spark, folder):
    root = tempfile.mkdtemp(prefix="logpulse-days-read-test-") + "/logs"
    write_logs(read_table(spark, folder, "logs"), root, "load", 4)
    hour = scan_logs(spark, root, "2026-12-14 23:00:00", "2026-12-15 00:00:00")
    assert hour.count() > 0 and all("event_date=2026-12-1" in f for f in hour.inputFiles())
    assert scan_logs(spark, root, "2031-01-01", "2031-01-02").count() == 0
    for n in (1, 1000, 100_000):
        newest = newest_days(spark, root, n)
        assert not mismatches(spark_rows(ingestion_latency(newest, n)), spark_rows(ingestion_latency(read_logs(spark, root), n)))
    assert len(newest_days(spark, root, 1).inputFiles()) < len(read_logs(spark, root).inputFiles())


def test_live_lag_counts_every_accepted_line(spark, folder):
    """The arrival stamp is the live clock, so the lags themselves are only checked for their order."""
    rows = streams.stream_arrival_lag(spark, folder).collect()
    assert len({r["minute"] for r in rows}) == len(rows) > 1
    assert sum(r["events"] for r in rows) == decode_logs(read_table(spark, folder, "log_lines")).count()
    for r in rows:
        assert r["p50_lag_ms"] <= r["p95_lag_ms"] <= r["max_lag_ms"]
        assert r["within_target_rate"] == (r["events"] - r["breaches"]) / r["events"]


class Recorder:
    """Stands in for a topic reader or writer and keeps its settings."""

    def __init__(self):
        self.settings = {}

    def format(self, name):
        return self.option("format", name)

    def option(self, key, value):
        self.settings[key] = value
        return self

    def load(self):
        return self

    save = select = lambda self, *columns: self


def test_topic_settings(spark, monkeypatch):
    reader, writer = Recorder(), Recorder()
    read_topic(SimpleNamespace(readStream=reader), "broker:9092", "logs", "metrics")
    assert reader.settings == {
        "format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "logs", "kafka.group.id": "metrics",
        "startingOffsets": "earliest", "minPartitions": "3", "maxOffsetsPerTrigger": "65536", "failOnDataLoss": "true",
    }
    monkeypatch.setattr(replay, "topic_records", lambda df: SimpleNamespace(write=writer))
    replay.publish(None, "broker:9092", "logs")
    assert writer.settings == {
        "format": "kafka", "kafka.bootstrap.servers": "broker:9092", "topic": "logs",
        "kafka.acks": "1", "kafka.linger.ms": "20", "kafka.batch.size": "32768",
    }


def test_replay_stops_at_its_deadline_with_whole_batches(spark, folder):
    base = tempfile.mkdtemp(prefix="logpulse-replay-test-")
    rows = read_table(spark, folder, "logs").limit(20).repartition(20)
    rows.write.parquet(f"{base}/logs")
    sizes = {spark.read.parquet(f"{base}/logs/{f}").count() for f in os.listdir(f"{base}/logs") if f.endswith(".parquet")}
    replay.replay_logs(spark, f"{base}/logs", f"{base}/checkpoint", path=f"{base}/out", duration_s=6)
    lines = spark.read.schema("value string").text(f"{base}/out").count() if os.path.exists(f"{base}/out") else 0
    assert sizes == {1} and lines < 20
