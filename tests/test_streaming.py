"""Behaviour of the live jobs on small message files built here.

Messages are written as Parquet files into a source folder one at a time,
so each file is one micro-batch.  The events are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logpulse.operators.incidents import incident_windows
from logpulse.operators.metrics import metrics_1m
from logpulse.plans.loads import in_stretches, read_metrics, touched_stretches
from logpulse.schema import EVENT_FIELDS
from logpulse.sources import maintenance, wire
from logpulse.sources.store import read_logs
from logpulse.streaming import aggregates, incidents
from logpulse.streaming.ingest import IngestBatch, start_ingest
from logpulse.streaming.sinks import run_until_drained
from logpulse.streaming.sources import read_message_files
from tests.support import mismatches, spark_rows

_offsets = itertools.count()
_files = itertools.count()


def event(at: str, service: str = "api", status: int = 200, latency: float = 10.0) -> str:
    """One made-up wire message."""
    return json.dumps(
        {
            "event_time": at,
            "service": service,
            "level": "ERROR" if status >= 500 else "INFO",
            "status_code": status,
            "latency_ms": latency,
            "message": "made up for a test",
            "host": "host-1",
            "trace_id": "trace-1",
        }
    )


def drop_file(folder: str, name: str, values: list[str]) -> None:
    """Write one Parquet file of raw messages into the source folder."""
    n = len(values)
    table = pa.table(
        {
            "topic": pa.array(["logs"] * n, pa.string()),
            "kafka_partition": pa.array([0] * n, pa.int32()),
            "kafka_offset": pa.array([next(_offsets) for _ in range(n)], pa.int64()),
            "kafka_ts": pa.array([dt.datetime(2026, 12, 15)] * n, pa.timestamp("us", tz="UTC")),
            "value": pa.array(values, pa.string()),
        }
    )
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    # The file source takes files oldest first: space them one second apart.
    stamp = 1_700_000_000 + next(_files)
    os.utime(path, (stamp, stamp))


def workspace() -> tuple[str, str]:
    base = tempfile.mkdtemp(prefix="logpulse-stream-test-")
    source = os.path.join(base, "source")
    os.makedirs(source)
    return base, source


def all_messages(spark, source: str):
    return spark.read.schema(read_message_files(spark, source).schema).parquet(source)


def test_ingest_restart_resumes_without_loss_or_duplicates(spark):
    base, source = workspace()
    root, quarantine, ckpt = f"{base}/logs", f"{base}/quarantine", f"{base}/ckpt"
    drop_file(source, "a.parquet", [event("2026-12-14 10:00:01"), event("2026-12-14 10:00:02") + "\nnot json"])
    query = start_ingest(read_message_files(spark, source), root, quarantine, ckpt, trigger="1 second")
    run_until_drained(query)
    assert read_logs(spark, root).count() == 2

    # The job is stopped; more messages land, including a repeat; it restarts.
    drop_file(source, "b.parquet", [event("2026-12-14 10:00:03"), event("2026-12-14 10:00:01")])
    drop_file(source, "c.parquet", ["", event("2030-01-01 00:00:00")])
    query = start_ingest(read_message_files(spark, source), root, quarantine, ckpt, trigger="1 second")
    run_until_drained(query)

    stored = read_logs(spark, root)
    expected = wire.decode_logs(all_messages(spark, source))
    assert not mismatches(spark_rows(stored.select(*EVENT_FIELDS)), spark_rows(expected))
    assert stored.select("ingested_at").where(F.col("ingested_at").isNull()).count() == 0
    rejects = spark.read.parquet(quarantine)
    assert [r["reason"] for r in rejects.collect()] == ["malformed_json"]


def test_replayed_batch_replaces_its_own_output(spark):
    base, source = workspace()
    drop_file(source, "a.parquet", [event("2026-12-14 10:00:01"), event("2026-12-14 11:00:01")])
    messages = all_messages(spark, source)
    writer = IngestBatch(f"{base}/logs", f"{base}/quarantine")
    writer(messages, 7)
    writer(messages, 7)
    writer(messages, 8)
    stored = read_logs(spark, f"{base}/logs")
    assert stored.count() == 4
    assert sorted(r[0] for r in stored.groupBy("batch_id").count().select("count").collect()) == [2, 2]


def test_a_new_checkpoint_adds_rows_before_and_after_compaction(spark, monkeypatch):
    base, source = workspace()
    root = f"{base}/logs"
    drop_file(source, "a.parquet", [event("2026-12-14 10:00:01"), event("2026-12-14 10:00:02")])
    monkeypatch.setattr(maintenance, "_done", lambda writer: True)  # as if the arrival day were over
    for n in range(1, 4):
        query = start_ingest(read_message_files(spark, source), root, f"{base}/quarantine", f"{base}/ckpt-{n}", trigger="1 second")
        run_until_drained(query)
        assert read_logs(spark, root).count() == 2 * n
        maintenance.compact_days(spark, root, "2026-12-15")
        assert read_logs(spark, root).count() == 2 * n


def test_a_batch_that_runs_again_after_compaction_leaves_one_copy(spark, monkeypatch):
    base, source = workspace()
    root = f"{base}/logs"
    monkeypatch.setattr(maintenance, "_done", lambda writer: True)
    for i in range(3):
        drop_file(source, f"{i}.parquet", [event(f"2026-12-14 10:00:0{i}")])
    messages = all_messages(spark, source)
    for n in range(3):
        IngestBatch(root, f"{base}/quarantine")(messages, n)
    assert maintenance.compact_days(spark, root, "2026-12-15").rewritten_days
    IngestBatch(root, f"{base}/quarantine")(messages, 2)
    stored = read_logs(spark, root)
    assert sorted(r["count"] for r in stored.groupBy("batch_id").count().collect()) == [3, 3, 3]


def test_late_rows_touch_separate_stretches(spark):
    times = ["2026-12-14 00:05:00", "2026-12-14 00:06:00", "2026-12-14 12:00:00", "2026-12-14 23:59:00", "2026-12-15 00:00:00"]
    minutes = spark.createDataFrame([(t,) for t in times], "minute string").select(F.col("minute").cast("timestamp").alias("minute"))
    found = touched_stretches(minutes)
    assert [(b - a) // 60_000_000 for a, b in found] == [1, 0, 0, 0]
    assert len(touched_stretches(minutes, most=2)) == 2 and touched_stretches(minutes.where("false")) == []
    logs = minutes.select(F.col("minute").alias("event_time"), F.to_date("minute").alias("event_date"))
    assert in_stretches(logs, found).count() == 5 and in_stretches(logs, found[:1]).count() == 2


def test_unbounded_metrics_take_late_rows_into_old_minutes(spark):
    base, source = workspace()
    drop_file(source, "a.parquet", [event("2026-12-14 10:00:10", latency=5.0), event("2026-12-14 10:30:00")])
    drop_file(source, "b.parquet", [event("2026-12-14 10:00:20", status=503, latency=9.0)])
    query = aggregates.start_minute_metrics(
        read_message_files(spark, source), f"{base}/m", f"{base}/ckpt", trigger="1 second"
    )
    run_until_drained(query)
    got = read_metrics(spark, f"{base}/m")
    expected = metrics_1m(wire.decode_logs(all_messages(spark, source)))
    assert not mismatches(spark_rows(got.select(*expected.columns)), spark_rows(expected))
    first = got.where(F.col("minute") == F.lit("2026-12-14 10:00:00").cast("timestamp")).first()
    assert (first["total_requests"], first["error_count"]) == (2, 1)


def test_watermark_drops_rows_for_closed_minutes(spark):
    base, source = workspace()
    drop_file(source, "a.parquet", [event("2026-12-14 10:00:10"), event("2026-12-14 10:05:00")])
    # The watermark (newest event time less 2 minutes) reaches 10:03 and closes 10:00.
    drop_file(source, "b.parquet", [event("2026-12-14 10:10:00")])
    # Too late: minute 10:00 was already emitted and its state dropped.
    drop_file(source, "c.parquet", [event("2026-12-14 10:00:20")])
    drop_file(source, "d.parquet", [event("2026-12-14 10:20:00")])
    query = aggregates.start_watermarked_metrics(
        read_message_files(spark, source), f"{base}/closed", f"{base}/ckpt", trigger="1 second"
    )
    run_until_drained(query)
    rows = spark.read.parquet(f"{base}/closed").collect()
    got = {r["minute"].strftime("%H:%M"): r["total_requests"] for r in rows}
    assert len(rows) == len(got), "a minute was emitted twice"
    assert got == {"10:00": 1, "10:05": 1, "10:10": 1}


def test_incident_state_matches_latch_whatever_the_arrival_order(spark):
    base, source = workspace()
    t = "2026-12-14 10:{:02d}:{:02d}"
    # Batch 1: triggers at 1:40, 2:30 and 3:20 give windows at 1:40 and 3:20.
    drop_file(
        source,
        "a.parquet",
        [event(t.format(1, 40), status=500), event(t.format(2, 30), status=502), event(t.format(3, 20), status=500),
         event(t.format(1, 45), service="db", status=500)],
    )
    # Batch 2: a late trigger at 0:45 reopens the span after it: 0:45, 2:30.
    drop_file(source, "b.parquet", [event(t.format(0, 45), status=504), event(t.format(9, 0), status=200)])
    # Batch 3: a repeat and an in-order trigger.
    drop_file(source, "c.parquet", [event(t.format(2, 30), status=502), event(t.format(5, 0), status=500)])
    state, ckpt = f"{base}/state", f"{base}/ckpt"
    query = incidents.start_incident_windows(read_message_files(spark, source), state, ckpt, trigger="1 second")
    run_until_drained(query)
    got = incidents.read_windows(spark, state)
    expected = incident_windows(wire.decode_logs(all_messages(spark, source)))
    assert not mismatches(spark_rows(got), spark_rows(expected))
    starts = sorted(r["start"].strftime("%M:%S") for r in got.where(F.col("service") == "api").collect())
    assert starts == ["00:45", "02:30", "05:00"]
