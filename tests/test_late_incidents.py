"""Live incident windows after a crash."""

from __future__ import annotations

import pytest

from logpulse.operators.incidents import incident_windows
from logpulse.sources.parts import PartTable
from logpulse.sources.wire import decode_logs
from logpulse.streaming.incidents import IncidentState, read_windows
from tests.support import mismatches, spark_rows
from tests.test_streaming import drop_file, event, workspace


def test_a_batch_that_died_between_two_days_is_made_good(spark, monkeypatch):
    base, source = workspace()
    state = IncidentState(f"{base}/state")
    steady = [f"2026-12-{2 + s // 86400:02d} {s // 3600 % 24:02d}:{s // 60 % 60:02d}:{s % 60:02d}" for s in range(84_000, 90_000, 40)]
    for n, times in enumerate([steady, ["2026-12-02 23:19:30"]]):
        drop_file(source, f"{n}.parquet", [event(at, status=500) for at in times])
    state(spark.read.parquet(f"{source}/0.parquet"), 0)
    name, named = PartTable._spec, []

    def dies(table, part):
        named.append(part)
        if len(named) == 2:
            raise OSError("made up for the test")
        return name(table, part)

    monkeypatch.setattr(PartTable, "_spec", dies)
    with pytest.raises(OSError):
        state(spark.read.parquet(f"{source}/1.parquet"), 1)
    monkeypatch.undo()
    state(spark.read.parquet(f"{source}/1.parquet"), 1)
    expected = incident_windows(decode_logs(spark.read.parquet(source)))
    assert not mismatches(spark_rows(read_windows(spark, f"{base}/state")), spark_rows(expected))
