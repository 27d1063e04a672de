"""Archives, lookups and field profiles, compared with plain Python."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest

from logpulse.operators.requests import failed_request_logs
from logpulse.operators.traces import NO_TRACE
from logpulse.plans import loads, reports
from logpulse.sources.tables import read_table
from logpulse.sources.wire import topic_fields
from tests.support import data_folder, mismatches, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_keeps_failures_and_a_tenth_of_the_rest(spark, scale):
    logs, archive = read_table(spark, data_folder(scale), "logs"), loads.archived_traces(spark, data_folder(scale))

    def units(rows):
        found = defaultdict(Counter)
        for row in rows:
            found[row[8] if row[8] not in NO_TRACE else row[:9]][row] += 1
        return found

    every = units(spark_rows(logs.select(*archive.columns[:-1])))
    status = archive.columns.index("status_code")
    kept = units(row[:9] for row in spark_rows(archive))
    weights = defaultdict(set)
    for row in spark_rows(archive):
        weights[row[8] if row[8] not in NO_TRACE else row[:9]].add(row[9])
    failed = {unit for unit, rows in every.items() if any(row[status] >= 500 for row in rows)}
    assert failed <= set(kept) and all(kept[unit] == every[unit] for unit in kept)
    assert all(weights[unit] == {1 if unit in failed else 10} for unit in kept)
    others = len(every) - len(failed)
    assert abs(len(kept) - len(failed) - others / 10) <= 2 * math.sqrt(others)


def test_few_and_many_failed_requests_give_the_same_rows(spark):
    logs, as_of = read_table(spark, data_folder("sf0.001"), "logs"), "2026-12-15 00:00:00"
    looked_up, joined = (spark_rows(failed_request_logs(logs, as_of, most=most)) for most in (100_000, 0))
    assert looked_up and not mismatches(looked_up, joined)
    assert {row[8] for row in looked_up} == {row[8] for row in looked_up if row[9] == 0}


TYPES = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}


def sent_fields(messages):
    """Per field and type: lines, share, first and last time, from ``(value, time)`` pairs."""
    seen, total = defaultdict(list), 0
    for value, at in messages:
        for line in (value or "").split("\n"):
            try:
                pairs = json.loads(line, object_pairs_hook=tuple, parse_constant=lambda name: 1 / 0)
            except (ValueError, ZeroDivisionError):
                continue
            if isinstance(pairs, tuple):
                total += 1
                for key in {(k, "object" if isinstance(v, tuple) else TYPES[type(v)]) for k, v in pairs}:
                    seen[key].append(at)
    return [(*key, len(times), len(times) / total, min(times), max(times)) for key, times in seen.items()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fields_of_the_topic(spark, scale):
    messages = spark_rows(read_table(spark, data_folder(scale), "log_lines").select("value", "kafka_ts"))
    assert not mismatches(spark_rows(reports.raw_fields(spark, data_folder(scale))), sent_fields(messages))


def test_fields_of_unusual_lines(spark):
    """The lines are made up for the test."""
    lines = [
        '{"a": 1, "a": "1", "a": 2}', "{}", '{"a": {"b": 1, "b": 2}, "c": []}\n{"A": null, "a ": true}', "[1]", '{"a": 1} {"a": 1}',
        '{"\\u0061": 1e400, "": 123456789012345678901234567890123456789012345}', '{"a": NaN}', None, "", '{"trace_id": "x", "d": -0.0}',
    ]
    raw = spark.createDataFrame([(line, n) for n, line in enumerate(lines)], "value string, n int").selectExpr("value", "timestamp_seconds(n) as kafka_ts")
    assert not mismatches(spark_rows(topic_fields(raw)), sent_fields(spark_rows(raw)))
    assert topic_fields(raw.where("value is null")).count() == 0
