"""Decoding of single lines, with expected rows written by hand.  All events are made up."""

from __future__ import annotations

import pytest

from logpulse.sources.wire import decode, decode_logs, encode_logs

GOOD = '{"event_time": "2026-12-14 10:00:00", "status_code": %s, "latency_ms": 1.5}'


@pytest.mark.parametrize(
    "line,reason",
    [
        (GOOD % "200", None),
        (" " + GOOD % "200" + " \t", None),
        (GOOD % '"000503"', None),
        (GOOD % "200" + " trailing", "malformed_json"),
        (GOOD % "200" + GOOD % "201", "malformed_json"),
        (GOOD % "200" + "," + GOOD % "201", "malformed_json"),
        (GOOD % "200" + "] x", "malformed_json"),
        (GOOD % "200" + "] {}", "malformed_json"),
        (GOOD % "200" + ',{"trace_id":"end-of-line"}] lost', "malformed_json"),
        ("null", "malformed_json"),
        ("[" + GOOD % "200" + "]", "malformed_json"),
        ("7", "malformed_json"),
        ('{"event_time": "1765756800\\n"}', "bad_event_time"),
        ('{"event_time": "2026-12-14\\n"}', "bad_event_time"),
        (GOOD % '"65536"', "bad_status_code"),
        (GOOD % '"99999999999999999999999"', "bad_status_code"),
        (GOOD % '"503\\n"', "bad_status_code"),
    ],
)
def test_reason(spark, line, reason):
    rows = decode(spark.createDataFrame([(line,)], "value string")).collect()
    assert [r.reason for r in rows] == [reason]
    if reason is None:
        assert rows[0].status_code == (503 if "503" in line else 200)


def test_encoded_rows_decode_to_themselves(spark):
    rows = decode_logs(spark.createDataFrame([(GOOD % "200",), ('{"event_time": 1765756800123, "message": "é \\n \\" {}"}',)], "value string"))
    back = decode_logs(encode_logs(rows))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
