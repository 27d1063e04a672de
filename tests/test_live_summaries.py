"""Live minute summaries: nothing is kept between batches, late rows count, and a repeated batch counts once."""

from __future__ import annotations

import random

from logpulse.operators.summaries import long_range_metrics
from logpulse.plans import streams
from logpulse.sources.tables import read_table
from logpulse.sources.wire import decode_logs
from logpulse.streaming.sinks import run_until_drained
from logpulse.streaming.sources import read_message_files
from logpulse.streaming.summaries import MergeBatch, read_summaries, start_summaries
from tests.support import data_folder
from tests.test_results import assert_long_range
from tests.test_streaming import drop_file, event, workspace


def rows(spark, folder):
    return decode_logs(read_table(spark, folder, "log_lines"))


def test_drained_stream_has_every_row_in_its_hour_and_day(spark):
    folder = data_folder("sf0.001")
    assert_long_range(rows(spark, folder), streams.stream_long_range(spark, folder))


def test_state_stays_empty_over_many_days_with_late_rows(spark):
    base, source = workspace()
    draw = random.Random(5)
    for n in range(6):
        late = [event(f"2026-12-{draw.randint(1, n + 1):02d} 10:{draw.randint(0, 2):02d}:00", latency=draw.random()) for _ in range(40)]
        drop_file(source, f"{n}.parquet", [*late, event(f"2026-12-{n + 1:02d} 10:00:30", status=503)])
    query = start_summaries(read_message_files(spark, source), f"{base}/summaries", f"{base}/checkpoint", trigger="0 seconds")
    run_until_drained(query)
    assert query.lastProgress["stateOperators"] == []
    messages = spark.read.parquet(source)
    assert_long_range(decode_logs(messages), long_range_metrics(read_summaries(spark, f"{base}/summaries")))


def test_a_repeated_batch_counts_once(spark):
    base, source = workspace()
    drop_file(source, "0.parquet", [event("2026-12-14 10:00:00"), event("2026-12-14 12:00:00", status=500)])
    messages, batch = spark.read.parquet(source), MergeBatch(f"{base}/summaries")
    for batch_id in (0, 1, 1):
        batch(messages, batch_id)
    MergeBatch(f"{base}/summaries")(messages.limit(0), 2)
    found = read_summaries(spark, f"{base}/summaries").orderBy("minute").select("total_requests", "error_count").collect()
    assert [tuple(r) for r in found] == [(2, 0), (2, 2)]
