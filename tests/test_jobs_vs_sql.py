"""Every job over a table folder agrees with its reference SQL in DuckDB.

Each job runs over the small scale and over the odd tables (nulls,
repeated rows, repeated keys, bad lines) and must return exactly the rows
the SQL returns, as a multiset.
"""

from __future__ import annotations

import pytest

from logpulse.operators import alerts, audits, cleaning, incidents, lag, metrics, outages, patterns, requests, throughput, traces
from logpulse.plans import dashboard, loads, reports, streams
from logpulse.sources import store, wire
from tests.support import assert_matches_sql, data_folder, duck

BATCH_JOBS = [
    (reports.minute_metrics, metrics.METRICS_1M_SQL),
    (reports.p95_latency_panel, metrics.P95_LATENCY_SERIES_SQL),
    (reports.error_rate_panel, metrics.ERROR_RATE_SERIES_SQL),
    (reports.requests_last_5m, metrics.TOTAL_REQUESTS_5M_SQL),
    (reports.requests_last_1m, metrics.EVENTS_LAST_1M_SQL),
    (reports.error_rate_last_5m, metrics.ERROR_RATE_5M_SQL),
    (reports.error_band_last_5m, metrics.ERROR_RATE_BAND_5M_SQL),
    (reports.top_error_services_last_15m, metrics.TOP_ERROR_SERVICES_15M_SQL),
    (reports.minute_error_bands, metrics.ERROR_RATE_BANDS_SQL),
    (reports.team_error_rates, metrics.ERROR_RATE_BY_TEAM_SQL),
    (dashboard.dashboard_refresh, dashboard.DASHBOARD_PANELS_SQL),
    (reports.newest_ingest_lag, lag.INGESTION_LATENCY_SQL),
    (reports.newest_ingest_lag_panel, lag.INGESTION_LATENCY_SERIES_SQL),
    (reports.newest_ingest_lag_summary, lag.INGESTION_LATENCY_SUMMARY_SQL),
    (reports.ingest_target_by_minute, lag.INGESTION_SLO_SQL),
    (reports.ingest_lag_by_minute, lag.INGEST_LAG_1M_SQL),
    (reports.event_throughput, throughput.THROUGHPUT_SUMMARY_SQL),
    (reports.event_progress, throughput.THROUGHPUT_PROGRESS_SQL),
    (reports.levels_normalized, cleaning.NORMALIZE_LEVEL_SQL),
    (reports.messages_filled, cleaning.FILL_MESSAGES_SQL),
    (reports.latency_cleaned, cleaning.CLEAN_LATENCY_SQL),
    (loads.cleaned_store, cleaning.CLEAN_LOGS_SQL),
    (reports.contract_audit, audits.AUDIT_CONTRACT_SQL),
    (reports.level_audit, audits.AUDIT_LEVELS_SQL),
    (reports.level_shares, audits.LEVEL_MIX_SQL),
    (reports.coverage_audit, audits.SERVICE_COVERAGE_SQL),
    (reports.incident_spans, incidents.INCIDENT_WINDOWS_SQL),
    (reports.incident_marked_rows, incidents.INCIDENT_TAGS_SQL),
    (reports.incident_effects, incidents.INCIDENT_IMPACT_SQL),
    (reports.services_in_incident, incidents.INCIDENT_OVERLAP_SQL),
    (reports.failed_traces, traces.TRACE_FAILURES_SQL),
    (reports.error_messages, patterns.ERROR_PATTERNS_SQL),
    (reports.service_pairs, traces.SERVICE_MAP_SQL),
    (reports.slow_service_minutes, traces.SLOW_MINUTES_SQL),
    (reports.service_silences, traces.SILENT_SPELLS_SQL),
    (reports.incident_hosts, traces.ERROR_BURST_HOSTS_SQL),
    (reports.request_routes, requests.REQUEST_PATHS_SQL),
    (reports.service_alerts, alerts.HEALTH_ALERTS_SQL),
    (reports.joined_incidents, outages.OUTAGES_SQL),
    (loads.failed_request_report, requests.FAILED_REQUEST_LOGS_SQL),
    (reports.raw_decoded, wire.DECODE_LOGS_SQL),
    (reports.raw_rejected, wire.DECODE_REJECTS_SQL),
    (reports.raw_reject_summary, wire.REJECT_SUMMARY_SQL),
    (reports.direct_inserts_stamped, loads.DEFAULT_INGESTED_AT_SQL),
    (loads.direct_insert_load, loads.BACKFILL_DIRECT_INSERTS_SQL),
    (loads.message_dump_load, loads.INGEST_BATCH_SQL),
    (loads.store_roundtrip, loads.STORE_LOGS_SQL),
    (loads.service_range, loads.SCAN_SERVICE_RANGE_SQL),
    (loads.expired_store, loads.EXPIRE_LOGS_SQL),
    (reports.retained_view, store.RETAINED_ROWS_SQL),
    (loads.compacted_store, loads.COMPACT_DAYS_SQL),
    (loads.registered_metrics, loads.REGISTER_VIEWS_SQL),
    (loads.consolidated_store, loads.CONSOLIDATE_STORE_SQL),
    (loads.materialized_metrics, loads.LOGS_AND_LINES_METRICS_SQL),
]

STREAM_JOBS = [
    (streams.stream_minute_metrics, streams.STREAM_METRICS_1M_SQL),
    (streams.stream_late_rows, streams.STREAM_LATE_EVENTS_SQL),
    (streams.stream_incidents, streams.STREAM_INCIDENT_WINDOWS_SQL),
    (streams.stream_progress, streams.STREAM_THROUGHPUT_PROGRESS_SQL),
]


def _ids(jobs):
    return [job.__name__ for job, _ in jobs]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", BATCH_JOBS, ids=_ids(BATCH_JOBS))
def test_batch_job_matches_sql(spark, scale, job, sql):
    folder = data_folder(scale)
    assert_matches_sql(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", STREAM_JOBS, ids=_ids(STREAM_JOBS))
def test_drained_stream_matches_sql(spark, scale, job, sql):
    folder = data_folder(scale)
    assert_matches_sql(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_ingest_stores_every_accepted_line_once(spark, scale):
    """The arrival stamp is the live clock, so rows are compared without it."""
    folder = data_folder(scale)
    got = streams.stream_ingest(spark, folder)
    event_columns = [c for c in got.columns if c != "ingested_at"]
    sql = f"WITH {wire.DECODED_LINES_CTES} SELECT *, {store.SQL_EVENT_DATE} AS event_date FROM accepted"
    assert_matches_sql(got.select(*event_columns), duck(folder), sql)
    stamps = got.selectExpr("count(ingested_at) AS n", "count(*) AS total").first()
    assert stamps["n"] == stamps["total"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_writes_one_line_per_row(spark, scale):
    folder = data_folder(scale)
    got = streams.replayed_lines(spark, folder)
    expected = wire.encode_logs(spark.read.parquet(f"{folder}/logs.parquet"))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0
