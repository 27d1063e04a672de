"""Read-only reports: minute metrics, dashboard stats, lag, throughput,
cleaning passes, audits and incident windows, over a folder of tables.

Time-relative reports are taken at ``as_of``; :data:`REPORT_AS_OF` is the
instant they use when none is given.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from logpulse.operators import alerts, audits, cleaning, incidents, lag, metrics, outages, patterns, requests, throughput, traces
from logpulse.session import configure, scratch_dir
from logpulse.sources import wire
from logpulse.sources.store import retained
from logpulse.sources.tables import read_table

#: The instant time-relative reports are taken at unless given another.
REPORT_AS_OF = "2026-12-15 00:00:00"
#: Length of the dashboard's default time range, in minutes.
DASHBOARD_RANGE_MINUTES = 30


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "logs")


def _minus_minutes(as_of: str, minutes: int) -> str:
    t = _dt.datetime.fromisoformat(as_of) - _dt.timedelta(minutes=minutes)
    return t.isoformat(sep=" ")


def minute_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute and service: requests, errors, error rate, exact p95/p50."""
    return metrics.metrics_1m(_logs(spark, folder))


def minute_metrics_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Minute metrics with sketch-based latency quantiles."""
    return metrics.metrics_1m(_logs(spark, folder), exact=False)


def p95_latency_panel(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """p95 latency per minute and service over the dashboard range."""
    start = _minus_minutes(as_of, DASHBOARD_RANGE_MINUTES)
    return metrics.p95_latency_series(_logs(spark, folder), start, as_of)


def error_rate_panel(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Error rate per minute and service over the dashboard range."""
    start = _minus_minutes(as_of, DASHBOARD_RANGE_MINUTES)
    return metrics.error_rate_series(_logs(spark, folder), start, as_of)


def p95_latency_by_service(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The p95 latency panel as a table: one row per minute, one column per
    active catalogued service (null where a service has no rows that minute)."""
    services = metrics.active_services(read_table(spark, folder, "service_catalog"))
    return metrics.series_by_service(p95_latency_panel(spark, folder, as_of), "p95_latency_ms", services)


def team_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute, owning team and tier: requests, errors and error rate."""
    return metrics.error_rate_by_team(_logs(spark, folder), read_table(spark, folder, "service_catalog"))


def requests_last_5m(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Rows with event time in the 5 minutes up to ``as_of`` (and later)."""
    return metrics.total_requests(_logs(spark, folder), 5, as_of)


def requests_last_1m(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Is data flowing: rows with event time in the last minute."""
    return metrics.total_requests(_logs(spark, folder), 1, as_of)


def error_rate_last_5m(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """One error ratio over all rows of the last 5 minutes."""
    return metrics.overall_error_rate(_logs(spark, folder), 5, as_of)


def error_band_last_5m(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The 5-minute error ratio with its health colour."""
    return metrics.overall_error_band(_logs(spark, folder), 5, as_of)


def top_error_services_last_15m(
    spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF
) -> DataFrame:
    """Services ranked by errors in the last 15 minutes, with their mean latency."""
    return metrics.top_error_services(_logs(spark, folder), 15, as_of)


def minute_error_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Every minute-and-service error rate with its health colour."""
    return metrics.error_rate_bands(_logs(spark, folder))


def service_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per service: events and sketch p50/p95/p99 latency."""
    return metrics.latency_quantiles(_logs(spark, folder))


def newest_ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 1000 rows with their ingest lag."""
    return lag.ingestion_latency(_logs(spark, folder))


def newest_ingest_lag_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest lag of the newest 1000 rows in time order."""
    return lag.ingestion_latency_series(_logs(spark, folder))


def newest_ingest_lag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Median, p95 and worst ingest lag of the newest 1000 rows."""
    return lag.ingestion_latency_summary(_logs(spark, folder))


def ingest_target_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute: rows, rows at or over the 2 s target, share within it."""
    return lag.ingestion_slo(_logs(spark, folder))


def ingest_lag_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute: median, p95 and worst ingest lag over all rows."""
    return lag.ingest_lag_1m(_logs(spark, folder))


def event_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Total events, elapsed seconds and mean rate."""
    return throughput.throughput_summary(_logs(spark, folder))


def event_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5 s of event time: events, running total and running mean rate."""
    return throughput.throughput_progress(_logs(spark, folder))


def levels_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Stored logs with severity reconciled to the HTTP status."""
    return cleaning.normalize_level(_logs(spark, folder))


def messages_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Stored logs with empty messages filled from the status catalogue."""
    return cleaning.fill_messages(_logs(spark, folder), read_table(spark, folder, "status_messages"))


def latency_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Stored logs with latency clamped to 1 ms and rounded to 2 decimals."""
    return cleaning.clean_latency(_logs(spark, folder))


def contract_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each of the five event-shape rules."""
    return audits.audit_contract(_logs(spark, folder), read_table(spark, folder, "service_catalog"))


def level_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per service: rows whose level disagrees with their status class."""
    return audits.audit_levels(_logs(spark, folder))


def level_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Per service: level counts and whether the ERROR share is elevated."""
    return audits.level_mix(_logs(spark, folder))


def coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Expected and observed services with their share of events."""
    return audits.service_coverage(_logs(spark, folder), read_table(spark, folder, "service_catalog"))


def incident_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per service: latched 60 s incident windows opened by error rows."""
    return incidents.incident_windows(_logs(spark, folder))


def _written_windows(spark: SparkSession, logs: DataFrame) -> DataFrame:
    """The incident windows of ``logs`` as a written table.

    Spark then knows their true size before it plans a join to them: it sends
    few windows to all tasks and leaves the log rows in place, and otherwise
    exchanges both sides.
    """
    path = f"{scratch_dir(spark, 'windows')}/windows"
    incidents.incident_windows(logs).write.parquet(path)
    return spark.read.parquet(path)


def incident_marked_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row, marked when it falls in an incident of its service."""
    logs = _logs(spark, folder)
    return incidents.tag_incidents(logs, _written_windows(spark, logs))


def services_in_incident(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute: how many services are inside an incident window."""
    return incidents.incident_overlap(incidents.incident_windows(_logs(spark, folder)))


def incident_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Per incident window: requests, errors, error rate and p95 latency."""
    logs = _logs(spark, folder)
    return incidents.incident_impact(logs, _written_windows(spark, logs))


def raw_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages decoded to typed events (accepted lines)."""
    configure(spark)
    return wire.decode_logs(read_table(spark, folder, "log_lines"))


def raw_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Topic lines that cannot be decoded, with the reason."""
    configure(spark)
    return wire.decode_rejects(read_table(spark, folder, "log_lines"))


def raw_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per reason with their share of all lines."""
    configure(spark)
    return wire.reject_summary(read_table(spark, folder, "log_lines"))


def wire_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored logs serialised to the 8-key JSON wire message."""
    return wire.encode_logs(_logs(spark, folder))


def direct_inserts_stamped(spark: SparkSession, folder: str) -> DataFrame:
    """Direct inserts with missing arrival stamps set to the load clock."""
    from logpulse.plans.loads import LOAD_CLOCK
    from logpulse.sources.ingest import default_ingested_at

    configure(spark)
    return default_ingested_at(read_table(spark, folder, "direct_inserts"), LOAD_CLOCK)


def retained_view(spark: SparkSession, folder: str, as_of: str = "2026-12-15 12:00:00") -> DataFrame:
    """Rows a reader may see under the 30-day rule at ``as_of``."""
    return retained(_logs(spark, folder), as_of, 30)


def failed_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Per failed request trace: where the failure began, services involved and duration."""
    return traces.trace_failures(_logs(spark, folder))


def error_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Errors per service and message pattern, with first and last time."""
    return patterns.error_patterns(_logs(spark, folder))


def service_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Which services handle the same requests, and how often they fail together."""
    return traces.service_map(_logs(spark, folder))


def slow_service_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Every minute and service with its p95 latency against the hour before."""
    return traces.slow_minutes(_logs(spark, folder))


def service_silences(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """When active catalogued services sent no logs for over a minute."""
    return traces.silent_spells(_logs(spark, folder), read_table(spark, folder, "service_catalog"), as_of)


def incident_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Per incident window, the few hosts that carry most of its errors."""
    logs = _logs(spark, folder)
    return traces.burst_hosts(logs, _written_windows(spark, logs))


def request_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Routes of requests through the services, with how often they fail and how long they take."""
    return requests.request_paths(_logs(spark, folder))


def service_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """When each service's error rate turned red, and when it was healthy again."""
    return alerts.health_alerts(_logs(spark, folder))


def joined_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Outages: incident windows of services that failed on the same requests."""
    logs = _logs(spark, folder)
    return outages.outages(logs, _written_windows(spark, logs))


def raw_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and value types in the topic messages, with how often and since when they come."""
    configure(spark)
    return wire.topic_fields(read_table(spark, folder, "log_lines"))
