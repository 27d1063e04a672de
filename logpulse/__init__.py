"""logpulse: service-log analytics on Spark.

Decode JSON log events from a topic or files, keep them in a day-partitioned
Parquet table with retention, and answer service-health questions (minute
metrics, error rates, latency quantiles, ingest lag, throughput, incident
windows, data-quality audits) with DataFrame operators, SQL views and
Structured Streaming jobs.
"""

__version__ = "0.1.0"
