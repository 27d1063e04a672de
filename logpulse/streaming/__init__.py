"""Structured Streaming jobs over the live message stream.

* :mod:`.sources` opens the topic (Kafka) or a folder of message files as a
  stream with an explicit schema.
* :mod:`.ingest` decodes, stamps and appends messages to the stored table.
* :mod:`.aggregates` keeps minute metrics, ingest lag and throughput as
  streaming aggregations whose updates are merged into keyed tables.
* :mod:`.incidents` keeps per-service incident windows as state in tables.
* :mod:`.replay` replays the stored table into a JSON-lines or topic sink.

Every job checkpoints its progress and writes through idempotent sinks: a
micro-batch that is run again after a failure replaces its own output.
"""
