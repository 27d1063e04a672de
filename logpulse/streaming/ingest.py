"""Continuous ingest: decode messages, stamp arrival, append to the store.

Each micro-batch is written by :func:`logpulse.plans.loads.load_messages`:
accepted lines go to the day-partitioned store (sorted by service and event
time), rejected lines with their reason to the quarantine.  Its batch id holds
the query's own id, which the checkpoint keeps, and the number of the
micro-batch.  So streams never touch each other's rows, not even one that starts
again with a new checkpoint.  A restart resumes after the last committed batch,
and a batch that is run again replaces what it wrote before: nothing lost,
nothing doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logpulse.plans.loads import load_messages
from logpulse.sources.ingest import clock

#: Processing-time trigger of the live jobs.
TRIGGER = "5 seconds"


def batch_name(name: str, batch_id: int) -> str:
    """Store batch id of a micro-batch; sorts in micro-batch order."""
    return f"{name}-{batch_id:012d}"


class IngestBatch:
    """foreachBatch writer of the ingest stream.

    ``after`` runs once the batch is stored, with the session, the store
    root and the batch id (used to keep derived tables current).
    """

    def __init__(
        self,
        root: str,
        quarantine: str,
        name: str = "stream",
        after: Callable[[SparkSession, str, str], None] | None = None,
    ):
        self.root = root
        self.quarantine = quarantine
        self.name = name
        self.after = after
        self._last: int | None = None

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        query = messages.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        stream = f"{self.name}-{query}" if query else self.name
        batch = batch_name(stream, batch_id)
        following = self._last is not None and batch_id > self._last  # cannot have run before
        load_messages(messages, self.root, self.quarantine, batch, stream=stream, again=not following)
        self._last = batch_id
        if self.after is not None:
            self.after(messages.sparkSession, self.root, batch)


def start_ingest(
    messages: DataFrame,
    root: str,
    quarantine: str,
    checkpoint: str,
    name: str = "stream",
    trigger: str = TRIGGER,
    after: Callable[[SparkSession, str, str], None] | None = None,
) -> StreamingQuery:
    """Start appending the raw message stream ``messages`` to the store at ``root``.

    The arrival stamp is the stream's own clock, which its checkpoint records
    for each micro-batch, so a batch that runs again keeps its stamps.
    """
    return (
        messages.withColumn("arrived_at", clock()).writeStream.queryName(f"ingest-{name}")
        .foreachBatch(IngestBatch(root, quarantine, name, after))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger)
        .start()
    )
