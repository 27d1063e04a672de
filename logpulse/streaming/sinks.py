"""Running a stream until it is drained."""

from __future__ import annotations

import threading

from pyspark.sql.streaming import StreamingQuery


def run_until_drained(query: StreamingQuery, deadline_s: float = 0) -> None:
    """Process everything available, then stop; stop earlier at a deadline.

    ``deadline_s = 0`` means no deadline.  Each finished micro-batch is
    committed by its sink, so stopping at the deadline leaves the sink
    holding every completed batch and nothing partial.  A failure of the
    query is raised here.
    """
    if deadline_s and deadline_s > 0:
        worker = threading.Thread(target=query.processAllAvailable, daemon=True)
        worker.start()
        worker.join(timeout=deadline_s)
    else:
        query.processAllAvailable()
    query.stop()
    error = query.exception()
    if error is not None:
        raise error
