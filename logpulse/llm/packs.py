"""Shuffling large sets of hashes as packed binary rows.

A row per hash costs several times the hash itself.  Here every group of
documents sends one row per bucket, holding all its hashes for that bucket,
so the exchange moves little more than the hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes gathered into one group of documents, and into one bucket of hashes.
GROUP_BYTES = 4 << 20

#: Groups for small inputs, so that every core has work.
LEAST_GROUPS = 64


def group_count(docs: DataFrame, text: str, group_bytes: int = GROUP_BYTES) -> int:
    """How many groups of about ``group_bytes`` the texts fill; one aggregate over the column."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(LEAST_GROUPS, total // group_bytes + 1)


def pack(buckets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """One binary per bucket with its ``values``; ``buckets`` is ascending."""
    cuts = np.flatnonzero(np.diff(buckets, prepend=-1)) if len(buckets) else np.zeros(0, np.int64)
    offsets = (np.append(cuts, len(values)) * values.itemsize).astype(np.int32)
    data = pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
    return buckets[cuts], data


def unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column, and the row each one comes from."""
    rows = [np.frombuffer(x.as_buffer(), dtype) for x in column]
    if not rows:
        return np.zeros(0, dtype), np.zeros(0, np.int64)
    return np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
