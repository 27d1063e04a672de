"""Derived tables that are kept current by replacing whole days."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logpulse.sources.parts import Part, PartTable

#: Seconds that a replaced day stays on disk, for readers that started before.
KEEP_REPLACED_S = 600


class DayTable:
    """The table at ``root``.  Rows to write carry the column ``day``, or another one that ``by`` names.

    Each day is swapped in one step, so a crash leaves every day complete, and an
    update that runs again gives the same table.  One writer at a time per table.
    The object removes replaced folders that it wrote itself; others stay.
    """

    def __init__(self, root: str, keep_s: float = KEEP_REPLACED_S, by: str = "day"):
        self.table = PartTable(root, [by])
        self.by = by
        self.keep_s = keep_s
        self._written: dict[Part, str] = {}
        self._replaced: list[tuple[float, str]] = []

    def exists(self, spark: SparkSession) -> bool:
        return self.table.exists(spark)

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The current rows, ``day`` included if ``schema`` has it; no rows before the first write."""
        if not self.exists(spark):
            return spark.createDataFrame([], schema)
        return self.table.read(spark).select(*schema.names)

    def replace(self, rows: DataFrame, order: Sequence[str]) -> None:
        """Put ``rows`` in place of all rows of their days, sorted by ``order`` within a day."""
        folders = self.table.put(rows.repartition(self.by).sortWithinPartitions(self.by, *order))
        now = time.monotonic()
        self._replaced += [(now, self._written[day]) for day in folders if day in self._written]
        self._written |= folders
        path, fs = self.table._files(rows.sparkSession)
        while self._replaced and now - self._replaced[0][0] >= self.keep_s:
            fs.delete(path(self._replaced.pop(0)[1]), True)  # written by this object

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> int:
        """Put ``updates`` in place of the rows with the same ``keys`` on the same days; returns the number of days."""
        fresh = updates.persist()  # runs a micro-batch once
        try:
            days = [r[0] for r in fresh.select(self.by).distinct().collect()]
            spark, rows = updates.sparkSession, fresh
            if days and self.exists(spark):
                current = self.table.read(spark).where(F.col(self.by).isin(days)).select(*fresh.columns)
                rows = current.join(fresh.select(*keys), list(keys), "left_anti").unionByName(fresh)
            if days:
                self.replace(rows, keys)
            return len(days)
        finally:
            fresh.unpersist()
