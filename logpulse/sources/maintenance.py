"""Store maintenance: retention expiry and compaction of closed days.

Partitions are written anew and swapped one by one, each in one step (see
:mod:`.parts`), so readers see every row throughout.  Partitions that a stream
may still add to are left for a later run.  Run one maintenance job per table at
a time.
"""

from __future__ import annotations

import datetime as _dt
import math
import re
from collections import Counter
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from logpulse.sources.parts import Part
from logpulse.sources.store import create_logs, hide_before, log_parts, replace_rows, retention_cut_value, rows_of

#: Target size of a compacted file.
TARGET_FILE_BYTES = 256 * 1024 * 1024

#: Folders written by compaction start with this.
_COMPACTED = "compacted"


@dataclass
class MaintenanceReport:
    dropped_days: list[_dt.date] = field(default_factory=list)
    rewritten_days: list[_dt.date] = field(default_factory=list)


def _days(parts: list[Part]) -> list[_dt.date]:
    return sorted({_dt.date.fromisoformat(day) for day, _ in parts})


def _done(writer: str) -> bool:
    """Whether no stream adds to the writer's partitions any more: its arrival day ended yesterday or earlier."""
    arrival = re.search(r"-(\d{4}-\d{2}-\d{2})$", writer)
    return not arrival or arrival[1] < str(_dt.datetime.now(_dt.timezone.utc).date() - _dt.timedelta(days=1))


def expire_logs(spark: SparkSession, root: str, as_of, days: int = 30) -> MaintenanceReport:
    """Apply the retention rule to the store at ``root``.

    First all expired rows vanish for readers, at once and for good.  Then days
    whose every row has expired are dropped whole, and the one day holding the
    cut-off is written anew without its expired rows.  Later days are untouched.
    """
    cut = retention_cut_value(as_of, days)
    create_logs(spark, root)
    found = [part for part in log_parts(root).parts(spark) if part[0][:1].isdigit()]
    hide_before(spark, root, cut)
    gone = [part for part in found if part[0] < str(cut.date())]
    log_parts(root).drop(spark, gone)
    edge = [part for part in found if part[0] == str(cut.date()) and _done(part[1])]
    kept = F.col("event_time") >= F.timestamp_micros(F.lit(int(cut.timestamp()) * 1_000_000))
    if not edge or rows_of(spark, root, edge).where(~kept).isEmpty():
        edge = []
    replace_rows(spark, root, edge, kept)
    return MaintenanceReport(_days(gone), _days(edge))


def compact_days(spark: SparkSession, root: str, before, target_file_bytes: int = TARGET_FILE_BYTES) -> MaintenanceReport:
    """Rewrite closed days (``event_date < before``) into few large files.

    A partition is rewritten if it has more files than its size calls for, or
    more than twice as many if it was compacted before.  Rows, day layout and
    in-day ``(service, event_time)`` order are kept.
    """
    if isinstance(before, str):
        before = _dt.date.fromisoformat(before[:10])
    if isinstance(before, _dt.datetime):
        before = before.date()
    create_logs(spark, root)
    table = log_parts(root)
    closed = [part for part in table.parts(spark) if part[0][:1].isdigit() and part[0] < str(before) and _done(part[1])]
    counts = Counter(unquote(file).rpartition("/")[0] for file in rows_of(spark, root, closed).inputFiles()) if closed else {}
    chosen, files = [], 0
    for folder, count in counts.items():
        run, day, writer = folder.split("/")[-3:]
        wanted = max(1, math.ceil(table.size(spark, folder) / target_file_bytes))
        if count > (2 * wanted + 1 if run.startswith(_COMPACTED) else wanted):
            chosen.append((day.partition("=")[2], unquote(writer.partition("=")[2])))
            files += wanted
    replace_rows(spark, root, chosen, F.lit(True), files or None, _COMPACTED)
    return MaintenanceReport(rewritten_days=_days(chosen))


def retire_replaced(spark: SparkSession, root: str, older_than_s: float = 86_400) -> int:
    """Move folders that the table no longer uses to ``<root>/_retired``; returns how many.

    Only folders that have not changed for ``older_than_s`` seconds are moved, so
    that readers and loads that started before are done with them.
    """
    create_logs(spark, root)
    table = log_parts(root)
    return table.retire(spark, {unquote(file).rpartition("/")[0] for file in table.read(spark).inputFiles()}, older_than_s)
