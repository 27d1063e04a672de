"""Incident windows: a per-service latch opened by error rows.

A trigger (by default a row with status >= 500) at time t opens the window
[t, t + hold) when no window of its service is open at t; triggers inside an
open window neither open nor extend one.  Each window depends on the one
before it, so the latch is sequential within a service.  It still runs in
parallel, over fixed chunks of one service's time line (an hour by
default) gathered into groups (four chunks), so a service that errors all
the time is split like any other:

1. Distinct ``(service, t)`` trigger times (repeats change nothing), shuffled
   once by ``(service, group)`` and sorted by chunk and time.
2. Per group, in parallel, one chunk in memory at a time: where the latch
   enters a chunk depends only on the end ``E`` of the last window before
   it, and ``E`` is less than the chunk start plus one hold.  So the first
   opener is one of a few candidates: the triggers of the chunk's first
   hold, or the first trigger after it.  All candidates' chains are followed
   at once with vectorised binary searches, and the chunks' steps are
   composed into one step per group, with one entry per candidate run of
   the group's first chunk.
3. Per service, in time order: a streamed fold over those entries carries
   ``E`` from group to group.  It reads about one hold of triggers per
   group and keeps one number of state.
4. Per group, in parallel, over the same shuffle as step 2: the chain from
   the first trigger at or after the group's ``E`` gives its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions.quantiles import quantiles, sql_quantile
from logpulse.functions.status import is_error
from logpulse.functions.time import MICROS_PER_MINUTE, MICROS_PER_SECOND
from logpulse.operators.metrics import error_rate
from logpulse.schema import LOG_COLUMNS

HOLD_SECONDS = 60
#: Length of the chunks the latch runs over in parallel.
BIN_SECONDS = 3600

_OPENERS = "service string, start_us bigint"
_STEPS = "service string, grp bigint, c_hi bigint, e_out bigint"
_GROUP_ENTRIES = "service string, grp bigint, group_entry bigint"
#: Chunks per group.  A group is walked by one task and the per-service fold
#: reads about one hold of triggers per group, so with G seconds per group over
#: a span T the longest path is about G + (T / G) * hold: for 30 days and a
#: 60 s hold that is smallest near 4 hours.
CHUNKS_PER_GROUP = 4


def trigger_times(df: DataFrame, trigger: Column | None = None) -> DataFrame:
    """Distinct ``(service, t)`` with ``t`` in epoch micros, for trigger rows."""
    cond = is_error() if trigger is None else trigger
    return (
        df.where(cond & F.col("event_time").isNotNull())
        .select("service", F.unix_micros("event_time").alias("t"))
        .distinct()
    )


def _chunk_of(t: Column, chunk: int) -> Column:
    return F.floor(t / F.lit(chunk)).cast("long")


def _key_runs_reader():
    """A reader of contiguous runs of equal keys in sorted Arrow batches.

    The reader is built inside each task factory, so it travels with the
    task function to Python workers.
    """

    def key_runs(batches: Iterator[pa.RecordBatch], keys: list[str], values: list[str]):
        held_key = None
        held: list[dict[str, np.ndarray]] = []
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            change = np.zeros(n, dtype=bool)
            if n > 1:
                diff = None
                for k in keys:
                    col = batch.column(k)
                    d = pc.fill_null(pc.not_equal(col.slice(1), col.slice(0, n - 1)), True)
                    diff = d if diff is None else pc.or_(diff, d)
                change[1:] = np.asarray(diff.to_numpy(zero_copy_only=False))
            starts = [0] + np.flatnonzero(change).tolist()
            cols = {v: batch.column(v).to_numpy(zero_copy_only=False) for v in values}
            for lo, hi in zip(starts, starts[1:] + [n]):
                key = tuple(batch.column(k)[lo].as_py() for k in keys)
                piece = {v: cols[v][lo:hi] for v in values}
                if held and key == held_key:
                    held.append(piece)
                    continue
                if held:
                    yield held_key, {v: np.concatenate([h[v] for h in held]) for v in values}
                held_key, held = key, [piece]
        if held:
            yield held_key, {v: np.concatenate([h[v] for h in held]) for v in values}

    return key_runs


def _batch_writer(names: list[str], types: list[pa.DataType], every: int = 65536):
    """Collects output rows and hands them back as record batches."""

    class Writer:
        def __init__(self):
            self.parts: list[list] = [[] for _ in names]
            self.rows = 0

        def add(self, *columns) -> None:
            for part, col in zip(self.parts, columns):
                part.append(np.asarray(col))
            self.rows += len(columns[0])

        def full(self) -> bool:
            return self.rows >= every

        def flush(self) -> Iterator[pa.RecordBatch]:
            if self.rows:
                arrays = [pa.array(np.concatenate(part), type) for part, type in zip(self.parts, types)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)
            self.parts = [[] for _ in names]
            self.rows = 0

    return Writer


def _chunk_step_reader(hold: int, chunk: int):
    """The step function of one chunk, from its sorted trigger times.

    Returns ``(c_hi, last)``: for an entry end ``E``, the first ``c_hi >= E``
    gives the chunk's last opener ``last``; ``E`` past every ``c_hi`` opens
    nothing.  Where the latch enters a chunk depends only on ``E``, which is
    less than the chunk start plus one hold, so the first opener is one of a
    few candidates: the triggers of the chunk's first hold, or the first
    trigger after it.  All candidates' chains are followed at once with
    vectorised binary searches (at most chunk / hold + 1 steps), and runs of
    candidates with the same last opener are kept as one entry.
    """

    def chunk_step(t: np.ndarray, chunk_id: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(t)
        zone_end = chunk_id * chunk + hold
        cand = np.arange(min(int(np.searchsorted(t, zone_end, side="left")) + 1, n))
        pos = cand.copy()
        live = np.arange(len(pos))
        while live.size:
            nxt = np.searchsorted(t, t[pos[live]] + hold, side="left")
            more = nxt < n
            live = live[more]
            pos[live] = nxt[more]
        last = t[pos]
        run_end = np.ones(len(cand), dtype=bool)
        run_end[:-1] = last[:-1] != last[1:]
        return t[cand][run_end], last[run_end]

    return chunk_step


def _group_steps(hold: int, chunk: int):
    """Per (service, group of chunks): the group's chunks composed into one step.

    Input: triggers sorted by (service, grp, chunk, t); one chunk is held at
    a time.  Output rows ``(service, grp, c_hi, e_out)``: for an entry end
    ``E``, the first row with ``c_hi >= E`` gives the end after the group.
    The last row, with the largest ``c_hi``, stands for an ``E`` past every
    candidate of the first chunk: no window opens there, and as chunks are
    at least one hold long, the next chunk is entered at its first trigger.
    """
    before_all = np.iinfo(np.int64).min
    past_all = np.iinfo(np.int64).max
    key_runs = _key_runs_reader()
    chunk_step = _chunk_step_reader(hold, chunk)
    writer = _batch_writer(["service", "grp", "c_hi", "e_out"], [pa.string(), pa.int64(), pa.int64(), pa.int64()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = writer()
        group = None
        keys = end = None
        for (svc, g, c), cols in key_runs(batches, ["service", "grp", "chunk"], ["t"]):
            c_hi, last = chunk_step(cols["t"], c)
            if (svc, g) != group:
                if group is not None:
                    out.add(np.array([group[0]] * len(keys), dtype=object), np.full(len(keys), group[1]), keys, end)
                group = (svc, g)
                keys = np.r_[c_hi, past_all]
                end = np.r_[last + hold, before_all]
            else:
                i = np.searchsorted(c_hi, end, side="left")
                opens = i < len(c_hi)
                end = np.where(opens, last[np.minimum(i, len(c_hi) - 1)] + hold, end)
            if out.full():
                yield from out.flush()
        if group is not None:
            out.add(np.array([group[0]] * len(keys), dtype=object), np.full(len(keys), group[1]), keys, end)
        yield from out.flush()

    return run


def _group_entries(hold: int):
    """Per service, groups in order: the end ``E`` of the last window before each group."""
    before_all = np.iinfo(np.int64).min
    key_runs = _key_runs_reader()
    writer = _batch_writer(["service", "grp", "group_entry"], [pa.string(), pa.int64(), pa.int64()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = writer()
        service = None
        end = before_all
        for (svc, g), cols in key_runs(batches, ["service", "grp"], ["c_hi", "e_out"]):
            if svc != service:
                service, end = svc, before_all
            out.add(np.array([svc], dtype=object), [g], [end])
            end = int(cols["e_out"][int(np.searchsorted(cols["c_hi"], end, side="left"))])
            if out.full():
                yield from out.flush()
        yield from out.flush()

    return run


def _group_openers(hold: int):
    """Per group, from its entry end: the windows, one chunk held at a time.

    Input: triggers with their group's ``group_entry``, sorted by
    (service, grp, chunk, t).
    """
    key_runs = _key_runs_reader()
    writer = _batch_writer(["service", "start_us"], [pa.string(), pa.int64()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = writer()
        group = None
        end = 0
        for (svc, g, _), cols in key_runs(batches, ["service", "grp", "chunk"], ["t", "group_entry"]):
            if (svc, g) != group:
                group = (svc, g)
                end = int(cols["group_entry"][0])
            t = cols["t"]
            n = len(t)
            i = int(np.searchsorted(t, end, side="left"))
            opened: list[int] = []
            while i < n:
                opened.append(i)
                end = int(t[i]) + hold
                i = int(np.searchsorted(t, end, side="left"))
            if opened:
                out.add(np.array([svc] * len(opened), dtype=object), t[opened])
            if out.full():
                yield from out.flush()
        yield from out.flush()

    return run


def incident_windows(
    df: DataFrame,
    trigger: Column | None = None,
    hold_s: int = HOLD_SECONDS,
    bin_s: int = BIN_SECONDS,
) -> DataFrame:
    """One row per window: ``service``, ``start`` (opening trigger), ``end``."""
    return windows_from_triggers(trigger_times(df, trigger), hold_s, bin_s)


def window_openers(
    triggers: DataFrame, hold_s: int = HOLD_SECONDS, bin_s: int = BIN_SECONDS
) -> DataFrame:
    """``(service, start_us)`` of every window over ``(service, t)`` triggers.

    ``bin_s`` is the chunk length in seconds (at least the hold).
    """
    hold = hold_s * MICROS_PER_SECOND
    chunk = max(bin_s, hold_s) * MICROS_PER_SECOND
    chunk_id = _chunk_of(F.col("t"), chunk)
    # A trigger without a service belongs to no service's latch.  Filtering
    # here, before the shared shuffle, also means the join below infers no
    # extra not-null filter for one side only, so both sides reuse one
    # shuffle of the triggers, and a sort-merge join keeps its partitioning.
    keyed = triggers.select(
        "service",
        F.floor(chunk_id / F.lit(CHUNKS_PER_GROUP)).cast("long").alias("grp"),
        chunk_id.alias("chunk"),
        "t",
    ).where(F.col("service").isNotNull() & F.col("grp").isNotNull())
    by_group = keyed.repartition("service", "grp").sortWithinPartitions("service", "grp", "chunk", "t")
    steps = by_group.mapInArrow(_group_steps(hold, chunk), _STEPS)
    entries = (
        steps.repartition("service")
        .sortWithinPartitions("service", "grp", "c_hi")
        .mapInArrow(_group_entries(hold), _GROUP_ENTRIES)
    )
    entered = by_group.join(entries, ["service", "grp"]).sortWithinPartitions("service", "grp", "chunk", "t")
    return entered.mapInArrow(_group_openers(hold), _OPENERS)


def windows_from_triggers(
    triggers: DataFrame, hold_s: int = HOLD_SECONDS, bin_s: int = BIN_SECONDS
) -> DataFrame:
    """Windows over distinct ``(service, t)`` trigger times (epoch micros)."""
    hold = hold_s * MICROS_PER_SECOND
    return window_openers(triggers, hold_s, bin_s).select(
        "service",
        F.timestamp_micros("start_us").alias("start"),
        F.timestamp_micros(F.col("start_us") + F.lit(hold)).alias("end"),
    )


def _window_bins(windows: DataFrame, hold: int) -> DataFrame:
    """Windows keyed by every hold-wide time bin they overlap (one or two)."""
    s = F.unix_micros("start")
    e = F.unix_micros("end")
    bins = F.array_distinct(F.array(F.floor(s / F.lit(hold)), F.floor((e - F.lit(1)) / F.lit(hold))))
    return windows.select(
        F.col("service").alias("_w_service"), "start", "end", F.explode(bins).alias("_w_bin")
    )


def _match_windows(df: DataFrame, windows: DataFrame, hold: int, how: str) -> DataFrame:
    """Join rows to the window of their service holding their event time.

    Windows of one service never overlap, so a row matches at most one and
    the join never multiplies rows.  The equi-key is (service, time bin) and
    the range test runs inside the join.
    """
    keyed = df.withColumn("_bin", F.floor(F.unix_micros("event_time") / F.lit(hold)))
    w = _window_bins(windows, hold)
    cond = (
        (keyed["service"] == w["_w_service"])
        & (keyed["_bin"] == w["_w_bin"])
        & (keyed["event_time"] >= w["start"])
        & (keyed["event_time"] < w["end"])
    )
    return keyed.join(w, cond, how)


def tag_incidents(
    df: DataFrame,
    windows: DataFrame | None = None,
    trigger: Column | None = None,
    hold_s: int = HOLD_SECONDS,
) -> DataFrame:
    """Every row plus ``in_incident``: inside a window of its own service."""
    hold = hold_s * MICROS_PER_SECOND
    windows = incident_windows(df, trigger, hold_s) if windows is None else windows
    joined = _match_windows(df, windows, hold, "left")
    return joined.select(*[F.col(c) for c in df.columns], F.col("start").isNotNull().alias("in_incident"))


def incident_impact(
    df: DataFrame,
    windows: DataFrame | None = None,
    trigger: Column | None = None,
    hold_s: int = HOLD_SECONDS,
) -> DataFrame:
    """Per window: requests, errors, error rate and exact p95 latency inside it."""
    hold = hold_s * MICROS_PER_SECOND
    windows = incident_windows(df, trigger, hold_s) if windows is None else windows
    joined = _match_windows(df.select(*LOG_COLUMNS), windows, hold, "inner")
    agg = joined.groupBy(F.col("_w_service").alias("service"), "start", "end").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_error()).alias("errors"),
        quantiles(F.col("latency_ms"), [0.95]).alias("_q"),
    )
    return agg.select(
        "service",
        "start",
        "end",
        "requests",
        "errors",
        error_rate(F.col("errors"), F.col("requests")).alias("error_rate"),
        F.col("_q")[0].alias("p95_latency_ms"),
    )


def errors_in_windows(errors: DataFrame, windows: DataFrame, hold_s: int = HOLD_SECONDS) -> DataFrame:
    """``errors`` that lie in a window of their service, with its ``start`` and ``end``."""
    return _match_windows(errors, windows, hold_s * MICROS_PER_SECOND, "inner").select(*errors.columns, "start", "end")


def incident_overlap(windows: DataFrame) -> DataFrame:
    """Per minute: how many services have an incident window overlapping it.

    Each window is expanded to the minutes it touches (one or two for a 60 s
    hold), so the count is one aggregation over a few rows per window.
    Minutes without any window have no row.
    """
    first = F.floor(F.unix_micros("start") / F.lit(MICROS_PER_MINUTE))
    last = F.floor((F.unix_micros("end") - F.lit(1)) / F.lit(MICROS_PER_MINUTE))
    touched = windows.select("service", F.explode(F.sequence(first, last)).alias("_m"))
    return touched.groupBy("_m").agg(F.count_distinct("service").alias("services")).select(
        F.timestamp_micros(F.col("_m") * F.lit(MICROS_PER_MINUTE)).alias("minute"), "services"
    )


# --- reference SQL (DuckDB), used by the tests ------------------------------


def incident_windows_sql(source: str, hold_s: int = HOLD_SECONDS, ctes: str = "") -> str:
    """The latch as a recursive query: each window opens at the first
    trigger at or after the previous window's end."""
    lead = f"{ctes}," if ctes else ""
    return f"""
WITH RECURSIVE {lead} t AS (
  SELECT DISTINCT service, epoch_us(event_time) AS t FROM {source} WHERE status_code >= 500
),
w(service, s) AS (
  SELECT service, min(t) FROM t GROUP BY service
  UNION ALL
  SELECT w.service, (SELECT min(t.t) FROM t WHERE t.service = w.service AND t.t >= w.s + {hold_s * 1_000_000})
  FROM w WHERE w.s IS NOT NULL
)
SELECT service, to_timestamp(0) + to_microseconds(s) AS start,
       to_timestamp(0) + to_microseconds(s + {hold_s * 1_000_000}) AS "end"
FROM w WHERE s IS NOT NULL
"""


#: Incident windows over the logs table, 60 s hold.
INCIDENT_WINDOWS_SQL = incident_windows_sql("logs")

#: Every logs row marked when it falls in a window of its service.
INCIDENT_TAGS_SQL = f"""
WITH w AS ({INCIDENT_WINDOWS_SQL})
SELECT l.*, EXISTS (
  SELECT 1 FROM w WHERE w.service = l.service AND l.event_time >= w.start AND l.event_time < w."end"
) AS in_incident
FROM logs l
"""

#: Per window: requests, errors, error rate and exact p95 latency inside it.
INCIDENT_IMPACT_SQL = f"""
WITH w AS ({INCIDENT_WINDOWS_SQL}),
j AS (
  SELECT w.service, w.start, w."end", count(*) AS requests,
         count(*) FILTER (WHERE l.status_code >= 500) AS errors,
         list_sort(list(CAST(l.latency_ms AS DOUBLE))) AS v
  FROM w JOIN logs l ON l.service = w.service AND l.event_time >= w.start AND l.event_time < w."end"
  GROUP BY 1, 2, 3
)
SELECT service, start, "end", requests, errors, errors / CAST(requests AS DOUBLE) AS error_rate,
       {sql_quantile('v', 'requests', 0.95)} AS p95_latency_ms
FROM j
"""

#: Per minute: services with an incident window overlapping the minute.
INCIDENT_OVERLAP_SQL = f"""
WITH w AS ({INCIDENT_WINDOWS_SQL}),
m AS (
  SELECT service, unnest(generate_series(epoch_us(start) // 60000000, (epoch_us("end") - 1) // 60000000)) AS mi
  FROM w
)
SELECT to_timestamp(0) + to_microseconds(mi * 60000000) AS minute, count(DISTINCT service) AS services
FROM m GROUP BY mi
"""
