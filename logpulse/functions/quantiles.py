"""Latency and lag quantiles.

Exact quantiles use Spark's ``percentile``, whose interpolation is the one
the minute metrics are defined by: for n sorted values and h = 1 + p(n - 1),
v[floor(h)] + (h - floor(h)) * (v[floor(h) + 1] - v[floor(h)]).  It keeps one
counter per distinct value of a group, with map-side partial aggregation, so
it suits groups of up to a few million rows.  ``exact=False`` switches to
``percentile_approx``, a bounded-size sketch for groups far larger than that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sketch accuracy for approximate quantiles: rank error about 1/1000.
APPROX_ACCURACY = 1000


def quantiles(values: Column, probs: Sequence[float], exact: bool = True) -> Column:
    """One array of quantiles of ``values`` (widened to DOUBLE) at ``probs``."""
    widened = values.cast("double")
    if exact:
        return F.percentile(widened, [float(p) for p in probs])
    return F.percentile_approx(widened, [float(p) for p in probs], APPROX_ACCURACY)


def sql_quantile(sorted_list: str, count: str, p: float) -> str:
    """DuckDB text of the exact quantile ``p`` over a sorted list column.

    The same arithmetic as Spark's ``percentile``: position (n - 1) * p,
    lower and upper neighbours, and (hi - pos) * lo_value + (pos - lo) *
    hi_value, so the reference SQL agrees to the last bit.
    """
    pos = f"(({count} - 1) * CAST({p!r} AS DOUBLE))"
    lo = f"CAST(floor({pos}) AS BIGINT)"
    hi = f"CAST(ceil({pos}) AS BIGINT)"
    lo_v = f"{sorted_list}[{lo} + 1]"
    hi_v = f"{sorted_list}[{hi} + 1]"
    return (
        f"(CASE WHEN {count} = 0 THEN NULL WHEN {lo} = {hi} OR {lo_v} = {hi_v} THEN {lo_v} "
        f"ELSE (CAST({hi} AS DOUBLE) - {pos}) * {lo_v} + ({pos} - CAST({lo} AS DOUBLE)) * {hi_v} END)"
    )
