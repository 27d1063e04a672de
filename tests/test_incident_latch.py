"""The parallel latch equals a plain sequential latch on built trigger sets.

Trigger times are made up for the tests; small holds and chunks put many
chunk boundaries inside windows.
"""

from __future__ import annotations

import random

import pytest

from logpulse.operators.incidents import window_openers


def sequential_latch(triggers: list[tuple[str, int]], hold: int) -> set[tuple[str, int]]:
    opened = set()
    by_service: dict[str, list[int]] = {}
    for service, t in triggers:
        by_service.setdefault(service, []).append(t)
    for service, times in by_service.items():
        open_until = None
        for t in sorted(set(times)):
            if open_until is None or t >= open_until:
                opened.add((service, t))
                open_until = t + hold
    return opened


def cases() -> list[tuple[str, list[tuple[str, int]]]]:
    rng = random.Random(7)
    sparse = [(rng.choice("abc"), rng.randrange(0, 5_000)) for _ in range(400)]
    # Every 3 units for a long time: chains from different entry points never meet.
    dense = [("hot", 3 * i) for i in range(2_000)] + [("cold", 7 * i) for i in range(50)]
    bursts = []
    for start in range(0, 20_000, 1_700):
        bursts += [("b", start + rng.randrange(0, 90)) for _ in range(40)]
    repeats = [("r", t) for t in (0, 0, 10, 10, 59, 60, 60, 61, 119, 120, 500)]
    exact_edges = [("e", 100 * i) for i in range(30)] + [("e", 100 * i + 99) for i in range(30)]
    # A window opened just before a group boundary (1,440 s is one for 60 s
    # and 180 s chunks) covers every trigger of the group's first chunk.
    group_edge = [("g", t) for t in (1430, 1445, 1450, 1500, 1555, 2870, 2885, 2890, 2950, 4300, 4330)]
    return [
        ("sparse", sparse),
        ("dense", dense),
        ("bursts", bursts),
        ("repeats", repeats),
        ("edges", exact_edges),
        ("group_edge", group_edge),
    ]


@pytest.mark.parametrize("name,triggers", cases(), ids=[c[0] for c in cases()])
@pytest.mark.parametrize("chunk_factor", [0.5, 1, 3])
def test_parallel_latch_matches_sequential(spark, name, triggers, chunk_factor):
    hold = 60
    # Times are taken as whole seconds scaled to micros so the chunk length
    # (in seconds) can be a fraction or a multiple of the hold.
    scale = 1_000_000
    df = spark.createDataFrame([(s, t * scale) for s, t in triggers], "service string, t long")
    chunk_s = max(1, int(hold * chunk_factor))
    got = {(r["service"], r["start_us"] // scale) for r in window_openers(df, hold, chunk_s).collect()}
    assert got == sequential_latch(triggers, hold)
