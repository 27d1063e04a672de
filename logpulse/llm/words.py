"""Word and word-window hashes of whole Arrow string columns, without a Python loop over words.

A column is cut into runs of whole texts of a few megabytes, so that the
arrays stay small however many rows a batch holds.  Hashes are 64 bits wide:
two different words or windows share one with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a longer single text makes a run of its own.
RUN_BYTES = 1 << 20

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_STEP = _U(0xD1342543DE82EF95)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)

#: Byte classes: True where a byte belongs to a word.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@dataclass
class Run:
    """The words of some consecutive texts.

    ``first`` is the position of the first text in the column; text ``i`` of
    the run owns the words ``bounds[i]:bounds[i + 1]``.  ``starts`` and
    ``ends`` are byte positions in ``data``, and ``hashes`` has one hash per word.
    ``raw`` is ``data`` before lower-casing.
    """

    first: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    raw: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_runs(column: pa.Array, in_word: np.ndarray = NOT_SPACE, lower: bool = False) -> Iterator[Run]:
    """Split every text of ``column`` into words; a null counts as an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    body = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + RUN_BYTES, side="right")) - 1)
        yield _run(at, body[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], in_word, lower)
        at = to


def _run(first: int, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, lower: bool) -> Run:
    raw = data
    if lower:
        data = LOWER[data]
    inside = in_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]  # a text's first byte never continues a word
    begins[edges] = inside[edges]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(ends) + 1
    bounds = np.searchsorted(starts, offsets)
    if len(starts) == 0:
        return Run(first, data, bounds, starts, ends, np.zeros(0, np.uint64), raw)
    lengths = ends - starts
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    codes = _BYTE_CODES[data[starts[0] :]]
    codes *= _powers(_BASE, int(spans.max()))[place]
    codes[~inside[starts[0] :]] = 0
    hashes = mix(np.add.reduceat(codes, starts - starts[0]) + lengths.astype(np.uint64))
    return Run(first, data, bounds, starts, ends, hashes, raw)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, at the position of its first word.

    Windows are taken across the whole array; callers drop those that cross
    the end of a text.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total *= _STEP
        total += hashes[i : i + n]
    return mix(total)


def whole_windows(bounds: np.ndarray, size: int) -> np.ndarray:
    """Positions at which a window of ``size`` words lies inside one text."""
    n = int(bounds[-1]) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    inside = np.ones(n, dtype=bool)
    for i in range(1, size):
        crossing = bounds[1:-1] - i
        inside[crossing[(crossing >= 0) & (crossing < n)]] = False
    return np.flatnonzero(inside)


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which of ``values`` occur in the ascending array ``ordered``."""
    if len(ordered) == 0:
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values
