"""Sets of word shingles and their one-permutation signatures, for whole Arrow string columns."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from logpulse.llm.words import mix, whole_windows, window_hashes, word_runs

_U = np.uint64

#: Slots of a signature.  Four of them make a band.
SLOTS = 128
BAND_ROWS = 4

#: Draws that look for a filled slot before the nearest one above is taken.
DRAWS = 64


@dataclass
class ShingleSets:
    """Sets of some consecutive texts: text ``first + i`` owns ``hashes[bounds[i]:bounds[i + 1]]``, ascending."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray


def shingle_sets(column: pa.Array, size: int) -> Iterator[ShingleSets]:
    """The distinct ``size``-word shingles of every text, A-Z lower-cased, as 48-bit hashes.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    for run in word_runs(column, lower=True):
        n_words = np.diff(run.bounds)
        at = whole_windows(run.bounds, size)
        owner = run.text_of_word()[at]
        hashes = window_hashes(run.hashes, size)[at]
        short = np.flatnonzero((n_words > 0) & (n_words < size))
        if len(short):
            alone = [mix(_fold(run.hashes[run.bounds[i] : run.bounds[i + 1]])) for i in short]
            owner = np.append(owner, short)
            hashes = np.append(hashes, np.array(alone, dtype=np.uint64))
        found = []
        for low in range(0, run.texts, 1 << 16):  # the text's number takes the high 16 bits
            here = (owner >= low) & (owner < low + (1 << 16)) if run.texts > 1 << 16 else slice(None)
            keys = np.sort((owner[here] - low).astype(np.uint64) << _U(48) | hashes[here] >> _U(16))
            keep = np.ones(len(keys), dtype=bool)
            keep[1:] = keys[1:] != keys[:-1]
            keys = keys[keep]
            found.append(((keys >> _U(48)).astype(np.int64) + low, keys & _U((1 << 48) - 1)))
        owner = np.concatenate([f[0] for f in found])
        yield ShingleSets(run.first, np.searchsorted(owner, np.arange(run.texts + 1)), np.concatenate([f[1] for f in found]))


def _fold(words: np.ndarray) -> np.ndarray:
    """One value for a whole short sequence of word hashes."""
    total = np.full(1, len(words), dtype=np.uint64)
    for w in words:
        total = mix(total * _U(0xD1342543DE82EF95) + w)
    return total


def band_keys(sets: ShingleSets) -> np.ndarray:
    """One row of ``SLOTS / BAND_ROWS`` keys per text: texts that agree in a whole band share its key."""
    bands = np.ascontiguousarray(signatures(sets)).view(np.uint64)
    return mix(bands + np.arange(bands.shape[1], dtype=np.uint64)).view(np.int64)


def signatures(sets: ShingleSets) -> np.ndarray:
    """One row of ``SLOTS`` 16-bit values per text.

    One permutation deals the shingles into slots, and each slot keeps its
    smallest.  An empty slot copies a filled one that a draw depending only on
    the slot and the attempt picks, so equal sets agree everywhere and any two
    sets agree in a slot with a probability equal to their similarity.
    """
    n = len(sets.bounds) - 1
    mixed = mix(sets.hashes + _U(0x632BE59BD9B4E019))
    least = np.full(n * SLOTS, np.iinfo(np.uint64).max, dtype=np.uint64)
    place = np.repeat(np.arange(n) * SLOTS, np.diff(sets.bounds)) + (mixed % _U(SLOTS)).astype(np.int64)
    np.minimum.at(least, place, mixed >> _U(8))
    least = least.reshape(n, SLOTS)
    filled = least != np.iinfo(np.uint64).max
    text, slot = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    source = np.full(len(text), -1, dtype=np.int64)
    open_ = np.arange(len(text))
    for attempt in range(DRAWS * SLOTS):
        if not len(open_):
            break
        drawn = (mix((slot[open_] + SLOTS * attempt).astype(np.uint64)) % _U(SLOTS)).astype(np.int64)
        hit = filled[text[open_], drawn]
        source[open_[hit]] = drawn[hit]
        open_ = open_[~hit]
    least[text, slot] = least[text, source]
    return (mix(least) & _U(0xFFFF)).astype(np.uint16)
