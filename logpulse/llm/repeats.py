"""Removal of word passages that already occur earlier in the corpus.

Anchors find the repeats.  Every text is cut into non-overlapping blocks of
half a window, and every rolling block of every text probes them.  A passage
of a whole window always covers a complete block of the text it repeats, so no
repeat escapes.  Hits are then extended: each window around a hit is compared
as a whole, and overlapping repeated windows merge into maximal repeats.

Texts are gathered once into groups of a few megabytes, and three passes read
that one exchange.  Groups exchange packed hashes by bucket.  A passage that
occurs in a third of all texts is one hash per group, never a list of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.packs import group_count, pack, unpack
from logpulse.llm.words import member, whole_windows, window_hashes, word_runs

#: Stands for a missing document id, which counts as the earliest.
_NO_ID = np.iinfo(np.int64).min


def _in_order(texts: pa.Table) -> pa.Table:
    """The texts of a group by document id, then text, so every pass sees one order."""
    return texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _ids(texts: pa.Table) -> np.ndarray:
    return texts["doc_id"].fill_null(_NO_ID).to_numpy()


def _blocks(run, block: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the rolling blocks of a run, and their bucket (high) and 30-bit print (low)."""
    at = whole_windows(run.bounds, block)
    hashes = window_hashes(run.hashes, block)[at]
    return at, (hashes % np.uint64(buckets) << np.uint64(30)) | (hashes >> np.uint64(34))


def _send_blocks(texts: pa.Table, block: int, buckets: int) -> pa.Table:
    """One value per distinct block: its print, whether it repeats in the group, whether it is an anchor."""
    found = [np.zeros(0, np.uint64)]
    for run in word_runs(_in_order(texts)["text"].combine_chunks()):
        at, keys = _blocks(run, block, buckets)
        anchor = (at - run.bounds[run.text_of_word()[at]]) % block == 0
        found.append(keys << np.uint64(1) | anchor)
    keys = np.sort(np.concatenate(found))
    first = np.flatnonzero(np.diff(keys >> np.uint64(1), prepend=np.uint64(2**63))) if len(keys) else np.zeros(0, np.int64)
    anchor = np.bitwise_or.reduceat(keys & np.uint64(1), first) if len(first) else keys
    again = np.diff(np.append(first, len(keys))) > 1
    prints = (keys[first] >> np.uint64(1)) << np.uint64(2) | again.astype(np.uint64) << np.uint64(1) | anchor
    bucket, data = pack((prints >> np.uint64(32)).astype(np.int64), prints.astype(np.uint32))
    return pa.table({"part": pa.repeat(texts["part"][0], len(bucket)), "bucket": bucket, "data": data})


def _match_blocks(sent: pa.Table) -> pa.Table:
    """The prints of a bucket that are an anchor somewhere and occur more than once, for each group that has them."""
    values, row = unpack(sent["data"], np.uint32)
    order = np.argsort(values, kind="stable")
    prints = values[order] >> np.uint32(2)
    first = np.flatnonzero(np.diff(prints, prepend=np.uint32(2**31)))
    flags = np.bitwise_or.reduceat(values[order] & np.uint32(3), first)
    times = np.diff(np.append(first, len(prints)))
    hit = np.repeat((flags & 1 == 1) & ((flags & 2 == 2) | (times > 1)), times)
    back = np.zeros(len(values), dtype=bool)
    back[order] = hit
    group, data = pack(row[back], values[back] >> np.uint32(2))
    return pa.table({"part": sent["part"].take(pa.array(group)), "bucket": sent["bucket"].take(pa.array(group)), "data": data})


def _send_windows(texts: pa.Table, hits: pa.Table, window: int, block: int, buckets: int) -> pa.Table:
    """The distinct windows around the hits of a group, each with the first document that has it."""
    prints, row = unpack(hits["data"], np.uint32)
    known = np.sort(hits["bucket"].to_numpy().astype(np.uint64)[row] << np.uint64(30) | prints)
    texts = _in_order(texts)
    ids, found, owners = _ids(texts), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for run in word_runs(texts["text"].combine_chunks()):
        at, keys = _blocks(run, block, buckets)
        hit = np.zeros(len(run.hashes) + 1, dtype=np.int64)
        hit[at[member(keys, known)] + 1] = 1
        hits_before = np.cumsum(hit)
        at = whole_windows(run.bounds, window)
        at = at[hits_before[at + window - block + 1] > hits_before[at]]
        found.append(window_hashes(run.hashes, window)[at])
        owners.append(ids[run.first + run.text_of_word()[at]])
    hashes, first = np.unique(np.concatenate(found), return_index=True)
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((first, bucket))
    owner = np.concatenate(owners)[first][order]
    bucket, data = pack(bucket[order], hashes[order])
    return pa.table({
        "part": pa.repeat(texts["part"][0] if len(texts) else hits["part"][0], len(bucket)),
        "bucket": bucket,
        "data": data,
        "owners": pack((hashes[order] % np.uint64(buckets)).astype(np.int64), owner)[1],
    })


def _match_windows(sent: pa.Table) -> pa.Table:
    """For each group, its windows that an earlier document of another group has."""
    hashes, row = unpack(sent["data"], np.uint64)
    owners, _ = unpack(sent["owners"], np.int64)
    order = np.lexsort((owners, hashes))
    later = np.zeros(len(hashes), dtype=bool)
    later[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    group, data = pack(row[later], hashes[later])
    return pa.table({"part": sent["part"].take(pa.array(group)), "data": data})


def _remove(texts: pa.Table, earlier: pa.Table, window: int) -> pa.Table:
    """Drop every word inside a window that starts earlier, in another group or in this one."""
    known = np.sort(unpack(earlier["data"], np.uint64)[0])
    texts = _in_order(texts)
    runs = list(word_runs(texts["text"].combine_chunks()))
    places = [whole_windows(r.bounds, window) for r in runs]
    hashes = np.concatenate([np.zeros(0, np.uint64), *(window_hashes(r.hashes, window)[at] for r, at in zip(runs, places))])
    repeated = np.ones(len(hashes), dtype=bool)
    repeated[np.unique(hashes, return_index=True)[1]] = False
    repeated |= member(hashes, known)
    n_words, n_removed, kept, done = [], [], [], 0
    for run, at in zip(runs, places):
        here = at[repeated[done : done + len(at)]]
        done += len(at)
        edge = np.zeros(len(run.hashes) + 1, dtype=np.int64)
        edge[here] += 1
        edge -= np.bincount(here + window, minlength=len(edge))
        keep = np.cumsum(edge[:-1]) == 0
        removed = np.append(0, np.cumsum(~keep))
        n_words.append(np.diff(run.bounds))
        n_removed.append(removed[run.bounds[1:]] - removed[run.bounds[:-1]])
        data, keep = run.data.tobytes(), keep.tolist()
        words = data.split()
        if len(words) != len(keep):  # a word ended with its text, with no space before the next one
            words = [data[a:b] for a, b in zip(run.starts.tolist(), run.ends.tolist())]
        for a, b in zip(run.bounds[:-1].tolist(), run.bounds[1:].tolist()):
            kept.append(b" ".join([w for w, k in zip(words[a:b], keep[a:b]) if k]))
    return pa.table({
        "doc_id": texts["doc_id"],
        "n_words": np.concatenate([np.zeros(0, np.int64), *n_words]),
        "n_removed": np.concatenate([np.zeros(0, np.int64), *n_removed]),
        "text": pa.array(kept, pa.binary()).cast(pa.string()),
    })


def remove_repeats(docs: DataFrame, window: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts without the words of any ``window``-word passage that starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same
    one.  Words are runs of non-space characters.  Returns one row per input
    row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words left
    joined by single spaces.  Passages are judged on the input, so one removal
    never hides another.  A null text counts as empty; a null id counts as the
    earliest; rows that repeat an id are compared in the order of their texts.
    Other columns are not read.  An empty table gives an empty result.
    """
    block = (window + 1) // 2
    parts = group_count(docs, text)
    texts = docs.select(
        F.pmod(F.xxhash64(F.col(doc_id).cast("long")), F.lit(parts)).alias("part"),
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )

    def send_blocks(texts: pa.Table) -> pa.Table:
        return _send_blocks(texts, block, parts)

    def send_windows(texts: pa.Table, hits: pa.Table) -> pa.Table:
        return _send_windows(texts, hits, window, block, parts)

    def remove(texts: pa.Table, earlier: pa.Table) -> pa.Table:
        return _remove(texts, earlier, window)

    packs = "part long, bucket long, data binary"
    grouped = texts.groupBy("part")
    hits = grouped.applyInArrow(send_blocks, packs).groupBy("bucket").applyInArrow(_match_blocks, packs)
    earlier = (
        grouped.cogroup(hits.groupBy("part")).applyInArrow(send_windows, packs + ", owners binary")
        .groupBy("bucket").applyInArrow(_match_windows, "part long, data binary")
    )
    return grouped.cogroup(earlier.groupBy("part")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, text string"
    )
