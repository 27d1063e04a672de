"""Line removal against a plain version.  All texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from logpulse.llm import jobs
from logpulse.llm.lines import BLANKS, keep_lines, kept_lines, line_bitmaps, pack_keep
from tests.llm.corpus import frame, odd_texts
from tests.support import data_folder

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least=10) -> dict[int, tuple[int, int, str]]:
    first = {}
    keyed = {i: [(line, line.strip(BLANKS).translate(LOWER)) for line in (text or "").split("\n")] for i, text in rows}
    for i in sorted(keyed):
        for _, key in keyed[i]:
            first.setdefault(key, i)
    kept = {i: [line for line, key in lines if len(key) < least or first[key] == i] for i, lines in keyed.items()}
    return {i: (len(keyed[i]), len(keyed[i]) - len(kept[i]), "\n".join(kept[i])) for i in keyed}


def removed(docs) -> dict[int, tuple[int, int, str]]:
    return {r.row.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in keep_lines(docs, line_bitmaps(docs)).collect()}


def test_matches_a_plain_version(spark):
    draw = random.Random(4)
    pool = ["The same footer line", "  the same FOOTER line\t", "É the same line", "é the same line", "exactly 10", "only nine", "", " "]
    pool += [f"line number {i} of the pool" for i in range(80)]
    texts = odd_texts() + ["\n".join(draw.choice(pool) for _ in range(draw.randrange(1, 30))) for _ in range(300)]
    texts += ["the same footer line\n" * 2000 + "end", "\r\n".join(pool)]
    ids = draw.sample(range(-100, 5000), len(texts))
    assert removed(frame(spark, texts, ids)) == plain(zip(ids, texts))


def test_a_line_shared_by_all_documents_spans_partitions(spark):
    texts = ["one very common line\n" * (1 + i % 3) + f"own line of document {i}" for i in range(4000)]
    docs = frame(spark, texts).repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert removed(docs) == plain(enumerate(texts))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_table_null_ids_and_repeated_rows(spark):
    assert line_bitmaps(frame(spark, [])).count() == 0
    line = "a line of some length"
    rows = keep_lines(docs := frame(spark, [line, line, line, f"{line}\nmore", line], [None, 4, 4, 4, 9]), line_bitmaps(docs)).collect()
    assert sorted((r.row.doc_id or 0, r.n_dropped) for r in rows) == [(0, 0), (4, 0), (4, 0), (4, 0), (9, 1)]


@pytest.mark.parametrize("dropped", [[0], [7], [8], [3, 4, 30]])
def test_bitmaps_round_trip(dropped):
    lines = [str(i) for i in range(40)]
    want = [line for i, line in enumerate(lines) if i not in dropped]
    assert kept_lines("\n".join(lines), pack_keep(np.array(dropped))) == "\n".join(want)


def test_job_returns_digests(spark):
    folder = data_folder("sf0.001")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = {(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, (n, gone, text) in plain(rows).items()}
    assert {tuple(r) for r in jobs.unique_lines(spark, folder).collect()} == want
