"""Near-duplicate groups against all pairs of full shingle sets."""

from __future__ import annotations

import random
import re

import pytest

from logpulse.operators.components import components
from logpulse.llm.near import near_duplicates, without_copies
from tests.llm.corpus import frame, odd_texts, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, size: int = 5) -> frozenset:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return frozenset()
    return frozenset(tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1)))


def plain(rows, percent):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}
    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(s), root[i], root[i] == i) for i, s in sets}


@pytest.mark.parametrize("group_shingles", [4 << 20, 2000])
def test_matches_all_pairs(spark, group_shingles):
    rng = random.Random(3)
    texts = odd_texts()
    for _ in range(25):
        body = words(rng, rng.randrange(3, 150), 5000)
        texts.append(" ".join(body))
        for _ in range(rng.randrange(6)):
            copy = list(body)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else "  ".join(copy))
    ids = rng.sample(range(1000), len(texts))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame(spark, texts, ids), group_shingles=group_shingles).collect()}
    assert got == plain(list(zip(ids, texts)), 85)


def test_empty_table_null_ids_and_repeated_rows(spark):
    assert near_duplicates(frame(spark, [])).count() == 0
    text = " ".join(f"p{i}" for i in range(25))
    rows = near_duplicates(frame(spark, [text] * 4, [None, 7, 7, 9])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows) == [(0, None, True), (7, 7, True), (7, 7, True), (9, 7, False)]


def test_many_short_near_copies_in_one_group(spark):
    words = [f"p{i}" for i in range(45)]
    texts = [" ".join([*words, f"end{i}"]) for i in range(30_000)]
    rows = near_duplicates(frame(spark, texts)).collect()
    assert len(rows) == len(texts) and {r.component_id for r in rows} == {0}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(10, 60)] + [(3, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(10, 60)]}


def test_filter_keeps_one_of_each_group(spark):
    text = " ".join(f"p{i}" for i in range(60))
    docs = frame(spark, [text, text + " end", text, "other", None, None, "other"], [4, 2, 4, 8, 9, None, 8]).withColumnRenamed("lang", "text_key")
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (2, text + " end"), (8, "other"), (9, "")]
