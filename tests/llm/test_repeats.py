"""Passage removal against a plain scan over all windows."""

from __future__ import annotations

import random
import re

from logpulse.llm.repeats import remove_repeats
from tests.llm.corpus import frame, odd_texts, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows: list[tuple[int, str | None]], window: int) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        found = WORD.findall(text or "")
        gone = set()
        for i in range(len(found) - window + 1):
            passage = tuple(found[i : i + window])
            if passage in seen:
                gone.update(range(i, i + window))
            seen.add(passage)
        out[doc] = (len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone))
    return out


def test_matches_a_plain_scan(spark):
    rng = random.Random(5)
    shared = words(rng, 60)
    texts = odd_texts()
    for i in range(60):
        body = words(rng, rng.randrange(5, 200))
        at = rng.randrange(len(body))
        a = rng.randrange(30)
        texts.append(" ".join(body[:at] + shared[a : a + rng.randrange(15, 30)] + body[at:]))
    texts += [texts[20], texts[20], " ".join(shared * 3)]
    ids = rng.sample(range(-50, 500), len(texts))
    for window in (20, 7):
        got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(frame(spark, texts, ids), window).collect()}
        assert got == plain(list(zip(ids, texts)), window)


def test_empty_table_null_ids_and_repeated_rows(spark):
    assert remove_repeats(frame(spark, [])).count() == 0
    passage = " ".join(f"p{i}" for i in range(25))
    rows = remove_repeats(frame(spark, [passage] * 3, [None, 4, 4])).collect()
    assert sorted(r.n_removed for r in rows) == [0, 25, 25]
