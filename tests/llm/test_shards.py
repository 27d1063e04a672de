"""Shards: even bytes, gapless slots, equal texts together, and groups too large for one shard."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from logpulse.llm.shards import shard_documents
from tests.llm.corpus import frame, odd_texts, words


def test_even_and_gapless(spark):
    rng = random.Random(8)
    texts = [t for t in odd_texts() if not t or len(t) < 100]
    texts += [" ".join(words(rng, rng.randrange(1, 60))) for _ in range(3000)] + ["a copied text " * 5] * 1500
    rows = shard_documents(frame(spark, texts).withColumnRenamed("lang", "slot"), 8).collect()
    sizes, slots, shards = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shards[text].add(r.shard)
    assert len(rows) == len(texts) and sorted(sizes) == list(range(8))
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert [t for t, s in shards.items() if len(s) > 1] in ([], [("a copied text " * 5).encode()])


def test_empty_tiny_and_repeated(spark):
    assert shard_documents(frame(spark, [])).count() == 0
    rows = shard_documents(frame(spark, [None, "x", "x"], [None, 1, 1]), 8).collect()
    assert len(rows) == 3 and all(0 <= r.shard < 8 for r in rows)
