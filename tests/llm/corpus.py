"""Small corpora built for the tests: invented words, copies, and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    """``n`` invented words."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one-word and very long texts, and texts in other scripts."""
    return [None, "", " \t\n", "word", "Éa ñu 漢字 😀 end", "x" * 50_000, " ".join(["same"] * 3000), "a\x00b\x0cc d"]


def frame(spark, texts, ids=None):
    """A documents table with the given texts."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA)
