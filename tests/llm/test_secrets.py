"""Secret spans against plain pattern scans; linked parts on small texts.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import re

from logpulse.llm.secrets import KINDS, find_secrets, mask_secrets
from logpulse.sources.tables import read_table
from tests.llm.corpus import frame, odd_texts
from tests.support import data_folder

PATTERNS = [
    ("assign", r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
KEY = "aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bC1dE3fG5"


def plain(text: str | None) -> list[tuple[int, int, int]]:
    return sorted((m.start(), rank, m.end()) for rank, (_, p, group, least) in enumerate(PATTERNS) for m in re.finditer(p, text or "") if len(m[group]) >= least)


def spans(spark, texts) -> dict[int, list[tuple[int, int, int]]]:
    return {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(frame(spark, texts)).collect()}


def test_base_spans_match_plain_scans(spark):
    docs = read_table(spark, data_folder("sf0.1"), "documents")
    texts = [r.text for r in docs.where("text rlike '(?i)password|token|akia|[0-9]'").collect()] + odd_texts()
    texts += ["secret=token = abcdefgh", "PASSWORD: 'a.b/c+d='", "é😀 api_key=abc api-key=abcdef apikey = \"abcdef\"", "ſecret=abcdefg toKen=abcdefg", "AKIA" * 6, "AKIAAKIA" + "1" * 11, "f" * 23 + " " + "0" * 24]
    got = spans(spark, texts)
    assert [i for i, t in enumerate(texts) if [s for s in got[i] if s[1] < 3] != plain(t)] == []


def test_weak_parts_need_their_complement(spark):
    far = " word" * 60
    texts = [
        f"user=anna {KEY}",  # account and key
        f"user=anna{far} {KEY}",  # too far apart
        f"only {KEY} here",
        "login: anna and nothing else",
        f"https://db.example.org:5432 user=anna {KEY}",
        f"https://db.example.org:5432 {KEY}",
        f"AKIA{'B2' * 8} {KEY}",
    ]
    kinds = {i: [KINDS[r] for _, r, _ in s] for i, s in spans(spark, texts + texts[:1]).items()}
    assert kinds == {0: ["account", "key"], 1: [], 2: [], 3: [], 4: ["endpoint", "account", "key"], 5: [], 6: ["access", "key"], 7: ["account", "key"]}


def test_scope_runs_from_end_to_start(spark):
    long = "aB3d" * 110
    texts = [f"{'x ' * n}{a}{' ' * gap}{b}" for n in range(0, 100, 9) for a, b in ((long, "user=anna"), ("user=anna", long), (KEY + KEY[:28], "user=anna")) for gap in (150, 200, 201)]
    got = spans(spark, texts)
    assert [len(got[i]) for i in range(len(texts))] == [2, 2, 0] * (len(texts) // 3)


def test_a_text_full_of_links(spark):
    assert len(spans(spark, [f"user=anna {KEY} \n" * 50_000])[0]) == 100_000


def test_masking_keeps_rows_and_columns(spark):
    docs = frame(spark, ["a password=hunter22 b", None, "", "clean"], [3, None, 3, 4]).withColumnRenamed("lang", "spans").withColumnRenamed("source", "row")
    masked = mask_secrets(docs.union(docs.limit(1)))
    assert masked.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in masked.collect()) == [(0, ""), (3, ""), (3, "a [assign] b"), (3, "a [assign] b"), (4, "clean")]
    assert mask_secrets(frame(spark, [])).count() == 0
