"""License phrases against a plain search over word lists."""

from __future__ import annotations

import random
import re

from logpulse.llm.licenses import NOTICES, PHRASES, license_marks
from tests.llm.corpus import frame, odd_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits = [(i, label) for p, label in PHRASES.items() for i in range(len(found)) if found[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in hits]
    return len(found), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in hits}))


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(2)
    pool = ["MIT", "License", "license,", "Apache", "general", "GENERAL-public", "public", "é", "x", "gnu"]
    texts = odd_texts() + [" ".join(rng.choices(pool, k=rng.randrange(60))) for _ in range(300)]
    docs = frame(spark, texts)
    rows = license_marks(docs.union(docs.where("doc_id = 20"))).collect()
    assert len(rows) == len(texts) + 1
    assert [r for r in rows if tuple(r)[1:6] != plain(texts[r.doc_id])] == []


def test_notices_with_changes(spark):
    notice = list(NOTICES)[2]
    changed = notice.replace("free of charge", "free of any charge")
    rows = license_marks(frame(spark, [f"a b {notice} c", f"a {changed} d", "free of charge to any person", "Licensed under CC BY-NC 4.0."])).orderBy("doc_id").collect()
    assert [(r.labels, r.base_labels, r.n_base) for r in rows] == [("mit", "", 0), ("mit", "", 0), ("", "", 0), ("cc-by-nc", "", 0)]
    assert rows[0].score == 1 and rows[2].score == 0
    assert license_marks(frame(spark, [])).count() == 0


def test_notices_of_every_version(spark):
    texts = ["Licensed under CC BY-NC 3.0", "Licensed under CC BY-NC 2.5.", "licensed under CC BY-NC-SA 4.0", "Distributed under CC BY-NC 3.0", "Licensed under CC BY 4.0"]
    rows = license_marks(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["cc-by-nc"] * 4 + [""]


def test_short_notices_with_one_changed_word(spark):
    texts = ["This work is licensed under the Creative Commons Attribution 4.0", "Licensed under the CC BY-NC 4.0 license", "This work is licensed under a new name"]
    rows = license_marks(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["cc-by", "cc-by-nc", ""]


def test_licenses_by_name_tag_and_text(spark):
    cases = {
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided": "isc",
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.": "bsd",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "GNU Lesser General Public License, version 2.1": "gpl,lgpl",
        "GNU Affero General Public License v3": "agpl,gpl",
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: Apache-2.0": "apache",
        "/* SPDX-License-Identifier: LGPL-2.1-or-later */": "lgpl",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "SPDX-License-Identifier: unknown": "",
        "the lesser public had a license for general use": "",
    }
    rows = license_marks(frame(spark, list(cases))).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == list(cases.values())
    assert [r.base_labels for r in rows] == ["gpl" if "gpl" in label.split(",") else "" for label in cases.values()]
