"""Pseudonyms keep format and validity, and are one-to-one.  All personal data here is made up."""

from __future__ import annotations

import datetime
import hashlib
import random
import re

import pytest

from logpulse.llm.private import ANY, MONTHS, permute, pseudonymise
from pyspark.sql import functions as F
from tests.llm.corpus import frame, odd_texts


def luhn(number: str) -> bool:
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def shape(value: str) -> str:
    return re.sub("[0-9]", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", value)))


def test_permutation_is_one_to_one(spark):
    new = permute(F.floor(F.col("id") / 11), F.col("id") % 11, F.lit(7), F.lit(11), "k", "test")
    rows = spark.range(77).select(new.alias("p")).distinct().collect()
    assert len(rows) == 77 and all(0 <= r.p.l < 7 and 0 <= r.p.r < 11 for r in rows)


def test_phone_numbers_with_any_digits(spark):
    values = ["+1 (017) 555-7713", "(117) 055-7713", "017-155-7713", "000.000.0000"]
    rows = {r.doc_id: r for r in pseudonymise(frame(spark, [f"call {v} now" for v in values]), "k").collect()}
    for i, v in enumerate(values):
        assert v not in rows[i].text and shape(rows[i].text) == shape(f"call {v} now") and rows[i].n_replaced == 1
    assert rows[0].text.startswith("call +1 (")


def test_values_keep_their_format(spark):
    values = ["4539578763621486", "4539 5787 6362 1486", "+1 (403) 555-9312", "403-555-9312", "123-45-6789", "1987-02-28", "2000-02-29", "10.20.30.40", "rlh.46@mail4.example.com"]
    texts = [f"a {v}, b {v} c" for v in values] + ["999.1.1.1 and 2021-02-31 and 000-12-3456 stay"] + odd_texts()
    docs = frame(spark, texts).withColumnRenamed("lang", "n_replaced")
    rows = {r.doc_id: r for r in pseudonymise(docs, "k").collect()}
    for i, v in enumerate(values):
        new = re.search(r"^a (.*), b (.*) c$", rows[i].text)
        assert new[1] == new[2] != v and rows[i].n_replaced == 2
        assert re.fullmatch(ANY, new[1])
        if "." not in v[:3]:
            assert len(new[1]) == len(v) and (shape(new[1]) == shape(v))
    assert luhn(re.search(r"\d{16}", rows[0].text)[0])
    assert re.sub(" ", "", re.search(r"a ([\d ]+),", rows[1].text)[1]) == re.search(r"\d{16}", rows[0].text)[0]
    datetime.date.fromisoformat(rows[5].text[2:12])
    for i in range(len(values), len(texts)):
        assert (rows[i].text, rows[i].n_replaced) == (texts[i], 0)
    assert pseudonymise(frame(spark, []), "k").count() == 0


def test_numbers_that_are_no_cards_stay(spark):
    texts = ["at 1765756800000 ms", "isbn 9783161484100", "order 4539578763621487", "part 6000000000000000001", "14/14/1988 and 31.02.1990 and June 31, 1999"]
    assert [(r.text, r.n_replaced) for r in pseudonymise(frame(spark, texts), "k").orderBy("doc_id").collect()] == [(t, 0) for t in texts]
    with pytest.raises(ValueError):
        pseudonymise(frame(spark, texts), "")


def feistel(left: int, right: int, lefts: int, rights: int, key: str, kind: str) -> tuple[int, int]:
    def draw(turn: int, value: int) -> int:
        return int(hashlib.sha256(f"{key}|{kind}|{turn}|{value}".encode()).hexdigest()[:12], 16)

    for turn in range(8):
        if turn % 2 == 0:
            left = (left + draw(turn, right)) % lefts
        else:
            right = (right + draw(turn, left)) % rights
    return left, right


def moved(day: datetime.date, key: str) -> datetime.date:
    first = datetime.date(1830, 1, 1)
    span, within = divmod((day - first).days, 36_525)
    a, b = feistel(within // 487, within % 487, 75, 487, key, "date")
    return first + datetime.timedelta(span * 36_525 + a * 487 + b)


def test_matches_a_plain_version(spark):
    draw = random.Random(3)
    texts, want = [], []
    for _ in range(150):
        number = "4" + "".join(draw.choice("0123456789") for _ in range(14))
        number += next(d for d in "0123456789" if luhn(number + d))
        a, b = feistel(int(number[1:8]), int(number[8:15]), 10**7, 10**7, "k", "card")
        new = f"4{a:07}{b:07}"
        phone, social = draw.randrange(10**10), (draw.randrange(1, 666), draw.randrange(1, 100), draw.randrange(1, 10**4))
        c, d = feistel(phone // 10**7, phone % 10**7, 1000, 10**7, "k", "phone")
        e, f = feistel(social[0] - 1, (social[1] - 1) * 9999 + social[2] - 1, 898, 99 * 9999, "k", "social")
        day = datetime.date(1900, 1, 1) + datetime.timedelta(draw.randrange(45_000))
        other = moved(day, "k")
        far = other
        while far.day <= 12:
            far = moved(far, "k")
        month_first = day.day > 12
        texts.append(f"{number} ({phone // 10**7:03}) {phone // 10**4 % 1000:03}-{phone % 10**4:04} {social[0]:03}-{social[1]:02}-{social[2]:04} "
                     f"{day} {day:%d/%m/%Y} {day:%d.%m.%Y} {MONTHS[day.month - 1]} {day.day}, {day.year} {day.day} {MONTHS[day.month - 1]} {day.year}" + f" {day:%m/%d/%Y}" * month_first)
        e += 1 + (e >= 665)
        want.append(new + next(x for x in "0123456789" if luhn(new + x)) + f" ({c:03}) {d // 10**4:03}-{d % 10**4:04} {e:03}-{f // 9999 + 1:02}-{f % 9999 + 1:04} "
                    f"{other} {other:%d/%m/%Y} {other:%d.%m.%Y} {MONTHS[other.month - 1]} {other.day}, {other.year} {other.day} {MONTHS[other.month - 1]} {other.year}" + f" {far:%m/%d/%Y}" * month_first)
    assert [r.text for r in pseudonymise(frame(spark, texts), "k").orderBy("doc_id").collect()] == want
