"""Benchmark passages in documents: exact, with other values, and clean texts."""

from __future__ import annotations

import random
import re

import pytest

from logpulse.llm.contamination import benchmark_leaks, without_leaks
from tests.llm.corpus import frame, odd_texts, words

ITEMS = [
    (1, "Anna has 12 apples and Ben takes 12 of them with 3.5 kg of pears home from the market"),
    (2, "how far does the slow train travel before the second one leaves the old station"),
    (3, "seven plain words make this short item"),
    (4, None),
    (None, "an item without any id is left out of the whole comparison in every case"),
]


def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


@pytest.mark.parametrize("sent_windows", [1_000_000, 0])
def test_finds_exact_and_reworded_items_only(spark, sent_windows):
    rng = random.Random(4)

    def noise():
        return " ".join(words(rng, 40))

    texts = [
        f"{noise()} {ITEMS[0][1]} {noise()}",
        f"{noise()}. Carla has 40 apples and David takes 40 of them with 1 lb of pears home from the market",
        "Carla has 40 apples and David takes 41 of them with 1 lb of pears home from the market",  # the repeated number differs
        f"{noise()} {ITEMS[1][1].replace('second', 'SECOND')}",
        f"{noise()} {ITEMS[2][1]}",
        "plain words make this short item",
        noise(),
        *odd_texts(),
    ]
    found = benchmark_leaks(frame(spark, texts), items(spark), sent_windows=sent_windows).collect()
    got = {(r.doc_id, r.item_id): (r.coverage, r.reworded) for r in found}
    assert set(got) - {(2, 1)} == {(0, 1), (1, 1), (3, 2), (4, 3)}
    assert got[0, 1] == (1.0, False) and got[1, 1] == (1.0, True)
    assert got.get((2, 1), (0, True))[0] < 1


def test_filter_keeps_clean_rows_as_they_are(spark):
    docs = frame(spark, [ITEMS[1][1], "clean", None, ITEMS[1][1]], [5, 6, None, 5]).withColumnRenamed("lang", "item_id").withColumnRenamed("source", "id")
    kept = without_leaks(docs, items(spark))
    assert kept.columns == docs.columns and sorted(r.text or "" for r in kept.collect()) == ["", "clean"]
    assert without_leaks(docs, items(spark).limit(0)).count() == 4
    assert benchmark_leaks(frame(spark, []), items(spark)).count() == 0


def found_pairs(spark, texts, questions):
    table = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.reworded for r in benchmark_leaks(frame(spark, texts), table).collect()}


def test_literal_copies_in_any_case(spark):
    question = "Anna Bell meets Carl in Rome and Dora in Oslo before Emil leaves for Bonn with Fred"
    texts = [f"so {q} then" for q in (question, question.lower(), question.upper())]
    assert found_pairs(spark, texts, [question]) == {(i, 0): False for i in range(3)}


def test_questions_with_few_plain_words(spark):
    texts = ["so What is the capital of France then", "what is the capital of france", "What is the capital of Spain", "the answer to 7 8 9 10 is 12"]
    assert found_pairs(spark, texts, ["What is the capital of France", "7 8 9 10"]) == {(0, 0): False, (1, 0): False, (3, 1): False}


def test_different_values_may_become_equal(spark):
    texts = ["so Tom has 4 apples and buys 4 pears", "so Tom has 6 apples and buys 7 pears"]
    questions = ["Tom has 3 apples and buys 5 pears", "Tom has 2 apples and buys 2 pears"]
    assert found_pairs(spark, texts, questions) == {(0, 0): True, (0, 1): True, (1, 0): True}


def test_filter_ignores_short_items_and_single_phrases(spark):
    question = "how far does the slow train travel before the second one leaves the old station on its way to the sea"
    phrase = "how far does the slow train travel before the second bus"
    items = spark.createDataFrame([(1, "Yes"), (2, question)], "item_id long, text string")
    docs = frame(spark, ["yes, of course", f"so {phrase} comes", f"so {question} then"])
    assert {r.doc_id for r in benchmark_leaks(docs, items).collect()} == {0, 1, 2}
    assert [r.doc_id for r in without_leaks(docs, items).orderBy("doc_id").collect()] == [0, 1]


def test_questions_crowded_with_names_and_numbers(spark):
    question = "Anna gives 12 Ben 17 takes Carl 20 Dora 31 Emil holds 44 Fred 58 Gus keeps 7 Hal 9 shares"
    other = "so Ida gives 13 Jon 18 takes Kim 21 Lea 32 Max holds 45 Ned 59 Pia keeps 8 Rob 6"
    texts = [f"{other} shares", f"{other} leaves"]
    assert found_pairs(spark, texts, [question]) == {(0, 0): True}
    assert without_leaks(frame(spark, texts), spark.createDataFrame([(0, question)], "item_id long, text string")).count() == 1


TOKEN = re.compile(r"[0-9]+(?:[.,][0-9]+)*|[0-9A-Za-z]+")


def plain_pairs(texts, questions, size=10):
    """Pairs that share a window with equal plain words and equal kinds of slots, and repeats of the question kept."""

    def template(text):
        words = TOKEN.findall(text)
        return [(1 if w[0].isdigit() else 2 if w[0].isupper() and w[1:2].islower() else 0, w.lower()) for w in words]

    out = set()
    for d, text in enumerate(map(template, texts)):
        for q, question in enumerate(map(template, questions)):
            for a in range(len(text) - size + 1):
                for b in range(len(question) - size + 1):
                    x, y = text[a : a + size], question[b : b + size]
                    if x == y or [w if k == 0 else k for k, w in x] == [w if k == 0 else k for k, w in y] and sum(k == 0 for k, _ in y) >= 5 and all(
                        x[i][1] == x[j][1] for i in range(size) for j in range(i) if y[i][0] and y[i] == y[j]
                    ):
                        out.add((d, q))
    return out


def test_matches_a_plain_version(spark):
    draw = random.Random(8)
    # The plain words are no units.
    pool = ["has", "gives", "more", "apples", "to", "the", "and", "then", "Anna", "Ben", "Carl", "3", "4", "3,500", "2.5"]
    questions = [" ".join(draw.choice(pool) for _ in range(draw.randrange(12, 20))) for _ in range(30)]
    texts = []
    for _ in range(120):
        words = TOKEN.findall(draw.choice(questions))
        swap = {w: draw.choice(["Dora", "Emil"]) if w[0].isupper() else str(draw.randrange(5, 9)) for w in pool if not w[0].islower()}
        texts.append(" ".join(["so", *[swap.get(w, w) if draw.random() < 0.9 else w for w in words[draw.randrange(4) :]], "end"]))
    want = plain_pairs(texts, questions)
    enough = {q for q, text in enumerate(questions) if _has_plain_window(text)}
    assert len(want) > 60 and {p for p in found_pairs(spark, texts, questions) if p[1] in enough} == {p for p in want if p[1] in enough}


def _has_plain_window(text: str, size: int = 10) -> bool:
    plain = [w[0].islower() for w in TOKEN.findall(text)]
    return any(sum(plain[i : i + size]) >= 5 for i in range(len(plain) - size + 1))
