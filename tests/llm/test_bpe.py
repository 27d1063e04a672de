"""Fragment-wise encoding against the tokenizer run on whole texts."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from logpulse.llm.bpe import Encoder, decode_tokens, encode_texts, read_vocabulary
from tests.llm.corpus import frame, odd_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = [" ", "  ", "\n", "\n\n", "\t", " ", " ", "　", "\x1c", "\x85", "'s", "'", "'ll", "!", "!'", "#", "é", "ñu", "漢", "字", "😀", "the", "Er", "x", "7", "42",
          "<|endoftext|>", "<|", ".", ",", "ß", "\r\n", "\x00", "​", "Ω", "д", "٣", "’s"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [t or "" for t in odd_texts()] + ["".join(rng.choices(PIECES, k=rng.randrange(1, 40))) for _ in range(20_000)]


def test_same_ids_as_whole_texts(texts):
    import pyarrow as pa

    with open(PATH, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    whole = Tokenizer.from_file(PATH)
    got = encoder.encode(pa.array(texts)).to_pylist()
    want = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, a, b in zip(texts, got, want) if a != b][:5] == []


def test_round_trip_and_odd_rows(spark, texts):
    vocabulary = read_vocabulary(spark, PATH)
    some = [None, *texts[:500], texts[3]]
    coded = encode_texts(frame(spark, some), vocabulary)
    rows = {r.doc_id: (len(r.token_ids), r.back) for r in coded.withColumn("back", decode_tokens("token_ids", vocabulary)).collect()}
    assert {i: b for i, (_, b) in rows.items()} == {i: t or "" for i, t in enumerate(some)}
    assert rows[0] == (0, "")
    assert encode_texts(frame(spark, []), vocabulary).count() == 0
