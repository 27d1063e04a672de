"""Byte-pair encoding in fragments, and decoding.

Two neighbouring bytes that stand together in no vocabulary token can never be
merged, so a text may be cut between them.  The fragments are encoded on their
own and their ids are joined.  Fragments repeat, mostly as words do, and each
one is encoded once while a task remembers it.

The splitting of texts into words before merging must not notice the cuts.
It looks ahead only after white space and at an apostrophe, so a cut never
stands between white space and other text, nor before an apostrophe.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logpulse.llm.rows import prepare

#: Bytes of text cut and encoded at a time.
RUN_BYTES = 1 << 20

#: Fragments a task remembers before it starts afresh.
REMEMBERED = 150_000

#: Fragments handed to the tokenizer at a time; it returns a large object for each.
BATCH = 5_000

_SPACES = [0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)]


def _alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(spec: dict) -> list[bytes]:
    """The bytes of every token id of a byte-level vocabulary."""
    byte_of = _alphabet()
    found = {i: bytes(byte_of[c] for c in t) for t, i in spec["model"]["vocab"].items()}
    found |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [found.get(i, b"") for i in range(max(found) + 1)]


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """True at ``[a, b]`` where a text may be cut between the bytes ``a`` and ``b``."""
    joined = np.zeros((256, 256), dtype=bool)
    for t in tokens:
        codes = np.frombuffer(t, np.uint8)
        joined[codes[:-1], codes[1:]] = True
    cuts = ~joined
    cuts[:, 0x80:0xC0] = False  # inside a character
    cuts[:, ord("'")] = False
    after_space = np.zeros(256, dtype=bool)
    after_space[_SPACES] = True
    after_space[0x80:] = True  # may end a wide space
    before_text = np.ones(256, dtype=bool)
    before_text[_SPACES[:6]] = False
    cuts[np.ix_(after_space, before_text)] = False
    return cuts


class Encoder:
    """Encodes Arrow string columns; remembers the fragments it has met."""

    def __init__(self, file: str):
        spec = json.loads(file)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only byte-level vocabularies without normalisation or prefix space can be cut")
        self.tokenizer = Tokenizer.from_str(file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts = certain_cuts(token_bytes(spec))
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.start, self.ids = array("q", [0]), array("i")

    def encode(self, column: pa.Array) -> pa.Array:
        """Token ids per text, none for a null or empty one."""
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        if not len(column) or offsets[-1] == offsets[0]:
            return pa.array([[]] * len(column), pa.list_(pa.int32()))
        data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        cut = np.ones(len(data) + 1, dtype=bool)
        cut[1:-1] = self.cuts[data[:-1], data[1:]]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
        known = self._encoded(pieces.dictionary.to_pylist())
        start, ids = np.array(self.start), np.array(self.ids)
        piece = known[pieces.indices.to_numpy()]
        many = (start[1:] - start[:-1])[piece]
        done = np.append(0, np.cumsum(many))
        tokens = ids[np.arange(done[-1]) + np.repeat(start[piece] - done[:-1], many)]
        ends = done[np.searchsorted(edges, offsets)].astype(np.int32)
        return pa.ListArray.from_arrays(ends, tokens)

    def _encoded(self, fragments: list[str]) -> np.ndarray:
        if len(self.place) > REMEMBERED:
            self.forget()
        new = [f for f in fragments if f not in self.place]
        for at in range(0, len(new), BATCH):
            some = new[at : at + BATCH]
            for f, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.place[f] = len(self.start) - 1
                self.ids.extend(found.ids)
                self.start.append(len(self.ids))
        return np.array([self.place[f] for f in fragments])


@lru_cache(maxsize=2)
def _encoder(file: str) -> Encoder:
    return Encoder(file)


def _slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a few megabytes of text; a longer text makes a slice of its own."""
    size = np.append(0, np.cumsum(pc.binary_length(batch[text]).fill_null(0).to_numpy(zero_copy_only=False)))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(size, size[at] + RUN_BYTES, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def read_vocabulary(spark: SparkSession, path: str) -> Broadcast[str]:
    """The vocabulary file at ``path``, sent once to every executor."""
    prepare(spark)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=2)
def _pieces(file: str) -> tuple[np.ndarray, np.ndarray]:
    tokens = token_bytes(json.loads(file))
    return np.frombuffer(b"".join(tokens), np.uint8), np.append(0, np.cumsum([len(t) for t in tokens]))


def decode(column: pa.Array, file: str) -> pa.Array:
    """The text that each list of token ids stands for; null for null."""
    data, start = _pieces(file)
    texts = []
    for ids in column:
        if not ids.is_valid:
            texts.append(None)
            continue
        ids = ids.values.to_numpy()
        many = start[ids + 1] - start[ids]
        done = np.append(0, np.cumsum(many))
        places = np.arange(done[-1]) + np.repeat(start[ids] - done[:-1], many)
        texts.append(data[places].tobytes().decode("utf-8", "replace"))
    return pa.array(texts, pa.string())


def encode_texts(docs: DataFrame, vocabulary: Broadcast[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``token_ids`` and ``decoded``, the text made of those ids, for every row of ``docs``.

    The ids are those that the ``tokenizers`` library gives with the same file
    and without special tokens added.  A null text counts as empty and has no
    ids; ids of documents may be null or repeat.  Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        encoder = _encoder(vocabulary.value)
        for batch in batches:
            for part in _slices(batch, "text"):
                ids = encoder.encode(part["text"])
                yield pa.record_batch({"doc_id": part["doc_id"], "token_ids": ids, "decoded": decode(ids, vocabulary.value)})
        encoder.forget()  # the worker process stays for other tasks

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, token_ids array<int>, decoded string")


def decode_tokens(token_ids: str | Column, vocabulary: Broadcast[str]) -> Column:
    """The text that a stored array of token ids stands for; null for null."""
    return F.arrow_udf(lambda column: decode(column, vocabulary.value), "string")(token_ids)
