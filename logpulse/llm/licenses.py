"""License names and notices in texts, by diagonal voting.

Every run of a few words in a text meets the places of the same run in the
license templates.  Runs that match in order lie on one diagonal (place in the
text minus place in the template), so the votes of a diagonal show how much of
a template stands there.  A notice with words added or left out falls on
neighbouring diagonals, which are merged before the span is judged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.rows import prepare, text_key
from logpulse.llm.words import ALPHANUMERIC, whole_windows, window_hashes, word_runs

#: Names that count wherever their words stand together, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Longer names that count in the same way.  They add labels to those of the phrases.
NAMES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "isc license": "isc",
    "bsd license": "bsd",
    "the unlicense": "unlicense",
}

#: First words of license identifiers after an SPDX tag, and their labels.
SPDX = {
    "mit": "mit", "apache": "apache", "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "mpl": "mpl", "isc": "isc", "bsd": "bsd",
    "0bsd": "bsd", "unlicense": "unlicense", "cc0": "cc0", "cc by": "cc-by",
}
SPDX_TAG = "spdx license identifier"

#: Sentences of license texts and notices, of which most words must be there.  They hold no version numbers, so every version is found.
NOTICES = {
    "under the apache license": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis": "apache",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "under the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "cc by nc": "cc-by-nc",
    "this work is licensed under a creative commons attribution": "cc-by",
}

#: Words in a run for phrases and for notices.
PHRASE_RUN, NOTICE_RUN = 2, 3

#: Diagonals this close belong to one notice, and the share of a notice's words that must be found.
NEAR = 3
FOUND = 0.7


def _runs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place and hash of every rolling run of words, short runs first."""
    for run in word_runs(column, ALPHANUMERIC, lower=True):
        for size in (PHRASE_RUN, NOTICE_RUN):
            at = whole_windows(run.bounds, size)
            text = run.text_of_word()[at]
            yield run.first + text, at - run.bounds[text], window_hashes(run.hashes, size)[at] ^ np.uint64(size)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, place, run in _runs(batch["text"]):
            yield pa.record_batch({"text_key": batch["text_key"].take(pa.array(text)), "place": place.astype(np.int32), "run": run.view(np.int64)})


def _templates() -> list[tuple[int, str, bool, bool, int, int, int, int]]:
    """One row per run of each template: its number, label, whether a phrase, whether all words must be there, word and run counts, place and hash."""
    rows = []
    tags = {f"{SPDX_TAG} {name}": label for name, label in SPDX.items()}
    texts = [*PHRASES.items(), *NAMES.items(), *tags.items(), *NOTICES.items()]
    for i, (text, label) in enumerate(texts):
        phrase, whole, words = i < len(PHRASES), i < len(texts) - len(NOTICES), len(text.split())
        _, place, run = list(_runs(pa.array([text])))[0 if whole else 1]
        rows += [(i, label, phrase, whole, words, len(run), int(p), int(h)) for p, h in zip(place, run.view(np.int64))]
    return rows


def license_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every place of a license name, tag or notice: ``text_key``, ``label``, ``phrase``, ``first``, ``last`` (words) and ``share``."""
    prepare(docs.sparkSession)
    # The templates above: a few hundred rows.
    templates = F.broadcast(docs.sparkSession.createDataFrame(_templates(), "template int, label string, phrase boolean, whole boolean, words int, runs int, at int, run long"))
    texts = docs.select(text_key(doc_id, text).alias("text_key"), F.col(text).alias("text"))
    met = texts.mapInArrow(_places, "text_key long, place int, run long").join(templates, "run")
    votes = met.groupBy("text_key", "template", "label", "phrase", "whole", "words", "runs", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("at")
    ).checkpoint()  # so that texts are read once
    names = votes.where("whole and size(at) = runs").select("text_key", "label", "phrase", F.col("diagonal").alias("first"), (F.col("diagonal") + F.col("words") - 1).alias("last"), F.lit(1.0).alias("share"))
    order = Window.partitionBy("text_key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > NEAR, F.lit(True))

    def of_run(at: Column) -> Column:
        return F.sequence(at, at + NOTICE_RUN - 1)

    # Words count, not runs: one changed word breaks up to three runs.
    merged = (
        votes.where("not whole").withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
        .groupBy("text_key", "label", "phrase", "template", "span", "words")
        .agg(
            F.size(F.array_distinct(F.flatten(F.transform(F.flatten(F.collect_list("at")), of_run)))).alias("found"),
            F.min(F.col("diagonal") + F.array_min("at")).alias("first"),
            F.max(F.col("diagonal") + F.array_max("at")).alias("last"),
        )
    )
    notices = merged.where(F.col("found") >= FOUND * F.col("words")).select(
        "text_key", "label", "phrase", "first", (F.col("last") + NOTICE_RUN - 1).alias("last"), (F.col("found") / F.col("words")).alias("share")
    )
    return names.union(notices)


def _listed(labels: Column) -> Column:
    return F.array_join(F.array_sort(labels), ",")


def license_marks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row with what its text says about licenses.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (number of places
    of the phrases, and the first and last one's start); ``base_labels`` and
    ``labels`` (of phrases, and of all names, tags and notices); ``score``, which is
    0 without any, 0.6 with a phrase alone, and rises to 1 with a whole notice.
    A null or empty text has no words.  Ids may be null or repeat.  Other
    columns are not read.
    """
    base = F.col("phrase")
    found = license_spans(docs, doc_id, text).groupBy("text_key").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first"))).cast("long").alias("last_word"),
        _listed(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
        _listed(F.collect_set("label")).alias("labels"),
        F.max(F.when(base, 0.6).otherwise(F.col("share"))).alias("score"),
    )

    def count(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(np.diff(r.bounds) for r in word_runs(column, ALPHANUMERIC))]))

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_key(doc_id, text).alias("text_key"), F.arrow_udf(count, "long")(text).alias("n_words"))
    return rows.join(found, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
