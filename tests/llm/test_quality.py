"""Quality scores: accuracy on labelled documents that were not used for fitting."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logpulse.llm.quality import THRESHOLD, features, fit_quality, quality_score
from logpulse.sources.tables import read_table
from tests.llm.corpus import frame, odd_texts
from tests.support import data_folder


@pytest.fixture(scope="module")
def tables(spark):
    folder = data_folder("sf0.1")
    return read_table(spark, folder, "documents"), read_table(spark, folder, "labels")


def test_held_out_accuracy(tables):
    docs, labels = tables
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(docs, labels.where(~held_out))
    rows = docs.join(labels.where(held_out), "doc_id").select("quality", quality_score("text", model).alias("s")).toPandas()
    right = (rows["s"] >= THRESHOLD) == (rows["quality"] == 1)
    bad = rows["quality"] == 0
    assert bad.sum() > 50
    assert right[bad].mean() > 0.95 and right[~bad].mean() > 0.95


def test_odd_texts_and_missing_labels(spark, tables):
    docs, labels = tables
    odd = frame(spark, odd_texts())
    for known in (labels, labels.limit(0), labels.where("quality = 1")):
        scores = [r[0] for r in odd.select(quality_score("text", fit_quality(docs, known))).collect()]
        assert len(scores) == len(odd_texts()) and np.isfinite(scores).all() and min(scores) >= 0 and max(scores) <= 1
    assert frame(spark, []).select(quality_score("text", fit_quality(odd, labels))).count() == 0


def test_every_pair_of_labelled_documents_counts(spark):
    """At the best weights, the loss over all pairs of a good and a bad document has no slope."""
    texts = ["Ab, " * (i % 7 + 1) + "cd 12 " * (i % 5) + "efghi. " * (i % 3) for i in range(60)]
    kinds = np.arange(21_000) ** 2 % 61 % 60  # some texts are far more frequent than others
    good = (kinds % 7 + np.arange(21_000) % 11) > 6
    docs = spark.createDataFrame([(i, texts[k]) for i, k in enumerate(kinds.tolist())], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good.tolist())], "doc_id long, quality int")
    model = fit_quality(docs, labels)

    looks = features(pa.array(texts))
    assert np.allclose(model.mean, looks[kinds].mean(axis=0), atol=1e-8)
    standard = (looks - model.mean) / model.scale
    n, m = np.bincount(kinds[good], minlength=60), np.bincount(kinds[~good], minlength=60)
    strength = standard @ model.weights
    beaten = 1 / (1 + np.exp(strength[:, None] - strength[None, :])) * np.outer(n, m) / (n.sum() * m.sum())
    slope = standard.T @ beaten.sum(axis=1) - standard.T @ beaten.sum(axis=0) - 1e-3 * model.weights
    assert np.abs(slope).max() < 1e-5

    ranked = np.sort(strength[kinds])
    assert ranked[m.sum() - 1] < model.cut < ranked[ranked > ranked[m.sum() - 1] + 1e-9][0]
