"""Document quality scores learned from preferences between pairs (Bradley-Terry).

A document's strength is a weighted sum of how its text looks: case, symbols,
word lengths and repetition.  The weights make good documents beat bad ones:
logistic loss on the difference of the two feature rows, over every pair of a
good and a bad document.  No pair is ever built: in each step Spark sums up the
documents of about equal strength, and these sums meet each other.  A quantile
of the strengths then becomes the threshold, at the share of bad documents seen
in training.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.rows import prepare, sent_if_small
from logpulse.llm.words import word_runs

#: Steps of strength into which the documents of each label are summed up.
STEPS = 2_048

#: Pull of the weights towards zero.
RIDGE = 1e-3

#: Scores at or above it mean a good document.
THRESHOLD = 0.3

_UPPER = np.zeros(256, dtype=bool)
_UPPER[0x41:0x5B] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[0x30:0x3A] = True
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[0x2C, 0x2E]] = True  # comma and full stop


def _shares(run, marked: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Per text, the sum of ``marked`` over its words, as a share of ``of``."""
    total = np.append(0, np.cumsum(marked))
    return (total[run.bounds[1:]] - total[run.bounds[:-1]]) / np.maximum(of, 1)


def features(column: pa.Array) -> np.ndarray:
    """One row of numbers per text; a null, empty or blank text has only zeros."""
    rows = [np.zeros((0, 9))]
    for run in word_runs(column):
        n = np.diff(run.bounds)
        long = run.ends - run.starts
        size = _shares(run, long, np.ones(len(n)))

        def per_word(kind: np.ndarray, run=run) -> np.ndarray:
            total = np.append(0, np.cumsum(kind[run.data]))
            return total[run.ends] - total[run.starts]

        text = run.text_of_word()
        again = np.zeros(len(long), dtype=bool)
        again[1:] = (run.hashes[1:] == run.hashes[:-1]) & (text[1:] == text[:-1])
        order = np.lexsort((run.hashes, text))
        new = np.ones(len(long), dtype=bool)
        new[order[1:]] = (run.hashes[order[1:]] != run.hashes[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
        symbols = per_word(_SYMBOL)
        rows.append(np.column_stack([
            np.log1p(n),
            _shares(run, long, n) / 10,
            _shares(run, per_word(_UPPER), size),
            _shares(run, per_word(_DIGIT), size),
            _shares(run, symbols - per_word(_STOP), size),
            _shares(run, symbols > 1, n),
            _shares(run, symbols == long, n),
            _shares(run, again, n),
            _shares(run, new, n),
        ]))
    return np.concatenate(rows)


@dataclass(frozen=True)
class PairwiseModel:
    """Weights of the standardised features, and the strength at the threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        strength = ((rows - self.mean) / self.scale) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(strength + np.log(THRESHOLD / (1 - THRESHOLD)), -40, 40)))


def _sums(rows: DataFrame, names: list[str], weights: np.ndarray, width: float) -> tuple[tuple[np.ndarray, ...], ...]:
    """For good and for bad documents: counts, feature sums, sums of feature products, and the same about the mean, per step of strength."""
    # As an array, new weights leave the compiled query as it is.
    step = F.floor(F.aggregate(F.zip_with(F.array(*names), F.lit((weights / width).tolist()), lambda x, w: x * w), F.lit(0.0), add))
    upper = np.triu_indices(len(names))
    products = [F.sum(F.col(names[i]) * F.col(names[j])) for i, j in zip(*upper)]
    found = rows.groupBy("good", step.alias("step")).agg(F.count("*"), *[F.sum(c) for c in names], *products)
    table = np.array([list(r) for r in found.orderBy("good", "step").collect()], dtype=float)

    def of(good: bool) -> tuple[np.ndarray, ...]:
        part = table[table[:, 0] == good, 2:]
        squares = np.zeros((len(part), len(names), len(names)))
        squares[:, upper[0], upper[1]] = squares[:, upper[1], upper[0]] = part[:, 1 + len(names) :]
        n, total = part[:, 0], part[:, 1 : 1 + len(names)]
        return n, total, squares, squares - total[:, :, None] * total[:, None, :] / n[:, None, None]

    return of(True), of(False)


def fit_pairs(rows: DataFrame, names: list[str], spread: np.ndarray) -> np.ndarray:
    """Weights of the columns ``names`` by Newton steps on the regularised logistic loss over all (good, bad) pairs.

    ``spread`` has the distance from the smallest to the largest value of each
    column.  Within one of ``STEPS`` steps of strength, the chance to win counts as
    a straight line.
    """
    weights = np.zeros(len(names))
    for _ in range(25):
        width = max(float(np.abs(weights) @ spread) / STEPS, 1e-9)
        (n, better, better2, off), (m, worse, worse2, off2) = _sums(rows, names, weights, width)
        pairs = n.sum() * m.sum()
        gap = (better @ weights / n)[:, None] - (worse @ weights / m)[None, :]
        beaten = 1 / (1 + np.exp(np.clip(gap, -40, 40)))
        bend = beaten * (1 - beaten)
        inside = (np.tensordot(bend @ m, off, 1) + np.tensordot(n @ bend, off2, 1)) @ weights
        slope = (better.T @ (beaten @ m) - worse.T @ (n @ beaten) - inside) / pairs - RIDGE * weights
        crossed = better.T @ bend @ worse
        curve = (np.tensordot(bend @ m, better2, 1) + np.tensordot(n @ bend, worse2, 1) - crossed - crossed.T) / pairs
        step = np.linalg.solve(curve + RIDGE * np.eye(len(weights)), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def split_at(values: DataFrame, rank: int) -> float:
    """Halfway from the ``rank``-th smallest number in the column ``value`` to the next larger one."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low < high:  # the smallest and the largest never share a part
        part = F.floor((F.col("value") - low) / (high - low) * 1000)
        parts = values.where(F.col("value").between(low, high)).groupBy(part).agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        for n, low, high in parts.select("n", "low", "high").orderBy("low").collect():
            if n >= rank:
                break
            rank -= n
    above = values.where(F.col("value") > low).agg(F.min("value")).first()[0]
    return low if above is None else (low + above) / 2


def fit_quality(docs: DataFrame, labels: DataFrame) -> PairwiseModel:
    """Fit on all documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) has.

    Rows with a null id or label are left out.  Without examples of both
    labels, all documents score alike.
    """
    prepare(docs.sparkSession)
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", (F.col("quality") == 1).alias("good")).checkpoint()
    looks = F.arrow_udf(lambda text: pa.array(list(features(text)), pa.list_(pa.float64())), "array<double>")
    found = docs.select("doc_id", "text").join(sent_if_small(known), "doc_id").select("good", looks("text").alias("looks")).checkpoint()
    size = features(pa.array([""])).shape[1]
    each = [F.col("looks")[i] for i in range(size)]
    good, bad, *seen = found.agg(F.count_if("good"), F.count_if(~F.col("good")), *[f(c) for f in (F.avg, F.stddev_pop, F.min, F.max) for c in each]).first()
    if not good or not bad:
        return PairwiseModel(np.zeros(size), np.ones(size), np.zeros(size), 0.0 if good or not bad else 1.0)
    mean, scale, least, most = np.array(seen, dtype=float).reshape(4, size)
    # Rounded, because sums differ in their last digits with the order in which Spark adds.
    mean, scale = mean.round(9), np.maximum(scale, 1e-6).round(9)
    names = [f"look{i}" for i in range(size)]
    rows = found.select("good", *[((c - float(m)) / float(s)).alias(name) for c, m, s, name in zip(each, mean, scale, names)])
    weights = fit_pairs(rows, names, (most - least) / scale).round(9)
    strength = reduce(add, [F.col(c) * float(w) for c, w in zip(names, weights)])
    return PairwiseModel(mean, scale, weights, split_at(rows.select(strength.alias("value")), bad))


def quality_score(text: str | Column, model: PairwiseModel) -> Column:
    """Score of a text from 0 to 1; good documents have ``THRESHOLD`` or more.  Never null."""
    return F.arrow_udf(lambda column: pa.array(model.scores(features(column))), "double")(text)
