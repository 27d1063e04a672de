"""Benchmark questions in documents, also when their numbers, names or units were changed.

Texts are compared as templates: numbers, capitalised words and units become
typed slots.  Windows of template words are joined by hash.  A match also needs
consistent slots: where the question repeats a value, the document must repeat
one in the same places.  Windows are joined by their lower-cased words as well,
so a literal copy is found whatever its case and however few plain words it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.rows import prepare, sent_if_small
from logpulse.llm.words import ALPHANUMERIC, member, mix, whole_windows, word_runs

#: Words in a window, and how many of them must be plain words for it to match with other values in its slots.
WINDOW = 10
PLAIN_WORDS = 5

#: Windows for items in which no shorter one holds that many plain words; an item shorter than the next one is taken whole.
LONGER_WINDOWS = [20, 40, 80]

#: Share of an item's windows that a document must hold to be dropped, and how many words the item must have.
DROP_COVERAGE = 0.5
DROP_WORDS = 8

#: Distinct benchmark windows sent to every task, 16 bytes each.  More are met by a shuffle.
SENT_WINDOWS = 1_000_000

UNITS = """
mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer kilometers
mg g kg t oz lb lbs gram grams kilogram kilograms ton tons tonne tonnes ounce ounces pound pounds
ml l litre litres liter liters gallon gallons
s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years
cent cents dollar dollars euro euros percent degree degrees
""".split()

_U = np.uint64
_STEP = _U(0xA24BAED4963EE407)
_SLOTS = np.array([0, 0x1B56C4E9D0F1A3B7, 0x2545F4914F6CDD1D, 0x369DEA0F31A53F85], dtype=np.uint64)  # plain, number, name, unit
_LITERAL = _U(0x5851F42D4C957F2D)  # keeps the hashes of literal windows apart from those of templates
_LOWER = np.zeros(256, dtype=bool)
_LOWER[0x61:0x7B] = _LOWER[0x80:] = True


def _unit_hashes() -> np.ndarray:
    run = next(word_runs(pa.array([" ".join(UNITS)]), ALPHANUMERIC, lower=True))
    return np.sort(run.hashes)


def _template(run, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template words of a run: their kind, hash and value, and where each text's begin.

    A number goes on over a point or comma between digits.
    """
    first = run.raw[run.starts]
    second = run.raw[np.minimum(run.starts + 1, len(run.raw) - 1)]
    number = (first >= 0x30) & (first < 0x3A)
    name = (first >= 0x41) & (first < 0x5B) & (run.ends - run.starts > 1) & _LOWER[second]
    kind = np.where(number, 1, np.where(name, 2, np.where(member(run.hashes, units), 3, 0)))
    goes_on = np.zeros(len(kind), dtype=bool)
    goes_on[1:] = number[1:] & number[:-1] & (run.starts[1:] - run.ends[:-1] == 1) & np.isin(run.raw[run.starts[1:] - 1], [0x2C, 0x2E])
    value = run.hashes.copy()
    if goes_on.any():  # the value of a number covers all its parts
        head = np.flatnonzero(~goes_on)
        place = np.arange(len(value)) - np.repeat(head, np.diff(np.append(head, len(value))))
        value[head] = np.add.reduceat(value * (_U(2) * place.astype(np.uint64) + _U(1)), head)
    keep = ~goes_on
    kept_before = np.append(0, np.cumsum(keep))
    return kind[keep], np.where(kind == 0, run.hashes, _SLOTS[kind])[keep], value[keep], kept_before[run.bounds]


def _windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, before mixing, at the position of its first word."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        total *= _STEP
        total += words[i : i + len(total)]
    return total


def _first_equal(kind, value, at: np.ndarray, size: int) -> pa.Array:
    """Per window, for each of its words the place of the first slot with the same value, or its own place."""
    first = np.tile(np.arange(size, dtype=np.int16), (len(at), 1))
    for j in range(1, size):
        for i in reversed(range(j)):
            same = (kind[at + j] > 0) & (kind[at + i] == kind[at + j]) & (value[at + i] == value[at + j])
            first[same, j] = i
    return pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * np.int32(size)), pa.array(first.ravel()))


def _template_size(kind: np.ndarray, size: int) -> int:
    """The smallest window of an item, ``size`` or more, that somewhere holds enough plain words to match with other values."""
    plain = np.append(0, np.cumsum(kind == 0))
    for longer in [size, *LONGER_WINDOWS]:
        if longer >= len(kind):
            return len(kind)
        if (plain[longer:] - plain[:-longer]).max() >= PLAIN_WORDS:
            return longer
    return LONGER_WINDOWS[-1]


def _emit(batches: Iterator[pa.RecordBatch], sizes: list[int] | None, longest: int, wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Rows of ``id``, ``at``, ``size``, ``window``, ``slots`` and ``exact``; one per window as it stands, and one per template window.

    ``sizes`` None: each text in windows of ``longest`` words, or whole if it is
    shorter.  Its template windows are longer where names and numbers crowd it.
    """
    units = _unit_hashes()
    for batch in batches:
        for run in word_runs(batch["text"], ALPHANUMERIC, lower=True):
            if not len(run.hashes):
                continue
            kind, words, value, bounds = _template(run, units)
            many = np.diff(bounds)
            own = np.minimum(many, longest)  # sizes of an item's windows as they stand, and of its template windows
            wide = own if sizes else np.array([_template_size(kind[a:b], longest) for a, b in zip(bounds[:-1], bounds[1:])])
            for size in sizes or sorted({int(n) for n in (*own, *wide) if n}):
                whole = whole_windows(bounds, size)
                plain = np.append(0, np.cumsum(kind == 0))
                enough = whole[plain[whole + size] - plain[whole] >= min(PLAIN_WORDS, size)]
                if not sizes:
                    whole, enough = (at[of[np.searchsorted(bounds, at, side="right") - 1] == size] for at, of in ((whole, own), (enough, wide)))
                exact = _windows(value, size)
                for literal, at, hashes in ((True, whole, mix(exact[whole] ^ _LITERAL)), (False, enough, mix(_windows(words, size)[enough]))):
                    if wanted is not None:
                        keep = member(hashes, wanted)
                        at, hashes = at[keep], hashes[keep]
                    text = np.searchsorted(bounds, at, side="right") - 1
                    yield pa.record_batch({
                        "id": batch["id"].take(pa.array(run.first + text)),
                        "at": at - bounds[text],
                        "size": np.full(len(at), size, np.int32),
                        "window": hashes.view(np.int64),
                        "slots": pa.array([[]] * len(at), pa.list_(pa.int16())) if literal else _first_equal(kind, value, at, size),
                        "exact": mix(exact[at]).view(np.int64),
                    })


_ROWS = "id long, at long, size int, window long, slots array<smallint>, exact long"


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, sent_windows: int = SENT_WINDOWS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every pair of a document and a benchmark item (``item_id``, ``text``) that share a template window.

    Returns ``doc_id``, ``item_id``, ``n_windows`` (distinct windows of the item
    found), ``coverage`` (their share of all its windows, as they stand or as
    templates, whichever is more), ``first_word`` (where the first match starts),
    ``reworded`` (no window holds the item's own values) and ``window_words`` (the
    words in a window; fewer than ``window`` only if the item has no more).  An
    item shorter than ``window`` words must occur whole.  An item with fewer than
    five plain words must occur with its own values.  Null texts and null ids match
    nothing; rows that repeat an id count as one document.  Other columns are not
    read.
    """
    prepare(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), F.col("text")).where("id is not null and text is not null")
    known = items.mapInArrow(lambda b: _emit(b, None, window, None), _ROWS).select("id", "size", "window", F.col("slots").alias("repeats"), F.col("exact").alias("known")).distinct().checkpoint()
    sizes = sorted(r[0] for r in known.select("size").distinct().collect())  # one to `window`
    n = known.select("window").distinct().count()
    wanted = None
    if n <= sent_windows:  # tasks then drop windows that no item has before they are shuffled
        wanted = np.sort(known.select("window").distinct().toArrow()["window"].to_numpy().view(np.uint64))
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    found = texts.mapInArrow(lambda b: _emit(b, sizes or [window], window, wanted), _ROWS)
    literal = F.size("repeats") == 0
    total = known.groupBy(F.col("id").alias("item_id"), "size", literal.alias("literal")).agg(F.count_distinct("window").alias("total"))
    # Slots that are equal in the item must be equal in the document; others may be.
    repeated = F.forall(F.transform("repeats", lambda first, place: F.get("slots", first) == F.get("slots", place)), lambda same: same)
    met = found.withColumnRenamed("id", "doc_id").join(known.withColumnRenamed("id", "item_id"), ["size", "window"]).where(repeated)
    parts = met.groupBy("doc_id", "item_id", "size", literal.alias("literal")).agg(
        F.count_distinct("window").alias("n_windows"), F.min("at").alias("first_word"), F.max(F.col("known") == F.col("exact")).alias("own")
    )
    return parts.join(total, ["item_id", "size", "literal"]).groupBy("doc_id", "item_id").agg(
        F.max("n_windows").alias("n_windows"), F.max(F.col("n_windows") / F.col("total")).alias("coverage"), F.min("first_word").alias("first_word"),
        (~F.max("own")).alias("reworded"), F.min("size").alias("window_words"),
    )


def without_leaks(
    docs: DataFrame, benchmark: DataFrame, coverage: float = DROP_COVERAGE, words: int = DROP_WORDS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that don't hold a benchmark item, unchanged.

    A document goes if it holds ``coverage`` of an item's windows or more.  A
    single phrase in common is no leak, and items of fewer than ``words`` words,
    such as "Yes", are ignored: they occur anywhere.
    """
    leaks = benchmark_leaks(docs, benchmark, doc_id=doc_id, text=text)
    dropped = leaks.where((F.col("coverage") >= coverage) & (F.col("window_words") >= words)).select(F.col("doc_id").alias("id")).distinct().checkpoint()
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).cast("long").alias("id"))
    return rows.join(sent_if_small(dropped), "id", "left_anti").select(*[F.col("row")[c].alias(c) for c in docs.columns])
