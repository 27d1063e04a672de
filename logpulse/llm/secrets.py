"""Credentials in texts, including those whose parts only mean something together.

Labelled secrets, access key ids and long hex strings are reported wherever they
stand.  Bare random-looking keys, account names and endpoints are weak
candidates: each is common in clean text, so it is reported only when the parts
that complete it stand within the same scope.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.rows import prepare, sent_if_small, text_key

#: Characters between two parts that still belong together.
SCOPE = 200

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Weak candidates: a mixed-case key with digits, an account name, an address.
KEY = re.compile(r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]*[0-9])(?=[0-9a-z+/]*[A-Z])(?=[0-9A-Z+/]*[a-z])[A-Za-z0-9+/]{32,}={0,2}(?![A-Za-z0-9+/=_-])")
ACCOUNT = re.compile(r"""(?i:\b(?:user(?:name)?|login|account|client_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", re.ASCII)
ENDPOINT = re.compile(r"[a-z][a-z0-9+]{1,9}://[A-Za-z0-9._~:@/-]{4,}|(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?::\d{2,5})?(?![\w.])", re.ASCII)

#: Kinds in the order of the report.  The first three are reported on their own.
KINDS = ("assign", "access", "hex", "key", "account", "endpoint")

_LABELS = ("passw", "secret", "token", "api")
_PARTS = "array<struct<start:int,rank:int,end:int>>"


def find_parts(text: str | None) -> list[dict[str, int]]:
    """Every part in ``text`` by start, then kind; positions are code points."""
    text = text or ""
    lower = text.lower()
    spans = []
    if any(label in lower for label in _LABELS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    weak = sorted((rank, m.start(), m.end()) for rank, kind in ((3, KEY), (4, ACCOUNT), (5, ENDPOINT)) for m in kind.finditer(text))
    taken = bytearray(len(text) if weak else 0)
    for start, _, end in spans if weak else []:
        taken[start:end] = b"\1" * (end - start)
    for rank, start, end in weak:  # a part never lies in a stronger one
        if taken.find(1, start, end) < 0:
            taken[start:end] = b"\1" * (end - start)
            spans.append((start, rank, end))
    return [{"start": s, "rank": r, "end": e} for s, r, e in sorted(spans)]


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """Weak parts (``key``, ``part``) that have their complement within ``scope`` characters.

    Texts are dealt into stretches of ``scope`` characters, so the join has equal
    keys: each part meets the parts that start in any stretch from its own start
    to ``scope`` characters after its end.  Each such pair counts for both.
    """
    def stretch(at: Column) -> Column:
        return F.floor(at / scope)

    reach = F.sequence(stretch(F.col("part.start")), stretch(F.col("part.end") + scope))
    first = parts.select("key", F.col("part").alias("first"), F.explode(reach).alias("near"))
    second = parts.select("key", F.col("part").alias("second"), stretch(F.col("part.start")).alias("near"))
    close = (F.col("second.start") >= F.col("first.start")) & (F.col("second.start") - F.col("first.end") <= scope)
    both = F.array(F.struct(F.col("first").alias("part"), F.col("second").alias("other")), F.struct(F.col("second").alias("part"), F.col("first").alias("other")))
    pairs = first.join(second, ["key", "near"]).where(close).select("key", F.inline(both)).where("part.rank >= 3")
    secret, identity = F.col("other.rank").isin(0, 2, 3), F.col("other.rank").isin(1, 4)
    met = pairs.groupBy("key", "part").agg(F.max(secret).alias("secret"), F.max(identity).alias("identity"))
    needs = F.when(F.col("part.rank") == 3, F.col("identity")).when(F.col("part.rank") == 4, F.col("secret")).otherwise(F.col("secret") & F.col("identity"))
    return met.where(needs).groupBy("key").agg(F.collect_set("part").alias("linked"))


def find_secrets(docs: DataFrame, scope: int = SCOPE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``text_key`` (a hash of id and text) and ``spans``.

    ``spans`` lists ``start``, ``rank`` (place in ``KINDS``) and ``end`` in code
    points, end exclusive, by start.  Endpoints need a secret and an identity
    nearby, keys an identity, and account names a secret.  A null or empty text
    has no spans.  Ids may be null or repeat.  Other columns are not read.
    """
    prepare(docs.sparkSession)
    parts = F.arrow_udf(lambda column: pa.array([find_parts(t) for t in column.to_pylist()], _ARROW_PARTS), _PARTS)
    found = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_key(doc_id, text).alias("text_key"), parts(text).alias("parts")).checkpoint()
    single = found.where(F.exists("parts", lambda p: p.rank >= 3)).select(F.col("text_key").alias("key"), "parts").distinct()
    linked = _linked(single.select("key", F.explode("parts").alias("part")), scope)
    strong = F.filter("parts", lambda p: p.rank < 3)
    return found.join(linked, F.col("text_key") == F.col("key"), "left").select(
        "doc_id", "text_key", F.array_sort(F.concat(strong, F.coalesce("linked", F.array().cast(_PARTS)))).alias("spans")
    )


_ARROW_PARTS = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32())]))


def _mask(text: str | None, spans: list[dict[str, int]] | None) -> str | None:
    if not text or not spans:
        return text
    out, at = [], 0
    for span in spans:
        if span["end"] > at:
            out += [text[at : max(at, span["start"])], "[" + KINDS[span["rank"]] + "]" if span["start"] >= at else ""]
            at = span["end"]
    return "".join(out) + text[at:]


def mask_secrets(docs: DataFrame, scope: int = SCOPE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every secret replaced by its kind in brackets.  All rows and columns stay."""
    found = find_secrets(docs, scope, doc_id, text).where("size(spans) > 0").select("text_key", "spans").dropDuplicates(["text_key"]).checkpoint()
    cover = F.arrow_udf(lambda t, s: pa.array([_mask(*x) for x in zip(t.to_pylist(), s.to_pylist())], pa.string()), "string")
    rows = docs.select(F.struct("*").alias("row"), text_key(doc_id, text).alias("own_key")).join(
        sent_if_small(found, 50_000), F.col("own_key") == F.col("text_key"), "left"
    )
    masked = F.when(F.col("spans").isNull(), F.col("row")[text]).otherwise(F.col("masked")).alias(text)
    hit = rows.withColumn("masked", cover(F.when(F.col("spans").isNotNull(), F.col("row")[text]), "spans"))
    return hit.select(*[masked if c == text else F.col("row")[c].alias(c) for c in docs.columns])
