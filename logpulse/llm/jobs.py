"""Corpus jobs over a folder of tables: each reads its table whole and returns one row per result."""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.bpe import encode_texts, read_vocabulary
from logpulse.llm.contamination import benchmark_leaks
from logpulse.llm.licenses import license_marks
from logpulse.llm.lines import keep_lines, line_bitmaps
from logpulse.llm.near import near_duplicates
from logpulse.llm.private import pseudonymise
from logpulse.llm.quality import THRESHOLD, fit_quality, quality_score
from logpulse.llm.repeats import remove_repeats
from logpulse.llm.secrets import KINDS, find_secrets
from logpulse.llm.shards import shard_documents
from logpulse.llm.vectors import near_vectors
from logpulse.llm.whitening import fit_whitening, whiten
from logpulse.sources.tables import read_table


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words stand in passages of 20 words seen earlier, and a digest of the rest."""
    left = remove_repeats(read_table(spark, folder, "documents"), window=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its group of near-copies (five-word shingles, 85 % overlap) and whether it stays."""
    return near_duplicates(read_table(spark, folder, "documents"), size=5, percent=85)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts of labelled secrets, access key ids and hex strings, and all reported spans."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def shown(spans):
        kind = F.array(*[F.lit(k) for k in KINDS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind[s.rank], s.start, s.end)), ",")

    def number(rank: int):
        return F.size(F.filter("spans", lambda s: s.rank == rank)).cast("long")

    return found.select(
        "doc_id",
        number(0).alias("n_assign"),
        number(1).alias("n_access"),
        number(2).alias("n_hex"),
        F.sha2(shown(F.filter("spans", lambda s: s.rank < 3)), 256).alias("base_sha256"),
        shown(F.col("spans")).alias("spans"),
    )


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Per document, its number of tokens, and digests of the token ids and of the text decoded from them.

    ``vocabulary`` is the path of a byte-level vocabulary file, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    file = read_vocabulary(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = encode_texts(read_table(spark, folder, "documents"), file)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, a quality score learned from four fifths of the labels; the rest is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, also with other numbers, names or units."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, where license phrases stand and which licenses its text names or quotes."""
    return license_marks(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in eight shards of nearly equal bytes."""
    placed = shard_documents(read_table(spark, folder, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def private_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with cards, phones, addresses and dates replaced by pseudonyms.

    The key is the session's setting ``spark.logpulse.pseudonym.key``.  Without one,
    a random key is drawn, and pseudonyms differ from run to run.
    """
    key = spark.conf.get("spark.logpulse.pseudonym.key", None) or token_hex(32)
    docs = pseudonymise(read_table(spark, folder, "documents"), key)
    return docs.select("doc_id", "n_replaced", "text")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector, how many of its label have a cosine of 0.93 or more with it, and their group."""
    return near_vectors(read_table(spark, folder, "embeddings"), least=0.93)


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its lines an earlier document already has, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    left = keep_lines(docs, line_bitmaps(docs))
    return left.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector and leading component, its whitened coordinate, with the share of variance that the component explains."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit_whitening(vectors, components=4)
    if model is None:
        return spark.createDataFrame([], columns)
    rows = whiten(vectors, model).select("row.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    return rows.select(
        F.col("vec_id").cast("long").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).cast("double").alias("explained"), F.lit(float(model.identity_error)).alias("identity_error"),
    )
