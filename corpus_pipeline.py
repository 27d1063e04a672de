"""Corpus preparation in five stages: from raw documents to token ids.

Each stage takes the documents that the one before kept, and all but the last
return the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.bpe import encode_texts, read_vocabulary
from logpulse.llm.contamination import without_leaks
from logpulse.llm.near import without_copies
from logpulse.llm.quality import THRESHOLD, fit_quality, quality_score
from logpulse.llm.secrets import mask_secrets
from logpulse.session import scratch_dir
from logpulse.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score("text", model) >= THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_copies(docs, size=5, percent=80)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    return mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and the text decoded from them."""
    vocabulary = read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = encode_texts(docs, vocabulary)
    return coded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", F.col("decoded").alias("text"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark),
    ("secret scan", hide_secrets),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written to the shared scratch folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{n}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
