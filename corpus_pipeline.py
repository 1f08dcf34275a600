"""Training-corpus pipeline: from raw documents to token ids.

Documents of poor quality go first, then toxic ones; of every group of near-duplicates one document stays; the
sources are mixed to their target weights; and what the mix takes is encoded. Each stage takes the documents that
the stage before it kept and, but for the last, returns documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import byte_pairs, mixing, quality, simhash, toxicity
from quayside.llm.common import stored, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the keeping threshold."""
    score = quality.quality_scorer(quality.fit_quality(docs, table(spark, sf_dir, "labels")))
    return docs.where(score("text") >= quality.KEEP_AT)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    score = toxicity.toxicity_scorer(toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels")))
    return docs.where(score("text") < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    return simhash.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in the order in which it does."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids``, little-endian unsigned 32-bit integers."""
    vocabulary = byte_pairs.BytePairs(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_pairs.encode_documents(docs, vocabulary).select("doc_id", byte_pairs.n_ids("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written as Parquet and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
