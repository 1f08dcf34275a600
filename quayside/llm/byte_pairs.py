"""Byte-level BPE encoding and decoding of whole documents.

A long text is cut into chunks that tasks encode side by side. Neighbouring chunks share an overlap, and
the seam is moved to the first place in it where pre-tokenising resynchronises: between a letter and a
space before a letter, a pre-token ends from wherever the scan began. Chunks whose overlap has no such
place stay together. The pieces are encoded apart and their ids joined in order, which equals encoding
the text at once. Decoding concatenates the bytes of the ids.

Defined results: a null or empty text has no ids; repeated rows are encoded each; extra columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.common import table

# The split pattern that belongs to the vocabulary's ranks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024
# Runs of white space that the tokenizer's pattern matcher can't take at once.
LONG_SPACE = re.compile("[\t-\r \x85\xa0  -     　]{50000,}")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def encode_text(encoding: tiktoken.Encoding, text: str) -> bytes:
    """Ids as little-endian unsigned 32-bit integers. A very long run of white space is one pre-token, less
    its last character where a word follows."""
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += [encoding.encode_to_numpy(text[at:run.start()], disallowed_special=()),
                encoding._encode_single_piece(text[run.start():end])]
        at = end
    ids.append(encoding.encode_to_numpy(text[at:], disallowed_special=()))
    return b"".join(np.asarray(x, "<u4").tobytes() for x in ids)


class BytePairs:
    """Column functions for one vocabulary. Its rank file is read once, on the driver, and broadcast;
    such files are a few megabytes."""

    def __init__(self, spark: SparkSession, ranks_file: str):
        with open(ranks_file, "rb") as file:
            ranks = spark.sparkContext.broadcast(file.read())

        @F.pandas_udf(T.BinaryType())
        def encode(texts: pd.Series) -> pd.Series:
            encoding = _encoding(ranks.value)
            return pd.Series([encode_text(encoding, t or "") for t in texts], dtype=object)

        @F.pandas_udf(T.BinaryType())
        def decode(ids: pd.Series) -> pd.Series:
            encoding = _encoding(ranks.value)
            return pd.Series([encoding.decode_bytes(np.frombuffer(x, "<u4").tolist()) for x in ids], dtype=object)

        self.encode, self.decode = encode, decode


def encode_documents(docs: DataFrame, vocabulary: BytePairs, chunk: int = CHUNK_CHARS,
                     overlap: int = OVERLAP_CHARS) -> DataFrame:
    """(``doc_id``, ``ids``) for every row of ``docs``."""
    texts = docs.select("doc_id", "text")
    short = texts.where(F.coalesce(F.length("text"), F.lit(0)) <= chunk).select("doc_id", vocabulary.encode("text").alias("ids"))

    # The text before the seam is measured by length, which counts characters as substring does; regexp_instr counts UTF-16 units.
    seams = F.transform(F.sequence(F.lit(1), F.floor((F.length("text") - 1) / chunk)),
                        lambda k: F.struct(F.length(F.regexp_extract(F.substring("text", k * chunk + 1, F.lit(overlap)),
                                                                     r"(?s)^(.*?\p{L}) \p{L}", 1)).alias("found"), (k * chunk).alias("start")))
    cuts = F.transform(F.filter(seams, lambda s: s["found"] > 0), lambda s: s["start"] + s["found"])
    pieces = (texts.where(F.length("text") > chunk)
              .withColumn("row", F.monotonically_increasing_id())
              .withColumn("cuts", F.concat(F.array(F.lit(0).cast("long")), cuts, F.array(F.length("text").cast("long"))))
              .select("row", "doc_id", "text", "cuts", F.explode(F.sequence(F.lit(1), F.size("cuts") - 1)).alias("piece"))
              .withColumn("from", F.element_at("cuts", F.col("piece"))).withColumn("to", F.element_at("cuts", F.col("piece") + 1))
              .select("row", "doc_id", "piece", F.substring("text", (F.col("from") + 1).cast("int"), (F.col("to") - F.col("from")).cast("int")).alias("text")))
    encoded = pieces.repartition("row", "piece").select("row", "doc_id", "piece", vocabulary.encode("text").alias("ids"))
    long = encoded.groupBy("row", "doc_id").agg(F.expr("listagg(ids) within group (order by piece)").alias("ids"))
    return short.union(long.select("doc_id", "ids"))


def n_ids(ids: str) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of what they decode to."""
    vocabulary = BytePairs(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode_documents(table(spark, tables_dir, "documents"), vocabulary)
    return encoded.select("doc_id", n_ids("ids").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(vocabulary.decode("ids"), 256).alias("decoded_sha256"))
