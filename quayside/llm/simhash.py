"""SimHash near-duplicates: fingerprints that differ in a few bits, found in a Gray-order index.

Fingerprints are sorted by Gray rank, which puts neighbours with few differing bits side by side. Runs of
neighbours form leaves, runs of leaves form upper nodes; a node keeps the bits that all its
fingerprints share. Two nodes whose shared bits already differ in too many places are set aside with
everything below them, and only leaves that survive compare fingerprints.

To spread the search, the 64 bits are cut into more blocks than bits may differ: two linked
fingerprints agree in some choice of blocks, and each choice with its bits is one index. More blocks
give more, smaller indexes, so their number follows the number of fingerprints; the links found don't.

Defined results: texts are read whole, however long; a null or empty text has fingerprint zero, linked like any other; repeated rows
fall into one group; a row without an id links nothing and takes the group of its fingerprint, if there is one;
extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.common import free_name, stored, table
from quayside.llm.links import components, in_block_pairs, merge_links

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
FANOUT = 16           # fingerprints in a leaf, and nodes below an upper node
INDEX_ROWS = 20_000   # most fingerprints of one block that a task indexes
PAIRS_AT_ONCE = 1 << 14


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits set in over half of the shingles' XXH64 values, as a signed 64-bit integer."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(line[i:j], 42) for i, j in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, n, 65536):
        ones += np.unpackbits(hashes[part:part + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(shingle_words: int = SHINGLE_WORDS):
    """A column function from text to its fingerprint."""

    @F.pandas_udf(T.LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t or "", shingle_words) for t in texts], dtype="int64")

    return of


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The position of each 64-bit word in Gray-code order."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(prints: np.ndarray, keys: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Per level, from the fingerprints up to one root: the shared bits' mask, their values, and the
    first and last key below each node."""
    levels = [(np.full(prints.shape, np.uint64(2**64 - 1)), prints, keys, keys)]
    while len(levels[-1][0]) > 1:
        mask, value, low, high = levels[-1]
        first = np.arange(0, len(mask), FANOUT)
        all_ones = np.bitwise_and.reduceat(value & mask, first)
        all_zeros = np.bitwise_and.reduceat(~value & mask, first)
        levels.append((all_ones | all_zeros, all_ones, low[first], np.maximum.reduceat(high, first)))
    return levels


def linked_pairs(prints: np.ndarray, keys: np.ndarray, max_distance: int):
    """Yield arrays (i, j) of positions, i < j, whose keys are equal and whose ``prints`` differ in at most
    ``max_distance`` bits. Rows come sorted by key, then by Gray rank. Node pairs wait on a stack and are
    expanded some at a time, which bounds memory."""
    levels = _levels(prints, keys)
    steps = np.arange(FANOUT)
    stack = [(len(levels) - 1, np.array([0]), np.array([0]))]
    while stack:
        level, a, b = stack.pop()
        if level == 0:
            yield a[a != b], b[a != b]
            continue
        if len(a) > PAIRS_AT_ONCE:
            stack += [(level, a[i:i + PAIRS_AT_ONCE], b[i:i + PAIRS_AT_ONCE]) for i in range(0, len(a), PAIRS_AT_ONCE)]
            continue
        mask, value, low, high = levels[level - 1]
        shape = (len(a), FANOUT, FANOUT)
        x = np.broadcast_to((a[:, None] * FANOUT + steps)[:, :, None], shape).ravel()
        y = np.broadcast_to((b[:, None] * FANOUT + steps)[:, None, :], shape).ravel()
        there = (x <= y) & (y < len(mask))
        x, y = x[there], y[there]
        met = high[x] >= low[y]
        x, y = x[met], y[met]
        near = np.bitwise_count((value[x] ^ value[y]) & mask[x] & mask[y]) <= max_distance
        if near.any():
            stack.append((level - 1, x[near], y[near]))


def _index_links(max_distance: int):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        prints, keys = group["item"].to_numpy(np.int64).view(np.uint64), group["key"].to_numpy(np.int64)
        order = np.lexsort([gray_rank(prints), keys])
        ids = group["id"].to_numpy()[order]
        root = np.arange(len(ids))
        for a, b in linked_pairs(prints[order], keys[order], max_distance):
            root = merge_links(root, a, b)
        child = np.flatnonzero(root != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[child], "b": ids[root[child]]})

    return links


def _choices(n: int, max_distance: int) -> list[int]:
    """Masks of the blocks that linked fingerprints may agree in, for ``n`` fingerprints: the fewest
    blocks that leave about a thousand evenly spread fingerprints in an index."""
    blocks = max_distance + 1
    while n >> (64 * (blocks - max_distance) // blocks) > 1_000 and blocks < 2 * max_distance + 2:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    own = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(own, blocks - max_distance)]


def near_groups(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(``fingerprint``, ``component_id``) for every distinct fingerprint that ``prints`` (``doc_id``,
    ``fingerprint``) has beside an id: the smallest id that chains of near fingerprints lead to."""
    classes = stored(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprints")
    n = classes.count()
    masks = _choices(n, max_distance)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = classes.select("id", F.col("fingerprint").alias("item"), F.posexplode(F.array(*map(F.lit, signed))).alias("choice", "mask"))
    key = F.xxhash64("choice", F.col("item").bitwiseAND(F.col("mask")))
    indexes = len(masks) * n // (INDEX_ROWS // 4) + 1
    keyed = keyed.select("id", "item", key.alias("key"), F.pmod(key, F.lit(indexes)).alias("index"))
    links = (in_block_pairs(keyed, "index", INDEX_ROWS).groupBy("index", "left", "right")
             .applyInPandas(_index_links(max_distance), "a long, b long"))
    found = components(links)
    return (classes.join(found, classes["id"] == found["node"], "left")
            .select("fingerprint", F.coalesce("component", "id").alias("component_id")))


def without_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without the documents whose group has one with a smaller id. Ids must be unique:
    rows that repeat one stay or go together. Rows without an id are kept."""
    prints = stored(docs.where("doc_id is not null").select("doc_id", fingerprints(shingle_words)("text").alias("fingerprint")), "prints")
    groups = near_groups(prints, max_distance)
    dropped = (prints.join(groups, "fingerprint").where("doc_id <> component_id")
               .select(F.col("doc_id").alias(free_name(docs, "dropped"))).distinct())
    return docs.join(dropped, docs["doc_id"] == dropped[dropped.columns[0]], "left_anti")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = table(spark, tables_dir, "documents")
    prints = stored(docs.select("doc_id", fingerprints()("text").alias("fingerprint")), "prints")
    return (prints.join(near_groups(prints), "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
