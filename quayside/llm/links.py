"""Groups of linked items: merging links inside a task and connected components across tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import stored


def merge_links(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a[i]`` and ``b[i]`` for all i. ``root`` maps each position to the smallest of
    its group, and does so again on return."""
    while a.size:
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, low, high = a[apart], b[apart], np.minimum(ra, rb)[apart], np.maximum(ra, rb)[apart]
        np.minimum.at(root, high, low)
        while (deeper := root[root] != root).any():
            root[deeper] = root[root[deeper]]
    return root


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``): the smallest node that can be
    reached. Alternates the large-star and small-star steps, each of which hangs a node's neighbours on the
    smallest one, until nothing changes; every round is written out, so lineage stays short."""
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(),
                   "links")
    state = None
    while state != (state := tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())):
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", "low")))
        edges = stored(small.where("a > b").distinct(), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def in_block_pairs(rows: DataFrame, key: str, block_rows: int) -> DataFrame:
    """Rows for comparison with all others of their ``key`` in groups of bounded size.

    Keys with over ``block_rows`` rows are cut into blocks by a hash of ``item``, and every pair of blocks is
    a group of its own: columns ``left`` and ``right`` name the pair and ``block`` the row's own block."""
    blocks = (rows.groupBy(F.col(key).alias("key_")).count().where(F.col("count") > block_rows)
              .select("key_", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")))
    cut = rows.join(blocks, F.col(key) == F.col("key_"), "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    return (cut.withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
            .drop("key_", "blocks", "other"))
