"""Embedding near-duplicates: an exact metric range join by cosine within equal labels.

On unit vectors a cosine bound is a distance bound r. Pivots divide the space into cells, each vector
being at home with its nearest pivot. If two vectors are within r, the triangle inequality puts
either of them within r of the border of the other's home cell, so a vector is copied to each cell whose border
is that near, and every cell can be joined by itself: its home vectors against all vectors in it, which counts each
link once from either side. Vectors that are exactly equal are compared as one, with their number.

Defined results: null or zero vectors, and those with null or non-finite components or without a label or an id, link
with nothing and stay alone; vectors of different lengths don't link; repeated rows are copies of each
other; extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.common import stored, table
from quayside.llm.links import components, in_block_pairs, merge_links
from quayside.llm.vectors import matrix, usable

CELL_ROWS = 4_000    # home vectors that a cell should hold, and most rows of a block that a task compares
MAX_PIVOTS = 2_048   # bounds what every task gets: so many vectors
ROWS_AT_ONCE = 512


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cells_of(pivots: np.ndarray, radius: float):
    """A column function from vector to its cells, the home cell first.

    The distance from v to the plane between its home pivot h and another pivot p is
    (|v-p|^2 - |v-h|^2) / (2 |p-h|); never less than (|v-p| - |v-h|) / 2, the triangle inequality's bound."""
    between = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def cells(embeddings: pd.Series) -> pd.Series:
        found = []
        for at in range(0, len(embeddings), ROWS_AT_ONCE):
            unit = _unit(matrix(embeddings.iloc[at:at + ROWS_AT_ONCE]))
            squares = 2 - 2 * unit @ pivots.T
            home = squares.argmin(1)
            beyond = squares - squares[np.arange(len(home)), home][:, None]
            near = beyond <= 2 * between[home] * (radius + 1e-6)
            near[np.arange(len(home)), home] = False
            found += [[h, *np.flatnonzero(n)] for h, n in zip(home.tolist(), near)]
        return pd.Series(found)

    return cells


def _cell_links(cosine: float):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        x, ids, copies = matrix(group["embedding"]), group["item"].to_numpy(), group["copies"].to_numpy(np.int64)
        norms, home, block = np.linalg.norm(x, axis=1), group["home"].to_numpy(bool), group["block"].to_numpy()
        two_blocks = bool((group["left"] != group["right"]).iloc[0])
        count, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        mine = np.flatnonzero(home)
        for at in range(0, len(mine), ROWS_AT_ONCE):
            rows = mine[at:at + ROWS_AT_ONCE]
            linked = (x[rows] @ x.T) / (norms[rows, None] * norms) >= cosine
            linked[np.arange(len(rows)), rows] = False
            if two_blocks:
                linked &= block[rows, None] != block
            count[rows] += linked @ copies
            a, b = np.nonzero(linked)
            root = merge_links(root, rows[a], b)
        return pd.DataFrame({"id": ids, "links": count, "root": ids[root]})[home | (root != np.arange(len(ids)))]

    return links


def link_embeddings(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """(``vec_id``, ``n_links``, ``component_id``) for every row of ``vectors`` (``vec_id``, ``embedding``,
    ``label``): how many other vectors it links with, and the smallest id that links lead to."""
    ok = usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "label", "embedding", ok.alias("ok"))
    classes = stored(rows.where("ok").groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("item"), F.count("*").alias("copies"))
                     .withColumn("space", F.xxhash64("label", F.size("embedding"))), "vector-classes")
    largest = classes.groupBy("space", F.size("embedding").alias("length")).count().orderBy(F.desc("count")).first()
    if largest is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))

    n_pivots = min(MAX_PIVOTS, largest["count"] // CELL_ROWS + 1)
    lengths = [r[0] for r in classes.select(F.size("embedding")).distinct().collect()]
    radius, placed = float(np.sqrt(2 - 2 * cosine)), None
    for length in lengths:  # nearly always one
        same = classes.where(F.size("embedding") == length)
        sample = same.orderBy(F.xxhash64("item"), "item").limit(n_pivots).select("embedding").toPandas()
        cells = same.select("item", "copies", "embedding", "space",
                            F.posexplode(cells_of(_unit(matrix(sample["embedding"])), radius)("embedding")).alias("place", "cell"))
        placed = cells if placed is None else placed.union(cells)
    placed = placed.withColumn("home", F.col("place") == 0).withColumn("cell", F.xxhash64("space", "cell"))
    found = stored(in_block_pairs(placed, "cell", CELL_ROWS).groupBy("cell", "left", "right")
                   .applyInPandas(_cell_links(cosine), "id long, links long, root long"), "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (classes.join(counts, F.col("item") == F.col("id"), "left").join(groups, F.col("item") == F.col("node"), "left")
               .select(F.col("label").alias("label_"), F.col("embedding").alias("embedding_"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("component", "item").alias("component")))
    same = F.col("ok") & (F.col("label") == F.col("label_")) & (F.col("embedding") == F.col("embedding_"))
    return rows.join(classes, same, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding; the smallest id of a group is kept."""
    return (link_embeddings(table(spark, tables_dir, "embeddings"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
