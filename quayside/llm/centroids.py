"""Centroid clustering: k-means over integer vectors, each vector's nearest centroid found by the threshold algorithm.

Every dimension keeps the centroids sorted by their value there. For a vector all these lists are walked outward from its
own value, nearest entries first, and each centroid met is compared exactly. What is still unmet is at least as far
away as the squared distances at the frontiers of all lists together, so the walk stops once that sum strictly exceeds
the best distance; on a tie it goes on, since a centroid with a smaller number may come. Tasks
send only sums and counts for each centroid, which are integers, so results don't depend on how rows are spread.

Defined results: vectors that are null, have another length than asked for, or hold null or non-finite components, or
components of ``LARGEST`` or more (whose distances exceed 64 bits), are left out; repeated rows count as often as they stand; ties go to the smaller
centroid number; with fewer vectors than centroids there are as many centroids as vectors; null ids come last when starting
vectors are chosen; extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import stored, table

SCALE = 256            # a component x becomes the integer floor(SCALE * x)
LARGEST = 2.0 ** 19    # of a component: 64 squares of differences then fit into 64 bits
ROWS_AT_ONCE = 1_024
FAR = np.iinfo(np.int64).max


def _clusterable(embedding: Column, length: int) -> Column:
    fits = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False)))
    return F.coalesce((F.size(embedding) == length) & fits, F.lit(False))


def integers(embeddings: pd.Series) -> np.ndarray:
    return np.floor(np.stack(embeddings.to_numpy()).astype(np.float64) * SCALE).astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every vector the number of its nearest centroid and the squared distance to it."""
    n, k, dims = len(vectors), len(centroids), np.arange(vectors.shape[1])
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    up = np.stack([np.searchsorted(lists[:, d], vectors[:, d]) for d in dims], axis=1)  # next entry at or above the value
    down = up - 1                                                                       # next entry below it
    which, distance = np.zeros(n, np.int64), np.zeros(n, np.int64)
    left, met = np.arange(n), np.full((n, k), FAR)  # rows still walking, and their distances to the centroids that they met
    while len(left):
        x = vectors[left]
        above = np.where(up < k, lists[np.minimum(up, k - 1), dims] - x, FAR)
        below = np.where(down >= 0, x - lists[np.maximum(down, 0), dims], FAR)
        go_down = below <= above
        frontier = np.minimum(above, below)
        found = np.zeros(met.shape, bool)
        found[np.arange(len(left))[:, None], order[np.where(go_down, down, up), dims]] = True
        rows, numbers = np.nonzero(found & (met == FAR))
        met[rows, numbers] = np.square(x[rows] - centroids[numbers]).sum(axis=1)
        up, down = up + ~go_down, down - go_down
        best = met.min(axis=1)
        done = (np.square(frontier).sum(axis=1) > best) | (met < FAR).all(axis=1)
        which[left[done]], distance[left[done]] = met[done].argmin(axis=1), best[done]
        left, met, up, down = left[~done], met[~done], up[~done], down[~done]
    return which, distance


def _sums(centroids: np.ndarray):
    """A task's part of the new centroids: for each one (``cluster``, ``rows``, ``sums``) of the vectors nearest to it."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                vectors = integers(batch["embedding"].iloc[at:at + ROWS_AT_ONCE])
                which, _ = nearest(vectors, centroids)
                rows += np.bincount(which, minlength=len(centroids))
                np.add.at(sums, which, vectors)
        some = np.flatnonzero(rows)
        if len(some):
            yield pd.DataFrame({"cluster": some, "rows": rows[some], "sums": list(sums[some])})

    return add_up


def _assign(centroids: np.ndarray):
    @F.pandas_udf("cluster int, distance long")
    def assign(embeddings: pd.Series) -> pd.DataFrame:
        found = [nearest(integers(embeddings.iloc[at:at + ROWS_AT_ONCE]), centroids) for at in range(0, len(embeddings), ROWS_AT_ONCE)]
        which, distance = (np.concatenate(part) if found else np.zeros(0, np.int64) for part in (zip(*found) if found else ((), ())))
        return pd.DataFrame({"cluster": which.astype(np.int32), "distance": distance})

    return assign


def starting_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest hash of seed and id."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    chosen = vectors.orderBy(name.asc_nulls_last(), "embedding").limit(k).select("embedding").toPandas()
    return integers(chosen["embedding"]) if len(chosen) else np.zeros((0, 0), np.int64)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, length: int = 64, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """(``vec_id``, ``cluster``, ``distance``) for every vector of ``vectors`` (``vec_id``, ``embedding``) that can be clustered,
    and the final centroids. The driver holds the centroids only."""
    kept = vectors.where(_clusterable(F.col("embedding"), length)).select("vec_id", "embedding")
    centroids = starting_centroids(kept, k, seed)
    if not len(centroids):
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        parts = kept.select("embedding").mapInPandas(_sums(centroids), "cluster int, rows long, sums array<long>")
        sums = [F.sum(F.col("sums")[d]).alias(f"d{d}") for d in range(length)]
        centroids = centroids.copy()
        for cluster, rows, *total in parts.groupBy("cluster").agg(F.sum("rows"), *sums).collect():
            centroids[cluster] = [t // rows for t in total]
    found = kept.withColumn("found", _assign(centroids)("embedding")).select("vec_id", "found.cluster", "found.distance")
    return stored(found, "vector-clusters"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, with the inertia of the cluster and of all, and a digest of the cluster's centroid."""
    found, centroids = cluster_vectors(table(spark, tables_dir, "embeddings"))
    digests = [(c, hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()) for c, centroid in enumerate(centroids)]
    clusters = (found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
                .join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster"))
    total = found.agg(F.sum("distance")).first()[0]
    return found.join(F.broadcast(clusters), "cluster").select(  # one row for each centroid
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
