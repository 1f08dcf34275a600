"""Approximate nearest neighbours over balanced posting lists.

Centroids are fitted on a bounded sample with a penalty on large clusters. Every vector goes to the posting list
of its nearest centroid and, near a border, to those of others that are almost as near. A query finds centroids by
walking a neighbour graph that each task holds in memory, and reads the lists whose centroids are within a
ratio of the nearest one's distance. Where the nearest lists hold too few vectors, as an outlier's own list does, the
ratio counts from the list that completes the neighbours asked for, so every query finds as many as there are. The
ratio is set on the sample, so that the share of true neighbours in those lists reaches a target. Lists that outgrow a
task are read in parts.

Defined results: vectors that are null or zero or hold null or non-finite components take no part, nor do
those of another length than most; of exactly equal vectors, the ones with the smallest ids are found; extra
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.common import stored, table
from quayside.llm.vectors import matrix, usable

SAMPLE_ROWS = 20_000   # most vectors that the centroids and the ratio are fitted on
MAX_LISTS = 1_024
RECALL = 0.97          # share of true neighbours that the chosen lists should hold
CLOSURE = 1.05         # a vector also joins lists whose centroids are at most so many times as far
PART_ROWS = 5_000      # most vectors and most queries of a list that a task compares
NEIGHBOURS = 16


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum(0, (x ** 2).sum(1)[:, None] + (y ** 2).sum(1) - 2 * x @ y.T)


def balanced_centroids(sample: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means in which a cluster's distance grows with its size in the round before."""
    rng = np.random.default_rng(5)
    centroids, sizes = sample[rng.choice(len(sample), k, replace=False)], np.full(k, len(sample) / k)
    for _ in range(rounds):
        squares = _squares(sample, centroids)
        own = (squares + squares.min(1).mean() * 0.2 * (sizes * k / len(sample) - 1)).argmin(1)
        sizes = np.bincount(own, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], sample[rng.choice(len(sample), k)])
    return centroids


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, and for each the ones it leads to: its nearest and its successor, which keeps
    the graph in one piece."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> CentroidGraph:
        k = len(centroids)
        nearest = np.argsort(_squares(centroids, centroids), axis=1)[:, :NEIGHBOURS + 1]
        return cls(centroids, np.hstack([nearest, (np.arange(k)[:, None] + 1) % k]))

    def within(self, x: np.ndarray, ratio: float, step: int = 4) -> np.ndarray:
        """Distance from each row to the centroids the walk has met, infinite where they are over ``ratio``
        times as far as the nearest. The walk goes on from the nearest unvisited ones within the ratio."""
        rows, k = np.arange(len(x))[:, None], len(self.centroids)
        met, visited = np.full((len(x), k), np.inf), np.zeros((len(x), k), bool)
        start = np.unique(np.linspace(0, k - 1, 8).astype(int))
        met[:, start] = np.sqrt(_squares(x, self.centroids[start]))
        step = min(step, k)
        while True:
            open_ = np.where(visited | (met > ratio * met.min(1, keepdims=True)), np.inf, met)
            nodes = np.argpartition(open_, step - 1, axis=1)[:, :step]
            going = np.isfinite(open_[rows, nodes])
            if not going.any():
                return np.where(met <= ratio * met.min(1, keepdims=True), met, np.inf)
            visited[np.broadcast_to(rows, nodes.shape)[going], nodes[going]] = True
            row = np.repeat(np.broadcast_to(rows, nodes.shape)[going], self.edges.shape[1])
            to = self.edges[nodes[going]].ravel()
            new = ~np.isfinite(met[row, to])
            row, to = row[new], to[new]
            met[row, to] = np.sqrt(((x[row] - self.centroids[to]) ** 2).sum(1))

    def lists(self, ratio: float, homes: np.ndarray | None = None, k: int = 0):
        """A column function from vector to the lists within ``ratio``, the nearest first. With ``homes``, the
        number of vectors nearest to each centroid, the lists hold more than ``k`` vectors if there are so many."""

        @F.pandas_udf(T.ArrayType(T.IntegerType()))
        def chosen(embeddings: pd.Series) -> pd.Series:
            found = []
            for at in range(0, len(embeddings), 256):
                x = matrix(embeddings.iloc[at:at + 256])
                far = self.within(x, ratio)
                if homes is not None and (few := homes[far.argmin(1)] <= k).any():
                    every = np.sqrt(_squares(x[few], self.centroids))
                    far[few] = np.where(every <= ratio * _reach(every, homes, k)[:, None], every, np.inf)
                found += [order[:n].tolist() for order, n in zip(far.argsort(1, kind="stable"), np.isfinite(far).sum(1))]
            return pd.Series(found)

        return chosen


def _reach(far: np.ndarray, homes: np.ndarray, k: int) -> np.ndarray:
    """For each row of distances to all centroids, the one at which the lists so far hold more than ``k`` vectors."""
    order = far.argsort(1)
    enough = homes[order].cumsum(1) > k
    enough[:, -1] = True
    return np.take_along_axis(far, order, 1)[np.arange(len(far)), enough.argmax(1)]


def ratio_for(graph: CentroidGraph, sample: np.ndarray, recall: float, k: int, homes: np.ndarray) -> float:
    """The smallest distance ratio whose lists hold ``recall`` of the sample's true neighbours."""
    queries = sample[:200]
    near = np.argsort(_squares(queries, sample), axis=1)[:, 1:k + 1]
    held = np.isfinite(np.vstack([graph.within(sample[i:i + 256], CLOSURE) for i in range(0, len(sample), 256)]))
    far = np.sqrt(_squares(queries, graph.centroids))
    far /= np.maximum(_reach(far, homes, k)[:, None], 1e-12)
    needed = np.where(held[near], far[:, None, :], np.inf).min(2)
    return max(1.0, float(np.quantile(needed, recall))) * 1.001 if needed.size else 1.0


def _nearest(k: int):
    def search(queries: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(postings):
            x, ids = matrix(postings["embedding"]), postings["vec_id"].to_numpy()
            for query, vector in zip(queries["query_id"], matrix(queries["embedding"])):
                far = np.sqrt(((x - vector) ** 2).sum(1))
                far[ids == query] = np.inf
                best = np.flatnonzero(far <= np.partition(far, min(k, len(far)) - 1)[min(k, len(far)) - 1])
                best = best[np.isfinite(far[best])]
                best = best[np.lexsort([ids[best], far[best]])][:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": far[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = RECALL) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): for each row of ``vectors`` (``vec_id``,
    ``embedding``) where ``is_query`` holds, the ``k`` nearest others found, by Euclidean distance."""
    rows = vectors.select("vec_id", "embedding", is_query.alias("is_query")).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows = stored(rows, "vectors")
    usual = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if usual is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    rows = rows.where(F.size("embedding") == usual["length"])
    sample = matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()["embedding"])
    graph = CentroidGraph.over(balanced_centroids(sample, max(1, min(MAX_LISTS, int(len(sample) ** 0.5)))))

    # Of equal vectors only the k + 1 smallest ids can be among a query's k nearest.
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    postings = stored(rows.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1)
                      .select("vec_id", "embedding", F.posexplode(graph.lists(CLOSURE)("embedding")).alias("place", "list")), "postings")
    homes = np.zeros(len(graph.centroids), int)
    for row in postings.where("place = 0").groupBy("list").count().collect():
        homes[row["list"]] = row["count"]
    ratio = ratio_for(graph, sample, recall, k, homes)
    asked = stored(rows.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding", F.explode(
        graph.lists(ratio, homes, k)("embedding")).alias("list")), "queries")

    def parts(df: DataFrame) -> Column:
        """In how many parts each list is read, as an array over the lists, at most MAX_LISTS."""
        rows_of = {r["list"]: r["count"] for r in df.groupBy("list").count().collect()}
        return F.lit([rows_of.get(i, 0) // PART_ROWS + 1 for i in range(len(graph.centroids))])

    posting_parts, query_parts = parts(postings), parts(asked)

    def dealt(df: DataFrame, id_: str, own: str, own_parts: Column, other: str, other_parts: Column) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64(id_), F.get(own_parts, F.col("list"))).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.get(other_parts, F.col("list")) - 1)))
                .groupBy("list", "part", "query_part"))

    found = (dealt(asked, "query_id", "query_part", query_parts, "part", posting_parts)
             .cogroup(dealt(postings.drop("place"), "vec_id", "part", posting_parts, "query_part", query_parts))
             .applyInPandas(_nearest(k), "query_id long, vec_id long, score double").distinct())
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
