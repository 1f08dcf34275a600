"""Vector operators against brute force, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import embedding_links, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, score int, cell int"
ODD = [None, [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0, 2.0], []]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 8))
    x = np.vstack([c + rng.normal(scale=0.12, size=(25, 8)) for c in centres] + [np.repeat(centres[:1], 60, 0)]).astype(np.float32)
    rows = [(i, v.tolist(), None if i % 50 == 7 else i % 3, 1, 1) for i, v in enumerate(x)]
    return spark.createDataFrame(rows + [(10_000 + i, v, 1, None, None) for i, v in enumerate(ODD)], SCHEMA), rows, x.astype(float)


@pytest.mark.parametrize("cell_rows", [60, 4_000])
def test_links_equal_brute_force(vectors, monkeypatch, cell_rows):
    df, rows, x = vectors
    monkeypatch.setattr(embedding_links, "CELL_ROWS", cell_rows)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_links.link_embeddings(df).collect()}
    norms = np.linalg.norm(x, axis=1)
    label = np.array([-1 if r[2] is None else r[2] for r in rows])
    linked = ((x @ x.T) / np.outer(norms, norms) >= 0.98) & (label[:, None] == label) & (label >= 0)
    root = np.arange(len(x))
    for _ in range(len(x)):
        low = np.minimum(root, np.where(linked, root, len(x)).min(1))
        if (low == root).all():
            break
        root = low
    assert linked.sum() > 3 * len(x)
    for i in range(len(x)):
        assert got[i] == (linked[i].sum() - (label[i] >= 0), root[i])
    assert all(got[10_000 + i] == (0, 10_000 + i) for i in range(len(ODD)))
    assert embedding_links.link_embeddings(df.limit(0)).count() == 0


def test_vectors_without_an_id_stay_alone(spark):
    rows = [(None, [1.0, 0.0], "a"), (2**53 + 1, [1.0, 0.001], "a"), (2**53 + 3, [1.0, 0.002], "a"), (None, None, "a")]
    got = embedding_links.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(None, 0, None)] * 2 + [(2**53 + 1, 1, 2**53 + 1), (2**53 + 3, 1, 2**53 + 1)], key=str)


def test_search_recall_and_order(vectors):
    df, _, x = vectors
    found = vector_search.nearest_vectors(df, F.col("vec_id") % 10 == 0).collect()
    hits = total = 0
    for query in range(0, len(x), 10):
        mine = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        far = np.sqrt(((x - x[query]) ** 2).sum(1))
        far[query] = np.inf
        best = np.lexsort([np.arange(len(x)), far])[:10]
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert [(r["score"], r["vec_id"]) for r in mine] == sorted((r["score"], r["vec_id"]) for r in mine)
        assert all(r["score"] == pytest.approx(far[r["vec_id"]]) for r in mine)
        hits, total = hits + len({r["vec_id"] for r in mine} & set(best.tolist())), total + 10
    assert hits / total >= 0.9 and all(r["query_id"] < 10_000 and r["vec_id"] < 10_000 for r in found)
    assert vector_search.nearest_vectors(df.limit(0), F.lit(True)).count() == 0
    assert vector_search.nearest_vectors(df.limit(3), F.lit(True)).count() == 6


def test_outliers_and_small_groups_find_k(spark):
    rng = np.random.default_rng(9)
    crowd = rng.normal(size=(300, 16))
    outliers = np.vstack([np.eye(16), -np.eye(16)]) * rng.uniform(200, 900, (32, 1))
    groups = np.repeat(rng.normal(scale=400, size=(20, 16)), 5, 0) + rng.normal(scale=0.01, size=(100, 16))
    x = np.vstack([crowd, outliers, groups])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(df, F.lit(True)).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == dict.fromkeys(range(len(x)), 10)
