import numpy as np

from quayside.llm.centroids import cluster_vectors, nearest


def test_nearest_equals_all_distances():
    random = np.random.default_rng(0)
    for spread in (2, 50, 10_000):  # small values make ties
        vectors, centroids = random.integers(-spread, spread, (500, 6)), random.integers(-spread, spread, (17, 6))
        distances = np.square(vectors[:, None] - centroids).sum(axis=2)
        which, distance = nearest(vectors, centroids)
        assert (which == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_rounds_equal_a_plain_loop(spark):
    random = np.random.default_rng(1)
    rows = [(i, (random.normal(size=4) + 3 * (i % 3)).tolist()) for i in range(300)] + [(5, [1.0, 1.0, 1.0, 1.0])] * 2
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0]), (902, [float("nan")] * 4), (903, [1.0]), (904, [1e30] * 4)]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(5)
    found, centroids = cluster_vectors(vectors, k=5, rounds=3, length=4)
    _, start = cluster_vectors(vectors, k=5, rounds=0, length=4)

    x = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    for _ in range(3):
        which = np.square(x[:, None] - start).sum(axis=2).argmin(axis=1)
        start = np.array([x[which == c].sum(axis=0) // (which == c).sum() if (which == c).any() else start[c] for c in range(5)])
    distances = np.square(x[:, None] - start).sum(axis=2)
    assert (centroids == start).all()
    assert sorted(map(tuple, found.collect())) == sorted((i, c, d) for (i, _), c, d in zip(rows, distances.argmin(axis=1), distances.min(axis=1)))


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [0.5, 0.5]), (None, [1.0, 0.0])], "vec_id long, embedding array<float>")
    found, centroids = cluster_vectors(vectors, length=2)
    assert len(centroids) == 2 and [tuple(r) for r in found.orderBy("vec_id").collect()] == [(None, 1, 0), (1, 0, 0)]
    assert cluster_vectors(vectors.limit(0), length=2)[0].count() == 0
