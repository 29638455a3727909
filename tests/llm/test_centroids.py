import hashlib
import math

import numpy as np

from stmtvault.llm import centroids as ce

ODD = [None, [], [1.0], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [1.0, float("inf"), 2.0], [3e38, 0.0, 0.0]]


def made_up_vectors(spark, n=400):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 3)) * 2
    rows = [(i, (centres[i % 9] + rng.normal(size=3) * 0.3).astype(np.float32).tolist(), "x") for i in range(n)]
    rows += [(1000 + i, [0.5, -0.25, 0.125], "x") for i in range(n // 2)]
    rows += [(5000 + i, v, "x") for i, v in enumerate(ODD)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string").repartition(5)


def expected(rows, clusters, rounds, seed):
    vectors = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centres = [vectors[i] for i in order[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))
    for turn in range(rounds + 1):
        found = {i: nearest(v) for i, v in vectors.items()}
        if turn == rounds:
            return found, centres
        for k in range(len(centres)):
            own = [vectors[i] for i, (_, c) in found.items() if c == k]
            if own:
                centres[k] = [sum(x) // len(own) for x in zip(*own)]


def test_clusters_equal_plain_python(spark):
    table = made_up_vectors(spark)
    found = {r.vec_id: r for r in ce.cluster_report(ce.integer_vectors(table, size=3, scale=256), 12, 4, seed=2).collect()}
    rows = [(r.vec_id, r.embedding) for r in table.collect() if r.vec_id < 5000]
    wanted, centres = expected(rows, 12, 4, 2)
    assert {i: (r.distance, r.cluster) for i, r in found.items()} == wanted
    for r in found.values():
        assert r.cluster_inertia == sum(d for d, c in wanted.values() if c == r.cluster) and r.inertia == sum(d for d, _ in wanted.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_pivots_rule_centroids_out_but_never_the_nearest():
    rng = np.random.default_rng(4)
    centres = rng.integers(-(1 << 26), 1 << 26, size=(40, 5))
    vectors = centres[rng.integers(40, size=3000)] + rng.integers(-9, 9, size=(3000, 5))
    pivots = ce.spread_out(centres, 8)
    cluster, distance, measured = ce.nearest_centroids(vectors, ce.pivot_distances(vectors, pivots), centres, pivots)
    every = ((vectors[:, None, :] - centres[None]) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert measured < 0.1 * every.size


def test_few_or_no_vectors(spark):
    table = ce.integer_vectors(made_up_vectors(spark), size=3, scale=256)
    assert ce.cluster_report(table.where("vec_id < 3"), 12, 2).where("distance = 0").count() == 3
    assert ce.cluster_report(table.limit(0), 12, 2).count() == 0
