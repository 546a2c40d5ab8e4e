"""Nearest neighbours by hash prefixes against a comparison with every vector."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from couponlens.llm.prefix_forest import PrefixForest, nearest

SCHEMA = "vec_id long, embedding array<float>, rank int, score string"


def plain_nearest(vectors: np.ndarray, ids: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    scores = (vectors * vectors[query]).sum(1)
    order = np.lexsort([ids, -scores])
    return [(int(ids[i]), float(scores[i])) for i in order if ids[i] != ids[query]][:k]


def found(spark, vectors, ids, **options) -> dict[int, list[tuple[int, float]]]:
    table = spark.createDataFrame([(int(i), v.tolist(), 0, "x") for i, v in zip(ids, vectors)], SCHEMA)
    rows = sorted(nearest(table, F.col("vec_id") % 20 == 0, **options).collect())
    out: dict[int, list] = {}
    for row in rows:
        out.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
        assert row["rank"] == len(out[row["query_id"]])
    return out


def recall(spark, vectors: np.ndarray, **options) -> float:
    ids = np.random.default_rng(1).permutation(len(vectors))
    got, hits, total = found(spark, vectors, ids, k=10, **options), 0, 0
    for query in np.flatnonzero(ids % 20 == 0):
        want = dict(plain_nearest(vectors.astype(np.float64), ids, query, 10))
        near = dict(got[int(ids[query])])
        assert len(near) == 10 and all(abs(near[i] - want[i]) < 1e-12 for i in near.keys() & want.keys())
        hits, total = hits + len(near.keys() & want.keys()), total + 10
    return hits / total


def test_recall_on_spread_clustered_and_unequal_vectors(spark):
    rng = np.random.default_rng(2)
    spread = rng.standard_normal((3000, 24)).astype(np.float32)
    centres = rng.standard_normal((30, 24))
    clustered = (centres[rng.integers(0, 30, 3000)] + 0.2 * rng.standard_normal((3000, 24))).astype(np.float32)
    unequal = (spread * rng.uniform(0.2, 3, (3000, 1))).astype(np.float32)
    for vectors in (spread, clustered, unequal):
        assert recall(spark, vectors) >= 0.9
    assert recall(spark, clustered, shard_values=20_000) >= 0.9


def test_near_vectors_need_few_comparisons():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((200, 32))
    vectors = np.repeat(centres, 50, axis=0) + 0.05 * rng.standard_normal((10_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest, compared = PrefixForest(vectors), []
    below = forest.below
    forest.below = lambda *args: (span := below(*args), compared.append((span[1] - span[0]).mean()))[0]
    forest.search(vectors[::100], 10)
    assert sum(compared[-forest.trees :]) < len(vectors) / 4


def test_equal_vectors_come_in_order_of_id(spark):
    vectors = np.concatenate([np.ones((500, 8)), np.eye(8)]).astype(np.float32)
    ids = np.random.default_rng(4).permutation(len(vectors))
    for options in ({}, {"shard_values": 700}):
        got = found(spark, vectors, ids, k=20, **options)
        for query in np.flatnonzero(ids % 20 == 0):
            if vectors[query].sum() == 8:
                assert got[int(ids[query])] == plain_nearest(vectors.astype(float), ids, query, 20)


def test_unusable_vectors_take_no_part(spark):
    rows = [
        (0, [1.0, 0.0]), (1, None), (2, []), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
        (7, [1.0, 2.0, 3.0]), (8, [-1.0, 0.5]), (None, [1.0, 1.0]), (20, [0.5, 0.5]), (20, [0.5, 0.5]), (40, [0.0, 0.0]),
    ]
    table = spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    got = [tuple(r) for r in nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 20, 0.5), (0, 2, 20, 0.5), (0, 3, 8, -1.0), (20, 1, 0, 0.5), (20, 2, 8, -0.25)]
    assert nearest(table.limit(0), F.lit(True)).count() == 0
