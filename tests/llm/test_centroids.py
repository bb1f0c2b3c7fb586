"""Clusters around centroids against a plain version, on vectors made up for the test."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from dealerlens.llm import centroids
from dealerlens.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string, place int"


def plain_clusters(rows, clusters, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    x = np.array([v for _, v in kept])
    middle = x[:clusters].copy()
    for last in [False] * rounds + [True]:
        far = ((x[:, None] - middle) ** 2).sum(-1)
        own = far.argmin(1)
        if not last:
            middle = np.stack([x[own == c].sum(0) // max(1, (own == c).sum()) if (own == c).any() else m
                               for c, m in enumerate(middle)])
    least = far.min(1)
    return sorted((kept[i][0], int(own[i]), int(least[i]), int(least[own == own[i]].sum()), int(least.sum()),
                   hashlib.sha256(",".join(map(str, middle[own[i]].tolist())).encode()).hexdigest())
                  for i in range(len(kept)))


def found(spark, rows, **options):
    frame = spark.createDataFrame([(i, v, "x", 0) for i, v in rows], SCHEMA)
    return sorted(tuple(r) for r in cluster_vectors(frame, **options).collect())


def test_clusters(spark):
    rng = np.random.default_rng(4)
    groups = rng.normal(0, 1, (9, 64))
    rows = [(i, (groups[i % 9] + rng.normal(0, 0.02, 64)).tolist()) for i in range(2000)]
    rows += [(i, groups[0].tolist()) for i in range(2000, 2600)]
    odd = [(3000, None), (3001, []), (3002, [1.0] * 63), (3003, [1.0] * 65), (3004, [None] + [0.0] * 63),
           (3005, [math.nan] * 64), (3006, [math.inf] * 64), (3007, [-0.001] * 64)]
    assert found(spark, rows + odd) == plain_clusters(rows + odd, 16, 3)


def test_few_and_no_vectors(spark):
    rows = [(1, [0.5] * 64), (2, [0.5] * 64), (3, [-9.0] * 64)]
    assert found(spark, rows) == plain_clusters(rows, 16, 3)
    assert found(spark, rows, clusters=2, rounds=1) == plain_clusters(rows, 2, 1)
    assert found(spark, []) == [] and found(spark, [(1, None)]) == []
    assert [r[0] for r in cluster_vectors(spark.createDataFrame(
        [(None, [0.0] * 64, "", 1)] * 2, SCHEMA)).collect()] == [None, None]


def test_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    place = centroids.hilbert(cells, 3)
    assert sorted(place.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_boxes_rule_out_only_far_centroids():
    rng = np.random.default_rng(6)
    middle = rng.integers(-60, 60, (16, 8))
    for _ in range(200):
        block = middle[rng.integers(16)] + rng.integers(-9, 9, (20, 8))
        left = centroids.candidates(block.min(0), block.max(0), middle)
        assert set(((block[:, None] - middle) ** 2).sum(-1).argmin(1)) <= set(left.tolist())
        assert len(left) < 16
