"""Centroid clustering against a plain version in whole numbers."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from binledger.llm import centroids

VECTORS = "vec_id long, embedding array<float>, label int"


def plain_clusters(rows, dimensions, k, rounds, seed):
    kept = [
        (i, np.array([math.floor(1024 * float(x)) for x in v], object)) for i, v, _ in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) and abs(x) <= centroids.LARGEST for x in v)
    ]
    draw = [("~" if i is None else hashlib.sha256(f"{seed}{i}".encode()).hexdigest(), list(v)) for i, v in kept]
    means = [np.array(v, object) for _, v in sorted(draw)[:k]]

    def nearest(v):
        return min((int(((v - m) ** 2).sum()), c) for c, m in enumerate(means))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for c in range(len(means)):
            members = [v for (_, v), o in zip(kept, own, strict=True) if o == c]
            if members:
                means[c] = sum(members) // len(members)
    return Counter((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), [list(m) for m in means]


@pytest.mark.parametrize("dimensions,k,rounds", [(64, 8, 3), (5, 3, 4), (70, 4, 2)])
def test_equals_plain_clustering(spark, monkeypatch, dimensions, k, rounds):
    monkeypatch.setattr(centroids, "ROWS", 50)
    rng = np.random.default_rng(dimensions)
    middle = rng.normal(size=(5, dimensions))
    rows = [(i, (middle[i % 5] + rng.normal(size=dimensions) * 0.4).astype(np.float32).tolist(), 1) for i in range(300)]
    good = rows[0][1]
    rows += [rows[3], rows[3], (3, rows[4][1], None), (None, rows[5][1], 2), (900, None, 1), (901, [], 1), (902, good[:-1], 1), (903, [*good[:-1], None], 1)]
    rows += [(904, [*good[:-1], math.nan], 1), (905, [*good[:-1], -math.inf], 1), (906, [*good[:-1], 1e30], 1), (907, [0.0] * dimensions, 1), (908, [-60000.0] * dimensions, 1)]
    table = spark.createDataFrame(rows, VECTORS).withColumn("chunk", F.lit("mine")).withColumn("slice", F.lit(1))
    found, means = centroids.cluster(table, dimensions, k, rounds, "3:")
    want, want_means = plain_clusters(rows, dimensions, k, rounds, "3:")
    assert Counter(tuple(r) for r in found.collect()) == want
    assert {r.cluster: r.centroid for r in means.collect()} == dict(enumerate(want_means))


def test_few_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0), (3, [5.0, 5.0], 0)]
    table = spark.createDataFrame(rows, VECTORS)
    found, means = centroids.cluster(table, 2)
    assert {r.distance for r in found.collect()} == {0} and means.count() == 3
    found, means = centroids.cluster(table.limit(0), 2)
    assert found.count() == means.count() == 0
