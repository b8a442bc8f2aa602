"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from binledger.llm import vector_links

VECTORS = "vec_id long, embedding array<float>, label int"


def all_pairs(rows):
    def usable(v, label):
        return label is not None and bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)

    unit = [np.array(v, np.float64) / np.linalg.norm(np.array(v, np.float64)) if usable(v, label) else None for _, v, label in rows]
    near = [
        [j for j, w in enumerate(unit) if j != i and v is not None and w is not None and len(v) == len(w) and rows[i][2] == rows[j][2] and v @ w >= 0.98]
        for i, v in enumerate(unit)
    ]
    found = Counter()
    for i, (vec_id, *_) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        component = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        found[vec_id, len(near[i]), component, vec_id == component] += 1
    return found


@pytest.mark.parametrize("members,searches", [(4096, 65_536), (40, 70)])
def test_equals_all_pairs(spark, monkeypatch, members, searches):
    monkeypatch.setattr(vector_links, "MEMBERS", members)
    monkeypatch.setattr(vector_links, "SEARCHES", searches)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(120, 64))
    rows = [(i, (base[i % 120] + rng.normal(size=64) * rng.choice([0.02, 0.1, 0.14, 0.5])).astype(np.float32).tolist(), i % 3) for i in range(900)]
    one = rows[0][1]  # a large group of near copies, and one of exact ones
    rows += [(2000 + i, (np.array(one) + rng.normal(size=64) * 0.1).astype(np.float32).tolist(), 0) for i in range(250)]
    rows += [(3000 + i, one, 0) for i in range(100)] + [(3200 + i, (np.array(one, np.float32) * np.float32(2)).tolist(), 0) for i in range(3)]
    rows += [(None, one, 0), (7, one, 1), (7, one, 1), (4000, one, None), (4001, None, 1), (4002, [], 1), (4003, [0.0] * 64, 1), (4004, [0.0] * 64, 1)]
    rows += [(4005, [math.nan, *one[1:]], 0), (4006, [None, *one[1:]], 0), (4007, [math.inf, *one[1:]], 0), (4008, one[:9], 0), (4009, one[:9], 0)]
    table = spark.createDataFrame(rows, VECTORS).withColumn("node", F.lit("mine")).withColumn("list", F.lit(1))
    got = vector_links.link(table)
    assert Counter(tuple(r) for r in got.collect()) == all_pairs(rows)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(5, [1.0, 1.0], 1), (2, [2.0, 2.0], 1), (3, [1.0, -1.0], 1)], VECTORS)
    assert {tuple(r) for r in vector_links.link(table).collect()} == {(5, 1, 2, False), (2, 1, 2, True), (3, 0, 3, True)}
    assert vector_links.link(table.limit(0)).count() == 0


def test_probes_leave_most_lists_out():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(8000, 64)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    model = vector_links.Quantizer(points[:4000])
    point, _ = model.probes(points, 0.2)
    assert len(point) < 0.5 * len(points) * len(model.coarse)
