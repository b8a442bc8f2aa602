"""Dense ids, prefix scans and carry-forward agree with brute force, also with a hot key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from binledger.operators.ordered import assign_dense_ids, exclusive_prefix, in_order, last_before


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # A third of all rows belong to key 1, the rest spread out.
        key = 1 if rnd.random() < 0.34 else rnd.randint(2, 60)
        order = rnd.randint(0, 400)  # many ties on the first ordering column
        value = rnd.choice([None, None, rnd.randint(1, 9)])
        out.append((i, key, order, value))
    return out


def test_assign_dense_ids_is_a_total_order_rank(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k long, o long, v long")
    got = {r.id: r.rid for r in assign_dense_ids(df, ["o", "id"], "rid", 100, partitions=16).collect()}
    want = {row[0]: 101 + i for i, row in enumerate(sorted(rows, key=lambda r: (r[2], r[0])))}
    assert got == want


def test_exclusive_prefix_sum_and_max(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k long, o long, v long")
    out = exclusive_prefix(df, ["o", "id"], "v", "s", "sum", partitions=8)
    out = exclusive_prefix(out, ["o", "id"], "v", "m", "max", partitions=8)
    got = {r.id: (r.s, r.m) for r in out.collect()}
    running, best, want = 0, None, {}
    for row in sorted(rows, key=lambda r: (r[2], r[0])):
        want[row[0]] = (running, best)
        if row[3] is not None:
            running += row[3]
            best = row[3] if best is None else max(best, row[3])
    assert got == want


def test_last_before_per_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k long, o long, v long")
    got = {r.id: r.prev for r in last_before(df, ["k"], ["o", "id"], "v", "prev", partitions=12).collect()}
    want, last = {}, {}
    for row in sorted(rows, key=lambda r: (r[2], r[0])):
        want[row[0]] = last.get(row[1])
        if row[3] is not None:
            last[row[1]] = row[3]
    assert got == want


def test_no_unpartitioned_window_in_hot_paths(spark, sf001):
    from binledger import jobs

    for name in ("apply_bin_commands", "bin_location_dwell", "inventory_list"):
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        # A window or exchange with a single partition would put the whole table in one task.
        assert "SinglePartition" not in plan
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_a_hot_first_column_value_is_split_over_partitions(spark):
    rnd = random.Random(11)
    # One request holds a third of all rows; ids within it are unique.
    rows = [(i, 7 if rnd.random() < 0.34 else rnd.randint(1, 500), rnd.randint(1, 10**6)) for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, request long, lot long")
    placed = in_order(df, ["request", "lot"], partitions=32)
    hot_parts = placed.where("request = 7").select("_order_part").distinct().count()
    assert hot_parts >= 8
    got = {r.id: r.rid for r in assign_dense_ids(df, ["request", "lot", "id"], "rid", 0, partitions=16).collect()}
    want = {row[0]: i + 1 for i, row in enumerate(sorted(rows, key=lambda r: (r[1], r[2], r[0])))}
    assert got == want


def test_keys_at_the_ends_of_the_long_range(spark):
    big = 2**63 - 1
    rows = [(i, big if i % 3 == 0 else i) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, k long")
    got = {r.id: r.rid for r in assign_dense_ids(df, ["k", "id"], "rid", 0, partitions=8).collect()}
    want = {row[0]: i + 1 for i, row in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == want


def test_text_and_flags_spread_over_partitions(spark):
    rows = [(i, i % 5 == 0, f"B{i * 7919 % 5000:06d}") for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, late boolean, bin string")
    assert in_order(df, ["late", "bin", "id"], partitions=16).select("_order_part").distinct().count() >= 12
    got = {r.id: r.rid for r in assign_dense_ids(df, ["late", "bin", "id"], "rid", 0, partitions=16).collect()}
    assert got == {row[0]: i + 1 for i, row in enumerate(sorted(rows, key=lambda r: (r[1], r[2], r[0])))}


def test_the_number_of_partitions_changes_nothing(spark):
    rows = _rows(2000, seed=3)
    df = spark.createDataFrame(rows, "id long, k long, o long, v long")

    def run(n):
        out = assign_dense_ids(df, ["o", "id"], "rid", 0, n)
        out = exclusive_prefix(out, ["o", "id"], "v", "s", "sum", n)
        out = last_before(out, ["k"], ["o", "id"], "v", "prev", n)
        return sorted(tuple(r) for r in out.collect())

    assert run(None) == run(40)


def test_an_empty_table_stays_empty(spark):
    df = spark.createDataFrame([], "id long, k long, v long")
    assert assign_dense_ids(df, ["id"], "rid", 5).count() == 0
    assert exclusive_prefix(df, ["id"], "v", "s", "max").count() == 0
    assert last_before(df, ["k"], ["id"], "v", "prev").count() == 0
