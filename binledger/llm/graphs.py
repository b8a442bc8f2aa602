"""Groups of linked rows: connected components, and work on all pairs of large groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binledger.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the smallest node of its component.

    Alternates large-star and small-star steps until nothing changes, which takes about log n
    rounds. Each round is written to the checkpoint folder, so a lost executor costs one round.
    """
    def arranged(e: DataFrame) -> DataFrame:
        e = e.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        return materialize(e.distinct(), "edges")

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = arranged(edges)
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").union(least)
        edges = arranged(small.toDF("a", "b"))
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def in_chunk_pairs(members: DataFrame, group: str, size: str, chunk: int) -> DataFrame:
    """Deal groups out so that each pair of members meets in one task, whatever the group's size.

    ``group`` is a long, ``size`` the number of the group's members, ``node`` tells members apart.
    A group is cut into chunks of about ``chunk`` members, and each pair of chunks is a unit of
    work. Adds lo, hi and own (the member's chunk), and sorts partitions by unit.
    """
    chunks = F.ceil(F.col(size) / chunk).cast("int")
    own = F.pmod(F.xxhash64("node"), chunks).cast("int")
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
    dealt = dealt.withColumn("lo", F.least("own", "other")).withColumn("hi", F.greatest("own", "other")).drop("other")
    return dealt.repartition(group, "lo", "hi").sortWithinPartitions(group, "lo", "hi")


def units(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The units of sorted batches, one table each."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        change = np.zeros(max(len(table) - 1, 0), bool)
        for k in keys:
            values = table[k].to_numpy()
            change |= values[1:] != values[:-1]
        starts = np.concatenate([[0], np.flatnonzero(change) + 1]).tolist()
        for a, b in zip(starts, starts[1:], strict=False):
            yield table.slice(a, b - a)
        rest = table.slice(starts[-1])
    if rest is not None and len(rest):
        yield rest


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member linked, directly or not, to each of ``n`` members, for links (a, b)."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label
