"""Centroid clustering of vectors whose columns are spread over tasks.

Vectors are stored as blocks: some thousand vectors, and a slice of their columns. In each round

1. every block gives its vectors' exact distances to the same slice of all centroids;
2. these partial distances are added per vector, and the nearest centroid is taken;
3. every block adds up its vectors by centroid, and each slice of the centroids moves on its own.

No task ever holds a whole centroid table or whole vectors, so both may be wide and many. Blocks stay where
they are, on the executors' disks; only partial distances, labels and sums travel. A lost executor's blocks
are read again from the checkpoint folder, where the centroids of each round are stored too.

All numbers are integers, so results are exact and do not depend on the order of additions.

Defined cases: vectors with another number of components, or with one that is NULL, not finite or beyond
``LARGEST``, are left out; rows with a NULL or repeated ``vec_id`` are vectors of their own, and a NULL one is
never a first centroid before others; equal distances go to the smaller centroid; centroids without vectors stay;
fewer vectors than centroids give fewer centroids; an empty table gives an empty result. Columns other than
``vec_id`` and ``embedding`` are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binledger.session import materialize

#: Components are scaled by this and rounded down to integers.
SCALE = 1024
#: Largest component in size; beyond it, squared distances could leave 64 bits.
LARGEST = 2**16
#: Vectors and columns of a block, and blocks of a task.
ROWS, COLUMNS, TASK_BLOCKS = 4096, 32, 64


def usable(vectors: DataFrame, dimensions: int) -> DataFrame:
    """vec_id and the scaled integers of every usable vector."""
    # NaN counts as larger than any number.
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    kept = vectors.where((F.size("embedding") == dimensions) & fits)
    return kept.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("vector"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block: chunk (the vectors), slice (the columns), ids beside the first slice only, and values."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            values = part["vector"].flatten().to_numpy().reshape(len(part), -1).astype(np.int32)
            slices = [np.ascontiguousarray(values[:, a : a + COLUMNS]).tobytes() for a in range(0, values.shape[1], COLUMNS)]
            yield pa.record_batch(
                [
                    pa.array([number] * len(slices)), pa.array(range(len(slices)), pa.int32()),
                    pa.array([part["vec_id"].to_pylist()] + [None] * (len(slices) - 1), pa.list_(pa.int64())), pa.array(slices, pa.binary()),
                ],
                ["chunk", "slice", "ids", "vectors"],
            )
            number += 1


def _matrix(values: pa.Scalar, rows_of: int, dtype: type = np.int32) -> np.ndarray:
    return np.frombuffer(values.as_buffer(), dtype).reshape(-1, rows_of)


def _partial_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of every block: squared distances of its vectors to each centroid, over its own columns."""
    for batch in batches:
        for chunk, vectors, centroids, clusters in zip(*batch.columns, strict=True):
            near = centroids.values.to_numpy().reshape(clusters.as_py(), -1)
            own = _matrix(vectors, near.shape[1]).astype(np.int64)
            partial = np.stack([np.square(own - c).sum(1) for c in near])
            yield pa.record_batch([pa.array([chunk.as_py()]), pa.array([partial.tobytes()], pa.binary()), pa.array([len(own)])], ["chunk", "partial", "n"])


def _nearest(parts: pa.Table) -> pa.Table:
    """Add up the partial distances of a chunk's vectors, and take the nearest centroid of each."""
    n = parts["n"][0].as_py()
    distance = sum(_matrix(p, n, np.int64) for p in parts["partial"])
    label = distance.argmin(0)
    least = distance[label, np.arange(n)]
    lists = [pa.array([label], pa.list_(pa.int32())), pa.array([least], pa.list_(pa.int64()))]
    return pa.table([pa.array([parts["chunk"][0].as_py()]), *lists], ["chunk", "clusters", "distances"])


def _slice_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums and number of vectors of every centroid, for each slice that the task has blocks of."""
    sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for slice_, vectors, labels, clusters in zip(*batch.columns, strict=True):
            label = labels.values.to_numpy()
            own = np.frombuffer(vectors.as_buffer(), np.int32).reshape(len(label), -1)
            order = np.argsort(label, kind="stable")
            found, first = np.unique(label[order], return_index=True)
            total, count = sums.setdefault(slice_.as_py(), (np.zeros((clusters.as_py(), own.shape[1]), np.int64), np.zeros(clusters.as_py(), np.int64)))
            total[found] += np.add.reduceat(own[order].astype(np.int64), first)
            count[found] += np.diff(first, append=len(label))
    for slice_, (total, count) in sums.items():
        cluster, column = np.divmod(np.arange(total.size), total.shape[1])
        columns = [np.full(total.size, slice_, np.int32), cluster.astype(np.int32), column.astype(np.int32), total.ravel(), count[cluster]]
        yield pa.record_batch(list(map(pa.array, columns)), ["slice", "cluster", "col", "total", "n"])


def _first_centroids(vectors: DataFrame, k: int, seed: str) -> DataFrame:
    """The ``k`` vectors with the smallest hash of seed and id, as (slice, cluster, col, value)."""
    draw = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256)
    first = vectors.select(draw.alias("draw"), "vector").orderBy(F.col("draw").asc_nulls_last(), "vector").limit(k)
    numbered = first.select("vector", (F.row_number().over(Window.orderBy(F.col("draw").asc_nulls_last(), "vector")) - 1).alias("cluster"))  # k rows
    cells = numbered.select("cluster", F.posexplode("vector").alias("at", "value"))
    return cells.select(F.expr(f"cast(at div {COLUMNS} as int)").alias("slice"), "cluster", (F.col("at") % COLUMNS).alias("col"), "value")


def _slices(centroids: DataFrame) -> DataFrame:
    """Each slice of the centroids as one array, centroid by centroid, with their number."""
    cells = F.array_sort(F.collect_list(F.struct("cluster", "col", "value")))
    return centroids.groupBy("slice").agg(F.transform(cells, lambda x: x["value"]).alias("centroids"), (F.max("cluster") + 1).alias("k"))


def cluster(vectors: DataFrame, dimensions: int, k: int = 8, rounds: int = 10, seed: str = "") -> tuple[DataFrame, DataFrame]:
    """(vec_id, cluster and squared distance of every usable vector; cluster and vector of every centroid).

    Starts from the ``k`` vectors whose ids have the smallest hashes with ``seed``. In each of ``rounds`` rounds vectors go
    to the nearest centroid, and centroids to the mean of their vectors, rounded down. Then vectors are assigned once more.
    """
    kept = usable(vectors, dimensions)
    stored = materialize(kept.mapInArrow(_blocks, "chunk bigint, slice int, ids array<bigint>, vectors binary"), "blocks")
    n_blocks = stored.count()
    tasks = min(max(1, n_blocks), max(vectors.sparkSession.sparkContext.defaultParallelism, n_blocks // TASK_BLOCKS))
    blocks = stored.select("chunk", "slice", "vectors").repartition(tasks, "slice", "chunk").persist(StorageLevel.DISK_ONLY)
    centroids = materialize(_first_centroids(kept, k, seed), "centroids")

    def assigned(centroids: DataFrame) -> DataFrame:
        beside = blocks.join(_slices(centroids), "slice").select("chunk", "vectors", "centroids", "k")
        partial = beside.mapInArrow(_partial_distances, "chunk bigint, partial binary, n bigint")
        return partial.groupBy("chunk").applyInArrow(_nearest, "chunk bigint, clusters array<int>, distances array<bigint>")

    n_slices = -(-dimensions // COLUMNS)
    for _ in range(rounds):
        labels = assigned(centroids).select("chunk", "clusters", F.explode(F.sequence(F.lit(0), F.lit(n_slices - 1))).alias("slice"))
        beside = blocks.join(labels, ["slice", "chunk"]).select("slice", "vectors", "clusters", F.lit(k).alias("k"))
        sums = beside.mapInArrow(_slice_sums, "slice int, cluster int, col int, total bigint, n bigint")
        sums = sums.where("n > 0").groupBy("slice", "cluster", "col").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        mean = F.expr("(total - pmod(total, n)) div n")  # rounded down, also below 0
        moved = centroids.join(sums, ["slice", "cluster", "col"], "left").withColumn("value", F.coalesce(mean, "value"))
        centroids = materialize(moved.select("slice", "cluster", "col", "value"), "centroids")

    found = stored.where("slice = 0").select("chunk", "ids").join(assigned(centroids), "chunk")
    found = found.select(F.explode(F.arrays_zip("ids", "clusters", "distances")).alias("v"))
    found = materialize(found.select(F.col("v.ids").alias("vec_id"), F.col("v.clusters").alias("cluster"), F.col("v.distances").alias("distance")), "clustered")
    blocks.unpersist()
    cells = F.array_sort(F.collect_list(F.struct("slice", "col", "value")))
    return found, centroids.groupBy("cluster").agg(F.transform(cells, lambda x: x["value"]).alias("centroid"))
