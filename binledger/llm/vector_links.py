"""Near-duplicate vectors: pairs of one label whose cosine similarity reaches a threshold.

1. Equal vectors of a label are one class; only classes are compared, so thousands of copies cost no more than one.
2. Product quantisation: a vector goes to the inverted list of its nearest coarse centroid, and what is left of it is
   stored as one code for each group of columns, with the distance between vector and codes.
3. Every vector searches all lists that can hold a partner. A partner within distance r of a vector lies on its own
   list's side of the planes between centroids, so lists behind a plane further than r away are left out. Of two lists
   only the vectors of the first search the second, and both partners count what they find.
4. Inside a list, distances are read from tables of the vector against all codes. The stored distance bounds their
   error, so no partner is lost; what remains is compared exactly, by cosine in double precision.

Quantisers are fitted on at most ``SAMPLE`` vectors; they decide how much work a search takes, not what it finds. Lists
of any size are cut into chunks, and a chunk of vectors beside a chunk of searches is a unit of work. A unit gives one
row for each vector that has a link, never one for each pair.

Defined cases: a NULL label, and vectors that are NULL, empty, all zero or hold a component that is NULL or not finite, are
linked with nothing; vectors of different lengths are never compared; rows with a NULL or repeated ``vec_id`` are compared
like others; an empty table gives an empty result. Columns other than ``vec_id``, ``embedding`` and ``label`` are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binledger.llm.graphs import components, roots, units
from binledger.session import materialize

THRESHOLD = 0.98
#: Vectors that the quantisers are fitted on, inverted lists at most, groups of columns, and codes of a group.
SAMPLE, LISTS, GROUPS, CODES = 20_000, 256, 8, 256
#: Vectors and searches of a unit of work, and searches compared at a time.
MEMBERS, SEARCHES, AT_ONCE = 4096, 65_536, 128
#: Room for rounding in 32-bit distances.
SLACK = 1e-3


def _means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Up to ``k`` centroids of ``points`` by Lloyd's method, from evenly spaced points."""
    centers = np.unique(points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)], axis=0)
    for _ in range(rounds):
        own = nearest(points, centers)[0]
        count = np.bincount(own, minlength=len(centers))
        total = np.zeros_like(centers, np.float64)
        np.add.at(total, own, points)
        centers = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centers).astype(np.float32)
    return centers


def nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest center of every point, squared distances to all centers)."""
    squares = np.square(points).sum(1)[:, None] - 2 * points @ centers.T + np.square(centers).sum(1)
    return squares.argmin(1), squares


class Quantizer:
    """Coarse centroids, and a codebook for each group of columns, of vectors of length one."""

    def __init__(self, sample: np.ndarray):
        self.coarse = _means(sample, min(LISTS, max(1, len(sample) // 16)))
        left = sample - self.coarse[nearest(sample, self.coarse)[0]]
        self.columns = np.array_split(np.arange(sample.shape[1]), min(GROUPS, sample.shape[1]))
        self.books = [_means(left[:, c], CODES) for c in self.columns]
        gaps = np.sqrt(np.maximum(nearest(self.coarse, self.coarse)[1], 1e-12))
        np.fill_diagonal(gaps, np.inf)
        self.gaps = gaps

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(list of every point, its codes, distance between point and codes)."""
        own, _ = nearest(points, self.coarse)
        left = points - self.coarse[own]
        codes = np.stack([nearest(left[:, c], book)[0] for c, book in zip(self.columns, self.books, strict=True)], 1)
        for c, book, code in zip(self.columns, self.books, codes.T, strict=True):
            left[:, c] -= book[code]
        return own, codes.astype(np.uint8), np.sqrt(np.square(left).sum(1))

    def probes(self, points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """(point, list) for the point's own list, and every later one that can hold a point within ``radius`` of it."""
        own, squares = nearest(points, self.coarse)
        near = np.arange(len(self.coarse)) >= own[:, None]
        for other in range(len(self.coarse)):  # the planes between each list and the others
            near &= squares - squares[:, [other]] <= 2 * (radius + SLACK) * self.gaps[other]
        return np.nonzero(near)

    def distances(self, points: np.ndarray, own: int, codes: np.ndarray) -> np.ndarray:
        """Squared distances of points to coded vectors of list ``own``, read from tables."""
        left = points - self.coarse[own]
        total = np.zeros((len(points), len(codes)), np.float32)
        for c, book, code in zip(self.columns, self.books, codes.T, strict=True):
            total += nearest(left[:, c], book)[1].astype(np.float32)[:, code]
        return total


def _directions(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(vectors in double precision, the same with length one in single precision)."""
    exact = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    largest = np.abs(exact).max(1, keepdims=True)  # keeps squares in range
    exact = exact / largest
    exact /= np.sqrt(np.square(exact).sum(1, keepdims=True))
    return exact, exact.astype(np.float32)


def _classes(vectors: DataFrame) -> DataFrame:
    """Different usable vectors of each label: node (a name), space, first_id, copies and vector."""
    good = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    kept = vectors.where(F.col("label").isNotNull() & good)
    named = kept.select("vec_id", F.col("label").alias("space"), _plain_zeros(vectors).alias("vector"))
    return named.groupBy("space", "vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).withColumn("node", _node("space", "vector"))


def _plain_zeros(vectors: DataFrame) -> F.Column:
    """``embedding`` without negative zeros, which equal 0 but are written otherwise."""
    element = vectors.schema["embedding"].dataType.elementType
    return F.transform("embedding", lambda x: F.when(x == 0, F.lit(0).cast(element)).otherwise(x))


def _node(label: str, vector: str) -> F.Column:
    return F.unhex(F.md5(F.to_json(F.struct(F.col(label).cast("string").alias("l"), F.col(vector).alias("v")), {"ignoreNullFields": "false"})))


def _search(unit_batches: Iterator[pa.RecordBatch], models: dict[int, Quantizer], threshold: float) -> Iterator[pa.RecordBatch]:
    """Per unit: each search's links, and what it is joined to."""
    radius = np.sqrt(2 - 2 * threshold)
    for unit in units(unit_batches, ["unit"]):
        searching = unit["searching"].to_numpy()
        names = np.array(unit["node"].to_pylist(), object)
        members, searches = np.flatnonzero(~searching), np.flatnonzero(searching)
        if not len(members) or not len(searches):
            continue
        exact, short = _directions(unit["vector"].combine_chunks())
        model, copies = models[exact.shape[1]], unit["copies"].to_numpy()[members]
        codes = np.frombuffer(b"".join(unit["codes"].take(members).to_pylist()), np.uint8).reshape(len(members), -1)
        reach = np.square(radius + unit["error"].to_numpy()[members] + SLACK).astype(np.float32)
        own, root = unit["list"][0].as_py(), np.arange(len(members))
        links, partner, found = np.zeros(len(searches), np.int64), np.full(len(searches), -1), np.zeros(len(members))
        counts, visits = unit["copies"].to_numpy()[searches], unit["home"].to_numpy()[searches] != own
        for start in range(0, len(searches), AT_ONCE):
            part = searches[start : start + AT_ONCE]
            a, b = np.nonzero(model.distances(short[part], own, codes) <= reach)
            linked = (np.einsum("ij,ij->i", exact[part[a]], exact[members[b]]) >= threshold) & (names[part[a]] != names[members[b]])
            a, b = a[linked], b[linked]
            links[start : start + len(part)] = np.bincount(a, copies[b], len(part))
            partner[start + a] = b
            found += np.bincount(b, (counts * visits)[start + a], len(members))
            chain = a[1:] == a[:-1]  # partners of one search belong together
            root = roots(len(members), np.concatenate([np.arange(len(members)), b[1:][chain]]), np.concatenate([root, b[:-1][chain]]))
        hit, inner = partner >= 0, np.flatnonzero((root != np.arange(len(root))) | (found > 0))
        a = np.concatenate([names[searches[hit]], names[members[inner]]])
        b = np.concatenate([names[members[partner[hit]]], names[members[root[inner]]]])
        yield pa.record_batch([pa.array(a, pa.binary()), pa.array(b, pa.binary()), pa.array(np.concatenate([links[hit], found[inner].astype(np.int64)]))], ["a", "b", "links"])


def link(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per vector: vec_id, n_links (other vectors of its label at the threshold or above), component_id (the smallest
    vec_id linked to it, directly or not) and kept (it is that vector)."""
    classes = materialize(_classes(vectors), "vector-classes")
    shortest = classes.select(F.size("vector").alias("size")).distinct()
    models = {}  # travels with the tasks; its size is fixed by the constants above
    for size in [r["size"] for r in shortest.collect()]:  # one quantiser for each length; normally all are equal
        sample = classes.where(F.size("vector") == size).orderBy("node").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
        models[size] = Quantizer(_directions(sample)[1])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        radius = np.sqrt(2 - 2 * threshold)
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                _, short = _directions(part["vector"])
                own, codes, error = models[int(size)].encode(short)
                point, probe = models[int(size)].probes(short, radius)
                probes = np.split(probe.astype(np.int32), np.cumsum(np.bincount(point, minlength=len(part)))[:-1])
                yield pa.record_batch(
                    [part["node"], pa.array(own.astype(np.int32)), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error.astype(np.float32)), pa.array(probes, pa.list_(pa.int32()))],
                    ["node", "list", "codes", "error", "probes"],
                )

    places = classes.select("node", "vector").mapInArrow(coded, "node binary, list int, codes binary, error float, probes array<int>")
    stored = materialize(classes.join(places, "node").withColumn("size", F.size("vector")), "coded-vectors")
    place = ["space", "size", "list"]
    members = stored.select(*place, "node", "vector", "copies", F.col("list").alias("home"), "codes", "error", F.lit(False).alias("searching"))
    searches = stored.select(
        "space", "size", F.explode("probes").alias("list"), "node", "vector", "copies", F.col("list").alias("home"), F.lit(None).cast("binary").alias("codes"), F.lit(None).cast("float").alias("error"), F.lit(True).alias("searching")
    )
    # How many chunks each list's vectors and searches are cut into: one small row for each list.
    chunks = members.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / MEMBERS).cast("int").alias("m")).join(
        searches.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / SEARCHES).cast("int").alias("s")), place
    )

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row once for every chunk of the other side."""
        mine = F.pmod(F.xxhash64("node"), F.col(own)).cast("int").alias(f"{own}_chunk")
        return rows.join(chunks, place).select("*", mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_chunk"))

    both = dealt(members, "m", "s").unionByName(dealt(searches, "s", "m")).withColumn("unit", F.xxhash64(*place, "m_chunk", "s_chunk"))
    both = both.repartition("unit").sortWithinPartitions("unit").select("unit", "list", "home", "node", "vector", "copies", "codes", "error", "searching")
    linked = materialize(both.mapInArrow(lambda batches: _search(batches, models, threshold), "a binary, b binary, links bigint"), "vector-links")

    links = linked.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = classes.select("node", "first_id", "copies").join(components(linked.select("a", "b")), "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = named.join(named.groupBy("root").agg(F.min("first_id").alias("component")), "root").join(links, "node", "left")
    named = named.select("node", "component", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"))
    own = _node("label", "plain")
    rows = vectors.select("vec_id", "label", _plain_zeros(vectors).alias("plain")).select("vec_id", own.alias("node"))
    component = F.when(F.col("n").isNull(), F.col("vec_id")).otherwise(F.col("component"))
    return rows.join(named, "node", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )
