"""Near duplicates: documents whose sets of five-word runs have a Jaccard similarity of 0.8 or more.

1. Documents with the same set are one class; only classes are compared, so thousands of copies
   cost no more than one.
2. Classes that agree in a band of MinHash values are candidates. Their values are compared a few
   at a time; a pair goes as soon as the chance that it reaches the threshold, given the agreement
   so far, falls below ``TOLERANCE``.
3. What remains forms groups. Inside them all pairs are compared exactly, by whole sets.

Large groups are cut into chunks, and pairs of chunks are the units of work; results are one row
per class and unit, never one row per pair.

Defined cases: words stand between white space, ASCII letters count alike in either case; a text with
fewer than five words has one run, all its words; texts without words (NULL too) are linked with
nothing; rows with a NULL or repeated ``doc_id`` are compared like others; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binledger.llm.graphs import components, in_chunk_pairs, roots, units
from binledger.llm.textbytes import mixed, shingle_hashes, slices, word_hashes
from binledger.session import materialize

WORDS, THRESHOLD = 5, 0.8
#: MinHash values, how many form a band, and how many are compared at a time.
VALUES, BAND, STEP = 64, 3, 16
TOLERANCE = 1e-6
#: Classes of a unit of work, on each side.
CHUNK = 256
_SEEDS = np.random.default_rng(7).integers(0, 2**63, (VALUES, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_agreement(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """(values compared, fewest equal ones with which a pair stays) for each step.

    With m of n values equal and all similarities equally likely before, the similarity follows
    Beta(m + 1, n - m + 1); it reaches the threshold with the chance that at most m of n + 1 draws
    succeed at the threshold.
    """

    def chance(m: int, n: int) -> float:
        return sum(math.comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))

    return [(n, next(m for m in range(n + 1) if chance(m, n) >= tolerance)) for n in range(STEP, VALUES + 1, STEP)]


def _run_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, first = word_hashes(texts)
    return shingle_hashes(words, first, WORDS)


def _digest(runs: np.ndarray) -> tuple[bytes | None, np.ndarray]:
    """(name of the class, its distinct runs, sorted)."""
    distinct = np.unique(runs)
    return (hashlib.md5(distinct.tobytes()).digest() if len(distinct) else None), distinct


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, node (the class), values (MinHash) and bands."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                runs, first = _run_sets(part["text"])
                full = np.flatnonzero(np.diff(first))
                values = np.zeros((len(part), VALUES), np.uint32)
                if len(full):
                    for k, (flip, odd) in enumerate(_SEEDS):
                        values[full, k] = np.minimum.reduceat((runs ^ flip) * odd, first[:-1][full]) >> np.uint64(32)
                bands = np.zeros((len(part), VALUES // BAND), np.uint64)
                for k in range(VALUES // BAND):
                    for j in range(BAND):
                        bands[:, k] = mixed(bands[:, k] * np.uint64(31) + values[:, k * BAND + j] + np.uint64(k + 1))
                nodes = [_digest(runs[a:b])[0] for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.record_batch(
                    [part["doc_id"], pa.array(nodes, pa.binary()), pa.array([v.tobytes() for v in values], pa.binary()), pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))],
                    ["doc_id", "node", "values", "bands"],
                )

    out = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, node binary, values binary, bands array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(signed, out)


def _likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges (a, b) that join what remains of each unit's pairs after pruning."""
    steps = least_agreement()
    a_out, b_out = [], []
    for unit in units(batches, ["band", "lo", "hi"]):
        if len(unit) < 2:
            continue
        nodes = unit["node"].to_pylist()
        values = np.frombuffer(b"".join(unit["values"].to_pylist()), np.uint32).reshape(len(nodes), VALUES)
        a, b = np.triu_indices(len(nodes), 1)
        equal = np.zeros(len(a), np.int16)
        for n, least in steps:
            equal += sum((values[a, k] == values[b, k]).astype(np.int16) for k in range(n - STEP, n))
            stay = equal >= least
            a, b, equal = a[stay], b[stay], equal[stay]
        root = roots(len(nodes), a, b)
        for i in np.flatnonzero(root != np.arange(len(nodes))):
            a_out.append(nodes[i])
            b_out.append(nodes[root[i]])
        if len(a_out) > 10_000:
            yield pa.record_batch([pa.array(a_out, pa.binary()), pa.array(b_out, pa.binary())], ["a", "b"])
            a_out, b_out = [], []
    yield pa.record_batch([pa.array(a_out, pa.binary()), pa.array(b_out, pa.binary())], ["a", "b"])


def shared_runs(sets: list[np.ndarray]) -> np.ndarray:
    """The number of runs that each two sets share, as a square matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1
    keep = count[column] > 1
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        a, b = np.searchsorted(column, [start, start + 8192])
        part = np.zeros((len(sets), min(8192, int(column[-1]) + 1 - start)), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        out += part @ part.T
    return out


def _exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per class and unit: its links to documents of other classes, and a class that it is joined to."""
    for unit in units(batches, ["cluster", "lo", "hi"]):
        if len(unit) < 2:
            continue
        sets = [np.frombuffer(x, np.uint64) for x in unit["runs"].to_pylist()]
        size = np.array([len(s) for s in sets])
        both = shared_runs(sets)
        similar = both >= THRESHOLD * (size[:, None] + size[None, :] - both) - 1e-9
        np.fill_diagonal(similar, False)
        own = unit["own"].to_numpy()
        if unit["lo"][0].as_py() != unit["hi"][0].as_py():
            similar &= own[:, None] != own[None, :]  # pairs inside a chunk belong to another unit
        links = similar @ unit["copies"].to_numpy().astype(np.float64)
        root = roots(len(sets), *np.nonzero(np.triu(similar)))
        nodes = unit["node"].to_pylist()
        yield pa.record_batch(
            [pa.array(nodes, pa.binary()), pa.array([nodes[i] for i in root], pa.binary()), pa.array(links.astype(np.int64))], ["a", "b", "links"]
        )


def find(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, class_id (the smallest doc_id linked to it, directly or not) and n_links.

    ``n_links`` counts the other documents at the threshold or above, copies included.
    """
    signed = materialize(signatures(docs), "signatures")
    classes = signed.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("values").alias("values"), F.first("bands").alias("bands")
    )
    classes = materialize(classes, "classes")
    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = banded.join(shared, "band").join(classes.select("node", "values"), "node")
    edges = in_chunk_pairs(members, "band", "members", CHUNK).select("band", "lo", "hi", "node", "values").mapInArrow(_likely_links, "a binary, b binary")
    clusters = materialize(components(edges), "clusters")

    # One text of each class that has a candidate, found by its id; the class name settles repeated ids.
    wanted = clusters.join(classes.select("node", "first_id"), "node").select(F.col("first_id").alias("_first")).distinct()
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")

    def run_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                runs, first = _run_sets(part["text"])
                found = [_digest(runs[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.record_batch([pa.array([n for n, _ in found], pa.binary()), pa.array([r.tobytes() for _, r in found], pa.binary())], ["node", "runs"])

    sets = texts.mapInArrow(run_sets, "node binary, runs binary").dropDuplicates(["node"])
    sizes = clusters.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    grouped = clusters.join(sizes, "root").join(classes.select("node", "copies"), "node").join(sets, "node")
    grouped = grouped.withColumn("cluster", F.xxhash64("root"))
    linked = in_chunk_pairs(grouped, "cluster", "members", CHUNK).select("cluster", "lo", "hi", "own", "node", "copies", "runs")
    linked = materialize(linked.mapInArrow(_exact_links, "a binary, b binary, links bigint"), "links")

    final = components(linked.select("a", "b"))
    links = linked.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = classes.select("node", "first_id", "copies").join(final, "node", "left").withColumn("root", F.coalesce("root", "node"))
    ids = named.groupBy("root").agg(F.min("first_id").alias("class_id"))
    named = named.join(ids, "root").join(links, "node", "left")
    named = named.select("node", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.select("doc_id", "node").join(named, "node", "left").select(
        "doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest ``doc_id``; columns unchanged."""
    first = find(docs).where("doc_id <=> class_id").select(F.col("doc_id").alias("_kept")).distinct()
    kept = docs.join(first, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    # Rows with a repeated id are near duplicates of each other or not; equal texts go.
    return kept.withColumn("_text", F.xxhash64(F.coalesce("text", F.lit("")))).dropDuplicates(["doc_id", "_text"]).select(*docs.columns)
