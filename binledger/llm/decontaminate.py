"""Benchmark decontamination: find test items inside training documents.

The test items form a BM25 inverted index. Every training document is cut into overlapping passages,
so long that an item lies whole in one of them, and each passage is a query that returns all items
scoring at least ``LEAST_SCORE``; an item scores 1 against itself. As in block-max WAND, bounds spare most
of the work without losing a match: a passage must hold a word without which no item can reach the
threshold; then its words' largest weights, first over all items, then within blocks of items, must
add up to it. Only what remains is scored, and a match counts if the item's question and its answer
(the last sentence, or the last quarter of the words of a single one) both overlap with the passage.

Defined cases: words are runs of letters and digits, ASCII letters alike in either case; NULL or empty
texts match nothing, on either side; repeated documents and items match each on their own; empty
tables give an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binledger.llm.textbytes import SIGNS, shingle_hashes, slices, word_hashes
from binledger.session import materialize

K1, B = 1.2, 0.75
LEAST_SCORE = 0.75
#: The part of the five-word runs of question and answer that a passage must hold.
LEAST_OVERLAP, RUN = 0.8, 5
BLOCK_ITEMS = 64
#: Items of one index; more items take more passes over the documents.
INDEX_ITEMS = 20_000


def split_item(text: str) -> tuple[str, str]:
    """(question, answer)."""
    ends = [m.end() for m in re.finditer(r"[.?!:]\s+|\n+", text.strip())]
    if ends:
        return text.strip()[: ends[-1]], text.strip()[ends[-1] :]
    words = text.split()
    cut = len(words) - max(1, len(words) // 4)
    return " ".join(words[:cut]), " ".join(words[cut:])


def _rows_of(order: np.ndarray, n: int) -> np.ndarray:
    """Where the rows of each of ``n`` sorted keys start, with the end appended."""
    return np.searchsorted(order, np.arange(n + 1))


def _expand(starts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index into ``keys``, row) for all rows of each key."""
    size = starts[keys + 1] - starts[keys]
    owner = np.repeat(np.arange(len(keys)), size)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + starts[keys][owner]


def _sums(codes: np.ndarray, weights: np.ndarray, least: float) -> np.ndarray:
    """Codes whose weights add up to at least ``least``."""
    distinct, at = np.unique(codes, return_inverse=True)
    return distinct[np.bincount(at, weights, len(distinct)) >= least - 1e-6]


class Statistics(NamedTuple):
    """What the weights of words depend on, over all items."""

    items: int
    words: int
    longest: int
    terms: np.ndarray  # in order
    frequency: np.ndarray  # items that hold each term


def build_index(texts: list[str], total: Statistics | None = None) -> dict[str, np.ndarray]:
    """The inverted index as arrays: terms, their postings by item and by block of items, and the runs to verify.

    ``total`` is needed if ``texts`` are only a part of the items.
    """
    words, first = word_hashes(pa.array(texts, pa.string()), SIGNS)
    length = np.diff(first)
    item = np.repeat(np.arange(len(texts)), length)
    terms, term = np.unique(words, return_inverse=True)
    pairs, count = np.unique(term * len(texts) + item, return_counts=True)
    term, item = np.divmod(pairs, len(texts))
    total = total or Statistics(len(texts), int(length.sum()), int(length.max(initial=0)), terms, np.bincount(term, minlength=len(terms)))
    df = total.frequency[np.searchsorted(total.terms, terms)]
    idf = np.log1p((total.items - df + 0.5) / (df + 0.5))
    weight = idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * length[item] / max(total.words / max(total.items, 1), 1)))
    weight /= np.bincount(item, weight, len(texts))[item]
    blocks = -(-len(texts) // BLOCK_ITEMS)
    in_block, at = np.unique(term * blocks + item // BLOCK_ITEMS, return_inverse=True)
    block_weight = np.zeros(len(in_block))
    np.maximum.at(block_weight, at, weight)
    largest = np.zeros(len(terms))
    np.maximum.at(largest, term, weight)
    out = {"terms": terms, "largest": largest, "term": term, "rows": _rows_of(term, len(terms)), "item": item, "weight": weight}
    out |= {"block_rows": _rows_of(in_block // blocks, len(terms)), "block": in_block % blocks, "block_weight": block_weight}
    for k, part in enumerate(("question", "answer")):
        runs, start = shingle_hashes(*word_hashes(pa.array([split_item(t)[k] for t in texts], pa.string()), SIGNS), RUN)
        out |= {part: runs, f"{part}_start": start}
    return out | {"items": np.array(len(texts)), "stride": np.array(max(total.longest, 1))}


def needed_terms(index: dict[str, np.ndarray], frequency: np.ndarray, least_score: float) -> np.ndarray:
    """Which terms a passage must hold one of, to reach the threshold for any item.

    Each item can miss words of a total weight of 1 - ``least_score`` at most, so its rarest words beyond
    that weight will do. ``frequency`` only decides how much work is spared, never what is found.
    """
    order = np.lexsort((frequency[index["term"]], index["item"]))
    item, weight = index["item"][order], index["weight"][order]
    so_far = np.cumsum(weight) - weight
    before = so_far[np.searchsorted(item, item)]
    needed = np.zeros(len(frequency), bool)
    needed[index["term"][order[so_far - before <= 1 - least_score + 1e-6]]] = True
    return needed


def search(index: dict[str, np.ndarray], texts: pa.Array, least_score: float = LEAST_SCORE) -> list[tuple[int, int, int, int, float]]:
    """(text, item, first word and end of the passage, score) of all matches before verification; also returns the words."""
    words, first = word_hashes(texts, SIGNS)
    stride, n_terms, n_items = int(index["stride"]), len(index["terms"]), int(index["items"])
    if not len(words) or not n_terms:
        return [], words
    length = np.diff(first)
    passages = np.maximum(-(-length // stride) - 1, 1)  # the last one reaches the end
    base = np.cumsum(passages) - passages
    term = np.minimum(np.searchsorted(index["terms"], words), n_terms - 1)
    known = np.flatnonzero(index["terms"][term] == words)
    term = term[known]
    doc = np.searchsorted(first, known, "right") - 1
    part = (known - first[doc]) // stride
    # A word lies in the passage that starts in its stretch and in the one before.
    passage = np.concatenate([base[doc] + part, base[doc] + part - 1])
    inside = np.concatenate([part < passages[doc], part > 0])
    passage, term = passage[inside], np.tile(term, 2)[inside]
    needed = needed_terms(index, np.bincount(term, minlength=n_terms), least_score)
    marked = np.zeros(int(passages.sum()), bool)
    marked[passage[needed[term]]] = True
    keep = marked[passage]
    passage, term = np.divmod(np.unique(passage[keep] * n_terms + term[keep]), n_terms)
    keep = (np.bincount(passage, index["largest"][term], len(marked)) >= least_score - 1e-6)[passage]
    passage, term = passage[keep], term[keep]
    blocks = -(-n_items // BLOCK_ITEMS)
    owner, row = _expand(index["block_rows"], term)
    left = _sums(passage[owner] * blocks + index["block"][row], index["block_weight"][row], least_score)
    owner, row = _expand(index["rows"], term)
    item = index["item"][row]
    keep = np.isin(passage[owner] * blocks + item // BLOCK_ITEMS, left)
    codes, at = np.unique(passage[owner[keep]] * n_items + item[keep], return_inverse=True)
    score = np.bincount(at, index["weight"][row[keep]], len(codes))
    hits = []
    for code, s in zip(codes[score >= least_score - 1e-6].tolist(), score[score >= least_score - 1e-6].tolist(), strict=True):
        p, i = divmod(code, n_items)
        d = int(np.searchsorted(base, p, "right") - 1)
        start = int(first[d]) + (p - int(base[d])) * stride
        hits.append((d, i, start, min(start + 2 * stride, int(first[d + 1])), s))
    return hits, words


def _overlap(index: dict[str, np.ndarray], part: str, item: int, passage: np.ndarray) -> float:
    """The part of the item's runs that the passage holds; 1 if it has none."""
    runs = np.unique(index[part][index[f"{part}_start"][item] : index[f"{part}_start"][item + 1]])
    if not len(runs):
        return 1.0
    size = RUN
    if len(runs) == 1:  # perhaps a short part, whose only run has fewer words
        size = int(index[f"{part}_words"][item])
    own, _ = shingle_hashes(passage, np.array([0, len(passage)]), min(size, RUN))
    return float(np.isin(runs, own).mean())


def statistics(items: DataFrame) -> Callable[[int], Statistics]:
    """The statistics of all ``items`` (part, text), with the terms that a given part needs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = word_hashes(batch["text"], SIGNS)
            terms = [np.unique(words[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.record_batch([batch["part"], pa.array(np.diff(first)), pa.array(terms, pa.list_(pa.int64()))], ["part", "length", "terms"])

    sizes = materialize(items.select("part", "text").mapInArrow(counted, "part bigint, length bigint, terms array<bigint>"), "items")
    n, words, longest = sizes.agg(F.count(F.lit(1)), F.sum("length"), F.max("length")).first()
    terms = sizes.select("part", F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.collect_set("part").alias("parts"))
    terms = materialize(terms, "terms")

    def of_part(part: int) -> Statistics:
        found = terms.where(F.array_contains("parts", F.lit(part).cast("long"))).select("term", "df").toArrow()
        term, df = found["term"].to_numpy().view(np.uint64), found["df"].to_numpy()
        order = np.argsort(term)
        return Statistics(n, words, longest, term[order], df[order])

    return of_part


def find(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Rows doc_id, item_id, score, question_overlap, answer_overlap: each item found in each document.

    ``items`` has item_id and text.
    """
    passes = max(1, -(-items.count() // INDEX_ITEMS))
    doc_type, item_type = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    out = f"doc_id {doc_type}, item_id {item_type}, score double, question_overlap double, answer_overlap double"
    found = docs.sparkSession.createDataFrame([], out)
    parts = items.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)).cast("long").alias("part"))
    total = statistics(parts) if passes > 1 else None
    for k in range(passes):
        rows = parts.where(F.col("part") == k).select("item_id", "text").collect()
        texts = [r["text"] or "" for r in rows]
        index = build_index(texts, total(k) if total else None)
        for part, side in (("question", 0), ("answer", 1)):
            index[f"{part}_words"] = np.diff(word_hashes(pa.array([split_item(t)[side] for t in texts], pa.string()), SIGNS)[1])
        shared = docs.sparkSession.sparkContext.broadcast((index, [r["item_id"] for r in rows]))  # at most INDEX_ITEMS items

        def matched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index, ids = shared.value
            for batch in batches:
                for part in slices(batch):
                    hits, words = search(index, part["text"])
                    best: dict[tuple[int, int], tuple[float, float, float]] = {}
                    for d, i, a, b, score in hits:
                        both = _overlap(index, "question", i, words[a:b]), _overlap(index, "answer", i, words[a:b])
                        if min(both) >= LEAST_OVERLAP:
                            best[d, i] = max(best.get((d, i), (0.0, 0.0, 0.0)), (score, *both))
                    docs_found = part["doc_id"].take(pa.array([d for d, _ in best], pa.int64()))
                    columns = [docs_found, pa.array([ids[i] for _, i in best], pa.from_numpy_dtype(np.int64) if item_type in ("bigint", "int") else pa.string())]
                    columns += [pa.array([x[k] for x in best.values()], pa.float64()) for k in range(3)]
                    yield pa.record_batch(columns, ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found = found.union(docs.select("doc_id", "text").mapInArrow(matched, out))
    return found


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no test item, with their columns unchanged."""
    bad = find(docs, items).select(F.col("doc_id").alias("_bad")).distinct()
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col("_bad")), "left_anti")
