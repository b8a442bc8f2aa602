"""Toxic passages: maximum-scoring segments of token log-odds.

Each word scores the log-odds of toxic against other documents, with a Dirichlet prior taken from
all training text; the word itself and its beginnings are tried, and the one whose log-odds stand
out most counts, so unseen forms of a word still score. A drift makes ordinary text fall. One scan in
linear time then finds every maximal segment that rises (Ruzzo and Tompa). The best segments of clean
training documents follow an extreme-value law in the log of the document's length, which turns a
document's segments into one probability-like score.

Defined cases: a NULL or empty text has no segments and gets the lowest score; repeated rows are
scored alike; an empty table gives an empty result; without toxic training documents all scores are
below 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binledger.llm.textbytes import prefix_hashes, slices, span_hashes, text_bytes, word_places
from binledger.session import materialize

#: At most so many labelled documents are used for learning.
TRAINING_DOCUMENTS = 20_000
#: Lengths (bytes) of the beginnings of words that are tokens beside the word itself.
BEGINNINGS = (5, 6, 7, 8)
PRIOR = 200.0
DRIFT = 0.5


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of each word and its beginnings, one column each; place of each text's first word)."""
    data, starts = text_bytes(texts)
    begin, end, first = word_places(data, starts)
    prefix = prefix_hashes(data)
    columns = [span_hashes(prefix, begin, end)]
    columns += [span_hashes(prefix, begin, np.minimum(begin + n, end)) + np.uint64(n) for n in BEGINNINGS]
    return np.stack(columns, 1), first


def segments(scores: np.ndarray, at: np.ndarray, drift: float) -> list[tuple[int, int, float]]:
    """All maximal segments (first word, last word, score) of a text in linear time.

    ``scores`` are the positive scores, at the words ``at``; every other word scores ``-drift``.
    """
    found: list[list[float]] = []  # first, last, sum before, sum with
    total, previous = 0.0, -1
    for i, s in zip(at.tolist(), scores.tolist(), strict=True):
        total -= drift * (i - previous - 1)
        new = [i, i, total, total + s]
        total, previous = total + s, i
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j -= 1
            if j < 0 or found[j][3] >= new[3]:
                found.append(new)
                break
            new = [found[j][0], new[1], found[j][2], new[3]]
            del found[j:]
    return [(int(a), int(b), d - c) for a, b, c, d in found]


@dataclass
class ToxicityModel:
    keys: np.ndarray  # token hashes, sorted
    odds: np.ndarray  # log-odds of each
    weight: np.ndarray  # log-odds in standard errors
    rate: float = 1.0  # of the extreme-value law of clean documents' best segments
    place: float = 0.0
    middle: float = 5.0  # surprise at which a document is as likely toxic as not

    def word_scores(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.keys, hashes.ravel()), len(self.keys) - 1)
        known = self.keys[at] == hashes.ravel()
        weight = np.where(known, self.weight[at], 0).reshape(hashes.shape)
        odds = np.where(known, self.odds[at], 0).reshape(hashes.shape)
        return np.take_along_axis(odds, np.abs(weight).argmax(1)[:, None], 1)[:, 0]

    def passages(self, texts: pa.Array) -> list[tuple[int, list[tuple[int, int, float]]]]:
        """(number of words, segments) of every text."""
        hashes, first = tokens(texts)
        scores = self.word_scores(hashes) - DRIFT
        again = np.append(False, hashes[1:, 0] == hashes[:-1, 0])[: len(scores)]
        again[first[first < len(scores)]] = False  # the word before a text's first one is another text's
        scores[again] = -DRIFT  # a word said again at once adds nothing
        up = np.flatnonzero(scores > 0)
        cut = np.searchsorted(up, first)
        out = []
        for i in range(len(first) - 1):
            own = up[cut[i] : cut[i + 1]]
            out.append((int(first[i + 1] - first[i]), segments(scores[own], own - first[i], DRIFT) if len(own) else []))
        return out

    def surprise(self, n_words: int, score: float) -> float:
        """-log of the chance that clean text of this length has a segment scoring so high."""
        expected = np.exp(min(-self.rate * (score - self.place) + np.log(max(n_words, 1)), 50))
        return float(-np.log(-np.expm1(-expected))) if expected > 1e-12 else float(-np.log(expected + 1e-300))

    def score(self, n_words: int, found: list[tuple[int, int, float]]) -> float:
        """The document's score: its most surprising segment against the learned middle."""
        best = self.surprise(n_words, max((s for _, _, s in found), default=0.0)) if found else 0.0
        return float(1 / (1 + np.exp(self.middle - best)))


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from documents with labels (doc_id, toxic): counts by token, then the law of clean text."""
    known = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic")).dropna()
    known = known.groupBy("_id").agg(F.max("_toxic").alias("_toxic")).orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_DOCUMENTS)
    sample = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("_id")).select("text", "_toxic")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, first = tokens(part["text"])
                toxic = np.repeat(part["_toxic"].to_numpy(), np.diff(first))
                keys, code = np.unique(hashes, return_inverse=True)
                code = code.reshape(hashes.shape)
                both = [np.bincount(code[toxic == y].ravel(), minlength=len(keys)) for y in (0, 1)]
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(both[0]), pa.array(both[1])], ["key", "clean", "toxic"])

    counts = sample.mapInArrow(counted, "key bigint, clean bigint, toxic bigint").groupBy("key").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = materialize(counts, "toxic-tokens")
    totals = counts.agg(F.coalesce(F.sum("clean"), F.lit(0)), F.coalesce(F.sum("toxic"), F.lit(0)))
    n0, n1 = map(float, totals.first())
    none = np.zeros(0)
    if not n0 or not n1:
        return ToxicityModel(none.astype(np.uint64), none, none)
    prior = PRIOR * (F.col("clean") + F.col("toxic")) / (n0 + n1) * len(BEGINNINGS) + 0.01
    c0, c1 = F.col("clean") + prior, F.col("toxic") + prior
    odds = F.log(c1 / (n1 + PRIOR)) - F.log(c0 / (n0 + PRIOR))
    scored = counts.select("key", odds.alias("odds"), (odds / F.sqrt(1 / c0 + 1 / c1)).alias("weight"))
    # Tokens that stand out either way; the bounded sample bounds their number.
    table = scored.where(F.abs("weight") > 1.0).toPandas()
    keys = table["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    model = ToxicityModel(keys[order], table["odds"].to_numpy(float)[order], table["weight"].to_numpy(float)[order])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = model.passages(part["text"])
                tops = [max((s for _, _, s in x), default=0.0) for _, x in found]
                yield pa.record_batch([pa.array([n for n, _ in found], pa.int64()), pa.array(tops, pa.float64()), part["_toxic"]], ["n", "top", "toxic"])

    seen = sample.mapInArrow(best, "n bigint, top double, toxic int").toPandas()
    clean = seen[(seen.toxic == 0) & (seen.n > 0)]
    if len(clean) > 1:
        # With n words the best segment has mean place + (log n + 0.577) / rate and deviation 1.283 / rate.
        model.rate = float(1.283 / max(clean.top.std(), 0.1))
        model.place = float((clean.top - (np.log(clean.n) + 0.577) / model.rate).mean())
    surprise = np.array([model.surprise(n, t) if t > 0 else 0.0 for n, t in zip(seen.n, seen.top, strict=True)])
    toxic = seen.toxic.to_numpy() == 1
    cuts = np.unique(np.quantile(surprise, np.linspace(0, 1, 1001)))
    wrong = [(surprise[toxic] < c).sum() + (surprise[~toxic] >= c).sum() for c in cuts]
    least = np.flatnonzero(np.array(wrong) == min(wrong))
    at = least[-1]
    model.middle = float(max((cuts[max(at - 1, 0)] + cuts[at]) / 2, 0.1))
    return model


def judge(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: doc_id, score (0 to 1) and ``passages``, each with first and last word, score and chance.

    Passages are all segments whose chance in clean text of that length is below one in twenty.
    """
    passage = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64()), ("chance", pa.float64())])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores, rows = [], []
                for n, found in model.passages(part["text"]):
                    scores.append(model.score(n, found))
                    chances = ((a, b, s, float(np.exp(-model.surprise(n, s)))) for a, b, s in found)
                    rows.append([{"first": a, "last": b, "score": s, "chance": c} for a, b, s, c in chances if c < 0.05])
                yield pa.record_batch([part["doc_id"], pa.array(scores, pa.float64()), pa.array(rows, pa.list_(passage))], ["doc_id", "score", "passages"])

    out = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, passages array<struct<first bigint, last bigint, score double, chance double>>"
    return docs.select("doc_id", "text").mapInArrow(judged, out)
