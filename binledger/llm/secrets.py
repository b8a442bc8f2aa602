"""Secret scans: fixed patterns, and a small character network for what they miss.

Patterns find assigned passwords and keys, access key ids and long hexadecimal strings. Every other
long string with a digit is a candidate; a convolutional network reads all of it, in overlapping pieces
with the text around each, and the highest score counts: a key may stand late in a path or an address.
The network learns from findings of the patterns in a sample of documents, from made-up keys in
the formats of common services, and from candidates that are no findings. Its scores are calibrated
on rows held out of training. Its threshold is the highest that still finds ``LEAST_RECALL`` of further
made-up keys of each kind that the patterns miss.

Defined cases: a NULL text is empty; repeated rows are scanned alike; texts without secrets have no
spans; an empty table gives an empty result, and the network then learns from made-up keys alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binledger.llm.textbytes import slices
from binledger.session import materialize

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KEYWORDS = ("password", "passwd", "secret", "token", "api")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
DIGIT = re.compile(r"[0-9]")

#: Documents from which the network learns, and findings and candidates taken of each.
SAMPLE_DOCUMENTS, SAMPLE_SPANS = 10_000, 8
#: Windows with findings, and as many without, from which it learns at most.
SAMPLE_WINDOWS = 6_000
LEAST_RECALL = 0.95
BEFORE, INSIDE, AFTER = 16, 40, 8
FILTERS, WIDTH = 24, 5


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every finding of the patterns, in order."""
    spans = []
    low = text.lower()
    if any(k in low for k in KEYWORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Other long strings with a digit."""
    if not DIGIT.search(text):
        return []
    found = (m.span() for m in CANDIDATE.finditer(text))
    return [(a, b) for a, b in found if not any(s < b and a < e for s, _, e in known)]


def window(text: str, start: int, end: int) -> str:
    """The characters that the network reads at once: some before, the string's first ones, and some after."""
    return text[max(0, start - BEFORE) : start].rjust(BEFORE) + text[start : min(end, start + INSIDE)].ljust(INSIDE) + text[end : end + AFTER].ljust(AFTER)


def windows(text: str, start: int, end: int) -> list[str]:
    """Windows over the whole string; a longer one than ``INSIDE`` has several, which overlap by half or more."""
    last = max(start, end - INSIDE)
    return [window(text, a, min(a + INSIDE, end)) for a in [*range(start, last, INSIDE // 2), last]]


_CLASS = np.full(128, 36)
for _i, _c in enumerate("abcdefghijklmnopqrstuvwxyz0123456789"):
    _CLASS[ord(_c)] = _i
for _i, _c in enumerate(" \n=:\"'+/_-.,"):
    _CLASS[ord(_c)] = 37 + _i
CHANNELS = 51  # letters, digits and signs as above, other characters; the last one marks capitals


def encoded(windows: list[str]) -> np.ndarray:
    """Characters as channels: (windows, characters, CHANNELS)."""
    codes = np.frombuffer("".join(windows).encode("utf-32-le"), "<u4").reshape(len(windows), -1)
    capital = (codes >= 65) & (codes <= 90)
    out = np.zeros((*codes.shape, CHANNELS), np.float32)
    np.put_along_axis(out, _CLASS[np.minimum(np.where(capital, codes + 32, codes), 127)][..., None], 1, 2)
    out[..., -1] = capital
    return out


class CharacterNetwork:
    """One convolution over characters, its maximum over all places, and a logistic output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.w = rng.normal(0, 0.1, (WIDTH * CHANNELS, FILTERS * 2)).astype(np.float32)
        self.b = np.zeros(FILTERS * 2, np.float32)
        self.out, self.bias = rng.normal(0, 0.1, FILTERS * 4).astype(np.float32), np.float32(0)
        self.scale, self.shift, self.threshold = 1.0, 0.0, 0.5

    def _forward(self, x: np.ndarray):
        views = np.lib.stride_tricks.sliding_window_view(x, WIDTH, axis=1).transpose(0, 1, 3, 2)
        views = views.reshape(len(x), -1, WIDTH * CHANNELS)
        active = np.maximum(views @ self.w + self.b, 0)
        pooled = np.concatenate([active.max(1), active.mean(1)], 1)
        return views, active, pooled, pooled @ self.out + self.bias

    def logits(self, windows: list[str]) -> np.ndarray:
        parts = [self._forward(encoded(windows[i : i + 512]))[3] for i in range(0, len(windows), 512)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def scores(self, windows: list[str]) -> np.ndarray:
        """Calibrated probabilities."""
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(windows) + self.shift, -30, 30)))

    def highest(self, strings: list[list[str]]) -> np.ndarray:
        """The highest score among the windows of each string."""
        if not strings:
            return np.zeros(0)
        first = np.cumsum([0] + [len(x) for x in strings[:-1]])
        return np.maximum.reduceat(self.scores([w for x in strings for w in x]), first)

    def fit(self, windows: list[str], labels: np.ndarray, epochs: int = 12, rate: float = 0.003, seed: int = 0) -> None:
        """Train with Adam on four fifths of the rows; calibrate on the rest."""
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(windows))
        held, rows = order[: len(order) // 5], order[len(order) // 5 :]
        state = [(np.zeros_like(p), np.zeros_like(p)) for p in (self.w, self.b, self.out, np.zeros(1, np.float32))]
        step = 0
        for _ in range(epochs):
            rng.shuffle(rows)
            for i in range(0, len(rows), 64):
                part = rows[i : i + 64]
                views, active, pooled, z = self._forward(encoded([windows[j] for j in part]))
                error = ((1 / (1 + np.exp(-z)) - labels[part]) / len(part)).astype(np.float32)
                back = error[:, None] * self.out
                top, mean = back[:, : FILTERS * 2], back[:, FILTERS * 2 :]
                d = np.repeat(mean[:, None] / active.shape[1], active.shape[1], 1)
                np.put_along_axis(d, (at := active.argmax(1)[:, None]), np.take_along_axis(d, at, 1) + top[:, None], 1)
                d *= active > 0
                grads = [np.tensordot(views, d, ((0, 1), (0, 1))), d.sum((0, 1)), error @ pooled, np.array([error.sum()], np.float32)]
                step += 1
                moves = []
                for (m, v), g in zip(state, grads, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    moves.append(rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8))
                self.w -= moves[0]
                self.b -= moves[1]
                self.out -= moves[2]
                self.bias -= moves[3][0]
        z, y = self.logits([windows[j] for j in held]), labels[held]
        for _ in range(200):  # logistic regression of the held-out labels on the raw score
            error = 1 / (1 + np.exp(-np.clip(self.scale * z + self.shift, -30, 30))) - y
            self.scale -= 0.05 * float(np.mean(error * z))
            self.shift -= 0.05 * float(np.mean(error))

    def set_threshold(self, kinds: list[list[list[str]]]) -> None:
        """The highest threshold that finds ``LEAST_RECALL`` of the keys of every kind, given by their windows."""
        self.threshold = min(float(np.sort(self.highest(keys))[int((1 - LEAST_RECALL) * len(keys))]) for keys in kinds)


HEXADECIMAL, LETTERS = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
#: Start, signs and number of signs of common services' keys; the patterns miss all but the hexadecimal ones.
KEY_FORMS = [
    ("", HEXADECIMAL, 32), ("", HEXADECIMAL, 40), ("ghp_", LETTERS, 36), ("sk-", LETTERS, 40), ("xoxb-", LETTERS, 30),
    ("", LETTERS, 24), ("", LETTERS + "+/", 40), ("AIza", LETTERS + "_-", 35),
]


def made_up_keys(rng: np.random.Generator, n: int, forms: list[tuple[str, str, int]] = KEY_FORMS) -> list[str]:
    """Random strings in the formats of common services' keys."""
    picked = [forms[i] for i in rng.integers(0, len(forms), n)]
    return [start + "".join(rng.choice(list(signs), size)) for start, signs, size in picked]


def hidden_keys(rng: np.random.Generator, n: int, around: list[str], forms: list[tuple[str, str, int]] = KEY_FORMS) -> list[list[str]]:
    """Windows of made-up keys in the places of ``around``; every other key ends a longer string."""
    found = []
    for i, key in enumerate(made_up_keys(rng, n, forms)):
        place = around[rng.integers(len(around))]
        string = f"{place[BEFORE:-AFTER].strip()}/{key}" if i % 2 else key
        text = place[:BEFORE] + string + place[-AFTER:]
        found.append(windows(text, BEFORE, BEFORE + len(string)))
    return found


def learn(docs: DataFrame) -> CharacterNetwork:
    """A network trained on at most ``SAMPLE_DOCUMENTS`` documents."""
    ids = docs.select(F.col("doc_id").alias("_id")).where("_id IS NOT NULL").distinct().orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE_DOCUMENTS)
    sample = docs.select("doc_id", "text").join(F.broadcast(ids), F.col("doc_id") == F.col("_id"), "left_semi")

    def findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                known = pattern_spans(text or "")
                rows += [(w, 1) for a, _, b in known[:SAMPLE_SPANS] for w in windows(text, a, b)]
                rows += [(w, 0) for a, b in candidates(text or "", known)[:SAMPLE_SPANS] for w in windows(text, a, b)]
                words = [m.span() for _, m in zip(range(2), re.finditer(r"\S{6,}", text or ""))]
                rows += [(window(text, a, b), 0) for a, b in words if not any(s < b and a < e for s, _, e in known)]
            yield pa.record_batch([pa.array([w for w, _ in rows], pa.string()), pa.array([y for _, y in rows], pa.int32())], ["w", "y"])

    seen = materialize(sample.mapInArrow(findings, "w string, y int").distinct(), "windows")
    rows = [(r["w"], y) for y in (1, 0) for r in seen.where(F.col("y") == y).orderBy(F.xxhash64("w"), "w").limit(SAMPLE_WINDOWS).collect()]
    rng = np.random.default_rng(1)
    around = [w for w, y in rows if not y] or [" " * (BEFORE + INSIDE + AFTER)]
    rows += [(key[-1], 1) for key in hidden_keys(rng, 600, around)]
    network = CharacterNetwork()
    network.fit([w for w, _ in rows], np.array([y for _, y in rows], np.float32))
    held = [hidden_keys(rng, 400, around, [form]) for form in KEY_FORMS if form[1] != HEXADECIMAL]
    network.set_threshold([keys[k::2] for keys in held for k in range(2)])
    return network


def scan(docs: DataFrame, network: CharacterNetwork | None = None) -> DataFrame:
    """Per document: doc_id and ``spans``, an array of (kind, start, end, score) by start, then kind.

    Places count code points from 0; ``end`` is the first one behind. Patterns have score 1.
    """
    model = network or learn(docs)  # some thousand weights, sent with the function
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            found, strings, places = [], [], []
            for i, text in enumerate(part["text"].to_pylist()):
                known = pattern_spans(text or "")
                found.append([(a, k, b, 1.0) for a, k, b in known])
                for a, b in candidates(text or "", known):
                    strings.append(windows(text, a, b))
                    places.append((i, a, b))
            for (i, a, b), score in zip(places, model.highest(strings).tolist(), strict=True):
                if score >= model.threshold:
                    found[i].append((a, 3, b, score))
            rows = [[{"kind": KINDS[k], "start": a, "end": b, "score": s} for a, k, b, s in sorted(x)] for x in found]
            yield pa.record_batch([part["doc_id"], pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    out = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind string, start bigint, end bigint, score double>>"
    return docs.select("doc_id", "text").mapInArrow(scanned, out)
