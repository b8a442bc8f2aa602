"""Whole batches of texts as NumPy arrays of bytes and word hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.default_rng(20)
#: A random number for each byte value; A-Z count as a-z.
_EXACT_BYTE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE = _EXACT_BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]
SPREAD = np.uint64(0xD6E8FEB86659FD93)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: For words without punctuation: every ASCII character but letters and digits stands between words.
SIGNS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has little text, or one long text; NumPy then needs little memory."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(all bytes, where each text starts, with the end appended); a NULL text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def blank_cuts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where stretches of text start: each text, and single blanks between two visible characters. The end is appended.

    Tokenizers that never join a blank to the word before it can encode the stretches one by one. Beyond ASCII, only
    Latin letters are known to be visible.
    """
    plain = (data > 32) & (data < 127)
    latin = data == 0xC3  # first of the two bytes of U+00C0 to U+00FF
    cut = data == 32
    cut[1:] &= plain[:-1] | np.concatenate([[False], latin[:-2]])[: len(data) - 1]
    cut[:-1] &= plain[1:] | latin[1:]
    cut[-1:] = cut[:1] = False
    cut[starts[:-1][starts[:-1] < len(data)]] = True
    return np.append(np.flatnonzero(cut), len(data))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * SPREAD
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def prefix_hashes(data: np.ndarray, values: np.ndarray = _BYTE) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which ``span_hashes`` gets the hash of any stretch of bytes, ASCII letters alike in either case."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers(_BASE, len(data)), out=sums[1:])
    return sums, _powers(_INVERSE, len(data) + 1)


def exact_prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``prefix_hashes``, with every byte value apart."""
    return prefix_hashes(data, _EXACT_BYTE)


def span_hashes(prefix: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches [start, end), equal for equal bytes wherever they stand."""
    sums, inverse = prefix
    return mixed((sums[end] - sums[start]) * inverse[start])


def word_places(data: np.ndarray, starts: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start of every word, its end, place of each text's first word among them, with the end appended).

    ``between`` tells for each byte value whether it stands between words; normally white space does.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
    inside = ~between[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = starts[(starts > 0) & (starts < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    begin = np.flatnonzero(first)
    return begin, np.flatnonzero(last) + 1, np.searchsorted(begin, starts)


def word_hashes(texts: pa.Array, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word of all texts in order, place of each text's first word, with the end appended).

    ASCII letters count alike in either case.
    """
    data, starts = text_bytes(texts)
    begin, end, first = word_places(data, starts, between)
    return span_hashes(prefix_hashes(data), begin, end), first


def shingle_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all runs of ``size`` words inside one text, place of each text's first run, with the end appended).

    A text with fewer words has one run: all its words. A text without words has none.
    """
    n = np.diff(starts)
    doc = np.repeat(np.arange(len(n)), n)
    left = starts[1:][doc] - np.arange(len(words))  # words from here to the text's end
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        part = words[k:] * np.uint64(2 * _RANDOM_ODD[k] + 1)
        total[: len(part)] += np.where(left[: len(part)] > k, part, np.uint64(0))
    keep = (left >= size) | ((n < size)[doc] & (left == n[doc]))
    return mixed(total[keep]), np.concatenate([[0], np.cumsum(np.bincount(doc[keep], minlength=len(n)))])


_RANDOM_ODD = [int(x) for x in _RANDOM.integers(0, 2**62, 64)]
