"""A run-length index of many short texts: their Burrows-Wheeler transform, kept as runs.

Rows stand for the suffixes of all texts in alphabetical order. The letters before equal contexts are
mostly equal, so the transform of repetitive texts has few runs. The suffix one letter longer lies, for
all rows of a run, at the same distance from that of the run's end; these sampled ends are all that is
needed to walk through a text from its last letter to its first.
"""

from __future__ import annotations

import numpy as np

#: Letters that fit into one number at the first sorting: a byte or the end of a text takes nine bits.
PACKED = 7


class RunIndex:
    """Texts by ``data`` and ``first`` (where each starts, with the end appended), and a document for each.

    Every text ends with a letter of its own, smaller than all bytes and in the order of the texts.
    ``length`` is at least ``PACKED``.
    """

    def __init__(self, data: np.ndarray, first: np.ndarray, docs: np.ndarray, length: int):
        self.docs, self.sizes, self.length = docs, np.diff(first), length
        texts = np.repeat(np.arange(len(docs)), self.sizes + 1)
        left = (first[1:] + np.arange(1, len(docs) + 1))[texts] - np.arange(len(texts))  # letters to the end, which counts
        letters = np.zeros(len(texts), np.int64)
        letters[left > 1] = data.astype(np.int64) + 1
        place, same = self._sorted(letters, texts, left)
        rows = np.empty(len(place), np.int64)
        rows[place] = np.arange(len(place))

        start = np.append(True, texts[1:] != texts[:-1])[: len(texts)]
        before = np.where(start, 0, np.roll(letters, 1))[rows]
        self.ends = np.flatnonzero(np.append(before[1:] != before[:-1], True)[: len(before)])
        self.samples = place[rows[self.ends] - 1]

        # Neighbours that agree in ``length`` bytes form a stretch of rows; note the first document of each.
        group = same[rows]
        self.groups = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (group[1:] < 0))[: len(group)])
        self.earliest = np.minimum.reduceat(docs[texts[rows]], self.groups) if len(rows) else docs[:0]

    def _sorted(self, letters: np.ndarray, texts: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(the row of every suffix, a number for its first ``length`` bytes or -1 if it has fewer)."""

        def ranks(key: np.ndarray) -> np.ndarray:
            order = np.argsort(key)
            out = np.empty(len(key), np.int64)
            out[order] = np.cumsum(np.append(False, key[order][1:] != key[order][:-1])[: len(key)])
            return out

        def ahead(values: np.ndarray, steps: int, other: np.ndarray | int) -> np.ndarray:
            return np.where(left > steps, np.roll(values, -steps), other)

        key = np.zeros(len(letters), np.int64)
        for k in range(PACKED):
            key = (key << 9) | ahead(letters, k, 0)
        place, known, same = ranks(key), PACKED, np.full(len(letters), -1)
        longest, n = left.max(initial=0), len(self.docs)
        apart = 0  # suffixes of up to so many letters have a row of their own
        while apart < longest:
            if known <= self.length < 2 * known:
                both = place * len(letters) + ahead(place, self.length - known, 0)
                same = np.where(left > self.length, both, -1)
            # Suffixes that have ended are equal; the order of their texts decides.
            place = ranks(place * (len(letters) + n) + ahead(place + n, known, texts))
            apart += known
            known *= 2
        return place, same

    def repeated(self) -> tuple[np.ndarray, np.ndarray]:
        """(text, offset) wherever ``length`` bytes of a text also stand in a text of an earlier document.

        Walks through all texts at once, from their ends, and looks at each row's longest known match.
        """
        texts = np.arange(len(self.docs))
        rows, found = texts, [(texts[:0], texts[:0])]
        for step in range(1, int(self.sizes.max(initial=0)) + 1):
            stay = self.sizes[texts] >= step
            texts, rows = texts[stay], rows[stay]
            run = np.searchsorted(self.ends, rows)
            rows = self.samples[run] - (self.ends[run] - rows)
            if step >= self.length:
                hit = self.earliest[np.searchsorted(self.groups, rows, "right") - 1] < self.docs[texts]
                found.append((texts[hit], self.sizes[texts[hit]] - step))
        text, offset = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((offset, text))
        return text[order], offset[order]
