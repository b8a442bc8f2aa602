"""Repeated passages: remove every byte covered by a 50-byte string that an earlier document holds.

1. Of the short strings inside each 50-byte window, the one with the smallest hash is the anchor.
   Neighbouring windows with one anchor form a context. Equal windows have equal anchors, so a window
   need only be looked for among the contexts of its anchor.
2. Only anchors found in two or more documents matter. A context that an earlier document holds too is
   covered in full. The different contexts of an anchor go to one task, which builds a run-length index
   of them and walks through it to find every 50-byte string that an earlier document holds.
3. An anchor with more than ``MOST_CONTEXTS`` different contexts would be too much for one task. A window has 30 bytes
   beside its anchor, so 15 or more stand on one side; windows that agree in these 15 bytes too form a smaller
   group, and are then treated alike. What is still too large is split again, by 8, 4, 2 and 1 more bytes.
4. The covered stretches return to their documents, which drop them.

Defined cases: earlier means a smaller ``doc_id``; rows that share an id do not count as earlier than
one another, and NULL comes after every id; a NULL text is empty; texts under 50 bytes stay whole; an
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binledger.llm.graphs import units
from binledger.llm.run_index import RunIndex
from binledger.llm.textbytes import exact_prefix_hashes, slices, span_hashes, text_bytes
from binledger.session import materialize

LENGTH, ANCHOR = 50, 20
#: Text bytes that are looked at at a time; each takes some ten times as much memory.
SLICE_BYTES = 1_000_000
#: Contexts of more windows (text that repeats itself) are cut into pieces.
MOST_WINDOWS = 256
#: Different contexts of one anchor in one run-length index, which then stays in the processor's cache.
MOST_CONTEXTS = 500
NEVER = 2**63 - 1


def _sliding(x: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = pick(x[:-step], x[step:])
        done += step
    return x


def contexts(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, anchor) of the contexts of texts that stand one after the other in ``data``.

    A context holds neighbouring windows with the same anchor; every window lies in exactly one.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(exact_prefix_hashes(data), at, at + ANCHOR) | np.uint64(1)
    least = _sliding(hashes, LENGTH - ANCHOR + 1, np.minimum)  # of each window, by its start
    for end in starts[1:]:
        least[max(end - LENGTH + 1, 0) : end] = 0  # windows that would cross into the next text
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    after = np.append(first[1:], len(least))
    pieces = -(-(after - first) // MOST_WINDOWS)
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = np.repeat(first, pieces) + piece * MOST_WINDOWS
    stop = np.minimum(begin + MOST_WINDOWS, np.repeat(after, pieces)) + LENGTH - 1
    inside = least[begin] != 0
    return begin[inside], stop[inside], least[begin[inside]]


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches (doc, version, start, end) of contexts that an earlier document holds."""

    def solved(parts: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(parts).combine_chunks()
        data, first = text_bytes(table["context"].chunk(0))
        doc, start = table["doc"].to_numpy(), table["start"].to_numpy()
        row, at = RunIndex(data, first, doc, LENGTH).repeated()
        edge = np.append(True, (np.diff(at) != 1) | (np.diff(row) != 0))[: len(at)]
        a = np.flatnonzero(edge)
        b = np.append(a[1:], len(at))[: len(a)] - 1
        owner = row[a]
        return pa.record_batch(
            [pa.array(doc[owner]), pa.array(table["version"].to_numpy()[owner]), pa.array(start[owner] + at[a]), pa.array(start[owner] + at[b] + LENGTH)], ["doc", "version", "start", "end"]
        )

    waiting, size = [], 0
    for unit in units(batches, ["anchor"]):
        waiting.append(unit)
        size += len(unit)
        if size > MOST_CONTEXTS:
            yield solved(waiting)
            waiting, size = [], 0
    if waiting:
        yield solved(waiting)


def _around_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut contexts where the first anchor of their windows changes, and note where it stands (low, high)."""
    for batch in batches:
        data, first = text_bytes(batch["context"])
        n = np.diff(first) - LENGTH + 1
        row = np.repeat(np.arange(len(n)), n)
        window = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[row]
        at = np.arange(len(data) - ANCHOR + 1)
        hashes = (span_hashes(exact_prefix_hashes(data), at, at + ANCHOR) | np.uint64(1)).view(np.int64)
        here = np.flatnonzero(hashes == batch["anchor"].to_numpy()[np.searchsorted(first, at, "right") - 1])
        anchor = here[np.searchsorted(here, window)]
        a = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))[: len(row)])
        b = np.append(a[1:], len(row))[: len(a)] - 1
        yield _parts(batch, data, first, row[a], window[a], window[b] + LENGTH, anchor[a], anchor[a] + ANCHOR)


def _parts(batch: pa.RecordBatch, data: np.ndarray, first: np.ndarray, row: np.ndarray, start: np.ndarray, end: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
    """Parts [start, end) of the contexts ``row``, grouped by the bytes [low, high) that their windows share."""
    raw, prefix = data.tobytes(), exact_prefix_hashes(data)
    group = span_hashes(prefix, low, high) + (high - low).astype(np.uint64)
    context = pa.array([raw[i:j] for i, j in zip(start.tolist(), end.tolist(), strict=True)], pa.binary())
    doc, version = (batch[c].take(pa.array(row)) for c in ("doc", "version"))
    columns = [pa.array(x) for x in (group.view(np.int64), span_hashes(prefix, start, end).view(np.int64), batch["start"].to_numpy()[row] + start - first[row], low - start, high - start)]
    return pa.record_batch([*columns[:2], doc, version, *columns[2:], context], ["anchor", "content", "doc", "version", "start", "low", "high", "context"])


_PARTS = "anchor bigint, content bigint, doc bigint, version bigint, start bigint, low bigint, high bigint, context binary"


def _deepen(more: int):
    """Splits contexts into windows with ``more`` bytes left of what they share, and windows with as many right of it."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, first = text_bytes(batch["context"])
            low, high = (batch[c].to_numpy() + first[:-1] for c in ("low", "high"))
            windows_end = first[1:] - LENGTH + 1
            middle = np.clip(low - more + 1, first[:-1], windows_end)  # windows before it have the bytes on their left
            left, right = np.flatnonzero(middle > first[:-1]), np.flatnonzero(middle < windows_end)
            yield _parts(
                batch, data, first, np.concatenate([left, right]), np.concatenate([first[left], middle[right]]), np.concatenate([middle[left] + LENGTH - 1, first[right + 1]]),
                np.concatenate([low[left] - more, low[right]]), np.concatenate([high[left], high[right] + more]),
            )

    return split


def _split_large(contexts: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """(stretches that an earlier document holds, contexts in groups of up to ``MOST_CONTEXTS``) from large groups."""
    found, small = [], []
    large, left = contexts.mapInArrow(_around_anchors, _PARTS), LENGTH - ANCHOR
    while left:
        more = -(-left // 2)
        left -= more
        parts = large.mapInArrow(_deepen(more), _PARTS)
        parts = materialize(parts, "context-parts")
        if parts.isEmpty():
            break
        holders = parts.groupBy("anchor", "content").agg(F.min("doc").alias("first"))
        parts = parts.join(holders, ["anchor", "content"])
        found.append(parts.where("doc > first").select("doc", "version", "start", (F.col("start") + F.length("context")).alias("end")))
        parts = parts.where("doc = first").drop("first")
        sizes = materialize(parts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("content").alias("different")).where("different > 1"), "context-groups")
        small.append(parts.join(sizes.where(F.col("n") <= MOST_CONTEXTS), "anchor", "left_semi").select("anchor", "doc", "version", "start", "context"))
        large = parts.join(sizes.where(F.col("n") > MOST_CONTEXTS), "anchor", "left_semi").select(*parts.columns)
    return found, small


def _named(docs: DataFrame) -> DataFrame:
    """doc_id and text of every document, with ``doc`` (the id, NULL as ``NEVER``) and ``version``, which tells texts with the same id apart."""
    named = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(NEVER)).alias("doc"))
    repeated = materialize(named.groupBy("doc").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc"), "repeated-ids")
    # Ids are rarely repeated; 0 for all others keeps the many places below small.
    version = F.when(F.col("n").isNull(), F.lit(0)).otherwise(F.xxhash64("text")).cast("long")
    return named.join(repeated.withColumn("n", F.lit(2)), "doc", "left").select("doc_id", "text", "doc", version.alias("version"))


def find(texts: DataFrame) -> DataFrame:
    """Rows (doc, version, start, end): stretches of bytes to remove, which may overlap, from documents named by ``_named``."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_bytes=SLICE_BYTES):
                data, first = text_bytes(part["text"])
                start, end, anchor = contexts(data, first)
                content = span_hashes(exact_prefix_hashes(data), start, end)
                row = np.searchsorted(first, start, "right") - 1
                span = (start - first[row]) << 16 | (end - start)  # one number: there are very many places
                columns = [pa.array(x) for x in (span, anchor.view(np.int64), content.view(np.int64))]
                yield pa.record_batch([part["doc"].take(pa.array(row)), part["version"].take(pa.array(row)), *columns], ["doc", "version", "span", "anchor", "content"])

    places = texts.select("doc", "version", "text").mapInArrow(placed, "doc bigint, version bigint, span bigint, anchor bigint, content bigint")
    same = Window.partitionBy("anchor")
    shared = places.select("*", F.min("doc").over(same).alias("low"), F.max("doc").over(same).alias("high"), (F.min("content").over(same) < F.max("content").over(same)).alias("differ"))
    first = F.min("doc").over(Window.partitionBy("anchor", "content"))
    judged = shared.where("low < high").withColumn("copied", F.col("doc") > first).where("copied or differ")
    start = F.shiftright("span", 16)
    judged = materialize(judged.select("doc", "version", start.alias("start"), (start + F.col("span").bitwiseAND(0xFFFF)).alias("end"), "copied", F.when(~F.col("copied"), F.col("anchor")).alias("anchor")), "contexts")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_bytes=SLICE_BYTES):
                data, first = text_bytes(part["text"])
                raw, lists = data.tobytes(), part["places"]
                row = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy(zero_copy_only=False))
                start, end, anchor = (lists.flatten().field(k) for k in range(3))
                a, b = start.to_numpy() + first[row], end.to_numpy() + first[row]
                context = pa.array([raw[i:j] for i, j in zip(a.tolist(), b.tolist(), strict=True)], pa.binary())
                yield pa.record_batch([anchor, part["doc"].take(pa.array(row)), part["version"].take(pa.array(row)), start, context], ["anchor", "doc", "version", "start", "context"])

    def with_text(places: DataFrame) -> DataFrame:
        return texts.join(places.groupBy("doc", "version").agg(F.collect_set(F.struct("start", "end", "anchor")).alias("places")), ["doc", "version"])

    new = judged.where("not copied")
    large = materialize(new.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MOST_CONTEXTS).select("anchor"), "large-anchors")
    columns = "anchor bigint, doc bigint, version bigint, start bigint, context binary"
    found, small = _split_large(with_text(new.join(large, "anchor", "left_semi")).mapInArrow(cut_out, columns))
    small.append(with_text(new.join(large, "anchor", "left_anti")).mapInArrow(cut_out, columns))
    together = reduce(DataFrame.union, small).repartition("anchor").sortWithinPartitions("anchor")
    found.append(together.mapInArrow(_covered, "doc bigint, version bigint, start bigint, end bigint"))
    return reduce(DataFrame.union, [judged.where("copied").select("doc", "version", "start", "end"), *found])


def remove(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, kept (the remaining bytes), n_bytes, n_removed, n_spans and kept_sha256."""
    texts = _named(docs)
    spans = find(texts).groupBy("doc", "version").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_bytes=SLICE_BYTES):
                rows = []
                for text, spans in zip(part["text"].to_pylist(), part["spans"].to_pylist(), strict=True):
                    raw = (text or "").encode()
                    kept, n_spans, done = [], 0, 0
                    last = -1
                    for s in spans or []:
                        if s["start"] > last:
                            kept.append(raw[done if done else 0 : s["start"]])
                            n_spans += 1
                        last = max(last, s["end"])
                        done = last
                    kept = b"".join([*kept, raw[done:]])
                    rows.append((kept, len(raw), len(raw) - len(kept), n_spans, hashlib.sha256(kept).hexdigest()))
                types = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
                columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
                yield pa.record_batch([part["doc_id"], *columns], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    joined = texts.join(spans, ["doc", "version"], "left")
    out = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    return joined.select("doc_id", "text", "spans").mapInArrow(cut, out)
