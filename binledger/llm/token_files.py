"""Token ids in fixed-width bit packing.

Every id takes the fewest bits that hold the largest id of the vocabulary. 64 ids fill a whole
number of 64-bit words, a block; the block that holds id ``i`` starts at word ``i // 64 * bits``.
NumPy packs and unpacks whole blocks at once, and any span of ids can be read by itself.

The files are Parquet: each record is a pack of consecutive documents, so Spark's writer commits
them on any store, and a lost task is simply written again. Columns: shard, first (ids of the
shard before this pack), doc_ids, ends (ids of the pack up to each document's end), bits, ids.

Defined cases: a NULL or empty text has only the end id; documents are in ascending ``doc_id``
order, NULL first, and rows with the same id by text; an empty table gives no packs.
"""

from __future__ import annotations

import os
import sys
import zlib
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from binledger.llm.textbytes import blank_cuts, exact_prefix_hashes, slices, span_hashes, text_bytes
from binledger.llm.token_bytes import ByteLevelTokenizer

BLOCK = 64
#: Bytes that a worker's memory of stretches may take.
REMEMBERED = 64_000_000
#: Text bytes that are encoded at a time.
SLICE_BYTES = 4_000_000
PACKS = "shard int, first bigint, doc_ids array<bigint>, ends array<bigint>, bits int, ids binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as a bit stream, the last block filled with zeros."""
    rows = np.zeros((-(-len(ids) // BLOCK), BLOCK), np.uint64)
    rows.ravel()[: len(ids)] = ids
    out = np.zeros((len(rows), bits), "<u8")
    for k in range(BLOCK):
        word, shift = divmod(k * bits, 64)
        out[:, word] |= rows[:, k] << np.uint64(shift)
        if shift + bits > 64:
            out[:, word + 1] |= rows[:, k] >> np.uint64(64 - shift)
    return out.tobytes()


def unpack(stream: bytes | pa.Buffer, bits: int, start: int, end: int) -> np.ndarray:
    """The ids from ``start`` to before ``end``; only their blocks are read."""
    first, last = start // BLOCK, -(-end // BLOCK)
    rows = np.frombuffer(stream, "<u8", (last - first) * bits, first * bits * 8).reshape(-1, bits)
    out = np.empty((len(rows), BLOCK), "<u4")
    mask = np.uint64(2**bits - 1)
    for k in range(BLOCK):
        word, shift = divmod(k * bits, 64)
        x = rows[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            x = x | rows[:, word + 1] << np.uint64(64 - shift)
        out[:, k] = x & mask
    return out.ravel()[start - first * BLOCK : end - first * BLOCK]


class Encoder:
    """Encodes whole texts, each distinct stretch between single blanks of a slice of texts only once.

    Stretches seen before are remembered with their ids, by 64-bit hashes, in up to ``REMEMBERED`` bytes. The ids of a
    slice must give back its text, so a hash that two stretches share is noticed. Common words come early, so a full memory
    holds most of them; it starts afresh when most stretches of a slice are unknown to it.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = ByteLevelTokenizer(tokenizer_json)
        self.forget()

    def forget(self) -> None:
        """Start with no known stretches: their hashes in order, where each one's ids start and how many, and all ids."""
        self.names, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    @property
    def taken(self) -> int:
        """Bytes of the memory."""
        return sum(x.nbytes for x in (self.names, self.starts, self.sizes, self.ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, number of ids of each text)."""
        data, starts = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(starts) - 1, np.int64)
        cuts, raw = blank_cuts(data, starts), data.tobytes()
        names, first, code = np.unique(span_hashes(exact_prefix_hashes(data), cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
        place = np.searchsorted(self.names, names)
        known = np.zeros(len(names), bool)
        inside = place < len(self.names)
        known[inside] = self.names[place[inside]] == names[inside]
        new = [raw[a:b] for a, b in zip(cuts[first[~known]].tolist(), cuts[first[~known] + 1].tolist(), strict=True)]
        found, count = self.tokenizer.encode(new)
        start, size = np.empty(len(names), np.int64), np.empty(len(names), np.int32)
        start[known], size[known] = self.starts[place[known]], self.sizes[place[known]]
        start[~known], size[~known] = len(self.ids) + np.cumsum(count) - count, count
        all_ids = np.concatenate([self.ids, found.astype(np.uint32)])
        each = size[code]
        ends = np.concatenate([[0], np.cumsum(each)])
        ids = all_ids[np.arange(ends[-1]) + np.repeat(start[code] - ends[:-1], each)]
        if not np.array_equal(self.tokenizer.tokens.joined(ids), data):
            self.forget()
            ids, each = self.tokenizer.encode([raw[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)])
            ends = np.concatenate([[0], np.cumsum(each)])
        elif self.taken + 20 * len(new) + found.nbytes // 2 <= REMEMBERED:
            at = place[~known]
            self.names, self.starts, self.sizes = (np.insert(old, at, x[~known]) for old, x in ((self.names, names), (self.starts, start), (self.sizes, size)))
            self.ids = all_ids
        elif 2 * len(new) > len(names):
            self.forget()
        return ids.astype(np.uint32, copy=False), np.diff(ends[np.searchsorted(cuts, starts)])


def worker_encoder(tokenizer_json: str) -> Encoder:
    """The encoder of this Python process; Spark gives one process many tasks, and they share what it knows."""
    kept = sys.modules.setdefault("_token_encoder", ModuleType("_token_encoder"))
    if getattr(kept, "source", None) != tokenizer_json:
        kept.source, kept.encoder = tokenizer_json, Encoder(tokenizer_json)
    return kept.encoder


def write(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode every text, append ``end_id`` to each, and write the packs to the new folder ``path``.

    ``tokenizer_path`` is a file of the tokenizers library; Spark's driver reads it.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    from tokenizers import Tokenizer

    largest = max(end_id, Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True) - 1)
    bits = max(1, largest.bit_length())
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a few MB, whatever the corpus

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = worker_encoder(shared.value), 0
        for batch in batches:
            for part in slices(batch, most_bytes=SLICE_BYTES):
                ids, sizes = encoder.encode(part["text"])
                ends = np.cumsum(sizes + 1)
                whole = np.full(ends[-1], end_id, np.uint32)
                inner = np.ones(len(whole), bool)
                inner[ends - 1] = False
                whole[inner] = ids
                columns = [[TaskContext.get().partitionId()], [first], [part["doc_id"].to_pylist()], [ends], [bits], [pack(whole, bits)]]
                types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["shard", "first", "doc_ids", "ends", "bits", "ids"])
                first += len(whole)

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text").asc()]
    in_order = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    in_order.mapInArrow(packs, PACKS).write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files in ``path``: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):  # a pack at a time
                shard, first, doc_ids, pack_ends, bits, ids = (column[k] for column in batch.columns)
                ends = pack_ends.values.to_numpy()
                starts = np.concatenate([[0], ends[:-1]])
                whole = memoryview(unpack(ids.as_buffer(), bits.as_py(), 0, int(ends[-1]))).cast("B")
                sums = [zlib.crc32(whole[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.record_batch(
                    [doc_ids.values, pa.array(np.full(len(ends), shard.as_py(), np.int32)), pa.array(starts + first.as_py()), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["doc_id", "shard", "start", "n_tokens", "ids_crc32"],
                )

    packs = spark.read.schema(PACKS).parquet(path)
    docs = packs.mapInArrow(documents, "doc_id bigint, shard int, start bigint, n_tokens bigint, ids_crc32 bigint")
    sizes = packs.groupBy("shard").agg(F.sum(F.element_at("ends", -1)).alias("n"))
    before = sizes.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))  # a row per file
    return docs.join(before, "shard").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
