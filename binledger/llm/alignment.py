"""Alignment of two tokenizers over a corpus: which ids of one stand where ids of the other do.

1. The documents are shuffled by their full text, so each distinct text is encoded and aligned once,
   however many copies it has.
2. Both tokenizers split texts before a single blank between two visible characters, whatever stands
   around it. The stretches between such blanks are therefore encoded one by one, and a stretch that
   a batch of texts repeats only once.
3. Token ends of both sides, put together in order, cut a stretch into its links: between two
   neighbouring ends lie exactly one token of A and one of B. Ends that both sides share close a group.
4. A batch of texts keeps each id pair once, with the number of documents that hold it. Spark adds up
   these numbers over the corpus, and each batch gets back the totals of its own pairs only.
5. The measures of a text are joined to all documents that hold it.

Defined cases: texts that are NULL, empty, or that a tokenizer does not give back byte for byte have no
tokens, no links, and '' for ``groups_sha256``; rows with a NULL or repeated ``doc_id`` count as documents
of their own; very long texts are batches of their own; an empty table gives an empty result. Columns
other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binledger.llm.textbytes import blank_cuts, slices, text_bytes
from binledger.llm.token_bytes import ByteLevelTokenizer, Tokens, flat
from binledger.session import materialize

#: Text bytes of a batch that is aligned at a time.
BATCH_BYTES = 4_000_000
_ALIGNED = (
    "batch bigint, texts array<binary>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, digests array<string>, "
    "use_ends array<int>, used array<int>, times array<int>, link_ends array<int>, links array<int>, pairs array<bigint>, documents array<bigint>"
)
_MEASURES = "text_key binary, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


class TokenizerPair:
    """Encodes stretches of text, each starting with a blank, by both tokenizers.

    ``a`` is the JSON of a byte-level tokenizer, ``b`` a sentence-piece model that puts a blank before
    each text by itself.
    """

    def __init__(self, a: str, b: bytes):
        import sentencepiece

        self.a = ByteLevelTokenizer(a, plain=True)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_tokens = Tokens([
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else b"" if self.b.is_control(i) or self.b.is_unknown(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ])
        # Ids as they are written in groups: inside one side, and at its end.
        self.first_b = 2 * len(self.a.tokens.size)
        self.written = [f"{i}{sign}" for n, signs in ((self.first_b // 2, ",|"), (len(pieces), ",;")) for i in range(n) for sign in signs]

    def encode(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(ids by A, number of each stretch's, ids by B, number of each stretch's)."""
        b = self.b.encode([s[1:].decode() for s in stretches], num_threads=1) if stretches else []
        return *self.a.encode(stretches), *flat(b)


def _distinct(x: np.ndarray) -> np.ndarray:
    """The different values of ``x`` in order."""
    x = np.sort(x)
    return x[np.diff(x, prepend=-1) > 0]


class Links:
    """The links between the tokens of stretches, as ids and as text."""

    def __init__(self, pair: TokenizerPair, stretches: list[bytes]):
        a, n_a, b, n_b = pair.encode(stretches)
        text, size = np.frombuffer(b"".join(stretches), np.uint8), np.fromiter(map(len, stretches), np.int64, len(stretches))
        a, self.n_a, good_a = self._faithful(pair.a.tokens, a, n_a, text, size)
        b, self.n_b, good_b = self._faithful(pair.b_tokens, b, n_b, text, size)
        self.good = good_a & good_b
        keep_a, keep_b = np.repeat(self.good, self.n_a), np.repeat(self.good, self.n_b)
        a, b = a[keep_a], b[keep_b]
        self.n_a, self.n_b = np.where(self.good, self.n_a, 0), np.where(self.good, self.n_b, 0)
        a_ends, b_ends = np.cumsum(pair.a.tokens.size[a]), np.cumsum(pair.b_tokens.size[b])
        ends = _distinct(np.concatenate([a_ends, b_ends]))
        at_a, at_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        closed = (a_ends[at_a] == ends) & (b_ends[at_b] == ends)
        stretch = np.repeat(np.arange(len(stretches)), self.n_a)[at_a]
        self.pairs = a[at_a] << 32 | b[at_b]
        self.n_links = np.bincount(stretch, minlength=len(stretches))
        self.n_groups = np.bincount(stretch[closed], minlength=len(stretches))
        self.text = self._groups(pair, a, b, at_a[closed] + 1, at_b[closed] + 1)

    @staticmethod
    def _faithful(tokens: Tokens, ids: np.ndarray, count: np.ndarray, text: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, ids of each stretch, whether their bytes are the stretch); ids of others go."""
        owner = np.repeat(np.arange(len(count)), count)
        found = np.bincount(owner, tokens.size[ids], len(count)).astype(np.int64)
        good = found == size
        ids, owner = ids[good[owner]], owner[good[owner]]
        same = tokens.joined(ids) == text[np.repeat(good, size)]
        wrong = np.zeros(len(count), bool)
        wrong[np.repeat(np.arange(len(size))[good], size[good])[~same]] = True
        good &= ~wrong
        return ids[good[owner]], np.where(good, count, 0), good

    def _groups(self, pair: TokenizerPair, a: np.ndarray, b: np.ndarray, a_end: np.ndarray, b_end: np.ndarray) -> list[str]:
        """The groups of each stretch as text, each group ending in ';'."""
        item = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[a_end - 1] = last_b[b_end - 1] = 1
        # Each group's ids of A stand before those of B.
        item[np.arange(len(a)) + np.concatenate([[0], b_end])[np.cumsum(last_a) - last_a]] = 2 * a + last_a
        item[np.arange(len(b)) + a_end[np.cumsum(last_b) - last_b]] = pair.first_b + 2 * b + last_b
        items = list(map(pair.written.__getitem__, item.tolist()))
        size = self.n_a + self.n_b
        ends = np.cumsum(size)
        return ["".join(items[i:j]) for i, j in zip((ends - size).tolist(), ends.tolist(), strict=True)]


def _aligned_batch(pair: TokenizerPair, part: pa.RecordBatch) -> list:
    """One row of ``_ALIGNED`` without its number, for texts that each start with a blank."""
    data, starts = text_bytes(part["text"])
    cuts = blank_cuts(data, starts)
    stretches = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]
    ).dictionary_encode()
    code = stretches.indices.to_numpy()
    links = Links(pair, stretches.dictionary.to_pylist())
    first = np.searchsorted(cuts, starts)
    n, m = len(part), len(links.good)
    text = np.repeat(np.arange(n), np.diff(first))
    good = np.bincount(text, ~links.good[code], n) == 0
    totals = [np.where(good, np.bincount(text, x[code], n), 0).astype(np.int64) for x in (links.n_a, links.n_b, links.n_groups, links.n_links)]
    digests = [
        hashlib.sha256("".join(map(links.text.__getitem__, code[a:b].tolist()))[:-1].encode()).hexdigest() if g else ""
        for a, b, g in zip(first[:-1].tolist(), first[1:].tolist(), good.tolist(), strict=True)
    ]
    # Each text's different stretches, and how often it has them.
    uses, times = np.unique((text * m + code)[good[text]], return_counts=True)
    user, used = np.divmod(uses, m)
    # The different pairs of the batch, and in how many documents each is.
    pairs, link = np.unique(links.pairs, return_inverse=True)
    link_ends = np.cumsum(links.n_links)
    size = links.n_links[used]
    held = np.arange(size.sum()) + np.repeat(link_ends[used] - np.cumsum(size), size)
    held = _distinct(np.repeat(user, size) * len(pairs) + link[held])
    holder, held = np.divmod(held, max(1, len(pairs)))
    documents = np.bincount(held, part["copies"].to_numpy()[holder], len(pairs)).astype(np.int64)
    return [part["text_key"].to_pylist(), *totals, digests, np.searchsorted(user, np.arange(n), "right"), used, times, link_ends, link, pairs, documents]


def _measures(pair_totals: pa.Table, batch: dict) -> pa.Table:
    """The measures of a batch's texts, from the corpus totals of its pairs."""
    at = pair_totals["place"].to_numpy()
    total, best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    total[at], best[at] = pair_totals["total"].to_numpy(), pair_totals["best"].to_numpy()

    def by_text(value: np.ndarray) -> np.ndarray:
        """Sums of a value of each pair over all links of each text."""
        links = np.concatenate([[0], np.cumsum(value[batch["links"]])])
        ends = np.concatenate([[0], batch["link_ends"]])
        stretch = links[ends[1:]] - links[ends[:-1]]
        uses = np.concatenate([[0], np.cumsum(stretch[batch["used"]] * batch["times"])])
        ends = np.concatenate([[0], batch["use_ends"]])
        return uses[ends[1:]] - uses[ends[:-1]]

    columns = [batch["texts"], *[batch[c] for c in ("n_a", "n_b", "n_groups", "n_links")], by_text(best), by_text(total), batch["digests"]]
    names = [c.split()[0] for c in _MEASURES.split(", ")]
    return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.binary(), *[pa.int64()] * 6, pa.string()], strict=True)], names)


def align(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    Both tokenizers encode a blank and the text. ``n_best`` counts the links whose id pair is in as many
    documents as any other pair of its A id; ``count_sum`` adds up the documents of all links' pairs.
    Spark's driver reads both tokenizer files.
    """
    spark = docs.sparkSession
    with open(byte_level_path, encoding="utf-8") as f, open(piece_path, "rb") as g:
        models = spark.sparkContext.broadcast((f.read(), g.read()))  # a few MB, whatever the corpus

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = None
        schema = pa.schema([(c.split()[0], _ARROW[c.split()[1]]) for c in _ALIGNED.split(", ")])
        for rows in batches:
            for part in slices(rows, most_bytes=BATCH_BYTES):
                pair = pair or TokenizerPair(*models.value)
                number = int.from_bytes(hashlib.md5(b"".join(part["text_key"].to_pylist())).digest()[:8], "big", signed=True)
                yield pa.record_batch([pa.array([v], t.type) for v, t in zip([number, *_aligned_batch(pair, part)], schema, strict=True)], schema=schema)

    key = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    distinct = docs.where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    distinct = distinct.select(key.alias("text_key"), "copies", F.concat(F.lit(" "), "text").alias("text"))
    batches = materialize(distinct.mapInArrow(aligned, _ALIGNED), "aligned")

    held = batches.select("batch", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "p")).select("batch", "place", "p.*")
    totals = held.groupBy("pairs").agg(F.sum("documents").alias("total"))
    # One row for each B id beside an A id: never more than B's vocabulary.
    highest = F.max("total").over(Window.partitionBy(F.shiftright("pairs", 32)))
    totals = totals.withColumn("best", (F.col("total") == highest).cast("int"))
    back = held.join(totals, "pairs").select(F.col("batch").alias("owner"), "place", "total", "best")

    def measured(left: pa.Table, right: pa.Table) -> pa.Table:
        batch = {c: left[c][0].values for c in left.column_names if c not in ("batch", "texts", "digests")}
        return _measures(right, {c: v.to_numpy() for c, v in batch.items()} | {c: left[c][0].values for c in ("texts", "digests")})

    texts = batches.drop("pairs", "documents").groupBy("batch").cogroup(back.groupBy("owner")).applyInArrow(measured, _MEASURES)
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return docs.select("doc_id", key.alias("text_key")).join(texts, "text_key", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )


_ARROW = {
    "bigint": pa.int64(), "array<binary>": pa.list_(pa.binary()), "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()), "array<int>": pa.list_(pa.int32()),
}
