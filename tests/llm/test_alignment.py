"""Tokenizer alignment against a plain version that aligns whole texts one by one."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

from helpers import DOCS, odd_rows
from pyspark.sql import functions as F

from binledger.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def plain_alignment(texts):
    """The measures of each text, with whole texts encoded and all pairs of tokens compared by their places."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    byte_of = {}
    for n, c in enumerate([*range(33, 127), *range(161, 173), *range(174, 256)]):
        byte_of[chr(c)] = c
    for n, c in enumerate(x for x in range(256) if chr(x) not in byte_of):
        byte_of[chr(256 + n)] = c

    def spans(ids, token_bytes, whole):
        ends, data = [], b""
        for i in ids:
            data += token_bytes(i)
            ends.append(len(data))
        return None if data != whole else list(zip([0, *ends], ends, ids))

    found = []
    for text in texts:
        whole = f" {text or ''}".encode()
        left = spans(a.encode(whole.decode(), add_special_tokens=False).ids, lambda i: bytes(byte_of[c] for c in a.id_to_token(i)), whole)
        right = spans(b.encode(text or ""), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode(), whole)
        if not text or left is None or right is None:
            found.append(None)
            continue
        links, j = [], 0
        for start, end, x in left:
            while right[j][1] <= start:
                j += 1
            k = j
            while k < len(right) and right[k][0] < end:
                links.append((x, right[k][2]))
                k += 1
        cuts = sorted({e for _, e, _ in left} & {e for _, e, _ in right})
        groups = [
            ",".join(str(x) for s, e, x in left if low < e <= high) + "|" + ",".join(str(y) for s, e, y in right if low < e <= high)
            for low, high in zip([0, *cuts], cuts)
        ]
        found.append((len(left), len(right), len(cuts), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    count = Counter(p for f in found if f for p in set(f[3]))
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    return [
        (*f[:3], len(f[3]), sum(count[p] == highest[p[0]] for p in f[3]), sum(count[p] for p in f[3]), f[4]) if f else (0, 0, 0, 0, 0, 0, "")
        for f in found
    ]


def odd_texts(n):
    rnd = random.Random(4)
    parts = ["a", "the", "ing", "Ünï", "é ", " ", "  ", "\n", "\t", "'s", "12", ".", "—", "　", "▁", "<s>", "<|endoftext|>", "<0x41>", "\x00", "☃", "word ", " of", "\U0001f600"]
    return ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 25))) for _ in range(n)]


def test_equals_alignment_of_whole_texts(spark, monkeypatch):
    rows = [r for r in odd_rows() if len(r[1] or "") < 50_000]
    rows += [(100 + i, t, "en", "s", 1) for i, t in enumerate(odd_texts(300))] + [(500 + i, rows[7][1], "en", "s", 1) for i in range(50)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("batch", F.lit("mine")).withColumn("copies", F.lit(9))
    want = Counter((r[0], *m) for r, m in zip(rows, plain_alignment([r[1] for r in rows]), strict=True))
    for size in (alignment.BATCH_BYTES, 500):  # one batch a task, and many
        monkeypatch.setattr(alignment, "BATCH_BYTES", size)
        got = alignment.align(docs, *FILES)
        assert Counter(tuple(r) for r in got.select("doc_id", *MEASURES).collect()) == want


def test_long_text_and_empty_table(spark):
    rows = [(1, "every word of this very long text is the same " * 40_000), (2, "every"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in alignment.align(docs, *FILES).collect()}
    assert got[1].n_groups >= 400_000 and got[1].count_sum > got[1].n_links and got[2].n_links == 1 and got[3].groups_sha256 == ""
    assert alignment.align(docs.limit(0), *FILES).count() == 0
