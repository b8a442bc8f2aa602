"""License scans: known phrases, and an exact set-similarity join with license notices.

Phrases are found wherever their words stand consecutively. Notices are found by containment:
a block of text matches if it holds at least ``LEAST_SHARED`` of a notice's distinct tokens, which
are pairs of neighbouring words, so that scattered words make no notice. A block is at most four
times as long as the notice. The join orders tokens from rare to frequent in the whole corpus. A
match must share a token among the rarest ones of both sides (prefix filter), the block must hold
enough known tokens (length filter), and enough must remain behind the shared token (positional
filter). Only matches that pass all three are compared in full; none that meets the threshold is lost.

Defined cases: a NULL text is empty; texts without words get zero counts and no labels; repeated
rows are scanned alike, each on its own; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binledger.llm.native import let
from binledger.llm.notices import NOTICES
from binledger.session import materialize

#: Label of each phrase, given by its words.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: The part of a notice's word pairs that a block must hold. Notices name their owners, versions and products differently.
LEAST_SHARED = 0.8
#: Words of the shortest block; notices up to this length are looked for in the same blocks.
SHORTEST = 8

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_GAP, _LETTER = f"[{_SEPARATORS}]+", f"[^{_SEPARATORS}]"


def _phrase_pattern(phrases: list[str]) -> str:
    """A phrase's whole words with anything but words between them; ASCII letters in either case."""
    return f"(?i)(?<!{_LETTER})(?:{'|'.join(_GAP.join(p.split()) for p in phrases)})(?!{_LETTER})"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _GAP), "")


def _pairs(words: Column) -> Column:
    """Each word with the one behind it; the last word stands alone."""
    return F.transform(words, lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1)))


def _notice_words(text: str) -> list[str]:
    return re.findall(f"{_LETTER}+", text.lower())


def phrase_places(text: Column, n_words: Column) -> Column:
    """A struct of n_base, first_word, last_word and base_labels (an array) for one text."""
    every = _phrase_pattern(list(PHRASES))
    labels = F.array_compact(F.array(*[F.when(text.rlike(_phrase_pattern([p])), F.lit(label)) for p, label in PHRASES.items()]))
    before_first = F.split(text, every, 2)[0]
    before_last = F.regexp_extract(text, f"(?s)^(.*){every}", 1)

    def found(n: Column, first: Column, last: Column, names: Column) -> Column:
        return F.struct(
            n.cast("long").alias("n_base"), first.cast("long").alias("first_word"),
            last.cast("long").alias("last_word"), names.cast("array<string>").alias("base_labels"),
        )

    none = F.lit(None)
    return F.when(
        text.rlike(every),
        found(F.regexp_count(text, F.lit(every)), F.size(_words(before_first)), F.size(_words(before_last)), F.array_sort(labels)),
    ).otherwise(found(F.lit(0), none, none, F.array()))


def pair_order(docs: DataFrame, known: list[str]) -> list[str]:
    """The ``known`` word pairs from rare to frequent, by the number of documents that hold them."""
    held = let(_words(F.lower("text")), lambda w: F.array_intersect(_pairs(w), F.lit(known)))
    found = {r["w"]: r["count"] for r in docs.select(F.explode(held).alias("w")).groupBy("w").count().collect()}
    return sorted(known, key=lambda w: (found.get(w, 0), w))


def scan(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, least_shared: float = LEAST_SHARED) -> DataFrame:
    """Per document: doc_id, n_words, the phrase measures, and ``matches``.

    ``matches`` has a struct of label, first_word, last_word (of the block, from 0) and shared (the part of the notice's word
    pairs found) for every block of text that meets the threshold, however many. Blocks are overlapping windows, so long that
    every stretch of a notice's length lies inside one.
    """
    spark = docs.sparkSession
    sets = []
    for label, text in notices:
        words = _notice_words(text)
        pairs = {f"{a} {b}" for a, b in zip(words, words[1:], strict=False)}
        sets.append((label, pairs, max(SHORTEST, 2 ** math.ceil(math.log2(len(words)))), math.ceil(least_shared * len(pairs))))
    order = pair_order(docs, sorted(set().union(*[pairs for _, pairs, _, _ in sets])))
    rank = {w: i for i, w in enumerate(order)}
    rare, rows = set(), []
    for i, (label, pairs, stride, needed) in enumerate(sets):
        ranks = sorted(rank[w] for w in pairs)
        for place, r in enumerate(ranks[: len(ranks) - needed + 1]):
            rare.add(order[r])
            rows.append((stride, r, place, i, label, ranks, needed))
    prefixes = spark.createDataFrame(rows, "stride int, rank int, place int, notice int, label string, ranks array<int>, needed int")
    text = F.coalesce(F.col("text"), F.lit(""))

    def blocks(pairs: Column, stride: int) -> Column:
        """The ranks of the known pairs in each block for notices of up to ``stride`` words, where there are enough."""
        mine = [(words, needed) for _, words, length, needed in sets if length == stride]
        known, least = F.lit(sorted(set().union(*[words for words, _ in mine]))), min(needed for _, needed in mine)
        starts = F.sequence(F.lit(0), F.floor(F.greatest(F.size(pairs) - 1, F.lit(0)) / stride).cast("int"))
        held = F.transform(
            starts,
            lambda i: F.struct(
                F.lit(stride).alias("stride"), i.alias("block"), F.lit(least).alias("least"), F.array_intersect(F.slice(pairs, i * stride + 1, 2 * stride), known).alias("held")
            ),
        )
        return F.filter(held, lambda b: F.size(b["held"]) >= least)

    strides = sorted({stride for _, _, stride, _ in sets})

    def all_blocks(words: Column) -> Column:
        return let(_pairs(words), lambda p: F.when(F.arrays_overlap(p, F.lit(sorted(rare))), F.concat(*[blocks(p, n) for n in strides])))

    both = let(_words(F.lower(text)), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), all_blocks(w).alias("blocks")))
    scanned = docs.select("doc_id", text.alias("text"), both.alias("b")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "b.*", phrase_places(F.col("text"), F.col("b.n_words")).alias("p")
    )
    scanned = materialize(scanned.select("row", "doc_id", "n_words", "p.*", "blocks"), "licenses")

    ranked = F.sort_array(F.transform("held", lambda t: F.array_position(F.lit(order), t).cast("int") - 1))
    each = scanned.select("row", "n_words", F.inline("blocks")).withColumn("held", ranked)
    probes = each.select("row", "n_words", "stride", "block", "held", F.posexplode(F.slice("held", 1, F.size("held") - F.col("least") + 1)).alias("at", "rank"))
    behind = F.least(F.size("ranks") - F.col("place"), F.size("held") - F.col("at"))
    before = F.least("place", "at")
    shared = F.size(F.array_intersect("held", "ranks"))
    start = F.col("block") * F.col("stride")
    match = F.struct(
        "label", start.alias("first_word"), F.least(start + 2 * F.col("stride"), F.col("n_words") - 1).cast("int").alias("last_word"), (shared / F.size("ranks")).alias("shared")
    )
    pairs = (
        probes.join(F.broadcast(prefixes), ["stride", "rank"])  # a few rows for each notice
        .where((F.size("held") >= F.col("needed")) & (before + behind >= F.col("needed")))
        .where(shared >= F.col("needed"))
        .select("row", match.alias("match"))
    )
    matches = pairs.groupBy("row").agg(F.array_sort(F.collect_set("match")).alias("matches"))
    none = F.array().cast(matches.schema["matches"].dataType)
    return scanned.drop("blocks").join(matches, "row", "left").withColumn("matches", F.coalesce("matches", none)).drop("row")
