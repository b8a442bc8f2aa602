"""Quality rules: plain text measures, and likeness to trusted documents.

Every document gets the mean log-likelihood ratio of its hashed word unigrams and
bigrams between two multinomials: one of trusted documents, one of the whole corpus.
Text unlike anything trusted scores far below zero.

Defined cases: a NULL or blank text has no words and fails; repeated rows are judged
alike, each on its own; an empty table gives an empty result; without any trusted
document every ratio is zero, so that only the plain measures decide.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binledger.llm.native import let, total, words

#: Hash buckets of the n-gram multinomials.
BUCKETS = 10_000
#: At most so many trusted documents are used to fit the target multinomial.
TRUSTED_DOCUMENTS = 20_000
#: Documents whose mean ratio (nats per n-gram) is below this go.
LEAST_RATIO = -0.1
#: A bucket's count in either multinomial starts from this.
PRIOR = 1.0
WINDOW = 8


def _joined(parts: Column, step: int) -> Column:
    """A hash of each part together with the one ``step`` places on."""
    return F.transform(parts, lambda x, i: F.xxhash64(x, F.get(parts, i + step)))


def _bucket(*words_of_gram: Column) -> Column:
    return F.pmod(F.xxhash64(*words_of_gram), F.lit(BUCKETS)).cast("int")


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows (given by their hashes, in order) that occur twice or more."""

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, k: F.least(F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
        return total(steps)

    def twice(by_hash: Column) -> Column:
        def same(x: Column, k: Column) -> Column:
            return F.coalesce(F.get(by_hash, k)["h"] == x["h"], F.lit(False))

        found = F.filter(by_hash, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return let(F.sort_array(F.transform(found, lambda x: x["i"])), covered)

    by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
        let(by_hash, twice)
    )


def measures(text: Column, ratios: Column) -> Column:
    """A struct of one text's measures; ``ratios`` holds the log ratio of each hash bucket."""

    def repeats(w: Column, fours: Column) -> Column:
        # Windows of eight words can only repeat where windows of four do.
        eights = F.slice(_joined(fours, 4), 1, F.greatest(F.size(w) - (WINDOW - 1), F.lit(0)))
        return F.when(F.size(F.array_distinct(fours)) == F.size(fours), F.lit(0).cast("long")).otherwise(
            let(eights, _repeated_words)
        )

    def ratio(w: Column, pairs: Column) -> Column:
        def mean(r: Column) -> Column:
            ones = F.aggregate(w, F.lit(0.0), lambda so_far, x: so_far + F.get(r, _bucket(x)))
            inner = F.slice(pairs, 1, F.greatest(F.size(w) - 1, F.lit(0)))  # the last word starts no bigram
            both = F.aggregate(inner, ones, lambda so_far, h: so_far + F.get(r, F.pmod(h, F.lit(BUCKETS)).cast("int")))
            return both / F.greatest(2 * F.size(w) - 1, F.lit(1))

        return let(ratios, mean)

    def measured(w: Column, pairs: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            let(_joined(pairs, 2), lambda fours: repeats(w, fours)).alias("n_repeat_words"),
            ratio(w, pairs).alias("ratio"),
        )

    return let(words(text), lambda w: let(_joined(w, 1), lambda pairs: measured(w, pairs)))


def bucket_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """log P(bucket | trusted) - log P(bucket | corpus) for each of the ``BUCKETS`` buckets.

    ``trusted`` has the ``doc_id`` of trusted documents. The corpus side counts all documents.
    """
    known = (
        trusted.select(F.col("doc_id").alias("_trusted")).where("_trusted IS NOT NULL").distinct()
        .orderBy(F.xxhash64("_trusted"), "_trusted").limit(TRUSTED_DOCUMENTS)
    )
    following = F.arrays_zip(F.col("w").alias("first"), F.slice("w", 2, F.greatest(F.size("w"), F.lit(1))).alias("second"))
    counts = (
        docs.select("doc_id", words(F.col("text")).alias("w"))
        .join(F.broadcast(known), F.col("doc_id") == F.col("_trusted"), "left")
        .select(F.col("_trusted").isNotNull().cast("long").alias("t"), F.explode(following).alias("g"))
        .select("t", F.explode(F.array(_bucket("g.first"), F.when(F.col("g.second").isNotNull(), _bucket("g.first", "g.second")))).alias("bucket"))
        .where("bucket IS NOT NULL")
        .groupBy("bucket").agg(F.sum("t").alias("t"), F.count(F.lit(1)).alias("n"))
    )
    found = {r["bucket"]: (r["t"], r["n"]) for r in counts.collect()}  # one row per bucket at most
    in_trusted, in_corpus = (sum(x[k] for x in found.values()) + PRIOR * BUCKETS for k in (0, 1))
    if not any(t for t, _ in found.values()):
        return [0.0] * BUCKETS
    pairs = (found.get(b, (0, 0)) for b in range(BUCKETS))
    return [math.log((t + PRIOR) / in_trusted) - math.log((n + PRIOR) / in_corpus) for t, n in pairs]


def judged(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``_quality`` of all measures and the verdict ``kept``."""
    ratios = F.split(F.lit(",".join(map(repr, bucket_ratios(docs, trusted)))), ",").cast("array<double>")
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
        return F.struct(
            m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            m["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"),
            (~failed & (m["ratio"] >= LEAST_RATIO)).alias("kept"), m["ratio"].alias("ratio"),
        )

    return docs.withColumn("_quality", let(measures(F.col("text"), ratios), verdict))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Documents that people marked as good."""
    return labels.where("quality = 1").select("doc_id")


def keep_good(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return judged(docs, trusted).where("_quality.kept").select(*docs.columns)
