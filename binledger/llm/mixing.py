"""Mixing sources to target weights.

Each source's documents, laid end to end, are packed into blocks of ``BLOCK_WORDS`` words.
The mix is a row of slots, cut into output shards. Every shard draws how many of its slots
go to each source from a multinomial over the target weights. A source's slots then take
its blocks in a pseudorandom order: each pass over the source is a new permutation of its
block numbers, and slots and blocks are joined by number. A draw never hits its weights
exactly, so the slots that a source draws beyond its quota go to sources that drew too few;
each source thus ends within half a block of its target.

Defined cases: a NULL source is a source of its own, last in order; documents without words
take part with size 0 and are never taken; repeated rows count as documents of their own; an
empty table gives an empty mix. The same input gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binledger.llm.native import number_copies, words
from binledger.session import materialize

BLOCK_WORDS = 128
#: Slots of an output shard: about eight million words.
SHARD_SLOTS = 65_536
#: No document is taken more often than this.
MOST_PASSES = 3
#: A stream of documents is numbered in parts of about this many rows, so that one source can fill many tasks.
PART_ROWS = 20_000
ROUNDS = 24


def permuted(i: Column, n: Column, key: Column) -> Column:
    """A pseudorandom permutation of 0 .. n-1, chosen by ``key``: swap-or-not rounds on any n."""

    def one_round(x: Column, k: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, k), n) - x, n)
        swap = F.xxhash64(key, k, F.greatest(x, partner)) < 0
        return F.when(swap, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), i, one_round)


def sized_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, copy (tells repeated ids apart), source, size, and start within its source."""
    sized = docs.select("doc_id", "source", "text").withColumn("size", F.size(words(F.col("text"))).cast("long"))
    sized = materialize(number_copies(sized, "copy").drop("text"), "sizes")
    parts = max(1, sized.count() // PART_ROWS)
    sized = sized.withColumn("part", F.pmod(F.xxhash64("doc_id", "copy"), F.lit(parts)))
    before = (F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words")).alias("before")
    parts_before = sized.groupBy("source", "part").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("s"), F.col("part").alias("p"), before
    )
    within = F.sum("size").over(Window.partitionBy("source", "part").orderBy("doc_id", "copy")) - F.col("size")
    return sized.withColumn("within", within).join(
        parts_before, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))
    ).select("doc_id", "copy", "source", "size", (F.col("before") + F.col("within")).alias("start"))


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, over the sources by name, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (F.pmod(place - 1, F.lit(3)) + 1).cast("double"))


def with_targets(sources: DataFrame) -> DataFrame:
    """Add ``target``: each source's share of all words by weight, at most ``MOST_PASSES`` times its size.

    What capped sources leave is shared again by weight among the rest. ``sources`` has one
    row per source, with source, source_size and weight.
    """
    cap = F.lit(MOST_PASSES) * F.col("source_size")
    everything = Window.partitionBy()
    by_cap = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    # The words per unit of weight once all sources that cap out earlier are full.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(earlier), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    return sources.withColumn("level", level).withColumn(
        "target", F.least(cap.cast("double"), F.max("level").over(everything) * F.col("weight"))
    ).drop("level")


def _running(c: str) -> Column:
    """The sum of ``c`` over the sources before this one."""
    return F.sum(c).over(Window.orderBy("number")) - F.col(c)


def _find(intervals: Column, x: Column) -> Column:
    """The one of some half-open intervals (structs with from, to) that holds ``x``."""
    return F.filter(intervals, lambda i: (i["from"] <= x) & (x < i["to"]))[0]


def _array_of(sources: DataFrame, start: Column, end: Column, *more: str) -> Column:
    """All sources' intervals as one array; there are few sources."""
    rows = sources.select(F.struct(start.alias("from"), end.alias("to"), "number", *more).alias("i"))
    return rows.agg(F.collect_list("i")).scalar()


def draw_slots(sources: DataFrame, seed: int = 0) -> DataFrame:
    """The mix as rows (shard, slot, number, block): which block of which source fills each slot.

    ``sources`` has number, source_size and target for each source; blocks are numbered from 0.
    """
    sources = sources.withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS)).withColumn(
        "quota", F.when(F.col("source_size") > 0, F.round(F.col("target") * F.col("blocks") / F.col("source_size"))).otherwise(0).cast("long")
    )
    sources = materialize(sources.withColumn("quota_before", _running("quota")), "quotas")
    slots = sources.agg(F.coalesce(F.sum("quota"), F.lit(0))).first()[0]
    point = F.pmod(F.xxhash64(F.lit(seed), F.col("slot")), F.lit(max(slots, 1)))  # uniform over all quotas
    quotas = _array_of(sources.where("quota > 0"), F.col("quota_before"), F.col("quota_before") + F.col("quota"))
    drawn = (
        sources.sparkSession.range(slots).withColumnRenamed("id", "slot")
        .withColumn("shard", F.floor(F.col("slot") / SHARD_SLOTS)).withColumn("quotas", quotas)
        .select("shard", "slot", _find(F.col("quotas"), point)["number"].alias("number"))
    )
    drawn = materialize(drawn, "draws")
    # The multinomial counts: how many slots of each shard a source has drawn.
    counts = drawn.groupBy("shard", "number").count()
    earlier = F.sum("count").over(Window.partitionBy("number").orderBy("shard")) - F.col("count")
    within = F.row_number().over(Window.partitionBy("shard", "number").orderBy("slot")) - 1
    placed = drawn.withColumn("within", within).join(
        counts.select("shard", "number", earlier.alias("earlier")), ["shard", "number"]
    ).withColumn("turn", F.col("earlier") + F.col("within"))
    got = sources.join(counts.groupBy("number").agg(F.sum("count").alias("drawn")), "number", "left").fillna(0, ["drawn"])
    got = got.withColumn("over", F.greatest(F.col("drawn") - F.col("quota"), F.lit(0)))
    got = got.withColumn("under", F.greatest(F.col("quota") - F.col("drawn"), F.lit(0)))
    got = materialize(got.withColumn("over_before", _running("over")).withColumn("under_before", _running("under")), "drawn")
    gaps = _array_of(got.where("under > 0"), F.col("under_before"), F.col("under_before") + F.col("under"), "drawn")
    surplus = F.col("over_before") + F.col("turn") - F.col("quota")
    moved = placed.join(got.select("number", "quota", "over_before"), "number").withColumn("gaps", gaps).withColumn(
        "gap", F.when(F.col("turn") >= F.col("quota"), _find(F.col("gaps"), surplus))
    ).select(
        "shard", "slot", F.coalesce("gap.number", "number").alias("number"),
        F.when(F.col("gap").isNull(), F.col("turn")).otherwise(F.col("gap.drawn") + surplus - F.col("gap.from")).alias("turn"),
    )
    turn, n = F.col("turn"), F.col("blocks")
    key = F.xxhash64(F.lit(seed), F.col("number"), F.floor(turn / n))  # a new order for each pass
    return moved.join(got.select("number", "blocks"), "number").select(
        "shard", "slot", "number", permuted(F.pmod(turn, n), n, key).alias("block")
    )


def plan_mix(docs: DataFrame, weights=cyclic_weights, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """(documents, pieces) of the mix.

    Documents: doc_id, copy, source, size, source_size, target. Pieces: shard, slot, doc_id, copy,
    first (a word of the document, from 0) and length, one row for each document in each slot.
    ``weights`` adds a ``weight`` column to a table of sources.
    """
    sized = materialize(sized_documents(docs), "placed")
    sources = with_targets(weights(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    sources = materialize(sources.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))), "sources")
    named = sources.select(F.col("source").alias("s"), "source_size", "target", "number")
    placed = sized.join(named, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    end = F.col("start") + F.col("size")
    blocks = F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))
    from_word = F.greatest(F.col("block") * BLOCK_WORDS, F.col("start"))
    packed = placed.where("size > 0").select("number", "doc_id", "copy", "start", "size", F.explode(blocks).alias("block")).select(
        "number", "block", "doc_id", "copy", (from_word - F.col("start")).alias("first"),
        (F.least((F.col("block") + 1) * BLOCK_WORDS, end) - from_word).alias("length"),
    )
    pieces = draw_slots(sources, seed).join(packed, ["number", "block"]).drop("number", "block")
    return placed.drop("start", "number"), pieces


def words_taken(docs: DataFrame, weights=cyclic_weights, seed: int = 0) -> DataFrame:
    """Per document: doc_id, size, source_size, target, and the words that the mix takes of it, repeats counted."""
    placed, pieces = plan_mix(docs, weights, seed)
    taken = pieces.groupBy(F.col("doc_id").alias("d"), F.col("copy").alias("c")).agg(F.sum("length").alias("taken"))
    return placed.join(taken, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("copy") == F.col("c")), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mix(docs: DataFrame, weights=cyclic_weights, seed: int = 0) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: each document's text is what the mix takes of it.

    Passages taken once come first, then those of the second and third pass on new lines.
    ``n_chars`` follows the new text. Documents of which nothing is taken are left out.
    """
    _, pieces = plan_mix(docs, weights, seed)
    times = pieces.groupBy("doc_id", "copy", "first", "length").agg(F.count(F.lit(1)).alias("times"))
    taken = times.groupBy(F.col("doc_id").alias("_d"), F.col("copy").alias("_c")).agg(
        F.sort_array(F.collect_list(F.struct("first", "length", "times"))).alias("_taken")
    )
    # Words keep the white space behind them, so that neighbouring pieces join to the original text.
    spaced = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")

    def one_pass(k: Column) -> Column:
        parts = F.filter("_taken", lambda p: p["times"] >= k)
        return F.array_join(F.transform(parts, lambda p: F.array_join(F.slice("_words", p["first"] + 1, p["length"]), "")), "")

    passes = F.transform(F.sequence(F.lit(1), F.array_max(F.transform("_taken", lambda p: p["times"]))), one_pass)
    mixed = number_copies(docs, "_copy").join(
        taken, F.col("doc_id").eqNullSafe(F.col("_d")) & (F.col("_copy") == F.col("_c"))
    ).withColumn("_words", spaced).withColumn("text", F.array_join(passes, "\n"))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)
