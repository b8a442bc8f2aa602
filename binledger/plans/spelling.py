"""Closest stored names for names that are not stored, by edit distance.

Two texts within d edits agree in a whole part when one of them is cut into d + 1 parts, and the part has moved by at
most d places. Names are therefore looked up by their parts, first for small d. Only names farther than the largest d
from every stored name meet them all, length by length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binledger.functions.text import clean_text
from binledger.session import materialize

#: Edit distances that are looked up by parts, one after the other.
DISTANCES = (1, 3)


def _part(size: str, n: int) -> tuple[F.Column, F.Column]:
    """(start, length) of part ``i`` of a text of length ``size`` in ``n`` parts."""
    start = F.expr(f"cast(i * {size} div {n} as int)")
    return start, F.expr(f"cast((i + 1) * {size} div {n} as int)") - start


def _candidates(names: DataFrame, stored: DataFrame, d: int) -> DataFrame:
    """Pairs (name, found) that may be within ``d`` edits: all that are, and few others."""
    numbers = F.sequence(F.lit(0), F.lit(d))
    start, size = _part("size", d + 1)
    parts = stored.select("found", F.length("found").alias("size"), F.explode(numbers).alias("i")).select("found", "size", "i", F.col("found").substr(start + 1, size).alias("part"))
    own = F.length("name")
    looked = names.select("name", F.explode(F.sequence(F.greatest(own - d, F.lit(0)), own + d)).alias("size"), F.explode(numbers).alias("i"))
    looked = looked.withColumns({"start": start, "n": size})
    moved = F.explode(F.sequence(F.greatest(F.col("start") - d, F.lit(0)), F.greatest(F.least(F.col("start") + d, own - F.col("n")), F.lit(0))))
    looked = looked.select("name", "size", "i", "n", moved.alias("at")).select("name", "size", "i", F.col("name").substr(F.col("at") + 1, F.col("n")).alias("part"))
    return looked.distinct().join(parts, ["size", "i", "part"]).select("name", "found").distinct()


def nearest_names(names: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored name closest to each name: (name, found, distance); on ties the one with the lowest ``rank``.

    ``names`` has distinct values of ``name``, ``stored`` of ``found``, each with its rank.
    """

    def closest(pairs: DataFrame) -> DataFrame:
        best = F.min(F.struct(F.levenshtein("name", "found").alias("distance"), "rank", "found"))
        return pairs.join(stored, "found").groupBy("name").agg(best.alias("b")).select("name", "b.found", "b.distance")

    left, done = names.select("name"), []
    for d in DISTANCES:
        near = materialize(closest(_candidates(left, stored, d)).where(F.col("distance") <= d), "near-names")
        done.append(near)
        left = left.join(near, "name", "left_anti")
    lengths = stored.groupBy(F.length("found").alias("size")).agg(F.collect_set(F.lit(1)).alias("x"))
    sizes = [r["size"] for r in lengths.select("size").collect()]  # a number for each length of a name
    far = left.withColumn("size", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")))
    pairs = far.join(stored.select("found", F.length("found").alias("size")), "size").select("name", "found")
    return reduce(DataFrame.unionByName, [*done, closest(pairs)])


def category_suggestions(upload_rows: DataFrame, categories: DataFrame) -> DataFrame:
    """The closest stored category for every category text in uploads that names none, case and outer white space aside."""
    key = F.lower(clean_text("category"))
    typed = upload_rows.dropDuplicates(["upload_id", "row_number"]).groupBy(key.alias("name")).agg(F.count(F.lit(1)).alias("records")).where("name <> ''")
    stored = categories.groupBy(F.lower(clean_text("category_name")).alias("found")).agg(
        F.min("category_id").alias("rank"), F.min_by("category_name", "category_id").alias("category_name")
    )
    unknown = materialize(typed.join(stored, F.col("name") == F.col("found"), "left_anti"), "unknown-categories")
    return unknown.join(nearest_names(unknown, stored), "name").join(stored, "found").select(
        F.col("name").alias("category_key"), "records", F.col("rank").alias("category_id"), "category_name", "distance"
    )
