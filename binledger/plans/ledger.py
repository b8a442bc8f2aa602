"""Jobs over the append-only audit ledger.

The ledger may hold exact repeats of a transaction (redelivered rows), rows
back-dated so that time order disagrees with id order, odd types such as
'adjust', and lot ids unknown to the lots table. Every job here first keeps
one row per ``transaction_id`` (repeats are identical) and orders a lot's
history by ``(transaction_datetime, transaction_id)``.

Per-lot "last row of a kind" questions are answered with ``max_by``
aggregates, which Spark computes partially on every task before the
shuffle, so a bin with a huge history never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binledger.operators.ordered import last_before, order_value

_ORDER = ["transaction_datetime", "transaction_id"]
_PLACE_TYPES = ("add", "move")
_END_TYPES = ("deplete", "delete")
_STAY_TYPES = ("add", "move", "deplete", "delete")


def dedupe_ledger(ledger: DataFrame) -> DataFrame:
    """One row per transaction_id; nothing else is dropped or changed."""
    return ledger.dropDuplicates(["transaction_id"])


def merge_increment(stored: DataFrame, increment: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Stored rows unchanged plus increment rows whose key is not stored yet.

    Merging the same increment again adds nothing, so a rerun after a failure
    is harmless.
    """
    stored = stored.dropDuplicates([key])
    fresh = increment.dropDuplicates([key]).join(stored.select(key), key, "left_anti")
    return stored.unionByName(fresh)


def merge_ledger_increment(ledger: DataFrame, cutoff: str) -> DataFrame:
    """Split the ledger at ``cutoff`` into stored rows and a redelivered increment, then merge."""
    ts = F.col("transaction_datetime")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    return merge_increment(ledger.where(ts < cut), ledger.where(ts >= cut))


def _order_struct() -> F.Column:
    return F.struct(F.col("transaction_datetime"), F.col("transaction_id"))


def rebuild_state(ledger: DataFrame) -> DataFrame:
    """Status and location of each lot from its ledger rows alone.

    Status follows the last 'deplete' or 'delete' row, else 'active';
    location is the destination of the last 'add' or 'move' row.
    """
    t = F.col("transaction_type")
    order = _order_struct()
    agg = dedupe_ledger(ledger).groupBy("inventory_lot_id").agg(
        F.max_by(t, F.when(t.isin(*_END_TYPES), order)).alias("_end"),
        F.max_by(F.col("to_location_id"), F.when(t.isin(*_PLACE_TYPES), order)).alias("location_id"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("transaction_datetime").alias("first_at"),
        F.max("transaction_datetime").alias("last_at"),
    )
    status = (
        F.when(F.col("_end") == "deplete", F.lit("depleted"))
        .when(F.col("_end") == "delete", F.lit("deleted"))
        .otherwise(F.lit("active"))
    )
    return agg.select(
        "inventory_lot_id",
        status.alias("status"),
        "location_id",
        "row_count",
        "first_at",
        "last_at",
    )


def rebuild_lots_from_ledger(ledger: DataFrame) -> DataFrame:
    return rebuild_state(ledger)


def lots_as_of(ledger: DataFrame, as_of: str) -> DataFrame:
    """Each lot's status and location from the ledger rows at or before ``as_of``."""
    cut = F.lit(as_of).cast("timestamp_ntz")
    past = ledger.where(F.col("transaction_datetime") <= cut)
    return rebuild_state(past).select("inventory_lot_id", "status", "location_id")


def ledger_lot_reconciliation(lots: DataFrame, ledger: DataFrame) -> DataFrame:
    """Lots whose stored state disagrees with the ledger, and either side without the other."""
    rebuilt = rebuild_state(ledger).select(
        F.col("inventory_lot_id").alias("_lot"),
        F.col("status").alias("_l_status"),
        F.col("location_id").alias("_l_loc"),
    )
    stored = lots.select(
        F.col("inventory_lot_id").alias("_sid"),
        F.col("status").alias("_s_status"),
        F.col("current_location_id").alias("_s_loc"),
    )
    j = stored.join(rebuilt, stored["_sid"] == rebuilt["_lot"], "full_outer")
    both = F.col("_sid").isNotNull() & F.col("_lot").isNotNull()

    def issue(name: str, cond: F.Column, stored_v: F.Column, ledger_v: F.Column) -> F.Column:
        return F.when(
            cond,
            F.struct(
                F.lit(name).alias("issue"),
                stored_v.cast("string").alias("stored_value"),
                ledger_v.cast("string").alias("ledger_value"),
            ),
        )

    null_s = F.lit(None).cast("string")
    issues = F.array_compact(
        F.array(
            issue("missing_ledger", F.col("_lot").isNull(), null_s, null_s),
            issue("missing_lot", F.col("_sid").isNull(), null_s, null_s),
            issue(
                "status",
                both & ~F.col("_s_status").eqNullSafe(F.col("_l_status")),
                F.col("_s_status"),
                F.col("_l_status"),
            ),
            issue(
                "location",
                both & ~F.col("_s_loc").eqNullSafe(F.col("_l_loc")),
                F.col("_s_loc"),
                F.col("_l_loc"),
            ),
        )
    )
    return j.select(
        F.coalesce(F.col("_sid"), F.col("_lot")).alias("inventory_lot_id"),
        F.explode(issues).alias("i"),
    ).select("inventory_lot_id", "i.issue", "i.stored_value", "i.ledger_value")


def stays(ledger: DataFrame) -> DataFrame:
    """Each 'add' or 'move' starts a stay at its destination; the lot's next 'add', 'move', 'deplete' or 'delete' row
    ends it, else it is open. ``start_type`` and ``end_type`` are the types of these rows.

    The "next row of the same lot" is found with a bucketed carry-forward
    over the reversed order, so a lot with a huge history is spread over
    many tasks.
    """
    rows = dedupe_ledger(ledger).where(F.col("transaction_type").isin(*_STAY_TYPES))
    rows = rows.select(
        "transaction_id",
        "inventory_lot_id",
        "transaction_type",
        "to_location_id",
        "transaction_datetime",
    )
    rows = rows.withColumns(
        {
            "_rt": -order_value(rows, "transaction_datetime"),
            "_rid": -F.col("transaction_id"),
            "_this": F.struct("transaction_datetime", "transaction_type"),
        }
    )
    with_next = last_before(rows, ["inventory_lot_id"], ["_rt", "_rid"], "_this", "_next")
    return with_next.where(F.col("transaction_type").isin(*_PLACE_TYPES)).select(
        F.col("transaction_id").alias("start_transaction_id"),
        "inventory_lot_id",
        F.col("to_location_id").alias("location_id"),
        F.col("transaction_type").alias("start_type"),
        F.col("transaction_datetime").alias("start_at"),
        F.col("_next.transaction_type").alias("end_type"),
        F.col("_next.transaction_datetime").alias("end_at"),
    )


def bin_location_dwell(ledger: DataFrame) -> DataFrame:
    """How long each bin stayed at each location, in hours; NULL while it is still there."""
    hours = F.timestamp_diff("MICROSECOND", F.col("start_at"), F.col("end_at")) / F.lit(3_600_000_000.0)
    return stays(ledger).select("start_transaction_id", "inventory_lot_id", "location_id", "start_at", "end_at", hours.cast("double").alias("hours"))


def monthly_stock_statement(ledger: DataFrame) -> DataFrame:
    """Opening stock, arrivals and departures by kind, and closing stock of every location and month.

    A location's months run from its first stay to the ledger's latest transaction, those without changes included. Stays are
    counted once by month and kind; the running stock is summed over these counts.
    """
    placed = stays(ledger).where(F.col("location_id").isNotNull())
    ended = F.when(F.col("end_type").isin(*_PLACE_TYPES), F.lit("moved_out")).when(F.col("end_type") == "deplete", F.lit("depleted")).when(F.col("end_type") == "delete", F.lit("deleted"))
    started = F.when(F.col("start_type") == "add", F.lit("added")).otherwise(F.lit("moved_in"))
    changes = F.array(F.struct(F.col("start_at").alias("at"), started.alias("kind")), F.struct(F.col("end_at").alias("at"), ended.alias("kind")))
    kinds = {"added": 1, "moved_in": 1, "moved_out": -1, "depleted": -1, "deleted": -1}
    counts = (
        placed.select("location_id", F.explode(changes).alias("change"))
        .where("change.at IS NOT NULL")
        .groupBy("location_id", F.trunc("change.at", "month").alias("month"))
        .agg(*[F.count_if(F.col("change.kind") == kind).alias(kind) for kind in kinds])
    )
    last = ledger.agg(F.trunc(F.max("transaction_datetime"), "month")).scalar()
    first = counts.groupBy("location_id").agg(F.min("month").alias("first")).withColumn("last", last)
    months = first.select("location_id", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = months.join(counts, ["location_id", "month"], "left").fillna(0, list(kinds))
    net = sum(F.col(kind) * sign for kind, sign in kinds.items())
    until = Window.partitionBy("location_id").orderBy("month")
    closing = F.sum(net).over(until)
    return filled.withColumn("closing", closing).select("month", "location_id", (F.col("closing") - net).alias("opening"), *kinds, "closing")


def location_occupancy_daily(ledger: DataFrame) -> DataFrame:
    """Bins present at each location at the end of each day, from the stays.

    A stay adds one from its start date and removes one from its end date, so
    the count per day is a running sum of daily changes per location. Only
    (location, day) changes and one row per location and calendar day are
    shuffled; stays are never expanded to every day they cover.
    """
    stays = bin_location_dwell(ledger).where(F.col("location_id").isNotNull())
    start_d = F.to_date("start_at")
    end_d = F.to_date("end_at")
    closed = F.col("end_at").isNotNull()

    def change(day: F.Column, delta: int) -> F.Column:
        return F.struct(day.alias("day"), F.lit(delta).alias("delta"))

    # +1 on the start date; -1 on the end date, or on the start date when the
    # stay ends on or before the day it starts (it is never present overnight).
    changes = F.array_compact(
        F.array(
            change(start_d, 1),
            F.when(closed & (end_d > start_d), change(end_d, -1)),
            F.when(closed & (end_d <= start_d), change(start_d, -1)),
        )
    )
    deltas = (
        stays.select("location_id", F.explode(changes).alias("c"))
        .groupBy("location_id", F.col("c.day").alias("day"))
        .agg(F.sum("c.delta").alias("delta"))
    )
    # The last calendar date of the ledger closes every open stay's range.
    hi = ledger.agg(F.max(F.to_date("transaction_datetime")).alias("hi")).first()["hi"]
    if hi is None:
        return deltas.select(
            "day", "location_id", F.lit(0).cast("long").alias("bins")
        ).where(F.lit(False))
    first_day = deltas.groupBy("location_id").agg(F.min("day").alias("lo"))
    grid = first_day.select(
        "location_id", F.explode(F.sequence("lo", F.lit(hi))).alias("day")
    )
    w = Window.partitionBy("location_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = grid.join(deltas, ["location_id", "day"], "left").withColumn(
        "bins", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(w)
    )
    return counted.where(F.col("bins") > 0).select(
        "day", "location_id", F.col("bins").cast("long").alias("bins")
    )


def daily_ledger_activity(ledger: DataFrame) -> DataFrame:
    """Transactions and distinct lots per calendar date and transaction type."""
    per_lot = (
        dedupe_ledger(ledger)
        .groupBy(
            F.to_date("transaction_datetime").alias("activity_date"),
            "transaction_type",
            "inventory_lot_id",
        )
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_lot.groupBy("activity_date", "transaction_type").agg(
        F.sum("_n").cast("long").alias("transactions"),
        F.count(F.lit(1)).cast("long").alias("lots"),
    )


def most_moved_bins(ledger: DataFrame, lots: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` lots with the most 'move' rows, ties by smaller lot id."""
    moves = (
        dedupe_ledger(ledger)
        .where(F.col("transaction_type") == "move")
        .groupBy("inventory_lot_id")
        .agg(F.count(F.lit(1)).alias("move_count"))
    )
    top = moves.orderBy(F.col("move_count").desc(), F.col("inventory_lot_id").asc()).limit(k)
    named = F.broadcast(top.select(F.col("inventory_lot_id").alias("_lot")))  # k rows
    names = lots.select(F.col("inventory_lot_id").alias("_lot"), "bin_number").join(named, "_lot", "left_semi").dropDuplicates(["_lot"])
    w = Window.orderBy(F.col("move_count").desc(), F.col("inventory_lot_id").asc())
    return (
        top.join(names, top["inventory_lot_id"] == names["_lot"], "left")
        .select(
            F.row_number().over(w).cast("int").alias("position"),
            "inventory_lot_id",
            "bin_number",
            F.col("move_count").cast("long").alias("move_count"),
        )
    )


def ledger_location_breaks(ledger: DataFrame) -> DataFrame:
    """Moves, depletions and deletions that start where the lot's earlier history had not put it.

    The expected location is the destination of the lot's latest earlier 'add' or 'move' row, NULL
    without one; two NULLs agree.
    """
    kind = F.col("transaction_type")
    rows = dedupe_ledger(ledger).select("transaction_id", "inventory_lot_id", "transaction_type", "transaction_datetime", "from_location_id", "to_location_id")
    # A destination may be NULL and still count, so it travels inside a struct.
    placed = rows.withColumn("_to", F.when(kind.isin(*_PLACE_TYPES), F.struct("to_location_id")))
    known = last_before(placed, ["inventory_lot_id"], _ORDER, "_to", "_expected")
    expected = F.col("_expected.to_location_id")
    return known.where(kind.isin("move", *_END_TYPES) & ~F.col("from_location_id").eqNullSafe(expected)).select(
        "transaction_id", "inventory_lot_id", "transaction_type", "transaction_datetime", "from_location_id", expected.alias("expected_location_id")
    )
