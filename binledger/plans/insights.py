"""Inventory insights beyond the fixed reports: intake trends, event health and
data problems that make lookups ambiguous."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binledger.functions.text import ACTIVE, EVENT_PURPOSE, WAREHOUSE, ZONES, clean_text, numeric_bin_value
from binledger.operators.ordered import assign_dense_ids
from binledger.plans.reports import ZONE_CAPACITY
from binledger.sources.tables import Inventory


def monthly_intake_by_category(inv: Inventory) -> DataFrame:
    """Lots added per month of ``date_added`` and category, whatever their status now."""
    counts = inv.lots.groupBy(
        F.trunc("date_added", "month").alias("month"), F.col("category_id")
    ).agg(F.count(F.lit(1)).cast("long").alias("bins_added"))
    names = inv.categories.groupBy(F.col("category_id").alias("_cid")).agg(
        F.min("category_name").alias("category_name")
    )
    return counts.join(names, counts["category_id"] == names["_cid"], "left").select(
        "month", "category_id", "category_name", "bins_added"
    )


def event_lifecycle(inv: Inventory) -> DataFrame:
    """Per event: its lots by status and the first and last activity among them."""
    s = F.col("status")
    per_event = (
        inv.lots.where(F.col("event_id").isNotNull())
        .groupBy(F.col("event_id").alias("_eid"))
        .agg(
            F.count_if(s == ACTIVE).alias("active_bins"),
            F.count_if(s == "depleted").alias("depleted_bins"),
            F.count_if(s == "deleted").alias("deleted_bins"),
            F.count_if(~s.isin(ACTIVE, "depleted", "deleted")).alias("other_bins"),
            F.min("date_added").alias("first_added"),
            F.max("updated_at").alias("last_updated"),
        )
    )
    ev = inv.events
    j = ev.join(per_event, ev["event_id"] == per_event["_eid"], "left")
    zero = F.lit(0).cast("long")
    return j.select(
        "event_id",
        "event_name",
        "is_active",
        *[
            F.coalesce(F.col(c), zero).cast("long").alias(c)
            for c in ("active_bins", "depleted_bins", "deleted_bins", "other_bins")
        ],
        "first_added",
        "last_updated",
    )


def archivable_events(inv: Inventory) -> DataFrame:
    """Active events that hold no active lot, so the archive guard lets them go."""
    holding = inv.lots.where((F.col("status") == ACTIVE) & F.col("event_id").isNotNull()).select(
        F.col("event_id").alias("_eid")
    )
    ev = inv.events.where(F.col("is_active"))
    return ev.join(holding, ev["event_id"] == holding["_eid"], "left_anti").select(
        "event_id", "event_name"
    )


def event_purpose_mismatch(inv: Inventory) -> DataFrame:
    """Active lots whose Event purpose and event assignment disagree."""
    flags = inv.purposes.groupBy(F.col("storage_purpose_id").alias("_pid")).agg(
        F.max(F.col("purpose_name") == EVENT_PURPOSE).alias("_is_event")
    )
    lots = inv.lots.where(F.col("status") == ACTIVE)
    j = lots.join(flags, lots["storage_purpose_id"] == flags["_pid"], "left")
    is_event = F.coalesce(F.col("_is_event"), F.lit(False))
    issue = F.when(is_event & F.col("event_id").isNull(), F.lit("event_purpose_without_event")).when(
        ~is_event & F.col("event_id").isNotNull(), F.lit("event_without_event_purpose")
    )
    return j.select("inventory_lot_id", issue.alias("issue")).where(F.col("issue").isNotNull())


def category_name_variants(inv: Inventory) -> DataFrame:
    """Categories whose names differ only in case or surrounding white space.

    ``lookup_winner`` marks the lowest id of each folded name, the row a
    case-insensitive lookup resolves to.
    """
    cats = inv.categories.withColumn("name_key", F.lower(clean_text("category_name")))
    keys = (
        cats.groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("category_id").alias("_winner"))
        .where(F.col("_n") > 1)
    )
    counts = inv.lots.groupBy(F.col("category_id").alias("_cid")).agg(
        F.count(F.lit(1)).alias("_bins")
    )
    j = cats.join(keys, "name_key").join(counts, F.col("category_id") == F.col("_cid"), "left")
    return j.select(
        "name_key",
        "category_id",
        "category_name",
        "is_active",
        F.coalesce(F.col("_bins"), F.lit(0)).cast("long").alias("bin_count"),
        (F.col("category_id") == F.col("_winner")).alias("lookup_winner"),
    )


def numeric_bin_collisions(inv: Inventory) -> DataFrame:
    """Lots whose different all-digit bin numbers denote the same integer."""
    lots = inv.lots.withColumn("numeric_value", numeric_bin_value("bin_number")).where(
        F.col("numeric_value").isNotNull()
    )
    shared = (
        lots.groupBy("numeric_value")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("numeric_value")
    )
    return lots.join(shared, "numeric_value", "left_semi").select(
        "numeric_value", "inventory_lot_id", "bin_number", "status"
    )


def stale_active_bins(inv: Inventory, days: int = 180) -> DataFrame:
    """Active lots whose latest ledger row is more than ``days`` days older than
    the ledger's last transaction: candidates for a shelf check.

    Lots without any ledger row count from their ``date_added``. An empty ledger
    has no last transaction to compare with, so no lot is stale then.
    ``days_idle`` is measured in whole calendar days.
    """
    last = (
        inv.ledger.groupBy(F.col("inventory_lot_id").alias("_lot"))
        .agg(F.max("transaction_datetime").alias("last_activity"))
    )
    end = inv.ledger.agg(F.max(F.to_date("transaction_datetime")).alias("d")).first()["d"]
    active = inv.lots.where(F.col("status") == ACTIVE)
    j = active.join(last, active["inventory_lot_id"] == last["_lot"], "left")
    seen = F.coalesce(F.col("last_activity"), F.col("date_added"))
    idle = F.datediff(F.lit(end).cast("date"), F.to_date(seen))
    return j.select(
        "inventory_lot_id",
        "bin_number",
        "current_location_id",
        "warehouse_zone",
        seen.alias("last_activity"),
        idle.cast("long").alias("days_idle"),
    ).where(F.col("days_idle") > days)


def event_bins_by_location(inv: Inventory) -> DataFrame:
    """Active lots of each event per location and stored zone (NULL zone as ''),
    for getting an event's bins ready; events without active lots give no row."""
    counts = (
        inv.lots.where((F.col("status") == ACTIVE) & F.col("event_id").isNotNull())
        .groupBy("event_id", "current_location_id", "warehouse_zone")
        .agg(F.count(F.lit(1)).alias("bins"))
    )
    ev = inv.events.select(F.col("event_id").alias("_eid"), "event_name")
    loc = inv.locations.select(F.col("location_id").alias("_lid"), "location_name")
    j = counts.join(ev, counts["event_id"] == ev["_eid"]).join(
        loc, counts["current_location_id"] == loc["_lid"], "left"
    )
    return j.select(
        "event_id",
        "event_name",
        F.col("current_location_id").alias("location_id"),
        "location_name",
        F.coalesce(F.col("warehouse_zone"), F.lit("")).alias("warehouse_zone"),
        F.col("bins").cast("long").alias("bins"),
    )


def bins_over_capacity(inv: Inventory, capacity: int = ZONE_CAPACITY) -> DataFrame:
    """Active Warehouse lots that arrived after their zone held ``capacity`` lots.

    Lots arrived in order of ``updated_at``, ties by the smaller id. A zone may hold most
    lots, so all zones are numbered in one go and each zone's first number is taken off.
    """
    warehouse = inv.locations.where(F.col("location_name") == WAREHOUSE).select(F.col("location_id").alias("current_location_id"))
    lots = inv.lots.where((F.col("status") == ACTIVE) & F.col("warehouse_zone").isin(*ZONES))
    lots = lots.join(warehouse, "current_location_id", "left_semi").select("warehouse_zone", "inventory_lot_id", "bin_number", "updated_at")
    numbered = assign_dense_ids(lots, ["warehouse_zone", "updated_at", "inventory_lot_id"], "_n", 0)
    zones = numbered.groupBy("warehouse_zone").agg(F.min("_n").alias("_first"), F.count(F.lit(1)).alias("total"))
    return (
        numbered.join(zones.where(F.col("total") > capacity), "warehouse_zone")
        .withColumn("position", F.col("_n") - F.col("_first") + 1)
        .where(F.col("position") > capacity)
        .select("warehouse_zone", "inventory_lot_id", "bin_number", "updated_at", "position", "total", F.lit(capacity).alias("capacity"))
    )


def event_readiness(inv: Inventory, as_of: str) -> DataFrame:
    """Where the active lots of each upcoming event are, and how many are outside Warehouse.

    An event is upcoming if it is active and starts on or after ``as_of``. Zones are as
    stored; an event without active lots gives one row with 0 bins.
    """
    upcoming = inv.events.where(F.col("is_active") & (F.col("start_date") >= F.lit(as_of).cast("date")))
    counts = (
        inv.lots.where(F.col("status") == ACTIVE)
        .groupBy("event_id", F.col("current_location_id").alias("location_id"), "warehouse_zone")
        .agg(F.count(F.lit(1)).alias("bins"))
        .join(inv.locations.select("location_id", "location_name"), "location_id", "left")
    )
    outside = F.when(F.col("location_name").eqNullSafe(WAREHOUSE), 0).otherwise(F.col("bins"))
    per_event = counts.groupBy("event_id").agg(F.sum(outside).alias("outside_warehouse"))
    none = F.lit(0).cast("long")
    return (
        upcoming.select("event_id", "event_name", "start_date")
        .join(counts, "event_id", "left")
        .join(per_event, "event_id", "left")
        .select(
            "event_id", "event_name", "start_date", "location_id", "location_name", "warehouse_zone",
            F.coalesce("bins", none).alias("bins"), F.coalesce("outside_warehouse", none).alias("outside_warehouse"),
        )
    )


def bin_lifetime_by_category(inv: Inventory) -> DataFrame:
    """How long bins of each category last before they are depleted: one row for each age in days at which one was.

    A bin is watched until its first 'deplete' or 'delete' row, else until the ledger's latest transaction. ``at_risk`` counts
    the category's bins watched to that age or longer; ``share_left`` is the Kaplan-Meier estimate of the share that outlasts it.
    """
    kind, time = F.col("transaction_type"), F.col("transaction_datetime")
    ends = inv.ledger.where(kind.isin("deplete", "delete")).groupBy(F.col("inventory_lot_id").alias("_lot")).agg(
        F.min(F.struct(time.alias("at"), (kind == "delete").alias("deleted"))).alias("end")
    )
    last = inv.ledger.agg(F.max("transaction_datetime")).scalar()
    lots = inv.lots.join(ends, F.col("inventory_lot_id") == F.col("_lot"), "left").withColumn("_until", F.coalesce("end.at", last))
    watched = lots.where("_until >= date_added").withColumn("age_days", F.extract(F.lit("DAY"), F.col("_until") - F.col("date_added")).cast("long"))
    ages = watched.groupBy("category_id", "age_days").agg(F.count_if(~F.col("end.deleted")).alias("depleted"), F.count(F.lit(1)).alias("lots"))
    older = Window.partitionBy("category_id").orderBy(F.col("age_days").desc())
    at_risk = ages.withColumn("at_risk", F.sum("lots").over(older)).where("depleted > 0")
    younger = Window.partitionBy("category_id").orderBy("age_days")
    shares = at_risk.withColumn("share_left", F.product(1 - F.col("depleted") / F.col("at_risk")).over(younger))
    names = inv.categories.select(F.col("category_id").alias("_cid"), "category_name")
    return shares.join(names, F.col("category_id") == F.col("_cid"), "left").select(
        "category_id", "age_days", "category_name", "depleted", "at_risk", "share_left"
    )
