"""Read-only reports: pick lists, headline counts, per-dimension counts and lists.

Plan shape used throughout: lots are counted by key first (a partial
aggregate on every task, so a hot category or location never lands in one
task), and only the small per-key counts are joined to the dimension
tables. A dimension is preserved with a left join from the dimension side,
then zero-filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binledger.functions.text import (
    ACTIVE,
    CARRYOVER_PURPOSE,
    EVENT_PURPOSE,
    WAREHOUSE,
    ZONES,
    like_contains,
    numeric_bin_value,
)
from binledger.operators.ordered import assign_dense_ids
from binledger.sources.tables import Inventory

# Zone capacity shown on the dashboard; shown only, never enforced.
ZONE_CAPACITY = 35
# Rows kept by the transaction history report.
HISTORY_LIMIT = 100


def active_lots(lots: DataFrame) -> DataFrame:
    """Lots whose status is exactly 'active' (case and spaces count)."""
    return lots.where(F.col("status") == ACTIVE)


def active_rows(dim: DataFrame, name_col: str) -> DataFrame:
    """Active rows of a dimension for a pick list, by name."""
    return dim.where(F.col("is_active")).orderBy(F.col(name_col).asc_nulls_last(), dim.columns[0])


def active_categories(inv: Inventory) -> DataFrame:
    return active_rows(inv.categories, "category_name")


def active_purposes(inv: Inventory) -> DataFrame:
    return active_rows(inv.purposes, "purpose_name")


def active_locations(inv: Inventory) -> DataFrame:
    return active_rows(inv.locations, "location_name")


def active_events(inv: Inventory) -> DataFrame:
    return active_rows(inv.events, "event_name")


def _count_active_by(lots: DataFrame, *keys: str) -> DataFrame:
    return active_lots(lots).groupBy(*keys).agg(F.count(F.lit(1)).alias("bin_count"))


def _preserve(dim: DataFrame, counts: DataFrame, dim_key: str, count_key: str) -> DataFrame:
    joined = dim.join(counts, dim[dim_key] == counts[count_key], "left")
    return joined.withColumn("bin_count", F.coalesce(counts["bin_count"], F.lit(0)))


def inventory_by_category(inv: Inventory) -> DataFrame:
    """Active bins per category; every category row kept, zero when it has none."""
    counts = _count_active_by(inv.lots, "category_id").withColumnRenamed("category_id", "_k")
    out = _preserve(inv.categories, counts, "category_id", "_k")
    return out.select("category_id", "category_name", F.col("bin_count").cast("long"))


def inventory_by_storage_purpose(inv: Inventory) -> DataFrame:
    """Active bins per storage purpose; every purpose kept."""
    counts = _count_active_by(inv.lots, "storage_purpose_id").withColumnRenamed(
        "storage_purpose_id", "_k"
    )
    out = _preserve(inv.purposes, counts, "storage_purpose_id", "_k")
    return out.select("storage_purpose_id", "purpose_name", F.col("bin_count").cast("long"))


def event_inventory(inv: Inventory) -> DataFrame:
    """Active bins per event; archived events and events without bins kept."""
    counts = _count_active_by(inv.lots, "event_id").withColumnRenamed("event_id", "_k")
    out = _preserve(inv.events, counts, "event_id", "_k")
    return out.select("event_id", "event_name", F.col("bin_count").cast("long"))


def inventory_by_location(inv: Inventory) -> DataFrame:
    """Active bins per location and stored zone; NULL zone shown as ''.

    A location without active bins gives one row with zone '' and 0.
    """
    counts = _count_active_by(inv.lots, "current_location_id", "warehouse_zone")
    loc = inv.locations
    joined = loc.join(counts, loc["location_id"] == counts["current_location_id"], "left")
    return joined.select(
        "location_id",
        "location_name",
        F.coalesce(counts["warehouse_zone"], F.lit("")).alias("warehouse_zone"),
        F.coalesce(counts["bin_count"], F.lit(0)).cast("long").alias("bin_count"),
    )


def status_summary(inv: Inventory) -> DataFrame:
    """All lots per status value exactly as stored."""
    return inv.lots.groupBy("status").agg(F.count(F.lit(1)).alias("bin_count"))


def _headline_parts(inv: Inventory) -> DataFrame:
    """One scan of lots for every headline count.

    Lots are first reduced to counts per (status flag, purpose, location,
    zone) plus the largest numeric bin number, then joined to the two tiny
    dimensions; a hot purpose or location is absorbed by the partial
    aggregate.
    """
    lots = inv.lots
    per_key = lots.groupBy(
        (F.col("status") == ACTIVE).alias("is_active_lot"),
        "storage_purpose_id",
        "current_location_id",
        "warehouse_zone",
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(numeric_bin_value("bin_number")).alias("max_bin"),
    )
    purposes = inv.purposes.select(
        F.col("storage_purpose_id").alias("_pid"), F.col("purpose_name")
    )
    locations = inv.locations.select(F.col("location_id").alias("_lid"), F.col("location_name"))
    # Several dimension rows may share an id when keys are violated; keep one flag per id.
    purposes = purposes.groupBy("_pid").agg(
        F.max(F.col("purpose_name") == EVENT_PURPOSE).alias("is_event"),
        F.max(F.col("purpose_name") == CARRYOVER_PURPOSE).alias("is_carryover"),
    )
    locations = locations.groupBy("_lid").agg(
        F.max(F.col("location_name") == WAREHOUSE).alias("is_warehouse")
    )
    return per_key.join(purposes, per_key["storage_purpose_id"] == purposes["_pid"], "left").join(
        locations, per_key["current_location_id"] == locations["_lid"], "left"
    )


def _summary_aggs() -> list:
    act = F.col("is_active_lot")
    known = F.col("_pid").isNotNull()
    return [
        F.coalesce(F.sum(F.when(act & known, F.col("n"))), F.lit(0)).cast("long").alias("total_bins"),
        F.coalesce(F.sum(F.when(act & known & F.col("is_event"), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("event_bins"),
        F.coalesce(F.sum(F.when(act & known & F.col("is_carryover"), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("carryover_bins"),
    ]


def inventory_summary(inv: Inventory) -> DataFrame:
    """Active bins with a known purpose, and those whose purpose is exactly Event or Carryover."""
    return _headline_parts(inv).agg(*_summary_aggs())


def next_bin_text(max_value) -> F.Column:
    """Largest numeric value plus one, zero-padded to six digits; '000001' if none."""
    n = (F.coalesce(max_value, F.lit(0)).cast("decimal(20,0)") + F.lit(1)).cast("string")
    return F.when(F.length(n) < 6, F.lpad(n, 6, "0")).otherwise(n)


def next_bin_number(inv: Inventory) -> DataFrame:
    """Next free bin number from the largest all-digit 64-bit bin number of any status."""
    return inv.lots.agg(next_bin_text(F.max(numeric_bin_value("bin_number"))).alias("next_bin_number"))


def zone_counts(inv: Inventory, capacity: int = ZONE_CAPACITY) -> DataFrame:
    """Active Warehouse bins per zone A..E, always five rows, with the shown capacity."""
    parts = _headline_parts(inv).where(F.col("is_active_lot") & F.col("is_warehouse"))
    counts = parts.groupBy(F.col("warehouse_zone").alias("_z")).agg(F.sum("n").alias("_n"))
    spark = inv.lots.sparkSession
    domain = spark.createDataFrame([(z,) for z in ZONES], "warehouse_zone string")
    out = domain.join(counts, domain["warehouse_zone"] == counts["_z"], "left")
    return out.select(
        "warehouse_zone",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("total"),
        F.lit(capacity).cast("int").alias("capacity"),
    )


def dashboard_summary(inv: Inventory) -> DataFrame:
    """One row: headline purpose counts, Warehouse zones A..E and the next bin number."""
    act = F.col("is_active_lot")
    wh = act & F.coalesce(F.col("is_warehouse"), F.lit(False))
    zones = [
        F.coalesce(F.sum(F.when(wh & (F.col("warehouse_zone") == z), F.col("n"))), F.lit(0))
        .cast("long")
        .alias(f"zone_{z.lower()}")
        for z in ZONES
    ]
    return _headline_parts(inv).agg(
        *_summary_aggs(), *zones, next_bin_text(F.max("max_bin")).alias("next_bin_number")
    )


def report_summary(inv: Inventory) -> DataFrame:
    """Headline counts plus the number of distinct ledger transactions."""
    summary = inventory_summary(inv)
    txns = inv.ledger.agg(F.count_distinct("transaction_id").alias("total_transactions"))
    # Two one-row results stacked and folded into one row, without a join.
    stacked = summary.unionByName(txns, allowMissingColumns=True)
    return stacked.agg(
        F.max("total_bins").alias("total_bins"),
        F.max("event_bins").alias("event_bins"),
        F.max("carryover_bins").alias("carryover_bins"),
        F.max("total_transactions").alias("total_transactions"),
    )


def _active_event_counts(lots: DataFrame) -> DataFrame:
    return lots.where(F.col("event_id").isNotNull()).groupBy(F.col("event_id").alias("_eid")).agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(F.col("status") == ACTIVE).alias("_active"),
    )


def event_summary(inv: Inventory) -> DataFrame:
    """Events page counts.

    ``active_events`` counts rows of events left-joined to lots whose event is
    active, so an active event adds one per lot of any status, or one if it
    has none. ``total_event_bins`` counts joined active lots and
    ``distinct_active_events`` the active events themselves.
    """
    counts = _active_event_counts(inv.lots)
    ev = inv.events
    joined = ev.join(counts, ev["event_id"] == counts["_eid"], "left")
    rows = F.greatest(F.coalesce(F.col("_all"), F.lit(0)), F.lit(1))
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("is_active"), rows)), F.lit(0)).cast("long").alias("active_events"),
        F.coalesce(F.sum(F.col("_active")), F.lit(0)).cast("long").alias("total_event_bins"),
        F.count_if(F.col("is_active")).cast("long").alias("distinct_active_events"),
    )


def event_roster(inv: Inventory) -> DataFrame:
    """Every event with its dates, flag and number of active bins."""
    counts = _active_event_counts(inv.lots)
    ev = inv.events
    joined = ev.join(counts, ev["event_id"] == counts["_eid"], "left")
    return joined.select(
        "event_id",
        "event_name",
        "start_date",
        "end_date",
        "is_active",
        F.coalesce(F.col("_active"), F.lit(0)).cast("long").alias("bins_assigned"),
    )


def event_active_bin_count(inv: Inventory, archive_requests: DataFrame) -> DataFrame:
    """Active bins still held by each event named in archive requests (0 if none)."""
    ids = archive_requests.select("event_id").distinct()
    counts = _active_event_counts(inv.lots)
    joined = ids.join(counts, ids["event_id"] == counts["_eid"], "left")
    return joined.select(
        "event_id", F.coalesce(F.col("_active"), F.lit(0)).cast("long").alias("active_bin_count")
    )


def bin_details(inv: Inventory) -> DataFrame:
    """Every lot with its category, purpose and location names (inner) and event name (left)."""
    lots = inv.lots
    cat = inv.categories.select(F.col("category_id").alias("_cid"), "category_name")
    pur = inv.purposes.select(F.col("storage_purpose_id").alias("_pid"), "purpose_name")
    loc = inv.locations.select(F.col("location_id").alias("_lid"), "location_name")
    ev = inv.events.select(F.col("event_id").alias("_eid"), "event_name")
    joined = (
        lots.join(cat, lots["category_id"] == cat["_cid"])
        .join(pur, lots["storage_purpose_id"] == pur["_pid"])
        .join(loc, lots["current_location_id"] == loc["_lid"])
        .join(ev, lots["event_id"] == ev["_eid"], "left")
    )
    return joined.select(
        "inventory_lot_id",
        "bin_number",
        "category_name",
        "purpose_name",
        "location_name",
        "warehouse_zone",
        "event_name",
        "status",
        "date_added",
    )


def search_bins(inv: Inventory, term: str = "") -> DataFrame:
    """Active lots whose number, category, purpose or event name contains ``term``.

    Matching ignores case and treats '%' and '_' as LIKE wildcards; a blank
    term returns every active joined lot. Location and zone are not searched.
    """
    details = active_lots(bin_details(inv))
    term = (term or "").strip()
    if not term:
        return details
    pattern = like_contains(term).lower()
    searched = [
        F.lower(F.col("bin_number")),
        F.lower(F.col("category_name")),
        F.lower(F.col("purpose_name")),
        F.lower(F.coalesce(F.col("event_name"), F.lit(""))),
    ]
    cond = searched[0].like(pattern)
    for c in searched[1:]:
        cond = cond | c.like(pattern)
    return details.where(cond)


def inventory_list(inv: Inventory, term: str = "") -> DataFrame:
    """Active joined lots numbered in numeric bin order.

    All-digit 64-bit bin numbers come first by value, the rest after them;
    ties and the rest by bin number in binary text order.
    """
    rows = search_bins(inv, term)
    value = numeric_bin_value("bin_number")
    keyed = rows.withColumns(
        {
            "_k": F.coalesce(value, F.lit(2**63 - 1).cast("long")),
            "_nonnum": value.isNull(),
            "_v": value,
        }
    )
    numbered = assign_dense_ids(
        keyed, ["_k", "_nonnum", "_v", "bin_number", "inventory_lot_id"], "position", 0
    )
    return numbered.drop("_k", "_nonnum", "_v")


def ledger_details(inv: Inventory) -> DataFrame:
    """Ledger rows (exact repeats once) with bin number, category and location names."""
    return _resolve_ledger_rows(inv, inv.ledger.dropDuplicates(["transaction_id"]))


def _resolve_ledger_rows(inv: Inventory, ledger: DataFrame) -> DataFrame:
    """Ledger rows joined to their lot and category (inner) and location names (left)."""
    lots = inv.lots.select(F.col("inventory_lot_id").alias("_lot"), "bin_number", F.col("category_id").alias("_cat"))
    cat = inv.categories.select(F.col("category_id").alias("_cid"), "category_name")
    src = inv.locations.select(F.col("location_id").alias("_src"), F.col("location_name").alias("from_location"))
    dst = inv.locations.select(F.col("location_id").alias("_dst"), F.col("location_name").alias("to_location"))
    joined = (
        ledger.join(lots, ledger["inventory_lot_id"] == lots["_lot"])
        .join(cat, F.col("_cat") == cat["_cid"])
        .join(src, ledger["from_location_id"] == src["_src"], "left")
        .join(dst, ledger["to_location_id"] == dst["_dst"], "left")
    )
    return joined.select(
        "transaction_id",
        "transaction_datetime",
        "transaction_type",
        "inventory_lot_id",
        "bin_number",
        "category_name",
        "from_location",
        "to_location",
        "reason_note",
    )


def transaction_history(inv: Inventory, limit: int = HISTORY_LIMIT) -> DataFrame:
    """The newest ``limit`` resolved ledger rows, newest first, NULL text shown as ''.

    Only ledger rows whose lot and category exist are shown. The newest ones are
    chosen from three narrow columns; names and notes are fetched for these alone.
    """
    order = [F.col("transaction_datetime").desc(), F.col("transaction_id").desc()]
    known = inv.lots.join(inv.categories.select("category_id"), "category_id", "left_semi").select("inventory_lot_id")
    newest = (
        inv.ledger.select("transaction_id", "transaction_datetime", "inventory_lot_id")
        .join(known, "inventory_lot_id", "left_semi").distinct().orderBy(*order).limit(limit)
    )
    chosen = inv.ledger.join(F.broadcast(newest.select("transaction_id")), "transaction_id", "left_semi")  # limit rows
    top = ledger_details(inv.replace(ledger=chosen)).orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "transaction_id",
        "transaction_datetime",
        "transaction_type",
        "bin_number",
        "category_name",
        F.coalesce(F.col("from_location"), F.lit("")).alias("from_location"),
        F.coalesce(F.col("to_location"), F.lit("")).alias("to_location"),
        F.coalesce(F.col("reason_note"), F.lit("")).alias("reason_note"),
    )


# Reports offered on the reports page, with their titles.
REPORT_TITLES = {
    "inventory_by_category": "Active Bins by Category",
    "inventory_by_location": "Active Bins by Location",
    "inventory_by_storage_purpose": "Active Bins by Storage Purpose",
    "event_inventory": "Active Event Bins",
    "status_summary": "Bin Status Summary",
    "transaction_history": "Transaction History",
}

_REPORT_COLUMNS = {
    "inventory_by_category": ["category_name", "bin_count"],
    "inventory_by_location": ["location_name", "warehouse_zone", "bin_count"],
    "inventory_by_storage_purpose": ["purpose_name", "bin_count"],
    "event_inventory": ["event_name", "bin_count"],
    "status_summary": ["status", "bin_count"],
    "transaction_history": [
        "transaction_datetime",
        "transaction_type",
        "bin_number",
        "category_name",
        "from_location",
        "to_location",
        "reason_note",
    ],
}

_REPORT_ORDER = {
    "inventory_by_category": ["category_name"],
    "inventory_by_location": ["location_name", "warehouse_zone"],
    "inventory_by_storage_purpose": ["purpose_name"],
    "event_inventory": ["event_name"],
    "status_summary": ["status"],
}


def run_report(inv: Inventory, report_type: str) -> tuple[str, DataFrame]:
    """Title and rows of a named report; an unknown name gives 'Reports' and no rows."""
    builders = {
        "inventory_by_category": inventory_by_category,
        "inventory_by_location": inventory_by_location,
        "inventory_by_storage_purpose": inventory_by_storage_purpose,
        "event_inventory": event_inventory,
        "status_summary": status_summary,
        "transaction_history": transaction_history,
    }
    if report_type not in builders:
        spark = inv.lots.sparkSession
        return "Reports", spark.createDataFrame([], "report string")
    df = builders[report_type](inv)
    order = _REPORT_ORDER.get(report_type)
    if order:
        # A NULL zone is shown as '' and comes last.
        df = df.orderBy(*[(F.nullif(F.col(c), F.lit("")) if c == "warehouse_zone" else F.col(c)).asc_nulls_last() for c in order])
    else:
        df = df.orderBy("position")
    return REPORT_TITLES[report_type], df.select(*_REPORT_COLUMNS[report_type])
