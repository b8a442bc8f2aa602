"""State changes: bulk bin actions, single-bin creation, events and archiving.

Each operator is pure: it takes the current tables and a table of requests
and returns the changed tables, the ledger rows it appends and one outcome
row per request. Requests that a sequential application would process one
at a time are restated as set operations:

* "first valid request wins" is a ``min`` per key joined back;
* "the lot's location before this request" is a per-lot carry-forward over
  request order, bucketed so that a hot lot is spread over many tasks;
* the final state per lot is a ``max_by`` aggregate over request order.

New ids continue above the stored maximum in request order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binledger.functions.text import (
    ACTIONS,
    ACTIVE,
    WAREHOUSE,
    action_note,
    clean_text,
    normalize_zone,
)
from binledger.operators.ordered import assign_dense_ids, last_before
from binledger.session import materialize
from binledger.sources.tables import Inventory, table_schema

ZONE_REQUIRED_ON_MOVE = "Warehouse zone is required when moving into Warehouse."
ZONE_REQUIRED_ON_CREATE = "Warehouse zone is required for Warehouse bins."
ARCHIVE_REFUSED = "This event cannot be archived because it still has active bins assigned."
DEFAULT_CREATE_NOTE = "Bin created"

LOT_COLUMNS = [f.name for f in table_schema("inventory_lots").fields]
LEDGER_COLUMNS = [f.name for f in table_schema("inventory_transactions").fields]
EVENT_COLUMNS = [f.name for f in table_schema("store_events").fields]


@dataclass(frozen=True)
class Change:
    """Result of a state change: new tables, appended ledger rows and lots, and outcomes."""

    inventory: Inventory
    new_ledger_rows: DataFrame
    outcomes: DataFrame
    new_lots: DataFrame | None = None


def max_id(df: DataFrame, col: str) -> int:
    """Largest stored id (0 when empty); a single number for the driver."""
    v = df.agg(F.max(col).alias("m")).first()["m"]
    return int(v) if v is not None else 0


def maxima(columns: dict[str, tuple[DataFrame, F.Column | str]]) -> dict[str, int]:
    """Several largest values (0 when empty) fetched in one job: name -> (table, column)."""
    parts = [
        df.agg(F.max(c).alias("v")).select(F.lit(name).alias("k"), F.col("v").cast("long").alias("v"))
        for name, (df, c) in columns.items()
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return {r["k"]: int(r["v"] or 0) for r in stacked.collect()}


def _location_names(locations: DataFrame) -> DataFrame:
    return locations.groupBy(F.col("location_id").alias("_loc_id")).agg(
        F.min("location_name").alias("_loc_name")
    )


def classify_commands(commands: DataFrame, lots: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per distinct (request_id, inventory_lot_id) with its outcome.

    ignored: the action is not exactly move, deplete or delete, or a move has
    no destination; rejected: a move to an unknown location, or into
    Warehouse without a zone A..E; unknown_lot: the lot does not exist;
    else applied.
    """
    cmds = commands.dropDuplicates(["request_id", "inventory_lot_id"])
    locs = _location_names(locations)
    known = lots.select(F.col("inventory_lot_id").alias("_known")).distinct()
    j = cmds.join(locs, cmds["to_location_id"] == locs["_loc_id"], "left").join(
        known, cmds["inventory_lot_id"] == known["_known"], "left"
    )
    action = F.col("action")
    is_move = F.coalesce(action == "move", F.lit(False))
    valid = F.coalesce(action.isin(*ACTIONS), F.lit(False))
    ignored = ~valid | (is_move & F.col("to_location_id").isNull())
    unknown_dest = is_move & F.col("_loc_id").isNull()
    zone_bad = is_move & (F.col("_loc_name") == WAREHOUSE) & normalize_zone(
        F.col("_loc_name"), F.col("warehouse_zone")
    ).isNull()
    outcome = (
        F.when(ignored, F.lit("ignored"))
        .when(unknown_dest | zone_bad, F.lit("rejected"))
        .when(F.col("_known").isNull(), F.lit("unknown_lot"))
        .otherwise(F.lit("applied"))
    )
    message = F.when(~ignored & ~unknown_dest & zone_bad, F.lit(ZONE_REQUIRED_ON_MOVE))
    return j.select(
        "request_id",
        "inventory_lot_id",
        "ts",
        "action",
        "to_location_id",
        normalize_zone(F.col("_loc_name"), F.col("warehouse_zone")).alias("new_zone"),
        outcome.alias("outcome"),
        message.alias("message"),
    )


def command_outcomes(commands: DataFrame, lots: DataFrame, locations: DataFrame) -> DataFrame:
    return classify_commands(commands, lots, locations).select(
        "request_id", "inventory_lot_id", "outcome", "message"
    )


def apply_actions(inv: Inventory, commands: DataFrame, ledger_start: int | None = None) -> Change:
    """Apply bulk move, deplete and delete requests in ``request_id`` order.

    Any status can be acted on; deplete and delete keep location, zone and
    event; a move sets the location and the zone (kept only in Warehouse).
    ``updated_at`` becomes the ``ts`` of the lot's last applied request.
    Every applied (request, lot) appends one ledger row.
    """
    # Lots, ledger rows and outcomes all need the checked requests.
    classified = materialize(classify_commands(commands, inv.lots, inv.locations), "checked-commands")
    applied = applied_commands(classified)
    new_lots = overlay_effects(inv.lots, lot_effects(applied))
    start = max_id(inv.ledger, "transaction_id") if ledger_start is None else ledger_start
    ledger_rows = action_ledger_rows(applied, inv.lots, start)
    outcomes = classified.select("request_id", "inventory_lot_id", "outcome", "message")
    return Change(
        inventory=inv.replace(lots=new_lots, ledger=inv.ledger.unionByName(ledger_rows)),
        new_ledger_rows=ledger_rows,
        outcomes=outcomes,
    )


def applied_commands(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == "applied").drop("outcome", "message")


def with_origins(applied: DataFrame, lots: DataFrame, start: int | None = None) -> DataFrame:
    """Applied actions with ``bin_number`` and ``from_location_id``: the destination of the lot's latest
    earlier move, else its location in ``lots``. With ``start``, they also get a ``transaction_id`` above it."""
    ids = [] if start is None else ["transaction_id"]
    start_info = lots.select(
        F.col("inventory_lot_id").alias("_lot"),
        F.col("bin_number"),
        F.col("current_location_id").alias("_start_loc"),
    ).dropDuplicates(["_lot"])
    rows = applied.withColumn("_dest", F.when(F.col("action") == "move", F.col("to_location_id")))
    rows = last_before(rows, ["inventory_lot_id"], ["request_id", "inventory_lot_id"], "_dest", "_prev_dest", id_col=ids[0] if ids else None, start=start or 0)
    rows = rows.join(start_info, rows["inventory_lot_id"] == start_info["_lot"])
    return rows.select(*applied.columns, *ids, "bin_number", F.coalesce("_prev_dest", "_start_loc").alias("from_location_id"))


def as_ledger_rows(actions: DataFrame) -> DataFrame:
    """Applied actions with their origins and transaction ids, written as ledger rows."""
    action = F.col("action")
    return actions.select(
        "transaction_id",
        "inventory_lot_id",
        action.alias("transaction_type"),
        F.lit(1).cast("int").alias("quantity"),
        "from_location_id",
        F.when(action == "move", F.col("to_location_id")).alias("to_location_id"),
        F.lit(None).cast("long").alias("event_id"),
        action_note(action, F.col("bin_number")).alias("reason_note"),
        F.col("ts").alias("transaction_datetime"),
    )


def action_ledger_rows(applied: DataFrame, lots: DataFrame, start: int) -> DataFrame:
    """One ledger row per applied (request, lot), ids above ``start`` in request then lot order."""
    return as_ledger_rows(with_origins(applied, lots, start))


def lot_effects(applied: DataFrame) -> DataFrame:
    """Per lot: the last deplete/delete, the last move and the last request, by request id.

    Each part keeps the request id it came from, so effects computed from
    separate batches of requests merge exactly (:func:`merge_effects`).
    """
    action = F.col("action")
    rid = F.col("request_id")
    is_end = action.isin("deplete", "delete")
    is_move = action == "move"
    return applied.groupBy(F.col("inventory_lot_id").alias("_lot")).agg(
        F.max(F.when(is_end, rid)).alias("end_rid"),
        F.max_by(action, F.when(is_end, rid)).alias("end_action"),
        F.max(F.when(is_move, rid)).alias("move_rid"),
        F.max_by(
            F.struct(F.col("to_location_id").alias("loc"), F.col("new_zone").alias("zone")),
            F.when(is_move, rid),
        ).alias("move"),
        F.max(rid).alias("last_rid"),
        F.max_by(F.col("ts"), rid).alias("last_ts"),
    )


def merge_effects(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Combine two effect tables; the part with the larger request id wins."""
    both = older.unionByName(newer)
    return both.groupBy("_lot").agg(
        F.max("end_rid").alias("end_rid"),
        F.max_by("end_action", "end_rid").alias("end_action"),
        F.max("move_rid").alias("move_rid"),
        F.max_by("move", "move_rid").alias("move"),
        F.max("last_rid").alias("last_rid"),
        F.max_by("last_ts", "last_rid").alias("last_ts"),
    )


def overlay_effects(lots: DataFrame, effects: DataFrame) -> DataFrame:
    """Lots after the effects: status from the last deplete/delete, location and
    zone from the last move, ``updated_at`` from the last request."""
    j = lots.join(effects, lots["inventory_lot_id"] == effects["_lot"], "left")
    moved = F.col("move_rid").isNotNull()
    replaced = {
        "current_location_id": F.when(moved, F.col("move.loc")).otherwise(F.col("current_location_id")),
        "warehouse_zone": F.when(moved, F.col("move.zone")).otherwise(F.col("warehouse_zone")),
        "status": F.when(F.col("end_action") == "deplete", F.lit("depleted"))
        .when(F.col("end_action") == "delete", F.lit("deleted"))
        .otherwise(F.col("status")),
        "updated_at": F.coalesce(F.col("last_ts"), F.col("updated_at")),
    }
    return j.select(*[replaced.get(c, F.col(c)).alias(c) for c in LOT_COLUMNS])


def search_commands(
    selected: DataFrame,
    action: str,
    to_location_id: int | None,
    zone: str | None,
    as_of: str,
    request_id: int = 1,
) -> DataFrame:
    """One bulk request over the lots of ``selected`` (e.g. a search result)."""
    return selected.select(
        F.lit(request_id).cast("long").alias("request_id"),
        F.lit(as_of).cast("timestamp_ntz").alias("ts"),
        F.col("inventory_lot_id"),
        F.lit(action).cast("string").alias("action"),
        F.lit(to_location_id).cast("long").alias("to_location_id"),
        F.lit(zone).cast("string").alias("warehouse_zone"),
    )


def create_bins(inv: Inventory, requests: DataFrame, as_of: str) -> Change:
    """Create single bins from requests in ``request_id`` order.

    outcome, first that applies: zone (Warehouse location without a zone
    A..E), exists (number stored in any status or created by an earlier
    request), invalid (unknown category, purpose, location or non-null
    event), else created. Bin numbers are used exactly as given.
    """
    locs = _location_names(inv.locations)
    cats = inv.categories.select(F.col("category_id").alias("_cat")).distinct()
    purs = inv.purposes.select(F.col("storage_purpose_id").alias("_pur")).distinct()
    evs = inv.events.select(F.col("event_id").alias("_ev")).distinct()
    stored = inv.lots.select(F.col("bin_number").alias("_stored")).distinct()
    r = (
        requests.join(locs, requests["location_id"] == locs["_loc_id"], "left")
        .join(cats, requests["category_id"] == cats["_cat"], "left")
        .join(purs, requests["storage_purpose_id"] == purs["_pur"], "left")
        .join(evs, requests["event_id"] == evs["_ev"], "left")
    )
    zone_fail = (F.col("_loc_name") == WAREHOUSE) & normalize_zone(
        F.col("_loc_name"), F.col("warehouse_zone")
    ).isNull()
    zone_fail = F.coalesce(zone_fail, F.lit(False))
    invalid = (
        F.col("_cat").isNull()
        | F.col("_pur").isNull()
        | F.col("_loc_id").isNull()
        | (F.col("event_id").isNotNull() & F.col("_ev").isNull())
    )
    r = r.withColumns({"_zone_fail": zone_fail, "_invalid": invalid})
    passes = ~F.col("_zone_fail") & ~F.col("_invalid")

    # Requests with a number: look it up and find the first passing request per number.
    named = r.where(F.col("bin_number") != "")
    named = named.join(stored, named["bin_number"] == stored["_stored"], "left").withColumn(
        "_is_stored", F.col("_stored").isNotNull()
    )
    winners = (
        named.where(passes & ~F.col("_is_stored"))
        .groupBy(F.col("bin_number").alias("_wbin"))
        .agg(F.min("request_id").alias("_winner"))
    )
    named = named.join(winners, named["bin_number"] == winners["_wbin"], "left").drop("_stored", "_wbin")

    # Blank numbers are one shared key: two scalars replace both lookups, so the
    # blank requests never meet in one task of a join.
    blank_stored = inv.lots.where(F.col("bin_number") == "").limit(1).count() > 0
    blank = r.where(F.col("bin_number") == "")
    first_blank = None
    if not blank_stored:
        first_blank = blank.where(passes).agg(F.min("request_id").alias("m")).first()["m"]
    blank = blank.withColumns(
        {
            "_is_stored": F.lit(blank_stored),
            "_winner": F.lit(first_blank).cast("long"),
        }
    )
    r = named.unionByName(blank)
    exists = F.col("_is_stored") | (F.col("_winner") < F.col("request_id"))
    outcome = (
        F.when(F.col("_zone_fail"), F.lit("zone"))
        .when(exists, F.lit("exists"))
        .when(F.col("_invalid"), F.lit("invalid"))
        .otherwise(F.lit("created"))
    )
    message = (
        F.when(F.col("_zone_fail"), F.lit(ZONE_REQUIRED_ON_CREATE))
        .when(
            exists,
            F.concat(F.lit("Bin "), F.col("bin_number"), F.lit(" already exists. Refresh and try again.")),
        )
    )
    decided = r.withColumns({"outcome": outcome, "message": message})
    created = decided.where(F.col("outcome") == "created")
    now = F.lit(as_of).cast("timestamp_ntz")
    top = maxima({"lot": (inv.lots, "inventory_lot_id"), "txn": (inv.ledger, "transaction_id")})
    # A created bin and its 'add' row take ids in the same request order.
    created = assign_dense_ids(created, ["request_id"], "_rank", 0).withColumns(
        {
            "inventory_lot_id": F.lit(top["lot"]).cast("long") + F.col("_rank"),
            "transaction_id": F.lit(top["txn"]).cast("long") + F.col("_rank"),
        }
    )
    new_lots = created.select(
        "inventory_lot_id",
        "bin_number",
        "category_id",
        "storage_purpose_id",
        F.col("location_id").alias("current_location_id"),
        normalize_zone(F.col("_loc_name"), F.col("warehouse_zone")).alias("warehouse_zone"),
        "event_id",
        F.lit(1).cast("int").alias("quantity_on_hand"),
        F.lit(ACTIVE).alias("status"),
        now.alias("date_added"),
        now.alias("updated_at"),
    )
    new_ledger = created.select(
        "transaction_id",
        "inventory_lot_id",
        F.lit("add").alias("transaction_type"),
        F.lit(1).cast("int").alias("quantity"),
        F.lit(None).cast("long").alias("from_location_id"),
        F.col("location_id").alias("to_location_id"),
        "event_id",
        F.coalesce(F.col("note"), F.lit(DEFAULT_CREATE_NOTE)).alias("reason_note"),
        now.alias("transaction_datetime"),
    )
    return Change(
        inventory=inv.replace(
            lots=inv.lots.unionByName(new_lots), ledger=inv.ledger.unionByName(new_ledger)
        ),
        new_ledger_rows=new_ledger,
        outcomes=decided.select("request_id", "bin_number", "outcome", "message"),
        new_lots=new_lots,
    )


def _parse_form_date(c: F.Column) -> tuple[F.Column, F.Column]:
    """(blank, parsed) for a form date written yyyy-mm-dd or mm/dd/yyyy."""
    s = clean_text(c)
    iso = F.when(s.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(s, "yyyy-MM-dd"))
    us = F.when(s.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(s, "MM/dd/yyyy"))
    return s == "", F.coalesce(iso, us)


def add_events(events: DataFrame, requests: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Add events from form posts in ``request_id`` order.

    Returns (added events, outcomes). outcome, first that applies:
    missing (no name), exists (name equal, case-sensitively, to a stored
    name or one added by an earlier request), bad_date, else added. Names
    are used as given; blank dates become NULL; notes default to ''; the
    flag is true when absent or exactly '1'.
    """
    stored = events.select(F.col("event_name").alias("_stored")).distinct()
    start_blank, start = _parse_form_date(F.col("start_date"))
    end_blank, end = _parse_form_date(F.col("end_date"))
    r = requests.join(stored, requests["event_name"] == stored["_stored"], "left").withColumns(
        {
            "_missing": F.col("event_name").isNull(),
            "_bad_date": (~start_blank & start.isNull()) | (~end_blank & end.isNull()),
            "_start": start,
            "_end": end,
        }
    )
    winners = (
        r.where(~F.col("_missing") & F.col("_stored").isNull() & ~F.col("_bad_date"))
        .groupBy(F.col("event_name").alias("_wname"))
        .agg(F.min("request_id").alias("_winner"))
    )
    r = r.join(winners, r["event_name"] == winners["_wname"], "left")
    exists = F.col("_stored").isNotNull() | (F.col("_winner") < F.col("request_id"))
    outcome = (
        F.when(F.col("_missing"), F.lit("missing"))
        .when(exists, F.lit("exists"))
        .when(F.col("_bad_date"), F.lit("bad_date"))
        .otherwise(F.lit("added"))
    )
    r = r.withColumn("outcome", outcome)
    added = F.col("outcome") == "added"
    notes = F.when(F.col("notes").isNull() | (F.col("notes") == ""), F.lit("")).otherwise(F.col("notes"))
    flag = F.col("is_active").isNull() | (F.col("is_active") == "1")
    outcomes = r.select(
        "request_id",
        "outcome",
        "event_name",
        F.when(added, F.col("_start")).alias("start_date"),
        F.when(added, F.col("_end")).alias("end_date"),
        F.when(added, notes).alias("notes"),
        F.when(added, flag).alias("is_active"),
    )
    new_rows = assign_dense_ids(
        outcomes.where(F.col("outcome") == "added"), ["request_id"], "event_id", max_id(events, "event_id")
    ).select(
        "event_id",
        "event_name",
        "start_date",
        "end_date",
        "notes",
        "is_active",
        F.lit(as_of).cast("timestamp_ntz").alias("created_at"),
    )
    return new_rows, outcomes


def archive_events(inv: Inventory, archive_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Archive requested events unless they still hold active bins.

    Returns (new events table, outcomes). Archiving changes no bin, so the
    requests are independent of each other.
    """
    counts = (
        inv.lots.where((F.col("status") == ACTIVE) & F.col("event_id").isNotNull())
        .groupBy(F.col("event_id").alias("_eid"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    known = inv.events.select(F.col("event_id").alias("_known")).distinct()
    r = archive_requests.join(counts, archive_requests["event_id"] == counts["_eid"], "left").join(
        known, archive_requests["event_id"] == known["_known"], "left"
    )
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    outcome = (
        F.when(F.col("_known").isNull(), F.lit("unknown"))
        .when(n > 0, F.lit("refused"))
        .otherwise(F.lit("archived"))
    )
    outcomes = r.select(
        "request_id",
        "event_id",
        n.alias("active_bin_count"),
        outcome.alias("outcome"),
        F.when(outcome == "refused", F.lit(ARCHIVE_REFUSED)).alias("message"),
    )
    archived = outcomes.where(F.col("outcome") == "archived").select(F.col("event_id").alias("_arch")).distinct()
    ev = inv.events
    new_events = ev.join(archived, ev["event_id"] == archived["_arch"], "left").select(
        *[
            (F.when(F.col("_arch").isNotNull(), F.lit(False)).otherwise(F.col("is_active")).alias(c))
            if c == "is_active"
            else F.col(c)
            for c in EVENT_COLUMNS
        ]
    )
    return new_events, outcomes
