"""Corrections of the stored tables: names stored twice, ledger rows that are missing, and changes that imports skipped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binledger.functions.text import WAREHOUSE, action_note, fold, strip
from binledger.operators.ordered import assign_dense_ids
from binledger.plans.commands import DEFAULT_CREATE_NOTE
from binledger.plans.ingest import normalize_records, upload_records
from binledger.plans.ledger import rebuild_state
from binledger.sources.tables import Inventory

_ENDED = {"depleted": "deplete", "deleted": "delete"}


def merge_names(rows: DataFrame, id_col: str, name_col: str) -> tuple[DataFrame, DataFrame]:
    """(one row for each name, removed_id and kept_id of every other row).

    Names are equal when only case or outer white space differs. The lowest id is kept. It is active if any of its group was,
    and takes what it lacks from the lowest id that has it. Rows without a name are never merged.
    """
    key = [fold(strip(name_col)).alias("_name"), F.when(F.col(name_col).isNull(), F.col(id_col)).alias("_unnamed")]
    merged = {c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col(id_col))) for c in rows.columns if c != id_col}
    merged |= {id_col: F.min(id_col), "is_active": F.bool_or("is_active")}
    kept = rows.groupBy(*key).agg(*[merged[c].alias(c) for c in rows.columns])
    lowest = kept.select("_name", F.col(id_col).alias("kept_id"))
    named = rows.select(key[0], F.col(id_col).alias("removed_id"))
    return kept.select(*rows.columns), named.join(lowest, "_name").where("removed_id <> kept_id").select("removed_id", "kept_id")


def with_kept_ids(rows: DataFrame, column: str, removed: DataFrame) -> DataFrame:
    """``rows`` with every removed id in ``column`` replaced by the kept one."""
    new = removed.select(F.col("removed_id").alias("_removed"), F.col("kept_id").alias("_kept"))
    joined = rows.join(new, F.col(column) == F.col("_removed"), "left")
    return joined.withColumn(column, F.coalesce("_kept", column)).select(*rows.columns)


def missing_ledger_rows(lots: DataFrame, ledger: DataFrame, as_of: str | None = None) -> DataFrame:
    """The ledger rows that bring every lot's history in line with the lot.

    A lot without history gets an 'add', one that its history puts elsewhere a 'move', and then a depleted or deleted lot whose
    history says otherwise a 'deplete' or 'delete'. All get the time ``as_of``, by default now, or just after the latest stored
    row if that is later, and ids above the stored ones.
    """
    told = rebuild_state(ledger).select(F.col("inventory_lot_id").alias("_lot"), F.col("status").alias("_status"), F.col("location_id").alias("_location"))
    here, unplaced = F.col("current_location_id"), F.lit(None).cast("long")

    def row(kind: F.Column, origin: F.Column, target: F.Column, event: F.Column, note: F.Column) -> F.Column:
        return F.struct(
            kind.alias("transaction_type"), origin.alias("from_location_id"), target.alias("to_location_id"), event.alias("event_id"), note.alias("reason_note")
        )

    def action(kind: F.Column, origin: F.Column, target: F.Column) -> F.Column:
        return row(kind, origin, target, unplaced, action_note(kind, "bin_number"))

    end = F.coalesce(*[F.when(F.col("status") == status, F.lit(kind)) for status, kind in _ENDED.items()])
    steps = F.array_compact(
        F.array(
            F.when(F.col("_lot").isNull(), row(F.lit("add"), unplaced, here, F.col("event_id"), F.lit(DEFAULT_CREATE_NOTE))),
            F.when(F.col("_lot").isNotNull() & ~here.eqNullSafe(F.col("_location")), action(F.lit("move"), F.col("_location"), here)),
            F.when(end.isNotNull() & ~F.col("status").eqNullSafe(F.col("_status")), action(end, here, unplaced)),
        )
    )
    found = lots.join(told, F.col("inventory_lot_id") == F.col("_lot"), "left").select("inventory_lot_id", F.posexplode(steps).alias("_step", "_row"))
    top = ledger.agg(F.max("transaction_id").alias("id"), F.max("transaction_datetime").alias("time")).first()
    numbered = assign_dense_ids(found, ["inventory_lot_id", "_step"], "transaction_id", top["id"] or 0)
    now = dt.datetime.fromisoformat(as_of) if as_of else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    time = F.lit(str(max(now, top["time"] + dt.timedelta(microseconds=1)) if top["time"] else str(now))).cast("timestamp_ntz")
    return numbered.select(
        "transaction_id",
        "inventory_lot_id",
        "_row.transaction_type",
        F.lit(1).alias("quantity"),
        "_row.from_location_id",
        "_row.to_location_id",
        "_row.event_id",
        "_row.reason_note",
        time.alias("transaction_datetime"),
    )


def missed_bin_changes(inv: Inventory, upload_rows: DataFrame) -> DataFrame:
    """What the latest upload record of a stored bin says differently from the bin, one row for each field.

    Imports skip records of stored bins, so a change that a user sent this way is lost. Only complete records sent after the
    bin's last update count. A record that names no zone or event changes neither.
    """
    records = normalize_records(upload_records(upload_rows))
    for field in ("bin_number", "category", "storage_purpose", "location"):
        records = records.where(F.col(field) != "")
    # If any record of a number is later than the bin's update, the latest one is. So one row for each number meets the bins.
    order = F.struct("upload_time", "upload_id", "row_number")
    fields = F.struct("upload_time", "upload_id", "row_number", "category", "storage_purpose", "location", "warehouse_zone", "event")
    latest = records.groupBy(F.col("bin_number").alias("_bin")).agg(F.max_by(fields, order).alias("sent"))
    bins = inv.lots.join(latest, (F.col("bin_number") == F.col("_bin")) & (F.col("updated_at") < F.col("sent.upload_time")))
    for rows, key, name, lot_key in (
        (inv.categories, "category_id", "category_name", "category_id"),
        (inv.purposes, "storage_purpose_id", "purpose_name", "storage_purpose_id"),
        (inv.locations, "location_id", "location_name", "current_location_id"),
        (inv.events, "event_id", "event_name", "event_id"),
    ):
        names = rows.select(F.col(key).alias(f"_{key}"), name)
        bins = bins.join(names, F.col(lot_key) == F.col(f"_{key}"), "left")

    def change(field: str, stored: str, differs: F.Column) -> F.Column:
        return F.when(differs, F.struct(F.lit(field).alias("field"), F.col(stored).alias("stored_value"), F.col(f"sent.{field}").alias("uploaded_value")))

    def renamed(field: str, stored: str) -> F.Column:
        return ~fold(stored).eqNullSafe(fold(f"sent.{field}"))

    def replaced(field: str, stored: str) -> F.Column:
        return (F.col(f"sent.{field}") != "") & ~F.col(stored).eqNullSafe(F.col(f"sent.{field}"))

    in_warehouse = (F.col("location_name") == WAREHOUSE) & ~renamed("location", "location_name")
    changes = F.array(
        change("category", "category_name", renamed("category", "category_name")),
        change("storage_purpose", "purpose_name", renamed("storage_purpose", "purpose_name")),
        change("location", "location_name", renamed("location", "location_name")),
        change("warehouse_zone", "warehouse_zone", in_warehouse & replaced("warehouse_zone", "warehouse_zone")),
        change("event", "event_name", replaced("event", "event_name")),
    )
    found = bins.select("inventory_lot_id", F.explode(F.array_compact(changes)).alias("change"), "sent.upload_id", "sent.row_number")
    return found.select("inventory_lot_id", "change.*", "upload_id", "row_number")
