"""Corrections of stored tables hold after one run, and a second run finds nothing left to do."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from binledger import writes
from binledger.plans import corrections, insights, ledger
from binledger.sources.store import Store
from binledger.sources.tables import STORED_TABLES, load_inventory, table_schema
from tests.conftest import as_bag, data_dir

FOLDERS = ["sf0.01", "odd"]


def new_store(spark, folder: str) -> Store:
    return Store(spark, tempfile.mkdtemp(prefix="binledger-store-") + "/store", data_dir(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_a_repaired_ledger_agrees_with_the_lots(spark, folder):
    store = new_store(spark, folder)
    before = store.table("inventory_transactions").agg(F.max("transaction_id"), F.max("transaction_datetime")).first()
    writes.repair_ledger(store, "2020-01-01 00:00:00")
    rows = store.added("repair-ledger", "inventory_transactions").collect()
    assert sorted(r.transaction_id for r in rows) == list(range(before[0] + 1, before[0] + 1 + len(rows)))
    assert rows and all(r.transaction_datetime > before[1] and r.quantity == 1 and r.reason_note for r in rows)
    left = ledger.ledger_lot_reconciliation(store.table("inventory_lots"), store.table("inventory_transactions"))
    assert left.where("issue IN ('missing_ledger', 'location') OR issue = 'status' AND stored_value IN ('depleted', 'deleted')").count() == 0
    writes.repair_ledger(store, step="again")
    assert store.added("again", "inventory_transactions").count() == 0


def test_a_lot_without_any_ledger(spark, sf0001):
    inv = load_inventory(spark, sf0001)
    lots = inv.lots.where("status = 'deleted'").limit(1)
    rows = corrections.missing_ledger_rows(lots, inv.ledger.limit(0), "2024-01-01 00:00:00").orderBy("transaction_id").collect()
    assert [(r.transaction_id, r.transaction_type) for r in rows] == [(1, "add"), (2, "delete")]
    assert rows[0].to_location_id == rows[1].from_location_id == lots.first().current_location_id


def test_the_lowest_id_keeps_a_name_and_takes_what_it_lacks(spark):
    # Made up for the test.
    rows = [
        (3, " CAFÉ ", "Kitchen", True, None),
        (2, "Café", None, False, None),
        (5, "café", "Garden", None, None),
        (4, "Cafe", None, False, None),
        (6, None, None, True, None),
        (7, None, None, True, None),
    ]
    kept, removed = corrections.merge_names(spark.createDataFrame(rows, table_schema("categories")), "category_id", "category_name")
    assert {tuple(r)[:4] for r in kept.collect()} == {(2, "Café", "Kitchen", True), (4, "Cafe", None, False), (6, None, None, True), (7, None, None, True)}
    assert {tuple(r) for r in removed.collect()} == {(3, 2), (5, 2)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_merged_names_leave_no_reference_behind(spark, folder):
    store = new_store(spark, folder)
    bins = insights.category_name_variants(store.inventory()).groupBy("name_key").agg(F.sum("bin_count").alias("bins")).collect()
    writes.merge_duplicate_names(store)
    assert insights.category_name_variants(store.inventory()).count() == 0
    removed = store.result("merge-names", "removed")
    assert removed.where("table_name = 'categories'").count() >= len(bins) > 0
    for table, column, named in (("inventory_lots", "category_id", "categories"), ("inventory_lots", "event_id", "store_events"), ("inventory_transactions", "event_id", "store_events")):
        gone = removed.where(F.col("table_name") == named).select(F.col("removed_id").alias(column))
        assert store.table(table).join(gone, column, "left_semi").count() == 0
        assert store.table(table).count() == load_inventory(spark, data_dir(folder)).named()[table].count()
    names = store.table("categories").select(F.lower(F.trim("category_name")).alias("name_key"), "category_id")
    after = dict(store.table("inventory_lots").join(names, "category_id").groupBy("name_key").count().collect())
    assert all(after.get(r.name_key, 0) == r.bins for r in bins)

    before = {name: as_bag(store.table(name).collect()) for name in STORED_TABLES}
    writes.merge_duplicate_names(store, "again")
    assert store.result("again", "removed").count() == 0
    assert not [r for r in store.log if r["step"] == "again" and r["kind"] == "replace"]
    assert {name: as_bag(store.table(name).collect()) for name in STORED_TABLES} == before


@pytest.mark.parametrize("folder", FOLDERS)
def test_a_month_opens_with_what_the_last_one_left(spark, folder):
    rows = ledger.monthly_stock_statement(load_inventory(spark, data_dir(folder)).ledger).orderBy("location_id", "month").collect()
    for last, this in zip(rows, rows[1:], strict=False):
        assert this.opening == (last.closing if this.location_id == last.location_id else 0)
    assert all(r.closing >= 0 for r in rows)


def test_empty_tables_give_empty_reports(spark, sf0001):
    inv = load_inventory(spark, sf0001)
    none = inv.replace(ledger=inv.ledger.limit(0))
    assert ledger.monthly_stock_statement(none.ledger).count() == 0
    assert insights.bin_lifetime_by_category(none).count() == 0
