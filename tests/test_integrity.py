"""Integrity checks find each planted fault and nothing in clean tables."""

from __future__ import annotations

import datetime as dt

from binledger.plans import integrity
from binledger.sources.tables import Inventory, table_schema

T0 = dt.datetime(2024, 1, 1)


def _inv(spark, lots, ledger, categories=None):
    # Small made-up tables with one fault of each kind planted below.
    cats = categories or [(1, "Denim", None, True, T0), (2, "Linens", "Home", True, T0)]
    return Inventory(
        categories=spark.createDataFrame(cats, table_schema("categories")),
        purposes=spark.createDataFrame([(1, "Event", True)], table_schema("storage_purposes")),
        locations=spark.createDataFrame([(1, "Warehouse", None, None, True, T0)], table_schema("locations")),
        events=spark.createDataFrame([(1, "Spring Sale", None, None, None, True, T0)], table_schema("store_events")),
        lots=spark.createDataFrame(lots, table_schema("inventory_lots")),
        ledger=spark.createDataFrame(ledger, table_schema("inventory_transactions")),
    )


def _lot(i, bin_number, cat=1, zone="A", event=1, qty=1, status="active"):
    return (i, bin_number, cat, 1, 1, zone, event, qty, status, T0, T0)


def _txn(i, lot, kind="add", qty=1, to=1):
    return (i, lot, kind, qty, None, to, None, None, T0)


def test_clean_tables_have_no_violations(spark):
    inv = _inv(spark, [_lot(1, "000001"), _lot(2, "000002")], [_txn(1, 1), _txn(2, 2), _txn(2, 2)])
    assert integrity.all_violations(inv).count() == 0


def test_each_planted_fault_is_found(spark):
    lots = [
        _lot(1, "000001"),
        _lot(2, "000001"),  # repeated bin number
        _lot(3, "000003", cat=9),  # unknown category
        _lot(4, "000004", zone="b"),  # zone outside A..E
        _lot(5, "000005", qty=-1),  # negative quantity
        (6, None, 1, 1, 1, None, None, 1, "active", T0, T0),  # missing bin number
    ]
    ledger = [_txn(1, 1), _txn(1, 1), _txn(2, 77), _txn(3, 1, qty=0), _txn(4, 1), (4, 1, "move", 1, 1, 1, None, None, T0)]
    got = {tuple(r) for r in integrity.check_not_null(_inv(spark, lots, ledger)).collect()}
    assert got == {("inventory_lots", "not_null:bin_number", 6)}
    got = {tuple(r) for r in integrity.check_unique(_inv(spark, lots, ledger)).collect()}
    assert got == {
        ("inventory_lots", "unique:bin_number", 1),
        ("inventory_lots", "unique:bin_number", 2),
        ("inventory_transactions", "unique:transaction_id", 4),
    }
    got = {tuple(r) for r in integrity.check_foreign_keys(_inv(spark, lots, ledger)).collect()}
    assert got == {("inventory_lots", "fk:category_id", 3), ("inventory_transactions", "fk:inventory_lot_id", 2)}
    got = {tuple(r) for r in integrity.check_domains(_inv(spark, lots, ledger)).collect()}
    assert got == {
        ("inventory_lots", "check:warehouse_zone", 4),
        ("inventory_lots", "check:quantity_on_hand", 5),
        ("inventory_transactions", "check:quantity", 3),
    }
    report = {(r.table_name, r.rule): r.violations for r in integrity.integrity_report(_inv(spark, lots, ledger)).collect()}
    assert report[("inventory_transactions", "unique:transaction_id")] == 2
    assert report[("inventory_lots", "unique:bin_number")] == 2


def test_case_variants_are_not_unique_violations(spark):
    cats = [(1, "Denim", None, True, T0), (2, "denim", None, True, T0)]
    inv = _inv(spark, [_lot(1, "000001")], [_txn(1, 1)], categories=cats)
    assert integrity.check_unique(inv).count() == 0
