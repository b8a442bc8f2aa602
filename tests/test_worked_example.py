"""A small hand-checked inventory: reports, search, import, actions and archiving."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from binledger.plans import commands, ingest, reports
from binledger.sources import csv_files
from binledger.sources.tables import Inventory, table_schema

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 1, 2)
AS_OF = "2024-06-01 00:00:00"


@pytest.fixture(scope="module")
def inv(spark):
    # A made-up starting state: four locations, six categories, two purposes,
    # four events (one archived), six lots and their eight ledger rows.
    locations = [
        (1, "Warehouse", "Storage", "", True, T0),
        (2, "Backroom", "Storage", "", True, T0),
        (3, "STS", "Staging", "", True, T0),
        (4, "LTS", "Storage", "", True, T0),
    ]
    categories = [
        (1, "Closet Staples", "Clothing", True, T0),
        (2, "Fresh Fits", "Clothing", True, T0),
        (3, "Boutique", "Clothing", True, T0),
        (4, "Boutique Accessories", "Boutique", True, T0),
        (5, "Home/Office", "Home", True, T0),
        (6, "Media", "Media", True, T0),
    ]
    events = [
        (1, "Spring Sale", None, None, "", True, T0),
        (2, "Winter Gala", None, None, "", True, T0),
        (3, "Book Fair", None, None, "", True, T0),
        (4, "Old Promo", None, None, "", False, T0),
    ]
    lots = [
        (1, "000001", 1, 1, 1, "A", 1, 1, "active", T0, T0),
        (2, "000002", 1, 2, 1, "A", 1, 1, "active", T0, T0),
        (3, "000003", 3, 1, 2, None, None, 1, "active", T0, T0),
        (4, "000004", 6, 2, 4, None, 2, 1, "depleted", T0, T1),
        (5, "000010", 2, 1, 1, "B", 1, 1, "deleted", T0, T1),
        (6, "000005", 4, 2, 1, "E", 4, 1, "active", T0, T0),
    ]
    ledger = [(i, i, "add", 1, None, lot[4], lot[6], f"Bin {lot[1]} created", T0) for i, lot in enumerate(lots, 1)]
    ledger += [
        (7, 4, "deplete", 1, 4, None, None, "Bin 000004 marked depleted", T1),
        (8, 5, "delete", 1, 1, None, None, "Bin 000010 marked deleted", T1),
    ]
    return Inventory(
        categories=spark.createDataFrame(categories, table_schema("categories")),
        purposes=spark.createDataFrame([(1, "Event", True), (2, "Carryover", True)], table_schema("storage_purposes")),
        locations=spark.createDataFrame(locations, table_schema("locations")),
        events=spark.createDataFrame(events, table_schema("store_events")),
        lots=spark.createDataFrame(lots, table_schema("inventory_lots")),
        ledger=spark.createDataFrame(ledger, table_schema("inventory_transactions")),
    )


def _pairs(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_headline_reads(inv):
    assert tuple(reports.report_summary(inv).first()) == (4, 2, 2, 8)
    assert _pairs(reports.zone_counts(inv), "warehouse_zone", "total") == [
        ("A", 2), ("B", 0), ("C", 0), ("D", 0), ("E", 1)
    ]
    assert reports.next_bin_number(inv).first()[0] == "000011"
    assert tuple(reports.event_summary(inv).first()) == (5, 3, 3)


def test_per_dimension_reports(inv):
    assert _pairs(reports.event_inventory(inv), "event_name", "bin_count") == [
        ("Book Fair", 0), ("Old Promo", 1), ("Spring Sale", 2), ("Winter Gala", 0)
    ]
    assert _pairs(reports.inventory_by_category(inv), "category_name", "bin_count") == [
        ("Boutique", 1), ("Boutique Accessories", 1), ("Closet Staples", 2),
        ("Fresh Fits", 0), ("Home/Office", 0), ("Media", 0),
    ]
    assert _pairs(reports.inventory_by_location(inv), "location_name", "warehouse_zone", "bin_count") == [
        ("Backroom", "", 1), ("LTS", "", 0), ("STS", "", 0), ("Warehouse", "A", 2), ("Warehouse", "E", 1)
    ]
    assert _pairs(reports.inventory_by_storage_purpose(inv), "purpose_name", "bin_count") == [
        ("Carryover", 2), ("Event", 2)
    ]
    assert _pairs(reports.status_summary(inv), "status", "bin_count") == [
        ("active", 4), ("deleted", 1), ("depleted", 1)
    ]
    history = [r.transaction_id for r in reports.transaction_history(inv).collect()]
    assert history == [8, 7, 6, 5, 4, 3, 2, 1]


@pytest.mark.parametrize(
    "term,lots",
    [("BOUTIQUE", [3, 6]), ("spring", [1, 2]), ("0000_3", [3]), ("%", [1, 2, 3, 6]), ("warehouse", []), ("", [1, 2, 3, 6])],
)
def test_search(inv, term, lots):
    assert sorted(r.inventory_lot_id for r in reports.search_bins(inv, term).collect()) == lots


def test_import_of_one_file(spark, inv):
    # A made-up upload exercising every import rule once.
    content = (
        "Bin,Category,Purpose,Location,warehouse_quadrant,Event\n"
        "20,media,event,warehouse,c,Spring Sale\n"
        "4,Toys,Event,Backroom,,\n"
        "21,Garden,Resale,Backroom,,\n"
        "21,GARDEN,Carryover,STS,B,spring sale\n"
        "21,Tools,Resale,Roof,,\n"
        ",Media,Event,LTS,,\n"
        ",Media,Event,LTS,,\n"
        "22,,Event,LTS,,\n"
        "23,Media,Event,Warehouse,F,Fall Fest\n"
        "24,Media,Event,Roof,,\n"
        "A1,Media,Event,LTS,,\n"
        "1234567,Media,Event,LTS\n"
    )
    files = spark.createDataFrame(
        pd.DataFrame({"file_id": [1], "file_name": ["intake.csv"], "received_at": [T1], "content": [content]}),
        table_schema("upload_files"),
    )
    records, rejected = csv_files.read_upload_files(files)
    assert rejected.count() == 0
    result = ingest.import_uploads(inv, ingest.file_records(records, files))
    got = {r.row_number: (r.bin_number, r.outcome) for r in result.outcomes.collect()}
    assert got == {
        2: ("000020", "created"),
        3: ("000004", "exists"),
        4: ("000021", "purpose"),
        5: ("000021", "created"),
        6: ("000021", "exists"),
        7: ("000011", "created"),
        8: ("000011", "exists"),
        9: ("000022", "missing"),
        10: ("000023", "zone"),
        11: ("000024", "location"),
        12: ("0000A1", "created"),
        13: ("1234567", "created"),
    }
    assert [tuple(r)[:2] for r in result.new_categories.collect()] == [(7, "Garden")]
    assert [tuple(r)[:2] for r in result.new_events.collect()] == [(5, "spring sale")]
    lots = {r.bin_number: r for r in result.new_lots.collect()}
    assert lots["000020"].warehouse_zone == "C" and lots["000020"].category_id == 6 and lots["000020"].event_id == 1
    assert lots["000021"].warehouse_zone is None and lots["000021"].category_id == 7 and lots["000021"].event_id == 5
    assert sorted(r.inventory_lot_id for r in result.new_lots.collect()) == [7, 8, 9, 10, 11]
    summary = ingest.import_summary(result.outcomes).first()
    assert (summary.created_count, summary.skipped_count) == (5, 7)
    messages = {r.row_number: r.message for r in result.outcomes.collect()}
    assert messages[4] == "Row 4: purpose 'Resale' was not found."
    assert messages[9] == "Row 9: missing category, purpose, or location."
    assert messages[10] == "Row 10: Warehouse bins require zone A, B, C, D, or E."
    assert messages[6] == "Row 6: bin 000021 already exists."


def test_actions_in_order(spark, inv):
    ts = [T1 + dt.timedelta(hours=h) for h in range(6)]
    rows = [
        (1, ts[0], 1, "move", 2, "A"), (1, ts[0], 1, "move", 2, "A"), (1, ts[0], 99, "move", 2, "A"),
        (2, ts[1], 3, "move", 1, "F"),
        (3, ts[2], 3, "move", 1, " b "),
        (4, ts[3], 1, "deplete", None, None),
        (5, ts[4], 5, "deplete", None, None),
        (6, ts[5], 2, "move", None, None),
    ]
    change = commands.apply_actions(inv, spark.createDataFrame(rows, table_schema("bin_commands")))
    ledger = [
        (r.transaction_id, r.inventory_lot_id, r.transaction_type, r.from_location_id, r.to_location_id, r.reason_note)
        for r in change.new_ledger_rows.orderBy("transaction_id").collect()
    ]
    assert ledger == [
        (9, 1, "move", 1, 2, "Bin 000001 moved"),
        (10, 3, "move", 2, 1, "Bin 000003 moved"),
        (11, 1, "deplete", 2, None, "Bin 000001 marked depleted"),
        (12, 5, "deplete", 1, None, "Bin 000010 marked depleted"),
    ]
    lots = {r.inventory_lot_id: r for r in change.inventory.lots.collect()}
    assert (lots[1].current_location_id, lots[1].warehouse_zone, lots[1].status) == (2, None, "depleted")
    assert (lots[3].current_location_id, lots[3].warehouse_zone, lots[3].status) == (1, "B", "active")
    assert lots[5].status == "depleted"
    assert lots[2].updated_at == T0
    outcomes = {(r.request_id, r.inventory_lot_id): r.outcome for r in change.outcomes.collect()}
    assert outcomes[(1, 99)] == "unknown_lot" and outcomes[(2, 3)] == "rejected" and outcomes[(6, 2)] == "ignored"


def test_archive_guard(spark, inv):
    requests = spark.createDataFrame(
        [(i, e, T1) for i, e in enumerate([1, 2, 3, 4, 99], 1)], table_schema("archive_requests")
    )
    events, outcomes = commands.archive_events(inv, requests)
    got = {r.event_id: r.outcome for r in outcomes.collect()}
    assert got == {1: "refused", 2: "archived", 3: "archived", 4: "refused", 99: "unknown"}
    flags = {r.event_id: r.is_active for r in events.collect()}
    assert flags == {1: True, 2: False, 3: False, 4: False}


def test_create_bins(spark, inv):
    # Made-up create requests: a new bin, a taken number, a Warehouse bin
    # without a valid zone, an unknown category, and a repeat of the first.
    requests = spark.createDataFrame(
        [
            (1, "000030", 1, 1, 1, 1, " c ", None),
            (2, "000002", 1, 1, 2, None, None, "Bin 000002 created"),
            (3, "000031", 1, 1, 1, None, "Z", None),
            (4, "000032", 99, 1, 2, None, None, None),
            (5, "000030", 2, 2, 2, None, None, None),
            (6, "000033", 2, 2, 3, 3, None, "Bin 000033 created"),
        ],
        table_schema("bin_requests"),
    )
    change = commands.create_bins(inv, requests, AS_OF)
    got = {r.request_id: r.outcome for r in change.outcomes.collect()}
    assert got == {1: "created", 2: "exists", 3: "zone", 4: "invalid", 5: "exists", 6: "created"}
    lots = {r.bin_number: r for r in change.inventory.lots.where("inventory_lot_id > 6").collect()}
    assert (lots["000030"].inventory_lot_id, lots["000030"].warehouse_zone) == (7, "C")
    assert (lots["000033"].inventory_lot_id, lots["000033"].warehouse_zone, lots["000033"].event_id) == (8, None, 3)
    ledger = [(r.transaction_id, r.inventory_lot_id, r.reason_note) for r in change.new_ledger_rows.orderBy("transaction_id").collect()]
    assert ledger == [(9, 7, "Bin created"), (10, 8, "Bin 000033 created")]


def test_create_bins_with_blank_numbers(spark, inv):
    # Made-up requests whose number is blank: an invalid one first, then two valid ones.
    requests = spark.createDataFrame(
        [
            (1, "", 99, 1, 2, None, None, None),
            (2, "", 1, 1, 2, None, None, None),
            (3, "", 2, 2, 3, None, None, None),
            (4, "000040", 1, 1, 2, None, None, None),
        ],
        table_schema("bin_requests"),
    )
    change = commands.create_bins(inv, requests, AS_OF)
    got = {r.request_id: (r.outcome, r.message) for r in change.outcomes.collect()}
    assert got == {
        1: ("invalid", None),
        2: ("created", None),
        3: ("exists", "Bin  already exists. Refresh and try again."),
        4: ("created", None),
    }
    # Once a blank number is stored, every later blank request finds it taken.
    again = commands.create_bins(change.inventory, requests.where("request_id = 2"), AS_OF)
    assert [r.outcome for r in again.outcomes.collect()] == ["exists"]
