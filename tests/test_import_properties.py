"""Random small uploads: the set-based import equals the record-at-a-time model."""

from __future__ import annotations

import datetime as dt
import random
import re

import pandas as pd
import pytest

from binledger.plans import ingest
from binledger.sources.tables import Inventory, inventory_of, table_schema
from tests.conftest import as_bag
from tests.sequential import import_sequential

T0 = dt.datetime(2024, 1, 1)
PURPOSES = [(1, "Event", True), (2, "Carryover", True), (3, "event", True)]
LOCATIONS = [(1, "Warehouse", None, None, True, T0), (2, "Backroom", None, None, True, T0), (3, "warehouse", None, None, True, T0)]
CATEGORIES = [(1, "Denim", None, True, T0), (2, "denim", None, True, T0), (3, "Linens", None, True, T0)]
EVENTS = [(1, "Spring Sale", None, None, None, True, T0)]


def _uploads(rnd: random.Random, stored_max: int):
    """Made-up uploads that stress blank numbers against explicit ones."""
    uploads = []
    for u in range(rnd.randint(2, 7)):
        when = T0 + dt.timedelta(hours=rnd.choice([1, 2, 2, 3, 5]))  # ties on time
        records = []
        for r in range(2, 2 + rnd.randint(0, 9)):
            kind = rnd.random()
            if kind < 0.35:
                number = ""
            elif kind < 0.75:
                number = str(stored_max + rnd.randint(-1, 6))  # near the numbers blanks receive
            elif kind < 0.85:
                number = "0" + str(stored_max + rnd.randint(1, 3))  # extra leading zero
            else:
                number = rnd.choice(["A1", "-4", " 12 ", "99999999999999999999"])
            records.append(
                (
                    r,
                    {
                        "bin_number": number,
                        "category": rnd.choice(["Denim", " denim", "Toys", "toys ", "", "Linens"]),
                        "storage_purpose": rnd.choice(["Event", "event", "Carryover", "Nope", ""]),
                        "location": rnd.choice(["Warehouse", "warehouse", "Backroom", "Attic", ""]),
                        "warehouse_zone": rnd.choice(["a", " B", "F", "", None]),
                        "event": rnd.choice(["", "Spring Sale", "spring sale", "Fall Fair", None]),
                    },
                )
            )
        uploads.append((100 + u, when, records))
    if uploads and rnd.random() < 0.5:
        # A later upload re-sends an earlier file.
        src = rnd.choice(uploads)
        uploads.append((200, T0 + dt.timedelta(hours=9), src[2]))
    return uploads


@pytest.mark.parametrize("blank_bins", ["single", "sequence"])
@pytest.mark.parametrize("seed", range(5))
def test_random_uploads_match_sequential_model(spark, seed, blank_bins):
    rnd = random.Random(seed)
    stored_max = rnd.choice([0, 5, 120])
    lots = [
        (1, f"{stored_max:06d}", 1, 1, 2, None, None, 1, "active", T0, T0),
        (2, "B001", 1, 1, 2, None, None, 1, "deleted", T0, T0),
    ]
    inv = Inventory(
        categories=spark.createDataFrame(CATEGORIES, table_schema("categories")),
        purposes=spark.createDataFrame(PURPOSES, table_schema("storage_purposes")),
        locations=spark.createDataFrame(LOCATIONS, table_schema("locations")),
        events=spark.createDataFrame(EVENTS, table_schema("store_events")),
        lots=spark.createDataFrame(lots, table_schema("inventory_lots")),
        ledger=spark.createDataFrame([], table_schema("inventory_transactions")),
    )
    uploads = _uploads(rnd, stored_max)
    rows = [
        (uid, f"u{uid}.csv", when, r, f["bin_number"], f["category"], f["storage_purpose"], f["location"],
         f["warehouse_zone"], f["event"])
        for uid, when, recs in uploads
        for r, f in recs
    ]
    df = spark.createDataFrame(rows, table_schema("upload_rows"))
    result = ingest.import_uploads(inv, ingest.upload_records(df), blank_bins=blank_bins)
    got = {(r.upload_id, r.row_number): (r.bin_number, r.outcome, r.message) for r in result.outcomes.collect()}

    def pdf(items, name):
        return pd.DataFrame(items, columns=[f.name for f in table_schema(name).fields])

    want, cats, evs, new_lots = import_sequential(
        uploads,
        pdf(lots, "inventory_lots"),
        pdf(CATEGORIES, "categories"),
        pdf(EVENTS, "store_events"),
        pdf(PURPOSES, "storage_purposes"),
        pdf(LOCATIONS, "locations"),
        blank_bins=blank_bins,
    )
    assert got == want
    assert sorted(tuple(r) for r in result.new_categories.collect()) == sorted(cats)
    assert sorted(tuple(r) for r in result.new_events.collect()) == sorted(evs)
    got_lots = sorted(
        tuple(r)
        for r in result.new_lots.select(
            "inventory_lot_id", "bin_number", "category_id", "storage_purpose_id",
            "current_location_id", "warehouse_zone", "event_id",
        ).collect()
    )
    assert got_lots == sorted(new_lots)


def test_import_moves_only_what_it_needs(spark, monkeypatch):
    stages, plans, materialize = {}, {}, ingest.materialize

    def seen(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        stages[name] = materialize(df, name)
        return stages[name]

    monkeypatch.setattr(ingest, "materialize", seen)
    t = dt.datetime(2024, 1, 1)
    tables = {
        "categories": [(1, "Denim", None, True, t)],
        "storage_purposes": [(1, "Event", True)],
        "locations": [(1, "Warehouse", None, None, True, t)],
        "store_events": [],
        "inventory_lots": [(1, "000001", 1, 1, 1, "A", None, 1, "active", t, t)],
        "inventory_transactions": [],
    }
    frames = {name: spark.createDataFrame(rows, table_schema(name)) for name, rows in tables.items()}
    inv = inventory_of({name: (lambda df=df: df) for name, df in frames.items()})
    rows = [(1, "f", t, k, b, "Denim", p, "warehouse", "a", "Fair") for k, b, p in [(2, "1", "event"), (3, "2", "event"), (4, "3", "none"), (5, "2", "event"), (5, "2", "event")]]
    rows = ingest.delivered_records(spark.createDataFrame(rows, table_schema("upload_rows")))
    result = ingest.import_uploads(inv, rows)
    assert sorted((r.row_number, r.outcome, r.message) for r in result.outcomes.collect()) == [
        (2, "exists", "Row 2: bin 000001 already exists."),
        (3, "created", None),
        (4, "purpose", "Row 4: purpose 'none' was not found."),
        (5, "exists", "Row 5: bin 000002 already exists."),
    ]
    assert not {"storage_purpose", "location", "purpose_name", "location_name"} & set(stages["import-records"].columns)
    decided = {r.row_number: r for r in stages["import-decided"].collect()}
    assert decided[3].event == "Fair" and decided[2].event is None and decided[5].category is None
    assert "message" not in stages["import-decided"].columns
    # Repeated records are found by their places; the records themselves are not sorted or dealt out for it.
    assert "hashpartitioning(upload_id" not in plans["import-records"] and "first(category" not in plans["import-records"]
    assert [r._row for r in stages["import-repeated"].collect()] == [5]


def test_records_delivered_twice_are_imported_once(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(u, "f", t, k, b, "Toys", "Event", "Backroom", "", "Fair") for u in (1, 2) for k, b in ((2, ""), (3, "7"), (4, ""), (None, "8"))]
    frames = {
        "categories": CATEGORIES, "storage_purposes": PURPOSES, "locations": LOCATIONS, "store_events": EVENTS,
        "inventory_lots": [], "inventory_transactions": [],
    }
    inv = inventory_of({name: (lambda name=name, r=r: spark.createDataFrame(r, table_schema(name))) for name, r in frames.items()})
    for blank_bins in ("single", "sequence"):
        found = []
        for delivered in (rows, rows * 3):
            records = ingest.delivered_records(spark.createDataFrame(delivered, table_schema("upload_rows")))
            result = ingest.import_uploads(inv, records, blank_bins=blank_bins)
            found.append([as_bag(df.collect()) for df in (result.outcomes, result.new_lots, result.new_ledger_rows, result.new_events)])
        assert found[0] == found[1]
        assert sum(found[0][0].values()) == len(rows)


def test_many_repeated_records_do_not_move_the_others(spark, monkeypatch):
    places = [(u, r) for u in range(3) for r in (None, *range(2000))]
    copied = [p for k, p in enumerate(places) if k % 5 == 0]
    records = spark.createDataFrame([(*p, "Denim") for p in places + copied * 2], "upload_seq long, row_number long, category string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the repeated places were too many to broadcast
    try:
        for bits in (ingest._PLACE_BITS, 64):  # with 64 bits, most other records share a bit with a repeated one
            monkeypatch.setattr(ingest, "_PLACE_BITS", bits)
            once = ingest._once(records, ingest._repeated(records))
            assert as_bag(once.collect()) == as_bag((*p, "Denim") for p in places)
            assert "SortMergeJoin" not in once._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_records_stay_where_they_are_however_many_uploads_there_are(spark, monkeypatch):
    plans, materialize = {}, ingest.materialize

    def seen(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return materialize(df, name)

    monkeypatch.setattr(ingest, "materialize", seen)
    frames = {
        "categories": CATEGORIES, "storage_purposes": PURPOSES, "locations": LOCATIONS, "store_events": EVENTS,
        "inventory_lots": [], "inventory_transactions": [],
    }
    inv = inventory_of({name: (lambda name=name, r=r: spark.createDataFrame(r, table_schema(name))) for name, r in frames.items()})
    # The later an upload's id, the earlier it came. The rows of upload 0 show two times, of which the first decides.
    times = [T0 + dt.timedelta(minutes=5000 - u) for u in range(3000)]
    rows = [(u, "f", times[u], 2, str(1 + u % 1500), "Toys", "Event", "Backroom", "", "") for u in range(3000)]
    rows += [(0, "f", T0, 3, "9999", "Toys", "Event", "Backroom", "", "")]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")  # as if the uploads were too many to broadcast
    try:
        result = ingest.import_uploads(inv, ingest.delivered_records(spark.createDataFrame(rows, table_schema("upload_rows"))))
        created = {(r.upload_id, r.row_number) for r in result.outcomes.where("outcome = 'created'").collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert created == {(0, 2), (0, 3)} | {(u, 2) for u in range(1501, 3000)}
    added = result.new_lots.where("bin_number in ('000001', '009999')").collect()
    assert {r.bin_number: r.date_added for r in added} == {"000001": times[0], "009999": T0}
    assert "hashpartitioning(upload_id" not in plans["import-records"]
    assert not re.search(r"_wbin#\d+\], LeftOuter", plans["import-decided"])  # nor do they move to meet their number
