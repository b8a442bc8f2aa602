"""The set-based import and bulk actions agree with row-at-a-time application."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from binledger.plans import commands, ingest
from binledger.sources.tables import load_inventory, read_table
from tests.sequential import apply_commands_sequential, import_sequential

FIELDS = ["bin_number", "category", "storage_purpose", "location", "warehouse_zone", "event"]


def _pdf(path, name):
    return pd.read_parquet(f"{path}/{name}.parquet")


def _uploads(rows: pd.DataFrame):
    rows = rows.drop_duplicates(["upload_id", "row_number"])
    out = []
    for uid, g in rows.groupby("upload_id"):
        recs = [(int(r.row_number), {f: getattr(r, f) for f in FIELDS}) for r in g.itertuples()]
        out.append((int(uid), g["uploaded_at"].min(), recs))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_import_matches_sequential(spark, which, request):
    folder = request.getfixturevalue(which)
    inv = load_inventory(spark, folder)
    result = ingest.import_uploads(inv, ingest.upload_records(read_table(spark, folder, "upload_rows")))
    got = {
        (r.upload_id, r.row_number): (r.bin_number, r.outcome, r.message)
        for r in result.outcomes.collect()
    }
    want, cats, evs, lots = import_sequential(
        _uploads(_pdf(folder, "upload_rows")),
        _pdf(folder, "inventory_lots"),
        _pdf(folder, "categories"),
        _pdf(folder, "store_events"),
        _pdf(folder, "storage_purposes"),
        _pdf(folder, "locations"),
    )
    assert len(got) == len(want)
    diff = [(k, got.get(k), v) for k, v in want.items() if got.get(k) != v]
    assert not diff[:10]
    got_cats = sorted(tuple(r) for r in result.new_categories.collect())
    assert got_cats == sorted(cats)
    got_evs = sorted(tuple(r) for r in result.new_events.collect())
    assert got_evs == sorted(evs)
    got_lots = sorted(
        tuple(r)
        for r in result.new_lots.select(
            "inventory_lot_id", "bin_number", "category_id", "storage_purpose_id",
            "current_location_id", "warehouse_zone", "event_id",
        ).collect()
    )
    assert got_lots == sorted(lots)
    ledger = result.new_ledger_rows.select("inventory_lot_id", "transaction_type", "reason_note").collect()
    assert sorted((r.inventory_lot_id, r.reason_note) for r in ledger) == sorted(
        (lot[0], f"Bin {lot[1]} uploaded from CSV") for lot in lots
    )


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_bulk_actions_match_sequential(spark, which, request):
    folder = request.getfixturevalue(which)
    inv = load_inventory(spark, folder)
    cmds = read_table(spark, folder, "bin_commands")
    change = commands.apply_actions(inv, cmds)
    lots_pd = _pdf(folder, "inventory_lots")
    start = {
        int(r.inventory_lot_id): {
            "status": r.status,
            "loc": int(r.current_location_id),
            "zone": r.warehouse_zone,
            "updated_at": r.updated_at,
            "bin": r.bin_number,
        }
        for r in lots_pd.itertuples()
    }
    locs = _pdf(folder, "locations")
    names = {int(i): n for i, n in sorted(zip(locs.location_id, locs.location_name), reverse=True)}
    cmd_rows = [
        (
            int(r.request_id), r.ts, int(r.inventory_lot_id), r.action,
            None if pd.isna(r.to_location_id) else int(r.to_location_id), r.warehouse_zone,
        )
        for r in _pdf(folder, "bin_commands").itertuples()
    ]
    want_lots, want_ledger = apply_commands_sequential(cmd_rows, start, names)
    got = {
        r.inventory_lot_id: (r.status, r.current_location_id, r.warehouse_zone, pd.Timestamp(r.updated_at))
        for r in change.inventory.lots.collect()
    }
    for lot, s in want_lots.items():
        assert got[lot] == (s["status"], s["loc"], s["zone"], pd.Timestamp(s["updated_at"])), lot
    got_ledger = change.new_ledger_rows.orderBy("transaction_id").collect()
    assert len(got_ledger) == len(want_ledger)
    base = int(_pdf(folder, "inventory_transactions").transaction_id.max())
    for i, (row, w) in enumerate(zip(got_ledger, want_ledger)):
        assert row.transaction_id == base + i + 1
        assert (row.inventory_lot_id, row.transaction_type, row.from_location_id, row.to_location_id,
                row.reason_note) == w[1:6]
        assert pd.Timestamp(row.transaction_datetime) == pd.Timestamp(w[6])
