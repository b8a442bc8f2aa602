"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from binledger.plans import approx, ledger
from binledger.sources.tables import read_table, table_schema


def test_lots_touched_within_five_percent(spark, sf001):
    got = approx.approx_lots_touched_by_location(read_table(spark, sf001, "inventory_transactions")).toPandas()
    t = pd.read_parquet(f"{sf001}/inventory_transactions.parquet")
    t = t[t.transaction_type.isin(["add", "move"]) & t.to_location_id.notna()]
    t["month"] = t.transaction_datetime.dt.to_period("M").dt.to_timestamp().dt.date
    exact = t.groupby([t.to_location_id.astype("int64"), "month"]).inventory_lot_id.nunique()
    got = got.set_index(["location_id", "month"]).lots_estimate
    assert len(got) == len(exact)
    rel = (got.reindex(exact.index) - exact).abs() / exact
    assert (rel <= 0.05).mean() >= 0.95


def test_dwell_quantiles_within_one_percent_of_rank(spark, sf001):
    lg = read_table(spark, sf001, "inventory_transactions")
    got = approx.approx_dwell_quantiles(lg).toPandas().set_index("location_id")
    stays = ledger.bin_location_dwell(lg).toPandas()
    stays = stays[stays.hours.notna() & (stays.hours >= 0) & stays.location_id.notna()]
    for loc, g in stays.groupby("location_id"):
        h = np.sort(g.hours.to_numpy())
        n = len(h)
        assert got.loc[loc, "stays"] == n
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            est = got.loc[loc, col]
            lo, hi = np.searchsorted(h, est, "left"), np.searchsorted(h, est, "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_categories_cover_heavy_keys(spark, sf001):
    rows = read_table(spark, sf001, "upload_rows")
    got = approx.approx_top_upload_categories(rows).toPandas().set_index("category_key").approx_records
    u = pd.read_parquet(f"{sf001}/upload_rows.parquet").drop_duplicates(["upload_id", "row_number"])
    keys = u.category.fillna("").str.strip().str.lower()
    keys = keys[keys != ""]
    exact = keys.value_counts()
    total = len(u)
    heavy = exact[exact > 0.01 * total]
    assert len(got) <= 20
    for k, n in heavy.items():
        assert k in got.index
        assert abs(got[k] - n) <= 0.001 * total


def test_top_categories_do_not_lose_to_rare_ones(spark):
    names = [f"often {i}" for i in range(25) for _ in range(40)] + [f"rare {i}" for i in range(9000)]
    t = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(1, "f", t, i, "", n, "", "", "", "") for i, n in enumerate(names)], table_schema("upload_rows"))
    got = approx.approx_top_upload_categories(rows).collect()
    assert len(got) == 20 and all(r.category_key.startswith("often") and abs(r.approx_records - 40) <= 10 for r in got)
