"""Every query that has an expected-result SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from binledger import jobs
from binledger.plans import expected_sql, expected_sql_names
from tests.conftest import as_bag, data_dir

NAMES = expected_sql_names()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, duck, name, folder_name):
    folder = data_dir(folder_name)
    df = getattr(jobs, name)(spark, folder)
    got = df.collect()
    rel = duck(folder).sql(expected_sql(name))
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    want = rel.fetchall()
    assert as_bag(got) == as_bag(want)


def test_every_expected_sql_names_a_job():
    assert all(hasattr(jobs, n) for n in NAMES)


def test_history_shows_older_rows_when_newest_ones_do_not_resolve(spark, sf001):
    from binledger.plans import reports
    from binledger.sources.tables import load_inventory

    inv = load_inventory(spark, sf001)
    want = [tuple(r) for r in reports.transaction_history(inv).collect()]
    # Only lots with small ids exist, so most of the newest rows do not resolve.
    narrowed = inv.replace(lots=inv.lots.where("inventory_lot_id < 200"))
    got = [tuple(r) for r in reports.transaction_history(narrowed).collect()]
    full = reports.ledger_details(narrowed).orderBy("transaction_datetime", "transaction_id", ascending=False).limit(100)
    assert [r[1] for r in got] == [r.transaction_id for r in full.collect()]
    assert len(want) == 100
