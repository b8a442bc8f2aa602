"""Changes are stored in steps that count wholly or not at all."""

from __future__ import annotations

import tempfile

import pytest

from binledger import writes
from binledger.plans import commands
from binledger.sources import sinks
from binledger.sources.seed import SEED_CATEGORIES, init_tables
from binledger.sources.store import Store
from binledger.sources.tables import STORED_TABLES, load_inventory, read_table
from tests.conftest import as_bag

RUN_TIME = "2026-01-01 00:00:00"


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="binledger-store-") + "/store"


def stored_rows(store: Store) -> dict:
    return {name: as_bag(store.table(name).collect()) for name in STORED_TABLES}


def test_init_tables_seeds_dimensions(spark):
    inv = init_tables(spark, "2024-06-01 00:00:00")
    assert inv.lots.count() == 0 and inv.ledger.count() == 0 and inv.events.count() == 0
    assert [r.category_name for r in inv.categories.orderBy("category_id").collect()] == [
        name for name, _ in SEED_CATEGORIES
    ]
    assert inv.locations.where("location_id = 1").first().location_name == "Warehouse"


def test_bin_commands_are_stored(spark, sf0001):
    store = Store(spark, new_folder(), sf0001)
    writes.apply_commands(store, read_table(spark, sf0001, "bin_commands"))
    change = commands.apply_actions(load_inventory(spark, sf0001), read_table(spark, sf0001, "bin_commands"))
    again = Store(spark, store.folder)  # opened anew, from its log alone
    assert as_bag(again.table("inventory_lots").collect()) == as_bag(change.inventory.lots.collect())
    assert as_bag(again.table("inventory_transactions").collect()) == as_bag(change.inventory.ledger.collect())
    assert as_bag(again.result("apply-commands", "outcomes").collect()) == as_bag(change.outcomes.collect())
    with pytest.raises(ValueError):
        writes.apply_commands(again, read_table(spark, sf0001, "bin_commands"))


def test_imported_uploads_are_not_imported_again(spark, sf0001):
    rows = read_table(spark, sf0001, "upload_rows")
    first = rows.select("upload_id").distinct().orderBy("upload_id").limit(2)
    store = Store(spark, new_folder(), sf0001)
    writes.import_uploads(store, rows.join(first, "upload_id", "left_semi"), step="monday")
    writes.import_uploads(store, rows, step="tuesday")
    created = [store.result(day, "outcomes").where("outcome = 'created'").count() for day in ("monday", "tuesday")]
    days = [{r.upload_id for r in store.result(day, "uploads").collect()} for day in ("monday", "tuesday")]
    assert len(days[0]) == 2 and days[1] and not days[0] & days[1]
    assert store.table("inventory_lots").count() == read_table(spark, sf0001, "inventory_lots").count() + sum(created)
    ids = store.table("inventory_transactions").select("transaction_id")
    assert ids.distinct().count() == read_table(spark, sf0001, "inventory_transactions").select("transaction_id").distinct().count() + sum(created)


def test_update_goes_on_after_every_stop(spark, sf0001, monkeypatch):
    whole = writes.update_inventory(spark, sf0001, new_folder(), run_time=RUN_TIME)
    want = stored_rows(whole)
    steps = [r["step"] for r in whole.log if r["kind"] == "step"]
    assert steps == ["add-events", "create-bins", "import-uploads", "import-files", "apply-commands", "archive-events"]

    # Stops while each step in turn has written its tables, but not yet its lines of the log.
    folder, add = new_folder(), Store._add

    def stopping(store, step, entries):
        if step and step not in stopped:
            stopped.append(step)
            raise RuntimeError("stopped")
        add(store, step, entries)

    stopped = []
    monkeypatch.setattr(Store, "_add", stopping)
    for _ in steps:
        with pytest.raises(RuntimeError, match="stopped"):
            writes.update_inventory(spark, sf0001, folder, run_time=RUN_TIME)
    resumed = writes.update_inventory(spark, sf0001, folder)
    assert stopped == steps
    assert stored_rows(resumed) == want


def test_each_step_sees_the_earlier_ones(spark, sf0001):
    lots = load_inventory(spark, sf0001).lots
    store = writes.update_inventory(spark, sf0001, new_folder(), run_time=RUN_TIME)
    after = store.table("inventory_lots")
    old = lots.select("inventory_lot_id")
    assert after.join(old, "inventory_lot_id", "left_semi").count() == lots.count()
    new = after.join(old, "inventory_lot_id", "left_anti").toPandas()
    top = lots.agg({"inventory_lot_id": "max"}).first()[0]
    assert sorted(new.inventory_lot_id) == list(range(top + 1, top + 1 + len(new)))
    assert (new.date_added == RUN_TIME).all()
    requested = store.result("create-bins", "outcomes").where("outcome = 'created'")
    uploaded = store.result("import-uploads", "outcomes").where("outcome = 'created'")
    assert requested.join(uploaded, "bin_number").count() == 0
    added = store.table("inventory_transactions").where("transaction_type = 'add'").select("inventory_lot_id")
    assert set(new.inventory_lot_id) <= {r[0] for r in added.collect()}


def test_ledger_merge_writes_touched_months_only(spark, sf0001):
    path = new_folder()
    rows = read_table(spark, sf0001, "inventory_transactions")
    early, late = rows.where("transaction_datetime < '2025-01-01'"), rows.where("transaction_datetime >= '2024-12-15'")

    def files():
        found = spark.read.parquet(path).selectExpr("_metadata.file_path as f", "month").distinct().collect()
        return {(r.month, r.f) for r in found}

    writes.merge_ledger(early, path)
    before = files()
    writes.merge_ledger(late, path)
    after = files()
    assert {m for m, _ in before - after} <= {"2024-12"} and {m for m, _ in after - before} >= {"2025-01"}
    writes.merge_ledger(late, path)
    assert files() == after
    merged = spark.read.schema(rows.schema).parquet(path)
    assert as_bag(merged.select(*rows.columns).collect()) == as_bag(rows.dropDuplicates(["transaction_id"]).collect())


def test_one_request_over_all_lots_is_spread_over_tasks(spark, sf001):
    inv = load_inventory(spark, sf001)
    request = commands.search_commands(inv.lots.select("inventory_lot_id"), "move", 2, None, RUN_TIME)
    classified = commands.classify_commands(request, inv.lots, inv.locations)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # which joins small partitions
    try:
        rows = commands.action_ledger_rows(commands.applied_commands(classified), inv.lots, 0)
        sizes = [r["count"] for r in rows.selectExpr("spark_partition_id() as p").groupBy("p").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) >= 4 and max(sizes) < 0.5 * sum(sizes)


def test_bulk_actions_are_checked_and_ordered_once(spark, sf0001, monkeypatch):
    from binledger.operators import ordered

    stages = []
    for module in (commands, ordered):
        monkeypatch.setattr(module, "materialize", lambda df, name, keep=ordered.materialize: stages.append(name) or keep(df, name))
    inv = load_inventory(spark, sf0001)
    change = commands.apply_actions(inv, read_table(spark, sf0001, "bin_commands"), 1000)
    ids = [r[0] for r in change.new_ledger_rows.orderBy("transaction_datetime", "transaction_id").select("transaction_id").collect()]
    assert sorted(ids) == list(range(1001, 1001 + change.outcomes.where("outcome = 'applied'").count()))
    assert stages == ["checked-commands", "ordered"]


def test_lots_partitioned_by_status_read_back_and_prune(spark, sf0001):
    from binledger.plans import reports

    target = tempfile.mkdtemp(prefix="binledger-out-") + "/v1"
    inv = load_inventory(spark, sf0001)
    sinks.write_inventory(inv, target, partition_lots_by_status=True)
    out = load_inventory(spark, target)
    assert as_bag(out.lots.collect()) == as_bag(inv.lots.collect())
    assert out.lots.columns == inv.lots.columns
    active = reports.active_lots(out.lots)
    plan = active._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(status" in plan
    assert as_bag(reports.inventory_by_category(out).collect()) == as_bag(reports.inventory_by_category(inv).collect())
