"""Jobs that apply changes to a store and keep them.

Each is one step of a :class:`binledger.sources.store.Store`: it writes the rows it adds or changes, its ledger rows and one
outcome for each request, and counts wholly or not at all. A step may get a name of its own, so that a store can take
the same kind of requests again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binledger.plans import commands, corrections, ingest, ledger
from binledger.plans.quarantine import split_rows
from binledger.session import materialize
from binledger.sources import csv_files
from binledger.sources.store import Store
from binledger.sources.tables import read_table

_TIMES = ("date_added", "updated_at", "created_at", "transaction_datetime")


def _at(rows: DataFrame, time: str | None) -> DataFrame:
    """``rows`` with all times of creation set to ``time``, if one is given."""
    when = F.lit(time).cast("timestamp_ntz")
    return rows.withColumns({c: when for c in _TIMES if c in rows.columns}) if time else rows


def add_events(store: Store, requests: DataFrame, as_of: str, step: str = "add-events") -> None:
    """Add events from form posts."""
    added, outcomes = commands.add_events(store.table("store_events"), requests, as_of)
    store.commit(step, appended={"store_events": added}, results={"outcomes": outcomes})


def create_bins(store: Store, requests: DataFrame, as_of: str, step: str = "create-bins") -> None:
    """Create single bins, each with its ledger row."""
    change = commands.create_bins(store.inventory(), requests, as_of)
    store.commit(
        step, appended={"inventory_lots": change.new_lots, "inventory_transactions": change.new_ledger_rows}, results={"outcomes": change.outcomes}
    )


def import_records(
    store: Store, records: DataFrame, step: str, as_of: str | None = None, blank_bins: str = "single", results: dict[str, DataFrame] | None = None
) -> None:
    """Import upload records in arrival order; new rows get the time of their upload, or ``as_of``."""
    done = ingest.import_uploads(store.inventory(), records, blank_bins=blank_bins)
    added = {
        "categories": done.added_categories, "store_events": done.added_events, "inventory_lots": done.new_lots, "inventory_transactions": done.new_ledger_rows
    }
    found = {"outcomes": done.outcomes, "new_categories": done.new_categories, "new_events": done.new_events}
    store.commit(step, appended={name: _at(rows, as_of) for name, rows in added.items()}, results=found | (results or {}))


def import_uploads(store: Store, upload_rows: DataFrame, as_of: str | None = None, blank_bins: str = "single", step: str = "import-uploads") -> None:
    """Import spreadsheet uploads. Uploads that an earlier step of the store imported are left out."""
    records = ingest.delivered_records(upload_rows)
    for earlier in {r["step"] for r in store.log if r["name"] == "uploads"}:
        records = records.join(store.result(earlier, "uploads"), "upload_id", "left_anti")
    import_records(store, records, step, as_of, blank_bins, {"uploads": records.select("upload_id").distinct()})


def import_files(store: Store, files: DataFrame, as_of: str | None = None, step: str = "import-files") -> None:
    """Import received CSV files as uploads. Files without a header line are results of their own, with the reason."""
    records, rejected = csv_files.read_upload_files(files)
    import_records(store, ingest.file_records(records, files), step, as_of, results={"rejected_files": rejected})


def apply_commands(store: Store, requests: DataFrame, step: str = "apply-commands") -> None:
    """Apply bulk actions: write the lots anew, and add a ledger row for every applied action."""
    change = commands.apply_actions(store.inventory(), requests)
    store.commit(
        step, {"inventory_lots": change.inventory.lots}, {"inventory_transactions": change.new_ledger_rows}, {"outcomes": change.outcomes}
    )


def archive_events(store: Store, requests: DataFrame, step: str = "archive-events") -> None:
    """Archive events that hold no active bins."""
    events, outcomes = commands.archive_events(store.inventory(), requests)
    store.commit(step, {"store_events": events}, results={"outcomes": outcomes})


def search_action(store: Store, selected: DataFrame, action: str, to_location_id: int | None, zone: str | None, as_of: str, step: str = "bulk-action") -> None:
    """Apply one action to all lots of ``selected`` as one request."""
    apply_commands(store, commands.search_commands(selected, action, to_location_id, zone, as_of), step)


def dedupe_ledger(store: Store, step: str = "dedupe-ledger") -> None:
    """Write the ledger with one row for each transaction."""
    store.commit(step, {"inventory_transactions": ledger.dedupe_ledger(store.table("inventory_transactions"))})


def quarantine(store: Store, step: str = "quarantine") -> None:
    """Keep the rows that satisfy all rules of the stored tables, and the others with their rule as a result."""
    accepted, quarantined = split_rows(store.inventory())
    store.commit(step, accepted.named(), results={"quarantined": quarantined})


def merge_duplicate_names(store: Store, step: str = "merge-names") -> None:
    """Merge categories and events of equal names, and point lots and ledger to the kept ones.

    Only tables that change are written anew. Every removed row is a result, with the id that replaces it.
    """
    changed, reports = {}, []
    for table, id_col, name_col, users in (
        ("categories", "category_id", "category_name", ["inventory_lots"]),
        ("store_events", "event_id", "event_name", ["inventory_lots", "inventory_transactions"]),
    ):
        kept, removed = corrections.merge_names(store.table(table), id_col, name_col)
        removed = materialize(removed, "removed-names")
        reports.append(removed.select(F.lit(table).alias("table_name"), "removed_id", "kept_id"))
        if not removed.isEmpty():
            changed[table] = kept
            for user in users:
                changed[user] = corrections.with_kept_ids(changed.get(user, store.table(user)), id_col, removed)
    store.commit(step, changed, results={"removed": reports[0].unionByName(reports[1])})


def repair_ledger(store: Store, as_of: str | None = None, step: str = "repair-ledger") -> None:
    """Append the ledger rows that are missing where the ledger disagrees with the lots."""
    rows = corrections.missing_ledger_rows(store.table("inventory_lots"), store.table("inventory_transactions"), as_of)
    store.commit(step, appended={"inventory_transactions": rows})


def update_inventory(spark: SparkSession, received: str, target: str, tables: str | None = None, run_time: str | None = None) -> Store:
    """Apply everything in the folder ``received`` to the stored tables, and keep the result in the store ``target``.

    Events, single bins, uploads, CSV files, bulk actions and archive requests are applied in this order; each step sees what
    the earlier ones left. ``tables`` is the folder of the stored tables, by default ``received`` itself. New rows get the
    time of the run. After a stop, the same call goes on behind the last finished step.
    """
    now = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    store = Store(spark, target, tables or received, now)

    def table(name: str) -> DataFrame:
        return read_table(spark, received, name)

    steps = {
        "add-events": lambda: add_events(store, table("event_requests"), store.run_time),
        "create-bins": lambda: create_bins(store, table("bin_requests"), store.run_time),
        "import-uploads": lambda: import_uploads(store, table("upload_rows"), store.run_time),
        "import-files": lambda: import_files(store, table("upload_files"), store.run_time),
        "apply-commands": lambda: apply_commands(store, table("bin_commands")),
        "archive-events": lambda: archive_events(store, table("archive_requests")),
    }
    for step, run in steps.items():
        if not store.finished(step):
            run()
    return store


def merge_ledger(increment: DataFrame, stored: str) -> None:
    """Merge delivered ledger rows into the ledger at ``stored``, a Parquet folder with one part for each month.

    Rows that are stored already stay as they are. Only months that get new rows are written again, so merging the
    same rows a second time writes nothing. A transaction has one time, so a repeated row lies in the same month.
    """
    spark = increment.sparkSession
    month = F.coalesce(F.date_format("transaction_datetime", "yyyy-MM"), F.lit("none"))
    rows = increment.withColumn("month", month).dropDuplicates(["transaction_id"])
    try:
        before = spark.read.schema(rows.schema).parquet(stored)
    except AnalysisException:  # no ledger yet
        before = rows.limit(0)
    fresh = materialize(rows.join(before.select("month", "transaction_id"), ["month", "transaction_id"], "left_anti"), "fresh-ledger-rows")
    months = fresh.select("month").distinct()
    merged = materialize(before.join(months, "month", "left_semi").select(*rows.columns).unionByName(fresh.select(*rows.columns)), "merged-months")
    merged.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(stored)
