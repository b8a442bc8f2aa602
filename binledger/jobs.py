"""Named jobs: each reads the tables of a folder and returns one DataFrame.

Every function takes ``(spark, folder)`` where ``folder`` holds the tables
as ``<name>.parquet``; keyword parameters have the defaults a user of the
inventory pages would get. Functions whose job also writes tables have a
``write_*`` companion in :mod:`binledger.sources.sinks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binledger import writes
from binledger.plans import approx, commands, corrections, ingest, insights, integrity, ledger, predict, reports, resends, spelling
from binledger.session import scratch_path
from binledger.sources import csv_files, sinks
from binledger.streaming import jobs as streaming
from binledger.sources.store import Store
from binledger.sources.tables import STORED_TABLES, check_files, load_inventory, read_table

# Defaults for parameterised jobs.
DEFAULT_SEARCH_TERM = "ar"
DEFAULT_AS_OF = "2024-06-01 00:00:00"
DEFAULT_LEDGER_CUTOFF = "2025-01-01 00:00:00"
DEFAULT_BULK_ACTION = ("move", 1, "b")  # action, destination location id, zone


def _inv(spark: SparkSession, folder: str):
    return load_inventory(spark, folder)


# Pick lists and filters


def active_categories(spark: SparkSession, folder: str) -> DataFrame:
    return reports.active_categories(_inv(spark, folder))


def active_purposes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.active_purposes(_inv(spark, folder))


def active_locations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.active_locations(_inv(spark, folder))


def active_events(spark: SparkSession, folder: str) -> DataFrame:
    return reports.active_events(_inv(spark, folder))


def active_lots(spark: SparkSession, folder: str) -> DataFrame:
    return reports.active_lots(read_table(spark, folder, "inventory_lots"))


# Headline counts and reports


def inventory_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inventory_summary(_inv(spark, folder))


def zone_counts(spark: SparkSession, folder: str, capacity: int = reports.ZONE_CAPACITY) -> DataFrame:
    return reports.zone_counts(_inv(spark, folder), capacity)


def next_bin_number(spark: SparkSession, folder: str) -> DataFrame:
    return reports.next_bin_number(_inv(spark, folder))


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dashboard_summary(_inv(spark, folder))


def report_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_summary(_inv(spark, folder))


def event_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.event_summary(_inv(spark, folder))


def event_roster(spark: SparkSession, folder: str) -> DataFrame:
    return reports.event_roster(_inv(spark, folder))


def event_active_bin_count(spark: SparkSession, folder: str) -> DataFrame:
    return reports.event_active_bin_count(_inv(spark, folder), read_table(spark, folder, "archive_requests"))


def inventory_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inventory_by_category(_inv(spark, folder))


def inventory_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inventory_by_location(_inv(spark, folder))


def inventory_by_storage_purpose(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inventory_by_storage_purpose(_inv(spark, folder))


def event_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.event_inventory(_inv(spark, folder))


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_summary(_inv(spark, folder))


def bin_details(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bin_details(_inv(spark, folder))


def search_bins(spark: SparkSession, folder: str, term: str = DEFAULT_SEARCH_TERM) -> DataFrame:
    return reports.search_bins(_inv(spark, folder), term)


def inventory_list(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inventory_list(_inv(spark, folder))


def ledger_details(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ledger_details(_inv(spark, folder))


def transaction_history(spark: SparkSession, folder: str, limit: int = reports.HISTORY_LIMIT) -> DataFrame:
    return reports.transaction_history(_inv(spark, folder), limit)


def run_report(spark: SparkSession, folder: str, report_type: str = "inventory_by_location") -> DataFrame:
    """The named report's rows, each with the report's title; a report without rows gives one row with the title alone."""
    title, rows = reports.run_report(_inv(spark, folder), report_type)
    titled = rows.select(F.lit(title).alias("title"), "*")
    if not titled.isEmpty():
        return titled
    return spark.range(1).select(F.lit(title).alias("title"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema])


# Integrity


def load_inventory_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each stored table, after every file of each table is checked for the declared columns."""
    for name in STORED_TABLES:
        check_files(spark, folder, name)
    return integrity.table_row_counts(_inv(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_not_null(_inv(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_unique(_inv(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_foreign_keys(_inv(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_domains(_inv(spark, folder))


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.integrity_report(_inv(spark, folder))


# Ledger


def dedupe_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with one row for each transaction, as stored."""
    store = _store(spark, folder)
    writes.dedupe_ledger(store)
    return store.table("inventory_transactions")


def merge_ledger_increment(spark: SparkSession, folder: str, cutoff: str = DEFAULT_LEDGER_CUTOFF) -> DataFrame:
    """Store the ledger before ``cutoff`` by month, merge the rows from then on into it, and read it back."""
    rows, path = read_table(spark, folder, "inventory_transactions"), scratch_path(spark, "ledger")
    later = F.col("transaction_datetime") >= F.lit(cutoff).cast("timestamp_ntz")
    writes.merge_ledger(rows.where(~later), path)
    writes.merge_ledger(rows.where(later), path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that break a rule of the stored tables; they and the accepted rows are stored apart."""
    store = _store(spark, folder)
    writes.quarantine(store)
    return store.result("quarantine", "quarantined")


def rebuild_lots_from_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.rebuild_lots_from_ledger(read_table(spark, folder, "inventory_transactions"))


def lots_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return ledger.lots_as_of(read_table(spark, folder, "inventory_transactions"), as_of)


def ledger_lot_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.ledger_lot_reconciliation(
        read_table(spark, folder, "inventory_lots"), read_table(spark, folder, "inventory_transactions")
    )


def bin_location_dwell(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.bin_location_dwell(read_table(spark, folder, "inventory_transactions"))


def location_occupancy_daily(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.location_occupancy_daily(read_table(spark, folder, "inventory_transactions"))


def daily_ledger_activity(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.daily_ledger_activity(read_table(spark, folder, "inventory_transactions"))


def most_moved_bins(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return ledger.most_moved_bins(
        read_table(spark, folder, "inventory_transactions"), read_table(spark, folder, "inventory_lots"), k
    )


# Insights


def monthly_intake_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return insights.monthly_intake_by_category(_inv(spark, folder))


def event_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return insights.event_lifecycle(_inv(spark, folder))


def archivable_events(spark: SparkSession, folder: str) -> DataFrame:
    return insights.archivable_events(_inv(spark, folder))


def event_purpose_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return insights.event_purpose_mismatch(_inv(spark, folder))


def category_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return insights.category_name_variants(_inv(spark, folder))


def numeric_bin_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return insights.numeric_bin_collisions(_inv(spark, folder))


# State changes


def command_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    inv = _inv(spark, folder)
    return commands.command_outcomes(read_table(spark, folder, "bin_commands"), inv.lots, inv.locations)


def _store(spark: SparkSession, folder: str) -> Store:
    """A new store below the checkpoint folder that starts from the tables of ``folder``."""
    return Store(spark, scratch_path(spark, "store"), folder)


def apply_bin_commands(spark: SparkSession, folder: str) -> DataFrame:
    """The lots after all bulk actions; lots and ledger are stored."""
    store = _store(spark, folder)
    writes.apply_commands(store, read_table(spark, folder, "bin_commands"))
    return store.table("inventory_lots")


def bulk_action_from_search(
    spark: SparkSession,
    folder: str,
    term: str = DEFAULT_SEARCH_TERM,
    action: str = DEFAULT_BULK_ACTION[0],
    to_location_id: int | None = DEFAULT_BULK_ACTION[1],
    zone: str | None = DEFAULT_BULK_ACTION[2],
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """The lots after one action on a search result; lots and ledger are stored."""
    store = _store(spark, folder)
    selected = reports.search_bins(store.inventory(), term).select("inventory_lot_id")
    writes.search_action(store, selected, action, to_location_id, zone, as_of)
    return store.table("inventory_lots")


def create_bins(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The outcome of every create request; new lots and ledger rows are stored."""
    store = _store(spark, folder)
    writes.create_bins(store, read_table(spark, folder, "bin_requests"), as_of)
    return store.result("create-bins", "outcomes")


def add_events(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The outcome of every event request; new events are stored."""
    store = _store(spark, folder)
    writes.add_events(store, read_table(spark, folder, "event_requests"), as_of)
    return store.result("add-events", "outcomes")


def archive_events(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome of every archive request; the events are stored."""
    store = _store(spark, folder)
    writes.archive_events(store, read_table(spark, folder, "archive_requests"))
    return store.result("archive-events", "outcomes")


def update_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The lots after everything received is applied; all changed tables and outcomes are stored."""
    return writes.update_inventory(spark, folder, scratch_path(spark, "store")).table("inventory_lots")


# Corrections


def merge_duplicate_names(spark: SparkSession, folder: str) -> DataFrame:
    """The lots after categories and events of equal names are merged; all changed tables and the removed ids are stored."""
    store = _store(spark, folder)
    writes.merge_duplicate_names(store)
    return store.table("inventory_lots")


def repair_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger rows that were missing; they are stored behind the others."""
    store = _store(spark, folder)
    writes.repair_ledger(store)
    return store.added("repair-ledger", "inventory_transactions").select("inventory_lot_id", "transaction_type", "from_location_id", "to_location_id")


def missed_bin_changes(spark: SparkSession, folder: str) -> DataFrame:
    return corrections.missed_bin_changes(_inv(spark, folder), read_table(spark, folder, "upload_rows"))


# Intake


def _upload_records(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.upload_records(read_table(spark, folder, "upload_rows"))


def normalize_upload_rows(spark: SparkSession, folder: str) -> DataFrame:
    recs = ingest.normalize_records(_upload_records(spark, folder))
    return recs.select("upload_id", "row_number", *ingest.FIELDS)


def resolve_upload_names(spark: SparkSession, folder: str) -> DataFrame:
    inv = _inv(spark, folder)
    recs = ingest.resolve_names(ingest.normalize_records(_upload_records(spark, folder)), inv.purposes, inv.locations)
    return recs.select(
        "upload_id", "row_number", "storage_purpose_id", "purpose_name", "location_id", "location_name"
    )


def upload_row_validation(spark: SparkSession, folder: str) -> DataFrame:
    inv = _inv(spark, folder)
    recs = ingest.validate_records(_upload_records(spark, folder), inv.purposes, inv.locations)
    return recs.select("upload_id", "row_number", F.col("reason").isNull().alias("valid"), "reason")


def _import_all(spark: SparkSession, folder: str, blank_bins: str = "single") -> ingest.ImportResult:
    records = ingest.delivered_records(read_table(spark, folder, "upload_rows"))
    return ingest.import_uploads(_inv(spark, folder), records, blank_bins=blank_bins)


def _stored_import(spark: SparkSession, folder: str, records: DataFrame, blank_bins: str = "single") -> Store:
    store = _store(spark, folder)
    writes.import_uploads(store, records, blank_bins=blank_bins)
    return store


def import_uploads(spark: SparkSession, folder: str, blank_bins: str = "single") -> DataFrame:
    """Outcome of every upload record, importing all uploads in arrival order; all new rows are stored."""
    return _stored_import(spark, folder, read_table(spark, folder, "upload_rows"), blank_bins).result("import-uploads", "outcomes")


def import_upload(spark: SparkSession, folder: str, upload_id: int | None = None) -> DataFrame:
    """Import one upload against the stored tables alone; by default the first to arrive."""
    rows = read_table(spark, folder, "upload_rows")
    if upload_id is None:
        first = rows.orderBy("uploaded_at", "upload_id").select("upload_id").first()
        upload_id = first["upload_id"] if first else None
    return _stored_import(spark, folder, rows.where(F.col("upload_id") == upload_id)).result("import-uploads", "outcomes")


def import_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.import_summary(_import_all(spark, folder).outcomes)


def rejection_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.rejection_reason_counts(_import_all(spark, folder).outcomes)


def first_rejections(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    return ingest.first_rejections(_import_all(spark, folder).outcomes, limit)


def new_upload_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Categories that importing all uploads creates; they are stored with the rest of the import."""
    return _stored_import(spark, folder, read_table(spark, folder, "upload_rows")).result("import-uploads", "new_categories")


def new_upload_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events that importing all uploads creates; they are stored with the rest of the import."""
    return _stored_import(spark, folder, read_table(spark, folder, "upload_rows")).result("import-uploads", "new_events")


def category_spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return spelling.category_suggestions(read_table(spark, folder, "upload_rows"), read_table(spark, folder, "categories"))


def resent_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return resends.resent_uploads(read_table(spark, folder, "upload_rows"))


# Received CSV files


def read_bin_csv(spark: SparkSession, folder: str) -> DataFrame:
    records, _ = csv_files.read_upload_files(read_table(spark, folder, "upload_files"))
    return records


def import_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every record of the received CSV files; all new rows and the rejected files are stored."""
    store = _store(spark, folder)
    writes.import_files(store, read_table(spark, folder, "upload_files"))
    return store.result("import-files", "outcomes").withColumnRenamed("upload_id", "file_id")


def upload_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every received CSV file."""
    store, files = _store(spark, folder), read_table(spark, folder, "upload_files")
    writes.import_files(store, files)
    return ingest.file_report(files, store.result("import-files", "outcomes"), store.result("import-files", "rejected_files"))


# Streams: each runs until the available input is consumed, then returns the
# current state read back from the state folder below the checkpoint folder.


def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    return scratch_path(spark, f"{name}-state"), scratch_path(spark, f"{name}-checkpoint")


def _bin_command_stream(spark: SparkSession, folder: str) -> tuple[str, object]:
    inv = _inv(spark, folder)
    state, checkpoint = _stream_folders(spark, "bin-commands")
    query = streaming.stream_bin_commands(
        spark, streaming.table_glob(folder, "bin_commands"), inv, state, checkpoint
    )
    query.awaitTermination()
    return state, inv


def stream_bin_commands(spark: SparkSession, folder: str) -> DataFrame:
    state, inv = _bin_command_stream(spark, folder)
    return streaming.current_table(spark, state, "inventory_lots", inv.lots)


def stream_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    state, inv = _bin_command_stream(spark, folder)
    return streaming.current_table(
        spark, state, "category_counts", reports.inventory_by_category(inv)
    )


def stream_ledger_activity(spark: SparkSession, folder: str) -> DataFrame:
    state, checkpoint = _stream_folders(spark, "ledger-activity")
    query = streaming.stream_ledger_activity(
        spark, streaming.table_glob(folder, "inventory_transactions"), state, checkpoint
    )
    query.awaitTermination()
    empty = spark.createDataFrame([], "activity_date date, transaction_type string, transactions long, lots long")
    return streaming.current_table(spark, state, "activity", empty)


def stream_import(spark: SparkSession, folder: str) -> DataFrame:
    inv = _inv(spark, folder)
    state, checkpoint = _stream_folders(spark, "csv-import")
    query = streaming.stream_import(spark, streaming.table_glob(folder, "upload_files"), inv, state, checkpoint)
    query.awaitTermination()
    if streaming.latest_batch(spark, state) is None:
        return spark.createDataFrame(
            [], "file_id long, row_number long, bin_number string, outcome string, message string"
        )
    return streaming.outcomes_table(spark, state).select(
        "file_id", "row_number", "bin_number", "outcome", "message"
    )


# Estimates, exports and the depletion model


def approx_lots_touched_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_lots_touched_by_location(read_table(spark, folder, "inventory_transactions"))


def approx_dwell_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_dwell_quantiles(read_table(spark, folder, "inventory_transactions"))


def approx_top_upload_categories(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return approx.approx_top_upload_categories(read_table(spark, folder, "upload_rows"), k)


def export_report(
    spark: SparkSession, folder: str, report_type: str = "inventory_by_category", fmt: str = "csv"
) -> DataFrame:
    """Write the report below a new folder of the checkpoint folder and read its cells back."""
    out = scratch_path(spark, "report-export")
    rows_path, _ = sinks.export_report(_inv(spark, folder), report_type, out, fmt)
    if fmt == "csv":
        return spark.read.option("header", "true").csv(rows_path)
    return spark.read.format(fmt).load(rows_path)


def predict_bin_depletion(spark: SparkSession, folder: str) -> DataFrame:
    return predict.predict_bin_depletion(_inv(spark, folder))


def stale_active_bins(spark: SparkSession, folder: str, days: int = 180) -> DataFrame:
    return insights.stale_active_bins(_inv(spark, folder), days)


def event_bins_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return insights.event_bins_by_location(_inv(spark, folder))


def bins_over_capacity(spark: SparkSession, folder: str, capacity: int = reports.ZONE_CAPACITY) -> DataFrame:
    return insights.bins_over_capacity(_inv(spark, folder), capacity)


def event_readiness(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return insights.event_readiness(_inv(spark, folder), as_of)


def ledger_location_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.ledger_location_breaks(read_table(spark, folder, "inventory_transactions"))


def monthly_stock_statement(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.monthly_stock_statement(read_table(spark, folder, "inventory_transactions"))


def bin_lifetime_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return insights.bin_lifetime_by_category(_inv(spark, folder))
