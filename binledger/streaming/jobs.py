"""Structured Streaming jobs that keep the inventory tables current.

State lives in Parquet tables below a state folder, not in the streaming
state store: micro-batch ``n`` reads what batch ``n - 1`` wrote and writes
its own ``batch=<n>`` folders with mode overwrite. Structured Streaming
re-runs a batch that did not commit with the same id, so a replay after a
stop rewrites the same folders instead of applying anything twice, and the
checkpoint's offset log makes a restart resume after the last committed
batch. Every batch re-reads its input tables from storage, so plans do not
grow with the number of batches.

Layout below ``state``::

    batch=<n>/<table>.parquet     tables as left by batch n (rewritten whole)
    finished/batch=<n>/            written last; only batches that have it are read
    ledger/batch=<n>/              ledger rows appended by batch n
    actions/batch=<n>/             bulk actions logged by batch n, and earlier ones that it corrects
    seen/batch=<n>/                request keys handled by batch n
    outcomes/batch=<n>/            per-record or per-request outcomes
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from binledger.operators.ordered import assign_dense_ids
from binledger.plans import commands, ingest, ledger, reports
from binledger.session import materialize
from binledger.sources import csv_files
from binledger.sources.tables import Inventory, table_schema


def table_glob(folder: str, name: str) -> str:
    """A file-source path for a table stored as ``<folder>/<name>.parquet``.

    The file source watches folders; the one-character class turns the table
    path into a glob, which works whether the table is one file or a folder
    of part files.
    """
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def _batch_path(state: str, batch_id: int, table: str) -> str:
    return f"{state}/batch={batch_id}/{table}.parquet"


def _read_batch_table(spark: SparkSession, state: str, batch_id: int, table: str) -> DataFrame:
    return spark.read.parquet(_batch_path(state, batch_id, table))


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _earlier(spark: SparkSession, path: str, batch_id: int, schema) -> DataFrame:
    """Rows written by batches before ``batch_id`` under ``path`` (``batch=<n>`` folders)."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema.add("batch", "long")).parquet(path)
    return df.where(F.col("batch") < batch_id).drop("batch")


def _within_batch_range(seen: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Keys already handled, narrowed to the key range of this batch.

    The range filter reaches the Parquet scan, whose min/max statistics skip
    the files of earlier batches that cannot hold a key of this batch.
    """
    lo, hi = batch.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return seen.where(F.lit(False))
    return seen.where(F.col(key).between(lo, hi))


def _run(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    state: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        handler(batch, batch_id)
        _write(batch.sparkSession.range(1), f"{state}/finished/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _progress(spark: SparkSession, state: str, batch_id: int, start_max: int) -> int:
    """Largest ledger id after batch ``batch_id - 1``."""
    if batch_id == 0:
        return start_max
    row = _read_batch_table(spark, state, batch_id - 1, "progress").first()
    return int(row["max_transaction_id"])


def _write_progress(spark: SparkSession, state: str, batch_id: int, max_txn: int) -> None:
    _write(
        spark.createDataFrame([(max_txn,)], "max_transaction_id long"),
        _batch_path(state, batch_id, "progress"),
    )


# Bulk actions


def stream_bin_commands(
    spark: SparkSession,
    commands_source: str,
    inv: Inventory,
    state: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply bulk action requests as they arrive.

    Per lot, the effects of all requests seen so far are kept as
    "last deplete/delete, last move, last request" by request id, so the lot
    table equals applying every request in request id order whatever batches
    the requests arrive in. Each batch logs its requests, skips (request, lot)
    pairs already handled by earlier batches, and rewrites the lots and the
    active-bin counts per category. A request that arrives after a later one of
    the same lot changes where the lot came from in rows that are logged already:
    these are logged again under their old ids (see :func:`command_ledger`).
    """
    schema = table_schema("bin_commands")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(commands_source)
    start_max = commands.max_id(inv.ledger, "transaction_id")
    seen_schema = "request_id long, inventory_lot_id long"

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        seen = _earlier(s, f"{state}/seen", batch_id, _schema(s, seen_schema))
        seen = _within_batch_range(seen, batch, "request_id")
        fresh = batch.dropDuplicates(["request_id", "inventory_lot_id"]).join(
            seen, ["request_id", "inventory_lot_id"], "left_anti"
        )
        fresh = materialize(fresh, "stream-commands")
        if batch_id == 0:
            effects_prev = None
            lots_prev = inv.lots
        else:
            effects_prev = _read_batch_table(s, state, batch_id - 1, "effects")
            lots_prev = _read_batch_table(s, state, batch_id - 1, "inventory_lots")
        classified = commands.classify_commands(fresh, inv.lots, inv.locations)
        applied = materialize(commands.applied_commands(classified), "stream-applied")
        effects = commands.lot_effects(applied)
        if effects_prev is not None:
            effects = commands.merge_effects(effects_prev, effects)
        start = _progress(s, state, batch_id, start_max)
        new, corrected = applied, None
        if effects_prev is None:
            new = commands.with_origins(new, lots_prev)
        else:
            # Lots with a request before their last logged one are worked out anew from all their requests.
            last = effects_prev.select(F.col("_lot").alias("inventory_lot_id"), "last_rid")
            late = materialize(applied.join(last, "inventory_lot_id").where("request_id < last_rid").select("inventory_lot_id").distinct(), "late-lots")
            logged = logged_actions(s, state, batch_id).join(late, "inventory_lot_id", "left_semi")
            logged = logged.withColumnRenamed("from_location_id", "_logged_from")
            added = applied.join(late, "inventory_lot_id", "left_semi").withColumns({"transaction_id": F.lit(None).cast("long"), "_logged_from": F.lit(None).cast("long")})
            history = logged.select(*added.columns).unionByName(added)
            history = materialize(commands.with_origins(history, inv.lots), "late-actions")
            corrected = history.where(F.col("transaction_id").isNotNull() & ~F.col("_logged_from").eqNullSafe(F.col("from_location_id"))).drop("_logged_from")
            new = commands.with_origins(applied.join(late, "inventory_lot_id", "left_anti"), lots_prev)
            new = new.unionByName(history.where("transaction_id IS NULL").drop("_logged_from", "transaction_id"))
        rows = assign_dense_ids(new, ["request_id", "inventory_lot_id"], "transaction_id", start)
        _write(rows if corrected is None else rows.unionByName(corrected), f"{state}/actions/batch={batch_id}")
        top = s.read.parquet(f"{state}/actions/batch={batch_id}").agg(F.max("transaction_id").alias("m")).first()["m"]
        _write(effects, _batch_path(state, batch_id, "effects"))
        effects = _read_batch_table(s, state, batch_id, "effects")
        lots = commands.overlay_effects(inv.lots, effects)
        _write(lots, _batch_path(state, batch_id, "inventory_lots"))
        lots = _read_batch_table(s, state, batch_id, "inventory_lots")
        counts = reports.inventory_by_category(inv.replace(lots=lots))
        _write(counts, _batch_path(state, batch_id, "category_counts"))
        _write(classified.select("request_id", "inventory_lot_id", "outcome", "message"), f"{state}/outcomes/batch={batch_id}")
        _write(fresh.select("request_id", "inventory_lot_id"), f"{state}/seen/batch={batch_id}")
        _write_progress(s, state, batch_id, max(start, top or 0))

    return _run(stream, handle, state, checkpoint, available_now)


def logged_actions(spark: SparkSession, state: str, before: int | None = None) -> DataFrame:
    """All bulk actions logged by finished batches (those before batch ``before``), each as it was logged last."""
    rows = spark.read.parquet(f"{state}/actions")
    last = latest_batch(spark, state) if before is None else before - 1
    columns = [c for c in rows.columns if c not in ("batch", "transaction_id")]
    newest = F.max_by(F.struct(*columns), "batch").alias("row")
    return rows.where(F.col("batch") <= F.lit(last)).groupBy("transaction_id").agg(newest).select("transaction_id", "row.*")


def command_ledger(spark: SparkSession, state: str) -> DataFrame:
    """The ledger rows of all bulk actions so far, with the corrections that late requests made."""
    return commands.as_ledger_rows(logged_actions(spark, state))


_SIMPLE_TYPES = {"long": T.LongType(), "string": T.StringType(), "date": T.DateType()}


def _schema(spark: SparkSession, ddl: str) -> T.StructType:
    """A StructType from 'name type, ...' with long, string and date columns."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[typ]))
    return T.StructType(fields)


def latest_batch(spark: SparkSession, state: str) -> int | None:
    """The highest batch that finished below ``state``."""
    try:
        return spark.read.schema("id long, batch long").parquet(f"{state}/finished").agg(F.max("batch")).first()[0]
    except AnalysisException:  # no batch has started
        return None


def current_table(spark: SparkSession, state: str, table: str, initial: DataFrame) -> DataFrame:
    """A table as left by the latest batch, or ``initial`` before any batch."""
    n = latest_batch(spark, state)
    return initial if n is None else _read_batch_table(spark, state, n, table)


# Ledger activity


def stream_ledger_activity(
    spark: SparkSession,
    ledger_source: str,
    state: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep daily transaction and lot counts current as ledger rows arrive.

    A transaction id already counted by an earlier batch is dropped, so a
    redelivered row counts once however late it comes; back-dated rows count
    on their stated date. Each batch adds its new transactions and its new
    (date, type, lot) triples to the counts of the previous batch.
    """
    schema = table_schema("inventory_transactions")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(ledger_source)
    seen_schema = "transaction_id long, activity_date date, transaction_type string, inventory_lot_id long"

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        seen = _earlier(s, f"{state}/seen", batch_id, _schema(s, seen_schema))
        rows = ledger.dedupe_ledger(batch).select(
            "transaction_id",
            F.to_date("transaction_datetime").alias("activity_date"),
            "transaction_type",
            "inventory_lot_id",
        )
        fresh = rows.join(
            _within_batch_range(seen, batch, "transaction_id").select("transaction_id"),
            "transaction_id",
            "left_anti",
        )
        _write(fresh, f"{state}/seen/batch={batch_id}")
        fresh = s.read.parquet(f"{state}/seen/batch={batch_id}")
        keys = ["activity_date", "transaction_type", "inventory_lot_id"]
        earlier_triples = _within_batch_range(seen, fresh, "activity_date").select(*keys)
        new_triples = fresh.select(*keys).distinct().join(earlier_triples, keys, "left_anti")
        added = fresh.groupBy("activity_date", "transaction_type").agg(
            F.count(F.lit(1)).alias("transactions")
        ).join(
            new_triples.groupBy("activity_date", "transaction_type").agg(F.count(F.lit(1)).alias("lots")),
            ["activity_date", "transaction_type"],
            "full_outer",
        )
        if batch_id > 0:
            added = added.unionByName(_read_batch_table(s, state, batch_id - 1, "activity"))
        activity = added.groupBy("activity_date", "transaction_type").agg(
            F.coalesce(F.sum("transactions"), F.lit(0)).cast("long").alias("transactions"),
            F.coalesce(F.sum("lots"), F.lit(0)).cast("long").alias("lots"),
        )
        _write(activity, _batch_path(state, batch_id, "activity"))

    return _run(stream, handle, state, checkpoint, available_now)


# CSV intake


def stream_import(
    spark: SparkSession,
    files_source: str,
    inv: Inventory,
    state: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Import received CSV files as they arrive, one upload per file.

    Each batch parses its files and imports them in (received_at, file_id)
    order against the tables as left by earlier batches. Import only appends,
    so a batch writes just its new lots, ledger rows, categories and events
    (``<table>/batch=<n>``), one outcome row per record, and the files
    rejected for a missing header; the current tables are the starting
    tables plus the increments of earlier batches.
    """
    schema = table_schema("upload_files")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(files_source)
    start_max = commands.max_id(inv.ledger, "transaction_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = materialize(batch.dropDuplicates(["file_id"]), "stream-files")
        _import_files_batch(files, batch_id, inv, state, start_max)

    return _run(stream, handle, state, checkpoint, available_now)


def _import_files_batch(files: DataFrame, batch_id: int, inv: Inventory, state: str, start_max: int) -> None:
    """Import one batch of received files against the tables left by earlier batches."""
    s = files.sparkSession
    current = current_import_tables(s, state, inv, batch_id)
    records, rejected = csv_files.read_upload_files(files)
    start = _progress(s, state, batch_id, start_max)
    result = ingest.import_uploads(current, ingest.file_records(records, files), ledger_start=start)
    _write(result.new_ledger_rows, f"{state}/ledger/batch={batch_id}")
    top = s.read.parquet(f"{state}/ledger/batch={batch_id}").agg(F.max("transaction_id").alias("m")).first()["m"]
    _write(result.added_categories, f"{state}/categories/batch={batch_id}")
    _write(result.added_events, f"{state}/store_events/batch={batch_id}")
    _write(result.new_lots, f"{state}/inventory_lots/batch={batch_id}")
    _write(result.outcomes.withColumnRenamed("upload_id", "file_id"), f"{state}/outcomes/batch={batch_id}")
    _write(rejected, f"{state}/rejected/batch={batch_id}")
    _write(files.select("file_id", "file_name", "received_at"), f"{state}/files/batch={batch_id}")
    _write_progress(s, state, batch_id, start if top is None else int(top))


# The fixed columns of Spark's binaryFile source.
_BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def stream_csv_inbox(
    spark: SparkSession,
    inbox: str,
    inv: Inventory,
    state: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Import CSV files dropped into the folder ``inbox`` as they arrive.

    Each file is one upload. Files get ids in order of modification time,
    then path, continuing above the ids of earlier batches; their
    modification time is the upload's arrival time. The rest is exactly the
    received-files import (see :func:`stream_import`); ``<state>/files``
    maps ids back to file names.
    """
    stream = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.[cC][sS][vV]")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(inbox)
        .select("path", "modificationTime", "content")
    )
    start_max = commands.max_id(inv.ledger, "transaction_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        first_id = 0
        if batch_id > 0:
            first_id = int(_read_batch_table(s, state, batch_id - 1, "file_progress").first()["max_file_id"])
        received = batch.select(
            F.col("path"),
            F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
            F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
            F.col("content").cast("string").alias("content"),
        )
        files = assign_dense_ids(received, ["received_at", "path"], "file_id", first_id).select(
            "file_id", "file_name", "received_at", "content"
        )
        files = materialize(files, "inbox-files")
        top = files.agg(F.max("file_id").alias("m")).first()["m"]
        _import_files_batch(files, batch_id, inv, state, start_max)
        _write(
            s.createDataFrame([(first_id if top is None else int(top),)], "max_file_id long"),
            _batch_path(state, batch_id, "file_progress"),
        )

    return _run(stream, handle, state, checkpoint, available_now)


def current_import_tables(spark: SparkSession, state: str, inv: Inventory, batch_id: int) -> Inventory:
    """The starting tables plus the rows appended by batches before ``batch_id``."""

    folders = {"inventory_transactions": "ledger"}

    def with_increments(initial: DataFrame, table: str) -> DataFrame:
        path = f"{state}/{folders.get(table, table)}"
        return initial.unionByName(_earlier(spark, path, batch_id, table_schema(table)))

    return inv.replace(
        categories=with_increments(inv.categories, "categories"),
        events=with_increments(inv.events, "store_events"),
        lots=with_increments(inv.lots, "inventory_lots"),
        ledger=with_increments(inv.ledger, "inventory_transactions"),
    )


def outcomes_table(spark: SparkSession, state: str) -> DataFrame:
    """All outcome rows written by the batches so far."""
    return spark.read.parquet(f"{state}/outcomes").drop("batch")


def ledger_increments(spark: SparkSession, state: str) -> DataFrame:
    """All ledger rows appended by the batches so far."""
    return spark.read.parquet(f"{state}/ledger").drop("batch")
