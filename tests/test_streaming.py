"""Streams equal the batch jobs whatever the batching, and restarts are harmless."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
import pyarrow as pa
import pyarrow.parquet as pq

from binledger import jobs
from binledger.plans import commands, ledger, reports
from binledger.sources.tables import load_inventory, read_table, table_schema
from binledger.streaming import jobs as streaming
from tests.conftest import as_bag


def _write_parts(pdf: pd.DataFrame, folder: str, parts: list[np.ndarray], name: str, schema) -> None:
    os.makedirs(folder, exist_ok=True)
    arrow_schema = pa.schema(
        [(f.name, {"LongType": pa.int64(), "StringType": pa.string(), "TimestampNTZType": pa.timestamp("us"),
                   "IntegerType": pa.int32()}[type(f.dataType).__name__]) for f in schema.fields]
    )
    for i, idx in enumerate(parts):
        table = pa.Table.from_pandas(pdf.iloc[idx].reset_index(drop=True), schema=arrow_schema, preserve_index=False)
        pq.write_table(table, f"{folder}/{name}-{i:03d}.parquet")
        # Distinct modification times keep the file source's arrival order.
        os.utime(f"{folder}/{name}-{i:03d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))


def _run_commands(spark, inv, inbox, state, checkpoint):
    q = streaming.stream_bin_commands(spark, inbox, inv, state, checkpoint, max_files_per_trigger=1)
    q.awaitTermination()


def test_bin_command_stream_equals_batch_in_any_order(spark, sf001):
    inv = load_inventory(spark, sf001)
    pdf = pd.read_parquet(f"{sf001}/bin_commands.parquet")
    rng = np.random.default_rng(3)
    # Rows arrive shuffled over four files, so later files hold earlier requests.
    parts = np.array_split(rng.permutation(len(pdf)), 4)
    root = tempfile.mkdtemp(prefix="binledger-stream-")
    inbox, state, ck = f"{root}/inbox", f"{root}/state", f"{root}/ck"
    _write_parts(pdf, inbox, parts[:2], "cmd", table_schema("bin_commands"))
    _run_commands(spark, inv, inbox, state, ck)
    assert streaming.latest_batch(spark, state) == 1
    # Restart with the same checkpoint after two more files arrived.
    _write_parts(pdf, inbox + "_more", parts[2:], "cmd", table_schema("bin_commands"))
    for f in sorted(os.listdir(inbox + "_more")):
        os.rename(f"{inbox}_more/{f}", f"{inbox}/late-{f}")
    _run_commands(spark, inv, inbox, state, ck)
    assert streaming.latest_batch(spark, state) == 3
    # A third run finds nothing new and changes nothing.
    _run_commands(spark, inv, inbox, state, ck)
    assert streaming.latest_batch(spark, state) == 3

    want = jobs.apply_bin_commands(spark, sf001)
    got = streaming.current_table(spark, state, "inventory_lots", inv.lots)
    assert as_bag(got.collect()) == as_bag(want.collect())
    counts = streaming.current_table(spark, state, "category_counts", inv.lots)
    assert as_bag(counts.collect()) == as_bag(reports.inventory_by_category(inv.replace(lots=want)).collect())
    # The ledger is that of all requests in order; only its ids follow the order of arrival.
    logged = streaming.command_ledger(spark, state)
    batch = commands.apply_actions(inv, read_table(spark, sf001, "bin_commands")).new_ledger_rows
    assert as_bag(logged.drop("transaction_id").collect()) == as_bag(batch.drop("transaction_id").collect())
    assert {r[0] for r in logged.select("transaction_id").collect()} == {r[0] for r in batch.select("transaction_id").collect()}


def test_bin_command_stream_ledger_matches_batch_in_order(spark, sf001):
    inv = load_inventory(spark, sf001)
    pdf = pd.read_parquet(f"{sf001}/bin_commands.parquet").sort_values(["request_id", "inventory_lot_id"])
    parts = np.array_split(np.arange(len(pdf)), 3)
    root = tempfile.mkdtemp(prefix="binledger-stream-")
    _write_parts(pdf, f"{root}/inbox", parts, "cmd", table_schema("bin_commands"))
    _run_commands(spark, inv, f"{root}/inbox", f"{root}/state", f"{root}/ck")
    got = streaming.command_ledger(spark, f"{root}/state")
    want = commands.apply_actions(inv, read_table(spark, sf001, "bin_commands")).new_ledger_rows
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_ledger_activity_stream_counts_each_transaction_once(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/inventory_transactions.parquet")
    rng = np.random.default_rng(5)
    order = rng.permutation(len(pdf))
    # Redeliver a few hundred rows in a later file.
    parts = list(np.array_split(order, 3)) + [order[:300]]
    root = tempfile.mkdtemp(prefix="binledger-stream-")
    _write_parts(pdf, f"{root}/inbox", parts, "txn", table_schema("inventory_transactions"))
    q = streaming.stream_ledger_activity(spark, f"{root}/inbox", f"{root}/state", f"{root}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    got = streaming.current_table(spark, f"{root}/state", "activity", None)
    want = ledger.daily_ledger_activity(read_table(spark, sf001, "inventory_transactions"))
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_import_stream_equals_file_import(spark, sf0001):
    inv = load_inventory(spark, sf0001)
    pdf = pd.read_parquet(f"{sf0001}/upload_files.parquet").sort_values(["received_at", "file_id"])
    root = tempfile.mkdtemp(prefix="binledger-stream-")
    parts = [np.array([i]) for i in range(len(pdf))]
    _write_parts(pdf, f"{root}/inbox", parts, "file", table_schema("upload_files"))
    q = streaming.stream_import(spark, f"{root}/inbox", inv, f"{root}/state", f"{root}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    got = streaming.outcomes_table(spark, f"{root}/state").select(
        "file_id", "row_number", "bin_number", "outcome", "message"
    )
    want = jobs.import_csv_files(spark, sf0001)
    assert as_bag(got.collect()) == as_bag(want.collect())
    # The appended rows equal what the batch import adds to each table.
    from binledger.plans import ingest
    from binledger.sources import csv_files

    files = read_table(spark, sf0001, "upload_files")
    records, _ = csv_files.read_upload_files(files)
    batch = ingest.import_uploads(inv, ingest.file_records(records, files))
    final = streaming.current_import_tables(spark, f"{root}/state", inv, streaming.latest_batch(spark, f"{root}/state") + 1)
    for name in ("lots", "categories", "events", "ledger"):
        assert as_bag(getattr(final, name).collect()) == as_bag(getattr(batch.inventory, name).collect()), name


def test_a_batch_stopped_half_way_can_be_repeated(spark, sf0001, monkeypatch):
    inv = load_inventory(spark, sf0001)
    files = read_table(spark, sf0001, "upload_files").limit(3)
    root = tempfile.mkdtemp(prefix="binledger-stream-")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(streaming, "_write_progress", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            streaming._import_files_batch(files, 0, inv, f"{root}/a", 0)
    for state in ("a", "b"):
        streaming._import_files_batch(files, 0, inv, f"{root}/{state}", 0)
    repeated, once = (streaming.outcomes_table(spark, f"{root}/{state}").collect() for state in ("a", "b"))
    assert as_bag(repeated) == as_bag(once)


def test_inbox_of_csv_files_imports_like_the_files_table(spark, sf001):
    inv = load_inventory(spark, sf001)
    pdf = pd.read_parquet(f"{sf001}/upload_files.parquet").sort_values(["received_at", "file_id"])
    root = tempfile.mkdtemp(prefix="binledger-inbox-")
    os.makedirs(f"{root}/inbox")
    for i, r in enumerate(pdf.itertuples()):
        path = f"{root}/inbox/{r.file_id:04d}-{r.file_name}"
        with open(path, "wb") as fh:
            fh.write(r.content.encode("utf-8"))
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    q = streaming.stream_csv_inbox(spark, f"{root}/inbox", inv, f"{root}/state", f"{root}/ck")
    q.awaitTermination()
    names = {r.file_id: r.file_name for r in spark.read.parquet(f"{root}/state/files").collect()}
    got = {
        (names[r.file_id].split("-", 1)[0], r.row_number): (r.bin_number, r.outcome, r.message)
        for r in streaming.outcomes_table(spark, f"{root}/state").collect()
    }
    want = {
        (f"{r.file_id:04d}", r.row_number): (r.bin_number, r.outcome, r.message)
        for r in jobs.import_csv_files(spark, sf001).collect()
    }
    assert got == want
