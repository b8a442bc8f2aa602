"""Invariants after changes: clean tables stay clean, totals agree, partitioning does not matter."""

from __future__ import annotations

from pyspark.sql import functions as F

from binledger.plans import commands, ingest, integrity, reports
from binledger.sources.seed import init_tables
from binledger.sources.tables import read_table
from tests.conftest import as_bag


def _import_into_new_inventory(spark, folder):
    inv = init_tables(spark, "2021-01-01 00:00:00")
    records = ingest.upload_records(read_table(spark, folder, "upload_rows"))
    return inv, records, ingest.import_uploads(inv, records)


def test_changes_keep_a_clean_inventory_clean(spark, sf0001):
    inv, records, result = _import_into_new_inventory(spark, sf0001)
    after_import = result.inventory
    assert integrity.all_violations(after_import).count() == 0
    # Every created bin has exactly one 'add' row.
    adds = after_import.ledger.groupBy("inventory_lot_id").agg(F.count_if(F.col("transaction_type") == "add").alias("n"))
    assert adds.where("n <> 1").count() == 0
    assert adds.count() == after_import.lots.count()
    # Created plus skipped equals the distinct records of each upload.
    summary = ingest.import_summary(result.outcomes).collect()
    per_upload = {r.upload_id: r.n for r in records.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {r.upload_id: r.created_count + r.skipped_count for r in summary} == per_upload
    # Bulk actions keep it clean, and the per-dimension totals equal the headline total.
    changed = commands.apply_actions(after_import, read_table(spark, sf0001, "bin_commands")).inventory
    assert integrity.all_violations(changed).count() == 0
    total = reports.inventory_summary(changed).first().total_bins
    for report in (reports.inventory_by_category, reports.inventory_by_location, reports.inventory_by_storage_purpose):
        assert report(changed).agg(F.sum("bin_count")).first()[0] == total


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        outs = []
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            _, _, result = _import_into_new_inventory(spark, sf0001)
            outs.append(
                (
                    as_bag(result.outcomes.collect()),
                    as_bag(result.new_lots.collect()),
                    as_bag(result.new_categories.collect()),
                )
            )
        assert outs[0] == outs[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
