"""Loading refuses missing or mistyped columns and ignores extra ones."""

from __future__ import annotations

import tempfile

import pytest

from binledger.sources import sinks
from binledger.sources.tables import SchemaMismatch, check_files, load_inventory, read_table


def test_counts_rows_including_repeats(spark, sf001):
    from binledger import jobs

    got = {r.table_name: r.row_count for r in jobs.load_inventory_tables(spark, sf001).collect()}
    import pyarrow.parquet as pq

    for name, n in got.items():
        assert n == pq.ParquetFile(f"{sf001}/{name}.parquet").metadata.num_rows


def test_missing_and_mistyped_columns_are_refused(spark, sf001):
    folder = tempfile.mkdtemp(prefix="binledger-schema-")
    lots = spark.read.parquet(f"{sf001}/inventory_lots.parquet")
    lots.drop("status").write.parquet(f"{folder}/inventory_lots.parquet")
    with pytest.raises(SchemaMismatch, match="inventory_lots: column status is missing"):
        read_table(spark, folder, "inventory_lots")
    cats = spark.read.parquet(f"{sf001}/categories.parquet")
    cats.withColumn("category_id", cats.category_id.cast("string")).withColumn("extra", cats.is_active).write.parquet(
        f"{folder}/categories.parquet"
    )
    with pytest.raises(SchemaMismatch, match="categories: column category_id is string"):
        read_table(spark, folder, "categories")


def test_extra_columns_are_ignored(spark, sf001):
    folder = tempfile.mkdtemp(prefix="binledger-schema-")
    cats = spark.read.parquet(f"{sf001}/categories.parquet")
    cats.withColumn("extra", cats.is_active).write.parquet(f"{folder}/categories.parquet")
    assert read_table(spark, folder, "categories").columns == cats.columns
    assert load_inventory(spark, sf001).lots.count() > 0


@pytest.mark.parametrize("place", range(3))
def test_a_file_without_a_column_is_refused_wherever_it_lies(spark, sf001, place):
    table = tempfile.mkdtemp(prefix="binledger schema ") + "/categories.parquet"
    cats = spark.read.parquet(f"{sf001}/categories.parquet").coalesce(1)
    for part in range(3):
        (cats.drop("department") if part == place else cats).write.parquet(f"{table}/part={part}")
    with pytest.raises(SchemaMismatch, match="categories: column department is missing"):
        check_files(spark, table.rpartition("/")[0], "categories")


def test_files_with_other_types_are_refused(spark, sf001):
    folder = tempfile.mkdtemp(prefix="binledger-schema-")
    cats = spark.read.parquet(f"{sf001}/categories.parquet").coalesce(1)
    cats.write.parquet(f"{folder}/categories.parquet")
    cats.withColumn("department", cats.category_id).write.mode("append").parquet(f"{folder}/categories.parquet")
    with pytest.raises(SchemaMismatch, match="table categories: .*department"):
        check_files(spark, folder, "categories")


def test_columns_without_values_and_columns_in_folder_names_are_fine(spark, sf001):
    folder = tempfile.mkdtemp(prefix="binledger-schema-") + "/v1"
    inv = load_inventory(spark, sf001)
    sinks.write_inventory(inv.replace(lots=inv.lots.selectExpr("* EXCEPT (event_id)", "CAST(NULL AS LONG) AS event_id").select(inv.lots.columns)), folder, partition_lots_by_status=True)
    check_files(spark, folder, "inventory_lots")
