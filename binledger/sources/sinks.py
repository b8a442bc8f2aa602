"""Writers: report exports and versioned table writes.

Jobs that change stored tables step by step use :mod:`binledger.sources.store`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binledger.functions.text import display_values
from binledger.plans import reports
from binledger.sources.tables import Inventory, table_path

NO_DATA = "No data"


def title_case(column: str) -> str:
    """Header label of a report column: 'category_name' -> 'Category Name'."""
    return " ".join(part.capitalize() for part in column.split("_"))


def report_cells(rows: DataFrame) -> DataFrame:
    """Every cell as display text (see ``display_values``), under title-cased headers.

    An empty report becomes one row with 'No data' in its first column.
    """
    shown = display_values(rows)
    text = shown.select(*[F.col(c).alias(title_case(c)) for c in shown.columns])
    if not rows.columns:
        return rows.sparkSession.createDataFrame([(NO_DATA,)], "Report string")
    placeholder = text.sparkSession.createDataFrame(
        [tuple([NO_DATA] + [""] * (len(text.columns) - 1))], text.schema
    )
    has_rows = text.limit(1).count() > 0
    return text if has_rows else placeholder


def export_report(inv: Inventory, report_type: str, path: str, fmt: str = "csv") -> tuple[str, str]:
    """Write a named report and its headline counts below ``path``.

    ``<path>/rows`` holds the report cells under title-cased headers and
    ``<path>/summary`` one row with the title and the three headline counts.
    Returns the two folders.
    """
    title, rows = reports.run_report(inv, report_type)
    cells = report_cells(rows)
    summary = reports.inventory_summary(inv).select(F.lit(title).alias("Title"), "*")
    summary = summary.select(*[F.col(c).alias(title_case(c)) for c in summary.columns])
    rows_path, summary_path = f"{path}/rows", f"{path}/summary"
    writer = cells.coalesce(1).write.mode("overwrite")
    swriter = summary.coalesce(1).write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").csv(rows_path)
        swriter.option("header", "true").csv(summary_path)
    elif fmt == "json":
        writer.json(rows_path)
        swriter.json(summary_path)
    elif fmt == "parquet":
        writer.parquet(rows_path)
        swriter.parquet(summary_path)
    else:
        raise ValueError(f"unknown format {fmt}")
    return rows_path, summary_path


def write_tables(tables: dict[str, DataFrame], folder: str, mode: str = "errorifexists") -> None:
    """Write tables as ``<folder>/<name>.parquet``."""
    for name, df in tables.items():
        df.write.mode(mode).parquet(table_path(folder, name))


def write_inventory(inv: Inventory, folder: str, partition_lots_by_status: bool = False) -> None:
    """Write all six tables to a new folder (never over the tables they were read from).

    With ``partition_lots_by_status`` the lots table is written as one folder
    per status value, so reports on active bins read only that partition.
    """
    tables = inv.named()
    lots = tables.pop("inventory_lots")
    write_tables(tables, folder)
    writer = lots.write.mode("errorifexists")
    if partition_lots_by_status:
        writer = writer.partitionBy("status")
    writer.parquet(table_path(folder, "inventory_lots"))
