"""Received CSV files: numbered records of the six bin fields.

A received file is a row of a table holding its whole text (``upload_files``:
file_id, file_name, received_at, content). Files are spread over the tasks and
each is read from start to end by one of them, because a quoted cell may span
lines. Cells are separated by commas; double quotes enclose cells, with a doubled
quote for a quote; LF and CRLF end records, also mixed in one file, and stay as
they are inside quotes. A CR alone is part of its cell. The first line is the header;
a file that is empty or starts with an empty line has none. Later empty lines are skipped
and not counted; data records are numbered from 2. Headers match exactly, and a header
that repeats means its last column.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binledger.session import materialize

# Functions of this module travel to executors with the job, so the library need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Header aliases of each field, in priority order; headers match exactly.
FIELD_ALIASES = {
    "bin_number": ("bin_number", "Bin Number", "Bin", "bin"),
    "category": ("category", "Category"),
    "storage_purpose": ("storage_purpose", "Purpose", "purpose"),
    "location": ("location", "Location"),
    "warehouse_zone": ("warehouse_zone", "Zone", "zone", "warehouse_quadrant"),
    "event": ("event", "Event"),
}

MISSING_HEADER = "CSV is missing headers."

_RECORD = "file_id bigint, row_number bigint, " + ", ".join(f"{field} string" for field in FIELD_ALIASES)
_BATCH_RECORDS = 10_000
_LONE_CR = re.compile(r"\r(?!\n)")


def file_rows(content: str | None) -> Iterator[list[str]]:
    """The six fields of each record of a file; the first item stands for the header."""
    csv.field_size_limit(2**31 - 1)
    text = (content or "").removeprefix("\ufeff")
    lone = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)  # stands for a CR alone while the lines are read
    records = csv.reader(io.StringIO(_LONE_CR.sub(lone, text), newline=""))
    header = next(records, None)
    if not header:
        return
    header = [name.replace(lone, "\r") for name in header]
    last = {name: column for column, name in enumerate(header)}
    columns = [[last[alias] for alias in aliases if alias in last] for aliases in FIELD_ALIASES.values()]
    yield [""] * len(columns)
    for cells in filter(None, records):
        stripped = [[cells[c].replace(lone, "\r").strip() for c in found if c < len(cells)] for found in columns]
        yield [next(filter(None, values), "") for values in stripped]


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.int64(), *[pa.string()] * len(FIELD_ALIASES)]
    names = ["file_id", "row_number", *FIELD_ALIASES]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column, t) for column, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    rows: list[tuple] = []
    for batch in batches:
        for file_id, content in zip(batch["file_id"], batch["content"], strict=True):
            for number, fields in enumerate(file_rows(content.as_py()), start=1):
                rows.append((file_id.as_py(), number, *fields))
                if len(rows) == _BATCH_RECORDS:
                    yield batch_of(rows)
                    rows = []
    if rows:
        yield batch_of(rows)


def read_upload_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the ``upload_files`` table into (records, rejected files).

    records: file_id, row_number and the six fields; rejected: files with no
    header line, with the reason.
    """
    parsed = files.select(F.col("file_id").cast("long").alias("file_id"), "content").mapInArrow(_parsed, _RECORD)
    parsed = materialize(parsed, "parsed-csv")  # parse once for both results
    records = parsed.where("row_number > 1").withColumn("warehouse_zone", F.upper("warehouse_zone"))
    headed = parsed.where("row_number = 1").select(F.col("file_id").alias("_hid"))
    rejected = files.join(headed, files["file_id"] == headed["_hid"], "left_anti").select(
        "file_id", "file_name", "received_at", F.lit(MISSING_HEADER).alias("reason")
    )
    return records, rejected
