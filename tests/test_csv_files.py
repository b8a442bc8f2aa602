"""Received CSV files give the records that a row-at-a-time reader finds."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pandas as pd
import pytest

from binledger.sources import csv_files
from binledger.sources.tables import table_schema
from tests.conftest import data_dir


def python_records(files: pd.DataFrame):
    """Records as a row-at-a-time reader produces them."""
    out, rejected = {}, set()
    for r in files.itertuples():
        text = r.content[1:] if r.content.startswith("﻿") else r.content
        reader = csv.DictReader(io.StringIO(text, newline=""))
        if not reader.fieldnames:
            rejected.add(r.file_id)
            continue
        for n, row in enumerate(reader, start=2):
            vals = []
            for field, aliases in csv_files.FIELD_ALIASES.items():
                v = ""
                for a in aliases:
                    x = row.get(a)
                    if x is not None and str(x).strip() != "":
                        v = str(x).strip()
                        break
                vals.append(v.upper() if field == "warehouse_zone" else v)
            out[(r.file_id, n)] = tuple(vals)
    return out, rejected


def _check(spark, files_pdf):
    files = spark.createDataFrame(files_pdf, table_schema("upload_files"))
    records, rejected = csv_files.read_upload_files(files)
    got = {(r.file_id, r.row_number): tuple(r)[2:] for r in records.collect()}
    want, want_rejected = python_records(files_pdf)
    assert got == want
    assert {r.file_id for r in rejected.collect()} == want_rejected


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_received_files_match_python_csv(spark, folder_name):
    _check(spark, pd.read_parquet(f"{data_dir(folder_name)}/upload_files.parquet"))


def test_dialect_corner_cases(spark):
    t = dt.datetime(2024, 1, 1)
    # Made-up files covering the dialect: BOM, CRLF, quoted newlines and
    # quotes, repeated and case-variant headers, short and long records,
    # blank lines, an empty file and a header-only file.
    contents = [
        '﻿Bin,bin,Category,Purpose,Location,Zone,zone,Event\r\n12,13,"Denim, blue",Event,Warehouse, b ,,\r\n\r\n'
        ',7,Linens,"Carry""over",Loading Dock,,c,"two\nlines"\r\n',
        "Category,Bin Number,Location,storage_purpose,Event,warehouse_zone,Bin Number\n"
        "Toys,1,Front Counter,Event,,A,2\nShort,3\n,,,,,,,,extra,cells\n",
        "",
        "bin,category,purpose,location,zone\n",
        "warehouse_quadrant,Location,location\n e ,Warehouse,\n",
    ]
    pdf = pd.DataFrame(
        {
            "file_id": range(1, len(contents) + 1),
            "file_name": [f"f{i}.csv" for i in range(len(contents))],
            "received_at": [t] * len(contents),
            "content": contents,
        }
    )
    _check(spark, pdf)


def test_mixed_line_ends_and_a_wide_file(spark):
    # Made-up files: a CRLF header over LF records, an empty CRLF line among LF lines, a CRLF inside
    # quotes, doubled quotes, and a file with thousands of columns.
    wide = ",".join(f"c{i}" for i in range(5000))
    contents = {
        1: "Bin,Category\r\n1,Toys\n2,Linens\n",
        2: "Bin,Category\n1,Toys\n\r\n2,Linens\r\n",
        3: 'Bin,Category,Event\r\n1,"Toys\r\nand ""more""",x\n2,5" pipe,\r\n',
        4: f"{wide},Bin\n{wide},9",
        5: None,
        6: "\r\n\n",
    }
    rows = [(i, f"{i}.csv", dt.datetime(2024, 1, 1), text) for i, text in contents.items()]
    records, rejected = csv_files.read_upload_files(spark.createDataFrame(rows, table_schema("upload_files")))
    got = {(r.file_id, r.row_number): (r.bin_number, r.category, r.event) for r in records.collect()}
    assert got == {
        (1, 2): ("1", "Toys", ""), (1, 3): ("2", "Linens", ""), (2, 2): ("1", "Toys", ""), (2, 3): ("2", "Linens", ""),
        (3, 2): ("1", 'Toys\r\nand "more"', "x"), (3, 3): ("2", '5" pipe', ""), (4, 2): ("9", "", ""),
    }
    assert {r.file_id for r in rejected.collect()} == {5, 6}


def test_lone_cr_and_empty_first_line(spark):
    t = dt.datetime(2024, 1, 1)
    # Made-up files: a CR inside a plain and a quoted cell, and files that start with an empty line.
    contents = ["Bin,Category\r\n1,a\rb\r\n2,\"c\rd\"\n", "\nBin,Category\n1,a\n", "\ufeff\r\nBin\n1\n", "Bin\n\n\n7\n"]
    files = spark.createDataFrame([(i, "f.csv", t, c) for i, c in enumerate(contents)], table_schema("upload_files"))
    records, rejected = csv_files.read_upload_files(files)
    got = {(r.file_id, r.row_number, r.bin_number, r.category) for r in records.collect()}
    assert got == {(0, 2, "1", "a\rb"), (0, 3, "2", "c\rd"), (3, 2, "7", "")}
    assert {r.file_id for r in rejected.collect()} == {1, 2}
