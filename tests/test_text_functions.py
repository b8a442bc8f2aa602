"""Scalar text rules: stripping, padding, numeric bins, zones, LIKE patterns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from binledger.functions import text


def _eval(spark, col_fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(col_fn(F.col("v"))).collect()]


def test_clean_text_strips_what_python_strips(spark):
    # Made-up cell values with the white space a spreadsheet can carry.
    values = [None, "", "  a  ", "\tb ", "　c ", "\x1cd\x1f", "e​f", " g h "]
    got = _eval(spark, text.clean_text, values)
    assert got == [(v or "").strip() for v in values]


@pytest.mark.parametrize(
    "raw,padded",
    [("1", "000001"), ("-12", "-00012"), ("+5", "+00005"), ("A1", "0000A1"), ("1234567", "1234567"),
     ("123456", "123456"), ("", ""), ("-", "-00000")],
)
def test_pad_bin_number_matches_zfill(spark, raw, padded):
    assert _eval(spark, text.pad_bin_number, [raw]) == [padded]
    assert raw.zfill(6) == padded or raw == ""


def test_numeric_bin_needs_digits_that_fit_64_bits(spark):
    values = ["000123", "9223372036854775807", "9223372036854775808", "12a", "+12", "", "0"]
    got = _eval(spark, text.numeric_bin_value, values)
    assert got == [123, 9223372036854775807, None, None, None, None, 0]


def test_normalize_zone_only_in_warehouse(spark):
    df = spark.createDataFrame(
        [("Warehouse", " b "), ("Warehouse", "F"), ("warehouse", "A"), ("Warehouse", None), (None, "A")],
        "loc string, z string",
    )
    got = [r[0] for r in df.select(text.normalize_zone("loc", "z")).collect()]
    assert got == ["B", None, None, None, None]


def test_format_and_next_bin_number(spark):
    from binledger.plans.reports import next_bin_text

    df = spark.createDataFrame([(None,), (0,), (41,), (999999,), (9223372036854775807,)], "v long")
    got = [r[0] for r in df.select(next_bin_text(F.col("v"))).collect()]
    assert got == ["000001", "000001", "000042", "1000000", "9223372036854775808"]


@pytest.mark.parametrize(
    "term,matches,misses",
    [
        ("den", ["Denim"], ["Jewelry"]),
        ("a_c", ["abc", "xaXc"], ["ac"]),
        ("50%", ["50% off", "50"], ["5"]),
        ("50\\%", ["50% off"], ["500"]),
        ("\\d", ["d1", "\\d"], ["x1"]),
        ("x\\\\y", ["x\\y"], ["xy"]),
    ],
)
def test_like_contains(spark, term, matches, misses):
    pattern = text.like_contains(term).lower()
    df = spark.createDataFrame([(v,) for v in matches + misses], "v string")
    got = [r[0] for r in df.select(F.lower("v").like(pattern)).collect()]
    assert got == [True] * len(matches) + [False] * len(misses)


def test_display_values(spark):
    df = spark.createDataFrame(
        [("Spring Sale", True, 3, None), (None, False, None, "x"), ("Old", None, 0, "")],
        "name string, active boolean, bins bigint, note string",
    )
    got = [tuple(r) for r in text.display_values(df).collect()]
    assert got == [("Spring Sale", "Yes", "3", ""), ("", "No", "0", "x"), ("Old", "", "0", "")]
