"""Cases written out by hand: row identity, search terms, form dates, stale bins, and which tables a check reads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from binledger.functions.text import like_contains
from binledger.plans import integrity
from binledger.plans.commands import add_events
from binledger.plans.insights import stale_active_bins
from binledger.sources.tables import load_inventory


def test_rows_that_differ_only_in_where_a_null_stands_are_different(spark, sf0001):
    inv = load_inventory(spark, sf0001)
    first = inv.locations.limit(1).withColumn("location_id", F.lit(901).cast("long"))
    one = first.withColumn("location_type", F.lit("x")).withColumn("notes", F.lit(None).cast("string"))
    other = first.withColumn("location_type", F.lit(None).cast("string")).withColumn("notes", F.lit("x"))
    found = integrity.check_unique(inv.replace(locations=one.unionByName(other)))
    assert found.where("table_name = 'locations' AND rule LIKE '%location_id' AND row_id = 901").count() == 1


@pytest.mark.parametrize(
    ("term", "text", "found"),
    [("ar\\", "a jar%", True), ("ar\\", "jar\\", False), ("a%z", "xabcz!", True), ("a\\%z", "xabcz!", False), ("a\\%z", "a%z", True), ("", "any", True)],
)
def test_backslash_in_a_search_term(spark, term, text, found):
    row = spark.createDataFrame([(text,)], "t string").select(F.col("t").like(like_contains(term))).first()
    assert row[0] is found


@pytest.mark.parametrize(
    ("date", "outcome"),
    [("2024-01-05", "added"), ("01/05/2024", "added"), ("2024-1-5", "bad_date"), ("1/5/2024", "bad_date"), ("2024-02-30", "bad_date"), ("", "added")],
)
def test_form_dates_need_two_digits_for_month_and_day(spark, sf0001, date, outcome):
    events = load_inventory(spark, sf0001).events
    post = spark.createDataFrame(
        [(1, "A made-up event", date, None, None, None)],
        "request_id long, event_name string, start_date string, end_date string, notes string, is_active string",
    )
    assert add_events(events, post, "2024-01-01 00:00:00")[1].first()["outcome"] == outcome


def test_no_bin_is_stale_without_a_ledger(spark, sf0001):
    inv = load_inventory(spark, sf0001)
    found = stale_active_bins(inv.replace(ledger=inv.ledger.limit(0)))
    assert found.columns == stale_active_bins(inv).columns
    assert found.count() == 0


def test_domain_check_reads_only_the_tables_with_value_rules(spark, sf0001):
    plan = integrity.check_domains(load_inventory(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert "category_name" not in plan and "event_name" not in plan and "purpose_name" not in plan
