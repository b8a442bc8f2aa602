"""Cheap estimates for questions whose exact answer needs a large shuffle.

* distinct bins per location and month: HyperLogLog++ sketches
  (``approx_count_distinct``), merged partially on every task;
* stay-length quantiles per location: Greenwald-Khanna summaries
  (``percentile_approx``), also merged partially;
* most-typed category spellings: a frequent-items sketch (``approx_top_k``) that
  follows a bounded number of spellings on every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binledger.functions.text import clean_text
from binledger.plans.ledger import bin_location_dwell

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 1000
# Spellings that the frequent-items sketch follows; its counts are off by about 3.5 / TRACKED_ITEMS of all records at most.
TRACKED_ITEMS = 10_000


def approx_lots_touched_by_location(ledger: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct lots entering each location per month ('add' and 'move' rows)."""
    rows = ledger.where(
        F.col("transaction_type").isin("add", "move") & F.col("to_location_id").isNotNull()
    )
    return rows.groupBy(
        F.col("to_location_id").alias("location_id"),
        F.trunc("transaction_datetime", "month").alias("month"),
    ).agg(F.approx_count_distinct("inventory_lot_id", rsd).cast("double").alias("lots_estimate"))


def approx_dwell_quantiles(ledger: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Stays per location with estimated median and 90th percentile length in hours."""
    stays = bin_location_dwell(ledger).where(
        F.col("hours").isNotNull() & (F.col("hours") >= 0) & F.col("location_id").isNotNull()
    )
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return (
        stays.groupBy("location_id")
        .agg(F.count(F.lit(1)).cast("long").alias("stays"), q.alias("_q"))
        .select(
            "location_id",
            "stays",
            F.col("_q")[0].cast("double").alias("p50_hours"),
            F.col("_q")[1].cast("double").alias("p90_hours"),
        )
    )


def approx_top_upload_categories(upload_rows: DataFrame, k: int = 20, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Up to ``k`` category spellings typed most often in uploads, with their estimated counts."""
    records = upload_rows.dropDuplicates(["upload_id", "row_number"]).select(F.lower(clean_text("category")).alias("category_key"))
    top = records.where("category_key <> ''").agg(F.expr(f"approx_top_k(category_key, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("category_key"), F.col("t.count").cast("double").alias("approx_records"))
