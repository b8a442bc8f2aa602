"""A new, empty inventory with the starting dimension rows."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from binledger.sources.tables import Inventory, table_schema

# Starting rows of a new inventory, in id order.
SEED_PURPOSES = ("Event", "Carryover")
SEED_LOCATIONS = (  # name, type, notes
    ("Warehouse", "Storage", ""),
    ("Backroom", "Storage", ""),
    ("STS", "Staging", ""),
    ("LTS", "Storage", ""),
)
SEED_CATEGORIES = (  # name, department
    ("Closet Staples", "Clothing"),
    ("Fresh Fits", "Clothing"),
    ("Boutique", "Clothing"),
    ("Boutique Accessories", "Boutique"),
    ("Home/Office", "Home"),
    ("Media", "Media"),
)


def init_tables(spark: SparkSession, as_of: str) -> Inventory:
    """Six typed tables: the seeded purposes, locations and categories, and no
    events, lots or ledger rows. Seeded rows are active and created at ``as_of``."""
    ts = F.lit(as_of).cast("timestamp_ntz")
    purposes = spark.createDataFrame(
        [(i + 1, name, True) for i, name in enumerate(SEED_PURPOSES)], table_schema("storage_purposes")
    )
    locations = spark.createDataFrame(
        [(i + 1, n, t, notes, True, None) for i, (n, t, notes) in enumerate(SEED_LOCATIONS)],
        table_schema("locations"),
    ).withColumn("created_at", ts)
    categories = spark.createDataFrame(
        [(i + 1, n, d, True, None) for i, (n, d) in enumerate(SEED_CATEGORIES)], table_schema("categories")
    ).withColumn("created_at", ts)
    return Inventory(
        categories=categories,
        purposes=purposes,
        locations=locations,
        events=spark.createDataFrame([], table_schema("store_events")),
        lots=spark.createDataFrame([], table_schema("inventory_lots")),
        ledger=spark.createDataFrame([], table_schema("inventory_transactions")),
    )
