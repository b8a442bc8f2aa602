"""Data-quality jobs: the keys, required columns, references and value rules
of the six stored tables, which Parquet does not enforce on write.

Every check yields ``(table_name, rule, row_id, row_hash)`` where ``row_id``
is the violating row's first column and ``row_hash`` identifies the row so
that exact repeats count once. All checks run as one plan over the six
tables; each table is scanned once per check family.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binledger.functions.text import ZONES
from binledger.sources.tables import NULLABLE_COLUMNS, STORED_TABLES, Inventory, table_schema

# Columns whose values must be unique, case-sensitively, in each table.
UNIQUE_COLUMNS = {
    "categories": ("category_id", "category_name"),
    "storage_purposes": ("storage_purpose_id", "purpose_name"),
    "locations": ("location_id", "location_name"),
    "store_events": ("event_id", "event_name"),
    "inventory_lots": ("inventory_lot_id", "bin_number"),
    "inventory_transactions": ("transaction_id",),
}

# (child table, column, parent table, parent key)
FOREIGN_KEYS = (
    ("inventory_lots", "category_id", "categories", "category_id"),
    ("inventory_lots", "storage_purpose_id", "storage_purposes", "storage_purpose_id"),
    ("inventory_lots", "current_location_id", "locations", "location_id"),
    ("inventory_lots", "event_id", "store_events", "event_id"),
    ("inventory_transactions", "inventory_lot_id", "inventory_lots", "inventory_lot_id"),
    ("inventory_transactions", "from_location_id", "locations", "location_id"),
    ("inventory_transactions", "to_location_id", "locations", "location_id"),
    ("inventory_transactions", "event_id", "store_events", "event_id"),
)

_OUT = ["table_name", "rule", "row_id", "row_hash"]


def _hashed(df: DataFrame) -> DataFrame:
    # xxhash64 skips NULLs, so their places are hashed too.
    nulls = [F.col(c).isNull() for c in df.columns]
    return df.withColumn("_row_hash", F.xxhash64(*[F.col(c) for c in df.columns], *nulls))


def _violations(df: DataFrame, table: str, rule: F.Column) -> DataFrame:
    first = table_schema(table).fields[0].name
    return df.select(
        F.lit(table).alias("table_name"),
        rule.alias("rule"),
        F.col(first).cast("long").alias("row_id"),
        F.col("_row_hash").alias("row_hash"),
    )


def required_rules(table: str, df: DataFrame) -> list[F.Column]:
    """The rules of required columns."""
    required = [c for c in df.columns if c not in NULLABLE_COLUMNS[table]]
    return [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in required]


def value_rules(table: str, df: DataFrame) -> list[F.Column]:
    """The value rules of a table in column order; only lots and the ledger have some."""
    rules = []
    if table == "inventory_lots":
        rules.append(
            F.when(
                F.col("warehouse_zone").isNotNull() & ~F.col("warehouse_zone").isin(*ZONES),
                F.lit("check:warehouse_zone"),
            )
        )
        rules.append(F.when(F.col("quantity_on_hand") < 0, F.lit("check:quantity_on_hand")))
    if table == "inventory_transactions":
        rules.append(F.when(F.col("quantity") <= 0, F.lit("check:quantity")))
    return rules


def row_rule_violations(inv: Inventory, families: tuple = (required_rules, value_rules)) -> DataFrame:
    """Violations of the rules that a single row can break: one scan per table that has such rules."""
    parts = []
    for table, df in inv.named().items():
        own = [rule for family in families for rule in family(table, df)]
        if not own:
            continue
        rules = F.array_compact(F.array(*own))
        hit = _hashed(df).withColumn("_rules", rules).where(F.size("_rules") > 0)
        parts.append(_violations(hit, table, F.explode("_rules")))
    return reduce(DataFrame.unionByName, parts)


def not_null_violations(inv: Inventory) -> DataFrame:
    return row_rule_violations(inv, (required_rules,))


def domain_violations(inv: Inventory) -> DataFrame:
    return row_rule_violations(inv, (value_rules,))


def unique_violations(inv: Inventory) -> DataFrame:
    """Rows whose checked value also occurs in another, different row.

    All checked columns of a table are unpivoted into one (rule, value)
    stream, grouped with a partial aggregate (``count_distinct`` of row
    hashes, so a value shared by very many rows is combined on every task
    before the shuffle), and the repeated (rule, value) pairs are joined
    back: two passes over each table however many columns are checked.
    """
    parts = []
    tables = inv.named()
    for table, cols in UNIQUE_COLUMNS.items():
        h = _hashed(tables[table])
        first = table_schema(table).fields[0].name
        pairs = F.array(
            *[F.struct(F.lit(f"unique:{c}").alias("rule"), F.col(c).cast("string").alias("value")) for c in cols]
        )
        values = h.select(
            F.col(first).cast("long").alias("row_id"), "_row_hash", F.explode(pairs).alias("p")
        ).select("row_id", "_row_hash", "p.rule", "p.value").where(F.col("value").isNotNull())
        repeated = (
            values.groupBy("rule", "value")
            .agg(F.count_distinct("_row_hash").alias("_n"))
            .where(F.col("_n") > 1)
            .drop("_n")
        )
        hit = values.join(repeated, ["rule", "value"], "left_semi")
        parts.append(
            hit.select(
                F.lit(table).alias("table_name"),
                "rule",
                "row_id",
                F.col("_row_hash").alias("row_hash"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def foreign_key_violations(inv: Inventory) -> DataFrame:
    """Orphan references: each child table is scanned once and left-joined to
    all its parents' key sets, so small parents are broadcast and only a large
    parent (lots, for the ledger) is shuffled."""
    tables = inv.named()
    parts = []
    for child in dict.fromkeys(fk[0] for fk in FOREIGN_KEYS):
        h = _hashed(tables[child])
        rules = []
        for i, (c, col, parent, key) in enumerate(fk for fk in FOREIGN_KEYS if fk[0] == child):
            keys = tables[parent].select(F.col(key).alias(f"_pk{i}")).where(F.col(f"_pk{i}").isNotNull()).distinct()
            h = h.join(keys, F.col(col) == F.col(f"_pk{i}"), "left")
            rules.append(F.when(F.col(col).isNotNull() & F.col(f"_pk{i}").isNull(), F.lit(f"fk:{col}")))
        hit = h.withColumn("_rules", F.array_compact(F.array(*rules))).where(F.size("_rules") > 0)
        parts.append(_violations(hit, child, F.explode("_rules")))
    return reduce(DataFrame.unionByName, parts)


def _distinct_ids(v: DataFrame) -> DataFrame:
    return v.select("table_name", "rule", "row_id").distinct()


def check_not_null(inv: Inventory) -> DataFrame:
    return _distinct_ids(not_null_violations(inv))


def check_unique(inv: Inventory) -> DataFrame:
    return _distinct_ids(unique_violations(inv))


def check_foreign_keys(inv: Inventory) -> DataFrame:
    return _distinct_ids(foreign_key_violations(inv))


def check_domains(inv: Inventory) -> DataFrame:
    return _distinct_ids(domain_violations(inv))


def all_violations(inv: Inventory) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [row_rule_violations(inv), unique_violations(inv), foreign_key_violations(inv)],
    )


def integrity_report(inv: Inventory) -> DataFrame:
    """Violating rows per (table, rule); exact repeats of a row count once."""
    return (
        all_violations(inv)
        .select("table_name", "rule", "row_hash", "row_id")
        .distinct()
        .groupBy("table_name", "rule")
        .agg(F.count(F.lit(1)).cast("long").alias("violations"))
    )


def table_row_counts(inv: Inventory) -> DataFrame:
    """Stored rows per table, exact repeats included."""
    parts = [
        df.select(F.lit(name).alias("table_name")).groupBy("table_name").agg(
            F.count(F.lit(1)).cast("long").alias("row_count")
        )
        for name, df in inv.named().items()
    ]
    counts = reduce(DataFrame.unionByName, parts)
    spark = inv.lots.sparkSession
    names = spark.createDataFrame([(t,) for t in STORED_TABLES], "table_name string")
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )
