"""Splits the stored tables into rows that could be loaded with all constraints on, and rows that could not.

Tables are judged parents first, so a reference must point to an accepted row, and a quarantined bin takes its ledger rows
along. Repeated values are judged last, among the rows that pass everything else.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binledger.plans.integrity import FOREIGN_KEYS, UNIQUE_COLUMNS, required_rules, value_rules
from binledger.session import materialize
from binledger.sources.tables import Inventory, inventory_of


def _judged(table: str, df: DataFrame, accepted: dict[str, DataFrame]) -> DataFrame:
    """The different rows of ``df`` with ``_rule``, the first rule that each breaks; NULL if it breaks none."""
    columns, key = df.columns, df.columns[0]
    df = df.distinct()
    rules = required_rules(table, df) + value_rules(table, df)
    for _, col, parent, parent_key in (fk for fk in FOREIGN_KEYS if fk[0] == table):
        known = f"_known_{col}"
        df = df.join(accepted[parent].select(F.col(parent_key).alias(known)).distinct(), F.col(col) == F.col(known), "left")
        rules.append(F.when(F.col(col).isNotNull() & F.col(known).isNull(), F.lit(f"fk:{col}")))
    df = materialize(df.select(F.coalesce(*rules).alias("_rule"), *columns), f"judged-{table}")
    for col in UNIQUE_COLUMNS[table]:
        # The lowest id keeps a value; rows that differ under one id are told apart by their hash.
        order = F.struct(F.col(key), F.xxhash64(*columns))
        first = df.where("_rule IS NULL").groupBy(F.col(col).alias("_value")).agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
        later = F.col("_rule").isNull() & (F.col("_first") < order)
        df = df.join(first, F.col(col) == F.col("_value"), "left").withColumn("_rule", F.when(later, F.lit(f"unique:{col}")).otherwise(F.col("_rule")))
        df = df.select("_rule", *columns)
    return df


def split_rows(inv: Inventory) -> tuple[Inventory, DataFrame]:
    """(the accepted rows of all tables, table_name, row_id and rule of every quarantined row).

    The first broken rule counts: required columns, then value rules, references and repeated values, each in column
    order. Rows that repeat exactly count once.
    """
    accepted, quarantined = {}, []
    for table, df in inv.named().items():
        judged = materialize(_judged(table, df, accepted), f"split-{table}")
        accepted[table] = judged.where("_rule IS NULL").drop("_rule")
        quarantined.append(judged.where("_rule IS NOT NULL").select(F.lit(table).alias("table_name"), F.col(df.columns[0]).alias("row_id"), F.col("_rule").alias("rule")))
    return inventory_of(accepted), reduce(DataFrame.unionByName, quarantined)
