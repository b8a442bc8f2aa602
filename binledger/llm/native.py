"""Small building blocks for text work inside Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text between white space; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def total(numbers: Column, kind: str = "long") -> Column:
    """The sum of an array; 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast(kind), lambda so_far, x: so_far + x)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def number_copies(docs: DataFrame, name: str) -> DataFrame:
    """Number the rows that share a ``doc_id`` from 1, so that (doc_id, number) names one row.

    Rows are numbered by source and text; rows equal in both are interchangeable.
    """
    order = Window.partitionBy("doc_id").orderBy("source", "_text_hash")
    return docs.withColumn("_text_hash", F.xxhash64("text")).withColumn(name, F.row_number().over(order)).drop("_text_hash")
