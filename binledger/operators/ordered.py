"""Order-dependent operators that never funnel a table through one task.

Dense ids in arrival order, running totals across uploads and "the latest earlier value of this bin"
are all sequential ideas. A window without ``partitionBy`` would put the whole table in one task, and a
window partitioned by bin would put a hot bin (one shuttle bin may be named in a third of all requests)
in one task. Every operator here works the same way at every size:

1. Spark range-partitions the rows on the full sort key and sorts each partition, so text and flags
   spread like numbers, and a value that many rows share is split by the columns behind it;
2. the rows are written once with their place, so that later steps agree on it;
3. one small value per partition (a count, a sum, a maximum) is carried over to the partitions behind.

Only those values reach Spark's driver, one for each partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binledger.session import materialize

_EPOCH_TEXT = "1970-01-01 00:00:00"
#: ``monotonically_increasing_id`` holds the row's number in its partition in so many bits.
_ROW_BITS = 33


def order_value(df: DataFrame, c: str) -> Column:
    """A long that grows with column ``c`` (numeric, date or timestamp)."""
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_TEXT).cast("timestamp_ntz"), col)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(col)
    if isinstance(dtype, T.DateType):
        return F.unix_date(col).cast("long")
    return col.cast("long")


def in_order(df: DataFrame, order_cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` written in ``order_cols`` order, NULL first, with ``_order_part`` and ``_order_row``.

    ``_order_part`` never decreases along the order; ``_order_row`` counts a partition's rows from 0. Without
    ``partitions``, adaptive execution merges small partitions, so little data costs one task.
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    dealt = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    placed = dealt.sortWithinPartitions(*order).withColumn("_order_place", F.monotonically_increasing_id())
    return materialize(placed, "ordered").select(
        *df.columns,
        F.shiftright("_order_place", _ROW_BITS).alias("_order_part"),
        F.col("_order_place").bitwiseAND(F.lit(2**_ROW_BITS - 1)).alias("_order_row"),
    )


def _carried(placed: DataFrame, value: Column, combine: Callable, first: int | None) -> Column:
    """What ``combine`` makes of ``value``, aggregated per partition, over all earlier partitions."""
    found = {r["_order_part"]: r["v"] for r in placed.groupBy("_order_part").agg(value.alias("v")).collect()}
    before, so_far = [], first
    for part in range(max(found, default=0) + 1):
        before.append(so_far)
        v = found.get(part)
        if v is not None:
            so_far = v if so_far is None else combine(so_far, v)
    return F.get(F.array(*map(F.lit, before)).cast("array<bigint>"), F.col("_order_part").cast("int"))


def assign_dense_ids(
    df: DataFrame,
    order_cols: Sequence[str],
    id_col: str,
    start: int,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = ``start`` + 1-based position in ``order_cols`` order.

    ``order_cols`` must order rows totally so that ids are reproducible when
    a lost task is recomputed.
    """
    return _numbered(in_order(df, order_cols, partitions), id_col, start).drop("_order_part", "_order_row")


def _numbered(placed: DataFrame, id_col: str, start: int) -> DataFrame:
    before = _carried(placed, F.count(F.lit(1)), int.__add__, start)
    return placed.withColumn(id_col, before + F.col("_order_row") + 1)


def exclusive_prefix(
    df: DataFrame,
    order_cols: Sequence[str],
    value_col: str,
    out_col: str,
    how: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the sum or max of ``value_col`` over all earlier rows.

    For ``sum`` the first row gets 0; for ``max`` it gets NULL (no earlier row
    or only NULL values).
    """
    if how not in ("sum", "max"):
        raise ValueError(how)
    placed = in_order(df, order_cols, partitions)
    earlier = Window.partitionBy("_order_part").orderBy("_order_row").rowsBetween(Window.unboundedPreceding, -1)
    if how == "sum":
        carried = _carried(placed, F.sum(value_col), int.__add__, 0)
        combined = carried + F.coalesce(F.sum(value_col).over(earlier), F.lit(0))
    else:
        combined = F.greatest(_carried(placed, F.max(value_col), max, None), F.max(value_col).over(earlier))
    return placed.withColumn(out_col, combined).drop("_order_part", "_order_row")


def last_before(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    out_col: str,
    partitions: int | None = None,
    id_col: str | None = None,
    start: int = 0,
) -> DataFrame:
    """Add ``out_col``: the non-null ``value_col`` of the latest earlier row of the same key.

    Rows of one key are split over ordering partitions, so a hot key is spread
    over many tasks; only one summary row per key and partition crosses them.
    ``order_cols`` must order the rows of a key totally. With ``id_col``, the same pass numbers
    the rows as :func:`assign_dense_ids` does.
    """
    placed = in_order(df, order_cols, partitions)
    if id_col:
        placed = _numbered(placed, id_col, start)
    earlier = Window.partitionBy(*key_cols, "_order_part").orderBy("_order_row").rowsBetween(Window.unboundedPreceding, -1)
    with_local = placed.withColumn("_local", F.last(value_col, ignorenulls=True).over(earlier))
    summary = placed.groupBy(*key_cols, "_order_part").agg(
        F.max_by(F.col(value_col), F.when(F.col(value_col).isNotNull(), F.col("_order_row"))).alias("_last")
    )
    parts_before = Window.partitionBy(*key_cols).orderBy("_order_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*key_cols, "_order_part", F.last("_last", ignorenulls=True).over(parts_before).alias("_carry"))
    return (
        with_local.join(carry, [*key_cols, "_order_part"], "left")
        .withColumn(out_col, F.coalesce("_local", "_carry"))
        .drop("_order_part", "_order_row", "_local", "_carry")
    )
