"""Typed access to the stored tables and the request tables.

Every table is read from ``<folder>/<name>.parquet``. The declared columns
are checked against the file schema before any data is read, so a missing
or mistyped column fails fast with the table and column in the message,
and only the declared columns reach the plan (extra columns are pruned at
the scan).
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared columns of the six stored tables and of the request tables.
# The store_events table holds what the schema calls events: named
# occasions that bins are assigned to.
TABLE_DDL: dict[str, str] = {
    "categories": (
        "category_id BIGINT, category_name STRING, department STRING, "
        "is_active BOOLEAN, created_at TIMESTAMP_NTZ"
    ),
    "storage_purposes": "storage_purpose_id BIGINT, purpose_name STRING, is_active BOOLEAN",
    "locations": (
        "location_id BIGINT, location_name STRING, location_type STRING, notes STRING, "
        "is_active BOOLEAN, created_at TIMESTAMP_NTZ"
    ),
    "store_events": (
        "event_id BIGINT, event_name STRING, start_date DATE, end_date DATE, notes STRING, "
        "is_active BOOLEAN, created_at TIMESTAMP_NTZ"
    ),
    "inventory_lots": (
        "inventory_lot_id BIGINT, bin_number STRING, category_id BIGINT, "
        "storage_purpose_id BIGINT, current_location_id BIGINT, warehouse_zone STRING, "
        "event_id BIGINT, quantity_on_hand INT, status STRING, date_added TIMESTAMP_NTZ, "
        "updated_at TIMESTAMP_NTZ"
    ),
    "inventory_transactions": (
        "transaction_id BIGINT, inventory_lot_id BIGINT, transaction_type STRING, "
        "quantity INT, from_location_id BIGINT, to_location_id BIGINT, event_id BIGINT, "
        "reason_note STRING, transaction_datetime TIMESTAMP_NTZ"
    ),
    "upload_rows": (
        "upload_id BIGINT, file_name STRING, uploaded_at TIMESTAMP_NTZ, row_number BIGINT, "
        "bin_number STRING, category STRING, storage_purpose STRING, location STRING, "
        "warehouse_zone STRING, event STRING"
    ),
    "upload_files": "file_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, content STRING",
    "bin_commands": (
        "request_id BIGINT, ts TIMESTAMP_NTZ, inventory_lot_id BIGINT, action STRING, "
        "to_location_id BIGINT, warehouse_zone STRING"
    ),
    "bin_requests": (
        "request_id BIGINT, bin_number STRING, category_id BIGINT, storage_purpose_id BIGINT, "
        "location_id BIGINT, event_id BIGINT, warehouse_zone STRING, note STRING"
    ),
    "event_requests": (
        "request_id BIGINT, event_name STRING, start_date STRING, end_date STRING, "
        "notes STRING, is_active STRING"
    ),
    "archive_requests": "request_id BIGINT, event_id BIGINT, requested_at TIMESTAMP_NTZ",
}

STORED_TABLES = (
    "categories",
    "storage_purposes",
    "locations",
    "store_events",
    "inventory_lots",
    "inventory_transactions",
)

# Columns the table descriptions mark nullable; every other stored column is required.
NULLABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "categories": ("department",),
    "storage_purposes": (),
    "locations": ("location_type", "notes"),
    "store_events": ("start_date", "end_date", "notes"),
    "inventory_lots": ("warehouse_zone", "event_id"),
    "inventory_transactions": ("from_location_id", "to_location_id", "event_id", "reason_note"),
}


_DDL_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def table_schema(name: str) -> T.StructType:
    """The declared schema of a table as a StructType (every column nullable)."""
    fields = []
    for part in TABLE_DDL[name].split(","):
        col, typ = part.split()
        fields.append(T.StructField(col, _DDL_TYPES[typ], True))
    return T.StructType(fields)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` from ``df`` after checking them."""
    declared = table_schema(name)
    found = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in found:
            raise SchemaMismatch(f"table {name}: column {field.name} is missing")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(
                f"table {name}: column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return df.select(*[field.name for field in declared.fields])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Files whose schema already passed the check: (path, modification time, size).
_VERIFIED: set[tuple[str, int, int]] = set()


def _file_stamp(spark: SparkSession, path: str) -> tuple[str, int, int] | None:
    """(path, modification time, total size) of a file or folder, via the Hadoop file system."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        status = fs.getFileStatus(hpath)
        size = fs.getContentSummary(hpath).getLength()
        return (path, int(status.getModificationTime()), int(size))
    except Exception:
        return None


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared columns; fails on a missing or mistyped column.

    The first read of a file infers its schema from the Parquet footers and
    checks it; later reads of the unchanged file use the declared schema
    directly, which skips the footer-reading job.
    """
    path = table_path(folder, name)
    stamp = _file_stamp(spark, path)
    if stamp is not None and stamp in _VERIFIED:
        return spark.read.schema(table_schema(name)).parquet(path)
    df = check_schema(spark.read.parquet(path), name)
    if stamp is not None:
        _VERIFIED.add(stamp)
    return df


def check_files(spark: SparkSession, folder: str, name: str) -> None:
    """Fail if any file of a table lacks a declared column or stores it with another type.

    Spark takes a table's columns from one file and fills a column that another file lacks with NULL. Here it reads the schemas
    of all files, which shows differing types, and counts each column's values per file. Only files where a column has
    no values at all are opened one by one.
    """
    path, columns = table_path(folder, name), [f.name for f in table_schema(name).fields]
    rows = read_table(spark, folder, name)
    if len(rows.inputFiles()) < 2:
        return
    try:
        check_schema(spark.read.option("mergeSchema", "true").parquet(path), name)
    except PySparkException as e:
        raise SchemaMismatch(f"table {name}: its files differ: {e}") from e
    except Py4JJavaError as e:  # PySpark passes some of Spark's own errors on as they are
        reason = " ".join(str(e.java_exception.getMessage()).split())
        raise SchemaMismatch(f"table {name}: its files differ: {reason}") from e
    used = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(*[F.count(c).alias(c) for c in columns])
    for row in used.where(F.least(*columns) == 0).select("file").toLocalIterator():
        check_schema(spark.read.option("basePath", path).parquet(unquote(row["file"])), name)


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read one table from a database over JDBC with the same column check as Parquet.

    Integer keys stored as 32-bit columns are widened to the declared 64-bit
    type before the check.
    """
    df = spark.read.jdbc(url, name, properties=properties or {})
    declared = {f.name: f.dataType for f in table_schema(name).fields}
    widened = [
        F.col(c).cast(declared[c]).alias(c)
        if c in declared and isinstance(df.schema[c].dataType, (T.IntegerType, T.ShortType))
        and isinstance(declared[c], T.LongType)
        else F.col(c)
        for c in df.columns
    ]
    return check_schema(df.select(*widened), name)


_FIELDS = ("categories", "purposes", "locations", "events", "lots", "ledger")
_STORED_NAME = {
    "categories": "categories",
    "purposes": "storage_purposes",
    "locations": "locations",
    "events": "store_events",
    "lots": "inventory_lots",
    "ledger": "inventory_transactions",
}


class Inventory:
    """The six stored tables as lazy DataFrames.

    A table given as a zero-argument function is read on first use, so a
    job only reads the tables it touches. Operators that change state return
    a new ``Inventory``; nothing is updated in place.
    """

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        unknown = set(tables) - set(_FIELDS)
        if unknown or set(tables) != set(_FIELDS):
            raise TypeError(f"Inventory needs exactly {_FIELDS}, got {sorted(tables)}")
        self._tables = dict(tables)

    def _get(self, field: str) -> DataFrame:
        value = self._tables[field]
        if not isinstance(value, DataFrame):
            value = value()
            self._tables[field] = value
        return value

    categories = property(lambda self: self._get("categories"))
    purposes = property(lambda self: self._get("purposes"))
    locations = property(lambda self: self._get("locations"))
    events = property(lambda self: self._get("events"))
    lots = property(lambda self: self._get("lots"))
    ledger = property(lambda self: self._get("ledger"))

    def replace(self, **changes: DataFrame) -> "Inventory":
        values = dict(self._tables)
        values.update(changes)
        return Inventory(**values)

    def named(self) -> dict[str, DataFrame]:
        """The tables under their stored names."""
        return {_STORED_NAME[f]: self._get(f) for f in _FIELDS}


def inventory_of(tables: dict[str, DataFrame | Callable[[], DataFrame]]) -> Inventory:
    """An inventory of tables given under their stored names."""
    return Inventory(**{field: tables[name] for field, name in _STORED_NAME.items()})


def load_inventory(spark: SparkSession, folder: str) -> Inventory:
    """The six stored tables of ``folder``, each read with its declared schema on first use."""
    return inventory_of({name: (lambda name=name: read_table(spark, folder, name)) for name in STORED_TABLES})
