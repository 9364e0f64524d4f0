"""Physical layout of the larger tables: stored in parts, by calendar month or by key.

Orders, shipments, events and the fact are written partitioned by a yyyymm
month of their main date; readers that filter on that date prune whole folders.
Order lines, inventory, daily demand and the record of applied changes have no
such date, so they are partitioned by a hash of their key, into more parts the
larger the tables are.  An incremental batch rewrites only the parts its changes
touch.  The part is a folder name, not a column of the
declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.sources.schemas import FEEDS
from retailflow.sources.tables import CODEC, table_path, write_table

PART_COLUMN = "part"
# Folder name Spark gives the part of rows whose month is NULL.
NULL_PART = "__HIVE_DEFAULT_PARTITION__"


def _yyyymm(c: Column) -> Column:
    return (F.year(c) * 100 + F.month(c)).cast("int")


# Parts of a table stored by key: at least so many, and one for so many rows.
KEY_PARTS, ROWS_PER_PART = 32, 4_000_000


def key_parts_for(rows: int) -> int:
    return max(KEY_PARTS, -(-rows // ROWS_PER_PART))


def _by_key(key: str):
    return lambda key_parts: F.pmod(F.xxhash64(key), F.lit(key_parts)).cast("int")


# The part each row of a stored table belongs to.
PARTED = {
    "fact_order": lambda _: F.floor(F.col("order_date_key") / 100).cast("int"),
    "stg_orders": lambda _: _yyyymm(F.col("order_date")),
    "stg_shipments": lambda _: _yyyymm(F.col("shipment_date")),
    "stg_events": lambda _: _yyyymm(F.col("event_timestamp")),
    "stg_order_items": _by_key("order_id"),
    "stg_inventory": _by_key("inventory_id"),
    "daily_demand": _by_key("product_id"),
    **{feed: _by_key("_key") for feed in FEEDS},
}


def is_parted(name: str) -> bool:
    return name in PARTED


def part_of(name: str, key_parts: int = KEY_PARTS) -> Column:
    return PARTED[name](key_parts)


# Stored files of a part above which a change batch brings all of the part's rows together again.
FILES_PER_PART = 200


def by_part(df: DataFrame, name: str, key_parts: int = KEY_PARTS) -> DataFrame:
    """The rows with those of a part brought together, so that writing them gives few files."""
    if not is_parted(name):
        return df
    return df.withColumn(PART_COLUMN, part_of(name, key_parts)).hint("rebalance", PART_COLUMN).drop(PART_COLUMN)


def write_layer_table(df: DataFrame, root: str, name: str, schema: T.StructType, key_parts: int = KEY_PARTS,
                      regroup: bool = True) -> DataFrame:
    """Write a layer table (in parts when it has them) and read it back.

    With ``regroup`` the rows of a part are brought together first, which gives
    few files.  A full load does without: each of its tasks holds a large piece
    of the table, and regrouping would shuffle all of it.  So does a change batch,
    which regroups only its new rows: the others come from files of one part each.
    """
    if not is_parted(name):
        return write_table(df, root, name)
    path = table_path(root, name)
    rows = df.withColumn(PART_COLUMN, part_of(name, key_parts))
    if regroup:  # otherwise every task writes a file for every part
        rows = rows.hint("rebalance", PART_COLUMN)
    rows.write.mode("overwrite").partitionBy(PART_COLUMN).parquet(path, compression=CODEC)
    return df.sparkSession.read.schema(schema).parquet(path).select(*schema.fieldNames())


def part_names(parts: DataFrame) -> list[str]:
    """Distinct values of a one-column frame of parts, as folder names; as few as months or key parts."""
    return [NULL_PART if r[0] is None else str(r[0]) for r in parts.distinct().collect()]


def written_parts(spark: SparkSession, root: str, name: str) -> list[str]:
    """Parts that hold rows of a stored table."""
    return sorted(part_names(spark.read.schema(f"{PART_COLUMN} string").parquet(table_path(root, name))))


def part_folder(root: str, name: str, part: str) -> str:
    return f"{table_path(root, name)}/{PART_COLUMN}={part}"


def in_parts(name: str, parts, key_parts: int = KEY_PARTS) -> Column:
    """Rows of a table whose part is one of ``parts`` (folder names)."""
    numbers = [int(p) for p in parts if p != NULL_PART]
    part = part_of(name, key_parts)
    return part.isin(numbers) | (part.isNull() & F.lit(NULL_PART in parts))
