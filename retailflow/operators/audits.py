"""Load audits: counts, keys, orphans and post-load summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(tables: dict[str, DataFrame], name_col: str = "table_name",
               count_col: str = "row_count") -> DataFrame:
    """(table name, number of rows) for each named table."""
    return union_all([df.agg(F.count(F.lit(1)).alias(count_col))
                      .select(F.lit(name).alias(name_col), count_col)
                      for name, df in tables.items()])


def null_key_counts(keyed: dict[str, tuple[DataFrame, object]]) -> DataFrame:
    """(table_name, null_pk_count) for tables given as name -> (frame, key column)."""
    return union_all([df.agg(F.count_if(F.col(k).isNull() if isinstance(k, str) else k.isNull())
                             .alias("null_pk_count"))
                      .select(F.lit(name).alias("table_name"), "null_pk_count")
                      for name, (df, k) in keyed.items()])


def duplicate_key_counts(df: DataFrame, key: str) -> DataFrame:
    """Row count of every key value (NULL one group) held by more than one row."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("duplicate_count"))
            .where(F.col("duplicate_count") > 1))


def duplicate_key_audit(keyed: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One (table_name, duplicate_count) row per duplicated key; the key is not shown."""
    return union_all([duplicate_key_counts(df, k).select(F.lit(name).alias("table_name"), "duplicate_count")
                      for name, (df, k) in keyed.items()])


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key matches no parent key; a NULL key is an orphan.

    The parent side is reduced to its distinct keys first, so a key repeated
    many times in the parent does not weigh on the join.
    """
    parent_key = parent_key or child_key
    keys = parent.select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.join(keys, child[child_key] == keys["_parent_key"], "left_anti")


def shipment_dq_summary(stg_shipments: DataFrame) -> DataFrame:
    """Shipments per (is_valid, rejection_reason), valid first, then largest."""
    return (stg_shipments.groupBy("is_valid", "rejection_reason").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.col("is_valid").desc(), F.col("cnt").desc(), F.col("rejection_reason")))


SINGLE_ITEM = "SINGLE_ITEM (null qty)"
MULTI_ITEM = "MULTI_ITEM"


def order_line_summary(lines: DataFrame) -> DataFrame:
    """Lines and distinct orders by single-line (NULL quantity) versus multi-line orders."""
    item_type = F.when(F.col("quantity").isNull(), F.lit(SINGLE_ITEM)).otherwise(F.lit(MULTI_ITEM))
    return (lines.groupBy(item_type.alias("item_type"))
            .agg(F.count(F.lit(1)).alias("line_count"), F.count_distinct("order_id").alias("order_count")))


def layer_counts(raw_counts: DataFrame, stg_counts: DataFrame) -> DataFrame:
    """(tbl, raw_cnt, stg_cnt): raw against staged row counts per entity."""
    return raw_counts.join(stg_counts, "tbl", "full_outer").select("tbl", "raw_cnt", "stg_cnt")
