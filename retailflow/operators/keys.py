"""Consecutive row numbers without a single-partition window.

A global ``row_number()`` sorts every row in one task.  Instead each partition
numbers its own rows (``monotonically_increasing_id`` holds the partition index
in its upper bits and the row's place in the partition in its lower 33 bits),
the rows are stored reliably so the numbering cannot change on a retry, and a
small table of per-partition counts (one row per partition) gives each
partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.sources.tables import materialize

_MID, _PART, _OFF, _CNT = "_rf_mid", "_rf_part", "_rf_off", "_rf_cnt"
_LOW_BITS = 33


def number_rows(df: DataFrame, column: str, start=1, order_by: list[str] | None = None) -> DataFrame:
    """Add ``column`` = start, start+1, ... one distinct integer per row.

    Without ``order_by`` the order is arbitrary (surrogate keys).  With it,
    numbers follow the ascending order of those columns (range partitioning,
    then a sort inside each partition).  ``start`` may be an int or a Column.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    tagged = materialize(df.withColumn(_MID, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(_MID), _LOW_BITS)
    counts = tagged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias(_CNT))
    # One row per partition: a single-partition window here is bounded by the
    # number of partitions, not by the data.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum(_CNT).over(before), F.lit(0)).alias(_OFF))
    start_col = start if isinstance(start, Column) else F.lit(start)
    in_part = F.col(_MID) - F.shiftleft(F.col(_PART), _LOW_BITS)
    return (tagged.withColumn(_PART, part)
            .join(F.broadcast(offsets), _PART)
            .withColumn(column, (start_col + F.col(_OFF) + in_part).cast("long"))
            .drop(_MID, _PART, _OFF))


def next_key_start(existing: DataFrame, key: str):
    """First free key above the existing maximum (1 for an empty table), as a Column."""
    top = existing.agg(F.max(key).alias("m")).first()["m"]
    return F.lit(int(top or 0) + 1)
