"""A fixed-size membership filter built and read with Spark expressions.

A key table of any size is folded into ``SLOTS`` 64-bit words.  A key that is
in the table always passes; a key that is not passes rarely, so the filter
only thins out rows before an exact join and never decides by itself.  Its
size does not depend on the number of keys, which makes it safe to send to
every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 15


def _slot(key: Column) -> Column:
    return F.pmod(key, F.lit(SLOTS)).cast("int")


def _bit(key: Column) -> Column:
    return F.pmod(F.shiftright(key, 20), F.lit(64)).cast("int")


def key_filter(keys: DataFrame, key: str) -> Column:
    """The filter over a column of 64-bit hashes, as a scalar ``array<bigint>``."""
    words = (keys.select(_slot(F.col(key)).alias("slot"), _bit(F.col(key)).alias("bit"))
             .groupBy("slot").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("word")))
    every = keys.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"))
    filled = every.join(words, "slot", "left").select("slot", F.coalesce("word", F.lit(0)).alias("word"))
    in_order = F.array_sort(F.collect_list(F.struct("slot", "word")))
    return filled.agg(F.transform(in_order, lambda s: s["word"]).alias("words")).scalar()


def may_hold(words: Column, key: Column) -> Column:
    """True for every key the filter was built from, and for few others."""
    return F.getbit(F.get(words, _slot(key)), _bit(key)) == 1
