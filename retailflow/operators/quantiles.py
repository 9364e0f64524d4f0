"""Exact continuous percentiles without holding a group's values in one task.

Rows are first reduced to (group, value, multiplicity) with a map-side
combined aggregate, so later steps grow with the number of distinct values,
not with the number of rows.  Those triples are range-partitioned in
(group, value) order and stored; a running sum inside each partition plus the
totals of the group's earlier partitions (a table of one row per partition and
group) gives every value its span of positions.  The percentile interpolates
linearly between the two order statistics around the requested rank (the
usual ``percentile_cont`` definition).  No step needs a whole group, or all
values, in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.sources.tables import materialize

_LOW_BITS = 33


def exact_percentiles(df: DataFrame, value: str, probs: dict[str, float],
                      by: tuple[str, ...] = ()) -> DataFrame:
    """One row per group with a double column per requested percentile.

    ``probs`` maps output column names to fractions in [0, 1].  NULL values
    are ignored; a group with no values has no row.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*by, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    return percentiles_of_counts(counts, probs, by)


def percentiles_of_counts(counts: DataFrame, probs: dict[str, float], by: tuple[str, ...] = ()) -> DataFrame:
    """The same from values already counted: group columns, ``_v`` (double) and ``_c`` (its rows)."""
    by = list(by)
    ordered = counts.repartitionByRange(*by, "_v").sortWithinPartitions(*by, "_v")
    stored = materialize(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    stored = stored.withColumn("_part", F.shiftright("_mid", _LOW_BITS))
    # Running count inside each (partition, group) piece, in value order.
    inside = Window.partitionBy("_part", *by).orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    local = stored.withColumn("_local_end", F.sum("_c").over(inside))
    # Count of the group's values in its earlier partitions, and the group's size.
    pieces = stored.groupBy("_part", *by).agg(F.sum("_c").alias("_piece"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = pieces.select("_part", *[F.col(c).alias(f"_g_{c}") for c in by],
                            F.coalesce(F.sum("_piece").over(earlier), F.lit(0)).alias("_before"),
                            F.sum("_piece").over(whole).alias("_n"))
    cond = local["_part"] == offsets["_part"]
    for c in by:
        cond = cond & local[c].eqNullSafe(offsets[f"_g_{c}"])
    spans = local.join(offsets, cond).select(
        *[local[c] for c in by], "_v", "_c", (F.col("_before") + F.col("_local_end")).alias("_end"), "_n")
    start = F.col("_end") - F.col("_c")  # zero-based first position of this value
    aggs = []
    for name, p in probs.items():
        rank = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(rank), F.ceil(rank)
        at_lo = F.min(F.when((start <= lo) & (lo < F.col("_end")), F.col("_v")))
        at_hi = F.min(F.when((start <= hi) & (hi < F.col("_end")), F.col("_v")))
        frac = F.max(rank - lo)
        aggs.append((at_lo + frac * (at_hi - at_lo)).alias(name))
    if by:
        return spans.groupBy(*by).agg(*aggs)
    return spans.agg(*aggs)
