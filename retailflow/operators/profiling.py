"""Column profiling of landed tables: counts, distributions and top lists.

Everything is an aggregate that Spark combines map-side before shuffling, so a
value held by a third of the rows costs no more than any other.  Top-k lists
sort with explicit tie-breakers and use ``orderBy().limit()``, which Spark runs
as a per-partition top-k followed by a small merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators.quantiles import exact_percentiles, percentiles_of_counts


def _n() -> Column:
    """Number of rows."""
    return F.count(F.lit(1))


def null_distinct_profile(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, total_rows, null_count, distinct_count) per column.

    NULL is not a distinct value; text compares exactly (case and spaces matter).
    """
    aggs = [_n().alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
    one = df.agg(*aggs)
    per_col = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                 F.col(f"_d{i}").alias("distinct_count"))
        for i, c in enumerate(columns)]))
    return (one.select(F.col("_rows").alias("total_rows"), per_col.alias("_c"))
            .select(F.lit(table).alias("table_name"), "_c.column_name", "total_rows",
                    "_c.null_count", "_c.distinct_count"))


def approx_distinct_profile(df: DataFrame, table: str, columns: Sequence[str],
                            rsd: float = 0.01) -> DataFrame:
    """(table_name, column_name, total_rows, approx_distinct) with HyperLogLog++ sketches.

    Sketches merge map-side and stay a few kilobytes per column whatever the
    table size; ``rsd`` is the relative standard deviation of the estimate.
    """
    aggs = [_n().alias("_rows")]
    aggs += [F.approx_count_distinct(F.col(c), rsd).alias(f"_d{i}") for i, c in enumerate(columns)]
    per_col = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").alias("approx_distinct"))
        for i, c in enumerate(columns)]))
    return (df.agg(*aggs).select(F.col("_rows").alias("total_rows"), per_col.alias("_c"))
            .select(F.lit(table).alias("table_name"), "_c.column_name", "total_rows", "_c.approx_distinct"))


def count_values(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, value, cnt): the values of several columns as text, counted in one pass.

    NULL is one value of each column.  What is reported about single columns
    is taken from such counts.
    """
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    return (df.select(F.inline(F.array(*pairs))).groupBy("column_name", "value").agg(_n().alias("cnt"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "cnt"))


def repeated_values(counts: DataFrame) -> DataFrame:
    """(table_name, column_name, value, occurrences) for counted values seen in more than one row."""
    return counts.where("cnt > 1").withColumnRenamed("cnt", "occurrences")


def _combine_rows(parts: list[DataFrame], key: str, columns: list[str]) -> DataFrame:
    """Merge one-row-per-key parts that each fill some of ``columns`` (the rest NULL)."""
    filled = []
    for p in parts:
        filled.append(p.select(key, *[(F.col(c) if c in p.columns else F.lit(None).cast("double")).alias(c)
                                      for c in columns]))
    merged = filled[0]
    for p in filled[1:]:
        merged = merged.unionByName(p)
    return merged.groupBy(key).agg(*[F.max(c).alias(c) for c in columns])


def numeric_stats(counts: DataFrame, columns: Sequence[str], with_quartiles: Sequence[str],
                  with_total: Sequence[str]) -> DataFrame:
    """Min, max, mean, exact median and sample standard deviation of stored value counts, per column.

    Quartiles and sums are given for the columns named; ``measure`` is the
    column's name.  A column without values has a row of NULLs.
    """
    valued = counts.select(F.col("column_name").alias("measure"), F.col("value").cast("double").alias("_v"),
                           F.col("cnt").alias("_c"))
    total, rows = F.sum(F.col("_v") * F.col("_c")), F.sum(F.when(F.col("_v").isNotNull(), F.col("_c")))
    base = valued.groupBy("measure").agg(F.min("_v").alias("min_value"), F.max("_v").alias("max_value"),
                                         (total / rows).alias("mean_value"), total.alias("total"), rows.alias("_rows"))
    # Deviations are taken from the mean itself; squares of large values would cancel out.
    squares = (valued.join(base.select("measure", "mean_value"), "measure").groupBy("measure")
               .agg(F.sum(F.pow(F.col("_v") - F.col("mean_value"), 2) * F.col("_c")).alias("_squares")))
    deviation = F.when(F.col("_rows") > 1, F.sqrt(F.col("_squares") / (F.col("_rows") - 1)))
    ranks = percentiles_of_counts(valued.where("_v IS NOT NULL"), {"median_value": 0.5, "p25": 0.25, "p75": 0.75}, ("measure",))
    only = lambda names, c: F.when(F.col("measure").isin(list(names)), F.col(c)).alias(c)
    measures = counts.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("measure"))
    return measures.join(base, "measure", "left").join(squares, "measure", "left").join(ranks, "measure", "left").select(
        "measure", "min_value", "max_value", "mean_value", "median_value", deviation.alias("stddev_value"),
        only(with_quartiles, "p25"), only(with_quartiles, "p75"), only(with_total, "total"))


def approx_quartiles(df: DataFrame, column: str, measure: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles; each is an actual value whose rank is within n/accuracy of the exact rank."""
    q = F.percentile_approx(F.col(column).cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (df.where(F.col(column).isNotNull()).agg(q.alias("_q"))
            .select(F.lit(measure).alias("measure"), F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


def date_range(df: DataFrame, column: str, measure: str) -> DataFrame:
    """Earliest and latest non-NULL date and the span between them in days."""
    d = F.col(column)
    return (df.agg(F.min(d).alias("earliest"), F.max(d).alias("latest"))
            .select(F.lit(measure).alias("measure"), "earliest", "latest",
                    F.datediff("latest", "earliest").cast("long").alias("span_days")))


def length_stats(df: DataFrame, column: str, prefix: str = "") -> DataFrame:
    """Min, max and mean character length of the non-NULL values."""
    n = F.length(F.col(column))
    return df.where(F.col(column).isNotNull()).agg(
        F.min(n).cast("long").alias(f"min_{prefix}length"), F.max(n).cast("long").alias(f"max_{prefix}length"),
        F.avg(n).alias(f"avg_{prefix}length"))


def value_counts(counts: DataFrame, column: str, top: int | None = None) -> DataFrame:
    """(column_name, value, cnt) of one column's counted values, or the commonest only."""
    counts = counts.where(F.col("column_name") == column)
    if top is not None:
        counts = counts.orderBy(F.col("cnt").desc(), F.col("value").asc_nulls_last()).limit(top)
    return counts.select("column_name", "value", "cnt")


def value_share(counts: DataFrame) -> DataFrame:
    """(column_name, value, cnt, pct): pct is 100 x cnt / all rows, to 2 decimals, halves away from zero.

    ``counts`` holds stored value counts of columns with different names.
    """
    totals = counts.groupBy("column_name").agg(F.sum("cnt").alias("total"))
    # In whole hundredths of a percent, so that the only rounding is this one.
    hundredths = F.expr("(20000 * cnt + total) div (2 * total)")
    return counts.join(totals, "column_name").select("column_name", "value", "cnt", (hundredths / 100).alias("pct"))


def cross_counts(df: DataFrame, a: str, b: str, pair: str) -> DataFrame:
    """(pair, a_value, b_value, cnt) for every combination present; NULL is one value."""
    return (df.groupBy(F.col(a).cast("string").alias("a_value"), F.col(b).cast("string").alias("b_value"))
            .agg(_n().alias("cnt"))
            .select(F.lit(pair).alias("pair"), "a_value", "b_value", "cnt"))


def bucket(column: Column, ranges: Sequence[tuple[str, object, object]], other: str) -> Column:
    """Label of the first closed range (label, low, high) holding the value; ``other`` otherwise.

    A low of None means no lower bound.  Values between ranges, NULL included,
    get ``other``.
    """
    expr = None
    for label, low, high in ranges:
        cond = column <= F.lit(high) if low is None else column.between(F.lit(low), F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def histogram(df: DataFrame, column: str, ranges, other: str) -> DataFrame:
    """(bucket, cnt) for each bucket present."""
    return df.groupBy(bucket(F.col(column), ranges, other).alias("bucket")).agg(_n().alias("cnt"))


# Bucket presets: (label, low, high) closed ranges, then the label for anything else.
STOCK_BUCKETS = ([("0-50", 0, 50), ("51-100", 51, 100), ("101-200", 101, 200), ("201-500", 201, 500)], "500+")
AMOUNT_BUCKETS = ([("100-499", 100, 499), ("500-999", 500, 999), ("1000-4999", 1000, 4999)], "5000+")
PRICE_BUCKETS = ([("50-99", 50, 99), ("100-249", 100, 249), ("250-499", 250, 499), ("500-999", 500, 999)],
                 "1000+")


def amount_histogram(orders: DataFrame) -> DataFrame:
    """Orders per amount bucket: 'Under 100' below 100, then closed ranges, else '5000+'."""
    a = F.col("total_amount")
    ranges, other = AMOUNT_BUCKETS
    label = F.when(a < 100, F.lit("Under 100")).otherwise(bucket(a, ranges, other))
    return orders.groupBy(label.alias("bucket")).agg(_n().alias("cnt"))


def price_histogram(products: DataFrame) -> DataFrame:
    """Products per price bucket: 'Under 50' below 50, then closed ranges, else '1000+'."""
    p = F.col("price")
    ranges, other = PRICE_BUCKETS
    label = F.when(p < 50, F.lit("Under 50")).otherwise(bucket(p, ranges, other))
    return products.groupBy(label.alias("bucket")).agg(_n().alias("cnt"))


def stock_histogram(inventory: DataFrame) -> DataFrame:
    ranges, other = STOCK_BUCKETS
    return histogram(inventory, "stock_quantity", ranges, other)


def top_products_by_stock(inventory: DataFrame, k: int = 10) -> DataFrame:
    return (inventory.groupBy("product_id").agg(F.sum("stock_quantity").alias("total_stock"))
            .orderBy(F.col("total_stock").desc_nulls_last(), F.col("product_id").asc_nulls_last()).limit(k))


def top_customers(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the most orders (ties by id), with their total spend."""
    return (orders.groupBy("customer_id")
            .agg(_n().alias("order_count"), F.sum("total_amount").alias("total_spent"))
            .orderBy(F.col("order_count").desc(), F.col("customer_id").asc_nulls_last()).limit(k))


def price_extremes(products: DataFrame, k: int = 10) -> DataFrame:
    """The k dearest and k cheapest priced products, ties by id then the other columns."""
    priced = products.where(F.col("price").isNotNull())
    rest = [F.col(c).asc_nulls_last() for c in ("product_id", "product_name", "category", "sub_category")]
    dear = priced.orderBy(F.col("price").desc(), *rest).limit(k).withColumn("direction", F.lit("dearest"))
    cheap = priced.orderBy(F.col("price").asc(), *rest).limit(k).withColumn("direction", F.lit("cheapest"))
    cols = ["direction", "product_id", "product_name", "category", "sub_category", "price"]
    return dear.select(*cols).unionByName(cheap.select(*cols))


def email_domains(customers: DataFrame, k: int = 10) -> DataFrame:
    from retailflow.functions.text import email_domain
    return (customers.groupBy(email_domain("email").alias("domain")).agg(_n().alias("cnt"))
            .orderBy(F.col("cnt").desc(), F.col("domain").asc_nulls_last()).limit(k))


def warehouse_stock(inventory: DataFrame) -> DataFrame:
    low = F.col("stock_quantity") <= F.col("reorder_level")
    return inventory.groupBy("warehouse_id").agg(
        _n().alias("inventory_rows"), F.sum("stock_quantity").alias("total_stock"),
        F.count_if(low).alias("low_stock_rows"))


def rows_per_value(df: DataFrame, column: Column, name: str, count_name: str = "cnt") -> DataFrame:
    return df.groupBy(column.alias(name)).agg(_n().alias(count_name))


def monthly_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.trunc("order_date", "MM").alias("month")).agg(
        _n().alias("order_count"), F.sum("total_amount").alias("revenue"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_order_value"))


def monthly_channel_sales(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.trunc("order_date", "MM").alias("month"), "channel").agg(
        _n().alias("order_count"), F.sum("total_amount").alias("sales"))


def revenue_by_channel_payment(orders: DataFrame) -> DataFrame:
    return orders.groupBy("channel", "payment_method").agg(
        _n().alias("order_count"), F.sum("total_amount").alias("revenue"))


def category_price_stats(products: DataFrame) -> DataFrame:
    """Count, min, max, mean and exact median price per category, highest mean first."""
    base = products.groupBy("category").agg(
        _n().alias("product_count"), F.min("price").cast("double").alias("min_price"),
        F.max("price").cast("double").alias("max_price"), F.avg(F.col("price").cast("double")).alias("avg_price"))
    med = exact_percentiles(products, "price", {"median_price": 0.5}, by=("category",))
    return (base.join(med, base["category"].eqNullSafe(med["category"]), "left")
            .select(base["*"], med["median_price"])
            .orderBy(F.col("avg_price").desc_nulls_last(), F.col("category").asc_nulls_last()))


def with_lead_time(shipments: DataFrame) -> DataFrame:
    """Shipments with both dates and their delivery minus shipment days (negative allowed)."""
    return (shipments.where(F.col("shipment_date").isNotNull() & F.col("delivery_date").isNotNull())
            .withColumn("lead_days", F.datediff("delivery_date", "shipment_date")))


def lead_time_stats(shipments: DataFrame) -> DataFrame:
    t = with_lead_time(shipments)
    d = F.col("lead_days")
    base = t.agg(F.count(F.lit(1)).cast("double").alias("shipments"), F.min(d).cast("double").alias("min_days"),
                 F.max(d).cast("double").alias("max_days"), F.avg(d).alias("avg_days"),
                 F.stddev_samp(d).alias("stddev_days")).withColumn("_k", F.lit(1))
    med = exact_percentiles(t, "lead_days", {"median_days": 0.5}).withColumn("_k", F.lit(1))
    cols = ["shipments", "min_days", "max_days", "avg_days", "median_days", "stddev_days"]
    one = _combine_rows([base, med], "_k", cols)
    return one.select(F.coalesce(F.col("shipments"), F.lit(0.0)).cast("long").alias("shipments"),
                      F.col("min_days").cast("long").alias("min_days"),
                      F.col("max_days").cast("long").alias("max_days"), "avg_days", "median_days", "stddev_days")


def lead_time_by(shipments: DataFrame, column: str, median: bool) -> DataFrame:
    """Count and mean lead time (and exact median) per value of a column, lowest mean first."""
    t = with_lead_time(shipments)
    base = t.groupBy(column).agg(_n().alias("shipments"), F.avg("lead_days").alias("avg_days"))
    if median:
        med = exact_percentiles(t, "lead_days", {"median_days": 0.5}, by=(column,))
        base = base.join(med, base[column].eqNullSafe(med[column]), "left").select(base["*"], med["median_days"])
    return base.orderBy(F.col("avg_days").asc(), F.col(column).asc_nulls_last())
