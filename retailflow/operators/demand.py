"""Ordered demand per product, warehouse and day, and what is reported from it.

The daily table holds only sums, so it is kept current by adding the rows that
a change brings and subtracting those it removes.  Totals, last order dates and
monthly forecasts are all taken from it; none needs the order-line fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators.changes import KeySet
from retailflow.sources.tables import materialize

DAILY_KEY = ("product_id", "warehouse_id", "order_date")
# quantity adds up the quantities that are known, quantities counts them, lines counts all lines.
DAILY_SUMS = ("quantity", "quantities", "lines")
# Months of history that a monthly forecast learns from.
HISTORY_MONTHS = 2
# Purchases cover the demand of so many consecutive days, in all but one in twenty such spans.
PURCHASE_DAYS, UNCOVERED = 30, 0.05


def _copies(table: DataFrame, key: str) -> DataFrame:
    """Keys that a table holds more than once; a lookup of such a key repeats the row that looks."""
    return (table.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
            .where("_copies > 1"))


def _daily(rows: DataFrame, copies: Column) -> DataFrame:
    return rows.groupBy(*DAILY_KEY).agg(
        F.coalesce(F.sum(F.col("quantity") * copies), F.lit(0)).alias("quantity"),
        F.coalesce(F.sum(F.when(F.col("quantity").isNotNull(), copies)), F.lit(0)).alias("quantities"),
        F.sum(copies).alias("lines"))


def daily_demand(lines: DataFrame, stg_orders: DataFrame, stg_products: DataFrame, stg_customers: DataFrame,
                 best_shipments: DataFrame) -> DataFrame:
    """Daily sums straight from staging, equal to those over the fact of the same tables.

    The fact has one row per match of a line with orders, products and
    customers, so repeated ids there multiply a line; they do so here as well.
    """
    products = (stg_products.where(F.col("product_id").isNotNull()).groupBy("product_id")
                .agg(F.count(F.lit(1)).alias("_products")))
    buyers = _copies(stg_customers, "customer_id")
    orders = (stg_orders.select("order_id", "customer_id", "order_date").join(buyers, "customer_id", "left")
              .select("order_id", "order_date", F.coalesce("_copies", F.lit(1)).alias("_customers")))
    rows = (lines.select("order_id", "product_id", "quantity").join(orders, "order_id")
            .join(best_shipments.select("order_id", "warehouse_id"), "order_id", "left").join(products, "product_id"))
    return _daily(rows, F.col("_products") * F.col("_customers"))


def daily_demand_of_fact(fact: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Daily sums over rows of the fact."""
    p = products.select(F.col("dim_product_key").alias("product_key"), "product_id")
    w = warehouses.select(F.col("dim_warehouse_key").alias("warehouse_key"), "warehouse_id")
    rows = (fact.select("product_key", "warehouse_key", "order_date_key", "quantity")
            .join(p, "product_key").join(w, "warehouse_key", "left")
            .withColumn("order_date", F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd")))
    return _daily(rows, F.lit(1))


def _group_id() -> Column:
    """One number per group of the daily table; two groups may share one."""
    return F.xxhash64(*DAILY_KEY)


def replace_sums(daily: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """Daily sums after some rows went and others came; groups without lines disappear.

    Only groups that either names are summed again; the others stay where they are.
    """
    minus = removed.select(*DAILY_KEY, *[(-F.col(c)).alias(c) for c in DAILY_SUMS])
    changes = minus.unionByName(added)
    groups = KeySet.of(changes.select(_group_id().alias("_key")).distinct())
    stale, others = groups.touched(daily.withColumn("_group", _group_id()), "_group")
    summed = (stale.drop("_group").unionByName(changes).groupBy(*DAILY_KEY)
              .agg(*[F.sum(c).alias(c) for c in DAILY_SUMS]).where("lines > 0"))
    return others.select(*summed.columns).unionByName(summed)


def product_demand(daily: DataFrame, first_day: str, days: int) -> DataFrame:
    """Ordered quantity, line count and last order date within the calendar, per (product, warehouse)."""
    last = F.date_add(F.lit(first_day).cast("date"), days - 1)
    in_calendar = F.col("order_date").between(F.lit(first_day).cast("date"), last)
    return daily.groupBy("product_id", "warehouse_id").agg(
        F.when(F.sum("quantities") > 0, F.sum("quantity")).alias("total_qty_ordered"),
        F.sum("lines").alias("order_line_count"), F.max(F.when(in_calendar, F.col("order_date"))).alias("last_order_date"))


def purchase_quantities(lines: DataFrame, stg_orders: DataFrame, stg_inventory: DataFrame, first_day: str, days: int) -> DataFrame:
    """How much of each product to order so that stock covers a month's demand at a 95% service level.

    Demand is summed over every span of ``PURCHASE_DAYS`` days within the
    calendar, and the quantity that covers all but the highest twentieth of the
    spans is required.  Spans without orders count as zero.
    """
    spans = days - PURCHASE_DAYS + 1
    # An order's lines follow from its id, so repeated order rows repeat them, each on its own date.
    derived = lines.select("order_item_id", "order_id", "product_id", "quantity").distinct()
    dated = derived.join(stg_orders.select("order_id", F.datediff("order_date", F.lit(first_day).cast("date")).alias("day")), "order_id")
    daily = (dated.where(F.col("day").between(0, days - 1)).groupBy("product_id", "day").agg(F.sum("quantity").alias("quantity"))
             .where("quantity > 0"))
    starts = F.sequence(F.greatest(F.lit(0), F.col("day") - PURCHASE_DAYS + 1), F.least(F.lit(spans - 1), F.col("day")))
    in_spans = (daily.select("product_id", "quantity", F.explode(starts).alias("start"))
                .groupBy("product_id", "start").agg(F.sum("quantity").alias("quantity")))
    # At most one value per span: the first that may not be exceeded comes after those left uncovered.
    highest = F.sort_array(F.collect_list("quantity"), asc=False)
    required = in_spans.groupBy("product_id").agg(F.get(highest, F.lit(int(spans * UNCOVERED))).alias("required"))
    stock = stg_inventory.groupBy("product_id").agg(F.sum("stock_quantity").alias("stock"))
    products = derived.select("product_id").unionByName(stg_inventory.select("product_id")).where("product_id IS NOT NULL").distinct()
    required_, stock_ = (F.coalesce(c, F.lit(0)) for c in ("required", "stock"))
    return products.join(required, "product_id", "left").join(stock, "product_id", "left").select(
        "product_id", required_.alias("required_quantity"), stock_.alias("stock_quantity"),
        F.greatest(required_ - stock_, F.lit(0)).alias("order_quantity"))


def month_after(day: dt.date) -> dt.date:
    return (day.replace(day=1) + dt.timedelta(days=31)).replace(day=1)


def month_before(day: dt.date) -> dt.date:
    return (day.replace(day=1) - dt.timedelta(days=1)).replace(day=1)


def _in_month(month: dt.date) -> Column:
    return (F.col("order_date") >= F.lit(month)) & (F.col("order_date") < F.lit(month_after(month)))


def _pulled(own: Column, expected: Column, spread: float) -> Column:
    """A count pulled toward what was expected, the less so the more counts differ beyond chance."""
    return expected * (1 + spread * own) / (1 + spread * expected)


def monthly_forecast(pairs: DataFrame, daily: DataFrame, month: dt.date) -> DataFrame:
    """Add ``forecast_quantity`` to (product, warehouse) pairs: what one month should sell, from earlier days alone.

    A pair is expected to sell its product's demand times its warehouse's share
    of all demand.  Sparse counts say little by themselves, so a product's
    demand is pulled toward the mean of all products, and a pair's own count
    toward what is expected of it.  The pull is measured, not set: only
    differences larger than chance explains keep counts apart.
    """
    first = month
    for _ in range(HISTORY_MONTHS):
        first = month_before(first)
    scale = (month_after(month) - month).days / (month - first).days
    history = daily.where((F.col("order_date") >= F.lit(first)) & (F.col("order_date") < F.lit(month)))
    own = materialize(history.groupBy("product_id", "warehouse_id").agg(F.sum("quantity").cast("double").alias("own")))
    products = own.groupBy("product_id").agg(F.sum("own").alias("sold"))
    mean, variance = products.agg(F.avg("sold"), F.var_pop("sold")).first()
    if not mean:
        return pairs.withColumn("forecast_quantity", F.lit(0.0))
    spread = max(0.0, (variance - mean) / mean ** 2)
    products = products.select("product_id", _pulled(F.col("sold"), F.lit(mean), spread).alias("product"))
    shares = own.groupBy(F.col("warehouse_id").alias("_warehouse")).agg(F.sum("own").alias("sold"))
    total, squares = shares.agg(F.sum("sold"), F.sum(F.col("sold") * F.col("sold"))).first()
    shares = shares.select("_warehouse", (F.col("sold") / total).alias("share"))
    here = F.col("warehouse_id").eqNullSafe(F.col("_warehouse"))
    expected = F.col("product") * F.col("share")
    # Squared deviations over all pairs, those without any sale included, less what chance alone gives.
    every, every_squared = products.agg(F.sum("product"), F.sum(F.col("product") * F.col("product"))).first()
    every_squared *= squares / total ** 2
    deviation = own.join(products, "product_id").join(shares, here).agg(
        F.sum(F.col("own") * F.col("own") - 2 * F.col("own") * expected)).first()[0]
    pair_spread = max(0.0, (deviation + every_squared - every) / every_squared)
    own = own.withColumnRenamed("warehouse_id", "_own_warehouse")
    known = (pairs.join(products, "product_id", "left").join(shares, here, "left")
             .join(own.withColumnRenamed("product_id", "_product"),
                   (F.col("product_id") == F.col("_product"))
                   & F.col("warehouse_id").eqNullSafe(F.col("_own_warehouse")), "left")
             .withColumn("product", F.coalesce("product", _pulled(F.lit(0.0), F.lit(mean), spread)))
             .withColumn("share", F.coalesce("share", F.lit(0.0))))
    return known.select(*[pairs[c] for c in pairs.columns], (
        _pulled(F.coalesce("own", F.lit(0.0)), expected, pair_spread) * scale).alias("forecast_quantity"))


def forecast_accuracy(daily: DataFrame, month: dt.date) -> DataFrame:
    """One month's forecast per (product, warehouse) beside what was ordered in it and in the month before."""
    sold = lambda m: F.sum(F.when(_in_month(m), F.col("quantity")).otherwise(F.lit(0)))
    pairs = materialize(daily.where(F.col("order_date") < F.lit(month_after(month))).groupBy("product_id", "warehouse_id").agg(
        sold(month).alias("actual_quantity"), sold(month_before(month)).alias("previous_quantity")))
    return monthly_forecast(pairs, daily, month).withColumn(
        "absolute_error", F.abs(F.col("forecast_quantity") - F.col("actual_quantity")))
