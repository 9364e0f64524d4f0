"""The curated star schema: dimensions, the order-line fact and reconciliation.

Surrogate keys come from ``operators.keys.number_rows`` (no single-partition
window).  "One row per order" picks are aggregates of an ordered struct, which
Spark combines map-side, so an order with a huge number of shipments or events
is reduced before the shuffle.  Dimension lookups are plain joins; Spark
broadcasts a dimension when its size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.text import date_key
from retailflow.operators.keys import number_rows

# Warehouse names and regions by exact warehouse id; any other id is unknown.
WAREHOUSES = {"W1": ("North Hub", "NORTH"), "W2": ("South Hub", "SOUTH"), "W3": ("East Hub", "EAST")}
UNKNOWN_WAREHOUSE = ("Unknown", "UNKNOWN")
# Calendar of the date dimension: first day and number of days.
CALENDAR_START, CALENDAR_DAYS = "2025-01-01", 90
# Demand is stale when the last order is more than this many days after the stock update.
STALE_AFTER_DAYS = 30
# An item is overstocked above this multiple of its reorder level.
OVERSTOCK_FACTOR = 3

NO_INVENTORY_RECORD = "NO_INVENTORY_RECORD"
DEMAND_EXCEEDS_STOCK = "DEMAND_EXCEEDS_STOCK"
BELOW_REORDER_LEVEL = "BELOW_REORDER_LEVEL"
OVERSTOCK = "OVERSTOCK"
OK = "OK"


def dim_customer(stg_customers: DataFrame) -> DataFrame:
    """One row per staged customer row (repeats too) with a surrogate key."""
    keyed = number_rows(stg_customers, "dim_customer_key")
    return keyed.select("dim_customer_key", *stg_customers.columns)


def dim_date(spark, start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """Calendar of ``days`` days from ``start``: key, parts, names and weekend flag."""
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return (spark.range(days).select(d.alias("full_date"))
            .select(date_key("full_date").alias("date_key"), "full_date",
                    F.dayofmonth("full_date").alias("day"), F.month("full_date").alias("month"),
                    F.date_format("full_date", "MMM").alias("month_name"),
                    F.quarter("full_date").alias("quarter"), F.year("full_date").alias("year"),
                    F.date_format("full_date", "EEE").alias("day_of_week"),
                    F.dayofweek("full_date").isin(1, 7).alias("is_weekend")))


def inventory_summary(stg_inventory: DataFrame) -> DataFrame:
    """Per product: total stock, mean reorder level (rounded, halves away from zero),
    distinct warehouses and total reorder level."""
    level = F.col("reorder_level")
    # In whole numbers, so that a mean just under a half is not rounded twice.
    mean_level = F.expr("(2 * sum(reorder_level) + count(reorder_level)) div nullif(2 * count(reorder_level), 0)")
    return stg_inventory.groupBy("product_id").agg(
        F.sum("stock_quantity").alias("total_stock_quantity"),
        mean_level.cast("long").alias("avg_reorder_level"),
        F.count_distinct("warehouse_id").alias("warehouse_count"),
        F.sum(level).alias("total_reorder_level"))


STOCK_COLUMNS = ("total_stock_quantity", "avg_reorder_level", "warehouse_count", "is_low_stock", "is_overstock")


def product_rows(stg_products: DataFrame, stg_inventory: DataFrame) -> DataFrame:
    """Staged products with stock totals and low-stock and overstock flags (no key yet)."""
    return attach_stock(stg_products, inventory_summary(stg_inventory))


def attach_stock(products: DataFrame, summary: DataFrame) -> DataFrame:
    """Add stock totals and flags from an inventory summary; no summary row gives zeros and false."""
    joined = products.join(summary, "product_id", "left")
    stock, level = F.col("total_stock_quantity"), F.col("total_reorder_level")
    has = stock.isNotNull()
    return joined.select(
        *products.columns,
        F.coalesce(stock, F.lit(0)).cast("long").alias("total_stock_quantity"),
        F.coalesce("avg_reorder_level", F.lit(0)).cast("long").alias("avg_reorder_level"),
        F.coalesce("warehouse_count", F.lit(0)).cast("long").alias("warehouse_count"),
        F.when(has, stock <= level).otherwise(F.lit(False)).alias("is_low_stock"),
        F.when(has, stock > level * OVERSTOCK_FACTOR).otherwise(F.lit(False)).alias("is_overstock"))


def dim_product(stg_products: DataFrame, stg_inventory: DataFrame) -> DataFrame:
    rows = product_rows(stg_products, stg_inventory)
    return number_rows(rows, "dim_product_key").select("dim_product_key", *rows.columns)


def warehouse_name_region(wid: Column) -> tuple[Column, Column]:
    """Name and region of a warehouse id (exact text match); unknown ids get Unknown."""
    name, region = F.lit(UNKNOWN_WAREHOUSE[0]), F.lit(UNKNOWN_WAREHOUSE[1])
    for code, (n, r) in reversed(list(WAREHOUSES.items())):
        name = F.when(wid == code, F.lit(n)).otherwise(name)
        region = F.when(wid == code, F.lit(r)).otherwise(region)
    return name, region


def warehouse_attributes(ids: DataFrame) -> DataFrame:
    """Add warehouse_name and region to a frame of warehouse ids."""
    name, region = warehouse_name_region(F.col("warehouse_id"))
    return ids.select("warehouse_id", name.alias("warehouse_name"), region.alias("region"))


def warehouse_ids(stg_shipments: DataFrame, stg_inventory: DataFrame) -> DataFrame:
    """Distinct warehouse ids over shipments and inventory; NULL is one id."""
    return stg_shipments.select("warehouse_id").unionByName(stg_inventory.select("warehouse_id")).distinct()


def dim_warehouse(stg_shipments: DataFrame, stg_inventory: DataFrame) -> DataFrame:
    rows = warehouse_attributes(warehouse_ids(stg_shipments, stg_inventory))
    return number_rows(rows, "dim_warehouse_key").select("dim_warehouse_key", *rows.columns)


def _first_by(df: DataFrame, key: str, order: list[Column | str], columns: list[str]) -> DataFrame:
    """The row that sorts first within each key, by the ``order`` then all columns.

    Columns named in ``order`` are held once, and the key is not held again.
    """
    named = {key, *[c for c in order if isinstance(c, str)]}
    rest = [c for c in columns if c not in named]
    packed = F.struct(*[F.col(c) if isinstance(c, str) else c.alias(f"_o{i}") for i, c in enumerate(order)], *rest)
    return df.groupBy(key).agg(F.min(packed).alias("_first")).select(
        key, *[F.col(f"_first.{c}").alias(c) for c in columns if c != key])


def best_shipment(stg_shipments: DataFrame) -> DataFrame:
    """One shipment per order id (NULL one group): valid first, then earliest
    shipment date (NULL last), then smallest shipment id (NULL last)."""
    order = [~F.col("is_valid"), F.col("shipment_date").isNull(), "shipment_date",
             F.col("shipment_id").isNull(), "shipment_id"]
    cols = stg_shipments.columns
    picked = _first_by(stg_shipments, "order_id", order, cols)
    return picked.select(*cols)


def _ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without zone, independent of the session zone."""
    day = F.unix_date(ts.cast("date")).cast("long")
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * 1_000_000
    secs = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return day * 86_400_000_000 + clock + secs


EVENT_COLUMNS = ("order_id", "event_id", "event_type", "event_status", "event_timestamp")
# What the fact holds of an order's latest event.
FACT_EVENT_COLUMNS = EVENT_COLUMNS[:4]


def latest_event(stg_events: DataFrame, columns=EVENT_COLUMNS) -> DataFrame:
    """Each order's newest event; among equal timestamps the smallest event id."""
    order = [-_ntz_micros(F.col("event_timestamp")), "event_id"]
    return _first_by(stg_events, "order_id", order, list(columns)).select(*columns)


def fact_rows(lines: DataFrame, stg_orders: DataFrame, products: DataFrame, customers: DataFrame,
              best: DataFrame, warehouses: DataFrame, latest: DataFrame) -> DataFrame:
    """Order-line fact rows without their key.

    Each table looks up its own dimension first, while its rows are few and
    narrow; the joins by order id then share one partitioning, and no finished
    fact row is shuffled.  Every lookup is a left join that multiplies on
    repeated ids, as an equality lookup does.
    """
    lines = (lines.join(products.select("product_id", F.col("dim_product_key").alias("product_key")), "product_id", "left")
             .drop("product_id"))
    orders = (stg_orders.select("order_id", "customer_id", "order_date", "order_status",
                                F.col("total_amount").alias("order_total"), "payment_method", "channel")
              .join(customers.select("customer_id", F.col("dim_customer_key").alias("customer_key")), "customer_id", "left")
              .drop("customer_id"))
    best = best.join(warehouses.select("warehouse_id", F.col("dim_warehouse_key").alias("warehouse_key")), "warehouse_id", "left")
    ship = best.select("order_id", "warehouse_key", "shipment_date", "delivery_date", "shipment_status",
                       F.col("is_valid").alias("is_valid_shipment"),
                       F.col("rejection_reason").alias("shipment_dq_reason"))
    events = latest.select("order_id", F.col("event_type").alias("latest_event_type"),
                           F.col("event_status").alias("latest_event_status"))
    f = (lines.join(orders, "order_id")
         .join(ship, "order_id", "left")
         .join(events, "order_id", "left"))
    status = F.col("shipment_status")
    return f.select(
        "order_item_id", "order_id", "product_key", "customer_key",
        date_key("order_date").alias("order_date_key"), date_key("shipment_date").alias("shipment_date_key"),
        date_key("delivery_date").alias("delivery_date_key"), "warehouse_key",
        "order_status", "payment_method", "channel", "shipment_status", "quantity", "unit_price",
        "line_total", "order_total",
        F.datediff("delivery_date", "shipment_date").cast("long").alias("fulfillment_days"),
        ((status == "DELIVERED") & F.col("is_valid_shipment")).alias("is_fulfilled"),
        "is_valid_shipment", "shipment_dq_reason", "latest_event_type", "latest_event_status")


def fact_order(lines, stg_orders, products, customers, best, warehouses, latest, start=1) -> DataFrame:
    rows = fact_rows(lines, stg_orders, products, customers, best, warehouses, latest)
    return number_rows(rows, "fact_order_key", start=start).select("fact_order_key", *rows.columns)


def inventory_reconciliation(demand: DataFrame, stg_inventory: DataFrame) -> DataFrame:
    """Demand against stock per (product, warehouse), with flags and a status.

    A full outer match where NULL never matches, written as supply LEFT JOIN
    demand plus demand rows with no supply: demand holds one row per key, so
    this equals the full outer join while letting the supply side, which may
    repeat a key many times, be split across tasks.
    """
    keys = ["product_id", "warehouse_id"]
    supply = stg_inventory.select(*keys, "stock_quantity", "reorder_level",
                                  F.col("last_updated").alias("inventory_last_updated"),
                                  F.lit(True).alias("_has_supply"))
    dem = demand.select(*keys, "total_qty_ordered", "order_line_count", "last_order_date")
    matched = supply.join(dem, keys, "left")
    supply_keys = supply.select(*keys).where(F.col("warehouse_id").isNotNull()).distinct()
    demand_only = (dem.join(supply_keys, keys, "left_anti")
                   .select(*keys, F.lit(None).cast("long").alias("stock_quantity"),
                           F.lit(None).cast("long").alias("reorder_level"),
                           F.lit(None).cast("date").alias("inventory_last_updated"),
                           F.lit(False).alias("_has_supply"),
                           "total_qty_ordered", "order_line_count", "last_order_date"))
    both = matched.unionByName(demand_only)
    has = F.col("_has_supply")
    stock, level, ordered = F.col("stock_quantity"), F.col("reorder_level"), F.col("total_qty_ordered")
    exceeds = F.when(has, ordered > stock).otherwise(F.lit(False))
    stale = F.coalesce(F.datediff("last_order_date", "inventory_last_updated") > STALE_AFTER_DAYS, F.lit(False))
    status = (F.when(~has, F.lit(NO_INVENTORY_RECORD))
              .when(exceeds, F.lit(DEMAND_EXCEEDS_STOCK))
              .when(stock <= level, F.lit(BELOW_REORDER_LEVEL))
              .when(stock > level * OVERSTOCK_FACTOR, F.lit(OVERSTOCK))
              .otherwise(F.lit(OK)))
    return both.select(
        *keys, F.coalesce(stock, F.lit(0)).cast("long").alias("stock_quantity"),
        F.coalesce(level, F.lit(0)).cast("long").alias("reorder_level"),
        F.coalesce(ordered, F.lit(0)).cast("long").alias("total_qty_ordered"),
        F.coalesce("order_line_count", F.lit(0)).cast("long").alias("order_line_count"),
        "inventory_last_updated", "last_order_date", (~has).alias("missing_from_inventory"),
        exceeds.alias("demand_exceeds_stock"), stale.alias("stale_inventory"),
        status.alias("reconciliation_status"))
