"""Profiling jobs over the landed tables, before any cleaning."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.text import phone_number
from retailflow.operators import profiling as P
from retailflow.operators.audits import union_all
from retailflow.plans.common import (
    PARSED_EVENTS_CTE, PARSED_INVENTORY_CTE, PARSED_ORDERS_CTE, PARSED_SHIPMENTS_CTE)
from retailflow.plans.quality import Parsed
from retailflow.sources import schemas
from retailflow.sources.tables import materialize

# Columns profiled per table; events are profiled on their five extracted fields.
PROFILED_COLUMNS = {name: [f.name for f in schemas.RAW[name].fields] for name in schemas.RAW_TABLES[:-1]}
PROFILED_COLUMNS["raw_events"] = ["event_id", "order_id", "event_type", "event_timestamp", "event_status"]

# Columns whose repeated values are listed: (table, column, skip NULLs).
DUPLICATE_VALUE_COLUMNS = (
    ("raw_customers", "customer_id", False), ("raw_customers", "email", True),
    ("raw_orders", "order_id", False), ("raw_products", "product_id", False),
    ("raw_products", "product_name", False), ("raw_shipments", "shipment_id", False),
    ("raw_inventory", "inventory_id", False), ("raw_events", "event_id", False))

# Columns whose value shares are reported, per table.
SHARE_COLUMNS = (("raw_customers", "customer_segment"), ("raw_customers", "region"),
                 ("raw_orders", "order_status"), ("raw_orders", "payment_method"), ("raw_orders", "channel"),
                 ("raw_products", "category"), ("raw_products", "sub_category"),
                 ("raw_shipments", "shipment_status"), ("raw_shipments", "warehouse_id"))

# Columns whose summary statistics are reported.
NUMERIC_COLUMNS = (("raw_inventory", "stock_quantity"), ("raw_inventory", "reorder_level"),
                   ("raw_orders", "total_amount"), ("raw_products", "price"))

# Columns whose value frequencies are reported; of cities, only the commonest.
COUNTED_COLUMNS = (("raw_customers", "state"), ("raw_customers", "city"), ("raw_orders", "order_status"),
                   ("raw_shipments", "shipment_status"))

# Pairs of categorical columns counted together: (pair name, table, a, b).
CROSS_PAIRS = (("region_segment", "raw_customers", "region", "customer_segment"),
               ("channel_status", "raw_orders", "channel", "order_status"),
               ("category_subcategory", "raw_products", "category", "sub_category"),
               ("warehouse_status", "raw_shipments", "warehouse_id", "shipment_status"),
               ("eventtype_status", "raw_events", "event_type", "event_status"))


def _tables(p: Parsed) -> dict[str, DataFrame]:
    """Tables as profiled: raw columns as stored, events as their extracted fields."""
    return {"raw_customers": p.raw.customers, "raw_orders": p.raw.orders, "raw_products": p.raw.products,
            "raw_shipments": p.raw.shipments, "raw_inventory": p.raw.inventory, "raw_events": p.events}


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(Parsed(spark, root))
    return union_all([P.null_distinct_profile(t[n], n, cols) for n, cols in PROFILED_COLUMNS.items()])


def approx_column_distincts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(Parsed(spark, root))
    return union_all([P.approx_distinct_profile(t[n], n, cols) for n, cols in PROFILED_COLUMNS.items()])


def counted_values(tables: dict[str, DataFrame], columns: Iterable[tuple[str, str]]) -> DataFrame:
    """The values of (table, column) pairs, counted in one pass over each table."""
    by_table: dict[str, list[str]] = {}
    for table, column in columns:
        by_table.setdefault(table, []).append(column)
    return union_all([P.count_values(tables[t], t, names) for t, names in by_table.items()])


def duplicate_values(spark: SparkSession, root: str) -> DataFrame:
    counts = counted_values(_tables(Parsed(spark, root)), [(t, c) for t, c, _ in DUPLICATE_VALUE_COLUMNS])
    without_nulls = [f"{t}.{c}" for t, c, skip in DUPLICATE_VALUE_COLUMNS if skip]
    skipped = F.col("value").isNull() & F.concat_ws(".", "table_name", "column_name").isin(without_nulls)
    return P.repeated_values(counts.where(~skipped))


def numeric_stats(spark: SparkSession, root: str) -> DataFrame:
    counts = materialize(counted_values(_tables(Parsed(spark, root)), NUMERIC_COLUMNS))
    return P.numeric_stats(counts, [c for _, c in NUMERIC_COLUMNS], with_quartiles=["stock_quantity", "total_amount", "price"], with_total=["total_amount"])


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    raw = Parsed(spark, root).raw
    return P.approx_quartiles(raw.orders, "total_amount", "total_amount").unionByName(
        P.approx_quartiles(raw.products, "price", "price"))


def date_range(spark: SparkSession, root: str) -> DataFrame:
    p = Parsed(spark, root)
    return union_all([P.date_range(p.inventory, "last_updated", "last_updated"),
                      P.date_range(p.orders, "order_date", "order_date"),
                      P.date_range(p.shipments, "shipment_date", "shipment_date"),
                      P.date_range(p.shipments, "delivery_date", "delivery_date")])


def phone_stats(spark: SparkSession, root: str) -> DataFrame:
    c = Parsed(spark, root).customers
    n, length = phone_number("phone"), F.length("phone")
    return c.agg(F.min(n).alias("min_phone"), F.max(n).alias("max_phone"), F.avg(n).alias("avg_phone"),
                 F.min(length).cast("long").alias("min_length"), F.max(length).cast("long").alias("max_length"))


def name_length_stats(spark: SparkSession, root: str) -> DataFrame:
    return P.length_stats(Parsed(spark, root).customers, "customer_name")


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = materialize(counted_values(_tables(Parsed(spark, root)), COUNTED_COLUMNS))
    return union_all([P.value_counts(counts, c, top=15 if c == "city" else None) for _, c in COUNTED_COLUMNS])


def value_share(spark: SparkSession, root: str) -> DataFrame:
    return P.value_share(materialize(counted_values(_tables(Parsed(spark, root)), SHARE_COLUMNS)))


def cross_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(Parsed(spark, root))
    return union_all([P.cross_counts(t[n], a, b, pair) for pair, n, a, b in CROSS_PAIRS])


def revenue_by_channel_payment(spark, root):
    return P.revenue_by_channel_payment(Parsed(spark, root).raw.orders)


def stock_histogram(spark, root):
    return P.stock_histogram(Parsed(spark, root).raw.inventory)


def amount_histogram(spark, root):
    return P.amount_histogram(Parsed(spark, root).raw.orders)


def price_histogram(spark, root):
    return P.price_histogram(Parsed(spark, root).raw.products)


def top_products_by_stock(spark, root):
    return P.top_products_by_stock(Parsed(spark, root).raw.inventory)


def top_customers(spark, root):
    return P.top_customers(Parsed(spark, root).raw.orders)


def price_extremes(spark, root):
    return P.price_extremes(Parsed(spark, root).raw.products)


def email_domains(spark, root):
    return P.email_domains(Parsed(spark, root).raw.customers)


def warehouse_stock(spark, root):
    return P.warehouse_stock(Parsed(spark, root).raw.inventory)


def daily_update_trend(spark, root):
    return P.rows_per_value(Parsed(spark, root).inventory, F.col("last_updated"), "last_updated")


def monthly_orders(spark, root):
    return P.monthly_orders(Parsed(spark, root).orders)


def monthly_channel_sales(spark, root):
    return P.monthly_channel_sales(Parsed(spark, root).orders)


def monthly_shipments(spark, root):
    return P.rows_per_value(Parsed(spark, root).shipments, F.trunc("shipment_date", "MM"), "month")


def category_price_stats(spark, root):
    return P.category_price_stats(Parsed(spark, root).raw.products)


def lead_time_stats(spark, root):
    return P.lead_time_stats(Parsed(spark, root).shipments)


def lead_time_by_warehouse(spark, root):
    return P.lead_time_by(Parsed(spark, root).shipments, "warehouse_id", median=True)


def lead_time_by_status(spark, root):
    return P.lead_time_by(Parsed(spark, root).shipments, "shipment_status", median=False)


# ---- reference SQL -------------------------------------------------------

_SOURCES_SQL = {"raw_customers": "raw_customers", "raw_orders": "raw_orders", "raw_products": "raw_products",
                "raw_shipments": "raw_shipments", "raw_inventory": "raw_inventory", "raw_events": "parsed_events"}

COLUMN_PROFILE_SQL = f"WITH {PARSED_EVENTS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
    f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count FROM {_SOURCES_SQL[t]}"
    for t, cols in PROFILED_COLUMNS.items() for c in cols)

DUPLICATE_VALUES_SQL = f"WITH {PARSED_EVENTS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c}::VARCHAR AS value, count(*) AS occurrences "
    f"FROM {_SOURCES_SQL[t]} {'WHERE ' + c + ' IS NOT NULL' if skip else ''} GROUP BY {c} HAVING count(*) > 1"
    for t, c, skip in DUPLICATE_VALUE_COLUMNS)


def _stats_sql(table: str, c: str, quartiles: bool, total: bool) -> str:
    q25 = f"quantile_cont({c}::DOUBLE, 0.25)" if quartiles else "NULL::DOUBLE"
    q75 = f"quantile_cont({c}::DOUBLE, 0.75)" if quartiles else "NULL::DOUBLE"
    tot = f"sum({c})::DOUBLE" if total else "NULL::DOUBLE"
    return (f"SELECT '{c}' AS measure, min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value, "
            f"avg({c})::DOUBLE AS mean_value, quantile_cont({c}::DOUBLE, 0.5) AS median_value, "
            f"stddev_samp({c}::DOUBLE) AS stddev_value, {q25} AS p25, {q75} AS p75, {tot} AS total FROM {table}")


NUMERIC_STATS_SQL = "\nUNION ALL\n".join([
    _stats_sql("raw_inventory", "stock_quantity", True, False),
    _stats_sql("raw_inventory", "reorder_level", False, False),
    _stats_sql("raw_orders", "total_amount", True, True),
    _stats_sql("raw_products", "price", True, False)])

DATE_RANGE_SQL = f"""WITH {PARSED_INVENTORY_CTE}, {PARSED_ORDERS_CTE}, {PARSED_SHIPMENTS_CTE}
SELECT 'last_updated' AS measure, min(last_updated) AS earliest, max(last_updated) AS latest,
       (max(last_updated) - min(last_updated))::BIGINT AS span_days FROM parsed_inventory
UNION ALL SELECT 'order_date', min(order_date), max(order_date), (max(order_date) - min(order_date))::BIGINT
FROM parsed_orders
UNION ALL SELECT 'shipment_date', min(shipment_date), max(shipment_date),
       (max(shipment_date) - min(shipment_date))::BIGINT FROM parsed_shipments
UNION ALL SELECT 'delivery_date', min(delivery_date), max(delivery_date),
       (max(delivery_date) - min(delivery_date))::BIGINT FROM parsed_shipments"""

PHONE_STATS_SQL = """WITH p AS (
  SELECT phone, CASE WHEN regexp_full_match(phone, '[+-]?[0-9]+') THEN try_cast(phone AS BIGINT) END AS n
  FROM raw_customers)
SELECT min(n) AS min_phone, max(n) AS max_phone, avg(n) AS avg_phone,
       min(length(phone))::BIGINT AS min_length, max(length(phone))::BIGINT AS max_length FROM p"""

NAME_LENGTH_STATS_SQL = """SELECT min(length(customer_name))::BIGINT AS min_length,
       max(length(customer_name))::BIGINT AS max_length, avg(length(customer_name)) AS avg_length
FROM raw_customers WHERE customer_name IS NOT NULL"""

VALUE_COUNTS_SQL = """SELECT 'state' AS column_name, state AS value, count(*) AS cnt FROM raw_customers GROUP BY state
UNION ALL SELECT * FROM (SELECT 'city', city, count(*) AS cnt FROM raw_customers GROUP BY city
                        ORDER BY cnt DESC, city ASC NULLS LAST LIMIT 15)
UNION ALL SELECT 'order_status', order_status, count(*) FROM raw_orders GROUP BY order_status
UNION ALL SELECT 'shipment_status', shipment_status, count(*) FROM raw_shipments GROUP BY shipment_status"""

VALUE_SHARE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c}::VARCHAR AS value, count(*) AS cnt, "
    f"((20000 * count(*) + (SELECT count(*) FROM {t})) // (2 * (SELECT count(*) FROM {t})))::DOUBLE / 100 AS pct "
    f"FROM {t} GROUP BY {c}" for t, c in SHARE_COLUMNS)

CROSS_COUNTS_SQL = f"WITH {PARSED_EVENTS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{pair}' AS pair, {a}::VARCHAR AS a_value, {b}::VARCHAR AS b_value, count(*) AS cnt "
    f"FROM {_SOURCES_SQL[t]} GROUP BY {a}, {b}" for pair, t, a, b in CROSS_PAIRS)

REVENUE_BY_CHANNEL_PAYMENT_SQL = """SELECT channel, payment_method, count(*) AS order_count,
       sum(total_amount)::DECIMAL(20, 2) AS revenue FROM raw_orders GROUP BY ALL"""

STOCK_HISTOGRAM_SQL = """SELECT CASE WHEN stock_quantity BETWEEN 0 AND 50 THEN '0-50'
  WHEN stock_quantity BETWEEN 51 AND 100 THEN '51-100' WHEN stock_quantity BETWEEN 101 AND 200 THEN '101-200'
  WHEN stock_quantity BETWEEN 201 AND 500 THEN '201-500' ELSE '500+' END AS bucket, count(*) AS cnt
FROM raw_inventory GROUP BY ALL"""

AMOUNT_HISTOGRAM_SQL = """SELECT CASE WHEN total_amount < 100 THEN 'Under 100'
  WHEN total_amount BETWEEN 100 AND 499 THEN '100-499' WHEN total_amount BETWEEN 500 AND 999 THEN '500-999'
  WHEN total_amount BETWEEN 1000 AND 4999 THEN '1000-4999' ELSE '5000+' END AS bucket, count(*) AS cnt
FROM raw_orders GROUP BY ALL"""

PRICE_HISTOGRAM_SQL = """SELECT CASE WHEN price < 50 THEN 'Under 50' WHEN price BETWEEN 50 AND 99 THEN '50-99'
  WHEN price BETWEEN 100 AND 249 THEN '100-249' WHEN price BETWEEN 250 AND 499 THEN '250-499'
  WHEN price BETWEEN 500 AND 999 THEN '500-999' ELSE '1000+' END AS bucket, count(*) AS cnt
FROM raw_products GROUP BY ALL"""

TOP_PRODUCTS_BY_STOCK_SQL = """SELECT product_id, sum(stock_quantity)::BIGINT AS total_stock FROM raw_inventory
GROUP BY product_id ORDER BY total_stock DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 10"""

TOP_CUSTOMERS_SQL = """SELECT customer_id, count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS total_spent
FROM raw_orders GROUP BY customer_id ORDER BY order_count DESC, customer_id ASC NULLS LAST LIMIT 10"""

PRICE_EXTREMES_SQL = """SELECT * FROM (SELECT 'dearest' AS direction, * FROM raw_products WHERE price IS NOT NULL
  ORDER BY price DESC, product_id ASC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST,
           sub_category ASC NULLS LAST LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'cheapest', * FROM raw_products WHERE price IS NOT NULL
  ORDER BY price ASC, product_id ASC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST,
           sub_category ASC NULLS LAST LIMIT 10)"""

EMAIL_DOMAINS_SQL = """SELECT split_part(email, '@', 2) AS domain, count(*) AS cnt FROM raw_customers
GROUP BY domain ORDER BY cnt DESC, domain ASC NULLS LAST LIMIT 10"""

WAREHOUSE_STOCK_SQL = """SELECT warehouse_id, count(*) AS inventory_rows, sum(stock_quantity)::BIGINT AS total_stock,
       count(*) FILTER (WHERE stock_quantity <= reorder_level) AS low_stock_rows
FROM raw_inventory GROUP BY warehouse_id"""

DAILY_UPDATE_TREND_SQL = f"""WITH {PARSED_INVENTORY_CTE}
SELECT last_updated, count(*) AS cnt FROM parsed_inventory GROUP BY last_updated"""

MONTHLY_ORDERS_SQL = f"""WITH {PARSED_ORDERS_CTE}
SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS order_count,
       sum(total_amount)::DECIMAL(20, 2) AS revenue, avg(total_amount)::DOUBLE AS avg_order_value
FROM parsed_orders GROUP BY ALL"""

MONTHLY_CHANNEL_SALES_SQL = f"""WITH {PARSED_ORDERS_CTE}
SELECT date_trunc('month', order_date)::DATE AS month, channel, count(*) AS order_count,
       sum(total_amount)::DECIMAL(20, 2) AS sales
FROM parsed_orders GROUP BY ALL"""

MONTHLY_SHIPMENTS_SQL = f"""WITH {PARSED_SHIPMENTS_CTE}
SELECT date_trunc('month', shipment_date)::DATE AS month, count(*) AS cnt FROM parsed_shipments GROUP BY ALL"""

CATEGORY_PRICE_STATS_SQL = """SELECT category, count(*) AS product_count, min(price)::DOUBLE AS min_price,
       max(price)::DOUBLE AS max_price, avg(price)::DOUBLE AS avg_price,
       quantile_cont(price::DOUBLE, 0.5) AS median_price
FROM raw_products GROUP BY category"""

_LEAD_CTE = f"""{PARSED_SHIPMENTS_CTE}, lead AS (
  SELECT *, (delivery_date - shipment_date)::BIGINT AS d FROM parsed_shipments
  WHERE shipment_date IS NOT NULL AND delivery_date IS NOT NULL)"""

LEAD_TIME_STATS_SQL = f"""WITH {_LEAD_CTE}
SELECT count(*) AS shipments, min(d) AS min_days, max(d) AS max_days, avg(d)::DOUBLE AS avg_days,
       quantile_cont(d::DOUBLE, 0.5) AS median_days, stddev_samp(d::DOUBLE) AS stddev_days FROM lead"""

LEAD_TIME_BY_WAREHOUSE_SQL = f"""WITH {_LEAD_CTE}
SELECT warehouse_id, count(*) AS shipments, avg(d)::DOUBLE AS avg_days,
       quantile_cont(d::DOUBLE, 0.5) AS median_days FROM lead GROUP BY warehouse_id"""

LEAD_TIME_BY_STATUS_SQL = f"""WITH {_LEAD_CTE}
SELECT shipment_status, count(*) AS shipments, avg(d)::DOUBLE AS avg_days FROM lead GROUP BY shipment_status"""
