"""Planning jobs: demand forecast, inventory advice, product recommendations and fulfilment KPIs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retailflow.operators import demand, insights, star
from retailflow.plans.curated import STAR_CTES, Star
from retailflow.sources.tables import materialize, read_table


# The last month of the calendar, forecast to see how far forecasts are off.
TEST_MONTH = dt.date(2025, 3, 1)


def _weekly(built: Star) -> DataFrame:
    """Weekly sums, stored because reports ask first for their span and then for the sums."""
    return materialize(insights.weekly_demand(built.fact_order, built.dim_product, built.dim_warehouse))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Four weeks of forecast units and lines per product and warehouse."""
    return insights.demand_forecast(_weekly(Star.from_raw(spark, root)))


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """March's demand per product and warehouse as forecast from earlier orders, and as it was."""
    return demand.forecast_accuracy(Star.from_raw(spark, root).daily_demand, TEST_MONTH)


def purchase_quantities(spark: SparkSession, root: str) -> DataFrame:
    """How much of each product to order, from past sales and stock on hand."""
    built = Star.from_raw(spark, root)
    return demand.purchase_quantities(built.order_items, built.stg["stg_orders"], built.stg["stg_inventory"],
                                      star.CALENDAR_START, star.CALENDAR_DAYS)


def inventory_optimisation(spark: SparkSession, root: str) -> DataFrame:
    """Recommended reorder levels, target stock and balancing moves per product and warehouse."""
    built = Star.from_raw(spark, root)
    return insights.inventory_optimisation(_weekly(built), built.stg["stg_inventory"], built.stg["stg_shipments"])


def order_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """Five products per customer from what customers of the same segment buy."""
    built = Star.from_raw(spark, root)
    return insights.order_recommendation(built.order_items, built.stg["stg_orders"], built.stg["stg_customers"])


def fulfilment_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Fulfilment, return, on-time and clean-order rates, satisfaction, days and stock turnover per warehouse."""
    built = Star.from_raw(spark, root)
    return insights.fulfilment_metrics(built.fact_order, built.dim_warehouse, built.stg["stg_inventory"],
                                       read_table(spark, root, "order_reviews"), read_table(spark, root, "order_promises"))


# What forecasts are compared with: demand of the test month and of the one before.
MONTHLY_DEMAND_SQL = f"""WITH {STAR_CTES}
SELECT matched_product_id AS product_id, matched_warehouse_id AS warehouse_id,
       coalesce(sum(quantity) FILTER (order_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'), 0)::BIGINT AS actual_quantity,
       coalesce(sum(quantity) FILTER (order_date BETWEEN DATE '2025-02-01' AND DATE '2025-02-28'), 0)::BIGINT AS previous_quantity
FROM fact WHERE matched_product_id IS NOT NULL AND order_date <= DATE '2025-03-31' GROUP BY ALL"""
PURCHASE_QUANTITIES_SQL = f"""WITH {STAR_CTES},
lines AS (SELECT l.product_id, l.quantity, o.order_date FROM stg_orders o
          JOIN (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM stg_order_items) l ON l.order_id = o.order_id),
products AS (SELECT product_id FROM lines UNION SELECT product_id FROM stg_inventory),
spans AS (SELECT DATE '2025-01-01' + i::INT AS first_day FROM range(61) t(i)),
in_spans AS (
  SELECT product_id, first_day, (SELECT coalesce(sum(quantity), 0) FROM lines l
    WHERE l.product_id = p.product_id AND l.order_date BETWEEN first_day AND first_day + 29) AS quantity
  FROM products p, spans WHERE product_id IS NOT NULL),
required AS (SELECT product_id, list_sort(list(quantity))[58]::BIGINT AS required_quantity FROM in_spans GROUP BY product_id),
stock AS (SELECT product_id, sum(stock_quantity)::BIGINT AS stock FROM stg_inventory GROUP BY product_id)
SELECT product_id, required_quantity, coalesce(stock, 0) AS stock_quantity, greatest(required_quantity - coalesce(stock, 0), 0) AS order_quantity
FROM required LEFT JOIN stock USING (product_id)"""
