"""Jobs for reports over the course of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.operators import staging, trends
from retailflow.plans.common import STG_CUSTOMERS_CTE, STG_EVENTS_CTE, STG_ORDERS_CTE, Raw


def event_time_range(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest timestamp of the order events."""
    return trends.event_time_range(staging.parse_events(Raw(spark, root).events))


def order_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Which event follows which, how often, and how long each step takes."""
    return trends.order_lifecycle(staging.stage_events(Raw(spark, root).events))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales by month, weekend, region and segment, with all subtotals."""
    raw = Raw(spark, root)
    return trends.sales_cube(staging.stage_orders(raw.orders), staging.stage_customers(raw.customers))


ORDER_LIFECYCLE_SQL = f"""WITH {STG_EVENTS_CTE}, steps AS (
  SELECT order_id, event_type AS from_event, lead(event_type) OVER w AS to_event,
         epoch_us(lead(event_timestamp) OVER w) - epoch_us(event_timestamp) AS us
  FROM (SELECT DISTINCT * FROM stg_events)
  WINDOW w AS (PARTITION BY order_id ORDER BY event_timestamp, event_id, event_type NULLS FIRST, event_status))
SELECT from_event, to_event, count(*) AS step_count, count(DISTINCT order_id) AS order_count,
       avg(us / 3600000000) AS mean_hours, median(us / 3600000000) AS median_hours
FROM steps WHERE us IS NOT NULL GROUP BY ALL"""
SALES_CUBE_SQL = f"""WITH {STG_ORDERS_CTE}, {STG_CUSTOMERS_CTE}, sales AS (
  SELECT date_trunc('month', order_date)::DATE AS month, dayofweek(order_date) IN (0, 6) AS is_weekend, region,
         customer_segment, customer_id, total_amount
  FROM stg_orders LEFT JOIN (SELECT customer_id, min(region) AS region, min(customer_segment) AS customer_segment
                             FROM stg_customers GROUP BY customer_id) USING (customer_id))
SELECT grouping(month, is_weekend, region, customer_segment)::INT AS level, month, is_weekend, region, customer_segment,
       count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS revenue, count(DISTINCT customer_id) AS customer_count
FROM sales GROUP BY CUBE (month, is_weekend, region, customer_segment)"""
