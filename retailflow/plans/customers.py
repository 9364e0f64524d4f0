"""Jobs that follow customers over time and across tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.operators import customers
from retailflow.plans.common import STG_CUSTOMERS_CTE, STG_EVENTS_CTE, STG_ORDERS_CTE, STG_SHIPMENTS_CTE, Raw
from retailflow.plans.curated import Star
from retailflow.sources import schemas
from retailflow.sources.tables import read_table


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each customer, with the changes between which it was valid."""
    changes = read_table(spark, root, "customer_changes", schemas.CUSTOMER_CHANGES)
    return customers.customer_history(Raw(spark, root).customers, changes)


def customer_overview(spark: SparkSession, root: str) -> DataFrame:
    """One record per customer, drawn from orders, shipments, events and reviews."""
    stg = Star.from_raw(spark, root).stg
    return customers.customer_overview(stg["stg_customers"], stg["stg_orders"], stg["stg_shipments"], stg["stg_events"],
                                       read_table(spark, root, "order_reviews"))


_COLUMNS = ", ".join(f.name for f in schemas.STG["stg_customers"].fields)
CUSTOMER_HISTORY_SQL = f"""WITH {STG_CUSTOMERS_CTE},
{STG_CUSTOMERS_CTE.replace("stg_customers AS", "versions AS").replace("FROM raw_customers", ", cdc_seq AS valid_from_seq FROM customer_changes WHERE cdc_action = 'INSERT'")},
every AS (SELECT DISTINCT *, NULL::BIGINT AS valid_from_seq FROM stg_customers UNION ALL SELECT DISTINCT * FROM versions),
ended AS (
  SELECT {_COLUMNS}, valid_from_seq,
         (SELECT min(cdc_seq) FROM customer_changes c
          WHERE c.customer_id = e.customer_id AND cdc_seq > coalesce(valid_from_seq, -1)) AS valid_to_seq
  FROM every e)
SELECT *, valid_to_seq IS NULL AS is_current FROM ended"""
CUSTOMER_OVERVIEW_SQL = f"""WITH {STG_CUSTOMERS_CTE}, {STG_ORDERS_CTE}, {STG_SHIPMENTS_CTE}, {STG_EVENTS_CTE},
placed AS (SELECT customer_id, order_id, max(total_amount) AS amount, max(order_date) AS day FROM stg_orders
           WHERE customer_id IS NOT NULL AND order_id IS NOT NULL GROUP BY ALL),
spending AS (SELECT customer_id, count(*) AS order_count, sum(amount) AS total_spent, max(day) AS last_order_date,
                    count(*) FILTER (order_id IN (SELECT order_id FROM stg_shipments WHERE shipment_status = 'DELIVERED' AND is_valid))
                      AS fulfilled_count
             FROM placed GROUP BY customer_id),
failures AS (SELECT customer_id, count(DISTINCT event_id) AS failed_event_count
             FROM placed JOIN stg_events USING (order_id) WHERE event_status = 'FAILED' GROUP BY customer_id),
opinions AS (SELECT customer_id, count(*) AS review_count, avg(score) AS mean_score
             FROM placed JOIN (SELECT DISTINCT * FROM order_reviews WHERE score BETWEEN 1 AND 5) USING (order_id) GROUP BY customer_id)
SELECT customer_id, coalesce(order_count, 0) AS order_count, coalesce(total_spent, 0)::DECIMAL(20, 2) AS total_spent, last_order_date,
       coalesce(fulfilled_count, 0) AS fulfilled_count, coalesce(failed_event_count, 0) AS failed_event_count,
       coalesce(review_count, 0) AS review_count, mean_score
FROM (SELECT customer_id FROM stg_customers UNION SELECT customer_id FROM stg_orders)
LEFT JOIN spending USING (customer_id) LEFT JOIN failures USING (customer_id) LEFT JOIN opinions USING (customer_id)
WHERE customer_id IS NOT NULL"""
