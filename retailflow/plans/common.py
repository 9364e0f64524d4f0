"""Shared reading helpers and SQL fragments for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.sources.tables import read_raw


class Raw:
    """Lazy access to the landed tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        key = name if name.endswith("_changes") else f"raw_{name}"
        if key not in self._cache:
            self._cache[key] = read_raw(self.spark, self.root, key)
        return self._cache[key]


# SQL fragments (DuckDB dialect) for the reference queries of the tests.
MDY_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
           "THEN try_strptime({c}, '%m/%d/%Y')::DATE END")
NORM_SQL = "upper(trim({c}))"
ISO_PREFIX_SQL = ("CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                  "THEN try_cast(substr({c}, 1, 10) AS DATE) END")
EVENT_TS_PATTERN = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)"
                    r"(Z|[+-][0-9]{2}:[0-9]{2})?$")


def mdy(c: str) -> str:
    return MDY_SQL.format(c=c)


def norm(c: str) -> str:
    return NORM_SQL.format(c=c)


PARSED_ORDERS_CTE = f"""parsed_orders AS (
  SELECT order_id, customer_id, {mdy('order_date')} AS order_date, order_status,
         total_amount, payment_method, channel
  FROM raw_orders)"""

PARSED_SHIPMENTS_CTE = f"""parsed_shipments AS (
  SELECT shipment_id, order_id, warehouse_id, {mdy('shipment_date')} AS shipment_date,
         {mdy('delivery_date')} AS delivery_date, shipment_status
  FROM raw_shipments)"""

PARSED_INVENTORY_CTE = f"""parsed_inventory AS (
  SELECT inventory_id, product_id, warehouse_id, stock_quantity, reorder_level,
         {ISO_PREFIX_SQL.format(c='last_updated')} AS last_updated
  FROM raw_inventory)"""

PARSED_EVENTS_CTE = f"""event_docs AS (
  SELECT CASE WHEN json_valid(raw) THEN raw::JSON END AS j FROM raw_events),
parsed_events AS (
  SELECT json_extract_string(j, '$.event_id') AS event_id,
         json_extract_string(j, '$.order_id') AS order_id,
         json_extract_string(j, '$.event_type') AS event_type,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.event_timestamp'), '{EVENT_TS_PATTERN}')
              THEN try_cast(regexp_extract(json_extract_string(j, '$.event_timestamp'),
                                           '{EVENT_TS_PATTERN}', 1) AS TIMESTAMP) END AS event_timestamp,
         json_extract_string(j, '$.event_status') AS event_status
  FROM event_docs)"""

STG_ORDERS_CTE = f"""stg_orders AS (
  SELECT order_id, customer_id, {mdy('order_date')} AS order_date, {norm('order_status')} AS order_status,
         total_amount, {norm('payment_method')} AS payment_method, {norm('channel')} AS channel
  FROM raw_orders
  WHERE {mdy('order_date')} IS NOT NULL AND total_amount > 0
    AND {norm('order_status')} IN ('PENDING', 'PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED'))"""

STG_SHIPMENTS_CTE = f"""{PARSED_SHIPMENTS_CTE},
latest_orders AS (
  SELECT order_id, max(order_date) AS latest_order_date FROM stg_orders
  WHERE order_id IS NOT NULL GROUP BY order_id),
stg_shipments_reasoned AS (
  SELECT s.shipment_id, s.order_id, s.warehouse_id, s.shipment_date, s.delivery_date,
         {norm('s.shipment_status')} AS shipment_status,
         CASE WHEN s.shipment_date IS NULL OR s.delivery_date IS NULL THEN 'UNPARSEABLE_DATE'
              WHEN s.delivery_date < s.shipment_date THEN 'DELIVERY_BEFORE_SHIPMENT'
              WHEN s.shipment_date < o.latest_order_date THEN 'SHIPMENT_BEFORE_ORDER' END AS rejection_reason
  FROM parsed_shipments s LEFT JOIN latest_orders o ON s.order_id = o.order_id),
stg_shipments AS (
  SELECT shipment_id, order_id, warehouse_id, shipment_date, delivery_date, shipment_status,
         rejection_reason IS NULL AS is_valid, rejection_reason
  FROM stg_shipments_reasoned)"""

STG_INVENTORY_CTE = f"""stg_inventory AS (
  SELECT inventory_id, product_id, warehouse_id, stock_quantity, reorder_level,
         CAST(substr(last_updated, 1, 10) AS DATE) AS last_updated
  FROM raw_inventory
  WHERE product_id IS NOT NULL AND stock_quantity >= 0 AND reorder_level >= 0)"""

STG_EVENTS_CTE = f"""{PARSED_EVENTS_CTE},
stg_events AS (
  SELECT event_id, order_id, {norm('event_type')} AS event_type, event_timestamp,
         {norm('event_status')} AS event_status
  FROM parsed_events
  WHERE event_id IS NOT NULL AND order_id IS NOT NULL AND event_timestamp IS NOT NULL
    AND {norm('event_status')} IN ('SUCCESS', 'FAILED'))"""

STG_PRODUCTS_CTE = """stg_products AS (
  SELECT product_id, trim(product_name) AS product_name, trim(category) AS category,
         trim(sub_category) AS sub_category, price
  FROM raw_products)"""

STG_CUSTOMERS_CTE = f"""stg_customers AS (
  SELECT customer_id, customer_name, email, phone, city, {norm('state')} AS state,
         {norm('region')} AS region, {norm('customer_segment')} AS customer_segment
  FROM raw_customers)"""

# h(s): integer of the first 15 hex digits of md5(s).
H_SQL = "('0x' || substr(md5({c}), 1, 15))::BIGINT"

STG_ORDER_ITEMS_CTE = f"""product_list AS (
  SELECT product_id, min(price) AS unit_price,
         row_number() OVER (ORDER BY product_id COLLATE "C") - 1 AS pos
  FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id),
order_lines AS (
  SELECT o.order_id, o.total_amount, {H_SQL.format(c='o.order_id')} % 3 + 1 AS n_lines, s.seq,
         o.order_id || '-' || s.seq::VARCHAR AS order_item_id
  FROM stg_orders o, LATERAL (SELECT unnest(range(1, {H_SQL.format(c='o.order_id')} % 3 + 2)) AS seq) s
  WHERE o.order_id IS NOT NULL),
priced_lines AS (
  SELECT l.*, p.product_id, p.unit_price
  FROM order_lines l
  LEFT JOIN product_list p
    ON p.pos = {H_SQL.format(c='l.order_item_id')} % (SELECT count(*) FROM product_list)),
price_sums AS (
  SELECT order_id, sum(round(unit_price * 100)::HUGEINT) AS p_cents FROM priced_lines GROUP BY order_id),
stg_order_items AS (
  SELECT l.order_item_id, l.order_id, l.product_id,
         CASE WHEN l.n_lines > 1 THEN 1 END::BIGINT AS quantity, l.unit_price,
         CASE WHEN l.n_lines > 1 AND s.p_cents <> 0 THEN
           (sign(round(l.total_amount * 100)::HUGEINT * round(l.unit_price * 100)::HUGEINT * s.p_cents)
            * ((abs(2 * round(l.total_amount * 100)::HUGEINT * round(l.unit_price * 100)::HUGEINT) + abs(s.p_cents))
               // (2 * abs(s.p_cents))))::DECIMAL(38, 0) / 100 END::DECIMAL(10, 2) AS line_total
  FROM priced_lines l LEFT JOIN price_sums s ON l.order_id = s.order_id)"""
