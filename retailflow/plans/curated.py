"""Curated-layer jobs: dimensions, the fact, demand, reconciliation and masking."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.masking import mask_email, mask_phone
from retailflow.operators import demand, staging, star
from retailflow.operators.audits import row_counts
from retailflow.plans.common import (
    STG_CUSTOMERS_CTE, STG_EVENTS_CTE, STG_INVENTORY_CTE, STG_ORDER_ITEMS_CTE, STG_ORDERS_CTE,
    STG_PRODUCTS_CTE, STG_SHIPMENTS_CTE, Raw)
from retailflow.plans.staging import write_staging_layer
from retailflow.sources import schemas
from retailflow.sources.layout import write_layer_table
from retailflow.sources.tables import conform, materialize, scratch_root

# Reader roles shown by the masked customer view.
ROLES = ("ACCOUNTADMIN", "ADMIN", "ANALYST", "OPERATIONS", "PUBLIC")


class StoredOnUse(dict):
    """Tables computed the first time they are asked for, then stored.

    Every consumer of a table then reads the same stored rows, the raw tables
    are scanned once per staged table, and downstream plans start from files
    instead of repeating the cleaning steps.
    """

    def __init__(self, builders):
        super().__init__()
        self.builders = builders

    def __missing__(self, name: str) -> DataFrame:
        if name not in self.builders:
            raise KeyError(name)
        self[name] = materialize(self.builders[name](self))
        return self[name]


class Star:
    """Builds the curated tables from a set of staging tables.

    ``stg`` maps staging table names to DataFrames (stored tables after a
    load, or lazy expressions over raw tables).  Dimensions are stored as soon
    as they are keyed, so every consumer sees the same keys.
    """

    def __init__(self, spark: SparkSession, stg: dict[str, DataFrame],
                 dimensions: dict[str, DataFrame] | None = None):
        self.spark, self.stg = spark, stg
        # Stored dimensions, when given, replace the ones this builder would key itself.
        for name, df in (dimensions or {}).items():
            self.__dict__[name] = df

    @classmethod
    def from_raw(cls, spark: SparkSession, root: str) -> "Star":
        """A builder over the raw tables under ``root``; staged tables are stored on first use."""
        raw = Raw(spark, root)
        builders = {
            "stg_customers": lambda stg: staging.stage_customers(raw.customers),
            "stg_orders": lambda stg: staging.stage_orders(raw.orders),
            "stg_products": lambda stg: staging.stage_products(raw.products),
            "stg_shipments": lambda stg: staging.stage_shipments(raw.shipments, stg["stg_orders"]),
            "stg_inventory": lambda stg: staging.stage_inventory(raw.inventory),
            "stg_events": lambda stg: staging.stage_events(raw.events),
        }
        return cls(spark, StoredOnUse(builders))

    @cached_property
    def order_items(self) -> DataFrame:
        if "stg_order_items" in self.stg:
            return self.stg["stg_order_items"]
        return materialize(self._derived_items())

    def _derived_items(self) -> DataFrame:
        return staging.stage_order_items(self.stg["stg_orders"], self.stg["stg_products"])

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.stg["stg_customers"])

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.stg["stg_products"], self.stg["stg_inventory"])

    @cached_property
    def dim_warehouse(self) -> DataFrame:
        return star.dim_warehouse(self.stg["stg_shipments"], self.stg["stg_inventory"])

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.spark)

    def best_shipment(self) -> DataFrame:
        return star.best_shipment(self.stg["stg_shipments"])

    def latest_event(self) -> DataFrame:
        return star.latest_event(self.stg["stg_events"])

    @cached_property
    def fact_order(self) -> DataFrame:
        # Lines that are not stored yet go straight into the fact, already brought together by order.
        stored = "stg_order_items" in self.stg or "order_items" in self.__dict__
        return star.fact_order(self.order_items if stored else self._derived_items(), self.stg["stg_orders"], self.dim_product,
                               self.dim_customer, self.best_shipment(),
                               self.dim_warehouse, star.latest_event(self.stg["stg_events"], star.FACT_EVENT_COLUMNS))

    @cached_property
    def daily_demand(self) -> DataFrame:
        return materialize(demand.daily_demand(self.order_items, self.stg["stg_orders"], self.stg["stg_products"],
                                               self.stg["stg_customers"], self.best_shipment()))

    def product_demand(self) -> DataFrame:
        return demand.product_demand(self.daily_demand, star.CALENDAR_START, star.CALENDAR_DAYS)

    def inventory_reconciliation(self) -> DataFrame:
        return star.inventory_reconciliation(self.product_demand(), self.stg["stg_inventory"])


def write_curated(df: DataFrame, root: str, name: str, regroup: bool = True) -> DataFrame:
    """Conform a curated table to its declared schema and store it (the fact by order month)."""
    schema = schemas.CURATED[name]
    shaped = conform(df, schema, schemas.CURATED_WIDTHS.get(name), name)
    return write_layer_table(shaped, root, name, schema, regroup=regroup)


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return write_curated(Star.from_raw(spark, root).dim_customer, scratch_root(spark, "curated"), "dim_customer")


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return write_curated(Star.from_raw(spark, root).dim_product, scratch_root(spark, "curated"), "dim_product")


def dim_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return write_curated(Star.from_raw(spark, root).dim_warehouse, scratch_root(spark, "curated"), "dim_warehouse")


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_date(spark)


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    return star.inventory_summary(staging.stage_inventory(Raw(spark, root).inventory))


def best_shipment(spark: SparkSession, root: str) -> DataFrame:
    return Star.from_raw(spark, root).best_shipment()


def latest_event(spark: SparkSession, root: str) -> DataFrame:
    return Star.from_raw(spark, root).latest_event()


def fact_order(spark: SparkSession, root: str) -> DataFrame:
    return write_curated(Star.from_raw(spark, root).fact_order, scratch_root(spark, "curated"), "fact_order", regroup=False)


def product_demand(spark: SparkSession, root: str) -> DataFrame:
    return Star.from_raw(spark, root).product_demand()


def inventory_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Demand against stock per product and warehouse, labelled; the flagship report."""
    return Star.from_raw(spark, root).inventory_reconciliation()


def masked_customer_rows(dim: DataFrame, roles=ROLES) -> DataFrame:
    """One row per (role, customer row) with email and phone masked for that role."""
    with_role = dim.select(F.explode(F.array(*[F.lit(r) for r in roles])).alias("role"), "*")
    role = F.col("role")
    return with_role.withColumns({"email": mask_email("email", role), "phone": mask_phone("phone", role)})


def masked_customers(spark: SparkSession, root: str) -> DataFrame:
    return masked_customer_rows(Star.from_raw(spark, root).dim_customer)


def masked_staged_customers(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers as each role may read them, for roles that work on staging."""
    return masked_customer_rows(staging.stage_customers(Raw(spark, root).customers))


def write_star_schema(spark: SparkSession, stg: dict[str, DataFrame], curated_root: str) -> dict[str, DataFrame]:
    """Write the four dimensions, then the fact that looks them up."""
    built = Star(spark, stg)
    out = {}
    for name in ("dim_customer", "dim_date", "dim_product", "dim_warehouse"):
        out[name] = write_curated(getattr(built, name), curated_root, name)
    stored = Star(spark, stg, dimensions=out)
    out["fact_order"] = write_curated(stored.fact_order, curated_root, "fact_order", regroup=False)
    return out


def build_star_schema(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Full curated load from a fresh staging load; row count per curated table."""
    warehouse_root = warehouse_root or scratch_root(spark, "warehouse")
    stg = write_staging_layer(spark, root, f"{warehouse_root}/stg")
    out = write_star_schema(spark, stg, f"{warehouse_root}/curated")
    return row_counts(out)


# ---- reference SQL (natural columns; surrogate keys are checked separately) ----

STAR_CTES = f"""{STG_CUSTOMERS_CTE}, {STG_ORDERS_CTE}, {STG_PRODUCTS_CTE}, {STG_SHIPMENTS_CTE},
{STG_INVENTORY_CTE}, {STG_EVENTS_CTE}, {STG_ORDER_ITEMS_CTE},
inventory_summary AS (
  SELECT product_id, sum(stock_quantity)::BIGINT AS total_stock_quantity,
         round(avg(reorder_level))::BIGINT AS avg_reorder_level,
         count(DISTINCT warehouse_id) AS warehouse_count, sum(reorder_level)::BIGINT AS total_reorder_level
  FROM stg_inventory GROUP BY product_id),
dim_product AS (
  SELECT p.*, coalesce(s.total_stock_quantity, 0) AS total_stock_quantity,
         coalesce(s.avg_reorder_level, 0) AS avg_reorder_level, coalesce(s.warehouse_count, 0) AS warehouse_count,
         coalesce(s.total_stock_quantity <= s.total_reorder_level, false) AS is_low_stock,
         coalesce(s.total_stock_quantity > 3 * s.total_reorder_level, false) AS is_overstock
  FROM stg_products p LEFT JOIN inventory_summary s ON p.product_id = s.product_id),
dim_warehouse AS (
  SELECT warehouse_id,
         CASE warehouse_id WHEN 'W1' THEN 'North Hub' WHEN 'W2' THEN 'South Hub' WHEN 'W3' THEN 'East Hub'
              ELSE 'Unknown' END AS warehouse_name,
         CASE warehouse_id WHEN 'W1' THEN 'NORTH' WHEN 'W2' THEN 'SOUTH' WHEN 'W3' THEN 'EAST'
              ELSE 'UNKNOWN' END AS region
  FROM (SELECT warehouse_id FROM stg_shipments UNION SELECT warehouse_id FROM stg_inventory)),
best_shipment AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY is_valid DESC, shipment_date ASC NULLS LAST,
      shipment_id ASC NULLS LAST, order_id ASC NULLS FIRST, warehouse_id ASC NULLS FIRST,
      shipment_date ASC NULLS FIRST, delivery_date ASC NULLS FIRST, shipment_status ASC NULLS FIRST,
      is_valid ASC NULLS FIRST, rejection_reason ASC NULLS FIRST) AS rn
    FROM stg_shipments) WHERE rn = 1),
latest_event AS (
  SELECT order_id, event_id, event_type, event_status, event_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_timestamp DESC, event_id ASC,
      event_type ASC NULLS FIRST, event_status ASC NULLS FIRST) AS rn
    FROM stg_events) WHERE rn = 1),
fact AS (
  SELECT l.order_item_id, l.order_id, l.product_id AS line_product_id, p.product_id AS matched_product_id,
         o.customer_id, o.order_date,
         (year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date))::INT AS order_date_key,
         (year(s.shipment_date) * 10000 + month(s.shipment_date) * 100 + day(s.shipment_date))::INT AS shipment_date_key,
         (year(s.delivery_date) * 10000 + month(s.delivery_date) * 100 + day(s.delivery_date))::INT AS delivery_date_key,
         w.warehouse_id AS matched_warehouse_id,
         o.order_status, o.payment_method, o.channel, s.shipment_status, l.quantity, l.unit_price, l.line_total,
         o.total_amount AS order_total, (s.delivery_date - s.shipment_date)::BIGINT AS fulfillment_days,
         (s.shipment_status = 'DELIVERED') AND s.is_valid AS is_fulfilled, s.is_valid AS is_valid_shipment,
         s.rejection_reason AS shipment_dq_reason, e.event_type AS latest_event_type,
         e.event_status AS latest_event_status
  FROM stg_order_items l JOIN stg_orders o ON l.order_id = o.order_id
  LEFT JOIN best_shipment s ON l.order_id = s.order_id
  LEFT JOIN latest_event e ON l.order_id = e.order_id
  LEFT JOIN dim_product p ON l.product_id = p.product_id
  LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
  LEFT JOIN dim_warehouse w ON s.warehouse_id = w.warehouse_id),
product_demand AS (
  SELECT matched_product_id AS product_id, matched_warehouse_id AS warehouse_id,
         sum(quantity)::BIGINT AS total_qty_ordered, count(*) AS order_line_count,
         max(CASE WHEN order_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-01' + INTERVAL 89 DAY
                  THEN order_date END)::DATE AS last_order_date
  FROM fact WHERE matched_product_id IS NOT NULL GROUP BY ALL)"""

DIM_CUSTOMER_ROWS_SQL = f"WITH {STG_CUSTOMERS_CTE} SELECT * FROM stg_customers"
DIM_PRODUCT_ROWS_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_product"
DIM_WAREHOUSE_ROWS_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_warehouse"
FACT_ORDER_ROWS_SQL = f"""WITH {STAR_CTES}
SELECT order_item_id, order_id, order_date_key, shipment_date_key, delivery_date_key, order_status, payment_method,
       channel, shipment_status, quantity, unit_price, line_total, order_total, fulfillment_days, is_fulfilled,
       is_valid_shipment, shipment_dq_reason, latest_event_type, latest_event_status FROM fact"""
INVENTORY_SUMMARY_SQL = f"""WITH {STG_INVENTORY_CTE}
SELECT product_id, sum(stock_quantity)::BIGINT AS total_stock_quantity,
       round(avg(reorder_level))::BIGINT AS avg_reorder_level,
       count(DISTINCT warehouse_id) AS warehouse_count, sum(reorder_level)::BIGINT AS total_reorder_level
FROM stg_inventory GROUP BY product_id"""
BEST_SHIPMENT_SQL = f"WITH {STAR_CTES} SELECT * FROM best_shipment"
LATEST_EVENT_SQL = f"WITH {STAR_CTES} SELECT * FROM latest_event"
DIM_DATE_SQL = """SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INT AS date_key, d::DATE AS full_date,
       day(d)::INT AS day, month(d)::INT AS month, strftime(d, '%b') AS month_name, quarter(d)::INT AS quarter,
       year(d)::INT AS year, strftime(d, '%a') AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT DATE '2025-01-01' + INTERVAL (i) DAY AS d FROM range(90) t(i))"""
PRODUCT_DEMAND_SQL = f"WITH {STAR_CTES} SELECT * FROM product_demand"
INVENTORY_RECONCILIATION_SQL = f"""WITH {STAR_CTES},
supply AS (SELECT *, true AS has_supply FROM stg_inventory),
both_sides AS (
  SELECT coalesce(s.product_id, d.product_id) AS product_id, coalesce(s.warehouse_id, d.warehouse_id) AS warehouse_id,
         s.stock_quantity, s.reorder_level, d.total_qty_ordered, d.order_line_count,
         s.last_updated AS inventory_last_updated, d.last_order_date, s.has_supply IS NULL AS missing
  FROM supply s FULL OUTER JOIN product_demand d
    ON s.product_id = d.product_id AND s.warehouse_id = d.warehouse_id)
SELECT product_id, warehouse_id, coalesce(stock_quantity, 0)::BIGINT AS stock_quantity,
       coalesce(reorder_level, 0)::BIGINT AS reorder_level, coalesce(total_qty_ordered, 0)::BIGINT AS total_qty_ordered,
       coalesce(order_line_count, 0)::BIGINT AS order_line_count, inventory_last_updated, last_order_date,
       missing AS missing_from_inventory,
       CASE WHEN missing THEN false ELSE total_qty_ordered > stock_quantity END AS demand_exceeds_stock,
       coalesce(last_order_date - inventory_last_updated > 30, false) AS stale_inventory,
       CASE WHEN missing THEN 'NO_INVENTORY_RECORD'
            WHEN total_qty_ordered > stock_quantity THEN 'DEMAND_EXCEEDS_STOCK'
            WHEN stock_quantity <= reorder_level THEN 'BELOW_REORDER_LEVEL'
            WHEN stock_quantity > 3 * reorder_level THEN 'OVERSTOCK' ELSE 'OK' END AS reconciliation_status
FROM both_sides"""
MASKED_CUSTOMERS_ROWS_SQL = f"""WITH {STG_CUSTOMERS_CTE}, roles AS (
  SELECT unnest(['ACCOUNTADMIN', 'ADMIN', 'ANALYST', 'OPERATIONS', 'PUBLIC']) AS role)
SELECT r.role, c.customer_id, c.customer_name,
       CASE WHEN r.role IN ('ACCOUNTADMIN', 'ADMIN') THEN c.email
            WHEN r.role IN ('ANALYST', 'OPERATIONS') THEN regexp_replace(c.email, '^.*@', '*****@')
            ELSE '********' END AS email,
       CASE WHEN r.role IN ('ACCOUNTADMIN', 'ADMIN') THEN c.phone ELSE 'XXX-XXX-XXXX' END AS phone,
       c.city, c.state, c.region, c.customer_segment
FROM stg_customers c, roles r"""
BUILD_STAR_SCHEMA_SQL = f"""WITH {STAR_CTES}
SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM stg_customers) AS row_count
UNION ALL SELECT 'dim_date', 90
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'dim_warehouse', (SELECT count(*) FROM dim_warehouse)
UNION ALL SELECT 'fact_order', (SELECT count(*) FROM fact)"""
