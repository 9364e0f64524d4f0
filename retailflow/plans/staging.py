"""Staging jobs: clean the landed tables into the staging layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.operators import audits, staging
from retailflow.plans.common import (
    STG_CUSTOMERS_CTE, STG_EVENTS_CTE, STG_INVENTORY_CTE, STG_ORDER_ITEMS_CTE, STG_ORDERS_CTE,
    STG_PRODUCTS_CTE, STG_SHIPMENTS_CTE, Raw)
from retailflow.sources import schemas
from retailflow.sources.layout import KEY_PARTS, write_layer_table
from retailflow.sources.tables import conform, scratch_root

# Entities of the raw-against-staged count report: (label, raw table, staged table).
ENTITIES = (("CUSTOMERS", "raw_customers", "stg_customers"),
            ("ORDERS", "raw_orders", "stg_orders"),
            ("PRODUCTS", "raw_products", "stg_products"),
            ("SHIPMENTS", "raw_shipments", "stg_shipments"),
            ("INVENTORY", "raw_inventory", "stg_inventory"),
            ("EVENTS", "raw_events", "stg_events"))


def _shipments(raw: Raw) -> DataFrame:
    return staging.stage_shipments(raw.shipments, staging.stage_orders(raw.orders))


def _order_items(raw: Raw) -> DataFrame:
    return staging.stage_order_items(staging.stage_orders(raw.orders), staging.stage_products(raw.products))


def store(df: DataFrame, name: str, stg_root: str | None = None, key_parts: int = KEY_PARTS) -> DataFrame:
    """Write one staging table under a root, replacing what it held, and return the stored rows.

    Without a root the table goes to a new folder in the checkpoint folder.
    """
    shaped = conform(df, schemas.STG[name], schemas.STG_WIDTHS[name], name)
    return write_layer_table(shaped, stg_root or scratch_root(df.sparkSession, "staging"), name, schemas.STG[name],
                             key_parts, regroup=False)


def stage_customers(spark: SparkSession, root: str, stg_root: str | None = None) -> DataFrame:
    return store(staging.stage_customers(Raw(spark, root).customers), "stg_customers", stg_root)


def stage_orders(spark: SparkSession, root: str, stg_root: str | None = None) -> DataFrame:
    return store(staging.stage_orders(Raw(spark, root).orders), "stg_orders", stg_root)


def stage_products(spark: SparkSession, root: str, stg_root: str | None = None) -> DataFrame:
    return store(staging.stage_products(Raw(spark, root).products), "stg_products", stg_root)


def stage_shipments(spark: SparkSession, root: str, stg_root: str | None = None) -> DataFrame:
    return store(_shipments(Raw(spark, root)), "stg_shipments", stg_root)


def stage_inventory(spark: SparkSession, root: str, stg_root: str | None = None) -> DataFrame:
    return store(staging.stage_inventory(Raw(spark, root).inventory), "stg_inventory", stg_root)


def stage_events(spark: SparkSession, root: str, stg_root: str | None = None) -> DataFrame:
    return store(staging.stage_events(Raw(spark, root).events), "stg_events", stg_root)


def stage_order_items(spark: SparkSession, root: str, stg_root: str | None = None) -> DataFrame:
    return store(_order_items(Raw(spark, root)), "stg_order_items", stg_root)


def shipment_dq_summary(spark: SparkSession, root: str) -> DataFrame:
    """Staged shipments per validity and rejection reason."""
    return audits.shipment_dq_summary(_shipments(Raw(spark, root)))


def order_line_summary(spark: SparkSession, root: str) -> DataFrame:
    """Staged order lines and orders by single-line versus multi-line orders."""
    return audits.order_line_summary(_order_items(Raw(spark, root)))


def staged_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven staging tables as lazy DataFrames over the raw tables under ``root``."""
    raw = Raw(spark, root)
    orders = staging.stage_orders(raw.orders)
    products = staging.stage_products(raw.products)
    return {
        "stg_customers": staging.stage_customers(raw.customers),
        "stg_orders": orders,
        "stg_products": products,
        "stg_shipments": staging.stage_shipments(raw.shipments, orders),
        "stg_inventory": staging.stage_inventory(raw.inventory),
        "stg_events": staging.stage_events(raw.events),
    }


def write_staging_layer(spark: SparkSession, root: str, stg_root: str, key_parts: int = KEY_PARTS) -> dict[str, DataFrame]:
    """Full load: clean every raw table under ``root`` into ``stg_root``.

    Orders are written before shipments (shipments are flagged against the
    stored orders) and before order lines.  Orders, shipments and events are
    stored by month.  Every table is conformed to its
    declared types, so over-long text fails the load, and replaces what the
    staging root held.  Returns the stored tables.
    """
    raw = Raw(spark, root)
    out: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        out[name] = store(df, name, stg_root, key_parts)
        return out[name]

    put("stg_customers", staging.stage_customers(raw.customers))
    orders = put("stg_orders", staging.stage_orders(raw.orders))
    products = put("stg_products", staging.stage_products(raw.products))
    put("stg_shipments", staging.stage_shipments(raw.shipments, orders))
    put("stg_inventory", staging.stage_inventory(raw.inventory))
    put("stg_events", staging.stage_events(raw.events))
    put("stg_order_items", staging.stage_order_items(orders, products))
    return out


def staging_counts(raw: Raw, staged: dict[str, DataFrame]) -> DataFrame:
    """(tbl, raw_cnt, stg_cnt) for the six entities."""
    raw_counts = audits.row_counts({label: getattr(raw, raw_name[4:]) for label, raw_name, _ in ENTITIES},
                                   "tbl", "raw_cnt")
    stg_counts = audits.row_counts({label: staged[stg] for label, _, stg in ENTITIES}, "tbl", "stg_cnt")
    return audits.layer_counts(raw_counts, stg_counts)


def load_staging_layer(spark: SparkSession, root: str, stg_root: str | None = None) -> DataFrame:
    """Full staging load with a raw-against-staged row count report."""
    stg_root = stg_root or scratch_root(spark, "staging")
    staged = write_staging_layer(spark, root, stg_root)
    return staging_counts(Raw(spark, root), staged)


STAGE_CUSTOMERS_SQL = f"WITH {STG_CUSTOMERS_CTE} SELECT * FROM stg_customers"
STAGE_ORDERS_SQL = f"WITH {STG_ORDERS_CTE} SELECT * FROM stg_orders"
STAGE_PRODUCTS_SQL = f"WITH {STG_PRODUCTS_CTE} SELECT * FROM stg_products"
STAGE_SHIPMENTS_SQL = f"WITH {STG_ORDERS_CTE}, {STG_SHIPMENTS_CTE} SELECT * FROM stg_shipments"
STAGE_INVENTORY_SQL = f"WITH {STG_INVENTORY_CTE} SELECT * FROM stg_inventory"
STAGE_EVENTS_SQL = f"WITH {STG_EVENTS_CTE} SELECT * FROM stg_events"
STAGE_ORDER_ITEMS_SQL = (f"WITH {STG_ORDERS_CTE}, {STG_PRODUCTS_CTE}, {STG_ORDER_ITEMS_CTE} "
                         "SELECT * FROM stg_order_items")
SHIPMENT_DQ_SUMMARY_SQL = f"""WITH {STG_ORDERS_CTE}, {STG_SHIPMENTS_CTE}
SELECT is_valid, rejection_reason, count(*) AS cnt FROM stg_shipments GROUP BY ALL"""
ORDER_LINE_SUMMARY_SQL = f"""WITH {STG_ORDERS_CTE}, {STG_PRODUCTS_CTE}, {STG_ORDER_ITEMS_CTE}
SELECT CASE WHEN quantity IS NULL THEN 'SINGLE_ITEM (null qty)' ELSE 'MULTI_ITEM' END AS item_type,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count
FROM stg_order_items GROUP BY ALL"""
LOAD_STAGING_LAYER_SQL = f"""WITH {STG_CUSTOMERS_CTE}, {STG_ORDERS_CTE}, {STG_PRODUCTS_CTE}, {STG_SHIPMENTS_CTE},
{STG_INVENTORY_CTE}, {STG_EVENTS_CTE}
SELECT 'CUSTOMERS' AS tbl, (SELECT count(*) FROM raw_customers) AS raw_cnt, (SELECT count(*) FROM stg_customers) AS stg_cnt
UNION ALL SELECT 'ORDERS', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM stg_orders)
UNION ALL SELECT 'PRODUCTS', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM stg_products)
UNION ALL SELECT 'SHIPMENTS', (SELECT count(*) FROM raw_shipments), (SELECT count(*) FROM stg_shipments)
UNION ALL SELECT 'INVENTORY', (SELECT count(*) FROM raw_inventory), (SELECT count(*) FROM stg_inventory)
UNION ALL SELECT 'EVENTS', (SELECT count(*) FROM raw_events), (SELECT count(*) FROM stg_events)"""
