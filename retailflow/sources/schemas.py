"""Declared schemas of the raw, staging and curated layers.

Raw tables land with the columns below; staging and curated tables are fixed.
Text widths are the declared maximum number of characters of a staging or
curated column; loading longer text fails (see ``conform``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
S, L, B, D = T.StringType(), T.LongType(), T.BooleanType(), T.DateType()
I = T.IntegerType()
TS = T.TimestampNTZType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW = {
    "raw_customers": _struct(
        ("customer_id", S), ("customer_name", S), ("email", S), ("phone", S),
        ("city", S), ("state", S), ("region", S), ("customer_segment", S)),
    "raw_orders": _struct(
        ("order_id", S), ("customer_id", S), ("order_date", S), ("order_status", S),
        ("total_amount", MONEY), ("payment_method", S), ("channel", S)),
    "raw_products": _struct(
        ("product_id", S), ("product_name", S), ("category", S), ("sub_category", S),
        ("price", MONEY)),
    "raw_shipments": _struct(
        ("shipment_id", S), ("order_id", S), ("warehouse_id", S), ("shipment_date", S),
        ("delivery_date", S), ("shipment_status", S)),
    "raw_inventory": _struct(
        ("inventory_id", S), ("product_id", S), ("warehouse_id", S),
        ("stock_quantity", L), ("reorder_level", L), ("last_updated", S)),
    "raw_events": _struct(("raw", S)),
}

RAW_TABLES = ("raw_customers", "raw_orders", "raw_products",
              "raw_shipments", "raw_inventory", "raw_events")

# Change feeds: a raw table's columns plus the change metadata.
CDC_COLUMNS = (("cdc_action", S), ("cdc_is_update", B), ("cdc_seq", L))
FEEDS = {
    "order_changes": "raw_orders",
    "shipment_changes": "raw_shipments",
    "inventory_changes": "raw_inventory",
    "event_changes": "raw_events",
}


def _changes_of(raw: str) -> T.StructType:
    return T.StructType(RAW[raw].fields + [T.StructField(n, t, False) for n, t in CDC_COLUMNS])


CHANGE = {feed: _changes_of(raw) for feed, raw in FEEDS.items()}
CUSTOMER_CHANGES = _changes_of("raw_customers")
ALL_SOURCE_TABLES = RAW_TABLES + tuple(FEEDS)

# Primary key of each raw table; events carry theirs inside the JSON document.
RAW_KEYS = {
    "raw_customers": "customer_id",
    "raw_orders": "order_id",
    "raw_products": "product_id",
    "raw_shipments": "shipment_id",
    "raw_inventory": "inventory_id",
    "raw_events": "event_id",
}

STG = {
    "stg_customers": _struct(
        ("customer_id", S), ("customer_name", S), ("email", S), ("phone", S),
        ("city", S), ("state", S), ("region", S), ("customer_segment", S)),
    "stg_orders": _struct(
        ("order_id", S), ("customer_id", S), ("order_date", D), ("order_status", S),
        ("total_amount", MONEY), ("payment_method", S), ("channel", S)),
    "stg_products": _struct(
        ("product_id", S), ("product_name", S), ("category", S), ("sub_category", S),
        ("price", MONEY)),
    "stg_shipments": _struct(
        ("shipment_id", S), ("order_id", S), ("warehouse_id", S), ("shipment_date", D),
        ("delivery_date", D), ("shipment_status", S), ("is_valid", B), ("rejection_reason", S)),
    "stg_inventory": _struct(
        ("inventory_id", S), ("product_id", S), ("warehouse_id", S),
        ("stock_quantity", L), ("reorder_level", L), ("last_updated", D)),
    "stg_events": _struct(
        ("event_id", S), ("order_id", S), ("event_type", S), ("event_timestamp", TS),
        ("event_status", S)),
    "stg_order_items": _struct(
        ("order_item_id", S), ("order_id", S), ("product_id", S), ("quantity", L),
        ("unit_price", MONEY), ("line_total", MONEY)),
}

# Declared text widths of staging columns, in characters.  Ids leave room for
# more digits than today's tables need; over-long text fails the load.
STG_WIDTHS = {
    "stg_customers": {"customer_id": 20, "customer_name": 100, "email": 150, "phone": 20,
                      "city": 50, "state": 10, "region": 20, "customer_segment": 20},
    "stg_orders": {"order_id": 20, "customer_id": 20, "order_status": 20,
                   "payment_method": 20, "channel": 20},
    "stg_products": {"product_id": 20, "product_name": 100, "category": 50, "sub_category": 50},
    "stg_shipments": {"shipment_id": 20, "order_id": 20, "warehouse_id": 20,
                      "shipment_status": 20, "rejection_reason": 50},
    "stg_inventory": {"inventory_id": 20, "product_id": 20, "warehouse_id": 20},
    "stg_events": {"event_id": 20, "order_id": 20, "event_type": 30, "event_status": 20},
    "stg_order_items": {"order_item_id": 30, "order_id": 20, "product_id": 20},
}

CURATED = {
    "dim_customer": T.StructType([T.StructField("dim_customer_key", L, False)] + STG["stg_customers"].fields),
    "dim_date": _struct(
        ("date_key", I), ("full_date", D), ("day", I), ("month", I), ("month_name", S),
        ("quarter", I), ("year", I), ("day_of_week", S), ("is_weekend", B)),
    "dim_product": T.StructType(
        [T.StructField("dim_product_key", L, False)] + STG["stg_products"].fields + _struct(
            ("total_stock_quantity", L), ("avg_reorder_level", L), ("warehouse_count", L),
            ("is_low_stock", B), ("is_overstock", B)).fields),
    "dim_warehouse": T.StructType(
        [T.StructField("dim_warehouse_key", L, False)]
        + _struct(("warehouse_id", S), ("warehouse_name", S), ("region", S)).fields),
    "fact_order": T.StructType([T.StructField("fact_order_key", L, False)] + _struct(
        ("order_item_id", S), ("order_id", S), ("product_key", L), ("customer_key", L),
        ("order_date_key", I), ("shipment_date_key", I), ("delivery_date_key", I),
        ("warehouse_key", L), ("order_status", S), ("payment_method", S), ("channel", S),
        ("shipment_status", S), ("quantity", L), ("unit_price", MONEY), ("line_total", MONEY),
        ("order_total", MONEY), ("fulfillment_days", L), ("is_fulfilled", B),
        ("is_valid_shipment", B), ("shipment_dq_reason", S), ("latest_event_type", S),
        ("latest_event_status", S)).fields),
}

# Sums that each change batch adds to and subtracts from, so that no table is read whole to renew them.
SUMS = {
    "warehouse_uses": _struct(("warehouse_id", S), ("uses", L)),
    "daily_demand": _struct(("product_id", S), ("warehouse_id", S), ("order_date", D), ("quantity", L),
                            ("quantities", L), ("lines", L)),
}

CURATED_WIDTHS = {
    "dim_customer": STG_WIDTHS["stg_customers"],
    "dim_product": STG_WIDTHS["stg_products"],
    "dim_warehouse": {"warehouse_id": 20, "warehouse_name": 50, "region": 30},
    "dim_date": {"month_name": 10, "day_of_week": 10},
    "fact_order": {"order_item_id": 30, "order_id": 20, "order_status": 20, "payment_method": 20,
                   "channel": 20, "shipment_status": 20, "shipment_dq_reason": 50,
                   "latest_event_type": 30, "latest_event_status": 20},
}

FACT_NATURAL_COLUMNS = (
    "order_item_id", "order_id", "order_status", "payment_method", "channel", "shipment_status",
    "quantity", "unit_price", "line_total", "order_total", "fulfillment_days", "is_fulfilled",
    "is_valid_shipment", "shipment_dq_reason", "latest_event_type", "latest_event_status",
)
