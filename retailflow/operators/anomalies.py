"""Anomaly rules over landed tables.

Each rule returns the offending rows (repeats kept) so a person can inspect
them; ``anomaly_report`` counts them all.  Inputs are parsed tables: orders and
shipments with their M/D/YYYY dates typed, inventory with its update date
typed, events with their JSON fields extracted (see ``operators.staging``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.text import normalise
from retailflow.operators.audits import orphans
from retailflow.operators.staging import KNOWN_ORDER_STATUSES

# An email is shaped like an address when it matches this LIKE pattern.
EMAIL_LIKE = "%@%.%"


def invalid_email_rule() -> Column:
    email = F.col("email")
    return email.isNull() | ~email.like(EMAIL_LIKE)


def invalid_price_rule() -> Column:
    price = F.col("price")
    return price.isNull() | (price <= 0)


def invalid_status_rule(known=KNOWN_ORDER_STATUSES) -> Column:
    """Status outside the known list after trimming and upper-casing; NULL is not reported."""
    return ~normalise("order_status").isin(*known)


def invalid_amount_rule() -> Column:
    amount = F.col("total_amount")
    return amount.isNull() | (amount <= 0)


def negative_stock_rule() -> Column:
    return F.col("stock_quantity") < 0


def low_stock_rule() -> Column:
    return F.col("stock_quantity") <= F.col("reorder_level")


def delivery_before_shipment_rule() -> Column:
    return F.col("delivery_date") < F.col("shipment_date")


def malformed_event_rule() -> Column:
    return (F.col("event_id").isNull() | F.col("order_id").isNull()
            | F.col("event_type").isNull() | F.col("event_timestamp").isNull())


def invalid_emails(customers: DataFrame) -> DataFrame:
    return customers.where(invalid_email_rule())


def invalid_prices(products: DataFrame) -> DataFrame:
    return products.where(invalid_price_rule())


def invalid_order_statuses(orders: DataFrame, known=KNOWN_ORDER_STATUSES) -> DataFrame:
    return orders.where(invalid_status_rule(known))


def invalid_order_amounts(orders: DataFrame) -> DataFrame:
    return orders.where(invalid_amount_rule())


def negative_stock(inventory: DataFrame) -> DataFrame:
    return inventory.where(negative_stock_rule())


def low_stock(inventory: DataFrame) -> DataFrame:
    return inventory.where(low_stock_rule())


def delivery_before_shipment(shipments: DataFrame) -> DataFrame:
    return shipments.where(delivery_before_shipment_rule())


def _dated_orders(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
            .select(F.col("order_id").alias("_o_id"), "order_date"))


def shipment_before_order(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Each (shipment, order row) with equal id where the shipment is dated first."""
    o = _dated_orders(orders)
    return (shipments.join(o, (shipments["order_id"] == o["_o_id"])
                           & (shipments["shipment_date"] < o["order_date"]))
            .drop("_o_id"))


def event_before_order(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Each (event, order row) with equal id where the event's calendar date is earlier."""
    o = _dated_orders(orders)
    return (events.join(o, (events["order_id"] == o["_o_id"])
                        & (F.to_date(events["event_timestamp"]) < o["order_date"]))
            .drop("_o_id"))


def malformed_events(events: DataFrame) -> DataFrame:
    return events.where(malformed_event_rule())


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return orphans(orders, customers, "customer_id")


def orphan_inventory(inventory: DataFrame, products: DataFrame) -> DataFrame:
    return orphans(inventory, products, "product_id")


def orphan_shipments(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    return orphans(shipments, orders, "order_id")


def orphan_events(events: DataFrame, orders: DataFrame) -> DataFrame:
    return orphans(events, orders, "order_id")


def duplicate_order_groups(orders: DataFrame) -> DataFrame:
    """One number: how many order id values (NULL one value) occur more than once."""
    groups = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return groups.agg(F.count(F.lit(1)).alias("duplicate_order_groups"))


def orders_without_shipments(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    return (orphans(orders, shipments, "order_id")
            .select("order_id", "customer_id", "order_date", "order_status"))


def delivered_without_delivery(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """DELIVERED orders paired with each shipment that is missing or not DELIVERED.

    A left join, not an anti join: an order with one delivered and one
    undelivered shipment is reported once, for the undelivered one.
    """
    delivered = orders.where(normalise("order_status") == "DELIVERED").select("order_id", "order_status")
    s = shipments.select(F.col("order_id").alias("_s_order"), "shipment_status")
    paired = delivered.join(s, delivered["order_id"] == s["_s_order"], "left")
    status = F.col("shipment_status")
    bad = F.col("_s_order").isNull() | status.isNull() | (normalise(status) != "DELIVERED")
    return paired.where(bad).select("order_id", "order_status", "shipment_status")


def cancelled_but_shipped(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    cancelled = orders.where(normalise("order_status") == "CANCELLED").select("order_id", "order_status")
    s = shipments.select(F.col("order_id").alias("_s_order"), "shipment_status", "shipment_date")
    return (cancelled.join(s, cancelled["order_id"] == s["_s_order"])
            .select("order_id", "order_status", "shipment_status", "shipment_date"))


def orders_without_events(orders: DataFrame, events: DataFrame) -> DataFrame:
    return orphans(orders, events, "order_id").select("order_id", "order_status", "order_date")


def inventory_coverage(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Rows after pairing inventory with product masters, and distinct product counts.

    Product masters are first counted per id, so repeated masters multiply the
    row count arithmetically instead of by materialising every pair.
    """
    masters = (products.where(F.col("product_id").isNotNull())
               .groupBy("product_id").agg(F.count(F.lit(1)).alias("_masters")))
    paired = inventory.select("product_id").join(masters, "product_id", "left")
    return paired.agg(
        F.coalesce(F.sum(F.coalesce(F.col("_masters"), F.lit(1))), F.lit(0)).cast("long").alias("inventory_rows"),
        F.count_distinct("product_id").alias("inventory_distinct_products"),
        F.count_distinct(F.when(F.col("_masters").isNotNull(), F.col("product_id")))
        .alias("matched_product_masters"))
