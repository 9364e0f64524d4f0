"""Cleaning landed rows into the staging layer.

Customers and products keep every row; orders, inventory and events drop rows
that fail their rules; shipments keep every row and carry a quality flag.
Order lines are derived from staged orders because the sources hold no link
between orders and products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.events import event_document, event_timestamp
from retailflow.functions.text import hash60, leading_iso_date, normalise, parse_mdy_date
from retailflow.operators.keys import number_rows

# Order statuses accepted by a load, and the wider list known to profiling.
ORDER_LOAD_STATUSES = ("PENDING", "PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")
KNOWN_ORDER_STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED", "PENDING",
                        "PROCESSING")
# Event statuses accepted by a load.
EVENT_LOAD_STATUSES = ("SUCCESS", "FAILED")
# Shipment quality reasons, first match wins.
UNPARSEABLE_DATE = "UNPARSEABLE_DATE"
DELIVERY_BEFORE_SHIPMENT = "DELIVERY_BEFORE_SHIPMENT"
SHIPMENT_BEFORE_ORDER = "SHIPMENT_BEFORE_ORDER"


def stage_customers(raw: DataFrame) -> DataFrame:
    """All rows kept; state, region and segment trimmed and upper-cased."""
    return raw.select(
        "customer_id", "customer_name", "email", "phone", "city",
        normalise("state").alias("state"),
        normalise("region").alias("region"),
        normalise("customer_segment").alias("customer_segment"))


def parse_orders(raw: DataFrame) -> DataFrame:
    """Raw orders with order_date parsed from M/D/YYYY text; nothing else changes."""
    return raw.withColumn("order_date", parse_mdy_date("order_date"))


def stage_orders(raw: DataFrame, statuses=ORDER_LOAD_STATUSES, channel_case: str = "upper") -> DataFrame:
    """Orders with a real date, a positive amount and a known status.

    Status, payment method and channel are trimmed and upper-cased (channel
    may be lower-cased instead).  Ids and amounts are copied unchanged.
    """
    status = normalise("order_status")
    channel = normalise("channel") if channel_case == "upper" else F.lower(F.trim("channel"))
    parsed = parse_mdy_date("order_date")
    return (raw.where(parsed.isNotNull() & (F.col("total_amount") > 0) & status.isin(*statuses))
            .select("order_id", "customer_id", parsed.alias("order_date"), status.alias("order_status"),
                    "total_amount", normalise("payment_method").alias("payment_method"),
                    channel.alias("channel")))


def stage_products(raw: DataFrame) -> DataFrame:
    """All rows kept; name, category and sub-category trimmed, case unchanged."""
    return raw.select("product_id", F.trim("product_name").alias("product_name"),
                      F.trim("category").alias("category"),
                      F.trim("sub_category").alias("sub_category"), "price")


def parse_shipments(raw: DataFrame) -> DataFrame:
    """Raw shipments with both dates parsed from M/D/YYYY text."""
    return (raw.withColumn("shipment_date", parse_mdy_date("shipment_date"))
            .withColumn("delivery_date", parse_mdy_date("delivery_date")))


def latest_order_dates(stg_orders: DataFrame) -> DataFrame:
    """Latest staged order date per order id (map-side combined, skew-safe)."""
    return (stg_orders.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.max("order_date").alias("_latest_order_date")))


def flag_shipments(parsed: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Add is_valid and rejection_reason to shipments whose dates are parsed.

    A shipment precedes its order when it is earlier than the date of at least
    one staged order with that id, i.e. earlier than the latest such date.
    """
    joined = parsed.join(latest_order_dates(stg_orders), "order_id", "left")
    ship, deliv = F.col("shipment_date"), F.col("delivery_date")
    reason = (F.when(ship.isNull() | deliv.isNull(), F.lit(UNPARSEABLE_DATE))
              .when(deliv < ship, F.lit(DELIVERY_BEFORE_SHIPMENT))
              .when(ship < F.col("_latest_order_date"), F.lit(SHIPMENT_BEFORE_ORDER)))
    return (joined.withColumn("rejection_reason", reason)
            .select("shipment_id", "order_id", "warehouse_id", "shipment_date", "delivery_date",
                    "shipment_status", F.col("rejection_reason").isNull().alias("is_valid"),
                    "rejection_reason"))


def stage_shipments(raw: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Every shipment, dates parsed, status normalised and flagged against staged orders."""
    parsed = parse_shipments(raw).withColumn("shipment_status", normalise("shipment_status"))
    return flag_shipments(parsed, stg_orders)


def parse_inventory(raw: DataFrame) -> DataFrame:
    """Raw inventory with last_updated as the date at the start of its text."""
    return raw.withColumn("last_updated", leading_iso_date("last_updated"))


def stage_inventory(raw: DataFrame) -> DataFrame:
    """Rows with a product, non-negative stock and reorder level; dates typed strictly."""
    kept = raw.where(F.col("product_id").isNotNull() & (F.col("stock_quantity") >= 0)
                     & (F.col("reorder_level") >= 0))
    return kept.select("inventory_id", "product_id", "warehouse_id", "stock_quantity",
                       "reorder_level", leading_iso_date("last_updated", strict=True).alias("last_updated"))


def parse_events(raw: DataFrame) -> DataFrame:
    """One row per raw event: the five fields as written, the timestamp typed."""
    doc = event_document("raw")
    return raw.select(doc.alias("_doc")).select(
        F.col("_doc.event_id").alias("event_id"),
        F.col("_doc.order_id").alias("order_id"),
        F.col("_doc.event_type").alias("event_type"),
        event_timestamp(F.col("_doc.event_timestamp")).alias("event_timestamp"),
        F.col("_doc.event_status").alias("event_status"))


def stage_events(raw: DataFrame) -> DataFrame:
    """Events with both ids, a timestamp and status SUCCESS or FAILED; type and status normalised."""
    parsed = parse_events(raw)
    status = normalise("event_status")
    return (parsed.where(F.col("event_id").isNotNull() & F.col("order_id").isNotNull()
                         & F.col("event_timestamp").isNotNull() & status.isin(*EVENT_LOAD_STATUSES))
            .select("event_id", "order_id", normalise("event_type").alias("event_type"),
                    "event_timestamp", status.alias("event_status")))


def product_positions(stg_products: DataFrame) -> tuple[DataFrame, int]:
    """Distinct product ids in ascending text order, numbered from 0, with their unit price.

    The unit price is the smallest non-NULL staged price of the id.  Returns the
    numbered table (stored, so its size is known) and the number of products.
    """
    ids = (stg_products.where(F.col("product_id").isNotNull())
           .groupBy("product_id").agg(F.min("price").alias("unit_price")))
    numbered = number_rows(ids, "_pos", start=0, order_by=["product_id"])
    return numbered, numbered.count()


def expand_order_lines(stg_orders: DataFrame) -> DataFrame:
    """One to three lines per staged order row, chosen by a hash of the order id and numbered from 1."""
    n_lines = F.pmod(hash60("order_id"), F.lit(3)) + 1
    return (stg_orders.where(F.col("order_id").isNotNull())
            .select("order_id", "total_amount", n_lines.alias("_n_lines"))
            .withColumn("_seq", F.explode(F.sequence(F.lit(1), F.col("_n_lines")))))


def line_item_id() -> Column:
    """Item id of a line, made of its order id and number; lines are shuffled without it."""
    return F.concat("order_id", F.lit("-"), F.col("_seq").cast("string"))


def assign_line_products(lines: DataFrame, positions: DataFrame, n_products: int) -> DataFrame:
    """Pick a product per line by hash of its item id; unit price comes with it."""
    if n_products == 0:
        return lines.withColumn("product_id", F.lit(None).cast("string")) \
                    .withColumn("unit_price", F.lit(None).cast("decimal(10,2)"))
    lookup = positions.select("_pos", "product_id", "unit_price")
    lines = lines.withColumn("_pos", F.pmod(hash60(line_item_id()), F.lit(n_products)))
    return lines.join(lookup, "_pos", "left").drop("_pos")


def allocate_line_totals(lines: DataFrame) -> DataFrame:
    """Split each multi-line order's amount in proportion to unit prices.

    Single-line orders get NULL quantity and total.  The price sum runs over all
    lines of the order id, including lines of repeated order rows; a zero or
    NULL sum gives a NULL total.  Rounded to cents, halves away from zero.
    """
    # An order row has three lines at most, so a window over the order id meets few rows and shuffles the lines once.
    with_sum = lines.withColumn("_price_sum", F.sum("unit_price").over(Window.partitionBy("order_id")))
    multi = F.col("_n_lines") > 1
    # Whole cents throughout, so that the only rounding is the last one.
    cents = lambda c: (F.col(c) * 100).cast("decimal(18,0)")
    priced = (with_sum.withColumn("_part", cents("total_amount") * cents("unit_price"))
              .withColumn("_whole", cents("_price_sum")))
    rounded = F.expr("(2 * abs(_part) + abs(_whole)) div (2 * abs(_whole))")
    total = F.when(multi & (F.col("_price_sum") != 0),
                   (F.signum("_part") * F.signum("_whole")).cast("int") * rounded.cast("decimal(18,0)") / 100)
    return priced.select(
        line_item_id().alias("order_item_id"), "order_id", "product_id",
        F.when(multi, F.lit(1)).cast("long").alias("quantity"),
        "unit_price",
        total.try_cast("decimal(10,2)").alias("line_total"))


def stage_order_items(stg_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Order lines: expand, pick products, allocate amounts."""
    positions, n_products = product_positions(stg_products)
    lines = assign_line_products(expand_order_lines(stg_orders), positions, n_products)
    return allocate_line_totals(lines)
