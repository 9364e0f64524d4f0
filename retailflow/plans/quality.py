"""Data-quality jobs: anomaly rules, load audits and the scorecard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.events import event_document, event_key, event_timestamp
from retailflow.operators import anomalies as A
from retailflow.operators import audits
from retailflow.functions.text import normalise, parse_mdy_date
from retailflow.operators.presence import Source, earlier_pairs, presence, report, total, unmatched
from retailflow.operators.staging import (
    EVENT_LOAD_STATUSES, ORDER_LOAD_STATUSES, parse_events, parse_inventory, parse_orders,
    parse_shipments)
from retailflow.plans.common import (
    PARSED_EVENTS_CTE, PARSED_INVENTORY_CTE, PARSED_ORDERS_CTE, PARSED_SHIPMENTS_CTE, Raw, norm)
from retailflow.sources import schemas
from retailflow.sources.tables import scratch_root, write_table


class Parsed:
    """The landed tables with their text dates and JSON fields typed."""

    def __init__(self, spark: SparkSession, root: str):
        self.raw = Raw(spark, root)
        self.customers = self.raw.customers
        self.products = self.raw.products
        self.orders = parse_orders(self.raw.orders)
        self.shipments = parse_shipments(self.raw.shipments)
        self.inventory = parse_inventory(self.raw.inventory)
        self.events = parse_events(self.raw.events)


# ---- anomaly rules -------------------------------------------------------

def invalid_emails(spark, root):
    return A.invalid_emails(Parsed(spark, root).customers)


def invalid_prices(spark, root):
    return A.invalid_prices(Parsed(spark, root).products)


def invalid_order_statuses(spark, root):
    return A.invalid_order_statuses(Parsed(spark, root).orders)


def invalid_order_amounts(spark, root):
    return A.invalid_order_amounts(Parsed(spark, root).orders)


def negative_stock(spark, root):
    return A.negative_stock(Parsed(spark, root).inventory)


def low_stock(spark, root):
    return A.low_stock(Parsed(spark, root).inventory)


def delivery_before_shipment(spark, root):
    return A.delivery_before_shipment(Parsed(spark, root).shipments)


def shipment_before_order(spark, root):
    p = Parsed(spark, root)
    return A.shipment_before_order(p.shipments, p.orders)


def event_before_order(spark, root):
    p = Parsed(spark, root)
    return A.event_before_order(p.events, p.orders)


def malformed_events(spark, root):
    return A.malformed_events(Parsed(spark, root).events)


def orphan_orders(spark, root):
    p = Parsed(spark, root)
    return A.orphan_orders(p.orders, p.customers)


def orphan_inventory(spark, root):
    p = Parsed(spark, root)
    return A.orphan_inventory(p.inventory, p.products)


def orphan_shipments(spark, root):
    p = Parsed(spark, root)
    return A.orphan_shipments(p.shipments, p.raw.orders)


def orphan_events(spark, root):
    p = Parsed(spark, root)
    return A.orphan_events(p.events, p.raw.orders)


def duplicate_order_groups(spark, root):
    return A.duplicate_order_groups(Parsed(spark, root).raw.orders)


def orders_without_shipments(spark, root):
    p = Parsed(spark, root)
    return A.orders_without_shipments(p.orders, p.raw.shipments)


def delivered_without_delivery(spark, root):
    p = Parsed(spark, root)
    return A.delivered_without_delivery(p.raw.orders, p.raw.shipments)


def cancelled_but_shipped(spark, root):
    p = Parsed(spark, root)
    return A.cancelled_but_shipped(p.raw.orders, p.shipments)


def orders_without_events(spark, root):
    p = Parsed(spark, root)
    return A.orders_without_events(p.orders, p.events)


def inventory_coverage(spark, root):
    p = Parsed(spark, root)
    return A.inventory_coverage(p.raw.inventory, p.products)


ANOMALY_RULES = {
    "invalid_emails": invalid_emails,
    "invalid_prices": invalid_prices,
    "invalid_order_statuses": invalid_order_statuses,
    "invalid_order_amounts": invalid_order_amounts,
    "negative_stock": negative_stock,
    "low_stock": low_stock,
    "delivery_before_shipment": delivery_before_shipment,
    "shipment_before_order": shipment_before_order,
    "event_before_order": event_before_order,
    "malformed_events": malformed_events,
    "orphan_orders": orphan_orders,
    "orphan_inventory": orphan_inventory,
    "orphan_shipments": orphan_shipments,
    "orphan_events": orphan_events,
    "orders_without_shipments": orders_without_shipments,
    "delivered_without_delivery": delivered_without_delivery,
    "cancelled_but_shipped": cancelled_but_shipped,
    "orders_without_events": orders_without_events,
}


def anomaly_report(spark: SparkSession, root: str) -> DataFrame:
    """One scorecard row per anomaly rule: the number of offending rows.

    Every table is read once and every event parsed once.  Counts equal the row
    counts of the rules' own jobs.
    """
    p = Parsed(spark, root)
    order_status = normalise("order_status")
    arrived = normalise("shipment_status") == "DELIVERED"
    by_key = presence([
        Source("orders", p.orders, {"order": "order_id", "customer": "customer_id"}, {
            "invalid_order_statuses": A.invalid_status_rule(), "invalid_order_amounts": A.invalid_amount_rule(),
            "delivered": order_status == "DELIVERED", "cancelled": order_status == "CANCELLED"}, "order_date"),
        Source("shipments", p.shipments, {"order": "order_id"}, {
            "delivery_before_shipment": A.delivery_before_shipment_rule(),
            "undelivered": ~F.coalesce(arrived, F.lit(False))}, "shipment_date"),
        Source("events", p.events, {"order": "order_id"}, {"malformed_events": A.malformed_event_rule()}, "event_timestamp"),
        Source("customers", p.customers, {"customer": "customer_id"}, {"invalid_emails": A.invalid_email_rule()}),
        Source("products", p.products, {"product": "product_id"}, {"invalid_prices": A.invalid_price_rule()}),
        Source("inventory", p.inventory, {"product": "product_id"}, {
            "negative_stock": A.negative_stock_rule(), "low_stock": A.low_stock_rule()})])
    shipped = F.col("key").isNotNull() & (F.col("shipments") > 0)
    figures = {
        "shipment_before_order": total(earlier_pairs("shipments", "orders"), "order"),
        "event_before_order": total(earlier_pairs("events", "orders"), "order"),
        "orphan_orders": unmatched("orders", "customers", "customer"),
        "orphan_inventory": unmatched("inventory", "products", "product"),
        "orphan_shipments": unmatched("shipments", "orders", "order"),
        "orphan_events": unmatched("events", "orders", "order"),
        "orders_without_shipments": unmatched("orders", "shipments", "order"),
        "orders_without_events": unmatched("orders", "events", "order"),
        # A delivered order is reported for each shipment that did not arrive, or once if it has none.
        "delivered_without_delivery": total(F.col("delivered") * F.when(shipped, F.col("undelivered")).otherwise(1)),
        "cancelled_but_shipped": total(F.when(shipped, F.col("cancelled") * F.col("shipments")).otherwise(0)),
    }
    return report(by_key, {(rule,): figures[rule] if rule in figures else total(rule) for rule in ANOMALY_RULES}, ["rule"], "offending_rows")


# ---- load audits ---------------------------------------------------------

def _keyed(raw: Raw) -> dict[str, tuple[DataFrame, object]]:
    keyed = {name: (getattr(raw, name[4:]), key) for name, key in schemas.RAW_KEYS.items()
             if name != "raw_events"}
    keyed["raw_events"] = (raw.events.select(event_key("raw").alias("event_id")), "event_id")
    return keyed


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    raw = Raw(spark, root)
    return audits.row_counts({n: getattr(raw, n[4:]) for n in schemas.RAW_TABLES})


def null_key_counts(spark: SparkSession, root: str) -> DataFrame:
    return audits.null_key_counts(_keyed(Raw(spark, root)))


def duplicate_key_audit(spark: SparkSession, root: str) -> DataFrame:
    keyed = _keyed(Raw(spark, root))
    keyed.pop("raw_events")
    return audits.duplicate_key_audit(keyed)


def orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    raw = Raw(spark, root)
    return audits.union_all([
        A.orphan_orders(raw.orders, raw.customers).agg(F.count(F.lit(1)).alias("orphan_count"))
        .select(F.lit("ORPHAN_ORDERS").alias("check"), "orphan_count"),
        A.orphan_shipments(raw.shipments, raw.orders).agg(F.count(F.lit(1)).alias("orphan_count"))
        .select(F.lit("ORPHAN_SHIPMENTS").alias("check"), "orphan_count")])


def route_rejects(df: DataFrame, rule) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, rejected); a rule that is NULL keeps the row."""
    flag = F.coalesce(rule, F.lit(False))
    return df.where(~flag), df.where(flag)


def invalid_shipment_rule():
    """A landed shipment is rejected when its parsed delivery date precedes its shipment date."""
    return parse_mdy_date("delivery_date") < parse_mdy_date("shipment_date")


def route_invalid_shipments(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Write kept shipments and a reject table of shipments delivered before they shipped."""
    target_root = target_root or scratch_root(spark, "landing")
    kept, rejected = route_rejects(Raw(spark, root).shipments, invalid_shipment_rule())
    write_table(kept, target_root, "raw_shipments")
    return write_table(rejected, target_root, "invalid_shipments")


def landing_audit(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Counts, null keys, duplicated keys, orphans and invalid shipments of landed tables.

    The figures take one pass over each table; invalid shipments are then routed
    to their reject table.
    """
    raw = Raw(spark, root)
    refers_to = {"raw_orders": {"customer_id": "customer_id"}, "raw_shipments": {"order_id": "order_id"}}
    invalid = {"raw_shipments": {"invalid_shipments": invalid_shipment_rule()}}
    by_key = presence([Source(name, table, {key: key} | refers_to.get(name, {}), invalid.get(name, {}))
                       for name, (table, key) in _keyed(raw).items()])
    figures = {}
    for name, key in schemas.RAW_KEYS.items():
        figures["row_count", name] = total(name, key)
        figures["null_key", name] = total(F.when(F.col("key").isNull(), F.col(name)).otherwise(0), key)
        if name != "raw_events":
            repeated = F.col("key").isNotNull() & (F.col(name) > 1)
            figures["duplicated_keys", name] = total(repeated.cast("int"), key)
    figures["orphans", "raw_orders"] = unmatched("raw_orders", "raw_customers", "customer_id")
    figures["orphans", "raw_shipments"] = unmatched("raw_shipments", "raw_orders", "order_id")
    figures["invalid_shipments", "raw_shipments"] = total("invalid_shipments")
    route_invalid_shipments(spark, root, target_root)
    return report(by_key, figures, ["check", "table_name"], "value")


def broken_rules(rules: dict[str, Column]) -> Column:
    """Names of the rules that a row breaks; a rule that is NULL is broken."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(holds, F.lit(False)), F.lit(name)) for name, holds in rules.items()]))


def quarantine_invalid_rows(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Write every order, stock row and event that staging drops to a quarantine table, unchanged and with the reasons.

    Returns (table_name, record_id, reasons) of the quarantined rows.
    """
    target_root = target_root or scratch_root(spark, "quarantine")
    raw = Raw(spark, root)
    event = event_document("raw")
    rules = {
        "raw_orders": (F.col("order_id"), {
            "UNPARSEABLE_DATE": parse_mdy_date("order_date").isNotNull(), "INVALID_AMOUNT": F.col("total_amount") > 0,
            "UNKNOWN_STATUS": normalise("order_status").isin(*ORDER_LOAD_STATUSES)}),
        "raw_inventory": (F.col("inventory_id"), {
            "MISSING_PRODUCT": F.col("product_id").isNotNull(), "INVALID_STOCK": F.col("stock_quantity") >= 0,
            "INVALID_REORDER_LEVEL": F.col("reorder_level") >= 0}),
        "raw_events": (event["event_id"], {
            "MISSING_EVENT_ID": event["event_id"].isNotNull(), "MISSING_ORDER_ID": event["order_id"].isNotNull(),
            "UNPARSEABLE_TIMESTAMP": event_timestamp(event["event_timestamp"]).isNotNull(),
            "UNKNOWN_STATUS": normalise(event["event_status"]).isin(*EVENT_LOAD_STATUSES)}),
    }
    found = []
    for name, (record_id, checks) in rules.items():
        judged = getattr(raw, name[4:]).withColumns({"record_id": record_id, "reasons": broken_rules(checks)})
        held = write_table(judged.where(F.size("reasons") > 0), target_root, name)
        found.append(held.select(F.lit(name).alias("table_name"), "record_id", "reasons"))
    return audits.union_all(found)


def reject_tables(raw: Raw) -> dict[str, DataFrame]:
    """Rows a load cannot carry, per reject table.

    Customers and products without an id, orders and inventory rows that fail
    their staging rules, events that fail theirs, and shipments delivered
    before they shipped.
    """
    o_ok = (parse_mdy_date("order_date").isNotNull() & (F.col("total_amount") > 0)
            & normalise("order_status").isin(*ORDER_LOAD_STATUSES))
    i_ok = (F.col("product_id").isNotNull() & (F.col("stock_quantity") >= 0) & (F.col("reorder_level") >= 0))
    ev = parse_events(raw.events)
    e_ok = (F.col("event_id").isNotNull() & F.col("order_id").isNotNull() & F.col("event_timestamp").isNotNull()
            & normalise("event_status").isin(*EVENT_LOAD_STATUSES))
    return {
        "customers_rejects": raw.customers.where(F.col("customer_id").isNull()),
        "orders_rejects": raw.orders.where(~F.coalesce(o_ok, F.lit(False))),
        "products_rejects": raw.products.where(F.col("product_id").isNull()),
        "inventory_rejects": raw.inventory.where(~F.coalesce(i_ok, F.lit(False))),
        "events_rejects": ev.where(~F.coalesce(e_ok, F.lit(False))),
        "invalid_shipments": route_rejects(raw.shipments, invalid_shipment_rule())[1],
    }


def reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, reject_count) for each reject table of a landing."""
    tables = reject_tables(Raw(spark, root))
    return audits.row_counts(tables, "table_name", "reject_count")


# ---- reference SQL -------------------------------------------------------

_PO, _PS, _PI, _PE = PARSED_ORDERS_CTE, PARSED_SHIPMENTS_CTE, PARSED_INVENTORY_CTE, PARSED_EVENTS_CTE

INVALID_EMAILS_SQL = "SELECT * FROM raw_customers WHERE email IS NULL OR email NOT LIKE '%@%.%'"
INVALID_PRICES_SQL = "SELECT * FROM raw_products WHERE price IS NULL OR price <= 0"
INVALID_ORDER_STATUSES_SQL = f"""WITH {_PO} SELECT * FROM parsed_orders
WHERE {norm('order_status')} NOT IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED', 'PENDING', 'PROCESSING')"""
INVALID_ORDER_AMOUNTS_SQL = f"WITH {_PO} SELECT * FROM parsed_orders WHERE total_amount IS NULL OR total_amount <= 0"
NEGATIVE_STOCK_SQL = f"WITH {_PI} SELECT * FROM parsed_inventory WHERE stock_quantity < 0"
LOW_STOCK_SQL = f"WITH {_PI} SELECT * FROM parsed_inventory WHERE stock_quantity <= reorder_level"
DELIVERY_BEFORE_SHIPMENT_SQL = f"WITH {_PS} SELECT * FROM parsed_shipments WHERE delivery_date < shipment_date"
SHIPMENT_BEFORE_ORDER_SQL = f"""WITH {_PO}, {_PS}
SELECT s.*, o.order_date FROM parsed_shipments s JOIN parsed_orders o
  ON s.order_id = o.order_id AND s.shipment_date < o.order_date"""
EVENT_BEFORE_ORDER_SQL = f"""WITH {_PO}, {_PE}
SELECT e.*, o.order_date FROM parsed_events e JOIN parsed_orders o
  ON e.order_id = o.order_id AND CAST(e.event_timestamp AS DATE) < o.order_date"""
MALFORMED_EVENTS_SQL = f"""WITH {_PE} SELECT * FROM parsed_events
WHERE event_id IS NULL OR order_id IS NULL OR event_type IS NULL OR event_timestamp IS NULL"""
ORPHAN_ORDERS_SQL = f"""WITH {_PO} SELECT * FROM parsed_orders o
WHERE NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)"""
ORPHAN_INVENTORY_SQL = f"""WITH {_PI} SELECT * FROM parsed_inventory i
WHERE NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = i.product_id)"""
ORPHAN_SHIPMENTS_SQL = f"""WITH {_PS} SELECT * FROM parsed_shipments s
WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = s.order_id)"""
ORPHAN_EVENTS_SQL = f"""WITH {_PE} SELECT * FROM parsed_events e
WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = e.order_id)"""
DUPLICATE_ORDER_GROUPS_SQL = """SELECT count(*) AS duplicate_order_groups FROM (
  SELECT order_id FROM raw_orders GROUP BY order_id HAVING count(*) > 1)"""
ORDERS_WITHOUT_SHIPMENTS_SQL = f"""WITH {_PO}
SELECT order_id, customer_id, order_date, order_status FROM parsed_orders o
WHERE NOT EXISTS (SELECT 1 FROM raw_shipments s WHERE s.order_id = o.order_id)"""
DELIVERED_WITHOUT_DELIVERY_SQL = f"""SELECT o.order_id, o.order_status, s.shipment_status
FROM raw_orders o LEFT JOIN raw_shipments s ON o.order_id = s.order_id
WHERE {norm('o.order_status')} = 'DELIVERED'
  AND (s.order_id IS NULL OR s.shipment_status IS NULL OR {norm('s.shipment_status')} <> 'DELIVERED')"""
CANCELLED_BUT_SHIPPED_SQL = f"""WITH {_PS}
SELECT o.order_id, o.order_status, s.shipment_status, s.shipment_date
FROM raw_orders o JOIN parsed_shipments s ON o.order_id = s.order_id
WHERE {norm('o.order_status')} = 'CANCELLED'"""
ORDERS_WITHOUT_EVENTS_SQL = f"""WITH {_PO}, {_PE}
SELECT order_id, order_status, order_date FROM parsed_orders o
WHERE NOT EXISTS (SELECT 1 FROM parsed_events e WHERE e.order_id = o.order_id)"""
INVENTORY_COVERAGE_SQL = """SELECT count(*) AS inventory_rows,
       count(DISTINCT i.product_id) AS inventory_distinct_products,
       count(DISTINCT p.product_id) AS matched_product_masters
FROM raw_inventory i LEFT JOIN raw_products p ON i.product_id = p.product_id"""

_RULE_SQL = {
    "invalid_emails": INVALID_EMAILS_SQL, "invalid_prices": INVALID_PRICES_SQL,
    "invalid_order_statuses": INVALID_ORDER_STATUSES_SQL, "invalid_order_amounts": INVALID_ORDER_AMOUNTS_SQL,
    "negative_stock": NEGATIVE_STOCK_SQL, "low_stock": LOW_STOCK_SQL,
    "delivery_before_shipment": DELIVERY_BEFORE_SHIPMENT_SQL, "shipment_before_order": SHIPMENT_BEFORE_ORDER_SQL,
    "event_before_order": EVENT_BEFORE_ORDER_SQL, "malformed_events": MALFORMED_EVENTS_SQL,
    "orphan_orders": ORPHAN_ORDERS_SQL, "orphan_inventory": ORPHAN_INVENTORY_SQL,
    "orphan_shipments": ORPHAN_SHIPMENTS_SQL, "orphan_events": ORPHAN_EVENTS_SQL,
    "orders_without_shipments": ORDERS_WITHOUT_SHIPMENTS_SQL,
    "delivered_without_delivery": DELIVERED_WITHOUT_DELIVERY_SQL,
    "cancelled_but_shipped": CANCELLED_BUT_SHIPPED_SQL, "orders_without_events": ORDERS_WITHOUT_EVENTS_SQL,
}
ANOMALY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, (SELECT count(*) FROM ({sql})) AS offending_rows"
    for name, sql in _RULE_SQL.items())

_EVENT_KEYS_SQL = """(SELECT CASE WHEN json_valid(raw) THEN json_extract_string(raw, '$.event_id') END AS event_id
  FROM raw_events)"""
ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in schemas.RAW_TABLES)
NULL_KEY_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE {k} IS NULL) AS null_pk_count FROM {t}"
     for t, k in schemas.RAW_KEYS.items() if t != "raw_events"]
    + [f"SELECT 'raw_events', count(*) FILTER (WHERE event_id IS NULL) FROM {_EVENT_KEYS_SQL}"])
DUPLICATE_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS duplicate_count FROM {t} GROUP BY {k} HAVING count(*) > 1"
    for t, k in schemas.RAW_KEYS.items() if t != "raw_events")
ORPHAN_COUNTS_SQL = """SELECT 'ORPHAN_ORDERS' AS "check", count(*) AS orphan_count FROM raw_orders o
WHERE NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'ORPHAN_SHIPMENTS', count(*) FROM raw_shipments s
WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = s.order_id)"""
ROUTE_INVALID_SHIPMENTS_SQL = f"""SELECT * FROM raw_shipments
WHERE (CASE WHEN regexp_full_match(delivery_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
       THEN try_strptime(delivery_date, '%m/%d/%Y')::DATE END)
    < (CASE WHEN regexp_full_match(shipment_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
       THEN try_strptime(shipment_date, '%m/%d/%Y')::DATE END)"""
_LANDING_PARTS = (
    [f"SELECT 'row_count' AS \"check\", '{t}' AS table_name, count(*) AS value FROM {t}"
     for t in schemas.RAW_TABLES[:-1]]
    + [f"SELECT 'row_count', 'raw_events', count(*) FROM raw_events"]
    + [f"SELECT 'null_key', '{t}', count(*) FILTER (WHERE {k} IS NULL) FROM {t}"
       for t, k in schemas.RAW_KEYS.items() if t != "raw_events"]
    + [f"SELECT 'null_key', 'raw_events', count(*) FILTER (WHERE event_id IS NULL) FROM {_EVENT_KEYS_SQL}"]
    + [f"""SELECT 'duplicated_keys', '{t}', count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL
          GROUP BY {k} HAVING count(*) > 1)""" for t, k in schemas.RAW_KEYS.items() if t != "raw_events"]
    + ["""SELECT 'orphans', 'raw_orders', count(*) FROM raw_orders o
          WHERE NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)""",
       """SELECT 'orphans', 'raw_shipments', count(*) FROM raw_shipments s
          WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = s.order_id)""",
       f"SELECT 'invalid_shipments', 'raw_shipments', count(*) FROM ({ROUTE_INVALID_SHIPMENTS_SQL})"])
LANDING_AUDIT_SQL = "\nUNION ALL\n".join(_LANDING_PARTS)

_broken = lambda rules: "list_filter([" + ", ".join(
    f"CASE WHEN coalesce({holds}, false) THEN NULL ELSE '{name}' END" for name, holds in rules.items()) + "], lambda r: r IS NOT NULL)"
QUARANTINE_INVALID_ROWS_SQL = f"""WITH {_PO}, {_PE}, judged AS (
  SELECT 'raw_orders' AS table_name, order_id AS record_id, {_broken({
      "UNPARSEABLE_DATE": "order_date IS NOT NULL", "INVALID_AMOUNT": "total_amount > 0",
      "UNKNOWN_STATUS": f"{norm('order_status')} IN ('PENDING', 'PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')"})} AS reasons
  FROM parsed_orders
  UNION ALL SELECT 'raw_inventory', inventory_id, {_broken({
      "MISSING_PRODUCT": "product_id IS NOT NULL", "INVALID_STOCK": "stock_quantity >= 0", "INVALID_REORDER_LEVEL": "reorder_level >= 0"})}
  FROM raw_inventory
  UNION ALL SELECT 'raw_events', event_id, {_broken({
      "MISSING_EVENT_ID": "event_id IS NOT NULL", "MISSING_ORDER_ID": "order_id IS NOT NULL",
      "UNPARSEABLE_TIMESTAMP": "event_timestamp IS NOT NULL", "UNKNOWN_STATUS": f"{norm('event_status')} IN ('SUCCESS', 'FAILED')"})}
  FROM parsed_events)
SELECT * FROM judged WHERE len(reasons) > 0"""
