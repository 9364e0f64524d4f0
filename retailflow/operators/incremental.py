"""Incremental refresh of staging and curated tables from change feeds.

Each function computes a table's next version from its current version and
one batch of changes, touching only the keys the batch names where it can.
The versions are written to new folders by the caller, never over the table
being read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.events import event_document, event_key
from retailflow.functions.text import normalise
from retailflow.operators import staging, star
from retailflow.operators.changes import KeySet, apply_changes, changed_keys, winning_inserts
from retailflow.operators.keys import next_key_start, number_rows

# Key of each change feed (events carry theirs in the JSON document).
FEED_KEYS = {"order_changes": "order_id", "shipment_changes": "shipment_id",
             "inventory_changes": "inventory_id", "event_changes": "event_id"}


def feed_key(feed: str):
    """Key expression of a feed's rows."""
    return event_key("raw") if feed == "event_changes" else F.col(FEED_KEYS[feed])


def changed_order_ids(order_changes: DataFrame, shipment_changes: DataFrame, event_changes: DataFrame) -> DataFrame:
    """Order ids whose fact rows must be rebuilt: every order id named by any change row.

    Both halves of an update count, before deduplication or validation, so a
    shipment or event moved between orders refreshes both orders.
    """
    ids = (order_changes.select("order_id")
           .unionByName(shipment_changes.select("order_id"))
           .unionByName(event_changes.select(event_document("raw").getField("order_id").alias("order_id"))))
    return ids.where(F.col("order_id").isNotNull()).distinct()


def changed_product_ids(inventory_changes: DataFrame) -> DataFrame:
    """Product ids named by any inventory change row."""
    return inventory_changes.select("product_id").where(F.col("product_id").isNotNull()).distinct()


def affected_order_ids(named_orders: DataFrame, stg_shipments: DataFrame, changed_shipments: KeySet,
                       stg_events: DataFrame, changed_events: KeySet) -> DataFrame:
    """Order ids whose fact rows a batch can change.

    Only the key of a DELETE row is meaningful, so the order a changed
    shipment or event belonged to is read from the currently staged row with
    that key, and added to the order ids the change rows name.
    """
    old_ship_orders = changed_shipments.semi(stg_shipments.select("shipment_id", "order_id"), "shipment_id").select("order_id")
    old_event_orders = changed_events.semi(stg_events.select("event_id", "order_id"), "event_id").select("order_id")
    ids = named_orders.select("order_id").unionByName(old_ship_orders).unionByName(old_event_orders)
    return ids.where(F.col("order_id").isNotNull()).distinct()


def affected_product_ids(named_products: DataFrame, stg_inventory: DataFrame,
                         inventory_changes: DataFrame) -> DataFrame:
    """Product ids whose stock totals a batch can change: named ones plus those of changed stored rows."""
    keys = KeySet.of(changed_keys(inventory_changes, F.col("inventory_id")))
    old = keys.semi(stg_inventory, "inventory_id").select("product_id")
    ids = named_products.select("product_id").unionByName(old)
    return ids.where(F.col("product_id").isNotNull()).distinct()


# How a merge distributes its new rows; by default it leaves them where they are.
Place = Callable[[DataFrame], DataFrame]


def as_is(new: DataFrame) -> DataFrame:
    return new


def merge_orders(stg_orders: DataFrame, order_changes: DataFrame, place: Place = as_is) -> DataFrame:
    return apply_changes(stg_orders, order_changes, F.col("order_id"), "order_id", staging.stage_orders, place)


def merge_inventory(stg_inventory: DataFrame, inventory_changes: DataFrame, place: Place = as_is) -> DataFrame:
    return apply_changes(stg_inventory, inventory_changes, F.col("inventory_id"), "inventory_id",
                         staging.stage_inventory, place)


def merge_events(stg_events: DataFrame, event_changes: DataFrame, place: Place = as_is) -> DataFrame:
    return apply_changes(stg_events, event_changes, event_key("raw"), "event_id", staging.stage_events, place)


def merge_shipments(stg_shipments: DataFrame, shipment_changes: DataFrame, merged_orders: DataFrame,
                    changed_orders: KeySet, place: Place = as_is) -> DataFrame:
    """Apply shipment changes and re-flag every shipment whose order changed.

    ``changed_orders`` holds the order ids of the order change rows.  A
    shipment whose order did not change keeps its flag; changed and new
    shipments, and shipments of changed orders, are flagged again against the
    merged orders.
    """
    ship_keys = KeySet.of(changed_keys(shipment_changes, F.col("shipment_id")))
    kept = ship_keys.anti(stg_shipments, "shipment_id")
    stable = changed_orders.anti(kept, "order_id")
    parsed_cols = ["shipment_id", "order_id", "warehouse_id", "shipment_date", "delivery_date", "shipment_status"]
    refresh = changed_orders.semi(kept, "order_id").select(*parsed_cols)
    inserted = (staging.parse_shipments(winning_inserts(shipment_changes, F.col("shipment_id")))
                .withColumn("shipment_status", normalise("shipment_status")).select(*parsed_cols))
    to_flag = refresh.unionByName(inserted)
    flag_ids = KeySet.of(changed_keys(to_flag, F.col("order_id")))
    orders_needed = flag_ids.semi(merged_orders, "order_id")
    return stable.unionByName(place(staging.flag_shipments(to_flag, orders_needed)))


def warehouse_uses(*tables: DataFrame) -> DataFrame:
    """How many rows of the tables name each warehouse id; NULL is one id."""
    ids = tables[0].select("warehouse_id")
    for t in tables[1:]:
        ids = ids.unionByName(t.select("warehouse_id"))
    return ids.groupBy("warehouse_id").agg(F.count(F.lit(1)).alias("uses"))


def recount_uses(uses: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """Uses per warehouse id after some rows went and others came; unused ids disappear."""
    every = uses.unionByName(removed.select("warehouse_id", (-F.col("uses")).alias("uses"))).unionByName(added)
    return every.groupBy("warehouse_id").agg(F.sum("uses").alias("uses")).where("uses > 0")


def upsert_dim_warehouse(dim: DataFrame, stg_shipments: DataFrame, stg_inventory: DataFrame,
                         first: DataFrame | None = None) -> DataFrame:
    """Upsert the warehouse ids of whole shipment and inventory tables (see ``upsert_warehouse_ids``)."""
    return upsert_warehouse_ids(dim, star.warehouse_ids(stg_shipments, stg_inventory), first)


def upsert_warehouse_ids(dim: DataFrame, ids: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Type 1 upsert: existing ids keep their keys, new ids get keys above the maximum.

    Ids match null-safely, so a NULL warehouse id is one row however often the
    upsert runs.  Names and regions are derived from the id again.  No row is
    deleted, unless ``first`` names the dimension before any change: then ids
    in neither it nor ``ids`` go.  Such a warehouse came and went between
    batches, and one larger batch would never have seen it.
    """
    new_ids = ids.join(dim, ids["warehouse_id"].eqNullSafe(dim["warehouse_id"]), "left_anti")
    existing = _refresh_attributes(dim)
    if first is not None:
        lasting = ids.unionByName(first.select("warehouse_id")).withColumnRenamed("warehouse_id", "_id")
        existing = existing.join(lasting, existing["warehouse_id"].eqNullSafe(lasting["_id"]), "left_semi")
    added = number_rows(star.warehouse_attributes(new_ids), "dim_warehouse_key",
                        start=next_key_start(dim, "dim_warehouse_key"))
    cols = ["dim_warehouse_key", "warehouse_id", "warehouse_name", "region"]
    return existing.select(*cols).unionByName(added.select(*cols))


def _refresh_attributes(dim: DataFrame) -> DataFrame:
    """Existing warehouse rows with name and region derived from their id again."""
    name, region = star.warehouse_name_region(F.col("warehouse_id"))
    return dim.select("dim_warehouse_key", "warehouse_id", name.alias("warehouse_name"), region.alias("region"))


def upsert_dim_product(dim: DataFrame, stg_products: DataFrame, stg_inventory: DataFrame,
                       changed_products: KeySet | None = None) -> DataFrame:
    """Recompute stock totals and flags from the merged inventory; keep every key.

    With ``changed_products`` only those products are recomputed; the others
    cannot have changed.  Staged products whose id the dimension lacks are
    added with keys above the current maximum.
    """
    product_cols = [c for c in dim.columns if c not in star.STOCK_COLUMNS]
    if changed_products is None:
        stale, unchanged, inventory = dim, None, stg_inventory
    else:
        stale = changed_products.semi(dim, "product_id")
        unchanged = changed_products.anti(dim, "product_id")
        inventory = changed_products.semi(stg_inventory, "product_id")
    updated = star.attach_stock(stale.select(*product_cols), star.inventory_summary(inventory))
    known = dim.select(F.col("product_id").alias("_pid")).distinct()
    new_products = stg_products.join(known, stg_products["product_id"].eqNullSafe(known["_pid"]), "left_anti")
    added = number_rows(star.product_rows(new_products, stg_inventory), "dim_product_key",
                        start=next_key_start(dim, "dim_product_key"))
    parts = [updated.select(*dim.columns), added.select(*dim.columns)]
    if unchanged is not None:
        parts.insert(0, unchanged.select(*dim.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upsert_dim_customer(dim: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Type 1 upsert of a staged customer snapshot: overwrite, keep keys, add, never delete.

    The snapshot is reduced to one row per customer id (NULL one id, matched
    null-safely); every dimension row of a matched id takes that row's
    attributes, NULLs included.  Ids only in the snapshot get keys above the
    current maximum.
    """
    attrs = [c for c in snapshot.columns if c != "customer_id"]
    one = (snapshot.groupBy("customer_id")
           .agg(F.min(F.struct(*[F.col(c) for c in attrs])).alias("_s"))
           .select(F.col("customer_id").alias("_cid"), F.lit(True).alias("_hit"),
                   *[F.col(f"_s.{c}").alias(f"_new_{c}") for c in attrs]))
    matched = dim.join(one, dim["customer_id"].eqNullSafe(one["_cid"]), "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    taken = matched.select("dim_customer_key", "customer_id",
                           *[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in attrs])
    known = dim.select(F.col("customer_id").alias("_known")).distinct()
    fresh = (one.join(known, one["_cid"].eqNullSafe(known["_known"]), "left_anti")
             .select(F.col("_cid").alias("customer_id"), *[F.col(f"_new_{c}").alias(c) for c in attrs]))
    added = number_rows(fresh, "dim_customer_key", start=next_key_start(dim, "dim_customer_key"))
    return taken.select(*dim.columns).unionByName(added.select(*dim.columns))


def rebuilt_fact_rows(changed_orders: KeySet, orders: DataFrame, shipments: DataFrame, events: DataFrame,
                      stg_products: DataFrame, dim_product: DataFrame, dim_customer: DataFrame,
                      dim_warehouse: DataFrame, start, lines: DataFrame | None = None) -> DataFrame:
    """Fact rows of the changed orders, rebuilt from merged staging, keyed from ``start``.

    Order lines are derived again for changed orders, so new orders gain rows,
    deleted orders lose them and changed amounts are re-allocated.  A caller
    that has derived and stored these ``lines`` may give them.
    """
    orders_c = changed_orders.semi(orders, "order_id")
    if lines is None:
        lines = staging.stage_order_items(orders_c, stg_products)
    best = star.best_shipment(changed_orders.semi(shipments, "order_id"))
    latest = star.latest_event(changed_orders.semi(events, "order_id"), star.FACT_EVENT_COLUMNS)
    rows = star.fact_rows(lines, orders_c, dim_product, dim_customer, best,
                          dim_warehouse, latest)
    return number_rows(rows, "fact_order_key", start=start).select("fact_order_key", *rows.columns)


def refresh_fact(fact: DataFrame, changed_orders: KeySet, orders: DataFrame, shipments: DataFrame,
                 events: DataFrame, stg_products: DataFrame, dim_product: DataFrame, dim_customer: DataFrame,
                 dim_warehouse: DataFrame) -> DataFrame:
    """Replace the fact rows of changed orders with rows rebuilt from merged staging.

    Rebuilt rows take fact keys above the current maximum; rows of other
    orders stay as they are.
    """
    kept = changed_orders.anti(fact, "order_id")
    rebuilt = rebuilt_fact_rows(changed_orders, orders, shipments, events, stg_products, dim_product,
                                dim_customer, dim_warehouse, next_key_start(fact, "fact_order_key"))
    return kept.unionByName(rebuilt.select(*fact.columns))
