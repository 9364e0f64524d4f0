"""Incremental jobs: apply a batch of change feeds to the staging and curated layers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.operators import demand, staging, star
from retailflow.operators import incremental as inc
from retailflow.operators.audits import row_counts
from retailflow.operators.changes import change_feed as net_changes
from retailflow.functions.events import event_key
from retailflow.operators.changes import KeySet, changed_keys, merge_raw, winning_changes, winning_inserts
from retailflow.plans.common import (
    STG_CUSTOMERS_CTE, STG_EVENTS_CTE, STG_INVENTORY_CTE, STG_ORDERS_CTE, STG_SHIPMENTS_CTE, Raw)
from retailflow.plans.curated import STAR_CTES, Star, StoredOnUse, write_curated
from retailflow.sources import schemas
from retailflow.sources.layout import (
    FILES_PER_PART, KEY_PARTS, by_part, in_parts, is_parted, key_parts_for, part_folder, part_names, part_of, write_layer_table, written_parts)
from retailflow.sources.tables import is_missing, conform, materialize, read_table, scratch_root, table_path, write_table

STAGING_TABLES = ("stg_customers", "stg_orders", "stg_products", "stg_shipments", "stg_inventory",
                  "stg_events", "stg_order_items")
CURATED_TABLES = ("dim_customer", "dim_date", "dim_product", "dim_warehouse", "fact_order")


def read_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    raw = Raw(spark, root)
    return {feed: getattr(raw, feed) for feed in schemas.FEEDS}


class Snapshot:
    """One version of the staging and curated tables.

    Tables a version rewrites live under its own root; tables it leaves
    unchanged are inherited from the previous version.  Tables stored in parts
    (see ``sources.layout``) are tracked per part, so a version can rewrite some
    parts of a table and inherit the rest.  A small manifest (one row per
    table or part: its folder) records where everything lives; a version is
    complete once its manifest is written.
    """

    MANIFEST_SCHEMA = "table_name string, folder string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._where: dict[str, str] | None = None

    def _locations(self) -> dict[str, str]:
        if self._where is None:
            try:
                rows = self.spark.read.schema(self.MANIFEST_SCHEMA).parquet(f"{self.root}/_manifest").collect()
            except AnalysisException as error:
                if not is_missing(error):
                    raise
                rows = []  # a version that is being created
            self._where = {r.table_name: r.folder for r in rows}
        return self._where

    @property
    def key_parts(self) -> int:
        """Parts of tables stored by key, chosen by the full load for the size of its tables."""
        return int(self._locations().get(KEY_PARTS_USED, KEY_PARTS))

    def use_key_parts(self, number: int) -> None:
        self._locations()[KEY_PARTS_USED] = str(number)

    def parts_touched(self, name: str, *frames: DataFrame) -> set[str]:
        """Parts of a table that hold any of the given rows (as few as months or key parts)."""
        part = part_of(name, self.key_parts).alias("_part")
        union = frames[0].select(part)
        for df in frames[1:]:
            union = union.unionByName(df.select(part))
        return set(part_names(union))

    def folder(self, layer: str, name: str) -> str:
        return self._locations().get(f"{layer}/{name}", f"{self.root}/{layer}")

    def parts(self, layer: str, name: str) -> dict[str, str]:
        """Part (folder name) -> folder, for a table tracked by part."""
        prefix = f"{layer}/{name}@"
        return {k[len(prefix):]: v for k, v in self._locations().items() if k.startswith(prefix)}

    def table(self, layer: str, name: str, parts=None) -> DataFrame:
        """A table, or only the given parts of it (read from their folders alone)."""
        schema = schema_of(layer, name)
        tracked = self.parts(layer, name) if is_parted(name) else {}
        if not tracked:
            whole = read_table(self.spark, self.folder(layer, name), name, schema).select(*schema.fieldNames())
            return whole if parts is None else whole.where(in_parts(name, parts, self.key_parts))
        chosen = [f for p, f in tracked.items() if parts is None or p in parts]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*chosen)

    def stg(self, name: str, parts=None) -> DataFrame:
        return self.table("stg", name, parts)

    def cur(self, name: str, parts=None) -> DataFrame:
        return self.table("curated", name, parts)

    def fact(self, parts=None) -> DataFrame:
        return self.table("curated", FACT, parts)

    def sums(self, name: str, parts=None) -> DataFrame:
        return self.table("sums", name, parts)

    def product_demand(self) -> DataFrame:
        """Ordered quantity, lines and last order date per product and warehouse, from the daily sums."""
        return demand.product_demand(self.sums("daily_demand"), star.CALENDAR_START, star.CALENDAR_DAYS)

    def next_fact_key(self) -> int:
        """The first fact key that no version up to this one has used."""
        return int(self._locations()[NEXT_FACT_KEY])

    def use_fact_keys(self, prev: "Snapshot", count: int) -> None:
        self._locations()[NEXT_FACT_KEY] = str(prev.next_fact_key() + count)

    def first_warehouses(self) -> DataFrame:
        """The warehouse dimension of the full load that this version descends from."""
        return read_table(self.spark, self._locations()[FIRST_WAREHOUSES], "dim_warehouse")

    def _store(self, layer: str, name: str, df: DataFrame, regroup: bool = True) -> DataFrame:
        if layer == "stg":
            return write_layer_table(conform(df, schemas.STG[name], schemas.STG_WIDTHS[name], name),
                                     f"{self.root}/stg", name, schemas.STG[name], self.key_parts, regroup)
        if layer in ("applied", "sums"):
            return write_layer_table(df, f"{self.root}/{layer}", name, schema_of(layer, name), self.key_parts, regroup)
        return write_curated(df, f"{self.root}/curated", name, regroup)

    def placed(self, name: str):
        """Brings a table's new rows together by part; rows kept from stored parts need no such step."""
        return lambda new: by_part(new, name, self.key_parts)

    def _track(self, layer: str, name: str, inherited: dict[str, str]) -> None:
        where = self._locations()
        for key in [k for k in where if k.startswith(f"{layer}/{name}@") or k == f"{layer}/{name}"]:
            del where[key]
        if not is_parted(name):
            where[f"{layer}/{name}"] = f"{self.root}/{layer}"
            return
        where.update({f"{layer}/{name}@{m}": f for m, f in inherited.items()})
        for part in written_parts(self.spark, f"{self.root}/{layer}", name):
            where[f"{layer}/{name}@{part}"] = part_folder(f"{self.root}/{layer}", name, part)

    def put(self, layer: str, name: str, df: DataFrame, regroup: bool = True) -> DataFrame:
        """Write a whole table into this version."""
        self._store(layer, name, df, regroup)
        self._track(layer, name, {})
        return self.table(layer, name)

    def put_parts(self, layer: str, name: str, df: DataFrame, prev: "Snapshot", parts, placed: bool = False) -> DataFrame:
        """Write the given parts of a table; inherit its other parts from ``prev``.

        ``placed`` tells that the rows need no regrouping: new ones are placed
        already, or come from few large stored files.  Once batches have left a part in many files, all rows are regrouped.
        """
        many = placed and len(prev.table(layer, name, parts).inputFiles()) > FILES_PER_PART * len(parts)
        self._store(layer, name, df, regroup=many or not placed)
        self._track(layer, name, {p: f for p, f in prev.parts(layer, name).items() if p not in parts})
        return self.table(layer, name)

    def put_stg(self, name: str, df: DataFrame) -> DataFrame:
        return self.put("stg", name, df)

    def put_cur(self, name: str, df: DataFrame) -> DataFrame:
        return self.put("curated", name, df)

    def record(self) -> None:
        """Track every table written whole under this root (after a full load)."""
        for name in schemas.STG:
            self._track("stg", name, {})
        for name in schemas.CURATED:
            self._track("curated", name, {})
        for feed in schemas.FEEDS:
            self._track("applied", feed, {})
        self._locations()[FIRST_WAREHOUSES] = f"{self.root}/curated"
        self.put("sums", "warehouse_uses", inc.warehouse_uses(self.stg("stg_shipments"), self.stg("stg_inventory")))
        self.put("sums", "daily_demand", demand.daily_demand_of_fact(self.fact(), self.cur("dim_product"),
                                                                     self.cur("dim_warehouse")), regroup=False)
        top = self.fact().agg(F.max("fact_order_key")).first()[0]
        self._locations()[NEXT_FACT_KEY] = str((top or 0) + 1)

    def inherit(self, layer: str, name: str, prev: "Snapshot") -> DataFrame:
        """Keep the previous version's table without copying it."""
        where = self._locations()
        if is_parted(name) and prev.parts(layer, name):
            where.update({f"{layer}/{name}@{m}": f for m, f in prev.parts(layer, name).items()})
        else:
            where[f"{layer}/{name}"] = prev.folder(layer, name)
        return self.table(layer, name)

    def descend(self, prev: "Snapshot") -> None:
        """Remember the full load behind ``prev`` and store tables in the same parts."""
        self.use_key_parts(prev.key_parts)
        self._locations()[FIRST_WAREHOUSES] = prev._locations()[FIRST_WAREHOUSES]

    def commit(self) -> None:
        """Write the manifest; a version is complete once its manifest exists."""
        rows = sorted(self._locations().items())
        self.spark.createDataFrame(rows, self.MANIFEST_SCHEMA).write.mode("overwrite").parquet(
            f"{self.root}/_manifest")


FACT = "fact_order"
FIRST_WAREHOUSES = "first/dim_warehouse"
# The manifest holds numbers here instead of folders.
NEXT_FACT_KEY, KEY_PARTS_USED = "next/fact_order_key", "number/key_parts"

# Last applied change per key and feed: its sequence number and whether it was an INSERT.
APPLIED_SCHEMA = T.StructType([T.StructField("_key", T.StringType()), T.StructField("_seq", T.LongType()),
                               T.StructField("_ins", T.BooleanType())])


def schema_of(layer: str, name: str) -> T.StructType:
    if layer == "applied":
        return APPLIED_SCHEMA
    return {"stg": schemas.STG, "curated": schemas.CURATED, "sums": schemas.SUMS}[layer][name]


def fresh_changes(prev: Snapshot, nxt: Snapshot, feed: str, changes: DataFrame) -> DataFrame:
    """The batch's winning changes that beat what was applied before, recording the new state.

    Change files need not arrive in sequence order, so a change is applied
    only when it wins against the last change applied to its key.  Applying
    the winners again is harmless, so replaying a batch changes nothing.
    """
    won = materialize(winning_changes(changes, inc.feed_key(feed)))
    parts = prev.parts_touched(feed, won)
    before = prev.table("applied", feed, parts)
    joined = won.join(before.withColumnRenamed("_key", "_k0"), won["_key"] == F.col("_k0"), "left")
    newer = F.col("_k0").isNull() | (F.struct(F.col("cdc_seq"), F.col("cdc_action") == "INSERT")
                                     >= F.struct(F.col("_seq"), F.col("_ins")))
    fresh = materialize(joined.where(newer).select(*won.columns))
    state = (before.join(fresh.select("_key"), "_key", "left_anti")
             .unionByName(fresh.select("_key", F.col("cdc_seq").alias("_seq"),
                                       (F.col("cdc_action") == "INSERT").alias("_ins"))))
    nxt.put_parts("applied", feed, state, prev, parts)
    return fresh.drop("_key")


def full_load(spark: SparkSession, root: str, snapshot_root: str) -> Snapshot:
    """Write a complete staging and curated snapshot from the raw tables under ``root``."""
    from retailflow.plans.curated import write_star_schema
    from retailflow.plans.staging import write_staging_layer
    snap = Snapshot(spark, snapshot_root)
    snap.use_key_parts(key_parts_for(Raw(spark, root).orders.count()))
    stg = write_staging_layer(spark, root, f"{snapshot_root}/stg", snap.key_parts)
    write_star_schema(spark, stg, f"{snapshot_root}/curated")
    for feed in schemas.FEEDS:
        write_layer_table(spark.createDataFrame([], APPLIED_SCHEMA), f"{snapshot_root}/applied", feed, APPLIED_SCHEMA,
                          snap.key_parts)
    snap.record()
    snap.commit()
    return snap


def apply_changes_to_snapshot(spark: SparkSession, prev: Snapshot, feeds: dict[str, DataFrame],
                              out_root: str, customer_snapshot: DataFrame | None = None) -> Snapshot:
    """Apply one batch of the four change feeds to a snapshot, writing the next one.

    Orders merge before shipments, which are flagged against the merged
    orders; changed order and product ids are recorded; dimensions are
    upserted (never deleting rows) before the fact rows of changed orders are
    replaced.  Changed tables are written under ``out_root``, which the batch
    never reads, so a retried batch rewrites the same result; tables no feed
    can change are inherited.  A new staged customer snapshot, when given, is
    upserted into the customer dimension.
    """
    nxt = Snapshot(spark, out_root)
    nxt.descend(prev)
    named_orders = inc.changed_order_ids(feeds["order_changes"], feeds["shipment_changes"], feeds["event_changes"])
    named_products = inc.changed_product_ids(feeds["inventory_changes"])
    feeds = {feed: fresh_changes(prev, nxt, feed, rows) for feed, rows in feeds.items()}
    order_keys = KeySet.of(changed_keys(feeds["order_changes"], F.col("order_id")))
    ship_keys = KeySet.of(changed_keys(feeds["shipment_changes"], F.col("shipment_id")))
    event_keys = KeySet.of(changed_keys(feeds["event_changes"], event_key("raw")))

    # Orders: only the months holding a changed order's old or new rows are rewritten.
    new_orders = staging.stage_orders(winning_inserts(feeds["order_changes"], F.col("order_id")))
    o_parts = prev.parts_touched("stg_orders", order_keys.semi(prev.stg("stg_orders"), "order_id"), new_orders)
    orders = nxt.put_parts("stg", "stg_orders", inc.merge_orders(
        prev.stg("stg_orders", o_parts), feeds["order_changes"], nxt.placed("stg_orders")), prev, o_parts, placed=True)
    # Shipments: months of changed shipments, of shipments of changed orders, and of new rows.
    prev_ships = prev.stg("stg_shipments")
    touched = ship_keys.semi(prev_ships, "shipment_id").unionByName(order_keys.semi(prev_ships, "order_id"))
    new_ships = staging.parse_shipments(winning_inserts(feeds["shipment_changes"], F.col("shipment_id")))
    s_parts = prev.parts_touched("stg_shipments", touched, new_ships)
    shipments = nxt.put_parts("stg", "stg_shipments", inc.merge_shipments(
        prev.stg("stg_shipments", s_parts), feeds["shipment_changes"], orders, order_keys, nxt.placed("stg_shipments")),
        prev, s_parts, placed=True)
    # Inventory and order lines are stored by a hash of their key, which tells the parts to rewrite.
    i_parts = prev.parts_touched("stg_inventory", feeds["inventory_changes"])
    inventory = nxt.put_parts("stg", "stg_inventory", inc.merge_inventory(
        prev.stg("stg_inventory", i_parts), feeds["inventory_changes"], nxt.placed("stg_inventory")), prev, i_parts, placed=True)
    new_events = staging.stage_events(winning_inserts(feeds["event_changes"], event_key("raw")))
    e_parts = prev.parts_touched("stg_events", event_keys.semi(prev.stg("stg_events"), "event_id"), new_events)
    events = nxt.put_parts("stg", "stg_events", inc.merge_events(
        prev.stg("stg_events", e_parts), feeds["event_changes"], nxt.placed("stg_events")), prev, e_parts, placed=True)
    changed_orders = write_table(named_orders, f"{out_root}/keys", "changed_orders")
    changed_products = write_table(named_products, f"{out_root}/keys", "changed_products")
    products = nxt.inherit("stg", "stg_products", prev)
    if customer_snapshot is None:
        customers = nxt.inherit("stg", "stg_customers", prev)
    else:
        customers = nxt.put_stg("stg_customers", customer_snapshot)
    order_set = KeySet.of(inc.affected_order_ids(
        changed_orders, prev.stg("stg_shipments"), ship_keys, prev.stg("stg_events"),
        event_keys).select(F.col("order_id").alias("_key")))
    product_set = KeySet.of(inc.affected_product_ids(changed_products, prev.stg("stg_inventory"),
                                                     feeds["inventory_changes"]).select(F.col("product_id").alias("_key")))
    # Order lines of changed orders are derived again; the others are unchanged.
    l_parts = prev.parts_touched("stg_order_items", order_set.keys.withColumnRenamed("_key", "order_id"))
    kept_lines = order_set.anti(prev.stg("stg_order_items", l_parts), "order_id")
    new_lines = materialize(staging.stage_order_items(order_set.semi(orders, "order_id"), products))
    nxt.put_parts("stg", "stg_order_items", kept_lines.unionByName(new_lines), prev, l_parts, placed=True)

    if customer_snapshot is None:
        dim_customer = nxt.inherit("curated", "dim_customer", prev)
    else:
        dim_customer = nxt.put_cur("dim_customer", inc.upsert_dim_customer(prev.cur("dim_customer"), customers))
    nxt.inherit("curated", "dim_date", prev)
    dim_product = nxt.put_cur("dim_product", inc.upsert_dim_product(prev.cur("dim_product"), products, inventory,
                                                                    product_set))
    # Warehouses: rows with changed keys are taken off the counts and the new ones added.
    stock_keys = KeySet.of(changed_keys(feeds["inventory_changes"], F.col("inventory_id")))
    new_stock = staging.stage_inventory(winning_inserts(feeds["inventory_changes"], F.col("inventory_id")))
    uses = nxt.put("sums", "warehouse_uses", inc.recount_uses(
        prev.sums("warehouse_uses"),
        inc.warehouse_uses(ship_keys.semi(prev.stg("stg_shipments", s_parts), "shipment_id"),
                           stock_keys.semi(prev.stg("stg_inventory", i_parts), "inventory_id")),
        inc.warehouse_uses(new_ships, new_stock)))
    dim_warehouse = nxt.put_cur("dim_warehouse", inc.upsert_warehouse_ids(
        prev.cur("dim_warehouse"), uses.select("warehouse_id"), prev.first_warehouses()))
    # Fact: only the months that hold a changed order's old or new rows are rewritten.
    rebuilt = materialize(inc.rebuilt_fact_rows(order_set, orders, shipments, events, products, dim_product,
                                                dim_customer, dim_warehouse, prev.next_fact_key(), new_lines))
    nxt.use_fact_keys(prev, rebuilt.count())
    f_parts = prev.parts_touched(FACT, order_set.semi(prev.fact(), "order_id"), rebuilt)
    kept = order_set.anti(prev.fact(f_parts), "order_id")
    nxt.put_parts("curated", FACT, kept.unionByName(rebuilt), prev, f_parts, placed=True)
    # Demand: the sums of the replaced fact rows go, those of the rebuilt ones come.
    removed = materialize(demand.daily_demand_of_fact(order_set.semi(prev.fact(f_parts), "order_id"),
                                                      prev.cur("dim_product"), prev.cur("dim_warehouse")))
    added = materialize(demand.daily_demand_of_fact(rebuilt, dim_product, dim_warehouse))
    d_parts = prev.parts_touched("daily_demand", removed, added)
    nxt.put_parts("sums", "daily_demand", demand.replace_sums(prev.sums("daily_demand", d_parts), removed, added),
                  prev, d_parts, placed=True)
    nxt.commit()
    return nxt


def _refreshed_counts(snap: Snapshot) -> DataFrame:
    return row_counts({"stg_orders": snap.stg("stg_orders"), "stg_shipments": snap.stg("stg_shipments"),
                       "stg_inventory": snap.stg("stg_inventory"), "stg_events": snap.stg("stg_events"),
                       "fact_order": snap.cur("fact_order")})


def apply_change_batch(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Full load of the raw tables, then one batch of all four change feeds; refreshed row counts."""
    work_root = work_root or scratch_root(spark, "incremental")
    base = full_load(spark, root, f"{work_root}/v0")
    nxt = apply_changes_to_snapshot(spark, base, read_feeds(spark, root), f"{work_root}/v1")
    return _refreshed_counts(nxt)


def refresh_product_demand(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Product demand after one batch of changes, renewed by adding and subtracting the changed orders' lines."""
    work_root = work_root or scratch_root(spark, "incremental")
    base = full_load(spark, root, f"{work_root}/v0")
    return apply_changes_to_snapshot(spark, base, read_feeds(spark, root), f"{work_root}/v1").product_demand()


# ---- single-table jobs ---------------------------------------------------

def change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Net row changes between raw orders and raw orders after the order change feed."""
    raw = Raw(spark, root)
    new = merge_raw(raw.orders, raw.order_changes, F.col("order_id"))
    return net_changes(raw.orders, new, "order_id")


def _merged_staging(spark: SparkSession, root: str, before: dict[str, DataFrame] | None = None
                    ) -> dict[str, DataFrame]:
    """Staging after one batch of all change feeds; each table is stored on first use.

    ``before`` is the staging the changes apply to (a full load of the raw
    tables when not given).  Shipments are merged against the merged orders.
    """
    raw = Raw(spark, root)
    before = before if before is not None else Star.from_raw(spark, root).stg

    def shipments(merged):
        order_keys = KeySet.of(changed_keys(raw.order_changes, F.col("order_id")))
        return inc.merge_shipments(before["stg_shipments"], raw.shipment_changes, merged["stg_orders"], order_keys)

    return StoredOnUse({
        "stg_orders": lambda merged: inc.merge_orders(before["stg_orders"], raw.order_changes),
        "stg_shipments": shipments,
        "stg_inventory": lambda merged: inc.merge_inventory(before["stg_inventory"], raw.inventory_changes),
        "stg_events": lambda merged: inc.merge_events(before["stg_events"], raw.event_changes),
    })


def _merged_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    out = scratch_root(spark, "merge")
    table = _merged_staging(spark, root)[name]
    shaped = conform(table, schemas.STG[name], schemas.STG_WIDTHS[name], name)
    return write_table(shaped, out, name)


def merge_orders(spark: SparkSession, root: str) -> DataFrame:
    return _merged_table(spark, root, "stg_orders")


def merge_shipments(spark: SparkSession, root: str) -> DataFrame:
    return _merged_table(spark, root, "stg_shipments")


def merge_inventory(spark: SparkSession, root: str) -> DataFrame:
    return _merged_table(spark, root, "stg_inventory")


def merge_events(spark: SparkSession, root: str) -> DataFrame:
    return _merged_table(spark, root, "stg_events")


def changed_orders(spark: SparkSession, root: str) -> DataFrame:
    raw = Raw(spark, root)
    return inc.changed_order_ids(raw.order_changes, raw.shipment_changes, raw.event_changes)


def changed_products(spark: SparkSession, root: str) -> DataFrame:
    return inc.changed_product_ids(Raw(spark, root).inventory_changes)


def upsert_dim_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse dimension before the changes, upserted with merged shipments and inventory."""
    built = Star.from_raw(spark, root)
    merged = _merged_staging(spark, root, built.stg)
    out = inc.upsert_dim_warehouse(built.dim_warehouse, merged["stg_shipments"], merged["stg_inventory"])
    return write_curated(out, scratch_root(spark, "curated"), "dim_warehouse")


def upsert_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension before the changes, with the newest staged version of every changed customer upserted.

    Deleted customers stay, since facts refer to them.
    """
    changes = read_table(spark, root, "customer_changes", schemas.CUSTOMER_CHANGES)
    newest = staging.stage_customers(winning_inserts(changes, F.col("customer_id")))
    out = inc.upsert_dim_customer(Star.from_raw(spark, root).dim_customer, newest)
    return write_curated(out, scratch_root(spark, "curated"), "dim_customer")


def upsert_dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension before the changes, with stock recomputed from merged inventory."""
    raw = Raw(spark, root)
    built = Star.from_raw(spark, root)
    before = built.dim_product
    merged = _merged_staging(spark, root, built.stg)
    named = inc.changed_product_ids(raw.inventory_changes)
    changed = KeySet.of(inc.affected_product_ids(named, built.stg["stg_inventory"],
                                                 raw.inventory_changes).select(F.col("product_id").alias("_key")))
    out = inc.upsert_dim_product(before, built.stg["stg_products"], merged["stg_inventory"], changed)
    return write_curated(out, scratch_root(spark, "curated"), "dim_product")


def refresh_fact(spark: SparkSession, root: str) -> DataFrame:
    """Fact built from the raw tables, with changed orders' rows rebuilt from merged staging."""
    raw = Raw(spark, root)
    before = Star.from_raw(spark, root)
    fact = before.fact_order
    merged = _merged_staging(spark, root, before.stg)
    old = before.stg
    affected = inc.affected_order_ids(
        changed_orders(spark, root), old["stg_shipments"], KeySet.of(changed_keys(raw.shipment_changes, F.col("shipment_id"))),
        old["stg_events"], KeySet.of(changed_keys(raw.event_changes, event_key("raw"))))
    order_set = KeySet.of(affected.select(F.col("order_id").alias("_key")))
    products = before.stg["stg_products"]
    dim_warehouse = inc.upsert_dim_warehouse(before.dim_warehouse, merged["stg_shipments"], merged["stg_inventory"])
    out = inc.refresh_fact(fact, order_set, merged["stg_orders"], merged["stg_shipments"], merged["stg_events"],
                           products, before.dim_product, before.dim_customer, dim_warehouse)
    stored = write_curated(out, scratch_root(spark, "curated"), "fact_order", regroup=False)
    return stored.select(*schemas.FACT_NATURAL_COLUMNS)


# ---- reference SQL -------------------------------------------------------

def _winners(feed: str, key_expr: str, cols: list[str]) -> str:
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in cols)
    return f"""{feed}_keyed AS (SELECT DISTINCT *, {key_expr} AS k FROM {feed}),
{feed}_won AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY cdc_seq DESC, (cdc_action = 'INSERT') DESC, {ties}) AS rn
  FROM {feed}_keyed WHERE k IS NOT NULL) WHERE rn = 1)"""


def _merged(raw: str, feed: str, key_raw: str, key_feed: str, cols: list[str]) -> str:
    col_list = ", ".join(cols)
    return f"""{_winners(feed, key_feed, cols + ['cdc_action', 'cdc_is_update', 'cdc_seq'])},
m_{raw} AS (
  SELECT {col_list} FROM {raw} r WHERE NOT EXISTS (SELECT 1 FROM {feed}_keyed c WHERE c.k = {key_raw})
  UNION ALL SELECT {col_list} FROM {feed}_won WHERE cdc_action = 'INSERT')"""


_EVENT_KEY = "CASE WHEN json_valid(raw) THEN json_extract_string(raw, '$.event_id') END"
MERGED_RAW_CTES = ",\n".join([
    _merged("raw_orders", "order_changes", "r.order_id", "order_id",
            [f.name for f in schemas.RAW["raw_orders"].fields]),
    _merged("raw_shipments", "shipment_changes", "r.shipment_id", "shipment_id",
            [f.name for f in schemas.RAW["raw_shipments"].fields]),
    _merged("raw_inventory", "inventory_changes", "r.inventory_id", "inventory_id",
            [f.name for f in schemas.RAW["raw_inventory"].fields]),
    _merged("raw_events", "event_changes", _EVENT_KEY.replace("raw)", "r.raw)").replace("(raw,", "(r.raw,"),
            _EVENT_KEY, ["raw"]),
])


def _on_merged(sql: str) -> str:
    for t in ("raw_orders", "raw_shipments", "raw_inventory", "raw_events"):
        sql = sql.replace(f"FROM {t}\n", f"FROM m_{t}\n").replace(f"FROM {t})", f"FROM m_{t})")
    return sql


MERGE_ORDERS_SQL = f"WITH {MERGED_RAW_CTES}, {_on_merged(STG_ORDERS_CTE)} SELECT * FROM stg_orders"
MERGE_SHIPMENTS_SQL = (f"WITH {MERGED_RAW_CTES}, {_on_merged(STG_ORDERS_CTE)}, {_on_merged(STG_SHIPMENTS_CTE)} "
                       "SELECT * FROM stg_shipments")
MERGE_INVENTORY_SQL = f"WITH {MERGED_RAW_CTES}, {_on_merged(STG_INVENTORY_CTE)} SELECT * FROM stg_inventory"
MERGE_EVENTS_SQL = f"WITH {MERGED_RAW_CTES}, {_on_merged(STG_EVENTS_CTE)} SELECT * FROM stg_events"
REFRESH_FACT_SQL = f"""WITH {MERGED_RAW_CTES}, {_on_merged(STAR_CTES)}
SELECT order_item_id, order_id, order_status, payment_method, channel, shipment_status, quantity, unit_price,
       line_total, order_total, fulfillment_days, is_fulfilled, is_valid_shipment, shipment_dq_reason,
       latest_event_type, latest_event_status FROM fact"""
REFRESH_PRODUCT_DEMAND_SQL = f"WITH {MERGED_RAW_CTES}, {_on_merged(STAR_CTES)} SELECT * FROM product_demand"
CHANGED_ORDERS_SQL = f"""SELECT DISTINCT order_id FROM (
  SELECT order_id FROM order_changes UNION ALL SELECT order_id FROM shipment_changes
  UNION ALL SELECT CASE WHEN json_valid(raw) THEN json_extract_string(raw, '$.order_id') END FROM event_changes)
WHERE order_id IS NOT NULL"""
CHANGED_PRODUCTS_SQL = "SELECT DISTINCT product_id FROM inventory_changes WHERE product_id IS NOT NULL"
_ORDER_COLS = ", ".join(f.name for f in schemas.RAW["raw_orders"].fields)
CHANGE_FEED_SQL = f"""WITH {MERGED_RAW_CTES},
counted AS (
  SELECT {_ORDER_COLS}, sum(o) AS so, sum(n) AS sn FROM (
    SELECT *, 1 AS o, 0 AS n FROM raw_orders UNION ALL SELECT *, 0, 1 FROM m_raw_orders) GROUP BY ALL),
rows_out AS (
  SELECT {_ORDER_COLS}, CASE WHEN sn > so THEN 'INSERT' ELSE 'DELETE' END AS cdc_action
  FROM counted, LATERAL (SELECT unnest(range(abs(sn - so)::BIGINT))) WHERE sn <> so),
per_key AS (
  SELECT order_id, bool_or(cdc_action = 'DELETE') AND bool_or(cdc_action = 'INSERT') AS upd
  FROM rows_out GROUP BY order_id)
SELECT r.*, p.upd AS cdc_is_update FROM rows_out r JOIN per_key p ON r.order_id IS NOT DISTINCT FROM p.order_id"""
# Every stored customer row with the newest version of its id, if that changed, and changed ids that are new.
UPSERT_DIM_CUSTOMER_ROWS_SQL = f"""WITH {STG_CUSTOMERS_CTE},
{_winners("customer_changes", "customer_id", [f.name for f in schemas.CUSTOMER_CHANGES.fields])},
{STG_CUSTOMERS_CTE.replace("stg_customers AS", "newest AS").replace("raw_customers", "customer_changes_won WHERE cdc_action = 'INSERT'")}
SELECT * FROM stg_customers s WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.customer_id = s.customer_id)
UNION ALL SELECT n.* FROM newest n JOIN stg_customers s ON n.customer_id = s.customer_id
UNION ALL SELECT * FROM newest n WHERE NOT EXISTS (SELECT 1 FROM stg_customers s WHERE n.customer_id = s.customer_id)"""
UPSERT_DIM_WAREHOUSE_ROWS_SQL = f"""WITH {MERGED_RAW_CTES}, {STAR_CTES}
SELECT warehouse_id,
       CASE warehouse_id WHEN 'W1' THEN 'North Hub' WHEN 'W2' THEN 'South Hub' WHEN 'W3' THEN 'East Hub'
            ELSE 'Unknown' END AS warehouse_name,
       CASE warehouse_id WHEN 'W1' THEN 'NORTH' WHEN 'W2' THEN 'SOUTH' WHEN 'W3' THEN 'EAST'
            ELSE 'UNKNOWN' END AS region
FROM (SELECT warehouse_id FROM dim_warehouse
      UNION SELECT warehouse_id FROM m_raw_shipments
      UNION SELECT warehouse_id FROM m_raw_inventory
            WHERE product_id IS NOT NULL AND stock_quantity >= 0 AND reorder_level >= 0)"""
APPLY_CHANGE_BATCH_SQL = f"""WITH {MERGED_RAW_CTES}, {_on_merged(STAR_CTES)}
SELECT 'stg_orders' AS table_name, (SELECT count(*) FROM stg_orders) AS row_count
UNION ALL SELECT 'stg_shipments', (SELECT count(*) FROM stg_shipments)
UNION ALL SELECT 'stg_inventory', (SELECT count(*) FROM stg_inventory)
UNION ALL SELECT 'stg_events', (SELECT count(*) FROM stg_events)
UNION ALL SELECT 'fact_order', (SELECT count(*) FROM fact)"""
