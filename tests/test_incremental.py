from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailflow.operators import changes, demand, star
from retailflow.operators import incremental as inc
from retailflow.plans import incremental as plans
from retailflow.plans.curated import Star
from retailflow.sources import layout, schemas
from tests.oracle import assert_same, duck, rows_of_spark
from tests.test_plans import plan_of


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["merge_orders", "merge_shipments", "merge_inventory", "merge_events",
                                  "changed_orders", "changed_products", "change_feed", "refresh_fact"])
def test_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(getattr(plans, name)(spark, folder), duck(folder), getattr(plans, name.upper() + "_SQL"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_upsert_dim_warehouse_keeps_keys(spark, request, which):
    folder = request.getfixturevalue(which)
    before = {r.warehouse_id: r.dim_warehouse_key for r in Star.from_raw(spark, folder).dim_warehouse.collect()}
    after = plans.upsert_dim_warehouse(spark, folder)
    assert_same(after.drop("dim_warehouse_key"), duck(folder), plans.UPSERT_DIM_WAREHOUSE_ROWS_SQL)
    rows = after.collect()
    keys = [r.dim_warehouse_key for r in rows]
    assert len(set(keys)) == len(keys)
    top = max(before.values())
    for r in rows:
        if r.warehouse_id in before:
            assert r.dim_warehouse_key == before[r.warehouse_id]
        else:
            assert r.dim_warehouse_key > top


def test_upsert_dim_product_equals_recompute(spark, odd):
    after = plans.upsert_dim_product(spark, odd)
    merged = plans._merged_staging(spark, odd)
    from retailflow.operators import staging
    from retailflow.plans.common import Raw
    fresh = star.product_rows(staging.stage_products(Raw(spark, odd).products), merged["stg_inventory"])
    assert sorted(rows_of_spark(after.drop("dim_product_key")), key=repr) == sorted(rows_of_spark(fresh), key=repr)
    before = Star.from_raw(spark, odd).dim_product
    assert sorted(r[0] for r in after.select("dim_product_key").collect()) == \
        sorted(r[0] for r in before.select("dim_product_key").collect())


def test_upsert_dim_customer_type_one(spark):
    cols = "customer_id string, customer_name string, email string, phone string, city string, state string, " \
           "region string, customer_segment string"
    dim = spark.createDataFrame([  # made-up customers for the test
        (1, "C1", "Ann", "a@x.example", "1", "Oslo", "NY", "EAST", "CONSUMER"),
        (2, "C2", "Bo", "b@x.example", "2", "Rome", "CA", "WEST", "CORPORATE"),
        (3, None, "Nil", None, None, None, None, None, None),
    ], "dim_customer_key long, " + cols)
    snap = spark.createDataFrame([
        ("C1", "Ann", None, "1", "Bergen", "NY", "EAST", "CONSUMER"),
        ("C3", "Cy", "c@x.example", "3", "Lima", "TX", "SOUTH", "HOME OFFICE"),
        (None, "Nil", None, None, "Void", None, None, None),
    ], cols)
    out = {r.dim_customer_key: r for r in inc.upsert_dim_customer(dim, snap).collect()}
    assert out[1].city == "Bergen" and out[1].email is None
    assert out[2].city == "Rome"
    assert out[3].city == "Void"
    assert out[4].customer_id == "C3" and len(out) == 4
    again = inc.upsert_dim_customer(inc.upsert_dim_customer(dim, snap), snap)
    assert again.count() == 4


def test_upsert_dim_customer_reads_the_change_feed(spark, odd, sf001):
    for folder in (odd, sf001):
        before = {r.dim_customer_key: r.customer_id for r in Star.from_raw(spark, folder).dim_customer.collect()}
        after = plans.upsert_dim_customer(spark, folder)
        assert_same(after.drop("dim_customer_key"), duck(folder), plans.UPSERT_DIM_CUSTOMER_ROWS_SQL)
        keys = {r.dim_customer_key: r.customer_id for r in after.collect()}
        assert len(keys) == after.count() > len(before)
        assert all(keys[k] == i for k, i in before.items())


def test_customer_changes_update_insert_and_null_id(spark, tmp_path):
    """Made-up customers: one changed twice, one deleted, one new, one change without an id."""
    names = schemas.RAW["raw_customers"].fieldNames()
    row = lambda i, name, *cdc: (i, name, *[None] * (len(names) - 2), *cdc)
    spark.createDataFrame([row("C1", "Ann"), row("C2", "Bo"), row(None, "Nil")], schemas.RAW["raw_customers"]).write.parquet(
        str(tmp_path / "raw_customers.parquet"))
    spark.createDataFrame([row("C1", "Anna", "INSERT", True, 9), row("C1", "Anne", "INSERT", True, 4), row("C1", None, "DELETE", True, 9),
                           row("C2", None, "DELETE", False, 5), row("C3", "Cy", "INSERT", False, 6),
                           row(None, "Nobody", "INSERT", False, 7)], schemas.CUSTOMER_CHANGES).write.parquet(
        str(tmp_path / "customer_changes.parquet"))
    got = sorted((r.customer_id or "", r.customer_name) for r in plans.upsert_dim_customer(spark, str(tmp_path)).collect())
    assert got == [("", "Nil"), ("C1", "Anna"), ("C2", "Bo"), ("C3", "Cy")]


def _demand_of_fact(snap):
    """Demand counted again over the whole fact."""
    daily = demand.daily_demand_of_fact(snap.fact(), snap.cur("dim_product"), snap.cur("dim_warehouse"))
    return demand.product_demand(daily, star.CALENDAR_START, star.CALENDAR_DAYS)


def test_larger_tables_are_stored_in_more_parts():
    assert [layout.key_parts_for(n) for n in (0, 10 ** 8, 10 ** 9)] == [32, 32, 250]


def test_apply_change_batch_and_replay(spark, odd, monkeypatch):
    from retailflow.sources.tables import scratch_root
    monkeypatch.setattr(layout, "ROWS_PER_PART", 100)  # more parts than the least number
    work = scratch_root(spark, "test-batch")
    base = plans.full_load(spark, odd, f"{work}/v0")
    feeds = plans.read_feeds(spark, odd)
    one = plans.apply_changes_to_snapshot(spark, base, feeds, f"{work}/v1")
    assert_same(plans._refreshed_counts(one), duck(odd), plans.APPLY_CHANGE_BATCH_SQL)
    assert one.key_parts == base.key_parts > 32 and len(one.parts("stg", "stg_order_items")) > 32
    assert_same(one.product_demand(), duck(odd), plans.REFRESH_PRODUCT_DEMAND_SQL)
    counted = inc.warehouse_uses(one.stg("stg_shipments"), one.stg("stg_inventory"))
    assert set(map(tuple, one.sums("warehouse_uses").collect())) == set(map(tuple, counted.collect()))
    assert one.next_fact_key() > one.fact().agg(F.max("fact_order_key")).first()[0]
    two = plans.apply_changes_to_snapshot(spark, one, feeds, f"{work}/v2")
    assert sorted(rows_of_spark(one.product_demand()), key=repr) == sorted(rows_of_spark(two.product_demand()), key=repr)
    for name in ("stg_orders", "stg_shipments", "stg_inventory", "stg_events", "stg_order_items"):
        assert sorted(rows_of_spark(one.stg(name)), key=repr) == sorted(rows_of_spark(two.stg(name)), key=repr), name
    natural = [c for c in one.cur("fact_order").columns if not c.endswith("_key") or "date" in c]
    assert sorted(rows_of_spark(one.cur("fact_order").select(*natural)), key=repr) == \
        sorted(rows_of_spark(two.cur("fact_order").select(*natural)), key=repr)
    for name in ("dim_warehouse", "dim_product", "dim_customer"):
        assert one.cur(name).count() == two.cur(name).count(), name
    fact = two.cur("fact_order")
    assert fact.select("fact_order_key").distinct().count() == fact.count()
    assert fact.where(F.col("order_id").isNull()).count() == 0


def test_small_batch_rewrites_only_touched_months(spark, sf001):
    from retailflow.sources.tables import scratch_root
    work = scratch_root(spark, "test-months")
    base = plans.full_load(spark, sf001, f"{work}/v0")
    feeds = plans.read_feeds(spark, sf001)
    # one order update only: the other feeds are empty for this batch
    seq = feeds["order_changes"].where(F.col("cdc_is_update")).agg(F.min("cdc_seq")).first()[0]
    small = {name: (rows.where(F.col("cdc_seq") == seq) if name == "order_changes" else rows.limit(0))
             for name, rows in feeds.items()}
    nxt = plans.apply_changes_to_snapshot(spark, base, small, f"{work}/v1")
    before, after = base.parts("curated", "fact_order"), nxt.parts("curated", "fact_order")
    rewritten = {m for m, folder in after.items() if folder.startswith(f"{work}/v1")}
    assert 1 <= len(rewritten) <= 2
    assert all(after[m] == before[m] for m in after if m not in rewritten)
    assert nxt.folder("stg", "stg_customers") == base.folder("stg", "stg_customers")
    o_before, o_after = base.parts("stg", "stg_orders"), nxt.parts("stg", "stg_orders")
    assert 1 <= sum(1 for m, f in o_after.items() if f.startswith(f"{work}/v1")) <= 2
    assert sum(1 for m in o_after if o_after[m] == o_before.get(m)) >= 1
    assert all(f == base.parts("stg", "stg_events")[m] for m, f in nxt.parts("stg", "stg_events").items())
    assert nxt.fact().count() == nxt.fact().select("fact_order_key").distinct().count()
    assert nxt.parts("stg", "stg_inventory") == base.parts("stg", "stg_inventory")
    lines_before, lines_after = base.parts("stg", "stg_order_items"), nxt.parts("stg", "stg_order_items")
    assert len(lines_before) > 2 and sum(lines_after.get(p) != f for p, f in lines_before.items()) <= 1
    changed = [r.order_id for r in small["order_changes"].select("order_id").distinct().collect()]
    others = [sorted(rows_of_spark(v.stg("stg_order_items").where(~F.col("order_id").isin(changed))), key=repr)
              for v in (base, nxt)]
    assert len(changed) == 1 and others[0] == others[1]
    assert len(nxt.parts("applied", "order_changes")) == 1
    sums_before, sums_after = base.parts("sums", "daily_demand"), nxt.parts("sums", "daily_demand")
    assert sum(sums_after.get(p) != f for p, f in sums_before.items()) <= 3 < len(sums_before)
    assert sorted(rows_of_spark(nxt.product_demand()), key=repr) == sorted(rows_of_spark(_demand_of_fact(nxt)), key=repr)


def test_warehouse_seen_only_between_batches_leaves_no_row(spark):
    ids = "warehouse_id string"
    first = spark.createDataFrame([(1, "W1", "a", "b"), (2, None, None, None)],
                                  "dim_warehouse_key long, warehouse_id string, warehouse_name string, region string")
    def shipments(*w):
        return spark.createDataFrame([(x,) for x in w], ids)
    middle = inc.upsert_dim_warehouse(first, shipments("W9"), shipments("W2"), first)
    assert {r.warehouse_id for r in middle.collect()} == {"W1", None, "W9", "W2"}
    last = {r.warehouse_id: r.dim_warehouse_key
            for r in inc.upsert_dim_warehouse(middle, shipments("W3"), shipments("W2"), first).collect()}
    assert set(last) == {"W1", None, "W2", "W3"} and last["W1"] == 1 and last[None] == 2
    assert len(set(last.values())) == 4


def test_large_key_sets_shuffle_only_rows_that_may_match(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "FEW_KEYS", 10)
    rows = spark.range(4000).selectExpr("if(id % 400 = 0, null, concat('K', id % 2000)) id", "id n")
    rows.write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    wanted = {f"K{i}" for i in range(0, 2000, 10)}
    keys = changes.KeySet.of(spark.createDataFrame([(k,) for k in wanted], "_key string"))
    everything = rows.collect()
    assert Counter(keys.semi(rows, "id").collect()) == Counter(r for r in everything if r.id in wanted)
    assert Counter(keys.anti(rows, "id").collect()) == Counter(r for r in everything if r.id not in wanted)
    possible, without = keys._split(rows, "id")
    assert without.count() > 3000 and possible.count() + without.count() == 4000
    monkeypatch.setattr(changes, "MOST_BITS", 64)  # too few bits to tell keys apart: still the right rows
    crowded = changes.KeySet.of(keys.keys)
    assert Counter(crowded.anti(rows, "id").collect()) == Counter(keys.anti(rows, "id").collect())


def test_rows_of_changed_keys_are_dropped_without_a_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "FEW_KEYS", 100)
    spark.range(4000).selectExpr("if(id % 400 = 0, null, concat('K', id % 2000)) id", "id n").write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    keys = changes.KeySet.of(spark.range(0, 2000, 10).selectExpr("concat('K', id) _key"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send to every task
    try:
        kept = keys.anti(rows, "id")
        assert keys.bits is not None and "hashpartitioning" not in plan_of(kept)
        assert kept.count() == rows.where("n % 10 <> 0 or n % 400 = 0").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_batch_regroups_only_new_rows_until_parts_have_many_files(spark, tmp_path, monkeypatch):
    rows = spark.range(0, 300, 1, 3).selectExpr(
        "cast(id as string) order_id", "'C' customer_id", "date'2025-01-01' order_date", "'PLACED' order_status",
        "cast(1 as decimal(10,2)) total_amount", "'card' payment_method", "'WEB' channel")
    base = plans.Snapshot(spark, str(tmp_path / "v0"))
    base.put("stg", "stg_orders", rows, regroup=False)
    files = lambda snap: len(snap.stg("stg_orders").inputFiles())
    assert files(base) == 3
    spread = base.stg("stg_orders").repartition(3)
    kept = plans.Snapshot(spark, str(tmp_path / "v1"))
    kept.put_parts("stg", "stg_orders", spread, base, {"202501"}, placed=True)
    monkeypatch.setattr(plans, "FILES_PER_PART", 2)
    regrouped = plans.Snapshot(spark, str(tmp_path / "v2"))
    regrouped.put_parts("stg", "stg_orders", spread, base, {"202501"}, placed=True)
    assert (files(kept), files(regrouped)) == (3, 1) and regrouped.stg("stg_orders").count() == 300
