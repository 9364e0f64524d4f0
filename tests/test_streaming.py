from pyspark.sql import functions as F

from retailflow.plans import incremental, streams
from retailflow.plans.common import Raw
from retailflow.plans.incremental import full_load
from retailflow.sources import schemas
from retailflow.sources.tables import scratch_root
from retailflow.streaming import change_stream
from tests.oracle import assert_same, duck, rows_of_spark


def test_stream_equals_batch_merge(spark, odd):
    work = scratch_root(spark, "test-stream")
    snap = streams.run_stream(spark, odd, work)
    con = duck(odd)
    assert_same(snap.stg("stg_orders"), con, incremental.MERGE_ORDERS_SQL)
    assert_same(snap.stg("stg_shipments"), con, incremental.MERGE_SHIPMENTS_SQL)
    assert_same(snap.stg("stg_inventory"), con, incremental.MERGE_INVENTORY_SQL)
    assert_same(snap.stg("stg_events"), con, incremental.MERGE_EVENTS_SQL)
    natural = snap.cur("fact_order").select(*schemas.FACT_NATURAL_COLUMNS)
    assert_same(natural, con, incremental.REFRESH_FACT_SQL)
    commits = spark.read.schema("batch_id long").parquet(f"{work}/state/_commits/*").count()
    assert commits >= 1


def test_late_files_with_older_changes(spark, odd):
    """Newer changes land first, older ones later: the newer ones must still win."""
    work = scratch_root(spark, "test-late")
    state, landing, ckpt = f"{work}/state", f"{work}/landing", f"{work}/checkpoint"
    full_load(spark, odd, change_stream.snapshot_root(state, change_stream.INITIAL))
    raw = Raw(spark, odd)
    cut = raw.order_changes.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY cdc_seq)")).first()[0]
    for feed in schemas.FEEDS:
        rows = getattr(raw, feed)
        rows.where(F.col("cdc_seq") >= cut).write.mode("append").parquet(f"{landing}/{feed}")
    change_stream.start(spark, landing, state, ckpt).awaitTermination()
    for feed in schemas.FEEDS:
        rows = getattr(raw, feed)
        rows.where(F.col("cdc_seq") < cut).write.mode("append").parquet(f"{landing}/{feed}")
    change_stream.start(spark, landing, state, ckpt).awaitTermination()
    snap = change_stream.latest_snapshot(spark, state)
    con = duck(odd)
    assert_same(snap.stg("stg_orders"), con, incremental.MERGE_ORDERS_SQL)
    assert_same(snap.stg("stg_inventory"), con, incremental.MERGE_INVENTORY_SQL)
    natural = snap.cur("fact_order").select(*schemas.FACT_NATURAL_COLUMNS)
    assert_same(natural, con, incremental.REFRESH_FACT_SQL)
    assert_same(snap.cur("dim_warehouse").drop("dim_warehouse_key"), con, incremental.UPSERT_DIM_WAREHOUSE_ROWS_SQL)


def test_retried_batch_gives_the_same_tables(spark, tiny):
    from retailflow.streaming.change_stream import apply_batch, latest_snapshot
    work = scratch_root(spark, "test-retry")
    state = f"{work}/state"
    full_load(spark, tiny, change_stream.snapshot_root(state, change_stream.INITIAL))
    raw = Raw(spark, tiny)
    tagged = None
    for feed, schema in schemas.CHANGE.items():
        part = getattr(raw, feed).select(F.lit(feed).alias("feed"), "cdc_seq",
                                         F.to_json(F.struct(*schema.fieldNames())).alias("payload"))
        tagged = part if tagged is None else tagged.unionByName(part)
    apply_batch(spark, state, tagged, 0)
    first = {n: sorted(rows_of_spark(latest_snapshot(spark, state).stg(n)), key=repr)
             for n in ("stg_orders", "stg_shipments", "stg_events")}
    apply_batch(spark, state, tagged, 0)  # the same batch again, as after a failure
    snap = latest_snapshot(spark, state)
    for n, rows in first.items():
        assert sorted(rows_of_spark(snap.stg(n)), key=repr) == rows, n
    assert_same(snap.stg("stg_orders"), duck(tiny), incremental.MERGE_ORDERS_SQL)
