import datetime as dt
import json

from pyspark.sql import functions as F

from retailflow.plans import streams
from retailflow.plans.common import Raw
from retailflow.sources.tables import scratch_root
from retailflow.streaming import order_activity
from tests.oracle import assert_same, duck


def test_stream_equals_one_count(spark, odd, tiny):
    for folder in (odd, tiny):
        assert_same(streams.stream_order_activity(spark, folder), duck(folder), streams.STREAM_ORDER_ACTIVITY_SQL)


def test_any_split_and_order_and_restarts(spark, odd):
    """Events land in three portions, newest first; the stream is stopped and started between and after them."""
    work = scratch_root(spark, "test-activity")
    events = Raw(spark, odd).events.withColumn("_place", F.pmod(F.xxhash64("raw"), F.lit(3)))
    run = lambda: order_activity.start(spark, f"{work}/landing", f"{work}/counts", f"{work}/checkpoint",
                                       max_files_per_trigger=1).awaitTermination()
    for portion in (2, 0, 1):
        events.where(f"_place = {portion}" + (" OR _place IS NULL" if not portion else "")).drop("_place").repartition(
            2).write.mode("append").parquet(f"{work}/landing")
        run()
        run()
    assert_same(order_activity.current_activity(spark, f"{work}/counts"), duck(odd), streams.STREAM_ORDER_ACTIVITY_SQL)


def test_hours_keep_the_written_clock_time(spark):
    """Made-up events, among them one in an hour that New York's clocks skip."""
    event = lambda at, kind: json.dumps({"event_id": "1", "order_id": "2", "event_type": kind, "event_timestamp": at,
                                         "event_status": "success"})
    raw = spark.createDataFrame([(event("2025-03-09T02:59:59.999999", "a"),), (event("2025-03-09 02:00:00+05:30", "a"),),
                                 (event("1960-01-01T00:30:00Z", None),), ("{",), (None,)], "raw string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {tuple(r) for r in order_activity.hourly_activity(raw).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {(dt.datetime(2025, 3, 9, 2), "A", "SUCCESS", 2), (dt.datetime(1960, 1, 1), None, "SUCCESS", 1)}
