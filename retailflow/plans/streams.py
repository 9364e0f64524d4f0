"""Streaming jobs: stage and curate change files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.plans.common import STG_EVENTS_CTE, Raw
from retailflow.plans.incremental import full_load
from retailflow.sources import schemas
from retailflow.sources.tables import scratch_root, table_path
from retailflow.streaming import change_stream, order_activity

STREAM_FACT_COLUMNS = ("order_item_id", "order_id", "order_status", "shipment_status", "quantity", "line_total",
                       "order_total", "latest_event_type", "latest_event_status")


def land_feeds(spark: SparkSession, root: str, landing_root: str) -> None:
    """Copy the change feeds under ``root`` into the landing folders the stream watches."""
    raw = Raw(spark, root)
    for feed in schemas.FEEDS:
        getattr(raw, feed).write.mode("append").parquet(f"{landing_root}/{feed}")


def run_stream(spark: SparkSession, root: str, work_root: str | None = None,
               max_files_per_trigger: int | None = None) -> change_stream.Snapshot:
    """Full load of the raw tables, then the change stream over the landed feeds until caught up.

    The stream runs twice on one checkpoint: the second run finds no new file,
    runs no batch and leaves the tables as they were.
    """
    work_root = work_root or scratch_root(spark, "stream")
    state = f"{work_root}/state"
    full_load(spark, root, change_stream.snapshot_root(state, change_stream.INITIAL))
    landing = f"{work_root}/landing"
    land_feeds(spark, root, landing)
    for _ in range(2):
        q = change_stream.start(spark, landing, state, f"{work_root}/checkpoint", max_files_per_trigger=max_files_per_trigger)
        q.awaitTermination()
    return change_stream.latest_snapshot(spark, state)


def stream_order_activity(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Events per hour, type and status after the stream consumed the landed events.

    The stream starts twice on one checkpoint: the second start finds no new
    file and leaves the counts as they were.
    """
    work_root = work_root or scratch_root(spark, "activity")
    for _ in range(2):
        order_activity.start(spark, table_path(root, "raw_events"), f"{work_root}/counts",
                             f"{work_root}/checkpoint").awaitTermination()
    return order_activity.current_activity(spark, f"{work_root}/counts")


def stream_changes_to_staging(spark: SparkSession, root: str) -> DataFrame:
    """Final staged orders after the stream consumed every change file."""
    return run_stream(spark, root).stg("stg_orders")


def stream_staging_to_curated(spark: SparkSession, root: str) -> DataFrame:
    """Final fact rows after the stream kept the curated tables current."""
    return run_stream(spark, root).cur("fact_order").select(*STREAM_FACT_COLUMNS)


def _stream_fact_sql() -> str:
    from retailflow.plans.incremental import REFRESH_FACT_SQL
    return f"SELECT {', '.join(STREAM_FACT_COLUMNS)} FROM ({REFRESH_FACT_SQL})"


STREAM_STAGING_TO_CURATED_SQL = _stream_fact_sql()

STREAM_ORDER_ACTIVITY_SQL = f"""
WITH {STG_EVENTS_CTE}
SELECT date_trunc('hour', event_timestamp) AS hour_start, event_type, event_status, count(*) AS event_count
FROM stg_events GROUP BY ALL"""
