"""Reports over the course of time: the life of an order and the sales cube."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.keys import number_rows
from retailflow.operators.quantiles import exact_percentiles

EVENT_ORDER = ["order_id", "event_timestamp", "event_id", "event_type", "event_status"]
CUBE = ("month", "is_weekend", "region", "customer_segment")


def event_time_range(parsed_events: DataFrame) -> DataFrame:
    """Earliest and latest event timestamp; one row, nulls if there is none."""
    return parsed_events.agg(F.min("event_timestamp").alias("earliest_event"), F.max("event_timestamp").alias("latest_event"))


def order_steps(stg_events: DataFrame) -> DataFrame:
    """Each event of an order with the next one: order_id, from_event, to_event, hours.

    Events are numbered in one distributed sort and joined to their successor's
    number, so an order with very many events is spread over tasks.
    """
    numbered = number_rows(stg_events.select(*EVENT_ORDER).distinct(), "at", order_by=EVENT_ORDER)
    following = numbered.select((F.col("at") - 1).alias("at"), F.col("order_id").alias("_order"),
                                F.col("event_type").alias("to_event"), F.col("event_timestamp").alias("_next"))
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    return numbered.join(following, "at").where(F.col("order_id") == F.col("_order")).select(
        "order_id", F.col("event_type").alias("from_event"), "to_event",
        ((micros("_next") - micros("event_timestamp")) / 3_600_000_000).alias("hours"))


def order_lifecycle(stg_events: DataFrame) -> DataFrame:
    """How often one event type follows another, in how many orders, and how long it takes."""
    steps = order_steps(stg_events)
    pair = ["from_event", "to_event"]
    per_order = steps.groupBy(*pair, "order_id").agg(F.count("hours").alias("n"), F.sum("hours").alias("hours"))
    counts = per_order.groupBy(*pair).agg(F.sum("n").alias("step_count"), F.count("order_id").alias("order_count"),
                                          (F.sum("hours") / F.sum("n")).alias("mean_hours"))
    medians = exact_percentiles(steps, "hours", {"median_hours": 0.5}, tuple(pair))
    medians = medians.withColumnsRenamed({"from_event": "_from", "to_event": "_to"})
    same = F.col("from_event").eqNullSafe(F.col("_from")) & F.col("to_event").eqNullSafe(F.col("_to"))
    return counts.join(medians, same).drop("_from", "_to")


def sales_cube(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Orders, revenue and customers for every combination of month, weekend, region and segment.

    ``level`` tells which dimensions a row sums over: 8 for the month, 4 for the
    weekend, 2 for the region and 1 for the segment.
    """
    traits = stg_customers.groupBy("customer_id").agg(
        F.min("region").alias("region"), F.min("customer_segment").alias("customer_segment"))
    sales = stg_orders.join(traits, "customer_id", "left").select(
        F.trunc("order_date", "month").alias("month"), F.dayofweek("order_date").isin(1, 7).alias("is_weekend"),
        "region", "customer_segment", "customer_id", "total_amount")
    # One row per customer and combination first: it carries the sums and makes customers countable.
    each = sales.groupBy(*CUBE, "customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("revenue"))
    return each.cube(*CUBE).agg(
        F.grouping_id().cast("int").alias("level"), F.sum("n").alias("order_count"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"), F.count_distinct("customer_id").alias("customer_count")
    ).select("level", *CUBE, "order_count", "revenue", "customer_count")
