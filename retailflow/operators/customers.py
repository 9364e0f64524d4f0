"""Customers over time and across tables: their versions, and one record of all they did."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.text import normalise
from retailflow.operators import staging


def customer_history(raw_customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each customer with the span of changes in which it was valid.

    A stored row is valid until the first change of its id, a changed one from
    its own change until the next.  A deletion ends a version and starts none.
    Versions without an id never end, because no change can name them.
    """
    seqs = changes.select("customer_id", "cdc_seq").where("customer_id IS NOT NULL").distinct()
    ordered = Window.partitionBy("customer_id").orderBy("cdc_seq")
    # One row per change, and one (without a number) for the time before the first.
    spans = seqs.select("customer_id", F.col("cdc_seq").alias("_from"), F.lead("cdc_seq").over(ordered).alias("valid_to_seq"))
    first = seqs.groupBy("customer_id").agg(F.min("cdc_seq").alias("valid_to_seq")).withColumn("_from", F.lit(None).cast("long"))
    stored = staging.stage_customers(raw_customers)
    cleaned = stored.columns
    stored = stored.distinct().withColumn("valid_from_seq", F.lit(None).cast("long"))
    changed = (changes.where("cdc_action = 'INSERT'").withColumns({c: normalise(c) for c in ("state", "region", "customer_segment")})
               .select(*cleaned, F.col("cdc_seq").alias("valid_from_seq")).distinct())
    spans = spans.unionByName(first).withColumnRenamed("customer_id", "_id")
    same = (F.col("customer_id") == F.col("_id")) & F.col("valid_from_seq").eqNullSafe(F.col("_from"))
    return stored.unionByName(changed).join(spans, same, "left").select(
        *cleaned, "valid_from_seq", "valid_to_seq", F.col("valid_to_seq").isNull().alias("is_current"))


def customer_overview(stg_customers: DataFrame, stg_orders: DataFrame, stg_shipments: DataFrame, stg_events: DataFrame,
                      reviews: DataFrame) -> DataFrame:
    """One record per customer: orders, spending, deliveries, failed events and review scores.

    An order counts once for each customer it names, with its largest amount and
    latest date.  Everything else is first reduced to one row per order (or per
    order and failed event), so repeated rows change nothing.
    """
    named = F.col("order_id").isNotNull()
    orders = (stg_orders.where(named & F.col("customer_id").isNotNull()).groupBy("customer_id", "order_id")
              .agg(F.max("total_amount").alias("amount"), F.max("order_date").alias("day")))
    arrived = (stg_shipments.where(named & (F.col("shipment_status") == "DELIVERED") & F.col("is_valid"))
               .select("order_id", F.lit(1).alias("arrived")).distinct())
    scores = (reviews.where(named & F.col("score").between(1, 5)).distinct().groupBy("order_id")
              .agg(F.count("score").alias("reviews"), F.sum("score").alias("scores")))
    failed = stg_events.where("event_status = 'FAILED'").select("order_id", "event_id").distinct()
    failures = (orders.select("customer_id", "order_id").join(failed, "order_id").select("customer_id", "event_id").distinct()
                .groupBy("customer_id").agg(F.count("event_id").alias("failed_event_count")))
    totals = (orders.join(arrived, "order_id", "left").join(scores, "order_id", "left").groupBy("customer_id").agg(
        F.count("order_id").alias("order_count"), F.sum("amount").cast("decimal(20,2)").alias("total_spent"),
        F.max("day").alias("last_order_date"), F.count("arrived").alias("fulfilled_count"),
        F.sum("reviews").alias("review_count"), (F.sum("scores") / F.sum("reviews")).alias("mean_score")))
    everyone = (stg_customers.select("customer_id").unionByName(stg_orders.select("customer_id"))
                .where("customer_id IS NOT NULL").distinct())
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return everyone.join(totals, "customer_id", "left").join(failures, "customer_id", "left").select(
        "customer_id", zero("order_count"), F.coalesce("total_spent", F.lit(0).cast("decimal(20,2)")).alias("total_spent"),
        "last_order_date", zero("fulfilled_count"), zero("failed_event_count"), zero("review_count"), "mean_score")
