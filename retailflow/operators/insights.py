"""Planning reports built on the curated layer: forecasts, stock advice, recommendations, KPIs.

All are aggregates and equi-joins on Spark.  Where a report needs a trend, it
uses closed-form least squares from per-group sums, so a series costs one
aggregate however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.text import date_key, leading_iso_date, parse_mdy_date
from retailflow.operators.keys import number_rows
from retailflow.sources.tables import materialize

# Service level of the safety stock (one-sided z for about 95 %).
SERVICE_Z = 1.65
# Weeks of demand held on top of the reorder level.
REVIEW_WEEKS = 2
# Lead time assumed for a warehouse with no delivered shipment, in weeks.
DEFAULT_LEAD_WEEKS = 1.0
# Recommendations per customer.
RECOMMENDATIONS = 5
# Products per stored list of a segment's ranking.
LIST_SIZE = 64


def units(quantity: Column) -> Column:
    """Units on an order line: its quantity, or one for a single-item line (NULL quantity)."""
    return F.coalesce(quantity, F.lit(1))


def weekly_demand(fact: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """(product_id, warehouse_id, week, lines, units) from fact rows with a product and a date."""
    p = products.select(F.col("dim_product_key").alias("product_key"), "product_id")
    w = warehouses.select(F.col("dim_warehouse_key").alias("warehouse_key"), "warehouse_id")
    day = F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd")
    return (fact.where(F.col("order_date_key").isNotNull())
            .join(p, "product_key").join(w, "warehouse_key", "left")
            .groupBy("product_id", "warehouse_id", F.date_trunc("week", day).cast("date").alias("week"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(units(F.col("quantity"))).alias("units")))


def _series_stats(weekly: DataFrame, first_week, n_weeks: int) -> DataFrame:
    """Per (product, warehouse): sums over all ``n_weeks`` weeks, zero weeks included."""
    t = (F.datediff("week", F.lit(first_week)) / 7).cast("double")
    return weekly.groupBy("product_id", "warehouse_id").agg(
        F.count(F.lit(1)).alias("weeks_with_orders"),
        F.sum("units").cast("double").alias("sy"), F.sum(F.col("units") * F.col("units")).cast("double").alias("syy"),
        F.sum(t * F.col("units")).alias("sty"), F.sum("lines").cast("double").alias("sl"),
        F.sum(t * F.col("lines")).alias("stl")).withColumn("n", F.lit(float(n_weeks)))


def _trend(sy: Column, sty: Column, n: Column) -> tuple[Column, Column]:
    """Least-squares intercept and slope of y over weeks t = 0..n-1 from the sums of y and t*y."""
    st = n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    den = n * stt - st * st
    slope = F.when(den > 0, (n * sty - st * sy) / den).otherwise(F.lit(0.0))
    return (sy - slope * st) / n, slope


def week_span(weekly: DataFrame):
    """First week and number of weeks of the history (two scalars)."""
    row = weekly.agg(F.min("week").alias("a"), F.max("week").alias("b")).first()
    if row["a"] is None:
        return None, 0
    return row["a"], (row["b"] - row["a"]).days // 7 + 1


def demand_forecast(weekly: DataFrame, horizon: int = 4) -> DataFrame:
    """Forecast units and lines for the ``horizon`` weeks after the history, per (product, warehouse).

    A linear trend fitted over every week of the history (weeks without orders
    count as zero), floored at zero.
    """
    first, n_weeks = week_span(weekly)
    if n_weeks == 0:
        return weekly.select("product_id", "warehouse_id", F.col("week").alias("forecast_week"),
                             F.lit(0.0).alias("forecast_units"), F.lit(0.0).alias("forecast_lines"),
                             F.lit(0.0).alias("weekly_trend_units"), F.lit(0.0).alias("mean_weekly_units"),
                             F.lit(0).cast("long").alias("weeks_with_orders")).limit(0)
    s = _series_stats(weekly, first, n_weeks)
    n = F.col("n")
    a_u, b_u = _trend(F.col("sy"), F.col("sty"), n)
    a_l, b_l = _trend(F.col("sl"), F.col("stl"), n)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    out = s.select("*", a_u.alias("a_u"), b_u.alias("b_u"), a_l.alias("a_l"), b_l.alias("b_l"), ahead)
    t_f = (F.lit(n_weeks - 1) + F.col("h")).cast("double")
    return out.select(
        "product_id", "warehouse_id",
        F.date_add(F.lit(first), ((F.lit(n_weeks - 1) + F.col("h")) * 7).cast("int")).alias("forecast_week"),
        F.greatest(F.lit(0.0), F.col("a_u") + F.col("b_u") * t_f).alias("forecast_units"),
        F.greatest(F.lit(0.0), F.col("a_l") + F.col("b_l") * t_f).alias("forecast_lines"),
        F.col("b_u").alias("weekly_trend_units"), (F.col("sy") / n).alias("mean_weekly_units"),
        F.col("weeks_with_orders").cast("long").alias("weeks_with_orders"))


def warehouse_lead_weeks(stg_shipments: DataFrame) -> DataFrame:
    """Mean shipment-to-delivery time per warehouse in weeks, over valid delivered shipments."""
    days = F.datediff("delivery_date", "shipment_date")
    return (stg_shipments.where(F.col("is_valid") & F.col("warehouse_id").isNotNull())
            .groupBy("warehouse_id").agg((F.avg(days) / 7).alias("lead_time_weeks")))


def inventory_optimisation(weekly: DataFrame, stg_inventory: DataFrame, stg_shipments: DataFrame) -> DataFrame:
    """Reorder levels from demand and lead time, and stock moves that balance each product.

    recommended_reorder_level = mean weekly units x lead weeks + z x std x sqrt(lead weeks);
    target_stock adds ``REVIEW_WEEKS`` of mean demand.  Each product's stock is
    spread over its warehouses in proportion to their targets; stock_move is
    the units a warehouse should receive (positive) or send (negative).
    """
    first, n_weeks = week_span(weekly)
    n = float(max(n_weeks, 1))
    demand = (_series_stats(weekly.where(F.col("warehouse_id").isNotNull()), first or "1970-01-01", int(n))
              .select("product_id", "warehouse_id", (F.col("sy") / n).alias("weekly_demand_mean"),
                      F.sqrt(F.greatest(F.lit(0.0), (F.col("syy") - F.col("sy") * F.col("sy") / n)
                                        / F.lit(max(n - 1, 1.0)))).alias("weekly_demand_std")))
    stock = (stg_inventory.where(F.col("warehouse_id").isNotNull())
             .groupBy("product_id", "warehouse_id")
             .agg(F.sum("stock_quantity").alias("current_stock"), F.max("reorder_level").alias("current_reorder_level")))
    lead = warehouse_lead_weeks(stg_shipments)
    rows = (stock.join(demand, ["product_id", "warehouse_id"], "full_outer")
            .join(lead, "warehouse_id", "left"))
    mean = F.coalesce("weekly_demand_mean", F.lit(0.0))
    std = F.coalesce("weekly_demand_std", F.lit(0.0))
    lw = F.coalesce("lead_time_weeks", F.lit(DEFAULT_LEAD_WEEKS))
    reorder = F.ceil(mean * lw + F.lit(SERVICE_Z) * std * F.sqrt(F.greatest(lw, F.lit(0.0))))
    target = reorder + F.ceil(mean * REVIEW_WEEKS)
    rows = rows.select("product_id", "warehouse_id", F.coalesce("current_stock", F.lit(0)).alias("current_stock"),
                       "current_reorder_level", mean.alias("weekly_demand_mean"), std.alias("weekly_demand_std"),
                       lw.alias("lead_time_weeks"), reorder.cast("long").alias("recommended_reorder_level"),
                       target.cast("long").alias("target_stock"))
    totals = rows.groupBy("product_id").agg(F.sum("current_stock").alias("_stock"), F.sum("target_stock").alias("_target"))
    share = F.when(F.col("_target") > 0, F.col("target_stock") / F.col("_target"))
    move = F.coalesce(F.round(F.col("_stock") * share - F.col("current_stock")), F.lit(0.0)).cast("long")
    out = rows.join(totals, "product_id").withColumn("stock_move", move)
    action = (F.when(F.col("current_stock") < F.col("recommended_reorder_level"), F.lit("REORDER"))
              .when(F.col("stock_move") > 0, F.lit("TRANSFER_IN"))
              .when(F.col("stock_move") < 0, F.lit("TRANSFER_OUT")).otherwise(F.lit("HOLD")))
    return out.withColumn("action", action).drop("_stock", "_target")


def order_recommendation(lines: DataFrame, stg_orders: DataFrame, stg_customers: DataFrame,
                         k: int = RECOMMENDATIONS) -> DataFrame:
    """Top ``k`` products per customer that the customer's segment buys most and the customer has not bought.

    Products are ranked per segment by distinct buying customers (ties by
    product id).  A customer who bought n products needs at most the first
    k + n ranks and is offered exactly those.  Each segment's ranking is kept as
    lists of ``LIST_SIZE`` products.  Every customer meets the first list, one
    row per segment; only those who bought many products need a later one.
    """
    segment = (stg_customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
               .agg(F.min("customer_segment").alias("segment")))
    bought = (lines.select("order_id", "product_id").join(stg_orders.select("order_id", "customer_id"), "order_id")
              .where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
              .select("customer_id", "product_id").distinct())
    # Customers without a segment form a segment of their own.
    buyers = bought.join(segment, "customer_id").groupBy("segment", "product_id").agg(
        F.count(F.lit(1)).alias("segment_buyers"))
    # Rank within segment without a per-segment window: number all rows in
    # (segment, most buyers first, product id) order, then subtract each
    # segment's first position (one row per segment).
    ordered = buyers.withColumn("_neg_buyers", -F.col("segment_buyers"))
    numbered = number_rows(ordered, "_pos", start=0, order_by=["segment", "_neg_buyers", "product_id"])
    starts = numbered.groupBy(F.col("segment").alias("_seg")).agg(F.min("_pos").alias("_start"))
    ranked = (numbered.join(starts, F.col("segment").eqNullSafe(F.col("_seg")))
              .select("segment", "product_id", "segment_buyers",
                      (F.col("_pos") - F.col("_start") + 1).alias("rank")))
    list_of = F.floor((F.col("rank") - 1) / LIST_SIZE)
    lists = materialize(ranked.groupBy(F.col("segment").alias("_segment"), list_of.alias("_list")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "product_id", "segment_buyers"))).alias("_products")))
    wanted = F.lit(k) + F.coalesce("n_bought", F.lit(0))
    needs = (segment.join(bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_bought")), "customer_id", "left")
             .select("customer_id", "segment", wanted.alias("_wanted")))
    later = needs.where(F.col("_wanted") > LIST_SIZE).withColumn(
        "_needed", F.explode(F.sequence(F.lit(1), F.floor((F.col("_wanted") - 1) / LIST_SIZE))))
    same_segment = F.col("segment").eqNullSafe(F.col("_segment"))
    offered = (needs.join(lists.where("_list = 0"), same_segment)
               .unionByName(later.join(lists.where("_list > 0"), same_segment & (F.col("_needed") == F.col("_list"))).drop("_needed")))
    left = (F.col("_wanted") - F.col("_list") * LIST_SIZE).cast("int")
    candidates = (offered.select("customer_id", "segment", F.inline(F.slice("_products", F.lit(1), left)))
                  .join(bought, ["customer_id", "product_id"], "left_anti"))
    top = candidates.withColumn("recommendation_rank", F.row_number().over(
        Window.partitionBy("customer_id").orderBy("rank")))
    return top.where(F.col("recommendation_rank") <= k).select(
        "customer_id", "segment", "recommendation_rank", "product_id", "segment_buyers")


def _day(c: str) -> Column:
    return F.coalesce(parse_mdy_date(F.trim(c)), leading_iso_date(F.trim(c)))


def order_scores(reviews: DataFrame) -> DataFrame:
    """Sum and number of customer scores per order.

    Scores outside 1 to 5 do not count.  A repeated review counts once, with its
    latest score, and the lower one of the same day.
    """
    unnamed = F.when(F.col("review_id").isNull(), F.struct("order_id", "source", "score", "review_date"))
    return (reviews.where(F.col("score").between(1, 5) & F.col("order_id").isNotNull())
            .groupBy("review_id", unnamed.alias("_row"))
            .agg(F.max(F.struct(_day("review_date").alias("day"), (-F.col("score")).alias("minus"), "order_id")).alias("last"))
            .groupBy("last.order_id").agg(F.sum(-F.col("last.minus")).alias("score_sum"), F.count("last").alias("reviews")))


def promised_days(promises: DataFrame) -> DataFrame:
    """The earliest delivery date promised for each order, as a date key."""
    return (promises.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.min(date_key(_day("promised_date"))).alias("promised")).where(F.col("promised").isNotNull()))


def fulfilment_metrics(fact: DataFrame, warehouses: DataFrame, stg_inventory: DataFrame,
                       reviews: DataFrame, promises: DataFrame) -> DataFrame:
    """Per warehouse: rates of fulfilment, return, punctuality and clean orders, satisfaction, days and stock turnover.

    customer_satisfaction is the mean customer score, from 1 to 5, over all
    reviews of the warehouse's orders; on_time_rate is the share of delivered
    orders with a promised date that arrived by then.

    clean_order_rate is the share of shipped lines delivered, valid and whose
    latest event did not fail.  inventory_turnover is units ordered
    over units on hand.
    """
    w = warehouses.select(F.col("dim_warehouse_key").alias("warehouse_key"), "warehouse_id")
    f = fact.join(w, "warehouse_key", "left")
    shipped = F.col("shipment_status").isNotNull()
    clean = (F.col("is_fulfilled") == F.lit(True)) & (F.coalesce(F.col("latest_event_status"), F.lit("")) != "FAILED")
    per = f.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("order_lines"), F.count_if(shipped).alias("shipped_lines"),
        F.count_if(F.col("is_fulfilled") == F.lit(True)).alias("fulfilled_lines"),
        F.count_if(F.col("shipment_status") == "RETURNED").alias("returned_lines"),
        F.count_if(clean).alias("clean_lines"),
        F.avg(F.when(F.col("is_valid_shipment"), F.col("fulfillment_days"))).alias("avg_fulfillment_days"),
        F.sum(units(F.col("quantity"))).alias("units_ordered"))
    orders = (f.where(F.col("order_id").isNotNull())
              .select("warehouse_id", "order_id", F.when(F.col("is_fulfilled"), F.col("delivery_date_key")).alias("delivered")).distinct())
    served = (orders.join(order_scores(reviews), "order_id", "left").join(promised_days(promises), "order_id", "left")
              .groupBy(F.col("warehouse_id").alias("_warehouse")).agg(
                  F.sum("reviews").alias("reviews"), (F.sum("score_sum") / F.sum("reviews")).alias("customer_satisfaction"),
                  F.avg((F.col("delivered") <= F.col("promised")).cast("int")).alias("on_time_rate")))
    per = per.join(served, F.col("warehouse_id").eqNullSafe(F.col("_warehouse")), "left").drop("_warehouse")
    on_hand = stg_inventory.groupBy("warehouse_id").agg(F.sum("stock_quantity").alias("units_on_hand"))
    out = per.join(on_hand, per["warehouse_id"].eqNullSafe(on_hand["warehouse_id"]), "left").select(
        per["*"], on_hand["units_on_hand"])
    def rate(a: str, b: str) -> Column:
        return F.when(F.col(b) > 0, F.col(a) / F.col(b))

    return out.select(
        "warehouse_id", "order_lines", "shipped_lines",
        rate("fulfilled_lines", "shipped_lines").alias("fulfilment_rate"),
        rate("returned_lines", "shipped_lines").alias("return_rate"),
        rate("clean_lines", "shipped_lines").alias("clean_order_rate"), "on_time_rate", "customer_satisfaction",
        F.coalesce("reviews", F.lit(0)).alias("reviews"),
        "avg_fulfillment_days", "units_ordered", "units_on_hand",
        rate("units_ordered", "units_on_hand").alias("inventory_turnover"))
