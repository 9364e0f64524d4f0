"""Physical-plan checks: joins are equi-joins, no Python evaluation, filters reach the scan."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from retailflow.operators import star
from retailflow.plans import curated, incremental, insights, profiles, quality, staging
from retailflow.plans.common import Raw

JOBS = [staging.stage_shipments, staging.stage_order_items, quality.anomaly_report, quality.event_before_order,
        quality.inventory_coverage, profiles.column_profile, profiles.numeric_stats, profiles.value_share,
        profiles.category_price_stats, curated.best_shipment, curated.latest_event,
        curated.inventory_reconciliation, curated.masked_customers, incremental.change_feed,
        incremental.changed_orders, insights.order_recommendation, insights.demand_forecast]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_python(spark, tiny, job):
    plan = plan_of(job(spark, tiny))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas", "MapInPandas"):
        assert bad not in plan, bad


def test_filters_and_columns_reach_the_scan(spark, tiny):
    plan = plan_of(quality.invalid_order_amounts(spark, tiny))
    assert "PushedFilters: [Or(IsNull(total_amount),LessThanOrEqual(total_amount,0.00))]" in plan
    plan = plan_of(quality.negative_stock(spark, tiny))
    assert "LessThan(stock_quantity,0)" in plan
    plan = plan_of(profiles.revenue_by_channel_payment(spark, tiny))
    assert "ReadSchema: struct<total_amount:decimal(10,2),payment_method:string,channel:string>" in plan


def test_one_row_per_order_picks_combine_before_the_shuffle(spark, tiny):
    for job in (curated.best_shipment, curated.latest_event):
        plan = plan_of(job(spark, tiny))
        assert "partial_min" in plan


def test_one_scan_per_table(spark, tiny):
    tables = profiles._tables(quality.Parsed(spark, tiny))
    for df, n in ((quality.anomaly_report(spark, tiny), 6), (quality.landing_audit(spark, tiny), 6),
                  (profiles.duplicate_values(spark, tiny), 6),
                  (profiles.counted_values(tables, profiles.SHARE_COLUMNS), 4),
                  (profiles.counted_values(tables, profiles.NUMERIC_COLUMNS), 3)):
        scanned = [line for line in plan_of(df).splitlines() if line.startswith("Location: InMemoryFileIndex")]
        assert len(scanned) == len(set(scanned)) == n


def test_landed_keys_are_counted_in_one_shuffle(spark, tiny):
    assert plan_of(quality.landing_audit(spark, tiny)).count("hashpartitioning(kind") == 1


def test_order_lines_travel_without_their_item_id(spark, tiny):
    plan = plan_of(staging._order_items(Raw(spark, tiny)))
    travelling = [block for block in plan.split("\n\n") if "hashpartitioning(order_id" in block]
    assert travelling and not any("order_item_id" in block for block in travelling)


def test_scorecard_holds_few_numbers_per_key(spark, tiny):
    """Tables share the columns that count their rules, so tasks need less memory per key."""
    plan = plan_of(quality.anomaly_report(spark, tiny))
    held = re.findall(r"Input \[(\d+)\]: .*\nArguments: hashpartitioning\(kind\S* key\S* source", plan)
    assert held == ["9"]


def test_derived_order_lines_go_into_the_fact_without_being_stored(spark, tiny):
    built = curated.Star.from_raw(spark, tiny)
    lines = built.fact_order.count()
    assert "order_items" not in built.__dict__ and lines > 0


def test_finished_fact_rows_are_not_shuffled(spark, tiny, monkeypatch):
    """Only lines, orders, shipments and events travel; dimensions are looked up before the rows are joined."""
    monkeypatch.setattr(star, "number_rows", lambda rows, column, start=1: rows.withColumn(column, F.lit(start)))
    built = curated.Star.from_raw(spark, tiny)
    with_keys = lambda table, key: table.withColumn(key, F.lit(1)).hint("merge")  # as large dimensions are joined
    built.__dict__.update(dim_product=with_keys(built.stg["stg_products"], "dim_product_key"),
                          dim_customer=with_keys(built.stg["stg_customers"], "dim_customer_key"))
    plan = plan_of(built.fact_order)
    wide = [line for line in plan.split("\n\n") if "Exchange" in line and "order_item_id" in line and "order_status" in line]
    assert "hashpartitioning(customer_id" in plan and wide == []
