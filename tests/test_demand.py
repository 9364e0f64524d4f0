import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailflow.operators import changes, demand
from retailflow.plans import insights
from retailflow.plans.curated import Star
from tests.oracle import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("which", ["sf001", "odd", "tiny"])
def test_forecast_beats_the_month_before(spark, request, which):
    folder = request.getfixturevalue(which)
    got = insights.forecast_accuracy(spark, folder)
    assert_same(got.drop("forecast_quantity", "absolute_error"), duck(folder), insights.MONTHLY_DEMAND_SQL)
    rows = got.collect()
    assert all(r.forecast_quantity >= 0 and r.absolute_error == abs(r.forecast_quantity - r.actual_quantity) for r in rows)
    assert sum(r.absolute_error ** 2 for r in rows) < 0.9 * sum((r.previous_quantity - r.actual_quantity) ** 2 for r in rows)


def test_the_forecast_month_teaches_nothing(spark, odd):
    daily = Star.from_raw(spark, odd).daily_demand
    month = dt.date(2025, 3, 1)
    later = F.col("order_date") >= F.lit(month)
    changed = daily.withColumn("quantity", F.when(later, F.col("quantity") * 50 + 9).otherwise(F.col("quantity")))
    forecasts = [{(r.product_id, r.warehouse_id): round(r.forecast_quantity, 9)
                  for r in demand.forecast_accuracy(d, month).collect()} for d in (daily, changed)]
    assert forecasts[0] == forecasts[1] and len(forecasts[0]) > 1000


def _days(spark, rows):
    return spark.createDataFrame([(p, w, dt.date.fromisoformat(d), q, int(q > 0), n) for p, w, d, q, n in rows],
                                 "product_id string, warehouse_id string, order_date date, quantity long, quantities long, lines long")


def test_forecast_of_few_rows(spark):
    """Steady differences keep their size; pairs never seen get their product's and warehouse's share."""
    rows = [("big", "A", "2025-01-10", 9000, 9000), ("big", None, "2025-02-10", 1000, 1000),
            ("small", "A", "2025-02-01", 90, 90), ("small", None, "2025-03-05", 4, 4), ("new", "A", "2025-03-09", 5, 5),
            ("old", "A", "2024-12-31", 70, 70), ("small", "A", "2025-04-01", 8, 8)]
    got = {(r.product_id, r.warehouse_id): r for r in demand.forecast_accuracy(_days(spark, rows), dt.date(2025, 3, 1)).collect()}
    assert set(got) == {("big", "A"), ("big", None), ("small", "A"), ("small", None), ("new", "A"), ("old", "A")}
    assert got["big", "A"].forecast_quantity == pytest.approx(9000 * 31 / 59, rel=0.02)
    assert got["small", None].actual_quantity == 4
    assert 0 <= got["small", None].forecast_quantity < got["small", "A"].forecast_quantity < 80
    alone = demand.forecast_accuracy(_days(spark, rows[4:5]), dt.date(2025, 3, 1)).collect()
    assert [(r.actual_quantity, r.previous_quantity, r.forecast_quantity) for r in alone] == [(5, 0, 0.0)]


def test_sums_follow_added_and_removed_rows(spark):
    before = _days(spark, [("P", "A", "2025-01-01", 3, 3), ("P", None, "2025-01-02", 1, 2), ("Q", "A", "2025-01-01", 1, 1)])
    gone = _days(spark, [("P", "A", "2025-01-01", 1, 1), ("Q", "A", "2025-01-01", 1, 1)])
    new = _days(spark, [("P", None, "2025-01-02", 0, 1), ("R", "B", "2025-05-01", 0, 1)])
    after = demand.replace_sums(before, gone, new)
    assert sorted((r.product_id, r.quantity, r.quantities, r.lines) for r in after.collect()) == [
        ("P", 1, 1, 3), ("P", 2, 0, 2), ("R", 0, 0, 1)]
    totals = {(r.product_id, r.warehouse_id): tuple(r)[2:] for r in demand.product_demand(after, "2025-01-01", 90).collect()}
    assert totals["R", "B"] == (None, 1, None) and totals["P", None] == (1, 3, dt.date(2025, 1, 2))


def test_only_changed_groups_are_summed_again(spark, monkeypatch):
    seen, touched = [], changes.KeySet.touched
    def counted(keys, df, column):
        parts = touched(keys, df, column)
        seen.append([part.count() for part in parts])
        return parts
    monkeypatch.setattr(changes.KeySet, "touched", counted)
    before = _days(spark, [(f"P{i}", "A", "2025-01-01", 2, 2) for i in range(100)])
    one = _days(spark, [("P7", "A", "2025-01-01", 1, 1)])
    after = demand.replace_sums(before, one, one.limit(0))
    assert seen == [[1, 99]] and after.agg(F.sum("quantity"), F.count("*")).first() == (199, 100)


def test_sums_of_staging_equal_those_of_the_fact(spark, odd):
    built = Star.from_raw(spark, odd)
    of_fact = demand.daily_demand_of_fact(built.fact_order, built.dim_product, built.dim_warehouse)
    assert sorted(rows_of_spark(of_fact), key=repr) == sorted(rows_of_spark(built.daily_demand), key=repr)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_purchases_match_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(insights.purchase_quantities(spark, folder), duck(folder), insights.PURCHASE_QUANTITIES_SQL)
