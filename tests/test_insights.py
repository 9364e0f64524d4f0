import datetime as dt

import numpy as np
import pytest

from retailflow.operators import insights
from retailflow.plans import insights as plans


def _weekly(spark, rows):
    return spark.createDataFrame(rows, "product_id string, warehouse_id string, week date, lines long, units long")


def test_forecast_matches_least_squares_with_zero_weeks(spark):
    w0 = dt.date(2025, 1, 6)
    def week(i):
        return w0 + dt.timedelta(days=7 * i)
    rows = [("P1", "W1", week(0), 2, 3), ("P1", "W1", week(2), 4, 6), ("P1", "W1", week(4), 5, 9),
            ("P2", None, week(1), 1, 1), ("P3", "W2", week(3), 7, 7)]
    got = insights.demand_forecast(_weekly(spark, rows), horizon=2).collect()
    series = {("P1", "W1"): [3, 0, 6, 0, 9], ("P2", None): [0, 1, 0, 0, 0], ("P3", "W2"): [0, 0, 0, 7, 0]}
    for r in got:
        y = np.array(series[(r.product_id, r.warehouse_id)], dtype=float)
        slope, intercept = np.polyfit(np.arange(5), y, 1)
        h = (r.forecast_week - week(4)).days // 7
        assert h in (1, 2)
        assert r.forecast_units == pytest.approx(max(0.0, intercept + slope * (4 + h)))
        assert r.mean_weekly_units == pytest.approx(y.mean())
    assert len(got) == 6


@pytest.mark.parametrize("list_size", [2, 64])
def test_recommendations_equal_brute_force(spark, monkeypatch, list_size):
    monkeypatch.setattr(insights, "LIST_SIZE", list_size)
    lines = spark.createDataFrame([  # made-up order lines for the test
        ("O1", "P1"), ("O1", "P2"), ("O2", "P1"), ("O3", "P3"), ("O4", "P2"), ("O4", "P4"), ("O5", "P5"),
        ("O6", "P1"), ("O6", "P6"), ("O7", None)], "order_id string, product_id string")
    orders = spark.createDataFrame([("O1", "C1"), ("O2", "C2"), ("O3", "C3"), ("O4", "C2"), ("O5", "C4"),
                                    ("O6", "C3"), ("O7", "C5")], "order_id string, customer_id string")
    customers = spark.createDataFrame([("C1", "A"), ("C2", "A"), ("C3", "A"), ("C4", "B"), ("C5", "B"),
                                       ("C6", "A"), (None, "A")], "customer_id string, customer_segment string")
    got = {}
    for r in insights.order_recommendation(lines, orders, customers, k=2).collect():
        got.setdefault(r.customer_id, []).append((r.recommendation_rank, r.product_id))
    # brute force
    bought = {"C1": {"P1", "P2"}, "C2": {"P1", "P2", "P4"}, "C3": {"P3", "P1", "P6"}, "C4": {"P5"}, "C5": set()}
    seg = {"C1": "A", "C2": "A", "C3": "A", "C4": "B", "C5": "B", "C6": "A"}
    pop = {}
    for c, ps in bought.items():
        for p in ps:
            pop.setdefault(seg[c], {}).setdefault(p, set()).add(c)
    for c, s in seg.items():
        ranking = sorted(pop.get(s, {}), key=lambda p: (-len(pop[s][p]), p))
        want = [p for p in ranking if p not in bought.get(c, set())][:2]
        assert [p for _, p in sorted(got.get(c, []))] == want, c


def test_stock_moves_balance_each_product(spark, sf001):
    rows = plans.inventory_optimisation(spark, sf001).collect()
    assert rows
    per_product = {}
    for r in rows:
        moved, n = per_product.get(r.product_id, (0, 0))
        per_product[r.product_id] = (moved + r.stock_move, n + 1)
        assert 0 <= r.recommended_reorder_level <= r.target_stock
    for moved, n in per_product.values():
        assert abs(moved) <= n  # only rounding to whole units is left over


def test_fulfilment_metrics_rates(spark, sf001):
    rows = plans.fulfilment_metrics(spark, sf001).collect()
    assert rows
    for r in rows:
        for v in (r.fulfilment_rate, r.return_rate, r.clean_order_rate):
            assert v is None or 0.0 <= v <= 1.0
        assert r.shipped_lines <= r.order_lines
    assert sum(r.order_lines for r in rows) > sum(r.shipped_lines for r in rows)


def test_satisfaction_and_punctuality_come_from_reviews_and_promises(spark):
    """Made-up orders, reviews and promises, with repeats, junk and scores out of range."""
    fact = spark.createDataFrame(
        [(1, "O1", "DELIVERED", True, None, True, 2, 1, 20250110), (1, "O1", "DELIVERED", True, None, True, 2, 1, 20250110),
         (1, "O2", "DELIVERED", True, None, True, 2, 1, 20250120), (None, "O3", None, None, None, None, None, 1, None)],
        "warehouse_key long, order_id string, shipment_status string, is_fulfilled boolean, latest_event_status string, "
        "is_valid_shipment boolean, fulfillment_days long, quantity long, delivery_date_key int")
    warehouses = spark.createDataFrame([(1, "W1")], "dim_warehouse_key long, warehouse_id string")
    stock = spark.createDataFrame([("W1", 10)], "warehouse_id string, stock_quantity long")
    reviews = spark.createDataFrame(
        [("R1", "O1", "survey", 5, "01/12/2025"), ("R1", "O1", "survey", 5, "01/12/2025"), ("R1", "O1", "survey", 2, "01/13/2025"),
         ("R2", "O2", None, 5, "n/a"), ("R3", "O2", "survey", 9, None), ("R4", "O3", "survey", 1, None), ("R5", None, "survey", 1, None)],
        "review_id string, order_id string, source string, score long, review_date string")
    promises = spark.createDataFrame([("O1", " 2025-01-10"), ("O2", "01/19/2025"), ("O2", "1/25/2025"), ("O3", "n/a"), (None, "01/01/2025")],
                                     "order_id string, promised_date string")
    got = {r.warehouse_id: (r.order_lines, r.customer_satisfaction, r.reviews, r.on_time_rate)
           for r in insights.fulfilment_metrics(fact, warehouses, stock, reviews, promises).collect()}
    assert got == {"W1": (3, 3.5, 2, 0.5), None: (1, 1.0, 1, None)}


def test_demand_forecast_job(spark, sf001):
    df = plans.demand_forecast(spark, sf001)
    assert df.count() > 0 and df.where("forecast_units < 0").count() == 0


def test_order_recommendation_job(spark, sf001):
    df = plans.order_recommendation(spark, sf001)
    per = df.groupBy("customer_id").count().where("count > 5").count()
    assert df.count() > 0 and per == 0
