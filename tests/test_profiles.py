import pytest

from retailflow.plans import profiles
from tests.oracle import assert_same, duck

CASES = ["column_profile", "duplicate_values", "numeric_stats", "date_range", "phone_stats",
         "name_length_stats", "value_counts", "value_share", "cross_counts", "revenue_by_channel_payment",
         "stock_histogram", "amount_histogram", "price_histogram", "top_products_by_stock", "top_customers",
         "price_extremes", "email_domains", "warehouse_stock", "daily_update_trend", "monthly_orders",
         "monthly_channel_sales", "monthly_shipments", "category_price_stats", "lead_time_stats",
         "lead_time_by_warehouse", "lead_time_by_status"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(profiles, name)(spark, folder)
    assert_same(df, duck(folder), getattr(profiles, name.upper() + "_SQL"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distincts_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = {(r.table_name, r.column_name): (r.total_rows, r.distinct_count)
             for r in profiles.column_profile(spark, folder).collect()}
    approx = profiles.approx_column_distincts(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        rows, d = exact[(r.table_name, r.column_name)]
        assert r.total_rows == rows
        if d == 0:
            assert r.approx_distinct == 0
        else:
            assert abs(r.approx_distinct - d) <= 0.05 * d, (r, d)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_quartiles_rank_within_one_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    got = {r.measure: r for r in profiles.approx_amount_quantiles(spark, folder).collect()}
    for measure, table in (("total_amount", "raw_orders"), ("price", "raw_products")):
        values = sorted(float(v) for (v,) in con.sql(f"SELECT {measure} FROM {table} WHERE {measure} IS NOT NULL")
                        .fetchall())
        n = len(values)
        for p, field in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = getattr(got[measure], field)
            assert v in values
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n, (measure, field, v, lo, hi, target)
