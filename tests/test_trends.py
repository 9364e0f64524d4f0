import datetime as dt

import pytest

from retailflow.operators import trends
from retailflow.plans import curated, trends as jobs
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name", ["order_lifecycle", "sales_cube"])
def test_equals_sql(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), getattr(jobs, f"{name.upper()}_SQL"))


def test_steps_of_one_order(spark):
    at = lambda h: dt.datetime(2025, 1, 1, h)
    events = spark.createDataFrame(
        [("E1", "O1", "CREATED", at(0), "SUCCESS"), ("E1", "O1", "CREATED", at(0), "SUCCESS"), ("E2", "O1", "PAID", at(3), "SUCCESS"),
         ("E3", "O1", None, at(3), "FAILED"), ("E4", "O2", "CREATED", at(5), "SUCCESS")],
        "event_id string, order_id string, event_type string, event_timestamp timestamp_ntz, event_status string")
    got = {(r.from_event, r.to_event): (r.step_count, r.order_count, r.median_hours) for r in trends.order_lifecycle(events).collect()}
    assert got == {("CREATED", "PAID"): (1, 1, 3.0), ("PAID", None): (1, 1, 0.0)}


def test_event_time_range(spark, odd):
    row = jobs.event_time_range(spark, odd).collect()
    assert len(row) == 1 and row[0].earliest_event < row[0].latest_event


def test_staged_customers_are_masked_by_role(spark, odd):
    masked = curated.masked_staged_customers(spark, odd)
    assert masked.columns[:2] == ["role", "customer_id"] and "dim_customer_key" not in masked.columns
    public = masked.where("role = 'PUBLIC'").select("email", "phone").distinct().collect()
    assert [tuple(r) for r in public] == [("********", "XXX-XXX-XXXX")]
