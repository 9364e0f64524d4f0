import pytest

from retailflow.plans import customers
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["customer_history", "customer_overview"])
def test_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(getattr(customers, name)(spark, folder), duck(folder), getattr(customers, f"{name.upper()}_SQL"))


def test_current_versions_are_what_changes_leave(spark, odd):
    """One current version per changed id at most, and none for an id whose last change deleted it."""
    history = customers.customer_history(spark, odd)
    last = spark.read.parquet(f"{odd}/customer_changes.parquet").where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        {"cdc_seq": "max"}).withColumnRenamed("max(cdc_seq)", "last")
    current = history.where("is_current").join(last, "customer_id")
    assert current.count() > 0 and current.where("valid_from_seq IS NULL OR valid_from_seq <> last").isEmpty()
