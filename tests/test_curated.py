import pytest

from retailflow.plans import curated
from retailflow.plans.curated import Star
from tests.oracle import assert_same, duck


def _keys_are_one_to_n(df, key):
    keys = [r[0] for r in df.select(key).collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


@pytest.fixture(scope="module")
def stars(spark, sf001, odd):
    return {"sf001": (Star.from_raw(spark, sf001), sf001), "odd": (Star.from_raw(spark, odd), odd)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,key,sql", [
    ("dim_customer", "dim_customer_key", curated.DIM_CUSTOMER_ROWS_SQL),
    ("dim_product", "dim_product_key", curated.DIM_PRODUCT_ROWS_SQL),
    ("dim_warehouse", "dim_warehouse_key", curated.DIM_WAREHOUSE_ROWS_SQL),
])
def test_dimensions(stars, which, name, key, sql):
    built, folder = stars[which]
    df = getattr(built, name)
    _keys_are_one_to_n(df, key)
    assert_same(df.drop(key), duck(folder), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fact_order(stars, which):
    built, folder = stars[which]
    fact = built.fact_order
    _keys_are_one_to_n(fact, "fact_order_key")
    natural = fact.drop("fact_order_key", "product_key", "customer_key", "warehouse_key")
    assert_same(natural, duck(folder), curated.FACT_ORDER_ROWS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["best_shipment", "latest_event", "product_demand", "inventory_reconciliation"])
def test_derived(stars, which, name):
    built, folder = stars[which]
    assert_same(getattr(built, name)(), duck(folder), getattr(curated, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["inventory_summary", "dim_date"])
def test_simple(spark, odd, name):
    assert_same(getattr(curated, name)(spark, odd), duck(odd), getattr(curated, name.upper() + "_SQL"))


def test_masked_customers(spark, odd):
    df = curated.masked_customers(spark, odd)
    assert_same(df.drop("dim_customer_key"), duck(odd), curated.MASKED_CUSTOMERS_ROWS_SQL)


def test_reconciliation_shows_every_status(stars):
    built, _ = stars["sf001"]
    statuses = {r[0] for r in built.inventory_reconciliation().select("reconciliation_status").distinct().collect()}
    assert {"NO_INVENTORY_RECORD", "OK"} <= statuses


def test_build_star_schema(spark, sf001):
    got = {r.table_name: r.row_count for r in curated.build_star_schema(spark, sf001).collect()}
    want = {r[0]: r[1] for r in duck(sf001).sql(curated.BUILD_STAR_SCHEMA_SQL).fetchall()}
    assert got == want


def test_copy_environment(spark, sf001):
    from retailflow.plans import operations
    from retailflow.sources.tables import scratch_root
    target = scratch_root(spark, "test-env")
    first = operations.copy_environment(spark, sf001, target)
    assert_same(first, duck(sf001), operations.COPY_ENVIRONMENT_SQL)
    again = operations.copy_environment(spark, sf001, target)  # replaces what the target held
    assert_same(again, duck(sf001), operations.COPY_ENVIRONMENT_SQL)


def test_sample_raw_rows_are_existing_rows(spark, sf001):
    from retailflow.plans import operations
    from tests.oracle import rows_of_spark
    sample = rows_of_spark(operations.sample_raw_rows(spark, sf001))
    every = set(rows_of_spark(spark.read.parquet(f"{sf001}/raw_orders.parquet")))
    assert len(sample) == 5 and all(r in every for r in sample)
