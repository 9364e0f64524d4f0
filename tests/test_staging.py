import pytest

from retailflow.plans import staging as plans
from tests.oracle import assert_same, duck

CASES = ["stage_customers", "stage_orders", "stage_products", "stage_shipments", "stage_inventory",
         "stage_events", "stage_order_items", "shipment_dq_summary", "order_line_summary"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(plans, name)(spark, folder)
    assert_same(df, duck(folder), getattr(plans, name.upper() + "_SQL"))


def test_load_staging_layer_counts(spark, sf001):
    assert_same(plans.load_staging_layer(spark, sf001), duck(sf001), plans.LOAD_STAGING_LAYER_SQL)


def test_over_long_text_fails_the_load(spark):
    from pyspark.errors import PySparkException

    from retailflow.sources import schemas
    from retailflow.sources.tables import conform
    row = ("C1", "n", "e", "p", "c", "TOO-LONG-STATE", "R", "S")
    df = spark.createDataFrame([row], schemas.STG["stg_customers"])
    shaped = conform(df, schemas.STG["stg_customers"], schemas.STG_WIDTHS["stg_customers"], "stg_customers")
    with pytest.raises(PySparkException):
        shaped.collect()


def test_stage_inventory_fails_on_text_that_is_not_a_date(spark):
    from pyspark.errors import PySparkException

    from retailflow.operators import staging
    from retailflow.sources import schemas
    df = spark.createDataFrame([("I1", "P1", "W1", 5, 1, "yesterday")], schemas.RAW["raw_inventory"])
    with pytest.raises(PySparkException):
        staging.stage_inventory(df).collect()


def test_event_timestamp_shapes(spark):
    from retailflow.operators import staging
    docs = [  # made-up event documents covering each timestamp shape
        '{"event_id":"E1","order_id":"O1","event_timestamp":"2025-01-16T18:51:10","event_status":"success"}',
        '{"event_id":"E2","order_id":"O1","event_timestamp":"2025-01-16 18:51:10.123456","event_status":"x"}',
        '{"event_id":"E3","order_id":"O1","event_timestamp":"2025-01-16T18:51:10Z"}',
        '{"event_id":"E4","order_id":"O1","event_timestamp":"2025-01-16T18:51:10+05:30"}',
        '{"event_id":5,"order_id":"O1","event_timestamp":"1736000000"}',
        '{"event_id":"E6","order_id":"O1","event_timestamp":"2025-01-16"}',
        '{"event_id":"E7","order_id":"O1","event_timestamp":"bad-ts"}',
        '{"event_id":"E8","order_id":"O1","Event_Type":"x","event_ty',
        None,
    ]
    df = spark.createDataFrame([(d,) for d in docs], "raw string")
    got = [(r.event_id, None if r.event_timestamp is None else r.event_timestamp.isoformat(), r.event_type)
           for r in staging.parse_events(df).collect()]
    assert got == [("E1", "2025-01-16T18:51:10", None), ("E2", "2025-01-16T18:51:10.123456", None),
                   ("E3", "2025-01-16T18:51:10", None), ("E4", "2025-01-16T18:51:10", None),
                   ("5", None, None), ("E6", None, None), ("E7", None, None), (None, None, None),
                   (None, None, None)]
