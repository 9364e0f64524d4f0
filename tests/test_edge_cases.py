"""Hand-written cases with literal expected rows (the values are made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest

from retailflow.functions.masking import mask_email, mask_phone
from retailflow.operators import anomalies, changes, incremental, profiling, staging, star
from retailflow.sources import schemas

D = Decimal


def orders(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW["raw_orders"])


def test_stage_orders_rules(spark):
    df = orders(spark, [("O1", "C1", "02/30/2025", "PLACED", D("10.00"), "card", "web"),
                        ("O2", "C1", "1/5/2025", "PLACED", D("0.00"), "card", "web"),
                        ("O3", "C1", "1/5/2025", None, D("5.00"), "card", "web"),
                        ("O4", "C1", "1/5/2025", "PROCESSING", D("5.00"), "card", "web"),
                        ("O5", "C1 ", "01/05/2025", " placed ", D("5.00"), " card", "Web  ")])
    rows = staging.stage_orders(df).collect()
    assert [(r.order_id, r.customer_id, r.order_status, r.channel, r.payment_method) for r in rows] == \
        [("O5", "C1 ", "PLACED", "WEB", "CARD")]
    assert rows[0].order_date == dt.date(2025, 1, 5)


def _ship(spark, rows, order_rows):
    s = spark.createDataFrame(rows, schemas.RAW["raw_shipments"])
    return {r.shipment_id: r.rejection_reason
            for r in staging.stage_shipments(s, staging.stage_orders(orders(spark, order_rows))).collect()}


def test_shipment_reasons(spark):
    o = [("O1", "C1", "03/10/2025", "SHIPPED", D("5.00"), "card", "web"),
         ("O2", "C1", "03/01/2025", "SHIPPED", D("5.00"), "card", "web")]
    got = _ship(spark, [("S1", "O1", "W1", "03/01/2025", None, "x"),
                        ("S2", "O1", "W1", "03/05/2025", "03/04/2025", "x"),
                        ("S3", "O1", "W1", "03/05/2025", "03/06/2025", "x"),
                        ("S4", "O2", "W1", "03/01/2025", "03/01/2025", "x"),
                        ("S5", "O9", "W1", "01/01/2025", "01/02/2025", "x")], o)
    assert got == {"S1": "UNPARSEABLE_DATE", "S2": "DELIVERY_BEFORE_SHIPMENT", "S3": "SHIPMENT_BEFORE_ORDER",
                   "S4": None, "S5": None}


def test_stage_inventory_stock_rules(spark):
    df = spark.createDataFrame([("I1", "P1", "W1", 0, 1, "2025-01-01 08:00:00"), ("I2", "P1", "W1", -1, 1, None),
                                ("I3", "P1", "W1", None, 1, None), ("I4", None, "W1", 5, 1, None)],
                               schemas.RAW["raw_inventory"])
    rows = staging.stage_inventory(df).collect()
    assert [(r.inventory_id, r.last_updated) for r in rows] == [("I1", dt.date(2025, 1, 1))]


def test_stage_events_drops_missing_and_null_keys(spark):
    docs = ['{"order_id":"O1","event_timestamp":"2025-01-01T00:00:00","event_status":"success"}',
            '{"event_id":null,"order_id":"O1","event_timestamp":"2025-01-01T00:00:00","event_status":"success"}',
            '{"event_id":"E3","order_id":"O1","event_timestamp":"bad-ts","event_status":"success"}',
            '{"event_id":"E4","order_id":"O1","event_timestamp":"2025-01-01T00:00:00","event_status":" Failed "}']
    rows = staging.stage_events(spark.createDataFrame([(d,) for d in docs], "raw string")).collect()
    assert [(r.event_id, r.event_status) for r in rows] == [("E4", "FAILED")]


def test_product_stock_flags(spark):
    products = spark.createDataFrame([("P1", "a", "c", "s", D("1.00")), ("P2", "b", "c", "s", D("1.00")),
                                      ("P3", "c", "c", "s", D("1.00")), ("P4", "d", "c", "s", D("1.00"))],
                                     schemas.STG["stg_products"])
    inv = spark.createDataFrame([("I1", "P1", "W1", 10, 10, None), ("I2", "P2", "W1", 30, 10, None),
                                 ("I3", "P3", "W1", 31, 10, None)], schemas.STG["stg_inventory"])
    got = {r.product_id: (r.is_low_stock, r.is_overstock, r.total_stock_quantity)
           for r in star.product_rows(products, inv).collect()}
    assert got == {"P1": (True, False, 10), "P2": (False, False, 30), "P3": (False, True, 31),
                   "P4": (False, False, 0)}


def test_best_shipment_prefers_valid(spark):
    ships = spark.createDataFrame(
        [("S1", "O1", "W1", dt.date(2025, 1, 1), None, "X", False, "UNPARSEABLE_DATE"),
         ("S2", "O1", "W2", dt.date(2025, 1, 5), dt.date(2025, 1, 6), "DELIVERED", True, None),
         ("S3", "O1", "W2", None, None, "X", True, None)], schemas.STG["stg_shipments"])
    assert [r.shipment_id for r in star.best_shipment(ships).collect()] == ["S2"]


def test_reconciliation_edges(spark):
    demand = spark.createDataFrame(
        [("P1", None, 5, 1, dt.date(2025, 2, 1)), ("P2", "W1", 4, 2, dt.date(2025, 1, 31)),
         ("P3", "W1", 4, 2, dt.date(2025, 2, 1))],
        "product_id string, warehouse_id string, total_qty_ordered long, order_line_count long, last_order_date date")
    inv = spark.createDataFrame([("I1", "P9", "W1", 5, 1, dt.date(2025, 1, 1)),
                                 ("I2", "P2", "W1", 50, 10, dt.date(2025, 1, 1)),
                                 ("I3", "P3", "W1", 50, 10, dt.date(2025, 1, 1))], schemas.STG["stg_inventory"])
    got = {r.product_id: r for r in star.inventory_reconciliation(demand, inv).collect()}
    assert got["P1"].reconciliation_status == "NO_INVENTORY_RECORD" and got["P1"].missing_from_inventory
    assert got["P9"].total_qty_ordered == 0 and got["P9"].demand_exceeds_stock is None
    assert got["P2"].stale_inventory is False and got["P3"].stale_inventory is True
    assert got["P2"].reconciliation_status == "OVERSTOCK"


def test_changes_update_pair_in_either_order_and_unknown_delete(spark):
    schema = schemas.CHANGE["order_changes"]
    rows = [("O1", "C1", "1/5/2025", "PLACED", D("9.00"), "card", "web", "INSERT", True, 7),
            ("O1", "C1", "1/5/2025", "PLACED", D("1.00"), "card", "web", "DELETE", True, 7),
            ("O2", "C1", "1/5/2025", "PLACED", D("0.00"), "card", "web", "INSERT", True, 8),
            ("O2", None, None, None, None, None, None, "DELETE", True, 8),
            ("O9", None, None, None, None, None, None, "DELETE", False, 9)]
    stg = staging.stage_orders(orders(spark, [("O1", "C1", "1/5/2025", "PLACED", D("1.00"), "card", "web"),
                                              ("O2", "C1", "1/5/2025", "PLACED", D("3.00"), "card", "web"),
                                              ("O3", "C1", "1/5/2025", "PLACED", D("3.00"), "card", "web")]))
    for ordering in (rows, list(reversed(rows))):
        out = incremental.merge_orders(stg, spark.createDataFrame(ordering, schema))
        assert sorted((r.order_id, r.total_amount) for r in out.collect()) == [("O1", D("9.00")), ("O3", D("3.00"))]


def test_masks(spark):
    df = spark.createDataFrame([("a@b@c.d", "555"), ("abc", None), (None, None)], "email string, phone string")
    analyst = [r[0] for r in df.select(mask_email("email", "ANALYST")).collect()]
    assert analyst == ["*****@c.d", "abc", None]
    other = df.select(mask_email("email", "INTERN"), mask_phone("phone", "INTERN")).collect()
    assert all(r[0] == "********" and r[1] == "XXX-XXX-XXXX" for r in other)
    admin = [r[0] for r in df.select(mask_phone("phone", "ADMIN")).collect()]
    assert admin == ["555", None, None]


def test_amount_bucket_gap(spark):
    df = spark.createDataFrame([(D("499.50"),), (None,), (D("99.99"),)], "total_amount decimal(10,2)")
    assert {r.bucket: r.cnt for r in profiling.amount_histogram(df).collect()} == {"5000+": 2, "Under 100": 1}


def test_null_status_is_not_invalid(spark):
    df = orders(spark, [("O1", "C1", None, None, None, None, None), ("O2", "C1", None, "lost", None, None, None)])
    assert [r.order_id for r in anomalies.invalid_order_statuses(df).collect()] == ["O2"]


def test_delivered_with_one_delayed_sibling(spark):
    o = orders(spark, [("O1", "C1", None, "Delivered", None, None, None)])
    s = spark.createDataFrame([("S1", "O1", "W1", None, None, "DELIVERED"), ("S2", "O1", "W1", None, None, "DELAYED")],
                              schemas.RAW["raw_shipments"])
    assert [r.shipment_status for r in anomalies.delivered_without_delivery(o, s).collect()] == ["DELAYED"]


def test_change_feed_round_trip(spark):
    old = orders(spark, [("O1", "C1", "d", "A", D("1.00"), "p", "c"), ("O1", "C1", "d", "A", D("1.00"), "p", "c"),
                         ("O2", None, None, None, None, None, None)])
    new = orders(spark, [("O1", "C1", "d", "A", D("1.00"), "p", "c"), ("O2", "C2", None, None, None, None, None),
                         ("O3", "C3", None, None, None, None, None)])
    got = sorted(((r.order_id, r.customer_id, r.cdc_action, r.cdc_is_update)
                  for r in changes.change_feed(old, new, "order_id").collect()), key=repr)
    assert got == sorted([("O1", "C1", "DELETE", False), ("O2", None, "DELETE", True),
                          ("O2", "C2", "INSERT", True), ("O3", "C3", "INSERT", False)], key=repr)


@pytest.mark.parametrize("text,expected", [("555-123-4567", None), ("5551234567", 5551234567), ("+15551234567", 15551234567),
                                           ("(555) 123", None), (None, None)])
def test_phone_numbers(spark, text, expected):
    from retailflow.functions.text import phone_number
    df = spark.createDataFrame([(text,)], "phone string")
    assert df.select(phone_number("phone")).first()[0] == expected


def test_date_keys_and_calendar(spark):
    cal = star.dim_date(spark).orderBy("date_key").collect()
    assert len(cal) == 90 and cal[0].date_key == 20250101 and cal[-1].full_date == dt.date(2025, 3, 31)
    assert cal[0].month_name == "Jan" and cal[0].day_of_week == "Wed" and cal[3].is_weekend
