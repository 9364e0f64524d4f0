import pytest

from retailflow.plans import quality
from retailflow.sources import schemas
from tests.oracle import assert_same, duck

CASES = list(quality.ANOMALY_RULES) + [
    "anomaly_report", "row_counts", "null_key_counts", "duplicate_key_audit", "orphan_counts",
    "inventory_coverage", "duplicate_order_groups", "route_invalid_shipments", "landing_audit",
    "quarantine_invalid_rows"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(quality, name)(spark, folder)
    assert_same(df, duck(folder), getattr(quality, name.upper() + "_SQL"))


def test_route_rejects_keeps_null_rule_rows(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, bad boolean")
    kept, rejected = quality.route_rejects(df, df["bad"])
    assert sorted(r.id for r in kept.collect()) == [2, 3]
    assert [r.id for r in rejected.collect()] == [1]


def test_reject_counts_cover_every_reject_table(spark, sf001):
    got = {r.table_name: r.reject_count for r in quality.reject_counts(spark, sf001).collect()}
    assert set(got) == {"customers_rejects", "orders_rejects", "products_rejects", "inventory_rejects",
                        "events_rejects", "invalid_shipments"}
    assert got["invalid_shipments"] > 0 and got["orders_rejects"] > 0


def test_rejects_of_few_rows(spark, tmp_path):
    """Made-up landings with known faults: each reject table holds exactly the rows that cannot be carried."""
    landed = {
        "raw_customers": [("C1",), (None,), (None,)],
        "raw_orders": [("O1", "C1", "01/05/2025", "placed", 5), ("O2", "C1", "2025-01-05", "PLACED", 5), ("O3", "C1", "01/05/2025", "lost", 5),
                       ("O4", "C1", "01/05/2025", "PLACED", 0), (None, None, None, None, None)],
        "raw_products": [(None,), ("P1",)],
        "raw_shipments": [("S1", "O1", "W1", "01/05/2025", "01/04/2025"), ("S2", "O1", "W1", "01/05/2025", "01/05/2025"),
                          ("S3", "O1", "W1", "n/a", "01/04/2025")],
        "raw_inventory": [("I1", "P1", "W1", 0, 0), ("I2", None, "W1", 1, 1), ("I3", "P1", "W1", -1, 1), ("I4", "P1", "W1", 1, None)],
        "raw_events": [('{"event_id":"E1","order_id":"O1","event_timestamp":"2025-01-05 10:00:00","event_status":"success"}',),
                       ('{"event_id":"E2","order_id":"O1","event_timestamp":"2025-01-05 10:00:00","event_status":"retrying"}',), ("{",), (None,)],
    }
    columns = {"raw_orders": ["order_id", "customer_id", "order_date", "order_status", "total_amount"]}
    for name, rows in landed.items():
        fields = schemas.RAW[name].fields
        held = columns.get(name, [f.name for f in fields][:len(rows[0])])
        table = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c in ('total_amount', 'stock_quantity', 'reorder_level') else 'string'}"
                                                      for c in held))
        table.selectExpr(*[f"cast({f.name if f.name in held else 'null'} as {f.dataType.simpleString()}) {f.name}" for f in fields]
                         ).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert {r.table_name: r.reject_count for r in quality.reject_counts(spark, str(tmp_path)).collect()} == {
        "customers_rejects": 2, "orders_rejects": 4, "products_rejects": 1, "inventory_rejects": 3, "events_rejects": 3,
        "invalid_shipments": 1}
