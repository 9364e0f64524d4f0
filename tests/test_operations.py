import pytest
from pyspark.sql import functions as F

from retailflow.plans import operations
from tests.oracle import assert_same, duck


def test_fingerprints_tell_tables_apart(spark):
    rows = [("a", None, 1), (None, "a", 1), ("a", None, 1), ("", "b", None)]
    table = lambda r: operations.fingerprint(spark.createDataFrame(r, "x string, y string, n int"))
    same = table(rows)
    assert same == table(rows[::-1])
    for other in (rows[:3], rows + rows[:1], rows[:2] + rows[1:2] + rows[3:], [(None, "b", None)] + rows[:3],
                  [("a", None, 2), (None, "a", 0)] + rows[2:]):
        assert table(other) != same
    assert table([]) == (0, None, None)


def test_a_wrong_copy_fails(spark, odd, monkeypatch):
    assert_same(operations.copy_environment(spark, odd), duck(odd), operations.COPY_ENVIRONMENT_SQL)
    read = operations.read_table
    monkeypatch.setattr(operations, "read_table", lambda *a: read(*a).withColumn("order_id", F.upper(F.concat("order_id", F.lit("x")))))
    with pytest.raises(RuntimeError, match="raw_orders differs"):
        operations.copy_environment(spark, odd, tables=["raw_orders"])
