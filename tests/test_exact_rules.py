"""Rules that a small slip would break, on literal rows (the values are made up for the tests)."""

from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from retailflow.functions.events import event_document, event_timestamp
from retailflow.functions.text import leading_iso_date, phone_number
from retailflow.operators import anomalies, profiling, star
from retailflow.plans import staging as jobs
from retailflow.plans.incremental import Snapshot
from retailflow.sources import layout, schemas
from retailflow.sources.tables import conform, table_path

GOOD = '{"event_id":"E1","order_id":"O1","note":"]},{"}'


@pytest.mark.parametrize("text, valid", [
    (GOOD, True), (GOOD + "\n", True), (" " + GOOD, True), (GOOD + " x", False), (GOOD + GOOD, False), (GOOD + "," + GOOD, False),
    (GOOD + "]", False), ("{'event_id':'E1'}", False), ('{"event_id":"E1","n":NaN}', False), ("[" + GOOD + "]", False),
    (GOOD[:-3], False), ("", False), (None, False)])
def test_only_one_whole_json_object_counts(spark, text, valid):
    row = spark.createDataFrame([(text,)], "raw string").select(event_document("raw").alias("d")).first()
    assert (row.d is not None and row.d.event_id == "E1") == valid


def test_text_behind_a_value_makes_it_invalid(spark):
    df = spark.createDataFrame([("123\n", "2025-01-01T00:00:00\n", "2025-01-02xyz"), ("123", "2025-01-01T00:00:00", "2025-01-02 10:00:00"),
                                ("+5", "x", "2025-01-021")], "phone string, at string, day string")
    got = df.select(phone_number("phone"), event_timestamp("at").isNotNull(), leading_iso_date("day").isNotNull()).collect()
    assert [tuple(r) for r in got] == [(None, False, False), (123, True, True), (5, False, False)]


def test_values_are_rounded_once(spark):
    rows = spark.range(1_000_001).selectExpr("'P1' product_id", "'W1' warehouse_id", "1L stock_quantity",
                                             "if(id < 500000, 1L, 0L) reorder_level")
    assert star.inventory_summary(rows).first().avg_reorder_level == 0
    counts = profiling.count_values(spark.range(20_001).selectExpr("if(id = 0, 'a', 'b') v"), "t", ["v"])
    assert profiling.value_share(counts).where("value = 'a'").first().pct == 0.0


def test_columns_without_values_keep_their_row(spark):
    empty = profiling.count_values(spark.createDataFrame([(None,)], "x double"), "t", ["x"]).union(
        profiling.count_values(spark.createDataFrame([], "y double"), "t", ["y"]))
    assert {tuple(r) for r in profiling.numeric_stats(empty, ["x", "y"], ["x", "y"], ["x", "y"]).collect()} == {
        (c, *[None] * 8) for c in "xy"}


@pytest.mark.parametrize("number, text", [("7", "7"), ("1.50", "1.5"), ("1e3", "1000.0"), ("-0.25", "-0.25"),
                                          ("12345678901234567890123", "12345678901234567890123"), ('"1.50"', "1.50")])
def test_numbers_become_their_decimal_text(spark, number, text):
    """Whole numbers keep every digit, fractions lose needless zeros, exponents are written out; strings stay as they are."""
    row = spark.createDataFrame([(f'{{"event_id":{number}}}',)], "raw string").select(event_document("raw").alias("d")).first()
    assert row.d.event_id == text


def test_empty_inventory_counts_nothing(spark):
    none = spark.createDataFrame([], schemas.RAW["raw_inventory"])
    assert anomalies.inventory_coverage(none, spark.createDataFrame([], schemas.RAW["raw_products"])).first().inventory_rows == 0


def test_longer_ids_load_and_over_long_ones_fail(spark):
    def load(order_id):
        df = spark.createDataFrame([(order_id,)], "order_id string").selectExpr(
            "order_id", *[f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in schemas.STG["stg_orders"].fields[1:]])
        return conform(df, schemas.STG["stg_orders"], schemas.STG_WIDTHS["stg_orders"], "stg_orders").first().order_id
    assert load("O1000000000") == "O1000000000"
    with pytest.raises(Exception, match="longer than"):
        load("O" * 21)


def test_staging_jobs_store_their_table(spark, tiny, tmp_path):
    for _ in range(2):
        stored = jobs.stage_orders(spark, tiny, str(tmp_path))
        assert spark.read.parquet(table_path(str(tmp_path), "stg_orders")).count() == stored.count() > 0


def test_months_are_written_in_few_files(spark, tmp_path):
    rows = spark.range(2000).repartition(16).selectExpr(
        "cast(id as string) order_id", "'C' customer_id", "date_add(date'2025-01-01', cast(id % 90 as int)) order_date",
        "'PLACED' order_status", "cast(1 as decimal(10,2)) total_amount", "'card' payment_method", "'WEB' channel")
    layout.write_layer_table(rows, str(tmp_path), "stg_orders", schemas.STG["stg_orders"])
    assert len(list(tmp_path.glob("stg_orders.parquet/part=*/*.parquet"))) == 3


def test_a_full_load_does_not_shuffle_rows_into_parts(spark, tmp_path):
    rows = spark.range(0, 2000, 1, 4).selectExpr(
        "cast(id as string) order_id", "'C' customer_id", "date_add(date'2025-01-01', cast(id % 90 as int)) order_date",
        "'PLACED' order_status", "cast(1 as decimal(10,2)) total_amount", "'card' payment_method", "'WEB' channel")
    assert jobs.store(rows, "stg_orders", str(tmp_path)).count() == 2000
    assert len(list(tmp_path.glob("stg_orders.parquet/part=*/*.parquet"))) == 4 * 3  # each task wrote its own rows


def test_a_broken_manifest_is_an_error(spark, tmp_path):
    assert Snapshot(spark, str(tmp_path / "new")).parts("stg", "stg_orders") == {}
    (tmp_path / "_manifest").mkdir()
    (tmp_path / "_manifest" / "part-0.parquet").write_text("not a table")  # deliberately corrupted
    with pytest.raises(Exception) as error:
        Snapshot(spark, str(tmp_path)).parts("stg", "stg_orders")
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"
