"""The lasting order warehouse: runs over successive days, repeated runs, lost rows and resets."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_compare import as_rows, duck
from lakeyard.plans import order_warehouse as ow
from lakeyard.sources.tables import table_path

TABLES = ("src_customers", "src_orders")


@pytest.fixture()
def arriving(spark, data_root, scratch):
    """A source folder, and a function that lets the extracts of some days arrive in it."""
    source, folder = os.path.join(data_root, "odd"), f"{scratch}/in"

    def deliver(condition: str) -> None:
        for table in TABLES:
            days = spark.read.parquet(table_path(source, table)).where(condition)
            days.write.mode("append").parquet(table_path(folder, table))

    return source, folder, deliver


def _lose_one_order(spark, folder):
    """Rewrite the warehouse's orders without one row."""
    current = ow.open_warehouse(spark, folder)
    kept = spark.createDataFrame(current.table("orders").orderBy("order_id").collect()[1:], ow.TABLES["orders"].ddl)
    current.tables.cleared("orders").write("orders", kept).commit()


def test_successive_and_repeated_runs_equal_one_run(spark, arriving):
    source, folder, deliver = arriving
    deliver("month(extract_date) <= 5")
    ow.run_order_warehouse(spark, folder)
    deliver("month(extract_date) > 5")
    first = as_rows(ow.run_order_warehouse(spark, folder).collect())
    assert first == as_rows(ow.run_order_warehouse(spark, folder).collect())
    assert first == as_rows(duck(source).execute(ow.RUN_ORDER_WAREHOUSE_SQL).fetchall())
    assert as_rows(ow.elt_load(spark, folder).collect()) == as_rows(duck(source).execute(ow.ELT_LOAD_SQL).fetchall())
    warehouse = ow.open_warehouse(spark, folder)
    staged = spark.read.parquet(warehouse.staging_path("orders"))
    assert staged.count() == spark.read.parquet(table_path(source, "src_orders")).count()
    assert spark.read.parquet(warehouse.audit_path("data_inventory")).count() == 6
    assert spark.read.parquet(warehouse.audit_path("universe_compare_log")).count() == 6
    assert spark.table("lakeyard_dw.orders").count() == len(first)


def test_a_day_writes_only_what_it_changes(spark, arriving):
    _, folder, deliver = arriving
    deliver("extract_date < '2024-12-01'")
    base = ow.load_new_batches(spark, folder).tables.layers
    deliver("extract_date = '2024-12-03'")
    after = ow.load_new_batches(spark, folder).tables.layers
    lines = spark.read.parquet(table_path(folder, "src_orders")).where("extract_date = '2024-12-03'")
    assert after["orders"][:-1] == base["orders"]
    assert after["orders"][-1][1] == lines.select("order_id").distinct().count()


def test_a_lost_row_is_reported(spark, arriving):
    _, folder, deliver = arriving
    deliver("month(extract_date) = 3")
    assert {r["status"] for r in ow.reconcile_counts(spark, folder).collect()} == {"OK"}
    assert ow.missing_loaded_keys(spark, folder).isEmpty()
    _lose_one_order(spark, folder)
    assert {r["table_name"]: r["status"] for r in ow.reconcile_counts(spark, folder).collect()} == {
        "customers": "OK", "orders": "MISMATCH"}
    assert ow.reconcile_checksums(spark, folder).first()["status"] == "MISMATCH"
    assert {r["table_name"] for r in ow.missing_loaded_keys(spark, folder).collect()} == {"orders"}


def test_reset_keeps_the_audit_and_the_next_run_loads_all(spark, arriving):
    _, folder, deliver = arriving
    deliver("month(extract_date) = 4")
    before = as_rows(ow.run_order_warehouse(spark, folder).collect())
    for _ in range(2):
        counts = dict(ow.reset_warehouse_tables(spark, folder).collect())
        assert counts["orders"] == counts["customers"] == 0
        assert counts["data_inventory"] == counts["universe_compare_log"] == 2 and counts["load_history"] > 0
    assert as_rows(ow.run_order_warehouse(spark, folder).collect()) == before
    assert ow.elt_load(spark, folder).where(F.col("row_count_dw").isNull()).isEmpty()


def test_a_load_without_input_fails(spark, scratch):
    with pytest.raises(RuntimeError, match="begin check"):
        ow.elt_load(spark, scratch)
