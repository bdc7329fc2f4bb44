"""Jobs and reports whose result has no reference SQL, checked against
brute-force computations, round trips and accuracy bounds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from lakeyard.plans import activity, order_warehouse, orders, star, star_load
from lakeyard.sources.tables import table_path


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_preview_returns_ten_unchanged_fact_rows(spark, odd):
    got = star.preview_sales(spark, odd)
    assert got.count() == 10
    fact = spark.read.parquet(table_path(odd, "fact_sales"))
    assert got.exceptAll(fact).count() == 0


def test_approx_percentiles_are_present_values_near_the_exact_ranks(spark, odd):
    got = {r["category"]: r for r in star.approx_median_sales_by_category(spark, odd).collect()}
    star_rows = (spark.read.parquet(table_path(odd, "fact_sales"))
                 .join(spark.read.parquet(table_path(odd, "dim_product")), "product_id")
                 .select("category", "sales_amount").collect())
    by_cat: dict = {}
    for r in star_rows:
        by_cat.setdefault(r["category"], []).append(r["sales_amount"])
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        assert got[cat]["n_lines"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9)):
            v = got[cat][col]
            assert v in values
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            assert lo - 0.01 * n <= q * n + 1 and hi + 0.01 * n >= q * n - 1


def test_default_promotion_member(spark, odd):
    dim = star_load.add_default_promotion(spark, odd)
    rows = {r["promotion_id"]: r for r in dim.collect()}
    assert rows[0]["promotion_name"] == "No Promotion" and rows[0]["promo_type"] == "None"
    listed = spark.read.parquet(table_path(odd, "dim_promotion")).select("promotion_id", "promotion_name").collect()
    assert {i: r["promotion_name"] for i, r in rows.items()} == dict(listed) | {0: "No Promotion"}


def test_star_load_splits_every_distinct_fact_row(spark, odd, scratch):
    report = {r["table_name"]: r for r in star_load.load_star_schema(spark, odd, root=scratch).collect()}
    distinct = spark.read.parquet(table_path(odd, "fact_sales")).dropDuplicates(["sales_id"]).count()
    fact = report["fact_sales"]
    assert fact["rows_loaded"] + fact["rows_rejected"] == distinct
    rejects = spark.read.parquet(f"{scratch}/fact_sales_rejects")
    assert rejects.where(F.size("reasons") == 0).count() == 0
    loaded = spark.read.parquet(f"{scratch}/fact_sales")
    assert loaded.where(F.col("quantity") <= 0).count() == 0
    assert loaded.join(spark.read.parquet(f"{scratch}/dim_product"), "product_id", "left_anti").count() == 0


def test_source_inventory_and_drift(spark, odd):
    inv = {r["dataset_name"]: r for r in order_warehouse.profile_sources(spark, odd).collect()}
    src = spark.read.parquet(table_path(odd, "src_orders"))
    assert inv["orders"]["actual_columns"] == ",".join(src.columns)
    assert inv["orders"]["row_count"] == src.count()
    drift = {r["dataset_name"]: r for r in orders.schema_drift(spark, odd).collect()}
    assert drift["orders"]["missing_columns"] == []
    assert drift["orders"]["unexpected_columns"] == ["extract_date", "file_row"]
    assert drift["customers"]["unexpected_columns"] == ["extract_date", "file_row", "segment", "country"]


def test_begin_check_missing_empty_and_header_only(spark, scratch):
    folder = f"{scratch}/in"
    os.makedirs(f"{folder}/src_orders.parquet")
    spark.createDataFrame([], "a int").write.mode("overwrite").parquet(f"{folder}/src_customers.parquet")
    ok = dict((r[0], (r[1], r[2])) for r in orders.check_inputs(spark, folder, ["src_customers", "src_orders",
                                                                                 "src_missing"]).collect())
    # An empty table still has a file with its schema, so it passes; an empty
    # folder has no bytes and a missing path is absent.
    assert ok == {"src_customers": (True, True), "src_orders": (True, False), "src_missing": (False, False)}
    with pytest.raises(RuntimeError):
        orders.check_input_files(spark, folder)


def test_staging_keeps_every_line_unchanged(spark, odd, scratch):
    staged = orders.stage_order_batches(spark, odd, target=f"{scratch}/stg")
    src = spark.read.parquet(table_path(odd, "src_orders"))
    assert staged.count() == src.count()
    back = staged.select("order_id", "file_row", "customer_id", "amount", "status", "updated_at",
                         F.to_date("batch_id").alias("extract_date"))
    assert back.exceptAll(src.select(*back.columns)).count() == 0
    assert staged.select("batch_id", "load_ts").distinct().count() == staged.select("batch_id").distinct().count()


def test_jdbc_export_round_trip(spark, odd):
    out = orders.export_orders_jdbc(spark, odd, table="T_ORDERS").first()
    assert out["rows_exported"] == orders.etl_orders_state(spark, odd).count()


def test_event_load_drops_only_copies(spark, odd, scratch):
    loaded = activity.load_app_events(spark, odd, target=f"{scratch}/events")
    raw = spark.read.parquet(table_path(odd, "app_events"))
    assert loaded.count() == raw.select("event_id").distinct().count()
    report = spark.read.json(f"{scratch}/events_load_report").first()
    assert report["copies_dropped"] == raw.count() - loaded.count()
