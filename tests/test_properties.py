"""Properties that must hold whatever the data: idempotent upserts, diffs
that rebuild the new snapshot, subtotals that add up, and results that do not
depend on partitioning."""

from __future__ import annotations

import os
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from table_compare import as_rows
from lakeyard.operators.aggregates import subtotals
from lakeyard.operators.loading import upsert_scd1
from lakeyard.plans import changes, star

ROWS = st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["a", "b", None])), max_size=8)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=ROWS, batch=ROWS)
def test_upsert_is_idempotent(spark, target, batch):
    t = spark.createDataFrame([(k, v, True) for k, v in dict(target).items()],
                              "k int, v string, is_active boolean")
    b = spark.createDataFrame(list(dict(batch).items()), "k int, v string")
    once = upsert_scd1(t, b, ["k"])
    twice = upsert_scd1(once, b, ["k"])
    assert as_rows(once.collect()) == as_rows(twice.collect())
    assert once.count() == len(set(dict(target)) | set(dict(batch)))


def test_diff_applied_to_old_snapshot_gives_new(spark, data_root):
    folder = os.path.join(data_root, "odd")
    old = changes._state(spark, folder, "orders", changes.MID_YEAR_MS).where("is_active")
    new = changes._state(spark, folder, "orders").where("is_active")
    diff = changes.diff_snapshots(spark, folder)
    kept = old.join(diff.where("change <> 'insert'"), "order_id", "left_anti").select("order_id", "amount", "status")
    changed = diff.where("change <> 'delete'").select("order_id", F.col("new_amount").alias("amount"),
                                                      F.col("new_status").alias("status"))
    rebuilt = kept.unionByName(changed)
    assert as_rows(rebuilt.collect()) == as_rows(new.select("order_id", "amount", "status").collect())


def test_rollup_subtotals_add_up(spark, data_root):
    out = star.sales_rollup(spark, os.path.join(data_root, "odd")).collect()
    detail = [r for r in out if r["store_name"] is not None]
    grand = [r for r in out if r["country"] is None]
    assert len(grand) == 1
    # Amounts have two decimals, so rounding the sums to two places is exact.
    assert sum(r["total_sales"] for r in detail) == grand[0]["total_sales"]
    for country in {r["country"] for r in detail}:
        sub = [r for r in out if r["country"] == country and r["region"] is None][0]["total_sales"]
        parts = sum(r["total_sales"] for r in out
                    if r["country"] == country and r["region"] is not None and r["store_name"] is None)
        assert parts == sub


def test_subtotals_do_not_depend_on_partitioning(spark):
    rows = [(f"c{i % 3}", f"r{i % 5}", f"s{i % 7}", Decimal(i) / 4) for i in range(200)]
    df = spark.createDataFrame(rows, "a string, b string, c string, v decimal(14,2)")
    one = subtotals(df.coalesce(1), ["a", "b", "c"], {"t": "v"}, "cube")
    many = subtotals(df.repartition(9, "c"), ["a", "b", "c"], {"t": "v"}, "cube")
    assert as_rows(one.collect()) == as_rows(many.collect())
