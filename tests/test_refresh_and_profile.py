"""The refreshed summary, value profiles, located differences and partial database writes."""

import os

import pytest
from pyspark.sql import functions as F

from lakeyard.operators.activity import sessions
from lakeyard.operators.quality import locate_differences
from lakeyard.plans import order_warehouse, orders, sales_summary, star
from table_compare import as_rows, duck


@pytest.fixture()
def folder(spark, data_root, scratch):
    spark.conf.set("lakeyard.warehouse.dir", f"{scratch}/warehouse")
    yield os.path.join(data_root, "sf0.001")
    spark.conf.unset("lakeyard.warehouse.dir")


def test_summary_refreshed_in_any_order_equals_a_rebuild(spark, folder):
    con = duck(folder)
    days = [r[0] for r in con.execute("SELECT DISTINCT date_id FROM fact_sales ORDER BY date_id").fetchall()]
    for part in (days[400:], days[:10], days[:10], days[5:300]):
        sales_summary.refresh_summary(spark, folder, part)
    got = sales_summary.refresh_sales_summary(spark, folder).collect()
    exact = [tuple(r)[:7] for r in got]
    assert as_rows(exact) == as_rows(con.execute(star.SALES_SUMMARY_SQL).fetchall())
    # The grand total's estimates against all sales that have a product and a store.
    amounts = [r[0] for r in con.execute(
        "SELECT sales_amount FROM fact_sales JOIN dim_product USING (product_id) JOIN dim_store USING (store_id) ORDER BY 1").fetchall()]
    customers = con.execute("SELECT COUNT(DISTINCT customer_id) FROM fact_sales JOIN dim_product USING (product_id) "
                            "JOIN dim_store USING (store_id)").fetchone()[0]
    total = next(r for r in got if r.level == 4)
    assert total.customers_estimate == customers
    for share, value in ((0.5, total.p50), (0.9, total.p90)):
        assert value in amounts
        assert sum(a < value for a in amounts) <= (share + 0.01) * len(amounts)
        assert sum(a > value for a in amounts) <= (1.01 - share) * len(amounts)


def test_value_profile_matches_exact_counts(spark, folder):
    con, rows = duck(folder), orders.profile_column_values(spark, folder).collect()
    assert len(rows) == 13 + 8 + 7 + 8
    for r in rows:
        n = con.execute(f"SELECT COUNT(*) FROM {r.table_name}").fetchone()[0]
        kind = con.execute(f"SELECT typeof({r.column_name}) FROM {r.table_name} LIMIT 1").fetchone()[0]
        value = f"strftime({r.column_name}, '%Y-%m-%d %H:%M:%S.%f')" if kind == "TIMESTAMP" else f"CAST({r.column_name} AS VARCHAR)"
        counts = dict(con.execute(f"SELECT {value}, COUNT(*) FROM {r.table_name} WHERE {r.column_name} IS NOT NULL GROUP BY 1").fetchall())
        listed = {v.value: v.n_rows for v in r.frequent_values}
        assert r.row_count == n and len(listed) == len(r.frequent_values)
        assert {v for v, c in counts.items() if c >= 0.01 * n} <= set(listed), r.column_name
        assert all(counts[v] >= 0.009 * n and abs(counts[v] - c) <= 0.001 * n for v, c in listed.items())
        assert (r.quantiles is None) == (kind == "VARCHAR")
        for p, q in zip((1, 25, 50, 75, 99), r.quantiles or []):
            assert q in counts
            smaller, larger = con.execute(f"SELECT COUNT(*) FILTER ({r.column_name} < CAST($1 AS {kind})), "
                                          f"COUNT(*) FILTER ({r.column_name} > CAST($1 AS {kind})) FROM {r.table_name}", [q]).fetchone()
            assert smaller <= (p + 1) / 100 * n and larger <= (101 - p) / 100 * n


def test_differences_are_located_by_key_and_column(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 5).alias("a"), F.lit("x").alias("b"))
    other = rows.where("id != 5").withColumn("a", F.when(F.col("id") == 9_000, 77).when(F.col("id") != 9_001, F.col("a"))).union(
        spark.createDataFrame([(30_000, 1, "y")], "id long, a long, b string"))
    found = locate_differences(rows, other, "id", ["a", "b"]).collect()
    assert as_rows(found) == as_rows([(5, "missing_in_target", []), (9_000, "changed", ["a"]), (9_001, "changed", ["a"]),
                                      (30_000, "missing_in_source", [])])
    assert locate_differences(rows, rows, "id", ["a", "b"]).isEmpty()


def test_warehouse_differences_name_their_columns(spark, folder):
    found = order_warehouse.locate_mismatched_rows(spark, folder).collect()
    con = duck(folder)
    sql = order_warehouse.RUN_ORDER_WAREHOUSE_SQL
    stored = {r[0]: r[1:5] for r in con.execute(sql).fetchall()}
    clean = {r[0]: r for r in con.execute(
        f"SELECT order_id, customer_id, amount, status, updated_at FROM ({orders.ETL_ORDERS_SQL})").fetchall()}
    names = ("customer_id", "amount", "status", "updated_at")
    expected = {k: [n for n, a, b in zip(names, stored[k], clean[k][1:]) if a != b] for k in stored}
    assert {r.key_id: r.changed_columns for r in found if r.table_name == "orders"} == {k: v for k, v in expected.items() if v}


def test_a_pause_of_exactly_the_limit_ends_a_session(spark):
    times = ["10:00:00", "10:29:59.999999", "10:59:59.999999", "11:20:00", "11:20:00"]
    rows = spark.createDataFrame([(1, f"2024-01-01 {t}") for t in times], "u long, t string").withColumn("t", F.to_timestamp_ntz("t"))
    found = sessions(rows, "u", "t", "30 minutes", {"n": F.count("*")}).orderBy("session_start").collect()
    assert [r.n for r in found] == [2, 3]


def test_reports_leave_their_files(spark, folder, scratch):
    star.export_monthly_sales_csv(spark, folder, f"{scratch}/monthly")
    assert spark.read.json(f"{scratch}/monthly_row_count").first().row_count == 24
