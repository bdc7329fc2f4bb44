"""The lasting sales star and the tables beneath it."""

import random

import pytest
from pyspark.sql import functions as F

from lakeyard.operators.loading import extend_history, history_scd2
from lakeyard.plans import sales_warehouse
from lakeyard.sources.layered import Table, open_tables
from table_compare import as_rows, duck


def _numbers(spark, start, end, value):
    return spark.range(start, end).select(F.col("id").alias("k"), F.lit(value).alias("v"))


def test_layers_show_the_latest_rows_and_stay_few(spark, scratch):
    tables = {"state": Table("k bigint, v int", ["k"]), "log": Table("k bigint, v int")}
    expected, logged = {}, 0
    for load in range(12):
        opened = open_tables(spark, scratch, tables)
        start, end = (0, 200) if load == 0 else (7 * load, 7 * load + 5)
        new = opened.write("state", _numbers(spark, start, end, load)).write("log", _numbers(spark, start, end, load))
        assert as_rows(open_tables(spark, scratch, tables).table("log").collect()) == as_rows(opened.table("log").collect())
        new.commit()
        expected |= {k: load for k in range(start, end)}
        logged += end - start
    last = open_tables(spark, scratch, tables)
    assert {r.k: r.v for r in last.table("state").collect()} == expected
    assert last.table("log").count() == logged
    assert len(last.layers["state"]) <= 3 and last.layers["state"][0][1] == 200  # the base was never written again


def test_history_extended_in_any_order_equals_one_rebuild(spark):
    picks = random.Random(3)
    rows = [(picks.randrange(5), f"2024-01-{picks.randrange(1, 9):02} 00:00:00", day, line, picks.choice(["a", "b", None]))
            for day in range(6) for line in range(8)]
    lines = spark.createDataFrame(rows, "id long, t string, day int, line int, city string").withColumn("t", F.to_timestamp("t"))
    expected = as_rows(history_scd2(lines, ["id"], "t", ["city"], order=[F.col("day"), F.col("line")]).collect())
    seen = "array<struct<t:timestamp,day:int,line:int>>"
    ddl = f"id long, version int, city string, valid_from timestamp, valid_to timestamp, seen {seen}, is_current boolean"
    history = spark.createDataFrame([], ddl)
    columns = ["id", "version", "city", "valid_from", "valid_to", "is_current"]
    for day in [3, 0, 5, 5, 1, 4, 2]:
        changed = extend_history(history, lines.where(F.col("day") == day), "id", "t", ["city"], ["day", "line"]).collect()
        if history.where(F.array_contains("seen.day", day)).count():
            assert changed == []  # the same day again changes nothing
        touched = {r.id for r in lines.where(F.col("day") == day).collect()}
        assert {r.id for r in changed} <= touched
        state = {(r.id, r.version): r for r in history.collect()} | {(r.id, r.version): r for r in changed}
        history = spark.createDataFrame([[r[c] for c in history.columns] for r in state.values()], ddl)
    assert as_rows(history.select(*columns).collect()) == expected


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def _content(rows):
    return as_rows(rows.drop("customer_key").collect())


def test_loads_in_any_order_give_the_same_star(spark, folder, scratch):
    expected = as_rows(duck(folder).execute(sales_warehouse.SALES_WITH_CUSTOMER_VERSION_SQL).fetchall())
    days = {name: sorted(r[0] for r in spark.read.parquet(f"{folder}/{table}.parquet").select(column).distinct().collect())
            for name, table, column in (("sales_days", "fact_sales", "date_id"), ("extract_days", "src_customers", "extract_date"))}
    spark.conf.set("lakeyard.warehouse.dir", f"{scratch}/warehouse")
    try:
        late, early = days["extract_days"][40:], days["extract_days"][:40]
        first = sales_warehouse.load_sales_warehouse(spark, folder, days["sales_days"][:300], late)
        keys = {r.customer_id: r.customer_key for r in first.table("customers").collect()}
        waiting = {r.customer_id for r in first.table("customers").where("is_placeholder").collect()}
        assert waiting and len(set(keys.values())) == len(keys)
        second = sales_warehouse.load_sales_warehouse(spark, folder, days["sales_days"][300:], early)
        assert _content(sales_warehouse.run_sales_warehouse(spark, folder)) == expected
        assert sales_warehouse.open_sales_warehouse(spark, folder).version == second.version  # nothing was left to load
        last = {r.customer_id: r for r in second.table("customers").collect()}
        assert all(last[c].customer_key == key for c, key in keys.items())
        assert any(not last[c].is_placeholder and last[c].country for c in waiting)
        rejected = second.table("rejected_sales").select(F.explode("reasons")).distinct().collect()
        assert {"fk_product", "fk_promotion"} <= {r[0] for r in rejected}
    finally:
        spark.conf.unset("lakeyard.warehouse.dir")
