"""Operators on small hand-built tables, odd rows included, with expected
values worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeyard.functions import iso_weekday, week_start
from lakeyard.operators import activity as act
from lakeyard.operators.aggregates import exact_median, measure_statistics, subtotals
from lakeyard.operators.changes import apply_changes, change_images, decode_records, diff_candidates, diff_snapshots
from lakeyard.operators.joins import stack_horizontal
from lakeyard.operators.loading import (
    deactivate_missing,
    history_scd2,
    insert_if_absent,
    update_by_key,
    upsert_scd1,
)
from lakeyard.operators.quality import check_constraints, reconcile
from lakeyard.operators.ranking import ntile_from_position, rank_within, sequence_number
from lakeyard.sources.files import export_csv, read_csv

INSP = "suburb string, month_start date, num_inspections int"
AUCT = "suburb string, month_start date, num_auctions int, num_successful_auctions int"
LIST = "suburb string, month_start date, num_new_listings int, num_sold int, total_sold_price decimal(14,2)"
M = dt.date(2024, 1, 1)
MEASURES = [["num_inspections"], ["num_auctions", "num_successful_auctions"],
            ["num_new_listings", "num_sold", "total_sold_price"]]


def feeds(spark, i, a, s):
    return [spark.createDataFrame(i, INSP), spark.createDataFrame(a, AUCT), spark.createDataFrame(s, LIST)]


def test_horizontal_key_missing_from_one_feed(spark):
    frames = feeds(spark, [], [("A", M, 5, 2)], [("A", M, 10, 3, Decimal("9.00"))])
    rows = stack_horizontal(frames, ["suburb", "month_start"], MEASURES).collect()
    assert len(rows) == 1 and rows[0]["num_inspections"] == 0 and rows[0]["num_auctions"] == 5


def test_horizontal_repeated_keys_fan_out_unless_pre_aggregated(spark):
    frames = feeds(spark, [("A", M, 1), ("A", M, 2)], [("A", M, 5, 2), ("A", M, 6, 3)],
                   [("A", M, 10, 3, Decimal("1.00")), ("A", M, 11, 4, Decimal("2.00"))])
    keys = ["suburb", "month_start"]
    assert stack_horizontal(frames, keys, MEASURES).count() == 8
    pre = stack_horizontal(frames, keys, MEASURES, pre_aggregate=True).collect()
    assert len(pre) == 1 and pre[0]["num_inspections"] == 3 and pre[0]["total_sold_price"] == Decimal("3.00")


def test_horizontal_null_suburbs_never_match(spark):
    frames = feeds(spark, [(None, M, 1)], [(None, M, 5, 2)], [(None, M, 10, 3, Decimal("1.00"))])
    assert stack_horizontal(frames, ["suburb", "month_start"], MEASURES).count() == 3


def test_net_income_is_difference_of_sums(spark):
    df = spark.createDataFrame([(Decimal(100), None), (Decimal(50), Decimal(20))],
                               "total_income decimal(12,2), total_expenditure decimal(12,2)")
    row = df.agg(F.sum("total_income").alias("i"), F.sum("total_expenditure").alias("e")).select(
        (F.col("i") - F.col("e")).alias("net")).first()
    assert row["net"] == Decimal("130.00")


def test_monday_week_start(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2023, 1, 2),), (dt.date(2024, 1, 7),)], "d date")
    got = [r[0] for r in df.select(week_start("d")).collect()]
    assert got == [dt.date(2022, 12, 26), dt.date(2023, 1, 2), dt.date(2024, 1, 1)]
    assert [r[0] for r in df.select(iso_weekday("d")).collect()] == [7, 1, 7]


EVENTS = "user_id bigint, event_time timestamp_ntz, event_name string"


def test_weekly_event_types_sum_daily_distincts(spark):
    ev = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 9), "search"), (1, dt.datetime(2024, 1, 2, 9), "search")],
                               EVENTS)
    week = act.events_user_week(act.events_user_day(ev)).collect()
    assert week[0]["num_event_types"] == 2


def test_dau_counts_null_user_wau_does_not(spark):
    ev = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 9), "a"), (None, dt.datetime(2024, 1, 1, 10), "a")],
                               EVENTS)
    l1 = act.events_user_day(ev)
    assert act.daily_active_users(l1).first()["dau"] == 2
    assert act.weekly_active_users(act.events_user_week(l1)).first()["wau"] == 1


def test_funnel_needs_steps_in_time_order(spark):
    # Made-up users: 1 completes the funnel, 2 views before opening, 3 only opens.
    t = dt.datetime(2024, 1, 1)
    rows = [(1, t, "app_open"), (1, t + dt.timedelta(1), "view_item"), (1, t + dt.timedelta(2), "add_to_cart"),
            (1, t + dt.timedelta(3), "purchase"), (2, t, "view_item"), (2, t + dt.timedelta(1), "app_open"),
            (3, t, "app_open"), (None, t, "app_open")]
    out = act.event_funnel(spark.createDataFrame(rows, EVENTS), ["app_open", "view_item", "add_to_cart", "purchase"])
    assert [r["users"] for r in out.collect()] == [3, 1, 1, 1]


@pytest.mark.parametrize("steps", [["open", "view", "buy"], ["open", "view", "open", "buy"], ["open"]])
def test_funnel_matches_a_walk_over_each_users_events(spark, steps):
    # Made-up users with few or thousands of events, many at the same moment, around hour and day ends.
    rng = random.Random(5)
    start = dt.datetime(2024, 2, 28, 21)
    rows = [(user, start + dt.timedelta(minutes=rng.randrange(0, 400, 10)), rng.choice(["open", "view", "buy", "other"]))
            for user in range(300) for _ in range(3_000 if user == 7 else rng.randrange(9))]
    reached = [0] * len(steps)
    for user in range(300):
        at = dt.datetime.min
        for k, step in enumerate(steps):
            later = [t for u, t, n in rows if u == user and n == step and t > at]
            if not later:
                break
            at, reached[k] = min(later), reached[k] + 1
    out = act.event_funnel(spark.createDataFrame(rows, EVENTS), steps).collect()
    assert [tuple(r) for r in out] == list(zip(range(1, len(steps) + 1), steps, reached))
    none = act.event_funnel(spark.createDataFrame([], EVENTS), steps).collect()
    assert [r["users"] for r in none] == [0] * len(steps)


def test_rollup_and_cube_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([("X", "R", "S", Decimal("1.00"))], "a string, b string, c string, v decimal(14,2)")
    assert subtotals(one, ["a", "b", "c"], {"t": "v"}, "rollup").count() == 4
    assert subtotals(one, ["a", "b", "c"], {"t": "v"}, "cube").count() == 8
    assert subtotals(one.limit(0), ["a", "b", "c"], {"t": "v"}, "rollup").count() == 0


def test_rank_and_dense_rank_ties(spark):
    df = spark.createDataFrame([("x", 10), ("y", 10), ("z", 5)], "k string, s int")
    ranks = rank_within(df, [], [F.col("s").desc()], "r").orderBy("k").collect()
    dense = rank_within(df, [], [F.col("s").desc()], "r", "dense_rank").orderBy("k").collect()
    assert [r["r"] for r in ranks] == [1, 1, 3] and [r["r"] for r in dense] == [1, 1, 2]


@pytest.mark.parametrize("buckets", [None, 3])
def test_ntile_of_six(spark, buckets):
    df = spark.createDataFrame([(i, 100 - i) for i in range(1, 7)], "id long, total int")
    numbered = sequence_number(df, "total", "pos", descending=True, tie_breakers=[F.col("id")], buckets=buckets)
    got = numbered.withColumn("q", ntile_from_position(F.col("pos"), 6, 4)).orderBy("pos").collect()
    assert [r["q"] for r in got] == [1, 1, 2, 2, 3, 4]


def test_parallel_numbering_matches_single_task(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id"))
    df = df.union(df.where(F.col("id") < 100))  # repeated keys
    one = sequence_number(df, "k", "n", tie_breakers=[F.col("id")])
    many = sequence_number(df, "k", "n", tie_breakers=[F.col("id")], buckets=16)
    assert sorted(one.collect()) == sorted(many.collect())
    assert [r[0] for r in many.select("n").orderBy("n").collect()] == list(range(1, 5101))


def test_csv_dialect_round_trip(spark, scratch):
    # Made-up file with CRLF line ends and doubled quotes inside a field.
    path = f"{scratch}/in.csv"
    with open(path, "w", newline="") as f:
        f.write('id,name\r\n1,"x ""y"", z"\r\n2,plain\r\n')
    df = read_csv(spark, path, "id int, name string")
    assert sorted(r["name"] for r in df.collect()) == ['plain', 'x "y", z']
    assert export_csv(df, f"{scratch}/out") == 2
    assert sorted(read_csv(spark, f"{scratch}/out", "id int, name string").collect()) == sorted(df.collect())


DW = "k int, v string, is_active boolean"


def test_upsert_overwrites_older_and_rejects_duplicate_keys(spark):
    target = spark.createDataFrame([(1, "new", False), (2, "keep", True)], DW)
    batch = spark.createDataFrame([(1, "old")], "k int, v string")
    out = {r["k"]: (r["v"], r["is_active"]) for r in upsert_scd1(target, batch, ["k"]).collect()}
    assert out == {1: ("old", True), 2: ("keep", True)}
    dup = spark.createDataFrame([(3, "a"), (3, "b")], "k int, v string")
    with pytest.raises(ValueError):
        upsert_scd1(target, dup, ["k"])


def test_insert_if_absent_keeps_existing_member(spark):
    dim = spark.createDataFrame([(0, "Other name")], "id int, name string")
    out = insert_if_absent(dim, spark.createDataFrame([(0, "No Promotion")], "id int, name string"), ["id"])
    assert out.collect() == [(0, "Other name")]


def test_keyed_update_and_soft_delete(spark):
    target = spark.createDataFrame([(1, "a", True), (2, "b", True)], DW)
    patched = update_by_key(target, spark.createDataFrame([(1, "z"), (9, "q")], "k int, v string"), ["k"], ["v"])
    assert sorted(patched.collect()) == [(1, "z", True), (2, "b", True)]
    snap = spark.createDataFrame([(2,), (7,)], "k int")
    assert sorted(deactivate_missing(target, snap, ["k"]).collect()) == [(1, "a", False), (2, "b", True)]


def test_scd2_versions(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, t, "A"), (1, t + dt.timedelta(1), "A"), (1, t + dt.timedelta(2), "B"), (2, t, None)]
    hist = history_scd2(spark.createDataFrame(rows, "id int, ts timestamp, city string"), ["id"], "ts", ["city"])
    got = sorted((r["id"], r["version"], r["city"], r["is_current"]) for r in hist.collect())
    assert got == [(1, 1, "A", False), (1, 2, "B", True), (2, 1, None, True)]


def test_reconcile_counts_versus_content(spark):
    src = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    dw = spark.createDataFrame([(1, "a"), (2, "c")], "k int, v string")
    assert reconcile([("t", src, dw)], spark).first()["status"] == "OK"
    assert reconcile([("t", src, dw)], spark, checksum_cols=["k", "v"]).first()["status"] == "MISMATCH"
    left = spark.createDataFrame([("a", None)], "x string, y string")
    right = spark.createDataFrame([(None, "a")], "x string, y string")
    assert reconcile([("t", left, right)], spark, checksum_cols=["x", "y"]).first()["status"] == "MISMATCH"


def test_constraint_report_lists_every_rule(spark):
    df = spark.createDataFrame([(1, 5), (1, None), (2, -1)], "id int, q int")
    out = dict(check_constraints(df, {"not_null_q": F.col("q").isNull(), "q_positive": F.col("q") <= 0},
                                 unique={"id_unique": ["id"]}).collect())
    assert out == {"not_null_q": 1, "q_positive": 1, "id_unique": 2}


def test_exact_median_small_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), ("c", 2.0), ("c", 2.0), ("c", 9.0),
                                ("d", None)], "g string, v double")
    got = dict(exact_median(df, ["g"], "v").collect())
    assert got == {"a": 2.0, "b": 5.0, "c": 2.0}
    stats = {r["g"]: r["var"] for r in measure_statistics(df, ["g"], "v").collect()}
    assert stats["b"] is None


CHANGES = "topic string, partition int, offset bigint, key string, value string"


def _env(op, before, after, ts=1):
    import json
    return json.dumps({"before": before, "after": after, "source": {"table": "orders"}, "op": op, "ts_ms": ts})


def test_decode_wrapped_bare_and_tombstone(spark):
    # Made-up change records: one wrapped envelope, one bare, one tombstone.
    after = {"order_id": 7, "customer_id": 3, "amount": 19.5, "status": "shipped",
             "updated_at": "2024-01-01T00:00:00Z"}
    wrapped = '{"schema": {}, "payload": ' + _env("u", None, after) + "}"
    recs = spark.createDataFrame([("t.orders", 0, 1, '{"order_id":7}', wrapped),
                                  ("t.orders", 0, 2, '{"order_id":7}', _env("c", None, after)),
                                  ("t.orders", 0, 3, '{"order_id":7}', None)], CHANGES)
    got = sorted((r["offset"], r["envelope"], r["op"], r["key_id"]) for r in decode_records(recs).collect())
    assert got == [(1, "wrapped", "u", 7), (2, "bare", "c", 7)]


def test_apply_changes_delete_beats_replayed_older_update(spark):
    # Made-up change records: a delete at offset 9 and an older update replayed after it.
    img = {"order_id": 1, "customer_id": 2, "amount": 5.0, "status": "new", "updated_at": "2024-01-01T00:00:00Z"}
    recs = spark.createDataFrame([("t.orders", 0, 9, '{"order_id":1}', _env("d", img, None)),
                                  ("t.orders", 0, 5, '{"order_id":1}', _env("u", None, img)),
                                  ("t.orders", 0, 5, '{"order_id":1}', _env("u", None, img))], CHANGES)
    ddl = "order_id bigint, customer_id bigint, amount decimal(10,2), status string, updated_at string"
    state = apply_changes(change_images(recs, ddl), "order_id", ["customer_id", "amount", "status", "updated_at"])
    row = state.first()
    assert row["is_active"] is False and row["last_offset"] == 9 and row["amount"] == Decimal("5.00")


def test_snapshot_diffs(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k int, v string")
    new = spark.createDataFrame([(2, "c"), (3, None), (4, "d")], "k int, v string")
    got = sorted((r["k"], r["change"]) for r in diff_snapshots(old, new, ["k"], ["v"], ["v"]).collect())
    assert got == [(1, "delete"), (2, "update"), (4, "insert")]
    cand = sorted((r["k"], r["change"]) for r in diff_candidates(old, new, ["k"], ["v"], ["v"]).collect())
    assert cand == [(2, "update"), (4, "insert")]


def test_sample_is_repeatable_and_partition_independent(spark):
    from lakeyard.operators.ranking import sample_rows
    df = spark.range(0, 1000).withColumnRenamed("id", "k")
    a = sample_rows(df, ["k"], 10, 42).collect()
    b = sample_rows(df.repartition(7), ["k"], 10, 42).collect()
    assert a == b and [r["sample_rank"] for r in a] == list(range(1, 11))


def test_stage_batch_and_csv_table_loads(spark, scratch):
    import datetime as _dt
    from lakeyard.operators.loading import stage_batch
    from lakeyard.sources.catalog import append_csv_table, ensure_database, recreate_table, reload_csv_table
    df = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    assert stage_batch(df, f"{scratch}/stage", "2024-01-01", _dt.datetime(2024, 1, 1)) == 2
    assert stage_batch(df, f"{scratch}/stage", "2024-01-02", _dt.datetime(2024, 1, 2)) == 2
    assert spark.read.parquet(f"{scratch}/stage").where("batch_id = '2024-01-02'").count() == 2
    path = f"{scratch}/t.csv"
    with open(path, "w") as f:
        f.write("k,v\n1,a\n2,b\n")
    ensure_database(spark, "lakeyard_test", scratch)
    assert reload_csv_table(spark, path, "k int, v string", "lakeyard_test", "t", scratch) == 2
    assert reload_csv_table(spark, path, "k int, v string", "lakeyard_test", "t", scratch) == 2
    recreate_table(spark, "lakeyard_test", "u", "k int, v string", scratch)
    assert append_csv_table(spark, path, "k int, v string", "lakeyard_test", "u") == 2
    assert spark.table("lakeyard_test.u").count() == 2


def test_zone_free_time_helpers_across_daylight_saving(spark):
    from lakeyard.functions.dates import hour_start_ntz, ntz_as_utc_instant, utc_instant_as_ntz
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2024-03-10 does not exist in New York; 01:30 on 2024-11-03 happens twice.
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 15, 500000),),
                                    (dt.datetime(2024, 11, 3, 1, 30),)], "t timestamp_ntz")
        out = df.select(hour_start_ntz("t").alias("h"), F.unix_micros(ntz_as_utc_instant("t")).alias("us"),
                        utc_instant_as_ntz(ntz_as_utc_instant("t")).alias("back"), "t").collect()
        assert [r["h"] for r in out] == [dt.datetime(2024, 3, 10, 2, 0), dt.datetime(2024, 11, 3, 1, 0)]
        epoch = dt.datetime(1970, 1, 1)
        assert [r["us"] for r in out] == [int((r["t"] - epoch) / dt.timedelta(microseconds=1)) for r in out]
        assert [r["back"] for r in out] == [r["t"] for r in out]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("kind,descending", [("rank", True), ("dense_rank", True), ("percent_rank", False),
                                             ("rank", False), ("dense_rank", False)])
def test_parallel_group_rank_equals_window(spark, kind, descending):
    from lakeyard.operators.ranking import group_rank
    rows = [(g, float(v) if v is not None else None)
            for g in ("a", "b", "c")
            for v in ([i % 37 for i in range(400)] + [None, None] if g != "c" else [5])]
    df = spark.createDataFrame(rows, "g string, v double")
    order = [F.col("v").desc() if descending else F.col("v").asc()]
    want = rank_within(df, ["g"], order, "r", kind)
    got = group_rank(df, ["g"], "v", "r", kind=kind, descending=descending, buckets=6)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_history_in_time_ranges_equals_one_window(spark, data_root):
    import os as _os
    from lakeyard.functions import parse_utc_timestamp as parse
    src = spark.read.parquet(_os.path.join(data_root, "odd", "src_customers.parquet"))
    lines = src.select("customer_id", "extract_date", "file_row", "city", "name",
                       parse("updated_at").alias("updated_at")).where(F.col("updated_at").isNotNull())
    # One made-up member with many lines, so ranges cut a member's history.
    many = spark.range(0, 300).select(F.lit(-1).cast("bigint").alias("customer_id"),
                                       F.lit(dt.date(2024, 1, 1)).alias("extract_date"),
                                       F.col("id").alias("file_row"),
                                       (F.col("id") % 3 == 0).cast("string").alias("city"),
                                       F.lit("x").alias("name"),
                                       F.timestamp_seconds(1_700_000_000 + F.col("id") * 60 * (F.col("id") % 5))
                                        .alias("updated_at"))
    lines = lines.unionByName(many)
    order = [F.col("extract_date"), F.col("file_row")]
    one = history_scd2(lines, ["customer_id"], "updated_at", ["name", "city"], order=order)
    ranged = history_scd2(lines, ["customer_id"], "updated_at", ["name", "city"], order=order, chunk_rows=20)
    assert sorted(map(tuple, ranged.collect()), key=repr) == sorted(map(tuple, one.collect()), key=repr)


def test_csv_field_with_a_line_break_needs_multiline(spark, scratch):
    # Made-up file whose quoted field holds a line break.
    path = f"{scratch}/ml.csv"
    with open(path, "w", newline="") as f:
        f.write('id,note\n1,"two\nlines"\n2,plain\n')
    rows = sorted(read_csv(spark, path, "id int, note string", multiline=True).collect())
    assert rows == [(1, "two\nlines"), (2, "plain")]


def test_foreign_key_report_same_with_and_without_broadcast(spark, data_root):
    import os as _os
    from lakeyard.operators.quality import check_foreign_keys
    folder = _os.path.join(data_root, "odd")
    fact = spark.read.parquet(f"{folder}/fact_sales.parquet")
    refs = [("product", "product_id", spark.read.parquet(f"{folder}/dim_product.parquet"), "product_id"),
            ("customer", "customer_id", spark.read.parquet(f"{folder}/src_customers.parquet"), "customer_id")]
    broadcast = check_foreign_keys(fact, refs).collect()
    shuffled = check_foreign_keys(fact, refs, broadcast_limit=1).collect()
    assert broadcast == shuffled and [r["fk"] for r in broadcast] == ["product", "customer"]


def test_flag_orphans(spark):
    from lakeyard.operators.joins import flag_orphans
    df = spark.createDataFrame([(1, 10), (2, 11), (3, None), (4, 10)], "id int, k int")
    parent = spark.createDataFrame([(10,), (12,)], "k int")
    got = sorted((r["id"], r["bad"]) for r in flag_orphans(df, "k", parent, "bad").collect())
    assert got == [(1, False), (2, True), (3, False), (4, False)]
