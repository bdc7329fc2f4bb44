"""Results must not depend on the plan that an input's size selects."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeyard.functions.dates import date_from_key, parse_utc_timestamp
from lakeyard.operators.loading import history_scd2
from lakeyard.operators.ranking import group_rank
from lakeyard.streaming import changes


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("kind", ["rank", "dense_rank", "percent_rank"])
def test_group_rank_in_ranges_keeps_null_groups_and_ties(spark, kind):
    data = [(g, v) for g in ("a", None) for v in (3, 1, 1, None, 7, 7, 2)]
    df = spark.createDataFrame(data, "g string, v int")
    window = group_rank(df, ["g"], "v", "r", kind=kind, max_group_rows=10)
    assert rows(group_rank(df, ["g"], "v", "r", kind=kind, buckets=3).select(window.columns)) == rows(window)


def test_history_in_ranges_keeps_null_members(spark):
    day = dt.datetime(2024, 1, 1, 12)
    data = [(k, day + dt.timedelta(days=i), f"c{i // 3 % 2}", i) for k in (1, None) for i in range(20)]
    df = spark.createDataFrame(data, "k int, ts timestamp, city string, line int")
    whole = history_scd2(df, ["k"], "ts", ["city"], [F.col("line")])
    assert whole.count() == 14
    assert rows(history_scd2(df, ["k"], "ts", ["city"], [F.col("line")], chunk_rows=4)) == rows(whole)


def test_rereading_changes_with_a_new_checkpoint_changes_nothing(spark, data_root, scratch):
    records = spark.read.parquet(f"{data_root}/sf0.001/change_records.parquet")
    records.repartition(4).write.parquet(f"{scratch}/topic")
    source, root = f"{scratch}/topic", f"{scratch}/out"
    paths = changes.cdc_sync(spark, source, root, max_per_trigger=4)
    before = [rows(changes.read_log(spark, paths["log"])), rows(changes.read_state(spark, paths["orders"], "orders"))]
    for table, size in (("orders", 1), ("orders", 3)):  # other checkpoints, other batch sizes
        changes.run_available(
            changes.read_change_stream(spark, source, max_per_trigger=size), f"{root}/checkpoint-{size}",
            lambda b, i: (changes.append_to_log(b, paths["log"], i), changes.apply_batch(b, paths[table], table, i)),
            [paths["log"], paths[table]])
    assert [rows(changes.read_log(spark, paths["log"])), rows(changes.read_state(spark, paths["orders"], "orders"))] == before


def test_date_keys_have_eight_digits_and_timestamps_any_iso_form(spark):
    keys = spark.createDataFrame([(20231231,), (2099123199,), (1231,), (20230230,)], "k long")
    assert [r[0] for r in keys.select(date_from_key("k")).collect()] == [dt.date(2023, 12, 31), None, None, None]
    texts = ["2024-01-02T03:04:05.1234567Z", "2024-01-02 10:04+07", "2024-01-02T10:04:05+0700", "2024-01-02T03:04:05"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(
        F.date_format(parse_utc_timestamp("t"), "HH:mm:ss.SSSSSS")).collect()
    assert [r[0] for r in found] == ["03:04:05.123456", "03:04:00.000000", "03:04:05.000000", None]
