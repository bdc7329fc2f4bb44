"""Streaming jobs: restart and replay leave results unchanged, and streamed
results equal the batch ones."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from table_compare import as_rows
from lakeyard.plans import activity, changes
from lakeyard.sources.tables import table_path
from lakeyard.streaming import changes as sc
from lakeyard.streaming.sinks import write_batch


def _split_records(spark, data_root, scratch, parts=3):
    """The odd-rows change records landed as several files, so a stream reads
    them in several micro-batches."""
    src = spark.read.parquet(table_path(os.path.join(data_root, "odd"), "change_records"))
    landing = f"{scratch}/landing"
    src.repartition(parts, "partition").write.parquet(landing)
    return src, landing


def test_cdc_sync_restart_and_replay(spark, data_root, scratch):
    src, landing = _split_records(spark, data_root, scratch)
    root = f"{scratch}/cdc"
    paths = sc.cdc_sync(spark, landing, root, max_per_trigger=1)
    log1 = as_rows(sc.read_log(spark, paths["log"]).drop("log_ts").collect())
    orders1 = as_rows(sc.read_state(spark, paths["orders"], "orders").collect())
    # A restart with the same checkpoint finds nothing new.
    sc.cdc_sync(spark, landing, root, max_per_trigger=1)
    assert as_rows(sc.read_log(spark, paths["log"]).drop("log_ts").collect()) == log1
    # Replaying the last micro-batch (as after a failure before its commit) changes nothing.
    last = max(int(p.split("=")[1]) for p in os.listdir(paths["log"]) if p.startswith("batch="))
    replay = spark.read.parquet(landing)
    sc.append_to_log(replay, paths["log"], last)
    write_batch(sc.state_changes(replay, "orders"), paths["orders"], last)
    log2 = sc.read_log(spark, paths["log"])
    assert log2.count() == log2.select("topic", "partition", "event_offset").distinct().count()
    assert as_rows(sc.read_state(spark, paths["orders"], "orders").collect()) == orders1
    # Every non-tombstone position is logged once, and ids are unique.
    positions = src.where(F.col("value").isNotNull()).select("topic", "partition", "offset").distinct().count()
    assert log2.count() == positions == log2.select("id").distinct().count()


def test_streamed_state_equals_batch_state(spark, data_root, scratch):
    _, landing = _split_records(spark, data_root, scratch)
    streamed = sc.apply_changes_stream(spark, landing, f"{scratch}/s", "orders", max_per_trigger=1)
    batch = changes._state(spark, os.path.join(data_root, "odd"), "orders")
    assert as_rows(streamed.collect()) == as_rows(batch.collect())


def test_stream_counts_equal_batch_counts(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    root = f"{scratch}/events"
    streamed = activity.stream_user_day_activity(spark, folder, root)
    again = activity.stream_user_day_activity(spark, folder, root)
    clean = spark.read.parquet(table_path(folder, "app_events")).dropDuplicates(["event_id"])
    from lakeyard.operators.activity import events_user_day
    batch = events_user_day(clean)
    assert as_rows(streamed.collect()) == as_rows(batch.collect()) == as_rows(again.collect())


def test_change_counts_restart_without_double_counting(spark, data_root, scratch):
    src, landing = _split_records(spark, data_root, scratch)
    root = f"{scratch}/counts"
    first = as_rows(sc.change_counts_stream(spark, landing, root, max_per_trigger=1).collect())
    again = as_rows(sc.change_counts_stream(spark, landing, root, max_per_trigger=1).collect())
    from lakeyard.operators.changes import decode_records
    dec = decode_records(src).dropDuplicates(["topic", "partition", "offset"])
    hour = F.timestamp_seconds(F.floor(F.col("ts_ms") / 3_600_000) * 3600)
    batch = dec.groupBy("topic", "op", hour.alias("window_start")).agg(F.count("*").alias("changes"))
    assert first == again == as_rows(batch.collect())


def test_hourly_event_counts_restart_without_double_counting(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    root = f"{scratch}/hourly"
    first = as_rows(activity.stream_hourly_event_counts(spark, folder, root).collect())
    again = as_rows(activity.stream_hourly_event_counts(spark, folder, root).collect())
    from lakeyard.functions.dates import hour_start_ntz
    from lakeyard.functions.text import normalize_name
    raw = spark.read.parquet(table_path(folder, "app_events"))
    batch = (raw.groupBy(hour_start_ntz("event_time").alias("window_start"),
                         normalize_name("event_name").alias("event_name"))
                .agg(F.count_distinct("event_id").alias("events"))
                .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                        "event_name", "events"))
    assert first == again == as_rows(batch.collect())


def test_compacted_state_holds_each_key_once_and_survives_replays(spark, data_root, scratch):
    _, landing = _split_records(spark, data_root, scratch)
    root = f"{scratch}/c"
    state = sc.cdc_sync(spark, landing, root, max_per_trigger=1)["orders"]
    before = as_rows(sc.read_state(spark, state, "orders").collect())
    snapshot = sc.compact_state(spark, state, "orders")
    assert as_rows(snapshot.collect()) == before == as_rows(sc.compact_state(spark, state, "orders").collect())
    assert snapshot.count() == snapshot.select("order_id").distinct().count()
    # Reading everything again, with a new checkpoint, extends the snapshot without changing it.
    sc.run_available(sc.read_change_stream(spark, landing), f"{scratch}/other",
                     lambda batch, number: sc.apply_batch(batch, state, "orders", number), [state])
    assert as_rows(sc.read_state(spark, state, "orders").collect()) == before
    assert as_rows(sc.compact_state(spark, state, "orders").collect()) == before


def test_order_value_does_not_depend_on_batches(spark, data_root, scratch):
    _, landing = _split_records(spark, data_root, scratch)
    small = sc.order_value_stream(spark, landing, f"{scratch}/small", max_per_trigger=1)
    again = sc.order_value_stream(spark, landing, f"{scratch}/small")
    whole = sc.order_value_stream(spark, landing, f"{scratch}/whole")
    assert as_rows(small.collect()) == as_rows(whole.collect()) == as_rows(again.collect())


def test_offset_ranges_join_up(spark):
    rows = [("a", 0, 1, 3), ("a", 0, 4, 4), ("a", 0, 2, 2), ("a", 0, 7, 9), ("a", 1, 5, 5), ("b", 0, 1, 9), ("b", 0, 2, 3), ("b", 0, 9, 12)]
    ranges = sc.offset_ranges(spark.createDataFrame(rows, "topic string, partition int, first long, last long")).collect()
    assert {(r.topic, r.partition): [tuple(x) for x in r.ranges] for r in ranges} == {
        ("a", 0): [(1, 4), (7, 9)], ("a", 1): [(5, 5)], ("b", 0): [(1, 12)]}


def test_order_value_follows_single_changes(spark, data_root, scratch):
    records = spark.read.parquet(table_path(os.path.join(data_root, "odd"), "change_records"))
    late = records.where("topic = 'retaildb.source.customers'").orderBy(F.desc("offset")).limit(20)
    early = records.exceptAll(late)
    tables = sc.open_tables(spark, scratch, sc.VALUE_TABLES)
    base = sc.apply_to_order_value(tables, early).commit()
    after = sc.apply_to_order_value(base, late).commit()
    assert sc.apply_to_order_value(after, late) == after  # delivered again
    assert after.layers["orders"] == base.layers["orders"]
    whole = sc.order_value(after.table("orders"), after.table("customers"))
    kept = after.table("cells").where("orders > 0").withColumn("total_amount", F.expr("if(amounts > 0, total_amount, NULL)"))
    assert as_rows(kept.collect()) == as_rows(whole.collect())


def test_late_events_are_counted(spark, scratch):
    """Made-up events in three files, the last with two rows for long closed batches."""
    schema = "event_id bigint, user_id bigint, event_time timestamp_ntz, received_at timestamp_ntz"
    files = [["09:01", "09:02", "09:06"], ["11:00"], ["09:03", "09:31", "13:00"]]
    root, number = f"{scratch}/stream", 0
    for times in files:
        rows = [(number + i, 1, dt.datetime.fromisoformat(f"2024-01-01 {t}"), dt.datetime.fromisoformat(f"2024-01-01 {t}"))
                for i, t in enumerate(times)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/app_events.parquet")
        activity.stream_time_bucket_batches(spark, scratch, root)
        number += len(rows)
    found = activity.stream_late_arrivals(spark, scratch, root).orderBy("batch_id").collect()
    assert [(f"{r.batch_start:%H:%M}", r.n_arrived, r.n_reported, r.n_late) for r in found] == [
        ("09:00", 3, 2, 1), ("09:05", 1, 1, 0), ("09:30", 1, 0, 1), ("11:00", 1, 1, 0)]
