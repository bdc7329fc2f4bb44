"""Event-stream activity: hourly event counts and per-user daily activity,
maintained by streaming aggregations that tolerate late and resent events.

Events are read in arrival order. Resent copies share their ``event_id`` and
are dropped by streaming de-duplication; late events update the window or
day they belong to (no watermark discards them). The aggregations run in
update mode: each micro-batch emits the groups it changed, with their full
current value, into a replay-safe sink, and the latest value per group is
the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeyard.functions.dates import hour_start_ntz, ntz_as_utc_instant, utc_instant_as_ntz
from lakeyard.functions.text import normalize_name
from lakeyard.sources.tables import read_stream_table
from lakeyard.streaming.sinks import batch_writer, latest_per_key, read_batches, run_available


def hourly_event_counts_stream(spark: SparkSession, folder: str, root: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct events per (hour of event time, normalised event name)."""
    ev = read_stream_table(spark, folder, "app_events", max_files_per_trigger)
    hour = hour_start_ntz("event_time")
    counts = (ev.dropDuplicates(["event_id"])
                .groupBy(hour.alias("window_start"), normalize_name("event_name").alias("event_name"))
                .agg(F.count("*").alias("events")))
    out = f"{root}/hourly_event_counts"
    run_available(counts, f"{root}/checkpoint_hourly", batch_writer(out), [out], output_mode="update")
    latest = latest_per_key(read_batches(spark, out, "window_start timestamp_ntz, event_name string, events bigint"),
                            ["window_start", "event_name"])
    return latest.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                         "event_name", "events")


def user_day_activity_stream(spark: SparkSession, folder: str, root: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Per (user, day): distinct events and distinct event names.

    The stream keeps a count per (user, day, name); a day's number of names is
    the number of such groups, so no distinct aggregation is needed in the
    stream."""
    ev = read_stream_table(spark, folder, "app_events", max_files_per_trigger)
    per_name = (ev.dropDuplicates(["event_id"])
                  .groupBy("user_id", F.to_date("event_time").alias("event_date"), "event_name")
                  .agg(F.count("*").alias("events")))
    out = f"{root}/user_day_name_counts"
    run_available(per_name, f"{root}/checkpoint_user_day", batch_writer(out), [out], output_mode="update")
    latest = latest_per_key(
        read_batches(spark, out, "user_id bigint, event_date date, event_name string, events bigint"),
        ["user_id", "event_date", "event_name"])
    return latest.groupBy("user_id", "event_date").agg(F.sum("events").alias("num_events"),
                                                       F.count("event_name").alias("num_event_types"))


def load_batches_stream(spark: SparkSession, folder: str, root: str, width: str = "5 minutes",
                        lateness: str = "10 minutes", max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously arriving events grouped into fixed load batches by arrival
    time, each batch reported once it has closed.

    A watermark on arrival time (``lateness`` behind the latest arrival) closes
    batches; the stream first counts per (batch, user) and then per batch, so
    known users are counted exactly without a distinct aggregation. Batches
    still open when the stream stops are reported by a later run. Arrival
    times are read as UTC."""
    ev = read_stream_table(spark, folder, "app_events", max_files_per_trigger)
    ev = ev.withColumn("_arrival", ntz_as_utc_instant("received_at")).withWatermark("_arrival", lateness)
    per_user = ev.groupBy(F.window("_arrival", width).alias("_w"), "user_id").agg(
        F.count("*").alias("_n"), F.min("event_time").alias("_lo"), F.max("event_time").alias("_hi"))
    per_batch = per_user.groupBy(F.window(F.window_time("_w"), width).alias("_b")).agg(
        F.sum("_n").alias("n_rows"), F.count("user_id").alias("n_users"),
        F.min("_lo").alias("min_event_time"), F.max("_hi").alias("max_event_time"))
    out = f"{root}/load_batches"
    run_available(per_batch, f"{root}/checkpoint_batches", batch_writer(out), [out], output_mode="append")
    closed = read_batches(spark, out, "_b struct<start: timestamp, end: timestamp>, n_rows bigint, n_users bigint, "
                                      "min_event_time timestamp_ntz, max_event_time timestamp_ntz")
    start = F.col("_b.start")
    return closed.select(
        (F.unix_seconds(start) / F.lit(_seconds(width))).cast("long").alias("batch_id"),
        utc_instant_as_ntz(start).alias("batch_start"), utc_instant_as_ntz(F.col("_b.end")).alias("batch_end"),
        "n_rows", "n_users", "min_event_time", "max_event_time")


def _seconds(interval: str) -> int:
    amount, unit = interval.split()
    return int(amount) * {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
