"""Change-capture streaming: consume change topics, log each change once, keep
current-state tables up to date, and count changes per hour.

The change stream is read either from Kafka (``format("kafka")``) or, with the
same columns, from files landed by a topic archiver. Every job runs over what
is available, in bounded micro-batches, and keeps its offsets in a
checkpoint; restarting with the same checkpoint resumes where it stopped, and
the sinks make a replayed micro-batch a no-op.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeyard.operators.changes import change_images, decode_records
from lakeyard.operators.ranking import sequence_number
from lakeyard.session import materialize
from lakeyard.sources.layered import LayeredTables, Table, open_tables
from lakeyard.sources.tables import read_stream_files
from lakeyard.streaming.sinks import (BATCH_COL, batch_path, batch_writer, latest_per_key, read_batches,
                                      run_available, write_batch)

LOG_DDL = ("id bigint, topic string, partition int, event_offset bigint, key string, op string, "
           "ts_ms bigint, payload string, log_ts timestamp")
ORDER_IMAGE_DDL = ("order_id bigint, customer_id bigint, amount decimal(10,2), status string, "
                   "updated_at string")
CUSTOMER_IMAGE_DDL = "customer_id bigint, name string, city string, updated_at string"
TOPICS = {"orders": "retaildb.source.orders", "customers": "retaildb.source.customers"}
# Most Kafka records that one micro-batch reads unless the caller says otherwise.
RECORDS_PER_BATCH = 20_000_000
# Current-state tables kept from each topic: key, attributes, image schema.
STATE_TABLES = {
    "orders": ("order_id", ["customer_id", "amount", "status", "updated_at"], ORDER_IMAGE_DDL),
    "customers": ("customer_id", ["name", "city", "updated_at"], CUSTOMER_IMAGE_DDL),
}
STATE_DDL = {
    "orders": ("order_id bigint, customer_id bigint, amount decimal(10,2), status string, "
               "updated_at timestamp, is_active boolean, last_offset bigint"),
    "customers": ("customer_id bigint, name string, city string, updated_at timestamp, "
                  "is_active boolean, last_offset bigint"),
}
CHANGE_RECORD_DDL = "topic string, partition int, offset bigint, key string, value string, timestamp timestamp"


def read_change_stream(spark: SparkSession, source: str, topics: list[str] | None = None,
                       max_per_trigger: int | None = None) -> DataFrame:
    """The change topics as a stream with Kafka's record columns (key and value
    as UTF-8 text).

    ``source`` is either ``kafka://host:port[,host:port]`` (subscribed from
    the earliest offset, ``max_per_trigger`` records per micro-batch) or a
    folder or file of archived records with the same columns
    (``max_per_trigger`` files per micro-batch)."""
    if source.startswith("kafka://"):
        reader = (spark.readStream.format("kafka")
                       .option("kafka.bootstrap.servers", source[len("kafka://"):])
                       .option("subscribe", ",".join(topics or []))
                       .option("startingOffsets", "earliest"))
        raw = reader.option("maxOffsetsPerTrigger", str(max_per_trigger or RECORDS_PER_BATCH)).load()
        return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"), "timestamp")
    stream = read_stream_files(spark, source, CHANGE_RECORD_DDL, max_per_trigger)
    return stream.where(F.col("topic").isin(topics)) if topics else stream


def log_rows(records: DataFrame) -> DataFrame:
    """Change-log rows of a batch of records: tombstones skipped, op and ts_ms
    from the envelope, key and whole value text kept."""
    dec = decode_records(records)
    return dec.select("topic", "partition", F.col("offset").alias("event_offset"), "key", "op", "ts_ms",
                      F.col("value").alias("payload"), "timestamp")


LEDGER_DDL = "topic string, partition int, ranges array<struct<first:bigint,last:bigint>>, last_id bigint"


def offset_ranges(positions: DataFrame) -> DataFrame:
    """The gapless ranges that the offsets in ``positions`` (topic, partition,
    first, last) form, one row per partition."""
    line = Window.partitionBy("topic", "partition").orderBy("first", "last")
    reached = F.max("last").over(line.rowsBetween(Window.unboundedPreceding, -1))
    marked = positions.withColumn("_gap", F.when(F.col("first") <= reached + 1, 0).otherwise(1))
    ranges = marked.withColumn("_range", F.sum("_gap").over(line)).groupBy("topic", "partition", "_range").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))
    return ranges.groupBy("topic", "partition").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("ranges"))


def append_to_log(batch: DataFrame, log_root: str, batch_id: int) -> None:
    """Append a micro-batch's changes to the log once.

    A small ledger keeps the offset ranges that earlier batches have taken from
    each topic partition, so records delivered again are recognised without
    reading the log, however long it is. New rows get ids after the largest one
    logged so far, in (record time, topic, partition, offset) order. The batch and
    its ledger replace those of an earlier attempt, so a replay appends nothing
    twice."""
    spark = batch.sparkSession
    ledger = _ledger(spark, log_root, batch_id - 1)
    top = ledger.agg(F.max("last_id")).first()[0] or 0
    taken = ledger.select("topic", "partition", "ranges")
    fresh = log_rows(batch).dropDuplicates(["topic", "partition", "event_offset"]).join(
        taken, ["topic", "partition"], "left").where(~F.coalesce(F.exists(
            "ranges", lambda r: F.col("event_offset").between(r["first"], r["last"])), F.lit(False)))
    numbered = sequence_number(fresh.withColumn("_ts", F.unix_micros("timestamp")), "_ts", "id",
                               tie_breakers=[F.col("topic"), F.col("partition"), F.col("event_offset")],
                               start=top + 1)
    out = numbered.withColumn("log_ts", F.current_timestamp()).select(
        *[c.split()[0] for c in LOG_DDL.split(", ")])
    write_batch(out, log_root, batch_id)
    written = spark.read.schema(LOG_DDL).parquet(batch_path(log_root, batch_id)).agg(F.max("id")).first()[0]
    _write_ledger(taken, batch.select("topic", "partition", "offset"), log_root, batch_id, written or top)


def _write_ledger(taken: DataFrame, offsets: DataFrame, log_root: str, batch_id: int, last_id: int) -> None:
    known = taken.select("topic", "partition", F.explode("ranges").alias("_r")).select("topic", "partition", "_r.*")
    new = offsets.select("topic", "partition", F.col("offset").alias("first"), F.col("offset").alias("last")).distinct()
    write_batch(offset_ranges(known.unionByName(new)).withColumn("last_id", F.lit(last_id).cast("bigint")).coalesce(1),
                f"{log_root}/_ledger", batch_id)


def _ledger(spark: SparkSession, log_root: str, batch_id: int) -> DataFrame:
    """The offsets logged up to ``batch_id``, one row per topic partition. Where a
    log has no ledger yet, it is made from the log once."""
    if batch_id < 0:
        return spark.createDataFrame([], LEDGER_DDL)
    path = batch_path(f"{log_root}/_ledger", batch_id)
    try:
        return spark.read.schema(LEDGER_DDL).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    log = read_batches(spark, log_root, LOG_DDL).where(F.col(BATCH_COL) <= batch_id)
    none = spark.createDataFrame([], LEDGER_DDL)
    _write_ledger(none, log.withColumnRenamed("event_offset", "offset"), log_root, batch_id, log.agg(F.max("id")).first()[0] or 0)
    return spark.read.schema(LEDGER_DDL).parquet(path)


def state_changes(batch: DataFrame, table: str) -> DataFrame:
    """A micro-batch's per-key winning change for one current-state table."""
    from lakeyard.operators.changes import apply_changes
    key, attrs, image = STATE_TABLES[table]
    rows = batch.where(F.col("topic") == TOPICS[table])
    return apply_changes(change_images(rows, image), key, attrs)


def read_state(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Current state of a table kept by :func:`apply_batch`: per key the change
    with the highest offset in the last snapshot and the batches after it (a
    replayed older record never wins)."""
    key = STATE_TABLES[table][0]
    covered = _last_snapshot(spark, root)
    changes = read_batches(spark, root, STATE_DDL[table]).where(F.col(BATCH_COL) > covered).drop(BATCH_COL)
    if covered >= 0:
        changes = changes.unionByName(_snapshot(spark, root, table, covered))
    cols = [c.split()[0] for c in STATE_DDL[table].split(", ")]
    win = F.max_by(F.struct(*[c for c in cols if c != key]), F.col("last_offset"))
    return changes.groupBy(key).agg(win.alias("_w")).select(key, "_w.*").select(*cols)


def _last_snapshot(spark: SparkSession, root: str) -> int:
    """The last batch that a finished snapshot covers, or -1."""
    done = read_batches(spark, f"{root}/_snapshots_done", "finished_at timestamp").agg(F.max(BATCH_COL)).first()[0]
    return -1 if done is None else done


def _snapshot(spark: SparkSession, root: str, table: str, covered: int) -> DataFrame:
    return spark.read.schema(STATE_DDL[table]).parquet(batch_path(f"{root}/_snapshots", covered))


def compact_state(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rewrite a current-state table as one snapshot holding every key once,
    and return it. Run it between two runs of the stream.

    Readers use the snapshot only after its record is written, and from then
    on no batch that it covers. A replayed batch is either covered or wins
    nothing, so replays stay harmless. Replaced files are left to the
    storage's own clean-up."""
    last = read_batches(spark, root, STATE_DDL[table]).agg(F.max(BATCH_COL)).first()[0]
    covered = _last_snapshot(spark, root)
    if last is None:
        return read_state(spark, root, table)
    if last > covered:
        write_batch(read_state(spark, root, table), f"{root}/_snapshots", last)
        done = spark.range(1).select(F.current_timestamp().alias("finished_at"))
        write_batch(done, f"{root}/_snapshots_done", last)
    return _snapshot(spark, root, table, last)


def apply_batch(batch: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Apply a micro-batch's changes to a current-state table kept under
    ``root`` (its winners land in the batch's own folder)."""
    write_batch(state_changes(batch, table), root, batch_id)


def read_log(spark: SparkSession, log_root: str) -> DataFrame:
    """The change log kept by :func:`append_to_log` under ``log_root``."""
    cols = [c.split()[0] for c in LOG_DDL.split(", ")]
    return read_batches(spark, log_root, LOG_DDL).select(*cols)


def cdc_sync(spark: SparkSession, source: str, root: str, max_per_trigger: int | None = None,
             tables: tuple[str, ...] = ("orders", "customers")) -> dict[str, str]:
    """One stream, three outputs: each micro-batch is appended to the change
    log once and applied to the current-state tables. Restartable from
    ``root/checkpoint``; returns the table locations."""
    paths = {"log": f"{root}/cdc_events", **{t: f"{root}/dw_{t}" for t in tables}}

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            append_to_log(batch, paths["log"], batch_id)
            for t in tables:
                apply_batch(batch, paths[t], t, batch_id)
        finally:
            batch.unpersist()

    run_available(read_change_stream(spark, source, max_per_trigger=max_per_trigger),
                  f"{root}/checkpoint", sink, list(paths.values()))
    return paths


def apply_changes_stream(spark: SparkSession, source: str, root: str, table: str,
                         max_per_trigger: int | None = None) -> DataFrame:
    """Keep one current-state table from the change stream and return it."""
    target = f"{root}/dw_{table}"
    run_available(read_change_stream(spark, source, max_per_trigger=max_per_trigger),
                  f"{root}/checkpoint_{table}", lambda b, i: apply_batch(b, target, table, i), [target])
    return read_state(spark, target, table)


def change_log_stream(spark: SparkSession, source: str, root: str, max_per_trigger: int | None = None) -> DataFrame:
    """Log every change once (restartable) and return the log."""
    log = f"{root}/cdc_events"
    run_available(read_change_stream(spark, source, max_per_trigger=max_per_trigger),
                  f"{root}/checkpoint_log", lambda b, i: append_to_log(b, log, i), [log])
    return read_log(spark, log)


def change_counts_stream(spark: SparkSession, source: str, root: str,
                         max_per_trigger: int | None = None) -> DataFrame:
    """Changes per (topic, op, hour of change time), counted by a streaming
    aggregation: tombstones skipped, each (topic, partition, offset) once
    (streaming de-duplication), late records counted in their own hour. The
    aggregation emits updated counts per micro-batch; the latest per key is
    the current count."""
    dec = decode_records(read_change_stream(spark, source, max_per_trigger=max_per_trigger))
    hour = F.timestamp_seconds(F.floor(F.col("ts_ms") / 3_600_000) * 3600)
    counts = (dec.dropDuplicates(["topic", "partition", "offset"])
                 .groupBy("topic", "op", hour.alias("window_start")).agg(F.count("*").alias("changes")))
    out = f"{root}/change_counts"
    run_available(counts, f"{root}/checkpoint_counts", batch_writer(out), [out], output_mode="update")
    return latest_per_key(read_batches(spark, out, "topic string, op string, window_start timestamp, changes bigint"),
                          ["topic", "op", "window_start"])


def order_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Active orders and their value per (city of the active customer, status)."""
    homes = customers.where("is_active").select("customer_id", "city")
    return orders.where("is_active").join(homes, "customer_id", "left").groupBy("city", "status").agg(
        F.count("*").alias("orders"), F.count("amount").alias("amounts"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"))


VALUE_TABLES = {
    "orders": Table(STATE_DDL["orders"], ["order_id"]),
    "customers": Table(STATE_DDL["customers"], ["customer_id"]),
    "cells": Table("city string, status string, orders bigint, amounts bigint, total_amount decimal(20,2)", ["city", "status"]),
}


def apply_to_order_value(tables: LayeredTables, batch: DataFrame) -> LayeredTables:
    """Take a micro-batch into the order and customer states and the report on them.

    Every order that changed, or whose customer did, leaves the report's row where
    it was counted and enters the one where it belongs now; other orders are not
    counted again. Changes no newer than a stored row are ignored, so a batch that
    comes again changes nothing. States and report become visible together."""
    new, changed = tables, {}
    for name, (key, _, _) in STATE_TABLES.items():
        stored = tables.table(name).select(F.col(key).alias("_key"), F.col("last_offset").alias("_seen"))
        incoming = state_changes(batch, name)
        changed[name] = materialize(incoming.join(stored, F.col(key) == F.col("_key"), "left").where(
            F.col("_seen").isNull() | (F.col("last_offset") > F.col("_seen"))).select(*incoming.columns), f"changed-{name}")
        new = new.write(name, changed[name])
    if new is tables:
        return tables
    followers = new.table("orders").join(changed["customers"].select("customer_id").distinct(), "customer_id", "left_semi")
    touched = materialize(changed["orders"].select("order_id").union(followers.select("order_id")).distinct(), "touched-orders")

    def counted(version: LayeredTables, sign: int) -> DataFrame:
        cells = order_value(version.table("orders").join(touched, "order_id", "left_semi"), version.table("customers"))
        return cells.select("city", "status", *[(sign * F.coalesce(c, F.lit(0))).alias(c) for c in ("orders", "amounts", "total_amount")])

    moves = counted(new, 1).unionByName(counted(tables, -1)).withColumn("_moved", F.lit(True))
    cells = new.table("cells").withColumn("_moved", F.lit(False)).unionByName(moves).groupBy("city", "status").agg(
        F.max("_moved").alias("_moved"), *[F.sum(c).alias(c) for c in ("orders", "amounts", "total_amount")])
    return new.write("cells", cells.where("_moved"))


def order_value_stream(spark: SparkSession, source: str, root: str, max_per_trigger: int | None = None) -> DataFrame:
    """Keep :func:`order_value` current with each micro-batch and return it."""
    target = f"{root}/order_value"

    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_to_order_value(open_tables(spark, target, VALUE_TABLES), batch).commit()

    run_available(read_change_stream(spark, source, max_per_trigger=max_per_trigger), f"{root}/checkpoint_value", sink, [])
    cells = open_tables(spark, target, VALUE_TABLES).table("cells").where("orders > 0")
    return cells.select("city", "status", "orders", F.when(F.col("amounts") > 0, F.col("total_amount")).alias("total_amount"))
