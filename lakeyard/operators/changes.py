"""Change data: decoding change records, applying them as current state, and
comparing snapshots.

A change record carries a topic, partition, offset, a JSON key such as
``{"order_id": 7}`` and a JSON value holding an envelope with ``before`` and
``after`` row images, ``source`` metadata, ``op`` (``r`` snapshot, ``c``
create, ``u`` update, ``d`` delete) and ``ts_ms`` (change time in ms). The
envelope may be wrapped as ``{"schema": ..., "payload": envelope}`` or bare.
A null value is a tombstone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeyard.functions.dates import parse_utc_timestamp

UPSERT_OPS = ("r", "c", "u")
DELETE_OP = "d"


def _envelope_ddl(image: str) -> str:
    return (f"before {image}, after {image}, source struct<`table`: string>, op string, ts_ms bigint")


def _parse(value: Column, image: str) -> Column:
    env = _envelope_ddl(image)
    return F.from_json(value, f"payload struct<{env}>, {env}")


def _pick(parsed: Column, field: str) -> Column:
    wrapped = parsed["payload"].isNotNull()
    return F.when(wrapped, parsed["payload"][field]).otherwise(parsed[field])


def key_id(key: Column | str) -> Column:
    """The single numeric field of a JSON key such as ``{"order_id": 7}``."""
    key = F.col(key) if isinstance(key, str) else key
    return F.element_at(F.map_values(F.from_json(key, "map<string,bigint>")), 1)


def decode_records(records: DataFrame) -> DataFrame:
    """Typed change rows: one per record with a value (tombstones skipped).

    Each value is parsed once; ``envelope`` says whether it was wrapped in a
    top-level ``payload`` object. ``before_json``/``after_json`` are the row
    images re-serialised as JSON text (null for JSON null).
    """
    parsed = _parse(F.col("value"), "string")
    rows = records.where(F.col("value").isNotNull()).withColumn("_p", parsed)
    p = F.col("_p")
    return rows.select(
        "topic", "partition", "offset", key_id("key").alias("key_id"),
        F.when(p["payload"].isNotNull(), "wrapped").otherwise("bare").alias("envelope"),
        _pick(p, "op").alias("op"), _pick(p, "ts_ms").alias("ts_ms"),
        _pick(p, "source")["table"].alias("source_table"),
        _pick(p, "before").alias("before_json"), _pick(p, "after").alias("after_json"),
        *[c for c in ("key", "value", "timestamp") if c in records.columns],
    )


def change_images(records: DataFrame, image_ddl: str) -> DataFrame:
    """Change rows with typed ``before`` and ``after`` images (structs of
    ``image_ddl``), plus op, ts_ms and key_id; tombstones skipped."""
    parsed = _parse(F.col("value"), f"struct<{image_ddl}>")
    rows = records.where(F.col("value").isNotNull()).withColumn("_p", parsed)
    p = F.col("_p")
    return rows.select("topic", "partition", "offset", key_id("key").alias("key_id"),
                       _pick(p, "op").alias("op"), _pick(p, "ts_ms").alias("ts_ms"),
                       _pick(p, "before").alias("before"), _pick(p, "after").alias("after"))


def latest_change_per_key(changes: DataFrame, keys: Sequence[str] = ("key_id",),
                          ops: Sequence[str] = UPSERT_OPS + (DELETE_OP,)) -> DataFrame:
    """Per key, the change with the highest offset among ``ops`` (copies and
    replays of older records never win). A ``max_by`` combined map-side."""
    rows = changes.where(F.col("op").isin(list(ops)))
    others = [c for c in rows.columns if c not in keys]
    win = F.max_by(F.struct(*others), F.struct("offset", "partition"))
    return rows.groupBy(*keys).agg(win.alias("_w")).select(*keys, "_w.*")


def change_states(changes: DataFrame, key: str, attrs: Sequence[str], conditions: Mapping[str, Column],
                  timestamps: Sequence[str] = ("updated_at",)) -> DataFrame:
    """Several current states of the same keys in one pass: one row per key,
    and for each named condition a struct of ``attrs``, ``is_active`` and
    ``last_offset`` from the highest-offset change meeting it (null when no
    change does). ``max_by`` skips rows whose ordering is null, so each
    condition only masks the ordering; one aggregation, combined map-side,
    yields every state."""
    rows = changes.where(F.col("op").isin(list(UPSERT_OPS + (DELETE_OP,))))
    value = F.struct("op", "offset", "before", "after")
    order = F.struct("offset", "partition")
    grouped = rows.groupBy("key_id").agg(
        *[F.max_by(value, F.when(cond, order)).alias(f"_w_{name}") for name, cond in conditions.items()])
    cols = [F.col("key_id").alias(key)]
    for name in conditions:
        w = F.col(f"_w_{name}")
        deleted = w["op"] == DELETE_OP
        fields = []
        for a in attrs:
            v = F.when(deleted, w["before"][a]).otherwise(w["after"][a])
            fields.append((parse_utc_timestamp(v) if a in timestamps else v).alias(a))
        fields += [(~deleted).alias("is_active"), w["offset"].alias("last_offset")]
        cols.append(F.when(w.isNotNull(), F.struct(*fields)).alias(name))
    return grouped.select(*cols)


def apply_changes(changes: DataFrame, key: str, attrs: Sequence[str],
                  timestamps: Sequence[str] = ("updated_at",)) -> DataFrame:
    """Current state from captured changes: per key the highest-offset change
    decides; an upsert (r, c, u) takes its ``after`` image and is active, a
    delete takes its ``before`` image and is inactive. ``last_offset`` keeps
    the deciding offset. ISO-8601 ``timestamps`` become UTC instants."""
    states = change_states(changes, key, attrs, {"_s": F.lit(True)}, timestamps)
    return states.select(key, *[F.col(f"_s.{c}").alias(c) for c in (*attrs, "is_active", "last_offset")])


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str], compared: Sequence[str],
                   carried: Sequence[str]) -> DataFrame:
    """Net changes between two snapshots: ``insert`` (key only in new),
    ``delete`` (only in old), ``update`` (in both, some compared value differs,
    nulls equal). ``old_<c>`` and ``new_<c>`` carry each ``carried`` column."""
    o = old.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in set(compared) | set(carried)],
                   F.lit(True).alias("_in_old"))
    n = new.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in set(compared) | set(carried)],
                   F.lit(True).alias("_in_new"))
    j = o.join(n, list(keys), "full")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
    change = (F.when(F.col("_in_old").isNull(), "insert")
               .when(F.col("_in_new").isNull(), "delete")
               .when(~same, "update"))
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
             .select(*keys, "change", *[x for c in carried for x in
                                        (F.col(f"_o_{c}").alias(f"old_{c}"), F.col(f"_n_{c}").alias(f"new_{c}"))]))


def diff_candidates(target: DataFrame, candidates: DataFrame, keys: Sequence[str], compared: Sequence[str],
                    carried: Sequence[str]) -> DataFrame:
    """Inserts and updates that candidate rows would make to a target; keys
    missing from the candidates give nothing (never deletes)."""
    t = target.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in set(compared) | set(carried)],
                      F.lit(True).alias("_in_old"))
    c_ = candidates.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in set(compared) | set(carried)])
    j = c_.join(t, list(keys), "left")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
    change = F.when(F.col("_in_old").isNull(), "insert").when(~same, "update")
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
             .select(*keys, "change", *[x for c in carried for x in
                                        (F.col(f"_o_{c}").alias(f"old_{c}"), F.col(f"_n_{c}").alias(f"new_{c}"))]))
