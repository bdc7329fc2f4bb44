"""Change-data-capture jobs and reports over the ``change_records`` topic
archive: decoding, the change log, current-state tables, snapshot diffs,
keyed patches and streaming counts.

Each function takes the session and the folder holding the raw tables.
Streaming jobs keep their checkpoints and tables under a new folder of the
run unless a ``root`` is given; giving the same ``root`` again resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeyard.functions import conform
from lakeyard.operators import changes as ch
from lakeyard.operators.aggregates import exact_median
from lakeyard.operators.loading import update_by_key
from lakeyard.operators.ranking import top_k
from lakeyard.plans.orders import ETL_ORDERS_SQL, etl_orders_state
from lakeyard.session import materialize, run_folder
from lakeyard.sources.tables import read_table, table_path
from lakeyard.streaming import changes as sc

ORDERS_TOPIC = sc.TOPICS["orders"]
# Boundary of the mid-year snapshot: 2024-07-01T00:00:00Z in epoch milliseconds.
MID_YEAR_MS = 1_719_792_000_000

DECODE_CHANGE_RECORDS_SQL = """
SELECT DISTINCT topic, partition, "offset",
       CAST(json_extract(key, '$.*')[1] AS BIGINT) AS key_id,
       CASE WHEN json_type(value, '$.payload') = 'OBJECT' THEN 'wrapped' ELSE 'bare' END AS envelope,
       json_extract_string(e, '$.op') AS op, CAST(json_extract(e, '$.ts_ms') AS BIGINT) AS ts_ms,
       json_extract_string(e, '$.source.table') AS source_table,
       CASE WHEN json_type(e, '$.before') IN ('NULL') OR json_type(e, '$.before') IS NULL THEN NULL
            ELSE CAST(json_extract(e, '$.before') AS VARCHAR) END AS before_json,
       CASE WHEN json_type(e, '$.after') IN ('NULL') OR json_type(e, '$.after') IS NULL THEN NULL
            ELSE CAST(json_extract(e, '$.after') AS VARCHAR) END AS after_json
FROM (SELECT *, CASE WHEN json_type(value, '$.payload') = 'OBJECT' THEN json_extract(value, '$.payload')
                     ELSE CAST(value AS JSON) END AS e
      FROM change_records WHERE value IS NOT NULL) t
"""


def records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw change records as the topics delivered them."""
    return read_table(spark, folder, "change_records")


def decode_change_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw change records decoded into typed change rows, one per position."""
    dec = ch.decode_records(records(spark, folder)).dropDuplicates(["topic", "partition", "offset"])
    return conform(dec, "topic string, partition int, offset bigint, key_id bigint, envelope string, op string, "
                        "ts_ms bigint, source_table string, before_json string, after_json string")


def _state(spark, folder, table, max_ts_ms=None):
    key, attrs, image = sc.STATE_TABLES[table]
    recs = records(spark, folder).where(F.col("topic") == sc.TOPICS[table])
    imgs = ch.change_images(recs, image)
    if max_ts_ms is not None:
        imgs = imgs.where(F.col("ts_ms") < max_ts_ms)
    return conform(ch.apply_changes(imgs, key, attrs), sc.STATE_DDL[table])


_ORDER_STATE_SQL = """
WITH r AS (
  SELECT *, CASE WHEN json_type(value, '$.payload') = 'OBJECT' THEN json_extract(value, '$.payload')
                 ELSE CAST(value AS JSON) END AS e
  FROM change_records WHERE topic = 'retaildb.source.orders' AND value IS NOT NULL),
d AS (SELECT CAST(json_extract(key, '$.*')[1] AS BIGINT) AS order_id, "offset", partition,
             json_extract_string(e, '$.op') AS op, CAST(json_extract(e, '$.ts_ms') AS BIGINT) AS ts_ms,
             CASE WHEN json_extract_string(e, '$.op') = 'd' THEN json_extract(e, '$.before')
                  ELSE json_extract(e, '$.after') END AS img
      FROM r WHERE json_extract_string(e, '$.op') IN ('r', 'c', 'u', 'd') {cond}),
w AS (SELECT * FROM d QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY "offset" DESC, partition DESC) = 1)
SELECT order_id, CAST(json_extract(img, '$.customer_id') AS BIGINT) AS customer_id,
       CAST(ROUND(CAST(json_extract_string(img, '$.amount') AS DECIMAL(18,6)), 2) AS DECIMAL(10,2)) AS amount,
       json_extract_string(img, '$.status') AS status,
       CAST(TRY_CAST(replace(json_extract_string(img, '$.updated_at'), 'Z', '+00:00') AS TIMESTAMPTZ)
            AS TIMESTAMP) AS updated_at,
       op <> 'd' AS is_active, "offset" AS last_offset
FROM w
"""

APPLY_CHANGES_ORDERS_SQL = _ORDER_STATE_SQL.format(cond="")

APPLY_CHANGES_CUSTOMERS_SQL = """
WITH r AS (
  SELECT *, CASE WHEN json_type(value, '$.payload') = 'OBJECT' THEN json_extract(value, '$.payload')
                 ELSE CAST(value AS JSON) END AS e
  FROM change_records WHERE topic = 'retaildb.source.customers' AND value IS NOT NULL),
d AS (SELECT CAST(json_extract(key, '$.*')[1] AS BIGINT) AS customer_id, "offset", partition,
             json_extract_string(e, '$.op') AS op,
             CASE WHEN json_extract_string(e, '$.op') = 'd' THEN json_extract(e, '$.before')
                  ELSE json_extract(e, '$.after') END AS img
      FROM r WHERE json_extract_string(e, '$.op') IN ('r', 'c', 'u', 'd')),
w AS (SELECT * FROM d QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY "offset" DESC, partition DESC) = 1)
SELECT customer_id, json_extract_string(img, '$.name') AS name, json_extract_string(img, '$.city') AS city,
       CAST(TRY_CAST(replace(json_extract_string(img, '$.updated_at'), 'Z', '+00:00') AS TIMESTAMPTZ)
            AS TIMESTAMP) AS updated_at,
       op <> 'd' AS is_active, "offset" AS last_offset
FROM w
"""


def apply_changes_orders(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current state of orders, applied per micro-batch from the change stream
    (replay-safe) and read back."""
    root = root or run_folder(spark, "cdc_orders")
    out = sc.apply_changes_stream(spark, table_path(folder, "change_records"), root, "orders")
    return conform(out, sc.STATE_DDL["orders"])


def apply_changes_customers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current state of customers, applied per micro-batch from the stream;
    deletes are kept as inactive rows."""
    root = root or run_folder(spark, "cdc_customers")
    out = sc.apply_changes_stream(spark, table_path(folder, "change_records"), root, "customers")
    return conform(out, sc.STATE_DDL["customers"])


def cdc_change_log(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The change log: every change appended once, keyed by topic, partition
    and offset, from a restartable stream."""
    root = root or run_folder(spark, "cdc_log")
    return conform(sc.change_log_stream(spark, table_path(folder, "change_records"), root), sc.LOG_DDL)


RECENT_CHANGES_SQL = """
SELECT topic, json_extract_string(e, '$.op') AS op,
       make_timestamp(CAST(json_extract(e, '$.ts_ms') AS BIGINT) * 1000) AS source_ts,
       value AS payload, "offset" AS event_offset, partition
FROM (SELECT DISTINCT *, CASE WHEN json_type(value, '$.payload') = 'OBJECT' THEN json_extract(value, '$.payload')
                              ELSE CAST(value AS JSON) END AS e
      FROM change_records WHERE value IS NOT NULL) t
ORDER BY "timestamp" DESC, topic DESC, partition DESC, "offset" DESC
LIMIT 20
"""


def recent_changes(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` most recently logged changes (log order: record time, topic,
    partition, offset), newest first. A distributed top-k over the decoded
    log rows."""
    rows = sc.log_rows(records(spark, folder)).dropDuplicates(["topic", "partition", "event_offset"])
    top = top_k(rows, [F.col("timestamp").desc(), F.col("topic").desc(), F.col("partition").desc(),
                       F.col("event_offset").desc()], n)
    out = top.select("topic", "op", F.timestamp_millis("ts_ms").alias("source_ts"), "payload", "event_offset",
                     "partition")
    return conform(out, "topic string, op string, source_ts timestamp, payload string, event_offset bigint, "
                        "partition int")


DIFF_SNAPSHOTS_SQL = f"""
WITH o AS (SELECT * FROM ({_ORDER_STATE_SQL.format(cond="AND CAST(json_extract(e, '$.ts_ms') AS BIGINT) < 1719792000000")}) x
           WHERE is_active),
n AS (SELECT * FROM ({APPLY_CHANGES_ORDERS_SQL}) y WHERE is_active)
SELECT COALESCE(o.order_id, n.order_id) AS order_id,
       CASE WHEN o.order_id IS NULL THEN 'insert' WHEN n.order_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.amount AS old_amount, n.amount AS new_amount, o.status AS old_status, n.status AS new_status
FROM o FULL OUTER JOIN n ON o.order_id = n.order_id
WHERE o.order_id IS NULL OR n.order_id IS NULL
   OR o.customer_id IS DISTINCT FROM n.customer_id OR o.amount IS DISTINCT FROM n.amount
   OR o.status IS DISTINCT FROM n.status OR o.updated_at IS DISTINCT FROM n.updated_at
"""

_COMPARED = ["customer_id", "amount", "status", "updated_at"]
_DIFF_DDL = ("order_id bigint, change string, old_amount decimal(10,2), new_amount decimal(10,2), "
             "old_status string, new_status string")


def _order_states(spark, folder, conditions):
    key, attrs, image = sc.STATE_TABLES["orders"]
    imgs = ch.change_images(records(spark, folder).where(F.col("topic") == ORDERS_TOPIC), image)
    return ch.change_states(imgs, key, attrs, conditions)


def _changed(old, new):
    same = F.lit(True)
    for c in _COMPARED:
        same = same & old[c].eqNullSafe(new[c])
    return ~same


def diff_snapshots(spark: SparkSession, folder: str, boundary_ms: int = MID_YEAR_MS) -> DataFrame:
    """Net inserts, updates and deletes of orders between the snapshot at the
    boundary and the final one. Both snapshots come from one aggregation over
    the change records, so the diff is a projection of its rows."""
    states = _order_states(spark, folder, {"old": F.col("ts_ms") < boundary_ms, "new": F.lit(True)})
    old_in = F.coalesce(F.col("old.is_active"), F.lit(False))
    new_in = F.coalesce(F.col("new.is_active"), F.lit(False))
    change = (F.when(~old_in & new_in, "insert").when(old_in & ~new_in, "delete")
               .when(old_in & new_in & _changed(F.col("old"), F.col("new")), "update"))
    out = states.select("order_id", change.alias("change"),
                        F.when(old_in, F.col("old.amount")).alias("old_amount"),
                        F.when(new_in, F.col("new.amount")).alias("new_amount"),
                        F.when(old_in, F.col("old.status")).alias("old_status"),
                        F.when(new_in, F.col("new.status")).alias("new_status")).where(F.col("change").isNotNull())
    return conform(out, _DIFF_DDL)


DIFF_CANDIDATES_SQL = f"""
WITH o AS (SELECT * FROM ({_ORDER_STATE_SQL.format(cond="AND CAST(json_extract(e, '$.ts_ms') AS BIGINT) < 1719792000000")}) x
           WHERE is_active),
c AS (SELECT * FROM ({_ORDER_STATE_SQL.format(cond="AND json_extract_string(e, '$.op') <> 'd' AND CAST(json_extract(e, '$.ts_ms') AS BIGINT) >= 1719792000000")}) y)
SELECT c.order_id, CASE WHEN o.order_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       o.amount AS old_amount, c.amount AS new_amount, o.status AS old_status, c.status AS new_status
FROM c LEFT JOIN o ON o.order_id = c.order_id
WHERE o.order_id IS NULL
   OR o.customer_id IS DISTINCT FROM c.customer_id OR o.amount IS DISTINCT FROM c.amount
   OR o.status IS DISTINCT FROM c.status OR o.updated_at IS DISTINCT FROM c.updated_at
"""


def diff_candidates(spark: SparkSession, folder: str, boundary_ms: int = MID_YEAR_MS) -> DataFrame:
    """Inserts and updates that the order images captured from the boundary on
    would make to the snapshot at the boundary (never deletes). The snapshot
    and the candidates come from one aggregation over the change records."""
    late_upsert = (F.col("ts_ms") >= boundary_ms) & F.col("op").isin(list(ch.UPSERT_OPS))
    states = _order_states(spark, folder, {"old": F.col("ts_ms") < boundary_ms, "cand": late_upsert})
    old_in = F.coalesce(F.col("old.is_active"), F.lit(False))
    change = F.when(F.col("cand").isNull(), None).when(~old_in, "insert").when(
        _changed(F.col("old"), F.col("cand")), "update")
    out = states.select("order_id", change.alias("change"),
                        F.when(old_in, F.col("old.amount")).alias("old_amount"),
                        F.col("cand.amount").alias("new_amount"),
                        F.when(old_in, F.col("old.status")).alias("old_status"),
                        F.col("cand.status").alias("new_status")).where(F.col("change").isNotNull())
    return conform(out, _DIFF_DDL)


DEACTIVATE_MISSING_ORDERS_SQL = f"""
WITH t AS ({_ORDER_STATE_SQL.format(cond="AND CAST(json_extract(e, '$.ts_ms') AS BIGINT) < 1719792000000")}),
s AS (SELECT order_id FROM ({APPLY_CHANGES_ORDERS_SQL}) y WHERE is_active)
SELECT t.order_id, t.customer_id, t.amount, t.status, t.updated_at,
       CASE WHEN s.order_id IS NULL THEN FALSE ELSE t.is_active END AS is_active
FROM t LEFT JOIN s ON t.order_id = s.order_id
"""


def deactivate_missing_orders(spark: SparkSession, folder: str, boundary_ms: int = MID_YEAR_MS) -> DataFrame:
    """Soft-delete orders of the boundary snapshot (all its rows, inactive
    ones included) that the final full snapshot no longer holds as active.
    Target and snapshot come from one aggregation over the change records."""
    states = _order_states(spark, folder, {"old": F.col("ts_ms") < boundary_ms, "new": F.lit(True)})
    in_snapshot = F.coalesce(F.col("new.is_active"), F.lit(False))
    out = states.where(F.col("old").isNotNull()).select(
        "order_id", "old.customer_id", "old.amount", "old.status", "old.updated_at",
        F.when(in_snapshot, F.col("old.is_active")).otherwise(F.lit(False)).alias("is_active"))
    return conform(out, "order_id bigint, customer_id bigint, amount decimal(10,2), status string, "
                        "updated_at timestamp, is_active boolean")


PATCH_ORDER_STATUS_SQL = f"""
WITH t AS ({{etl}}),
p AS (SELECT order_id, status FROM ({_ORDER_STATE_SQL.format(cond="AND json_extract_string(e, '$.op') <> 'd'")}) x)
SELECT t.order_id, t.customer_id, t.amount, COALESCE(p.status, t.status) AS status, t.is_active, t.updated_at
FROM t LEFT JOIN p ON t.order_id = p.order_id
""".replace("{etl}", ETL_ORDERS_SQL)


def patch_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed update of the ETL orders table: status from each order's latest
    captured upsert image; no other column and no unknown key is touched.
    Only the status travels through the per-key aggregation."""
    target = etl_orders_state(spark, folder)
    imgs = ch.change_images(records(spark, folder).where(F.col("topic") == ORDERS_TOPIC),
                            sc.STATE_TABLES["orders"][2])
    slim = imgs.select("key_id", "offset", "partition", "op", F.col("after")["status"].alias("status"))
    last = ch.latest_change_per_key(slim, ops=ch.UPSERT_OPS)
    patch = last.select(F.col("key_id").alias("order_id"), "status")
    out = update_by_key(target, patch, ["order_id"], ["status"])
    return conform(out, "order_id bigint, customer_id bigint, amount decimal(10,2), status string, "
                        "is_active boolean, updated_at timestamp")


def stream_change_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Changes per topic, operation and hour of change time, counted by a
    restartable streaming aggregation."""
    root = root or run_folder(spark, "cdc_counts")
    out = sc.change_counts_stream(spark, table_path(folder, "change_records"), root)
    return conform(out, "topic string, op string, window_start timestamp, changes bigint")


STREAM_CHANGE_COUNTS_SQL = """
SELECT topic, op, make_timestamp(CAST(floor(ts_ms / 3600000) AS BIGINT) * 3600000000) AS window_start,
       COUNT(*) AS changes
FROM (SELECT DISTINCT topic, partition, "offset",
             json_extract_string(CASE WHEN json_type(value, '$.payload') = 'OBJECT'
                                      THEN json_extract(value, '$.payload') ELSE CAST(value AS JSON) END, '$.op') AS op,
             CAST(json_extract(CASE WHEN json_type(value, '$.payload') = 'OBJECT'
                                    THEN json_extract(value, '$.payload') ELSE CAST(value AS JSON) END, '$.ts_ms')
                  AS BIGINT) AS ts_ms
      FROM change_records WHERE value IS NOT NULL) t
GROUP BY 1, 2, 3
"""


def cdc_sync(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The whole change-capture job (log plus both current-state tables from
    one restartable stream) and its summary per topic."""
    root = root or run_folder(spark, "cdc_sync")
    paths = sc.cdc_sync(spark, table_path(folder, "change_records"), root)
    log = sc.read_log(spark, paths["log"]).groupBy("topic").agg(F.count("*").alias("logged"))
    parts = []
    for table, topic in sc.TOPICS.items():
        state = sc.read_state(spark, paths[table], table)
        parts.append(state.agg(F.count("*").alias("keys"), F.count_if(~F.col("is_active")).alias("inactive_keys"))
                          .select(F.lit(topic).alias("topic"), "keys", "inactive_keys"))
    summary = parts[0].unionByName(parts[1]).join(log, "topic", "left")
    return conform(summary.withColumn("logged", F.coalesce("logged", F.lit(0))),
                   "topic string, logged bigint, keys bigint, inactive_keys bigint")


CDC_SYNC_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", key, value FROM change_records WHERE value IS NOT NULL),
d AS (SELECT topic, CAST(json_extract(key, '$.*')[1] AS BIGINT) AS k, "offset", partition,
             json_extract_string(CASE WHEN json_type(value, '$.payload') = 'OBJECT'
                                      THEN json_extract(value, '$.payload') ELSE CAST(value AS JSON) END, '$.op') AS op
      FROM r),
w AS (SELECT * FROM d WHERE op IN ('r', 'c', 'u', 'd')
      QUALIFY ROW_NUMBER() OVER (PARTITION BY topic, k ORDER BY "offset" DESC, partition DESC) = 1)
SELECT s.topic, l.logged, s.keys, s.inactive_keys
FROM (SELECT topic, COUNT(*) AS keys, COUNT(*) FILTER (WHERE op = 'd') AS inactive_keys FROM w GROUP BY 1) s
JOIN (SELECT topic, COUNT(*) AS logged FROM r GROUP BY 1) l ON s.topic = l.topic
"""


ORDER_STATUS_TRANSITIONS_SQL = """
WITH r AS (
  SELECT DISTINCT partition, "offset", key,
         CASE WHEN json_type(value, '$.payload') = 'OBJECT' THEN json_extract(value, '$.payload')
              ELSE CAST(value AS JSON) END AS e
  FROM change_records WHERE topic = 'retaildb.source.orders' AND value IS NOT NULL),
c AS (
  SELECT CAST(json_extract(key, '$.*')[1] AS BIGINT) AS order_id, "offset" AS place,
         json_extract_string(e, '$.op') = 'd' AS gone, json_extract_string(e, '$.after.status') AS status,
         CAST(json_extract(e, '$.ts_ms') AS BIGINT) AS ts FROM r),
p AS (
  SELECT *, LAG(status) OVER w AS old_status, COALESCE(LAG(gone) OVER w, TRUE) AS fresh
  FROM c WINDOW w AS (PARTITION BY order_id ORDER BY place)),
s AS (
  SELECT *, SUM(CASE WHEN fresh OR gone OR status IS DISTINCT FROM old_status THEN 1 ELSE 0 END)
              OVER (PARTITION BY order_id ORDER BY place) AS run FROM p),
b AS (SELECT order_id, run, arg_min(ts, place) AS began FROM s GROUP BY 1, 2)
SELECT s.old_status AS from_status, s.status AS to_status, COUNT(*) AS transitions,
       COUNT(DISTINCT s.order_id) AS orders, AVG((s.ts - b.began) / 3600000.0) AS avg_hours,
       MEDIAN((s.ts - b.began) / 3600000.0) AS median_hours
FROM s JOIN b ON s.order_id = b.order_id AND b.run = s.run - 1
WHERE NOT s.fresh AND NOT s.gone AND s.status IS DISTINCT FROM s.old_status
GROUP BY 1, 2
"""


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often orders move from one status to another, and how long they
    stayed in the old one. A delete ends an order's sequence."""
    orders = records(spark, folder).where(F.col("topic") == ORDERS_TOPIC)
    found = ch.change_images(orders, "status string").dropDuplicates(["partition", "offset"]).select(
        F.col("key_id").alias("order_id"), "offset", "ts_ms", (F.col("op") == ch.DELETE_OP).alias("gone"),
        F.col("after.status").alias("status"))
    line = Window.partitionBy("order_id").orderBy("offset")  # the changes of one order
    fresh = F.coalesce(F.lag("gone").over(line), F.lit(True))
    marked = found.withColumns({"from_status": F.lag("status").over(line), "fresh": fresh})
    differs = ~F.col("status").eqNullSafe(F.col("from_status"))
    began = F.last(F.when(F.col("fresh") | differs, F.col("ts_ms")), ignorenulls=True).over(line)
    stays = (marked.withColumn("began", began).withColumn("stay", F.col("ts_ms") - F.lag("began").over(line))
             .where(~F.col("fresh") & ~F.col("gone") & differs)
             # One struct as key: a null status is equal to itself in joins.
             .select(F.struct("from_status", F.col("status").alias("to_status")).alias("move"), "order_id", "stay"))
    stays = materialize(stays, "stays")
    totals = stays.groupBy("move").agg(F.count("*").alias("transitions"), F.count_distinct("order_id").alias("orders"),
                                       F.avg("stay").alias("mean"))
    hour_ms = 3_600_000
    return totals.join(exact_median(stays, ["move"], "stay"), "move", "left").select(
        "move.from_status", "move.to_status", "transitions", "orders", (F.col("mean") / hour_ms).alias("avg_hours"),
        (F.col("median") / hour_ms).alias("median_hours"))


COMPACT_CHANGE_STATE_SQL = f"""
SELECT 'orders' AS table_name, order_id AS key_id, customer_id AS order_customer_id, amount, status,
       NULL AS name, NULL AS city, updated_at, is_active, last_offset FROM ({APPLY_CHANGES_ORDERS_SQL})
UNION ALL
SELECT 'customers', customer_id, NULL, NULL, NULL, name, city, updated_at, is_active, last_offset
FROM ({APPLY_CHANGES_CUSTOMERS_SQL})
"""


def compact_change_state(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bring the change job's state tables up to date, rewrite each as one
    snapshot with every key once, and return both snapshots' rows."""
    root = root or run_folder(spark, "cdc_compaction")
    paths = sc.cdc_sync(spark, table_path(folder, "change_records"), root)
    orders, customers = (sc.compact_state(spark, paths[t], t) for t in ("orders", "customers"))
    both = orders.select(
        F.lit("orders").alias("table_name"), F.col("order_id").alias("key_id"),
        F.col("customer_id").alias("order_customer_id"), "amount", "status", "updated_at", "is_active", "last_offset",
    ).unionByName(customers.select(
        F.lit("customers").alias("table_name"), F.col("customer_id").alias("key_id"), "name", "city", "updated_at",
        "is_active", "last_offset"), allowMissingColumns=True)
    return conform(both, "table_name string, key_id bigint, order_customer_id bigint, amount decimal(10,2), "
                         "status string, name string, city string, updated_at timestamp, is_active boolean, "
                         "last_offset bigint")


STREAM_ORDER_VALUE_BY_CITY_SQL = f"""
SELECT c.city, o.status, COUNT(*) AS orders, CAST(SUM(o.amount) AS DECIMAL(20,2)) AS total_amount
FROM ({APPLY_CHANGES_ORDERS_SQL}) o
LEFT JOIN ({APPLY_CHANGES_CUSTOMERS_SQL}) c ON o.customer_id = c.customer_id AND c.is_active
WHERE o.is_active GROUP BY 1, 2
"""


def stream_order_value_by_city(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Order counts and value per customer city and order status, kept current
    from both change topics."""
    root = root or run_folder(spark, "order_value_by_city")
    return sc.order_value_stream(spark, table_path(folder, "change_records"), root)


DAILY_ORDER_BACKLOG_SQL = """
WITH r AS (
  SELECT DISTINCT partition, "offset", key,
         CASE WHEN json_type(value, '$.payload') = 'OBJECT' THEN json_extract(value, '$.payload')
              ELSE CAST(value AS JSON) END AS e
  FROM change_records WHERE topic = 'retaildb.source.orders' AND value IS NOT NULL),
c AS (
  SELECT CAST(json_extract(key, '$.*')[1] AS BIGINT) AS order_id, "offset" AS place,
         json_extract_string(e, '$.op') = 'd' AS gone, json_extract_string(e, '$.after.status') AS status,
         CAST(json_extract_string(e, '$.after.amount') AS DECIMAL(10,2)) AS amount,
         CAST(make_timestamp(CAST(json_extract(e, '$.ts_ms') AS BIGINT) * 1000) AS DATE) AS changed FROM r),
d AS (SELECT CAST(UNNEST(generate_series(MIN(changed), MAX(changed), INTERVAL 1 DAY)) AS DATE) AS day FROM c),
s AS (
  SELECT day, c.*, ROW_NUMBER() OVER (PARTITION BY day, order_id ORDER BY place DESC) AS n
  FROM d JOIN c ON changed <= day)
SELECT day, status, COUNT(*) AS orders, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_amount
FROM s WHERE n = 1 AND NOT gone GROUP BY day, status
"""


def daily_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and their value in each status at the end of every day.

    A change takes an order out of its old status and into the new one, so each
    change counts once however long the order stays. A change that arrives after a
    later one of the same order is passed over from then on."""
    found = ch.change_images(records(spark, folder).where(F.col("topic") == ORDERS_TOPIC), "status string, amount decimal(10,2)")
    day = F.date_from_unix_date(F.floor(F.col("ts_ms") / 86_400_000).cast("int"))
    last = found.groupBy("key_id", day.alias("day")).agg(F.max("offset").alias("offset"), F.max_by(F.struct(
        (F.col("op") != ch.DELETE_OP).alias("stands"), "after.status", "after.amount"), "offset").alias("state"))
    line = Window.partitionBy("key_id").orderBy("day")  # one row per day on which an order changed
    earlier = F.max("offset").over(line.rowsBetween(Window.unboundedPreceding, -1))
    states = last.withColumn("earlier", earlier).where(F.col("earlier").isNull() | (F.col("offset") > F.col("earlier")))
    moves = states.withColumn("before", F.lag("state").over(line)).select("day", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("state")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("state")))).alias("m"))
    daily = moves.where("m.state.stands").groupBy("day", "m.state.status").agg(
        F.sum("m.sign").alias("orders"), F.sum(F.when(F.col("m.state.amount").isNotNull(), F.col("m.sign"))).alias("amounts"),
        F.sum(F.col("m.sign") * F.col("m.state.amount")).alias("total_amount"))
    in_status = Window.partitionBy("status").orderBy("day")
    end = last.agg(F.max("day").alias("end"))  # one row
    reached = daily.select("status", "day", F.date_sub(F.lead("day").over(in_status), 1).alias("until"),
                           *[F.sum(c).over(in_status).alias(c) for c in ("orders", "amounts", "total_amount")])
    held = reached.crossJoin(F.broadcast(end)).withColumn("day", F.explode(F.sequence("day", F.coalesce("until", "end"))))
    return conform(held.where("orders > 0").withColumn("total_amount", F.when(F.col("amounts") > 0, F.col("total_amount"))),
                   "day date, status string, orders bigint, total_amount decimal(20,2)")
