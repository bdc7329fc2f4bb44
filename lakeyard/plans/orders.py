"""Order-system loading: ETL of daily customer and order extracts into
current-state tables, with staging, profiling, quarantine, lineage and Type 2
history. The lasting warehouse is in ``order_warehouse``.

The extracts (``src_customers``, ``src_orders``) hold one stacked file per
``extract_date``; ``file_row`` is a line's position in its file. Applying the
daily batches one after another is computed set-based: the state after the
last batch keeps, per key, the row of the latest batch holding it, which is
one aggregation rather than one table rewrite per day.

Each query function takes the session and the folder holding the raw tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeyard.functions import conform, parse_utc_timestamp, trim_whitespace
from lakeyard.operators.cleanse import ORDER_STATUSES, cleanse_customer_lines, cleanse_order_lines
from lakeyard.operators.joins import flag_orphans
from lakeyard.operators.loading import history_scd2
from lakeyard.operators.quality import (
    check_inputs,
    check_not_empty,
    profile_values,
    profile_columns as profile_table_columns,
    quarantine_rows,
    schema_drift as drift_report,
)
from lakeyard.operators.ranking import sample_rows, sequence_number
from lakeyard.session import run_folder
from lakeyard.sources.catalog import warehouse_root
from lakeyard.sources.files import write_parquet_counted
from lakeyard.sources.jdbc import read_jdbc, write_jdbc
from lakeyard.sources.tables import read_table

DW_ORDERS_DDL = ("order_id bigint, customer_id bigint, amount decimal(10,2), status string, "
                 "is_active boolean, updated_at timestamp")
DW_CUSTOMERS_DDL = "customer_id bigint, name string, city string, is_active boolean, updated_at timestamp"
# Columns each source dataset is expected to deliver, in order.
EXPECTED_COLUMNS = {
    "customers": ["customer_id", "name", "city", "updated_at"],
    "orders": ["order_id", "customer_id", "amount", "status", "updated_at"],
}
SOURCE_TABLES = {"customers": "src_customers", "orders": "src_orders"}


def _batch_id(col: str = "extract_date"):
    return F.date_format(F.col(col), "yyyy-MM-dd")


# ------------------------------------------------------------------------ ETL

CLEANSE_ORDERS_SQL = """
SELECT extract_date, order_id, customer_id,
       CAST(CASE WHEN amount < 0 THEN 0 ELSE amount END AS DECIMAL(10,2)) AS amount,
       CASE WHEN s IN ('new', 'processing', 'shipped', 'cancelled') THEN s ELSE 'new' END AS status,
       CAST(TRY_CAST(replace(u, 'Z', '+00:00') AS TIMESTAMPTZ) AS TIMESTAMP) AS updated_at
FROM (SELECT *, trim(status, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS s,
             trim(updated_at, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS u,
             ROW_NUMBER() OVER (PARTITION BY extract_date, order_id ORDER BY file_row) AS rn
      FROM src_orders) t
WHERE rn = 1
"""


def cleanse_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per-extract cleansing of the order lines (first line per order, trimmed,
    typed, clipped and conformed)."""
    lines = cleanse_order_lines(read_table(spark, folder, "src_orders"))
    return conform(lines, "extract_date date, order_id bigint, customer_id bigint, amount decimal(10,2), "
                          "status string, updated_at timestamp")


def _latest_first_lines(raw: DataFrame, key: str) -> DataFrame:
    """Per key, the first line (smallest file_row) of the latest extract
    holding it: the line that survives keeping the first line per extract and
    then applying the extracts in date order. One map-side combined
    aggregation (one shuffle) instead of two."""
    from lakeyard.operators.cleanse import keep_latest
    ranked = raw.withColumn("_neg_row", -F.col("file_row"))
    return keep_latest(ranked, [key], ["extract_date", "_neg_row"]).drop("_neg_row")


def etl_orders_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state orders after applying every cleansed extract in date order."""
    latest = _latest_first_lines(read_table(spark, folder, "src_orders"), "order_id")
    lines = cleanse_order_lines(latest)
    return conform(lines.withColumn("is_active", F.lit(True)), DW_ORDERS_DDL)


ETL_ORDERS_SQL = f"""
SELECT order_id, customer_id, amount, status, TRUE AS is_active, updated_at
FROM ({CLEANSE_ORDERS_SQL}) c
QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY extract_date DESC) = 1
"""


def etl_orders(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """ETL job: cleanse each order extract in flight, upsert into the
    current-state orders table at ``target`` (a new folder of this run by
    default), fail when the table ends up empty, and return it read back."""
    path = target or f"{run_folder(spark, 'etl')}/dw_orders"
    write_parquet_counted(etl_orders_state(spark, folder), path)
    table = spark.read.schema(DW_ORDERS_DDL).parquet(path)
    check_not_empty(table, "dw orders")
    return table


def etl_customers_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state customers after applying every cleansed extract in order."""
    latest = _latest_first_lines(read_table(spark, folder, "src_customers"), "customer_id")
    lines = cleanse_customer_lines(latest)
    return conform(lines.withColumn("is_active", F.lit(True)), DW_CUSTOMERS_DDL)


ETL_CUSTOMERS_SQL = """
SELECT customer_id, n AS name, c AS city, TRUE AS is_active,
       CAST(TRY_CAST(replace(u, 'Z', '+00:00') AS TIMESTAMPTZ) AS TIMESTAMP) AS updated_at
FROM (SELECT *, trim(name, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS n,
             trim(city, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS c,
             trim(updated_at, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS u
      FROM src_customers) t
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY extract_date DESC, file_row) = 1
"""


def etl_customers(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """ETL job for customers: cleanse, upsert, end check, return the table."""
    path = target or f"{run_folder(spark, 'etl')}/dw_customers"
    write_parquet_counted(etl_customers_state(spark, folder), path)
    table = spark.read.schema(DW_CUSTOMERS_DDL).parquet(path)
    check_not_empty(table, "dw customers")
    return table


# -------------------------------------------------------------------- staging

STAGED_ORDERS_DDL = ("batch_id string, order_id bigint, file_row bigint, customer_id bigint, "
                     "amount decimal(10,2), status string, updated_at string, load_ts timestamp")
STAGED_CUSTOMERS_DDL = ("batch_id string, customer_id bigint, file_row bigint, name string, city string, "
                        "segment string, country string, updated_at string, load_ts timestamp")


def staged(spark: SparkSession, folder: str, table: str, load_ts: dt.datetime | None = None,
           days: list[dt.date] | None = None) -> DataFrame:
    """An extract's lines unchanged (of the given ``days``, or all), tagged with
    batch id (the extract date) and load time (the same for every row of a run)."""
    ts = F.lit(load_ts) if load_ts else F.current_timestamp()
    src = read_table(spark, folder, SOURCE_TABLES[table])
    if days is not None:
        src = src.where(F.col("extract_date").isin(days))
    ddl = STAGED_ORDERS_DDL if table == "orders" else STAGED_CUSTOMERS_DDL
    return conform(src.withColumn("batch_id", _batch_id()).withColumn("load_ts", ts), ddl)


def stage_order_batches(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stage every orders extract into a staging table partitioned by batch id
    (at ``target``, a new folder of this run by default), write the staged row
    count per batch beside it, and return the staged rows read back."""
    path = target or f"{run_folder(spark, 'staging')}/orders"
    rows = staged(spark, folder, "orders", dt.datetime.now(dt.timezone.utc))
    # Rebalanced, a day takes few files however many tasks read it, and a large
    # day is still split among several tasks.
    write_parquet_counted(rows.hint("rebalance", "batch_id"), path, partition_by=["batch_id"])
    back = spark.read.schema(STAGED_ORDERS_DDL).parquet(path)
    back.groupBy("batch_id").agg(F.count("*").alias("rows_staged")).write.mode("overwrite").json(
        f"{path}_batch_counts")
    return conform(back, STAGED_ORDERS_DDL)


# --------------------------------------------------------- audit and quality

def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Expected columns each source lacks and unexpected columns it has."""
    actual = {name: read_table(spark, folder, table).columns for name, table in SOURCE_TABLES.items()}
    return drift_report(actual, EXPECTED_COLUMNS, spark)


def check_input_files(spark: SparkSession, folder: str) -> DataFrame:
    """Begin check report (exists, non-empty) for the two extracts; writes the
    report, then fails the run when any input is not ok."""
    report = check_inputs(spark, folder, list(SOURCE_TABLES.values())).select(
        "input_name", "present", "ok")
    rows = report.collect()
    out = spark.createDataFrame(rows, "input_name string, present boolean, ok boolean")
    out.write.mode("append").json(f"{warehouse_root(spark)}/input_checks")
    if not all(r["ok"] for r in rows):
        raise RuntimeError(f"begin check failed: {[r['input_name'] for r in rows if not r['ok']]}")
    return out


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Null count, exact distinct count, minimum and maximum of every column
    of the raw order extracts."""
    return profile_table_columns(read_table(spark, folder, "src_orders"))


PROFILE_COLUMNS_SQL = """
SELECT 'order_id' AS column_name, 'bigint' AS data_type, COUNT(*) FILTER (WHERE order_id IS NULL) AS null_count,
       COUNT(DISTINCT order_id) AS distinct_count, CAST(MIN(order_id) AS VARCHAR) AS min_value,
       CAST(MAX(order_id) AS VARCHAR) AS max_value FROM src_orders
UNION ALL SELECT 'extract_date', 'date', COUNT(*) FILTER (WHERE extract_date IS NULL), COUNT(DISTINCT extract_date),
       strftime(MIN(extract_date), '%Y-%m-%d'), strftime(MAX(extract_date), '%Y-%m-%d') FROM src_orders
UNION ALL SELECT 'file_row', 'bigint', COUNT(*) FILTER (WHERE file_row IS NULL), COUNT(DISTINCT file_row),
       CAST(MIN(file_row) AS VARCHAR), CAST(MAX(file_row) AS VARCHAR) FROM src_orders
UNION ALL SELECT 'customer_id', 'bigint', COUNT(*) FILTER (WHERE customer_id IS NULL), COUNT(DISTINCT customer_id),
       CAST(MIN(customer_id) AS VARCHAR), CAST(MAX(customer_id) AS VARCHAR) FROM src_orders
UNION ALL SELECT 'amount', 'decimal(10,2)', COUNT(*) FILTER (WHERE amount IS NULL), COUNT(DISTINCT amount),
       CAST(MIN(amount) AS VARCHAR), CAST(MAX(amount) AS VARCHAR) FROM src_orders
UNION ALL SELECT 'status', 'string', COUNT(*) FILTER (WHERE status IS NULL), COUNT(DISTINCT status),
       MIN(status), MAX(status) FROM src_orders
UNION ALL SELECT 'updated_at', 'string', COUNT(*) FILTER (WHERE updated_at IS NULL), COUNT(DISTINCT updated_at),
       MIN(updated_at), MAX(updated_at) FROM src_orders
"""


QUARANTINE_ORDERS_SQL = """
SELECT extract_date, file_row, order_id, reasons FROM (
  SELECT extract_date, file_row, order_id, list_filter([
      CASE WHEN amount IS NULL THEN 'amount_null' END,
      CASE WHEN amount < 0 THEN 'amount_negative' END,
      CASE WHEN status IS NULL THEN 'status_null' END,
      CASE WHEN s NOT IN ('new', 'processing', 'shipped', 'cancelled') THEN 'status_invalid' END,
      CASE WHEN updated_at IS NULL THEN 'updated_at_null' END,
      CASE WHEN updated_at IS NOT NULL AND TRY_CAST(replace(u, 'Z', '+00:00') AS TIMESTAMPTZ) IS NULL
           THEN 'updated_at_unparseable' END,
      CASE WHEN customer_id NOT IN (SELECT customer_id FROM src_customers) THEN 'customer_unknown' END],
    lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT *, trim(status, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS s,
               trim(updated_at, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS u FROM src_orders) t) q
WHERE len(reasons) > 0
"""

# Quarantine rules for raw order lines, in reporting order.
ORDER_RULE_NAMES = ["amount_null", "amount_negative", "status_null", "status_invalid", "updated_at_null",
                    "updated_at_unparseable", "customer_unknown"]


def quarantine_orders(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Split raw order lines into quarantined lines (with every broken rule)
    and clean lines that continue to the load; write both and a count per
    reason under ``root``, and return the quarantined lines."""
    root = root or run_folder(spark, "quarantine")
    orders = read_table(spark, folder, "src_orders")
    checked = flag_orphans(orders, "customer_id", read_table(spark, folder, "src_customers").select("customer_id"),
                           "_unknown_customer")
    status = trim_whitespace("status")
    rules = [
        ("amount_null", F.col("amount").isNull()),
        ("amount_negative", F.col("amount") < 0),
        ("status_null", F.col("status").isNull()),
        ("status_invalid", F.col("status").isNotNull() & ~status.isin(list(ORDER_STATUSES))),
        ("updated_at_null", F.col("updated_at").isNull()),
        ("updated_at_unparseable", F.col("updated_at").isNotNull() & parse_utc_timestamp("updated_at").isNull()),
        ("customer_unknown", F.col("_unknown_customer")),
    ]
    tagged = quarantine_rows(checked, rules).drop("_unknown_customer")
    bad = tagged.where(F.size("reasons") > 0).select("extract_date", "file_row", "order_id", "reasons")
    write_parquet_counted(bad, f"{root}/quarantined")
    write_parquet_counted(tagged.where(F.size("reasons") == 0).drop("reasons"), f"{root}/clean")
    back = spark.read.schema("extract_date date, file_row bigint, order_id bigint, reasons array<string>").parquet(
        f"{root}/quarantined")
    (back.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(F.count("*").alias("lines"))
         .write.mode("overwrite").json(f"{root}/reason_counts"))
    return back


BATCH_LINEAGE_SQL = f"""
WITH c AS ({CLEANSE_ORDERS_SQL}),
l AS (SELECT *, LAG(amount) OVER (PARTITION BY order_id ORDER BY extract_date) AS prev_amount,
             LAG(extract_date) OVER (PARTITION BY order_id ORDER BY extract_date) AS prev_date FROM c),
r AS (SELECT extract_date, COUNT(*) AS n FROM src_orders GROUP BY 1)
SELECT strftime(l.extract_date, '%Y-%m-%d') AS batch_id, r.n AS rows_in_batch, COUNT(*) AS kept_orders,
       COUNT(*) FILTER (WHERE prev_date IS NULL) AS new_orders,
       COUNT(*) FILTER (WHERE prev_date IS NOT NULL) AS updated_orders,
       CAST(SUM(COALESCE(amount, 0) - COALESCE(prev_amount, 0)) AS DECIMAL(22,2)) AS amount_delta
FROM l JOIN r ON l.extract_date = r.extract_date
GROUP BY 1, 2
"""


def batch_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Each orders extract's effect on the ETL warehouse: lines, kept orders,
    new and updated orders, and the change in total amount it caused.

    An order's previous warehouse value is the one from its previous extract,
    found with a per-order window over the cleansed lines."""
    raw = read_table(spark, folder, "src_orders")
    lines = cleanse_order_lines(raw)
    w = Window.partitionBy("order_id").orderBy("extract_date")
    steps = lines.select("extract_date", "order_id",
                         F.lag("extract_date").over(w).isNull().alias("_new"),
                         (F.coalesce("amount", F.lit(0)) - F.coalesce(F.lag("amount").over(w), F.lit(0)))
                         .alias("_delta"))
    per_batch = steps.groupBy("extract_date").agg(
        F.count("*").alias("kept_orders"), F.count_if("_new").alias("new_orders"),
        F.sum("_delta").alias("amount_delta"))
    rows = raw.groupBy("extract_date").agg(F.count("*").alias("rows_in_batch"))
    out = per_batch.join(rows, "extract_date").select(
        _batch_id().alias("batch_id"), "rows_in_batch", "kept_orders", "new_orders",
        (F.col("kept_orders") - F.col("new_orders")).alias("updated_orders"), "amount_delta")
    return conform(out, "batch_id string, rows_in_batch bigint, kept_orders bigint, new_orders bigint, "
                        "updated_orders bigint, amount_delta decimal(22,2)")


CUSTOMER_HISTORY_SCD2_SQL = """
WITH l AS (
  SELECT customer_id, extract_date, file_row,
         trim(name, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS name,
         trim(city, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS city,
         trim(segment, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS segment,
         trim(country, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS country,
         CAST(TRY_CAST(replace(trim(updated_at, ' ' || chr(9) || chr(10) || chr(13) || chr(160)), 'Z', '+00:00')
              AS TIMESTAMPTZ) AS TIMESTAMP) AS ts
  FROM src_customers),
o AS (
  SELECT *, ROW_NUMBER() OVER w AS rn,
         (name IS NOT DISTINCT FROM LAG(name) OVER w AND city IS NOT DISTINCT FROM LAG(city) OVER w
          AND segment IS NOT DISTINCT FROM LAG(segment) OVER w
          AND country IS NOT DISTINCT FROM LAG(country) OVER w) AS same
  FROM l WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY ts, extract_date, file_row)),
v AS (SELECT * FROM o WHERE rn = 1 OR NOT same)
SELECT customer_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY ts, extract_date, file_row) AS INTEGER) AS version,
       name, city, segment, country, ts AS valid_from,
       LEAD(ts) OVER (PARTITION BY customer_id ORDER BY ts, extract_date, file_row) AS valid_to,
       LEAD(ts) OVER (PARTITION BY customer_id ORDER BY ts, extract_date, file_row) IS NULL AS is_current
FROM v
"""


def customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of customers from the daily extracts: one row per
    version of (name, city, segment, country) with its validity range."""
    src = read_table(spark, folder, "src_customers")
    lines = src.select("customer_id", "extract_date", "file_row",
                       *[trim_whitespace(c).alias(c) for c in ("name", "city", "segment", "country")],
                       parse_utc_timestamp("updated_at").alias("updated_at")).where(F.col("updated_at").isNotNull())
    hist = history_scd2(lines, ["customer_id"], "updated_at", ["name", "city", "segment", "country"],
                        order=[F.col("extract_date"), F.col("file_row")])
    return conform(hist, "customer_id bigint, version int, name string, city string, segment string, "
                         "country string, valid_from timestamp, valid_to timestamp, is_current boolean")


CUSTOMER_SURROGATE_KEYS_SQL = """
SELECT customer_id, ROW_NUMBER() OVER (ORDER BY customer_id) AS customer_sk
FROM (SELECT DISTINCT customer_id FROM src_customers) t
"""


def customer_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense sequential surrogate keys 1..n in customer id order, numbered in
    parallel by key range when the customer count is large."""
    ids = read_table(spark, folder, "src_customers").select("customer_id").distinct()
    return conform(sequence_number(ids, "customer_id", "customer_sk"), "customer_id bigint, customer_sk bigint")


SAMPLE_ORDERS_SQL = """
SELECT order_id, CAST(ROW_NUMBER() OVER (ORDER BY md5('42:' || CAST(order_id AS VARCHAR)), order_id) AS INTEGER)
         AS sample_rank
FROM (SELECT DISTINCT order_id FROM src_orders) t
QUALIFY sample_rank <= 100
"""


def sample_orders(spark: SparkSession, folder: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable sample: the ``n`` orders with the smallest MD5 of
    '<seed>:<order_id>', ranked from 1. Independent of partitioning."""
    out = sample_rows(read_table(spark, folder, "src_orders"), ["order_id"], n, seed)
    return conform(out, "order_id bigint, sample_rank int")


ORPHAN_ORDER_CUSTOMERS_SQL = """
SELECT order_id, customer_id, COUNT(*) AS n_lines FROM src_orders
WHERE customer_id NOT IN (SELECT customer_id FROM src_customers WHERE customer_id IS NOT NULL)
GROUP BY 1, 2
"""


def orphan_order_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose customer is absent from the customer source, counted
    per (order, customer)."""
    orders = read_table(spark, folder, "src_orders").select("order_id", "customer_id")
    flagged = flag_orphans(orders, "customer_id", read_table(spark, folder, "src_customers").select("customer_id"),
                           "_orphan")
    out = flagged.where("_orphan").groupBy("order_id", "customer_id").agg(F.count("*").alias("n_lines"))
    return conform(out, "order_id bigint, customer_id bigint, n_lines bigint")


def profile_column_values(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent values of every column of the large source tables, and the spread
    of their numbers, dates and times, each table read once."""
    parts = [profile_values(read_table(spark, folder, name)).withColumn("table_name", F.lit(name))
             for name in ("fact_sales", "src_customers", "src_orders", "app_events")]
    return conform(reduce(DataFrame.unionByName, parts), "table_name string, column_name string, row_count bigint, "
                   "frequent_values array<struct<value:string,n_rows:bigint>>, quantiles array<string>")


# ------------------------------------------------------------ catalog and jdbc

def export_orders_jdbc(spark: SparkSession, folder: str, url: str | None = None,
                       table: str = "DW_ORDERS") -> DataFrame:
    """Write the current orders table to a relational database in 1,000-row
    commits and read the row count back. Without ``url`` an embedded
    in-memory Derby database of this JVM is used (local runs only)."""
    url = url or "jdbc:derby:memory:lakeyard;create=true"
    state = etl_orders_state(spark, folder)
    write_jdbc(state, url, table, batch_size=1000, mode="overwrite")
    back = read_jdbc(spark, url, query=f"SELECT COUNT(*) AS N FROM {table}")
    return back.select(F.lit(table).alias("table_name"), F.col("N").cast("bigint").alias("rows_exported"))
