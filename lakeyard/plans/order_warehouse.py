"""One lasting order warehouse, filled from daily customer and order extracts.

Every job here works on the same tables: staged extracts, current customers
and orders, the load history, the source inventory and the compare log. Later
runs load only the days that are new.

A load writes only the customers, orders and history rows that its days change,
as new layers of their tables, and then commits them with one small record, so
that readers and a failed run always find a complete version. One load runs at a
time. Replaced layers stay until the storage's own clean-up removes them.

Each source folder has a warehouse of its own, so two sources never mix.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeyard.functions import conform, parse_utc_timestamp
from lakeyard.operators.joins import missing_keys
from lakeyard.operators.loading import backfill_load_counts
from lakeyard.operators.quality import check_inputs, check_not_empty, locate_differences, reconcile
from lakeyard.operators.setops import table_counts
from lakeyard.plans.orders import (EXPECTED_COLUMNS, SOURCE_TABLES, STAGED_CUSTOMERS_DDL, STAGED_ORDERS_DDL,
                                   etl_customers_state, etl_orders_state, staged)
from lakeyard.sources.catalog import ensure_database, point_table, publish_view, warehouse_root
from lakeyard.sources.layered import LayeredTables, Table, open_tables
from lakeyard.sources.tables import read_table

KEYS = {"customers": "customer_id", "orders": "order_id"}
ATTRIBUTES = {"customers": ["name", "city", "updated_at"],
              "orders": ["customer_id", "amount", "status", "updated_at"]}
STAGING_DDL = {"customers": STAGED_CUSTOMERS_DDL, "orders": STAGED_ORDERS_DDL}
TABLES = {
    "customers": Table("customer_id bigint, name string, city string, updated_at timestamp, is_active boolean, "
                       "first_batch_id string, last_batch_id string", ["customer_id"]),
    "orders": Table("order_id bigint, customer_id bigint, amount decimal(10,2), status string, updated_at timestamp, "
                    "is_active boolean, first_batch_id string, last_batch_id string", ["order_id"]),
    "load_history": Table("batch_id string, pipeline string, table_name string, row_count_source bigint, "
                          "row_count_staging bigint, row_count_dw bigint", ["batch_id", "pipeline", "table_name"]),
    "resets": Table("reset_at timestamp"),
}
AUDIT_DDL = {
    "data_inventory": ("dataset_name string, expected_columns string, actual_columns string, row_count bigint, "
                       "profile_ts timestamp"),
    "universe_compare_log": ("table_name string, source_count bigint, dw_count bigint, source_checksum bigint, "
                             "dw_checksum bigint, status string, compare_ts timestamp"),
}


@dataclass(frozen=True)
class Warehouse:
    """A committed version of a warehouse."""

    spark: SparkSession
    root: str
    tables: LayeredTables

    def table(self, table: str) -> DataFrame:
        """The customers, orders or load history of this version."""
        return self.tables.table(table)

    def staging_path(self, table: str) -> str:
        """Where extracts are staged since the last reset."""
        return f"{self.root}/staging/{sum(rows for _, rows in self.tables.layers.get('resets', ()))}/{table}"

    def audit_path(self, table: str) -> str:
        return f"{self.root}/metadata/{table}"

    def with_tables(self, tables: LayeredTables) -> Warehouse:
        return replace(self, tables=tables)


def open_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The last committed version of the warehouse kept for the extracts in ``folder``."""
    source = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    root = f"{warehouse_root(spark)}/order-warehouse-{source}"
    return Warehouse(spark, root, open_tables(spark, f"{root}/tables", TABLES))


def _publish(warehouse: Warehouse, prefix: str = "lakeyard_") -> None:
    """Let the catalog show this version, for SQL users and later sessions."""
    for area in ("staging", "dw", "metadata"):
        ensure_database(warehouse.spark, prefix + area, warehouse_root(warehouse.spark))
    for table in ("customers", "orders", "load_history"):
        area = "metadata" if table == "load_history" else "dw"
        publish_view(warehouse.spark, prefix + area, table, warehouse.tables.sql(table))
    for table, ddl in STAGING_DDL.items():
        point_table(warehouse.spark, prefix + "staging", table, ddl, warehouse.staging_path(table), ["batch_id"])
    for table, ddl in AUDIT_DDL.items():
        point_table(warehouse.spark, prefix + "metadata", table, ddl, warehouse.audit_path(table))


# ----------------------------------------------------------------------- load

def merge_lines(current: DataFrame, lines: DataFrame, table: str) -> DataFrame:
    """Upsert staged lines of any number of batches into ``current`` rows.

    Per key the latest batch wins, and in it the first line of the file, also
    where a batch repeats the key. Update times are not compared. One
    aggregation, combined before the shuffle, takes all batches at once."""
    values = [*ATTRIBUTES[table], "is_active"]
    incoming = lines.select(
        KEYS[table], *[c for c in ATTRIBUTES[table] if c != "updated_at"],
        parse_utc_timestamp("updated_at").alias("updated_at"), F.lit(True).alias("is_active"),
        F.col("batch_id").alias("first_batch_id"), F.col("batch_id").alias("last_batch_id"),
        (-F.col("file_row")).alias("_place"))
    rows = current.withColumn("_place", F.lit(0).cast("bigint")).unionByName(incoming)
    merged = rows.groupBy(KEYS[table]).agg(
        F.max_by(F.struct(*values), F.struct("last_batch_id", "_place")).alias("_row"),
        F.min("first_batch_id").alias("first_batch_id"), F.max("last_batch_id").alias("last_batch_id"))
    return conform(merged.select(KEYS[table], "_row.*", "first_batch_id", "last_batch_id"), TABLES[table].ddl)


def load_new_batches(spark: SparkSession, folder: str) -> Warehouse:
    """Stage and merge every extract day that the warehouse does not hold yet.

    1. Begin check: both extracts exist and are not empty.
    2. Staging takes the lines unchanged, one partition per day; a day staged
       by a run that failed later is replaced.
    3. The load history gains a row per day and table.
    4. Customers and orders take the new lines.
    5. The history's warehouse counts are filled from the tables just written.
    6. End check: customers are not empty. Only then is the version committed.
    """
    report = check_inputs(spark, folder, list(SOURCE_TABLES.values()))
    failed = [r["input_name"] for r in report.collect() if not r["ok"]]
    if failed:
        raise RuntimeError(f"begin check failed: {failed}")
    old = open_warehouse(spark, folder)
    loaded = old.table("load_history").where(F.col("row_count_dw").isNotNull()).select("batch_id")
    load_ts = dt.datetime.now(dt.timezone.utc)
    lines = {table: staged(spark, folder, table, load_ts) for table in SOURCE_TABLES}
    days = lines["customers"].select("batch_id").union(lines["orders"].select("batch_id")).distinct()
    # One entry per calendar day at most.
    new_days = [r[0] for r in days.join(loaded, "batch_id", "left_anti").collect()]
    if not new_days:
        check_not_empty(old.table("customers"), "warehouse customers")
        return old
    dates = [dt.date.fromisoformat(day) for day in new_days]
    lines = {table: staged(spark, folder, table, load_ts, dates) for table in SOURCE_TABLES}
    for table, rows in lines.items():
        # Few files per day; a day with a large share of the rows is split.
        (rows.hint("rebalance", "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(old.staging_path(table)))
    batches = spark.createDataFrame([(day,) for day in new_days], "batch_id string")
    started = [batches.join(rows.groupBy("batch_id").agg(F.count("*").alias("n")), "batch_id", "left").select(
        "batch_id", F.lit("ELT").alias("pipeline"), F.lit(table).alias("table_name"),
        F.coalesce("n", F.lit(0)).alias("row_count_source"), F.coalesce("n", F.lit(0)).alias("row_count_staging"),
        F.lit(None).cast("bigint").alias("row_count_dw")) for table, rows in lines.items()]
    new = old.with_tables(old.tables.write("load_history", started[0].unionByName(started[1])))
    for table, rows in lines.items():
        touched = old.table(table).join(rows.select(KEYS[table]), KEYS[table], "left_semi")
        new = new.with_tables(new.tables.write(table, merge_lines(touched, rows, table)))
    check_not_empty(new.table("customers"), "warehouse customers")
    counts = [batches.join(_batch_keys(rows, table).join(new.table(table), KEYS[table], "left_semi")
                           .groupBy("batch_id").agg(F.count("*").alias("n")), "batch_id", "left").select(
        "batch_id", F.lit("ELT").alias("pipeline"), F.lit(table).alias("table_name"),
        F.coalesce("n", F.lit(0)).alias("row_count_dw")) for table, rows in lines.items()]
    begun = new.table("load_history").join(batches, "batch_id", "left_semi")
    filled = backfill_load_counts(begun, counts[0].unionByName(counts[1]))
    new = new.with_tables(new.tables.write("load_history", filled).commit())
    _publish(new)
    return new


def _batch_keys(lines: DataFrame, table: str) -> DataFrame:
    return lines.select("batch_id", KEYS[table]).distinct()


ELT_LOAD_SQL = """
WITH lines AS (
  SELECT 'customers' AS table_name, extract_date, customer_id AS k FROM src_customers
  UNION ALL SELECT 'orders', extract_date, order_id FROM src_orders),
batches AS (SELECT DISTINCT extract_date, t.table_name FROM lines, (VALUES ('customers'), ('orders')) t(table_name))
SELECT strftime(b.extract_date, '%Y-%m-%d') AS batch_id, 'ELT' AS pipeline, b.table_name,
       COUNT(l.k) AS row_count_source, COUNT(l.k) AS row_count_staging, COUNT(DISTINCT l.k) AS row_count_dw
FROM batches b LEFT JOIN lines l ON b.extract_date = l.extract_date AND b.table_name = l.table_name
GROUP BY 1, 2, 3
"""


def elt_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the new extract days and return the whole load history."""
    return load_new_batches(spark, folder).table("load_history")


# ---------------------------------------------------------- audit and compare

def _append_audit(warehouse: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Append a few audit rows, computed once, and return them."""
    found = conform(rows, AUDIT_DDL[table])
    kept = warehouse.spark.createDataFrame(found.collect(), found.schema)
    kept.coalesce(1).write.mode("append").parquet(warehouse.audit_path(table))
    return kept


def profile_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory each source dataset (expected and actual columns, row count)
    and append the result to the warehouse's inventory table."""
    sources = {name: read_table(spark, folder, table) for name, table in SOURCE_TABLES.items()}
    columns = spark.createDataFrame(
        [(name, ",".join(EXPECTED_COLUMNS[name]), ",".join(df.columns)) for name, df in sources.items()],
        "dataset_name string, expected_columns string, actual_columns string")
    counts = table_counts(list(sources.items())).withColumnRenamed("table_name", "dataset_name")
    rows = columns.join(counts, "dataset_name").withColumn("profile_ts", F.current_timestamp())
    return _append_audit(open_warehouse(spark, folder), "data_inventory", rows)


RECONCILE_COUNTS_SQL = """
SELECT 'customers' AS table_name, n AS source_count, n AS dw_count, n AS source_checksum, n AS dw_checksum,
       'OK' AS status FROM (SELECT COUNT(DISTINCT customer_id) AS n FROM src_customers)
UNION ALL
SELECT 'orders', n, n, n, n, 'OK' FROM (SELECT COUNT(DISTINCT order_id) AS n FROM src_orders)
"""


def _compare(warehouse: Warehouse, folder: str) -> DataFrame:
    pairs = [(table, read_table(warehouse.spark, folder, source).select(KEYS[table]).distinct(),
              warehouse.table(table).where("is_active")) for table, source in SOURCE_TABLES.items()]
    rows = reconcile(pairs, warehouse.spark).withColumn("compare_ts", F.current_timestamp())
    return _append_audit(warehouse, "universe_compare_log", rows)


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Load what is new, then compare the number of source keys with the active
    warehouse rows; the verdict (OK or MISMATCH) is appended to the compare log."""
    return _compare(load_new_batches(spark, folder), folder)


def reconcile_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the cleansed source orders with the warehouse's by content:
    equal counts with one differing value are a mismatch."""
    orders = load_new_batches(spark, folder).table("orders")
    columns = ["order_id", "customer_id", "amount", "status", "is_active", "updated_at"]
    out = reconcile([("orders", etl_orders_state(spark, folder), orders)], spark, checksum_cols=columns)
    return conform(out, "table_name string, source_count bigint, dw_count bigint, source_checksum decimal(38,0), "
                        "dw_checksum decimal(38,0), status string")


def locate_mismatched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load what is new, then name the customers and orders whose stored content
    differs from the cleansed source, and the columns that differ."""
    warehouse = load_new_batches(spark, folder)
    columns = {"customers": ["name", "city", "is_active", "updated_at"],
               "orders": ["customer_id", "amount", "status", "is_active", "updated_at"]}
    sources = {"customers": etl_customers_state(spark, folder), "orders": etl_orders_state(spark, folder)}
    parts = [locate_differences(sources[table], warehouse.table(table), KEYS[table], columns[table]).withColumn(
        "table_name", F.lit(table)) for table in KEYS]
    out = parts[0].unionByName(parts[1]).withColumn("difference", F.replace("difference", F.lit("target"), F.lit("warehouse")))
    return conform(out, "table_name string, key_id bigint, difference string, changed_columns array<string>")


def missing_loaded_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Load what is new, then list each batch's keys that the warehouse lacks.

    Loads never remove a key, so this is empty unless rows were lost."""
    warehouse = load_new_batches(spark, folder)
    parts = []
    for table in SOURCE_TABLES:
        keys = staged(spark, folder, table).select("batch_id", KEYS[table])
        lost = missing_keys(warehouse.table(table), keys, [KEYS[table]])
        parts.append(keys.join(lost, KEYS[table], "left_semi").distinct().select(
            "batch_id", F.lit(table).alias("table_name"), F.col(KEYS[table]).alias("key_id")))
    return conform(parts[0].unionByName(parts[1]), "batch_id string, table_name string, key_id bigint")


# ------------------------------------------------------------------ whole job

RUN_ORDER_WAREHOUSE_SQL = """
WITH o AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY extract_date DESC, file_row) AS place,
         MIN(extract_date) OVER (PARTITION BY order_id) AS first_day FROM src_orders),
c AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY extract_date DESC, file_row) AS place
  FROM src_customers)
SELECT o.order_id, o.customer_id, o.amount, o.status,
       CAST(CAST(replace(o.updated_at, 'Z', '+00:00') AS TIMESTAMPTZ) AS TIMESTAMP) AS updated_at,
       strftime(o.first_day, '%Y-%m-%d') AS first_batch_id, strftime(o.extract_date, '%Y-%m-%d') AS last_batch_id,
       c.name AS customer_name, c.city AS customer_city
FROM o LEFT JOIN c ON o.customer_id = c.customer_id AND c.place = 1
WHERE o.place = 1
"""


def run_order_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily job: inventory, load, audit and compare; returns the
    warehouse's orders with their customers' names and cities."""
    profile_sources(spark, folder)
    warehouse = load_new_batches(spark, folder)
    _compare(warehouse, folder)
    customers = warehouse.table("customers").select(
        "customer_id", F.col("name").alias("customer_name"), F.col("city").alias("customer_city"))
    return warehouse.table("orders").join(customers, "customer_id", "left").select(
        "order_id", "customer_id", "amount", "status", "updated_at", "first_batch_id", "last_batch_id",
        "customer_name", "customer_city")


def reset_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Empty the warehouse kept for ``folder``: staging, customers and orders
    start anew, while the inventory, the compare log and the load history stay.

    The history's warehouse counts become null, so the next load takes every
    day again. Returns each table with its row count."""
    old = open_warehouse(spark, folder)
    history = old.table("load_history").withColumn("row_count_dw", F.lit(None).cast("bigint"))
    tables = old.tables.cleared("customers").cleared("orders").write("load_history", history)
    new = old.with_tables(tables.write("resets", spark.range(1).select(F.current_timestamp().alias("reset_at"))))
    for table in SOURCE_TABLES:
        spark.createDataFrame([], STAGING_DDL[table]).write.partitionBy("batch_id").parquet(new.staging_path(table))
    for table, ddl in AUDIT_DDL.items():
        spark.createDataFrame([], ddl).write.mode("append").parquet(new.audit_path(table))
    new = new.with_tables(new.tables.commit())
    _publish(new)
    audits = [(t, spark.read.schema(ddl).parquet(new.audit_path(t))) for t, ddl in AUDIT_DDL.items()]
    return table_counts([(t, new.table(t)) for t in ("customers", "orders", "load_history")] + audits)
