"""One lasting sales star, filled from sales lines and customer extracts as they arrive.

Sales come by day of sale, customers by day of extract; each run adds the days
that the warehouse does not hold yet. Customers keep their number for good. One
who buys before any extract tells of them gets a placeholder, which a later
extract fills in. Each source folder has a warehouse of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeyard.functions import conform, date_from_key, parse_utc_timestamp, trim_whitespace
from lakeyard.operators.cleanse import assign_surrogate_keys
from lakeyard.operators.loading import extend_history, insert_if_absent
from lakeyard.plans.orders import CUSTOMER_HISTORY_SCD2_SQL
from lakeyard.plans.star import FACT_COLUMNS, FACT_DDL, date_dimension_between
from lakeyard.plans.star_load import NO_PROMOTION, PROMOTION_DDL, check_sales_lines, promotion_members
from lakeyard.session import materialize
from lakeyard.sources.catalog import warehouse_root
from lakeyard.sources.layered import LayeredTables, Table, open_tables
from lakeyard.sources.tables import read_table

TRACKED = ["name", "city", "segment", "country"]
TABLES = {
    "customers": Table("customer_id bigint, customer_key bigint, name string, city string, segment string, country string, "
                       "is_placeholder boolean", ["customer_id"]),
    "customer_history": Table(
        "customer_id bigint, version int, name string, city string, segment string, country string, valid_from timestamp, "
        "valid_to timestamp, is_current boolean, seen array<struct<updated_at:timestamp,extract_date:date,file_row:bigint>>",
        ["customer_id", "version"]),
    "promotions": Table(PROMOTION_DDL, ["promotion_id"]),
    "sales": Table(f"{FACT_DDL}, customer_key bigint"),
    "rejected_sales": Table(f"{FACT_DDL}, reasons array<string>"),
    "loaded_days": Table("source string, day string"),
}


def open_sales_warehouse(spark: SparkSession, folder: str) -> LayeredTables:
    """The last committed version of the star kept for the sources in ``folder``."""
    source = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return open_tables(spark, f"{warehouse_root(spark)}/sales-warehouse-{source}", TABLES)


def _day(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("none"))


def _new_days(warehouse: LayeredTables, source: str, rows: DataFrame, column: str, wanted: Sequence | None) -> list[str]:
    """The days in ``rows`` not loaded yet, of those ``wanted`` (all by default)."""
    days = rows.select(_day(column).alias("day")).distinct()
    if wanted is not None:
        days = days.where(F.col("day").isin([str(d) for d in wanted]))
    loaded = warehouse.table("loaded_days").where(F.col("source") == source)
    return [r.day for r in days.join(loaded, "day", "left_anti").collect()]  # calendar days


def load_sales_warehouse(spark: SparkSession, folder: str, sales_days: Sequence | None = None,
                         extract_days: Sequence | None = None,
                         calendar: tuple[str, str] = ("2023-01-01", "2024-12-31")) -> LayeredTables:
    """Add all days of sales and extracts that the warehouse lacks, or of these
    the ones listed (days of sale as YYYYMMDD numbers, extract days as dates).

    Only rows that the new days add or change are written. Sales lines with a
    missing or impossible value, or without a product, store, channel, promotion
    or day in ``calendar``, go to ``rejected_sales`` with the rules they break."""
    new = open_sales_warehouse(spark, folder)
    sales, extracts = conform(read_table(spark, folder, "fact_sales"), FACT_DDL), read_table(spark, folder, "src_customers")
    days = {"sales": _new_days(new, "sales", sales, "date_id", sales_days),
            "customers": _new_days(new, "customers", extracts, "extract_date", extract_days)}
    if not any(days.values()):
        return new

    lines = extracts.where(_day("extract_date").isin(days["customers"])).select(
        "customer_id", "extract_date", "file_row", *[trim_whitespace(c).alias(c) for c in TRACKED],
        parse_utc_timestamp("updated_at").alias("updated_at")).where("customer_id IS NOT NULL AND updated_at IS NOT NULL")
    new = new.write("customer_history", extend_history(
        new.table("customer_history"), lines, "customer_id", "updated_at", TRACKED, ["extract_date", "file_row"]))

    promotions = promotion_members(spark, folder)
    listed = insert_if_absent(promotions, spark.createDataFrame([NO_PROMOTION], PROMOTION_DDL), ["promotion_id"])
    new = new.write("promotions", listed.join(new.table("promotions"), "promotion_id", "left_anti"))
    checked = materialize(check_sales_lines(
        sales.where(_day("date_id").isin(days["sales"])).dropDuplicates(["sales_id"]),
        [(name, f"{name}_id", read_table(spark, folder, f"dim_{name}")) for name in ("product", "store", "channel")]
        + [("promotion", "promotion_id", new.table("promotions")), ("date", "date_id", date_dimension_between(spark, *calendar))]),
        "checked-sales")
    accepted = checked.where(F.size("reasons") == 0)

    touched = lines.select("customer_id").distinct()
    unknown = materialize(accepted.select("customer_id").union(touched).distinct().join(
        new.table("customers"), "customer_id", "left_anti"), "new-customers")
    keyed = assign_surrogate_keys(unknown, "customer_id", "customer_key", existing=new.table("customers")).unionByName(
        new.table("customers").join(touched, "customer_id", "left_semi").select("customer_id", "customer_key"))
    today = new.table("customer_history").where("is_current").select("customer_id", *TRACKED, F.lit(False).alias("_unknown"))
    new = new.write("customers", keyed.join(today, "customer_id", "left").withColumn(
        "is_placeholder", F.coalesce("_unknown", F.lit(True))))

    keys = new.table("customers").select("customer_id", "customer_key")
    new = new.write("sales", accepted.join(keys, "customer_id"))
    new = new.write("rejected_sales", checked.where(F.size("reasons") > 0))
    new = new.write("loaded_days", spark.createDataFrame(
        [(source, day) for source, listed_days in days.items() for day in listed_days], "source string, day string"))
    return new.commit()


def with_customer_version(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Sales lines with the customer's state on the day of sale: that of the last
    version begun before the day's end, or of the first one for earlier sales.

    Adds customer_version, segment, city and country, null without a history."""
    midnight = F.timestamp_micros((F.unix_date(date_from_key("date_id")) + 1).cast("bigint") * 86_400_000_000)
    versions = history.select(F.col("customer_id").alias("_id"), F.col("version").alias("customer_version"),
                              "segment", "city", "country", "valid_from", "valid_to")
    begun = (F.col("customer_version") == 1) | (F.col("valid_from") < F.col("_end"))
    open_ = F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("_end"))
    joined = sales.withColumn("_end", midnight).join(versions, (F.col("customer_id") == F.col("_id")) & begun & open_, "left")
    return joined.drop("_end", "_id", "valid_from", "valid_to")


SALES_WITH_CUSTOMER_VERSION_SQL = f"""
WITH h AS ({CUSTOMER_HISTORY_SCD2_SQL}),
s AS (
  SELECT DISTINCT ON (sales_id) sales_id, date_id, customer_id, sales_amount,
         try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS day
  FROM fact_sales
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in FACT_COLUMNS)}
    AND quantity > 0 AND unit_price >= 0 AND discount_rate >= 0 AND sales_amount >= 0 AND cost_amount >= 0
    AND product_id IN (SELECT product_id FROM dim_product) AND store_id IN (SELECT store_id FROM dim_store)
    AND channel_id IN (SELECT channel_id FROM dim_channel)
    AND (promotion_id = 0 OR promotion_id IN (SELECT promotion_id FROM dim_promotion))),
t AS (
  SELECT s.*, h.version, h.segment, h.city, h.country, ROW_NUMBER() OVER (PARTITION BY sales_id ORDER BY
           CASE WHEN h.valid_from < day + INTERVAL 1 DAY THEN h.version ELSE -h.version END DESC) AS choice
  FROM s LEFT JOIN h ON s.customer_id = h.customer_id
  WHERE day BETWEEN DATE '2023-01-01' AND DATE '2024-12-31')
SELECT sales_id, date_id, customer_id, version AS customer_version, segment, city, country, sales_amount
FROM t WHERE choice = 1
"""


def run_sales_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load what is new and return all stored sales, each with its customer's
    lasting key and the version of the customer on the day of sale."""
    warehouse = load_sales_warehouse(spark, folder)
    sales = with_customer_version(warehouse.table("sales"), warehouse.table("customer_history"))
    return conform(sales, "sales_id bigint, date_id int, customer_id bigint, customer_key bigint, customer_version int, "
                          "segment string, city string, country string, sales_amount decimal(14,2)")
