"""Sales seen through the history of the customers who bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeyard.functions import conform, date_from_key
from lakeyard.plans.orders import CUSTOMER_HISTORY_SCD2_SQL, customer_history_scd2
from lakeyard.sources.tables import read_table

SALES_BY_CITY_AT_SALE_SQL = f"""
WITH h AS ({CUSTOMER_HISTORY_SCD2_SQL}),
d AS (
  SELECT customer_id, date_id, try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') + INTERVAL 1 DAY AS day_end,
         COUNT(*) AS n, SUM(sales_amount) AS amount
  FROM fact_sales GROUP BY 1, 2),
t AS (
  SELECT d.*, h.country, h.city, ROW_NUMBER() OVER (PARTITION BY d.customer_id, date_id ORDER BY
           CASE WHEN h.valid_from < day_end THEN h.version ELSE -h.version END DESC) AS choice
  FROM d JOIN h ON d.customer_id = h.customer_id)
SELECT country, city, CAST(SUM(amount) AS DECIMAL(24,2)) AS total_sales, CAST(SUM(n) AS BIGINT) AS n_lines,
       COUNT(DISTINCT customer_id) AS customers
FROM t WHERE choice = 1 GROUP BY 1, 2
"""


def sales_by_city_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by the city where each customer lived at the end of the day of sale.

    A sale before a customer's first version counts for that version. Sales
    are first summed per customer and day, so that the walk along a customer's
    days and versions stays short however much the customer buys."""
    days = (read_table(spark, folder, "fact_sales").where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", "date_id").agg(F.sum("sales_amount").alias("amount"), F.count("*").alias("n")))
    midnight = (F.unix_date(date_from_key("date_id")) + 1).cast("bigint") * 86_400_000_000
    versions = customer_history_scd2(spark, folder).select(
        "customer_id", F.unix_micros("valid_from").alias("at"), "version",
        F.struct("country", "city").alias("home"), F.lit(None).cast("decimal(24,2)").alias("amount"),
        F.lit(None).cast("bigint").alias("n"))
    sales = days.select("customer_id", midnight.alias("at"), F.lit(0).alias("version"),
                        F.lit(None).cast("struct<country:string,city:string>").alias("home"), "amount", "n")
    # Version 0 puts a day's sales before a version that starts at the next midnight.
    line = Window.partitionBy("customer_id").orderBy("at", "version")
    everything = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    home = F.coalesce(F.last("home", ignorenulls=True).over(line), F.first("home", ignorenulls=True).over(everything))
    placed = sales.unionByName(versions).withColumn("home", home).where(
        F.col("n").isNotNull() & F.col("home").isNotNull())
    per_customer = placed.groupBy("home", "customer_id").agg(F.sum("amount").alias("amount"), F.sum("n").alias("n"))
    out = per_customer.groupBy("home.country", "home.city").agg(
        F.sum("amount").alias("total_sales"), F.sum("n").alias("n_lines"), F.count("*").alias("customers"))
    return conform(out, "country string, city string, total_sales decimal(24,2), n_lines bigint, customers bigint")
