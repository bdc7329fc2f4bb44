"""Reports over the retail sales star: one fact (``fact_sales``) and its
product, store and channel dimensions.

Every report reads only the columns it needs, joins the fact to the
dimensions it uses (broadcast when their size is proven small), and, where
subtotals are wanted, pre-aggregates to the finest cell before expanding.
Each function takes the session and the folder holding the raw tables.
Reference SQL (DuckDB dialect, tables as views under their names) sits beside
the reports that have one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeyard.functions import conform, date_from_key, iso_weekday
from lakeyard.operators.aggregates import (
    approx_distinct,
    approx_percentiles,
    grouping_set_totals,
    measure_statistics,
    rounded_sum,
    subtotals,
)
from lakeyard.operators.cube import (
    aggregate_at_level,
    cross_members,
    dice_cube,
    drill_through,
    materialize_summary,
    member_grid,
    member_list,
    pivot_cube,
    slice_cube,
)
from lakeyard.operators.joins import BROADCAST_ROW_LIMIT, proven_rows, star_join
from lakeyard.operators.loading import insert_if_absent
from lakeyard.operators.ranking import (
    SINGLE_TASK_ROWS,
    group_rank,
    moving_average,
    ntile_from_position,
    previous_period,
    sequence_number,
    top_k,
    top_n_per_group,
    top_percent,
)
from lakeyard.session import materialize, run_folder
from lakeyard.sources.files import export_csv, read_csv
from lakeyard.sources.tables import read_table

FACT_COLUMNS = [
    "sales_id", "date_id", "product_id", "customer_id", "store_id", "channel_id",
    "salesperson_id", "promotion_id", "quantity", "unit_price", "discount_rate",
    "sales_amount", "cost_amount",
]
FACT_DDL = (
    "sales_id bigint, date_id int, product_id bigint, customer_id bigint, store_id bigint, "
    "channel_id int, salesperson_id int, promotion_id int, quantity int, unit_price decimal(12,2), "
    "discount_rate decimal(5,2), sales_amount decimal(14,2), cost_amount decimal(14,2)"
)


def fact(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """The sales facts, only the named columns (all 13 by default)."""
    return read_table(spark, folder, "fact_sales").select(*(cols or FACT_COLUMNS))


def dim(spark: SparkSession, folder: str, name: str, *cols: str) -> DataFrame:
    """Dimension table ``name``, only the named columns."""
    return read_table(spark, folder, name).select(*cols)


def _year(c="date_id"):
    return F.expr(f"CAST(`{c}` div 10000 AS INT)")


def _month(c="date_id"):
    return F.expr(f"CAST((`{c}` div 100) % 100 AS INT)")


def _month_start(c="date_id"):
    # A key whose month part is not 1-12 has no month; it must not fail the job.
    return F.when(_month(c).between(1, 12), F.make_date(_year(c), _month(c), F.lit(1)))


# --------------------------------------------------------------------- totals

SALES_BY_CATEGORY_SQL = """
SELECT p.category,
       CAST(ROUND(SUM(f.sales_amount), 2) AS DECIMAL(24,2)) AS total_sales,
       CAST(SUM(f.quantity) AS BIGINT) AS total_qty
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.category
ORDER BY total_sales DESC
"""


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales and quantity per product category, largest sales first."""
    star = star_join(fact(spark, folder, "product_id", "sales_amount", "quantity"),
                     [(dim(spark, folder, "dim_product", "product_id", "category"), "product_id")])
    out = star.groupBy("category").agg(rounded_sum("sales_amount").alias("total_sales"),
                                       F.sum("quantity").alias("total_qty"))
    return conform(out.orderBy(F.col("total_sales").desc()),
                   "category string, total_sales decimal(24,2), total_qty bigint")


SALES_BY_PROMOTION_SQL = """
WITH members AS (
    SELECT promotion_id, promotion_name, promo_type FROM dim_promotion
    UNION ALL SELECT 0, 'No Promotion', 'None' WHERE NOT EXISTS (SELECT 1 FROM dim_promotion WHERE promotion_id = 0)),
priced AS (
    SELECT m.*, f.sales_amount, f.cost_amount, f.quantity * f.unit_price * f.discount_rate AS discount
    FROM fact_sales f JOIN members m ON f.promotion_id = m.promotion_id)
SELECT promo_type, promotion_id, promotion_name,
       COUNT(*) AS n_lines, CAST(SUM(sales_amount) AS DECIMAL(24,2)) AS total_sales,
       CAST(ROUND(SUM(discount), 2) AS DECIMAL(24,2)) AS total_discount,
       CAST(SUM(sales_amount) - SUM(cost_amount) AS DECIMAL(25,2)) AS total_margin
FROM priced GROUP BY GROUPING SETS ((promo_type, promotion_id, promotion_name), (promo_type))
"""


def sales_by_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, discount and margin per promotion, with a subtotal per promotion type.

    Facts are summed per promotion id before they meet the dimension, and the
    subtotals add up those sums."""
    discount = F.col("quantity") * F.col("unit_price") * F.col("discount_rate")
    sums = fact(spark, folder, "promotion_id", "quantity", "unit_price", "discount_rate", "sales_amount",
                "cost_amount").groupBy("promotion_id").agg(
        F.count("*").alias("n_lines"), F.sum("sales_amount").alias("sales"), F.sum("cost_amount").alias("cost"),
        F.sum(discount).alias("discount"))
    members = insert_if_absent(
        dim(spark, folder, "dim_promotion", "promotion_id", "promotion_name", "promo_type"),
        spark.sql("SELECT 0L AS promotion_id, 'No Promotion' AS promotion_name, 'None' AS promo_type"), ["promotion_id"])
    totals = [F.sum("n_lines").alias("n_lines"), F.sum("sales").alias("total_sales"),
              F.round(F.sum("discount"), 2).alias("total_discount"), (F.sum("sales") - F.sum("cost")).alias("total_margin")]
    joined = sums.join(members, "promotion_id")
    single = joined.groupBy("promo_type", "promotion_id", "promotion_name").agg(*totals)
    by_type = joined.groupBy("promo_type").agg(*totals).select(
        "promo_type", F.lit(None).cast("bigint").alias("promotion_id"), F.lit(None).cast("string").alias("promotion_name"),
        "n_lines", "total_sales", "total_discount", "total_margin")
    return conform(single.union(by_type), "promo_type string, promotion_id bigint, promotion_name string, n_lines bigint, "
                   "total_sales decimal(24,2), total_discount decimal(24,2), total_margin decimal(25,2)")


SALES_BY_COUNTRY_CHANNEL_SQL = """
SELECT s.country, c.channel_name,
       CAST(ROUND(SUM(f.sales_amount), 2) AS DECIMAL(24,2)) AS total_sales
FROM fact_sales f
JOIN dim_store s ON f.store_id = s.store_id
JOIN dim_channel c ON f.channel_id = c.channel_id
GROUP BY s.country, c.channel_name
ORDER BY s.country, total_sales DESC
"""


def sales_by_country_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per store country and channel."""
    star = star_join(fact(spark, folder, "store_id", "channel_id", "sales_amount"), [
        (dim(spark, folder, "dim_store", "store_id", "country"), "store_id"),
        (dim(spark, folder, "dim_channel", "channel_id", "channel_name"), "channel_id"),
    ])
    out = star.groupBy("country", "channel_name").agg(rounded_sum("sales_amount").alias("total_sales"))
    return conform(out.orderBy("country", F.col("total_sales").desc()),
                   "country string, channel_name string, total_sales decimal(24,2)")


MONTHLY_SALES_SQL = """
SELECT CAST(date_id // 10000 AS INTEGER) AS year,
       CAST((date_id // 100) % 100 AS INTEGER) AS month,
       CAST(ROUND(SUM(sales_amount), 2) AS DECIMAL(24,2)) AS total_sales
FROM fact_sales
GROUP BY 1, 2
ORDER BY 1, 2
"""


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per calendar year and month of the sale date, in time order."""
    f = fact(spark, folder, "date_id", "sales_amount")
    out = (f.groupBy(_year().alias("year"), _month().alias("month"))
            .agg(rounded_sum("sales_amount").alias("total_sales"))
            .orderBy("year", "month"))
    return conform(out, "year int, month int, total_sales decimal(24,2)")


SALES_ROLLUP_SQL = """
SELECT s.country, s.region, s.store_name,
       CAST(ROUND(SUM(f.sales_amount), 2) AS DECIMAL(24,2)) AS total_sales
FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
GROUP BY ROLLUP (s.country, s.region, s.store_name)
ORDER BY s.country NULLS LAST, s.region NULLS LAST, s.store_name NULLS LAST
"""


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sales subtotals along country > region > store name, with a grand total;
    each subtotal follows its details."""
    star = star_join(fact(spark, folder, "store_id", "sales_amount"), [
        (dim(spark, folder, "dim_store", "store_id", "country", "region", "store_name"), "store_id")])
    dims = ["country", "region", "store_name"]
    out = subtotals(star, dims, {"total_sales": "sales_amount"}, kind="rollup")
    out = out.orderBy(*[F.col(d).asc_nulls_last() for d in dims])
    return conform(out, "country string, region string, store_name string, total_sales decimal(24,2)")


SALES_CUBE_SQL = """
SELECT p.category, c.channel_name, s.country,
       CAST(ROUND(SUM(f.sales_amount), 2) AS DECIMAL(24,2)) AS total_sales
FROM fact_sales f
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_channel c ON f.channel_id = c.channel_id
JOIN dim_store s ON f.store_id = s.store_id
GROUP BY CUBE (p.category, c.channel_name, s.country)
ORDER BY p.category NULLS LAST, c.channel_name NULLS LAST, s.country NULLS LAST
"""


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales for every combination of category, channel and country, with all
    subtotals."""
    star = star_join(fact(spark, folder, "product_id", "channel_id", "store_id", "sales_amount"), [
        (dim(spark, folder, "dim_product", "product_id", "category"), "product_id"),
        (dim(spark, folder, "dim_channel", "channel_id", "channel_name"), "channel_id"),
        (dim(spark, folder, "dim_store", "store_id", "country"), "store_id"),
    ])
    dims = ["category", "channel_name", "country"]
    out = subtotals(star, dims, {"total_sales": "sales_amount"}, kind="cube")
    out = out.orderBy(*[F.col(d).asc_nulls_last() for d in dims])
    return conform(out, "category string, channel_name string, country string, total_sales decimal(24,2)")


# ------------------------------------------------------------------- rankings

def _product_totals(spark, folder, *group):
    star = star_join(fact(spark, folder, "product_id", "sales_amount"),
                     [(_products(spark, folder), "product_id")])
    return star.groupBy(*group).agg(rounded_sum("sales_amount").alias("total_sales"))


def _products(spark, folder):
    return dim(spark, folder, "dim_product", "product_id", "product_name", "category")


TOP_PRODUCTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_sales DESC, product_id) AS INTEGER) AS row_num,
       product_id, product_name, total_sales
FROM (SELECT p.product_id, p.product_name,
             CAST(ROUND(SUM(f.sales_amount), 2) AS DECIMAL(24,2)) AS total_sales
      FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
      GROUP BY p.product_id, p.product_name) t
ORDER BY row_num
LIMIT 10
"""


def top_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest total sales, numbered from 1 (ties
    broken by product id)."""
    totals = _product_totals(spark, folder, "product_id", "product_name")
    out = top_k(totals, [F.col("total_sales").desc(), F.col("product_id").asc()], n, "row_num")
    return conform(out, "row_num int, product_id bigint, product_name string, total_sales decimal(24,2)")


RANK_PRODUCTS_BY_COUNTRY_SQL = """
SELECT country, product_name, total_sales,
       CAST(RANK() OVER (PARTITION BY country ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
FROM (SELECT s.country, p.product_name,
             CAST(ROUND(SUM(f.sales_amount), 2) AS DECIMAL(24,2)) AS total_sales
      FROM fact_sales f
      JOIN dim_product p ON f.product_id = p.product_id
      JOIN dim_store s ON f.store_id = s.store_id
      GROUP BY s.country, p.product_name) t
ORDER BY country, sales_rank, product_name
"""


def _rows(df: DataFrame) -> int:
    """Proven row count of a dimension projection (remembered per session);
    it bounds the size of any group of rows keyed by that dimension."""
    return proven_rows(df, BROADCAST_ROW_LIMIT)


def rank_products_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Competition rank of product names by total sales within each country."""
    products = dim(spark, folder, "dim_product", "product_id", "product_name")
    star = star_join(fact(spark, folder, "product_id", "store_id", "sales_amount"), [
        (products, "product_id"),
        (dim(spark, folder, "dim_store", "store_id", "country"), "store_id"),
    ])
    totals = star.groupBy("country", "product_name").agg(rounded_sum("sales_amount").alias("total_sales"))
    # A country ranks at most one row per product.
    out = group_rank(totals, ["country"], "total_sales", "sales_rank", max_group_rows=_rows(products))
    return conform(out.orderBy("country", "sales_rank", "product_name"),
                   "country string, product_name string, total_sales decimal(24,2), sales_rank int")


DENSE_RANK_CATEGORIES_SQL = """
SELECT region, channel_name, category, total_sales,
       CAST(DENSE_RANK() OVER (PARTITION BY region, channel_name ORDER BY total_sales DESC) AS INTEGER)
         AS category_rank
FROM (SELECT s.region, c.channel_name, p.category,
             CAST(ROUND(SUM(f.sales_amount), 2) AS DECIMAL(24,2)) AS total_sales
      FROM fact_sales f
      JOIN dim_product p ON f.product_id = p.product_id
      JOIN dim_store s ON f.store_id = s.store_id
      JOIN dim_channel c ON f.channel_id = c.channel_id
      GROUP BY s.region, c.channel_name, p.category) t
ORDER BY region, channel_name, category_rank, category
"""


def dense_rank_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank of categories by sales within each (region, channel)."""
    products = dim(spark, folder, "dim_product", "product_id", "category")
    star = star_join(fact(spark, folder, "product_id", "store_id", "channel_id", "sales_amount"), [
        (products, "product_id"),
        (dim(spark, folder, "dim_store", "store_id", "region"), "store_id"),
        (dim(spark, folder, "dim_channel", "channel_id", "channel_name"), "channel_id"),
    ])
    totals = (star.groupBy("region", "channel_name", "category")
                  .agg(rounded_sum("sales_amount").alias("total_sales")))
    # A (region, channel) ranks at most one row per product's category.
    out = group_rank(totals, ["region", "channel_name"], "total_sales", "category_rank", kind="dense_rank",
                     max_group_rows=_rows(products))
    return conform(out.orderBy("region", "channel_name", "category_rank", "category"),
                   "region string, channel_name string, category string, total_sales decimal(24,2), "
                   "category_rank int")


def _stores(spark, folder):
    return dim(spark, folder, "dim_store", "store_id", "store_name", "country")


def _store_totals(spark, folder):
    star = star_join(fact(spark, folder, "store_id", "sales_amount"), [(_stores(spark, folder), "store_id")])
    return star.groupBy("store_id", "store_name", "country").agg(
        rounded_sum("sales_amount").alias("total_sales"))


STORE_QUARTILES_SQL = """
SELECT store_id, store_name, country, total_sales,
       CAST(NTILE(4) OVER (ORDER BY total_sales DESC, store_id) AS INTEGER) AS performance_quartile
FROM (SELECT s.store_id, s.store_name, s.country,
             CAST(ROUND(SUM(f.sales_amount), 2) AS DECIMAL(24,2)) AS total_sales
      FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
      GROUP BY s.store_id, s.store_name, s.country) t
"""


def store_quartiles(spark: SparkSession, folder: str, tiles: int = 4) -> DataFrame:
    """Stores dealt into ``tiles`` performance groups by total sales, 1 best.

    Stores with sales are at most the store dimension's rows: when that proven
    count is small, one window deals them; otherwise the global order is
    numbered in parallel by range (:func:`sequence_number`) and the group
    follows from the position."""
    totals = _store_totals(spark, folder)
    order = [F.col("total_sales").desc(), F.col("store_id").asc()]
    if _rows(_stores(spark, folder)) <= SINGLE_TASK_ROWS:
        out = totals.withColumn("performance_quartile", F.ntile(tiles).over(Window.orderBy(*order)))
    else:
        n = totals.count()
        numbered = sequence_number(totals, "total_sales", "_pos", descending=True,
                                   tie_breakers=[F.col("store_id").asc()], count=n)
        out = numbered.withColumn("performance_quartile", ntile_from_position(F.col("_pos"), n, tiles))
    return conform(out, "store_id bigint, store_name string, country string, total_sales decimal(24,2), "
                        "performance_quartile int")


TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT * FROM (
  SELECT category, product_id, product_name, total_sales,
         CAST(RANK() OVER (PARTITION BY category ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
  FROM (SELECT p.category, p.product_id, p.product_name,
               CAST(ROUND(SUM(f.sales_amount), 2) AS DECIMAL(24,2)) AS total_sales
        FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
        GROUP BY p.category, p.product_id, p.product_name) t) r
WHERE sales_rank <= 5
"""


def top_products_per_category(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Products ranked in the top ``n`` by sales within their category, ties kept."""
    totals = _product_totals(spark, folder, "category", "product_id", "product_name")
    out = top_n_per_group(totals, ["category"], "total_sales", n,
                          max_group_rows=_rows(_products(spark, folder)))
    return conform(out, "category string, product_id bigint, product_name string, "
                        "total_sales decimal(24,2), sales_rank int")


TOP_PERCENT_STORES_SQL = """
SELECT country, store_id, total_sales, pct_rank FROM (
  SELECT country, store_id, total_sales,
         CAST(PERCENT_RANK() OVER (PARTITION BY country ORDER BY total_sales) AS DOUBLE) AS pct_rank
  FROM (SELECT s.country, s.store_id,
               CAST(ROUND(SUM(f.sales_amount), 2) AS DECIMAL(24,2)) AS total_sales
        FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
        GROUP BY s.country, s.store_id) t) r
WHERE pct_rank >= 0.25
"""


def top_percent_stores(spark: SparkSession, folder: str, keep_from: float = 0.25) -> DataFrame:
    """Stores in the top 75% of their country by total sales (percent rank
    ascending at least 0.25)."""
    totals = _store_totals(spark, folder)
    out = top_percent(totals, ["country"], "total_sales", keep_from, max_group_rows=_rows(_stores(spark, folder)))
    return conform(out, "country string, store_id bigint, total_sales decimal(24,2), pct_rank double")


# ------------------------------------------------------------ period analysis

def _months(start: str, end: str):
    return F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 MONTH")))


MONTHLY_SALES_CHANGE_SQL = """
WITH totals AS (
  SELECT s.country, make_date(f.date_id // 10000, (f.date_id // 100) % 100, 1) AS month_start,
         SUM(f.sales_amount) AS s
  FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
  GROUP BY 1, 2),
grid AS (
  SELECT c.country, CAST(m AS DATE) AS month_start
  FROM (SELECT DISTINCT country FROM totals) c,
       generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(m)),
filled AS (
  SELECT g.country, g.month_start,
         CAST(ROUND(COALESCE(t.s, 0), 2) AS DECIMAL(24,2)) AS total_sales
  FROM grid g LEFT JOIN totals t ON g.country = t.country AND g.month_start = t.month_start)
SELECT country, month_start, total_sales,
       LAG(total_sales) OVER (PARTITION BY country ORDER BY month_start) AS prev_sales,
       CAST(total_sales - LAG(total_sales) OVER (PARTITION BY country ORDER BY month_start)
            AS DECIMAL(25,2)) AS change
FROM filled
"""


def monthly_sales_change(spark: SparkSession, folder: str, start: str = "2023-01-01",
                         end: str = "2024-12-01") -> DataFrame:
    """Each country's monthly sales (gaps filled with 0) with the previous
    month's value and the change."""
    star = star_join(fact(spark, folder, "store_id", "date_id", "sales_amount"), [
        (dim(spark, folder, "dim_store", "store_id", "country"), "store_id")])
    totals = star.groupBy("country", _month_start().alias("month_start")).agg(
        F.sum("sales_amount").alias("s"))
    grid = totals.select("country").distinct().withColumn("month_start", _months(start, end))
    filled = (grid.join(totals, ["country", "month_start"], "left")
                  .withColumn("total_sales", F.round(F.coalesce("s", F.lit(0)), 2).cast("decimal(24,2)")))
    out = previous_period(filled, ["country"], "month_start", "total_sales", "prev_sales", "change")
    return conform(out, "country string, month_start date, total_sales decimal(24,2), "
                        "prev_sales decimal(24,2), change decimal(25,2)")


STORE_MOVING_AVERAGE_SQL = """
WITH totals AS (
  SELECT store_id, make_date(date_id // 10000, (date_id // 100) % 100, 1) AS month_start,
         SUM(sales_amount) AS s
  FROM fact_sales GROUP BY 1, 2),
grid AS (
  SELECT st.store_id, CAST(m AS DATE) AS month_start
  FROM (SELECT DISTINCT store_id FROM fact_sales) st,
       generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(m)),
filled AS (
  SELECT g.store_id, g.month_start, CAST(COALESCE(t.s, 0) AS DECIMAL(24,2)) AS monthly_sales
  FROM grid g LEFT JOIN totals t ON g.store_id = t.store_id AND g.month_start = t.month_start)
SELECT store_id, month_start, monthly_sales,
       AVG(CAST(monthly_sales AS DOUBLE)) OVER (PARTITION BY store_id ORDER BY month_start
                                                ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM filled
"""


def store_moving_average(spark: SparkSession, folder: str, months: int = 3,
                         start: str = "2023-01-01", end: str = "2024-12-01") -> DataFrame:
    """Trailing ``months``-month average of each store's monthly sales."""
    f = fact(spark, folder, "store_id", "date_id", "sales_amount")
    totals = f.groupBy("store_id", _month_start().alias("month_start")).agg(F.sum("sales_amount").alias("s"))
    grid = f.select("store_id").distinct().withColumn("month_start", _months(start, end))
    filled = (grid.join(totals, ["store_id", "month_start"], "left")
                  .withColumn("monthly_sales", F.coalesce("s", F.lit(0)).cast("decimal(24,2)"))
                  .withColumn("_idx", F.year("month_start") * 12 + F.month("month_start")))
    out = moving_average(filled, ["store_id"], "_idx", "monthly_sales", months)
    return conform(out, "store_id bigint, month_start date, monthly_sales decimal(24,2), moving_avg double")


SALES_STATISTICS_BY_CATEGORY_SQL = """
SELECT p.category, COUNT(*) AS n_lines,
       CAST(SUM(f.sales_amount) AS DECIMAL(24,2)) AS sum_sales,
       CAST(SUM(f.sales_amount) AS DOUBLE) / COUNT(f.sales_amount) AS avg_sales,
       MIN(f.sales_amount) AS min_sales, MAX(f.sales_amount) AS max_sales,
       MEDIAN(CAST(f.sales_amount AS DOUBLE)) AS median_sales,
       VAR_SAMP(CAST(f.sales_amount AS DOUBLE)) AS var_sales,
       STDDEV_SAMP(CAST(f.sales_amount AS DOUBLE)) AS stddev_sales
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.category
"""


def sales_statistics_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Count, sum, mean, extremes, median, variance and deviation of sale
    amounts per category."""
    star = star_join(fact(spark, folder, "product_id", "sales_amount"),
                     [(dim(spark, folder, "dim_product", "product_id", "category"), "product_id")])
    stats = measure_statistics(star, ["category"], "sales_amount")
    out = stats.select("category", "n_lines", F.col("sum").alias("sum_sales"),
                       F.col("avg").alias("avg_sales"), F.col("min").alias("min_sales"),
                       F.col("max").alias("max_sales"), F.col("median").alias("median_sales"),
                       F.col("var").alias("var_sales"), F.col("stddev").alias("stddev_sales"))
    return conform(out, "category string, n_lines bigint, sum_sales decimal(24,2), avg_sales double, "
                        "min_sales decimal(14,2), max_sales decimal(14,2), median_sales double, "
                        "var_sales double, stddev_sales double")


SALES_BY_QUARTER_SQL = """
SELECT CAST(date_id // 10000 AS INTEGER) AS year,
       CAST(((date_id // 100) % 100 - 1) // 3 + 1 AS INTEGER) AS quarter,
       CAST(SUM(sales_amount) AS DECIMAL(24,2)) AS total_sales,
       CAST(SUM(cost_amount) AS DECIMAL(24,2)) AS total_cost,
       CAST(SUM(quantity) AS BIGINT) AS total_qty,
       COUNT(*) AS n_lines
FROM fact_sales
GROUP BY 1, 2
"""


def sales_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rolled up the time hierarchy year > quarter > month to quarters."""
    f = fact(spark, folder, "date_id", "sales_amount", "cost_amount", "quantity")
    f = f.select(_year().alias("year"), ((_month() - 1) / 3 + 1).cast("int").alias("quarter"),
                 _month().alias("month"), "sales_amount", "cost_amount", "quantity")
    hierarchy = ["year", "quarter", "month"]
    months = aggregate_at_level(f, hierarchy, 3, {
        "total_sales": F.sum("sales_amount"), "total_cost": F.sum("cost_amount"),
        "total_qty": F.sum("quantity"), "n_lines": F.count("*")})
    out = aggregate_at_level(months, hierarchy, 2, {
        "total_sales": F.sum("total_sales"), "total_cost": F.sum("total_cost"),
        "total_qty": F.sum("total_qty"), "n_lines": F.sum("n_lines")})
    return conform(out, "year int, quarter int, total_sales decimal(24,2), total_cost decimal(24,2), "
                        "total_qty bigint, n_lines bigint")


# ------------------------------------------------------------ cube navigation

def _category_country_channel(spark, folder, *extra):
    return star_join(fact(spark, folder, "product_id", "store_id", "channel_id", "sales_amount", *extra), [
        (dim(spark, folder, "dim_product", "product_id", "category"), "product_id"),
        (dim(spark, folder, "dim_store", "store_id", "country"), "store_id"),
        (dim(spark, folder, "dim_channel", "channel_id", "channel_name"), "channel_id"),
    ])


SLICE_WEB_SHOP_SQL = """
SELECT p.category, s.country, CAST(ROUND(SUM(f.sales_amount), 2) AS DECIMAL(24,2)) AS total_sales
FROM fact_sales f
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_store s ON f.store_id = s.store_id
JOIN dim_channel c ON f.channel_id = c.channel_id
WHERE c.channel_name = 'Web Shop'
GROUP BY p.category, s.country
"""


def slice_web_shop(spark: SparkSession, folder: str, channel: str = "Web Shop") -> DataFrame:
    """The category x country cube sliced at one channel."""
    sliced = slice_cube(_category_country_channel(spark, folder), "channel_name", channel)
    out = sliced.groupBy("category", "country").agg(rounded_sum("sales_amount").alias("total_sales"))
    return conform(out, "category string, country string, total_sales decimal(24,2)")


DICE_SALES_SQL = """
SELECT p.category, s.country, CAST((f.date_id // 100) % 100 AS INTEGER) AS month,
       CAST(ROUND(SUM(f.sales_amount), 2) AS DECIMAL(24,2)) AS total_sales,
       CAST(SUM(f.quantity) AS BIGINT) AS total_qty
FROM fact_sales f
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_store s ON f.store_id = s.store_id
WHERE p.category IN ('Electronics', 'Apparel') AND s.country IN ('Avaria', 'Estoria')
  AND f.date_id // 10000 = 2024
GROUP BY 1, 2, 3
"""


def dice_sales(spark: SparkSession, folder: str, categories=("Electronics", "Apparel"),
               countries=("Avaria", "Estoria"), year: int = 2024) -> DataFrame:
    """Sub-cube for chosen categories, countries and one year, by month."""
    f = fact(spark, folder, "product_id", "store_id", "date_id", "sales_amount", "quantity")
    # The year bound is also a range on date_id, which reaches the Parquet scan.
    f = f.where((F.col("date_id") >= year * 10000) & (F.col("date_id") < (year + 1) * 10000))
    products = dim(spark, folder, "dim_product", "product_id", "category").where(
        F.col("category").isin(list(categories)))
    stores = dim(spark, folder, "dim_store", "store_id", "country").where(
        F.col("country").isin(list(countries)))
    star = star_join(f, [(products, "product_id"), (stores, "store_id")]).withColumn("year", _year())
    diced = dice_cube(star, {"category": categories, "country": countries, "year": [year]})
    out = diced.groupBy("category", "country", _month().alias("month")).agg(
        rounded_sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_qty"))
    return conform(out, "category string, country string, month int, total_sales decimal(24,2), "
                        "total_qty bigint")


PIVOT_SALES_BY_CHANNEL_SQL = """
SELECT p.category,
  CAST(ROUND(SUM(f.sales_amount) FILTER (WHERE f.channel_id = 1), 2) AS DECIMAL(24,2)) AS web_shop,
  CAST(ROUND(SUM(f.sales_amount) FILTER (WHERE f.channel_id = 2), 2) AS DECIMAL(24,2)) AS in_store,
  CAST(ROUND(SUM(f.sales_amount) FILTER (WHERE f.channel_id = 3), 2) AS DECIMAL(24,2)) AS mobile_app,
  CAST(ROUND(SUM(f.sales_amount) FILTER (WHERE f.channel_id = 4), 2) AS DECIMAL(24,2)) AS partner_marketplace,
  CAST(ROUND(SUM(f.sales_amount) FILTER (WHERE f.channel_id = 5), 2) AS DECIMAL(24,2)) AS telesales
FROM fact_sales f
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_channel c ON f.channel_id = c.channel_id
GROUP BY p.category
"""


def _column_name(label: str) -> str:
    import re
    return re.sub(r"[^0-9a-z]+", "_", label.lower()).strip("_")


def pivot_sales_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Category x channel sales with one column per channel, in channel order."""
    channels = dim(spark, folder, "dim_channel", "channel_id", "channel_name")
    ids = member_list(channels, "channel_id", order=[F.col("channel_id")])
    names_by_id = dict(channels.where(F.col("channel_id").isin(ids)).collect()) if ids else {}
    star = star_join(fact(spark, folder, "product_id", "channel_id", "sales_amount"), [
        (dim(spark, folder, "dim_product", "product_id", "category"), "product_id"),
        (channels.select("channel_id"), "channel_id"),
    ])
    pre = star.groupBy("category", "channel_id").agg(F.sum("sales_amount").alias("s"))
    names = [_column_name(names_by_id[i]) for i in ids]
    out = pivot_cube(pre, ["category"], "channel_id", ids, F.round(F.sum("s"), 2), names)
    return conform(out, "category string, " + ", ".join(f"{n} decimal(24,2)" for n in names))


DRILL_THROUGH_SALES_SQL = """
SELECT f.*
FROM fact_sales f
WHERE f.product_id IN (SELECT product_id FROM dim_product WHERE category = 'Electronics')
  AND f.store_id IN (SELECT store_id FROM dim_store WHERE country = 'Estoria')
  AND f.date_id BETWEEN 20241201 AND 20241231
"""


def drill_through_sales(spark: SparkSession, folder: str, category: str = "Electronics",
                        country: str = "Estoria", month: str = "2024-12") -> DataFrame:
    """The unchanged fact rows behind one category x country x month cell."""
    y, m = (int(x) for x in month.split("-"))
    f = fact(spark, folder).where((F.col("date_id") >= y * 10000 + m * 100 + 1)
                                  & (F.col("date_id") <= y * 10000 + m * 100 + 31))
    labelled = star_join(f, [
        (dim(spark, folder, "dim_product", "product_id", "category"), "product_id"),
        (dim(spark, folder, "dim_store", "store_id", "country"), "store_id"),
    ]).withColumn("month", F.date_format(_month_start(), "yyyy-MM"))
    cells = spark.createDataFrame([(category, country, month)], "category string, country string, month string")
    rows = drill_through(labelled, cells, ["category", "country", "month"])
    return conform(rows, FACT_DDL)


CROSS_MEMBERS_SALES_SQL = """
WITH cells AS (
  SELECT s.country, c.channel_name, SUM(f.sales_amount) AS s, COUNT(*) AS n
  FROM fact_sales f
  JOIN dim_store s ON f.store_id = s.store_id
  JOIN dim_channel c ON f.channel_id = c.channel_id
  GROUP BY 1, 2)
SELECT co.country, ch.channel_name,
       CAST(ROUND(COALESCE(cells.s, 0), 2) AS DECIMAL(24,2)) AS total_sales,
       CAST(COALESCE(cells.n, 0) AS BIGINT) AS n_lines
FROM (SELECT DISTINCT country FROM dim_store) co
CROSS JOIN (SELECT channel_name FROM dim_channel) ch
LEFT JOIN cells ON cells.country = co.country AND cells.channel_name = ch.channel_name
"""


def cross_members_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales for every country and channel combination, empty ones included."""
    stores = dim(spark, folder, "dim_store", "store_id", "country")
    channels = dim(spark, folder, "dim_channel", "channel_id", "channel_name")
    star = star_join(fact(spark, folder, "store_id", "channel_id", "sales_amount"),
                     [(stores, "store_id"), (channels, "channel_id")])
    grid = member_grid(stores, "country", {"channel_name": member_list(channels, "channel_name")})
    out = cross_members(star, grid, ["country", "channel_name"],
                        {"total_sales": F.round(F.sum("sales_amount"), 2), "n_lines": F.count("*")},
                        {"total_sales": F.lit(0).cast("decimal(24,2)"), "n_lines": F.lit(0).cast("bigint")})
    return conform(out, "country string, channel_name string, total_sales decimal(24,2), n_lines bigint")


SALES_SUMMARY_SQL = """
SELECT CAST(CASE GROUPING(month_start, country, category)
              WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 WHEN 4 THEN 3 ELSE 4 END AS INTEGER) AS level,
       month_start, country, category,
       CAST(ROUND(SUM(sales_amount), 2) AS DECIMAL(24,2)) AS total_sales,
       CAST(ROUND(SUM(cost_amount), 2) AS DECIMAL(24,2)) AS total_cost,
       COUNT(*) AS n_lines
FROM (SELECT make_date(f.date_id // 10000, (f.date_id // 100) % 100, 1) AS month_start,
             s.country, p.category, f.sales_amount, f.cost_amount
      FROM fact_sales f
      JOIN dim_product p ON f.product_id = p.product_id
      JOIN dim_store s ON f.store_id = s.store_id) t
GROUP BY GROUPING SETS ((month_start, country, category), (month_start, country), (month_start),
                        (country, category), ())
"""


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sales at five grouping levels, tagged 0 (month, country, category) to
    4 (grand total), computed from a pre-aggregate at the finest level."""
    return sales_summary_of(fact(spark, folder), read_table(spark, folder, "dim_product"),
                            read_table(spark, folder, "dim_store"))


def sales_summary_of(facts: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """:func:`sales_summary` over given fact, product and store tables."""
    star = star_join(facts.select("product_id", "store_id", "date_id", "sales_amount", "cost_amount"), [
        (products.select("product_id", "category"), "product_id"),
        (stores.select("store_id", "country"), "store_id"),
    ])
    dims = ["month_start", "country", "category"]
    pre = star.groupBy(_month_start().alias("month_start"), "country", "category").agg(
        F.sum("sales_amount").alias("s"), F.sum("cost_amount").alias("c"), F.count("*").alias("n"))
    sets = [["month_start", "country", "category"], ["month_start", "country"], ["month_start"],
            ["country", "category"], []]
    out = grouping_set_totals(pre, sets, dims, {
        "total_sales": F.round(F.sum("s"), 2), "total_cost": F.round(F.sum("c"), 2),
        "n_lines": F.sum("n")})
    return conform(out, "level int, month_start date, country string, category string, "
                        "total_sales decimal(24,2), total_cost decimal(24,2), n_lines bigint")


def materialize_sales_summary(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write :func:`sales_summary` beside the detail as a table partitioned by
    level (to ``target``, or a new folder of this run) and return it read back."""
    path = target or f"{run_folder(spark, 'sales_summary')}/sales_summary"
    return materialize_summary(sales_summary(spark, folder), path, "level")


ACTIVE_CUSTOMERS_SQL = """
SELECT customer_id, COUNT(*) AS n_lines,
       CAST(SUM(sales_amount) AS DECIMAL(24,2)) AS total_sales,
       MAX(strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE) AS last_purchase
FROM fact_sales
WHERE customer_id IS NOT NULL AND date_id > 20240930 AND date_id <= 20241231
GROUP BY customer_id
"""


def active_customers(spark: SparkSession, folder: str, as_of: str = "2024-12-31",
                     months: int = 3) -> DataFrame:
    """Customers with a purchase in the ``months`` months up to ``as_of``."""
    import calendar
    import datetime as dt
    end = dt.date.fromisoformat(as_of)
    y, m = divmod(end.year * 12 + end.month - 1 - months, 12)
    start = dt.date(y, m + 1, min(end.day, calendar.monthrange(y, m + 1)[1]))
    lo, hi = int(start.strftime("%Y%m%d")), int(end.strftime("%Y%m%d"))
    f = fact(spark, folder, "customer_id", "date_id", "sales_amount")
    # Integer bounds on date_id reach the Parquet scan as pushed filters.
    f = f.where((F.col("date_id") > lo) & (F.col("date_id") <= hi) & F.col("customer_id").isNotNull())
    d = date_from_key("date_id")
    f = f.where(d.isNotNull())
    out = f.groupBy("customer_id").agg(F.count("*").alias("n_lines"),
                                       F.sum("sales_amount").alias("total_sales"),
                                       F.max(d).alias("last_purchase"))
    return conform(out, "customer_id bigint, n_lines bigint, total_sales decimal(24,2), last_purchase date")


def export_monthly_sales_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write :func:`monthly_sales` as UTF-8 CSV with a header and return the
    file read back with the same schema. The number of rows written is kept
    beside it, in ``<target>_row_count``."""
    path = target or f"{run_folder(spark, 'monthly_sales_csv')}/monthly_sales"
    report = monthly_sales(spark, folder)
    written = export_csv(report, path)
    spark.createDataFrame([(path, written)], "path string, row_count bigint").coalesce(1).write.mode("overwrite").json(f"{path}_row_count")
    return read_csv(spark, path, "year int, month int, total_sales decimal(24,2)")


def preview_sales(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Any ``n`` fact rows, unchanged, for a quick look."""
    return fact(spark, folder).limit(n)


APPROX_DISTINCT_CUSTOMERS_BY_STORE_SQL = """
SELECT store_id, CAST(COUNT(DISTINCT customer_id) AS DOUBLE) AS customers_estimate, COUNT(*) AS n_lines
FROM fact_sales GROUP BY store_id
"""


def approx_distinct_customers_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per store from mergeable sketches."""
    f = fact(spark, folder, "store_id", "customer_id")
    est = approx_distinct(f, ["store_id"], "customer_id")
    lines = f.groupBy("store_id").agg(F.count("*").alias("n_lines"))
    out = est.join(lines, "store_id").withColumnRenamed("estimate", "customers_estimate")
    return conform(out, "store_id bigint, customers_estimate double, n_lines bigint")


def approx_median_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of sale amounts per category."""
    star = star_join(fact(spark, folder, "product_id", "sales_amount"),
                     [(dim(spark, folder, "dim_product", "product_id", "category"), "product_id")])
    p = approx_percentiles(star, ["category"], "sales_amount", [0.5, 0.9])
    out = p.select("category", "n_lines", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))
    return conform(out, "category string, n_lines bigint, p50 decimal(14,2), p90 decimal(14,2)")


# --------------------------------------------------------- calendar and checks

DATE_DIMENSION_SQL = """
WITH bounds AS (
  SELECT MIN(d) AS lo, MAX(d) AS hi
  FROM (SELECT TRY_CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM fact_sales) t)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(isodow(d) AS INTEGER) AS day_of_week
FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) g(d)
ORDER BY date
"""


def date_dimension_between(spark: SparkSession, start, end) -> DataFrame:
    """Calendar rows for every day from ``start`` to ``end`` inclusive: YYYYMMDD
    key, date, year, quarter, month and ISO weekday (Monday = 1)."""
    import datetime as dt
    start = start if isinstance(start, dt.date) else dt.date.fromisoformat(str(start))
    end = end if isinstance(end, dt.date) else dt.date.fromisoformat(str(end))
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    out = spark.range(0, max(days, 0)).select(d.alias("date")).select(
        (F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).alias("date_id"),
        "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"),
        F.month("date").alias("month"), iso_weekday("date").alias("day_of_week"))
    return conform(out.orderBy("date"),
                   "date_id int, date date, year int, quarter int, month int, day_of_week int")


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar from the first to the last valid sale date, without gaps."""
    d = date_from_key("date_id")
    lo, hi = fact(spark, folder, "date_id").agg(F.min(d), F.max(d)).first()
    if lo is None:
        return date_dimension_between(spark, "2000-01-01", "1999-12-31")
    return date_dimension_between(spark, lo, hi)


CHECK_STAR_CONSTRAINTS_SQL = """
WITH dup AS (
  SELECT COALESCE(SUM(n), 0) AS v FROM (
    SELECT COUNT(*) AS n FROM fact_sales WHERE sales_id IS NOT NULL GROUP BY sales_id HAVING COUNT(*) > 1) t),
c AS (
  SELECT COUNT(*) FILTER (WHERE sales_id IS NULL) AS not_null_sales_id,
         COUNT(*) FILTER (WHERE date_id IS NULL) AS not_null_date_id,
         COUNT(*) FILTER (WHERE product_id IS NULL) AS not_null_product_id,
         COUNT(*) FILTER (WHERE customer_id IS NULL) AS not_null_customer_id,
         COUNT(*) FILTER (WHERE store_id IS NULL) AS not_null_store_id,
         COUNT(*) FILTER (WHERE channel_id IS NULL) AS not_null_channel_id,
         COUNT(*) FILTER (WHERE salesperson_id IS NULL) AS not_null_salesperson_id,
         COUNT(*) FILTER (WHERE promotion_id IS NULL) AS not_null_promotion_id,
         COUNT(*) FILTER (WHERE quantity IS NULL) AS not_null_quantity,
         COUNT(*) FILTER (WHERE unit_price IS NULL) AS not_null_unit_price,
         COUNT(*) FILTER (WHERE discount_rate IS NULL) AS not_null_discount_rate,
         COUNT(*) FILTER (WHERE sales_amount IS NULL) AS not_null_sales_amount,
         COUNT(*) FILTER (WHERE cost_amount IS NULL) AS not_null_cost_amount,
         COUNT(*) FILTER (WHERE quantity <= 0) AS quantity_positive,
         COUNT(*) FILTER (WHERE unit_price < 0) AS unit_price_nonnegative,
         COUNT(*) FILTER (WHERE discount_rate < 0) AS discount_nonnegative,
         COUNT(*) FILTER (WHERE sales_amount < 0) AS sales_amount_nonnegative,
         COUNT(*) FILTER (WHERE cost_amount < 0) AS cost_amount_nonnegative
  FROM fact_sales)
SELECT 'sales_id_unique' AS rule, CAST(v AS BIGINT) AS violations FROM dup
UNION ALL
SELECT rule, CAST(violations AS BIGINT) FROM (UNPIVOT c ON COLUMNS(*) INTO NAME rule VALUE violations)
"""


def check_star_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """One violation count per declared rule of the fact table (all 19 rules,
    zero counts included), written as a report and read back."""
    from lakeyard.operators.quality import check_constraints
    f = fact(spark, folder)
    rules = {f"not_null_{c}": F.col(c).isNull() for c in FACT_COLUMNS}
    rules.update({
        "quantity_positive": F.col("quantity") <= 0,
        "unit_price_nonnegative": F.col("unit_price") < 0,
        "discount_nonnegative": F.col("discount_rate") < 0,
        "sales_amount_nonnegative": F.col("sales_amount") < 0,
        "cost_amount_nonnegative": F.col("cost_amount") < 0,
    })
    return materialize(check_constraints(f, rules, unique={"sales_id_unique": ["sales_id"]}).coalesce(1), "star-constraints")


CHECK_STAR_FOREIGN_KEYS_SQL = """
SELECT 'product' AS fk, COUNT(*) AS orphan_rows, COUNT(DISTINCT product_id) AS orphan_keys
FROM fact_sales WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product)
UNION ALL
SELECT 'store', COUNT(*), COUNT(DISTINCT store_id)
FROM fact_sales WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_store)
UNION ALL
SELECT 'channel', COUNT(*), COUNT(DISTINCT channel_id)
FROM fact_sales WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM dim_channel)
UNION ALL
SELECT 'customer', COUNT(*), COUNT(DISTINCT customer_id)
FROM fact_sales WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM src_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'date', COUNT(*), COUNT(DISTINCT date_id)
FROM fact_sales WHERE date_id IS NOT NULL
  AND COALESCE(TRY_CAST(TRY_STRPTIME(LPAD(CAST(date_id AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)
               NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-31', TRUE)
"""


def check_star_foreign_keys(spark: SparkSession, folder: str, first_day: str = "2023-01-01",
                            last_day: str = "2024-12-31") -> DataFrame:
    """Orphan rows and keys per foreign key of the fact table."""
    from lakeyard.operators.quality import check_foreign_keys
    f = fact(spark, folder, "product_id", "store_id", "channel_id", "customer_id", "date_id")
    calendar = date_dimension_between(spark, first_day, last_day).select("date_id")
    refs = [
        ("product", "product_id", dim(spark, folder, "dim_product", "product_id"), "product_id"),
        ("store", "store_id", dim(spark, folder, "dim_store", "store_id"), "store_id"),
        ("channel", "channel_id", dim(spark, folder, "dim_channel", "channel_id"), "channel_id"),
        ("customer", "customer_id", dim(spark, folder, "src_customers", "customer_id"), "customer_id"),
        ("date", "date_id", calendar, "date_id"),
    ]
    return check_foreign_keys(f, refs)


RECOMPUTE_SALES_MEASURES_SQL = """
SELECT sales_id, sales_amount, CAST(e AS DECIMAL(14,2)) AS expected_sales,
       CAST(sales_amount - e AS DECIMAL(15,2)) AS difference
FROM (SELECT sales_id, sales_amount,
             ROUND(CAST(quantity AS DECIMAL(10,0)) * unit_price * (1 - discount_rate), 2) AS e
      FROM fact_sales) t
WHERE sales_amount <> e
"""


def recompute_sales_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines whose stored amount differs from quantity x unit price x
    (1 - discount), rounded half away from zero in exact decimals."""
    from lakeyard.operators.cleanse import sales_measures
    f = sales_measures(fact(spark, folder, "sales_id", "quantity", "unit_price", "discount_rate",
                            "sales_amount"), sales_col="_expected")
    out = f.where(F.col("sales_amount") != F.col("_expected")).select(
        "sales_id", "sales_amount", F.col("_expected").alias("expected_sales"),
        (F.col("sales_amount") - F.col("_expected")).alias("difference"))
    return conform(out, "sales_id bigint, sales_amount decimal(14,2), expected_sales decimal(14,2), "
                        "difference decimal(15,2)")
