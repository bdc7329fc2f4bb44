"""A lasting sales summary, brought up to date from new days of sales alone.

The summary keeps, for each group of each grouping level, sums and two small
sketches: one of the customers seen, one of the spread of sale amounts. All of
these can be merged, so earlier sales are never read again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeyard.functions import conform, date_from_key, month_start
from lakeyard.operators.aggregates import grouping_set_totals
from lakeyard.operators.joins import star_join
from lakeyard.sources.catalog import warehouse_root
from lakeyard.sources.layered import LayeredTables, Table, open_tables
from lakeyard.sources.tables import read_table

DIMENSIONS = ["month_start", "country", "category"]
# The grouping sets by level.
LEVELS = [["month_start", "country", "category"], ["month_start", "country"], ["month_start"], ["country", "category"], []]
SUMMARY_DDL = ("level int, month_start date, country string, category string, total_sales decimal(24,2), "
               "total_cost decimal(24,2), n_lines bigint")
TABLES = {
    "groups": Table(f"{SUMMARY_DDL}, customers binary, amounts binary", ["level", *DIMENSIONS]),
    "loaded_days": Table("date_id int"),
}
CUSTOMER_BITS = 14  # exact up to 16,384 customers a group, then within about 2%
AMOUNT_SIZE = 1_024  # ranks of amounts are off by about 0.3%
MERGED = {
    "total_sales": F.sum, "total_cost": F.sum, "n_lines": F.sum,
    "customers": lambda c: F.theta_union_agg(c, CUSTOMER_BITS), "amounts": lambda c: F.kll_merge_agg_bigint(c, AMOUNT_SIZE),
}


def refresh_summary(spark: SparkSession, folder: str, days: Sequence[int] | None = None) -> LayeredTables:
    """Add the days of sales that the summary lacks, or of these the ones listed.

    Only groups with new sales are written. Groups and the record of loaded days
    change together, so a repeated or interrupted refresh counts nothing twice."""
    source = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    tables = open_tables(spark, f"{warehouse_root(spark)}/sales-summary-{source}", TABLES)
    sales = read_table(spark, folder, "fact_sales")
    arrived = sales.select("date_id").distinct()
    if days is not None:
        arrived = arrived.where(F.col("date_id").isin(list(days)))
    new_days = [r.date_id for r in arrived.join(tables.table("loaded_days"), "date_id", "left_anti").collect()]  # calendar days
    if not new_days:
        return tables
    star = star_join(sales.where(F.col("date_id").isin(new_days)), [
        (read_table(spark, folder, "dim_product").select("product_id", "category"), "product_id"),
        (read_table(spark, folder, "dim_store").select("store_id", "country"), "store_id")])
    finest = star.groupBy(month_start(date_from_key("date_id")).alias("month_start"), "country", "category").agg(
        F.sum("sales_amount").alias("total_sales"), F.sum("cost_amount").alias("total_cost"), F.count("*").alias("n_lines"),
        F.theta_sketch_agg("customer_id", CUSTOMER_BITS).alias("customers"),
        F.kll_sketch_agg_bigint((F.col("sales_amount") * 100).cast("bigint"), AMOUNT_SIZE).alias("amounts"))
    added = conform(grouping_set_totals(finest, LEVELS, DIMENSIONS, {name: merge(F.col(name)) for name, merge in MERGED.items()}),
                    TABLES["groups"].ddl).withColumn("_new", F.lit(True))
    merged = tables.table("groups").withColumn("_new", F.lit(False)).unionByName(added).groupBy("level", *DIMENSIONS).agg(
        F.max("_new").alias("_new"), *[merge(F.col(name)).alias(name) for name, merge in MERGED.items()])
    tables = tables.write("groups", merged.where("_new"))
    return tables.write("loaded_days", spark.createDataFrame([(d,) for d in new_days], "date_id int")).commit()


def refresh_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the summary up to date and return it: sums per group, estimated
    distinct customers, and the median and 90th percentile of sale amounts."""
    groups = refresh_summary(spark, folder).table("groups")

    def amount(share: float):
        return F.kll_sketch_get_quantile_bigint("amounts", F.lit(share)).cast("decimal(20,2)") / 100

    return conform(groups.withColumns({
        "customers_estimate": F.theta_sketch_estimate("customers").cast("double"), "p50": amount(0.5), "p90": amount(0.9)}),
        f"{SUMMARY_DDL}, customers_estimate double, p50 decimal(14,2), p90 decimal(14,2)")
