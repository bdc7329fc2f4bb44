"""Loading the sales star: typed warehouse tables with the declared keys,
checks and references enforced, the promotion and date dimensions, and the
refreshed summary reports.

Each function takes the session and the folder holding the raw tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeyard.functions import conform
from lakeyard.operators.joins import flag_orphans
from lakeyard.operators.loading import insert_if_absent
from lakeyard.operators.quality import quarantine_rows
from lakeyard.plans.star import FACT_COLUMNS, FACT_DDL, date_dimension_between, sales_summary_of
from lakeyard.session import run_folder
from lakeyard.sources.files import write_parquet_counted
from lakeyard.sources.tables import RAW_SCHEMAS, read_table

PROMOTION_DDL = "promotion_id int, promotion_name string, promo_type string"
# The default member used by facts without a promotion.
NO_PROMOTION = (0, "No Promotion", "None")


def promotion_members(spark: SparkSession, folder: str) -> DataFrame:
    """The promotions that the source lists."""
    return conform(read_table(spark, folder, "dim_promotion"), PROMOTION_DDL)


def add_default_promotion(spark: SparkSession, folder: str, dimension: DataFrame | None = None) -> DataFrame:
    """The promotion dimension with the 'No Promotion' member 0 added unless
    key 0 already exists (an existing member 0 is left unchanged)."""
    dim = dimension if dimension is not None else promotion_members(spark, folder)
    default = spark.createDataFrame([NO_PROMOTION], PROMOTION_DDL)
    return insert_if_absent(dim, default, ["promotion_id"])


def check_sales_lines(lines: DataFrame, references: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Sales lines with ``reasons``: the not-null and value rules they break and
    the references they miss, each given as (name, column, table of members)."""
    rules = [(f"not_null_{c}", F.col(c).isNull()) for c in FACT_COLUMNS]
    rules += [("quantity_positive", F.col("quantity") <= 0), ("unit_price_nonnegative", F.col("unit_price") < 0),
              ("discount_nonnegative", F.col("discount_rate") < 0),
              ("sales_amount_nonnegative", F.col("sales_amount") < 0),
              ("cost_amount_nonnegative", F.col("cost_amount") < 0)]
    for name, key, members in references:
        lines = flag_orphans(lines, key, members.select(key), f"_orphan_{name}")
        rules.append((f"fk_{name}", F.col(f"_orphan_{name}")))
    return quarantine_rows(lines, rules).select(*FACT_COLUMNS, "reasons")


def load_star_schema(spark: SparkSession, folder: str, root: str | None = None,
                     first_day: str = "2023-01-01", last_day: str = "2024-12-31") -> DataFrame:
    """Load the star into typed warehouse tables under ``root`` (a new folder
    of this run by default) and return a load report per table.

    - Dimensions are read with their declared schemas; their keys must be
      unique and present (the load fails otherwise).
    - Fact lines sent twice (same ``sales_id``, identical rows) are loaded once.
    - Fact rows breaking a NOT NULL or CHECK rule, or referencing a missing
      product, store, channel, customer, promotion or calendar day, go to a reject table
      with every reason; the rest load.
    - The promotion dimension (with its default member) and the calendar are
      written beside them, and the summary report is refreshed from the
      loaded fact.
    """
    root = root or run_folder(spark, "star")
    dims = {}
    for name, key in (("dim_product", "product_id"), ("dim_store", "store_id"), ("dim_channel", "channel_id")):
        df = conform(read_table(spark, folder, name), RAW_SCHEMAS[name])
        bad = df.groupBy(key).agg(F.count("*").alias("n")).where((F.col("n") > 1) | F.col(key).isNull())
        if not bad.isEmpty():
            raise ValueError(f"{name}: key {key} is not unique or has nulls")
        dims[name] = df
    calendar = date_dimension_between(spark, first_day, last_day)
    customers = read_table(spark, folder, "src_customers").select("customer_id").distinct()

    fact = conform(read_table(spark, folder, "fact_sales"), FACT_DDL).dropDuplicates(["sales_id"])
    promos = add_default_promotion(spark, folder)
    checked = check_sales_lines(fact, [
        ("product", "product_id", dims["dim_product"]), ("store", "store_id", dims["dim_store"]),
        ("channel", "channel_id", dims["dim_channel"]), ("customer", "customer_id", customers),
        ("promotion", "promotion_id", promos), ("date", "date_id", calendar)])
    loaded = write_parquet_counted(checked.where(F.size("reasons") == 0).select(*FACT_COLUMNS),
                                   f"{root}/fact_sales")
    rejected = write_parquet_counted(checked.where(F.size("reasons") > 0).select(*FACT_COLUMNS, "reasons"),
                                     f"{root}/fact_sales_rejects")
    report = [("fact_sales", loaded, rejected)]
    for name, df in dims.items():
        report.append((name, write_parquet_counted(df, f"{root}/{name}"), 0))
    report.append(("dim_promotion", write_parquet_counted(promos, f"{root}/dim_promotion"), 0))
    report.append(("dim_date", write_parquet_counted(calendar, f"{root}/dim_date"), 0))
    # Refresh the summary report from the loaded tables.
    summary = sales_summary_of(spark.read.parquet(f"{root}/fact_sales"), spark.read.parquet(f"{root}/dim_product"),
                               spark.read.parquet(f"{root}/dim_store"))
    summary_rows = write_parquet_counted(summary, f"{root}/sales_summary", partition_by=["level"])
    report.append(("sales_summary", summary_rows, 0))
    return spark.createDataFrame(report, "table_name string, rows_loaded bigint, rows_rejected bigint")
