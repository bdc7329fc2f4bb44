"""Raw tables of the warehouse and their declared schemas.

Each raw table is one Parquet dataset named ``<name>.parquet`` inside an input
folder. The schemas below are the declared shapes the loaders enforce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Most files that one micro-batch of a stream reads unless the caller says otherwise.
FILES_PER_BATCH = 256
# Declared schemas of the raw inputs, as Spark DDL.
RAW_SCHEMAS: dict[str, str] = {
    "fact_sales": (
        "sales_id bigint, date_id int, product_id bigint, customer_id bigint, store_id bigint, "
        "channel_id int, salesperson_id int, promotion_id int, quantity int, "
        "unit_price decimal(12,2), discount_rate decimal(5,2), sales_amount decimal(14,2), "
        "cost_amount decimal(14,2)"
    ),
    "dim_product": (
        "product_id bigint, product_name string, category string, subcategory string, "
        "list_price decimal(12,2)"
    ),
    "dim_store": "store_id bigint, store_name string, city string, region string, country string",
    "dim_channel": "channel_id int, channel_name string",
    "dim_promotion": "promotion_id bigint, promotion_name string, promo_type string",
    "src_customers": (
        "customer_id bigint, extract_date date, file_row bigint, name string, city string, "
        "segment string, country string, updated_at string"
    ),
    "src_orders": (
        "order_id bigint, extract_date date, file_row bigint, customer_id bigint, "
        "amount decimal(10,2), status string, updated_at string"
    ),
    "change_records": (
        "topic string, partition int, offset bigint, key string, value string, timestamp timestamp"
    ),
    "app_events": (
        "event_id bigint, user_id bigint, event_time timestamp_ntz, event_name string, "
        "device string, country string, app_version string, received_at timestamp_ntz"
    ),
    "club_ledgers": (
        "source_file string, club_name string, fiscal_year int, month_start date, "
        "entry_date date, total_income decimal(12,2), total_expenditure decimal(12,2)"
    ),
    "property_inspections": "suburb string, month_start date, num_inspections int",
    "property_auctions": (
        "suburb string, month_start date, num_auctions int, num_successful_auctions int"
    ),
    "property_listings": (
        "suburb string, month_start date, num_new_listings int, num_sold int, "
        "total_sold_price decimal(14,2)"
    ),
}


def table_path(folder: str, name: str) -> str:
    """Location of raw table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_stream_table(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw table ``name`` as a stream of its files, in file order."""
    return read_stream_files(spark, table_path(folder, name), RAW_SCHEMAS[name], max_files_per_trigger)


def read_stream_files(spark: SparkSession, path: str, schema: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files at ``path`` (a folder, or a single file) as a stream, by default
    ``FILES_PER_BATCH`` files a micro-batch, so that a backlog is worked off in steps.

    The last path segment is given as a one-choice glob (``{name}``), which
    matches exactly that file or folder; a plain path would be taken as the
    base folder, which a single file cannot be."""
    parent, _, last = path.rstrip("/").rpartition("/")
    if not any(ch in last for ch in "{}[]*?"):
        path = f"{parent}/{{{last}}}"
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_BATCH)).parquet(path))
