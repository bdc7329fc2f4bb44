"""Loading the order system's daily CSV extracts into typed source tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeyard.functions import conform
from lakeyard.operators.cleanse import enforce_types
from lakeyard.sources.catalog import ensure_database, point_table, warehouse_root
from lakeyard.sources.files import read_csv_text

TABLES = {
    "customers": "customer_id bigint, extract_date date, file_row bigint, name string, city string, "
                 "segment string, country string, updated_at timestamp",
    "orders": "order_id bigint, extract_date date, file_row bigint, customer_id bigint, amount decimal(10,2), "
              "status string, updated_at timestamp",
}
REQUIRED = {"customers": ["customer_id", "extract_date", "file_row"],
            "orders": ["order_id", "customer_id", "extract_date", "file_row"]}


def load_csv_extracts(spark: SparkSession, folder: str, database: str = "lakeyard_extracts") -> DataFrame:
    """Load the CSV files in ``folder``/customers and ``folder``/orders into the
    typed tables ``customers`` and ``orders``, replacing both, and return their lines.

    A line with too few or too many fields, a missing id or a value that does
    not fit its type fails the load. Both tables switch only after both new
    versions are written, so a failed load changes neither."""
    root = warehouse_root(spark)
    version = f"{root}/{database}/{uuid.uuid4().hex}"
    for table, schema in TABLES.items():
        columns = [c.split()[0] for c in schema.split(", ")]
        text = read_csv_text(spark, f"{folder}/{table}", columns)
        enforce_types(text, schema, REQUIRED[table], ["updated_at"]).write.parquet(f"{version}/{table}")
    ensure_database(spark, database, root)
    for table, schema in TABLES.items():
        point_table(spark, database, table, schema, f"{version}/{table}")
    loaded = [spark.read.schema(schema).parquet(f"{version}/{table}").withColumn("table_name", F.lit(table))
              for table, schema in TABLES.items()]
    return conform(loaded[0].unionByName(loaded[1], allowMissingColumns=True),
                   "table_name string, extract_date date, file_row bigint, order_id bigint, customer_id bigint, "
                   "amount decimal(10,2), status string, name string, city string, updated_at timestamp")
