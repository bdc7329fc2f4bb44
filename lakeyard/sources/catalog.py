"""Catalog tables: namespaces, table (re)creation, atomic replacement and
published views."""

from __future__ import annotations

import uuid
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def warehouse_root(spark: SparkSession) -> str:
    """Where the library keeps warehouse tables: ``lakeyard.warehouse.dir`` when
    set, else a folder under the shared checkpoint root."""
    from lakeyard.session import checkpoint_root
    root = spark.conf.get("lakeyard.warehouse.dir", None)
    return (root or f"{checkpoint_root(spark)}/lakeyard/warehouse").rstrip("/")


def ensure_database(spark: SparkSession, name: str, root: str) -> None:
    """Create a namespace (idempotent) located under ``root``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{root}/{name}.db'")


def recreate_table(spark: SparkSession, database: str, table: str, schema: str, root: str,
                   partition_by: list[str] | None = None) -> str:
    """Drop ``database.table`` if it exists and create it empty at a new
    location; returns the location."""
    location = f"{root}/{database}.db/{table}/v-{uuid.uuid4().hex}"
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE `{database}`.`{table}` ({schema}) USING parquet{parts} LOCATION '{location}'")
    return location


def point_table(spark: SparkSession, database: str, table: str, schema: str, location: str,
                partition_by: list[str] | None = None) -> None:
    """Make ``database.table`` show the Parquet files at ``location``.

    An existing table without partitions switches in one step, so readers see
    its old or its new contents. One with partitions is created again."""
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(f"{database}.{table}"):
        if not partition_by and spark.table(name).schema == StructType.fromDDL(schema):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            return
        spark.sql(f"DROP TABLE {name}")
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet{parts} LOCATION '{location}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")


def replace_table(spark: SparkSession, df: DataFrame, database: str, table: str, root: str,
                  partition_by: list[str] | None = None) -> str:
    """Replace the contents of ``database.table`` with ``df``.

    The rows are written to a new location first; only when that write has
    succeeded does the table switch to it, so a failed load leaves the old
    contents in place. Returns the new location."""
    location = f"{root}/{database}.db/{table}/v-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    point_table(spark, database, table, ddl, location, partition_by)
    return location


def publish_view(spark: SparkSession, database: str, name: str, query: str) -> None:
    """Make ``database.name`` show the result of ``query``, now and in later
    sessions. Readers see the old or the new view; a table of that name gives way."""
    full = f"{database}.{name}"
    if spark.catalog.tableExists(full) and spark.catalog.getTable(full).tableType != "VIEW":
        spark.sql(f"DROP TABLE `{database}`.`{name}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {query}")


def reload_csv_table(spark: SparkSession, path: str, schema: str, database: str, table: str,
                     root: str) -> int:
    """Truncate-and-load: replace ``database.table`` with a typed CSV (header
    skipped, columns by position). The first malformed row fails the load and
    the old contents stay. Returns the rows loaded."""
    from lakeyard.sources.files import read_csv
    replace_table(spark, read_csv(spark, path, schema), database, table, root)
    return spark.table(f"`{database}`.`{table}`").count()


def append_csv_table(spark: SparkSession, path: str, schema: str, database: str, table: str) -> int:
    """Typed append of a CSV into an existing table; any bad row fails the
    whole load (nothing is appended). Returns the rows appended."""
    from lakeyard.sources.files import read_csv
    from pyspark.sql import Observation
    from pyspark.sql import functions as F
    obs = Observation(f"append_{table}")
    read_csv(spark, path, schema).observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(
        f"`{database}`.`{table}`")
    return int(obs.get["rows"])
