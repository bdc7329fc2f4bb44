"""File sources and sinks: CSV loads and exports, table replacement."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: str | StructType, mode: str = "FAILFAST",
             multiline: bool = False) -> DataFrame:
    """Typed CSV with a header line: columns by position, doubled quotes as
    escapes, LF or CRLF line ends, and (by default) the first malformed row
    fails the load.

    Files are split across tasks; ``multiline`` (quoted fields holding line
    breaks) reads each file in one task instead, so use it only for files
    that need it."""
    return (spark.read.schema(schema)
                 .option("header", "true")
                 .option("escape", '"')
                 .option("mode", mode)
                 .option("multiLine", "true" if multiline else "false")
                 .option("encoding", "UTF-8")
                 .csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header, column types inferred (one extra pass over the file);
    for exploration, not for loads."""
    return spark.read.option("header", "true").option("escape", '"').option("inferSchema", "true").csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """CSV files with a header naming ``columns`` in order, every field as text.

    Text comes back unchanged, line breaks and padding included; an empty
    field is null, a quoted empty one is empty text. A line with another
    number of fields fails the read. Files may lie in folders below ``path``;
    each is read by one task."""
    return (spark.read.schema(", ".join(f"`{c}` string" for c in columns))
                 .option("header", "true").option("enforceSchema", "false")
                 .option("escape", '"').option("multiLine", "true").option("mode", "FAILFAST")
                 # Text equal to this marker would be null; without it quoted empty text would.
                 .option("nullValue", "\u0000null").option("emptyValue", "")
                 .option("recursiveFileLookup", "true")
                 .csv(path))


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as UTF-8 CSV files with a header and return the number of
    rows written, counted while writing."""
    obs = Observation("export_csv")
    (df.observe(obs, F.count(F.lit(1)).alias("rows"))
       .write.mode(mode)
       .option("header", "true")
       .option("escape", '"')
       .option("encoding", "UTF-8")
       .csv(path))
    return int(obs.get["rows"])


def write_parquet_counted(df: DataFrame, path: str, mode: str = "overwrite",
                          partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet and return the number of rows written."""
    obs = Observation(f"write_{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])
