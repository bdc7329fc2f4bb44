"""Output schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, ddl: str | StructType) -> DataFrame:
    """Select the columns of ``ddl`` (a DDL string or schema) in its order,
    each cast to its declared type."""
    schema = StructType.fromDDL(ddl) if isinstance(ddl, str) else ddl
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
