"""Gapless numbers for sorted rows, given in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeyard.operators.joins import match_keys
from lakeyard.session import materialize


def numbered(rows: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """Add each row's ``number`` (from 0, in ``order``) among those equal in
    ``by``, and their count, ``size``.

    ``rows`` must be a written table, so that it reads alike each time. Nulls
    come first and form groups like other values; rows equal in ``order`` are
    numbered in any order. All rows are sorted into ranges of similar size, so a
    group or value of any size spreads over many tasks; only one line per range
    and group is summed up. Columns named number and size are replaced."""
    rows = rows.drop("number", "size")
    keys = [*by, *order, "_id"]
    placed = materialize(
        rows.withColumn("_id", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
        .select(*rows.columns, F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_place")), "sorted")
    runs = placed.groupBy(*by, "_range").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    group = Window.partitionBy(*by)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(runs.select(
        *by, "_range", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_offset"),
        F.sum("_rows").over(group).alias("size")), "offsets")
    return match_keys(placed, offsets, [*by, "_range"]).withColumn("number", F.col("_place") + F.col("_offset")).drop(
        "_range", "_place", "_offset")
