"""Cube navigation: levels, slices, dice, pivots, drill-through, member grids
and materialized summaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest member list that is turned into literal values (pivot columns or a
# member grid); beyond it the job refuses rather than build a huge plan.
MEMBER_LIST_LIMIT = 10_000


def aggregate_at_level(df: DataFrame, hierarchy: Sequence[str], level: int,
                       measures: Mapping[str, Column]) -> DataFrame:
    """Roll up (or drill down) to the first ``level`` columns of ``hierarchy``.

    ``measures`` maps output names to aggregate expressions."""
    return df.groupBy(*hierarchy[:level]).agg(*[e.alias(n) for n, e in measures.items()])


def slice_cube(df: DataFrame, dim: str, value) -> DataFrame:
    """Fix one member of ``dim`` and remove that dimension."""
    return df.where(F.col(dim) == F.lit(value)).drop(dim)


def dice_cube(df: DataFrame, members: Mapping[str, Sequence]) -> DataFrame:
    """Sub-cube: a row stays when, for every dimension, its value is one of the
    listed members (OR within a dimension, AND across dimensions)."""
    cond = F.lit(True)
    for dim, values in members.items():
        cond = cond & F.col(dim).isin(list(values))
    return df.where(cond)


def member_list(df: DataFrame, col: str, order: Sequence[Column] | None = None) -> list:
    """Distinct members of ``col`` as a Python list, refusing more than
    ``MEMBER_LIST_LIMIT`` of them."""
    members = df.select(col).distinct()
    if order is not None:
        members = df.select(col, *order).dropDuplicates([col]).orderBy(*order).select(col)
    rows = members.limit(MEMBER_LIST_LIMIT + 1).collect()
    if len(rows) > MEMBER_LIST_LIMIT:
        raise ValueError(f"more than {MEMBER_LIST_LIMIT} members in {col}")
    return [r[0] for r in rows]


def pivot_cube(df: DataFrame, rows: Sequence[str], column: str, values: Sequence,
               measure: Column, names: Sequence[str] | None = None) -> DataFrame:
    """Rotate ``column`` onto columns: one output column per listed value, each
    holding ``measure`` for that member (null where the cell is empty)."""
    out = df.groupBy(*rows).pivot(column, list(values)).agg(measure)
    if names:
        out = out.select(*rows, *[F.col(f"`{v}`").alias(n) for v, n in zip(values, names)])
    return out


def drill_through(detail: DataFrame, cells: DataFrame, on: Sequence[str]) -> DataFrame:
    """Detail rows behind the chosen cells: a semi join on the cell coordinates,
    so each detail row appears as often as it is stored."""
    return detail.join(cells.select(*on).distinct(), list(on), "left_semi")


def member_grid(first: DataFrame, col: str, others: Mapping[str, Sequence]) -> DataFrame:
    """Every combination of the members in ``first[col]`` with the listed
    members of the other dimensions (each list bounded by
    ``MEMBER_LIST_LIMIT``), generated row by row."""
    grid = first.select(col).distinct()
    for name, values in others.items():
        if len(values) > MEMBER_LIST_LIMIT:
            raise ValueError(f"more than {MEMBER_LIST_LIMIT} members in {name}")
        grid = grid.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))
    return grid


def cross_members(cells: DataFrame, grid: DataFrame, dims: Sequence[str],
                  measures: Mapping[str, Column], empty: Mapping[str, Column]) -> DataFrame:
    """Aggregate ``cells`` over every combination in ``grid``, empty ones
    included. ``measures`` aggregate the cells; ``empty`` gives each measure's
    value for a cell with no rows."""
    agg = cells.groupBy(*dims).agg(*[e.alias(n) for n, e in measures.items()])
    joined = grid.join(agg, list(dims), "left")
    return joined.select(*dims, *[F.coalesce(F.col(n), empty[n]).alias(n) for n in measures])


def materialize_summary(summary: DataFrame, path: str, partition_col: str = "level") -> DataFrame:
    """Write a summary table beside the detail, partitioned by its level, and
    return it as read back from ``path``."""
    summary.write.mode("overwrite").partitionBy(partition_col).parquet(path)
    spark = summary.sparkSession
    back = spark.read.schema(summary.schema).parquet(path)
    return back.select(*summary.columns)
