"""Set operations: vertical stacking and labelled counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_vertical(frames_by_id: Mapping[int, DataFrame], id_col: str) -> DataFrame:
    """Bag union of same-shaped frames, each tagged with its id in ``id_col``
    (first column); duplicates are kept."""
    parts = [df.select(F.lit(i).cast("int").alias(id_col), *df.columns) for i, df in frames_by_id.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tag_by_lookup(df: DataFrame, source_col: str, ids: Mapping[str, int], id_col: str) -> DataFrame:
    """Tag rows already stacked in one table with the id of their source (the
    value of ``source_col``), as :func:`stack_vertical` would have; unknown
    sources get a null id and are kept."""
    tag = F.lit(None).cast("int")
    for source, i in ids.items():
        tag = F.when(F.col(source_col) == source, F.lit(i)).otherwise(tag)
    return df.select(tag.alias(id_col), *[c for c in df.columns if c != source_col])


def table_counts(pairs: Sequence[tuple[str, DataFrame]], count_col: str = "row_count") -> DataFrame:
    """One ``(table_name, count)`` row per labelled frame."""
    parts = [df.agg(F.count("*").alias(count_col)).select(F.lit(name).alias("table_name"), count_col)
             for name, df in pairs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
