"""Joins: dimension lookups, horizontal integration, key-presence checks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows; a wider
# one joins by shuffle. Dimensions are projected to the columns a query needs
# before the check, so this also bounds the broadcast size in bytes.
BROADCAST_ROW_LIMIT = 2_000_000


# Proven row bounds of file-backed frames, by (plan, input files). A rewrite
# of the input produces new file names, so it never reuses an old proof.
_PROVEN: dict[tuple, int] = {}
_PROVEN_LIMIT = 512


def proven_rows(df: DataFrame, limit: int) -> int:
    """The row count of ``df`` if it is at most ``limit``, else ``limit + 1``:
    a count that stops early. For frames read from files the result is
    remembered per plan and input file list, so the same projection is
    counted once per session."""
    key = None
    files = tuple(sorted(df.inputFiles()))
    if files:
        key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), files, limit)
    n = _PROVEN.get(key) if key else None
    if n is None:
        n = df.limit(limit + 1).count()
        if key:
            if len(_PROVEN) >= _PROVEN_LIMIT:
                _PROVEN.clear()
            _PROVEN[key] = n
    return n


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it is proven to hold at most
    ``max_rows`` rows (:func:`proven_rows`); otherwise ``df`` unchanged, so
    the join shuffles."""
    return F.broadcast(df) if proven_rows(df, max_rows) <= max_rows else df


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | Sequence[str]]],
              how: str = "inner") -> DataFrame:
    """Join a fact to each ``(dimension, key)`` in turn, fact first.

    Each dimension goes through :func:`bounded_broadcast`, so small ones are
    broadcast (no shuffle of the fact) and large ones fall back to a sort-merge
    join. Only the dimensions a question needs should be passed.
    """
    out = fact
    for dim, key in dims:
        out = out.join(bounded_broadcast(dim), key if isinstance(key, str) else list(key), how)
    return out


def stack_horizontal(frames: Sequence[DataFrame], keys: Sequence[str],
                     measures: Sequence[Sequence[str]], fill=0,
                     pre_aggregate: bool = False) -> DataFrame:
    """Integrate feeds that share a key by chained full outer joins.

    The first two frames join on equal keys; each later frame joins on the
    first non-null key of those before it (``join(..., keys, "full")`` keeps
    one coalesced key column). Null keys never match. With plain semantics a
    key present k, l and m times gives k x l x m rows. With
    ``pre_aggregate`` each feed is first summed to one row per non-null key,
    so every key gives exactly one row.

    Each measure in ``measures[i]`` (the columns of ``frames[i]``) is filled
    with ``fill`` where its feed lacks the key or holds null.
    """
    prepared = []
    for df, cols in zip(frames, measures):
        if pre_aggregate:
            df = (df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
                    .groupBy(*keys)
                    .agg(*[F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(c) for c in cols]))
        prepared.append(df.select(*keys, *cols))
    out = prepared[0]
    for df in prepared[1:]:
        out = out.join(df, list(keys), "full")
    fills = [F.coalesce(F.col(c), F.lit(fill).cast(out.schema[c].dataType)).alias(c)
             for cols in measures for c in cols]
    return out.select(*keys, *fills)


def count_loaded_keys(dw: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One-row count of warehouse rows whose key occurs in the batch."""
    return dw.join(batch.select(*keys), list(keys), "left_semi").agg(F.count("*").alias("row_count"))


def missing_keys(dw: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct batch keys that no warehouse row has."""
    return batch.select(*keys).distinct().join(dw.select(*keys), list(keys), "left_anti")


def flag_orphans(df: DataFrame, col: str, parent_keys: DataFrame, flag: str) -> DataFrame:
    """``df`` with a boolean ``flag``: true where ``col`` is non-null and
    missing from ``parent_keys`` (a one-column frame of the parent's keys).

    The orphan keys are found first, from the distinct keys of ``df`` alone;
    they are usually few, so they are broadcast (behind a proven bound) to
    flag the rows, and ``df`` itself is not shuffled even when the parent is
    too large to broadcast."""
    keys = df.select(col).where(F.col(col).isNotNull()).distinct()
    parent = parent_keys.select(F.col(parent_keys.columns[0]).alias(col)).distinct()
    orphans = keys.join(bounded_broadcast(parent), col, "left_anti").withColumn(flag, F.lit(True))
    flagged = df.join(bounded_broadcast(orphans), col, "left")
    return flagged.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def match_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null, keeping the left side's keys."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    condition = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys))
    return left.join(renamed, condition, how).drop(*(f"_right_{k}" for k in keys))
