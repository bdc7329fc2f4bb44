"""Rankings, top-k, period comparisons and dense sequence numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeyard.operators.joins import bounded_broadcast, match_keys

# Rows a single task may number on its own; larger inputs are numbered by
# range buckets in parallel.
SINGLE_TASK_ROWS = 1_000_000


def top_k(df: DataFrame, order: Sequence[Column], n: int, number_col: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed take-ordered), optionally
    numbered 1..n. ``order`` should be total so the result is unique."""
    top = df.orderBy(*order).limit(n)
    if number_col:
        # At most n rows, so one task numbers them.
        top = top.withColumn(number_col, F.row_number().over(Window.orderBy(*order)))
        top = top.orderBy(number_col)
    return top


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str,
                kind: str = "rank") -> DataFrame:
    """``rank``, ``dense_rank``, ``row_number`` or ``percent_rank`` within each
    group of ``by``. Meant for aggregated rows: each group goes to one task."""
    fn = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number,
          "percent_rank": F.percent_rank}[kind]
    return df.withColumn(name, fn().over(Window.partitionBy(*by).orderBy(*order)))


def group_rank(df: DataFrame, by: Sequence[str], measure: str, name: str, kind: str = "rank",
               descending: bool = True, max_group_rows: int | None = None,
               buckets: int | None = None) -> DataFrame:
    """``rank``, ``dense_rank``, ``row_number`` or ``percent_rank`` of the
    numeric ``measure`` within each group of ``by``.

    When the caller proves every group holds at most ``SINGLE_TASK_ROWS``
    rows (``max_group_rows``, for instance a dimension's row count), each
    group is ranked by one window task. Otherwise the input is written once
    under the checkpoint folder and ranked in parallel: every value is placed
    in one of ``buckets`` ranges cut at its group's approximate quantiles;
    exact per-range counts (and distinct counts, for dense ranks) summed over
    the ranges before a row's own give its offset, and rows are ranked inside
    their range. Equal values share a range, so ties rank alike; the result
    equals the window's.
    ``row_number`` breaks ties arbitrarily on both paths.
    """
    order = [F.col(measure).desc() if descending else F.col(measure).asc()]
    if buckets is None and max_group_rows is not None and max_group_rows <= SINGLE_TASK_ROWS:
        return rank_within(df, by, order, name, kind)
    from lakeyard.session import materialize
    df = materialize(df, "ranked_input")
    keys = list(by)
    if buckets is None:
        largest = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
        if largest <= SINGLE_TASK_ROWS:
            return rank_within(df, by, order, name, kind)
        buckets = max(2, largest // (SINGLE_TASK_ROWS // 4))
    v = F.col(measure).cast("double")
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.groupBy(*keys).agg(F.percentile_approx(v, probs, 4 * buckets).alias("_cuts"),
                                 F.count("*").alias("_gn"))
    pos = F.size(F.filter("_cuts", lambda b: b <= v))
    b = (F.lit(buckets - 1) - pos) if descending else pos
    # Nulls come last in a descending order and first in an ascending one.
    b = F.when(v.isNull(), F.lit(buckets if descending else -1)).otherwise(b)
    placed = match_keys(df, cuts, keys).withColumn("_b", b)
    per_bucket = placed.groupBy(*keys, "_b").agg(F.count("*").alias("_bc"),
                                                 F.count_distinct(measure).alias("_bd"),
                                                 F.max(F.col(measure).isNull().cast("int")).alias("_bnull"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "_b", F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_off"),
                                F.coalesce(F.sum(F.col("_bd") + F.col("_bnull")).over(before), F.lit(0))
                                .alias("_doff"))
    inside = Window.partitionBy(*keys, "_b").orderBy(*order)
    local = {"rank": F.rank(), "percent_rank": F.rank(), "dense_rank": F.dense_rank(),
             "row_number": F.row_number()}[kind].over(inside)
    base = F.col("_doff") if kind == "dense_rank" else F.col("_off")
    ranked = match_keys(placed, offsets, keys + ["_b"]).withColumn(name, base + local)
    if kind == "percent_rank":
        ranked = ranked.withColumn(name, F.when(F.col("_gn") > 1, (F.col(name) - 1) / (F.col("_gn") - 1))
                                   .otherwise(F.lit(0.0)))
    else:
        ranked = ranked.withColumn(name, F.col(name).cast("int"))
    return ranked.drop("_cuts", "_gn", "_b", "_off", "_doff")


def top_n_per_group(df: DataFrame, by: Sequence[str], measure: str, n: int,
                    name: str = "sales_rank", max_group_rows: int | None = None) -> DataFrame:
    """Rows whose competition rank by ``measure`` (descending) within their
    group is at most ``n``; ties crossing the cut are all kept. On the window
    path Spark plans the rank filter as a per-group limit before the window."""
    ranked = group_rank(df, by, measure, name, max_group_rows=max_group_rows)
    return ranked.where(F.col(name) <= n)


def top_percent(df: DataFrame, by: Sequence[str], measure: str, keep_from: float,
                name: str = "pct_rank", max_group_rows: int | None = None) -> DataFrame:
    """Rows whose percent rank by ``measure`` ascending within their group is at
    least ``keep_from`` (0 is the lowest, 1 the highest; top 75% is 0.25)."""
    ranked = group_rank(df, by, measure, name, kind="percent_rank", descending=False,
                        max_group_rows=max_group_rows)
    return ranked.where(F.col(name) >= keep_from)


def previous_period(df: DataFrame, by: Sequence[str], period: str, measure: str,
                    prev_name: str = "prev", change_name: str = "change") -> DataFrame:
    """Each row with the value of the period before it in its group and the
    change. The input must hold every period of the calendar (gaps filled),
    so the row before is the calendar period before."""
    w = Window.partitionBy(*by).orderBy(period)
    prev = F.lag(measure).over(w)
    return df.withColumn(prev_name, prev).withColumn(change_name, F.col(measure) - F.col(prev_name))


def moving_average(df: DataFrame, by: Sequence[str], period_index: str, measure: str, n: int,
                   name: str = "moving_avg") -> DataFrame:
    """Trailing mean of ``measure`` over the current period and the ``n - 1``
    before it, by a gap-free integer period index (fewer at the start)."""
    w = Window.partitionBy(*by).orderBy(period_index).rangeBetween(1 - n, 0)
    return df.withColumn(name, F.avg(F.col(measure).cast("double")).over(w))


def sequence_number(df: DataFrame, key: str, name: str, descending: bool = False,
                    tie_breakers: Sequence[Column] = (), start: int | Column = 1,
                    buckets: int | None = None, count: int | None = None) -> DataFrame:
    """Number rows start, start + 1, ... in order of the numeric ``key`` (then
    ``tie_breakers``), with no gaps or repeats whatever the partitioning.

    Small inputs are numbered in one task. Larger ones are cut into ranges, as
    many as their row count asks for, at approximate quantiles of ``key``; each range is
    counted, the counts are summed into offsets (one row per range), and rows
    are numbered inside their range in parallel. Equal keys always fall into
    the same range, so the order stays total. ``count`` (the exact row
    count, when the caller has it) saves counting.
    """
    direction = F.col(key).desc() if descending else F.col(key).asc()
    order = [direction, *tie_breakers]
    base = F.lit(start) if isinstance(start, int) else start
    n = count if count is not None else df.count()
    if n <= SINGLE_TASK_ROWS and buckets is None:
        return df.withColumn(name, (F.row_number().over(Window.orderBy(*order)) - 1 + base).cast("long"))
    k = buckets or max(2, n // (SINGLE_TASK_ROWS // 4))
    cuts = sorted(set(df.approxQuantile(key, [i / k for i in range(1, k)], 1.0 / (4 * k))))
    splits = [float("-inf"), *cuts, float("inf")]
    # A JVM-side binary search over the cut points places each row; null keys
    # get the extra bucket len(splits) - 1.
    from pyspark.ml.feature import Bucketizer
    placer = Bucketizer(splits=splits, inputCol="_key", outputCol="_b", handleInvalid="keep")
    placed = placer.transform(df.withColumn("_key", F.col(key).cast("double")))
    last = len(splits) - 2
    b = F.col("_b").cast("int")
    bucket = (F.lit(last) - b) if descending else b
    # Nulls sort last ascending and first descending, as Spark orders them.
    bucket = F.when(F.col("_key").isNull(), F.lit(-1 if descending else last + 1)).otherwise(bucket)
    df = placed.withColumn("_bucket", bucket).drop("_b", "_key")
    tagged = df
    counts = tagged.groupBy("_bucket").agg(F.count("*").alias("_bn"))
    offsets = counts.withColumn(
        "_off", F.sum("_bn").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_bucket", F.coalesce("_off", F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (tagged.join(bounded_broadcast(offsets), "_bucket")
                  .withColumn(name, (F.col("_off") + local - 1 + base).cast("long"))
                  .drop("_bucket", "_off"))


def ntile_from_position(position: Column, total: Column | int, tiles: int) -> Column:
    """NTILE group of a 1-based ``position`` among ``total`` rows: groups differ
    in size by at most one, larger groups first (6 rows in 4 give 1,1,2,2,3,4)."""
    total = F.lit(total) if isinstance(total, int) else total
    q = F.floor(total / tiles)
    r = total - q * tiles
    big = r * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((position - big - 1) / F.greatest(q, F.lit(1))) + 1
    ).cast("int")


def sample_rows(df: DataFrame, keys: Sequence[str], n: int, seed: int, name: str = "sample_rank") -> DataFrame:
    """A repeatable sample: the ``n`` distinct keys with the smallest MD5 of
    '<seed>:<key values joined by ":">', ranked from 1. The same seed and data
    give the same sample however the data is partitioned."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    keyed = df.select(*keys).distinct().withColumn("_digest", F.md5(text))
    return top_k(keyed, [F.col("_digest").asc(), *[F.col(k).asc() for k in keys]], n, name).drop("_digest")
