"""Aggregations: totals, hierarchies, statistics and sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rounded_sum(c: str | Column, scale: int = 2) -> Column:
    """Sum rounded to ``scale`` places (halves away from zero)."""
    return F.round(F.sum(c), scale)


def subtotals(df: DataFrame, dims: Sequence[str], measures: Mapping[str, str],
              kind: str = "rollup", scale: int | None = 2) -> DataFrame:
    """ROLLUP or CUBE of additive sums, computed on a pre-aggregated table.

    ``measures`` maps output names to the columns summed. The detail is first
    reduced to one row per full dimension combination (a map-side combined
    aggregation), so the expansion into 2^d (cube) or d + 1 (rollup) grouping
    sets copies that small table, not every fact row. A null dimension value
    marks a subtotal.
    """
    pre = df.groupBy(*dims).agg(*[F.sum(src).alias(name) for name, src in measures.items()])
    grouped = pre.rollup(*dims) if kind == "rollup" else pre.cube(*dims)
    aggs = []
    for name in measures:
        total = F.sum(name)
        aggs.append((F.round(total, scale) if scale is not None else total).alias(name))
    return grouped.agg(*aggs)


def grouping_set_totals(df: DataFrame, sets: Sequence[Sequence[str]], dims: Sequence[str],
                        measures: Mapping[str, Column], level_col: str = "level") -> DataFrame:
    """Totals over explicit grouping sets, tagged with the index of each set.

    ``measures`` maps output names to aggregate expressions. Columns outside a
    row's set are null. ``level_col`` is the position of the set in ``sets``.
    """
    gid_of = {}
    for i, s in enumerate(sets):
        bits = 0
        for j, d in enumerate(dims):
            if d not in s:
                bits |= 1 << (len(dims) - 1 - j)
        gid_of[bits] = i
    level = F.lit(None).cast("int")
    for bits, i in gid_of.items():
        level = F.when(F.grouping_id(*dims) == bits, F.lit(i)).otherwise(level)
    return (df.groupingSets([list(s) for s in sets], *dims)
              .agg(*[expr.alias(name) for name, expr in measures.items()], level.alias(level_col)))


def measure_statistics(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Count, sum, mean, min, max, exact median, sample variance and standard
    deviation of ``measure`` per group.

    Everything but the median is a partial (map-side combined) aggregate. The
    median comes from :func:`exact_median`, which never gathers a whole group.
    """
    v = F.col(measure).cast("double")
    base = df.groupBy(*by).agg(
        F.count("*").alias("n_lines"),
        F.sum(measure).alias("sum"),
        (F.sum(measure).cast("double") / F.count(measure)).alias("avg"),
        F.min(measure).alias("min"),
        F.max(measure).alias("max"),
        F.var_samp(measure).alias("var"),
        F.stddev_samp(measure).alias("stddev"),
        F.percentile_approx(v, [0.5 - MEDIAN_BAND, 0.5 + MEDIAN_BAND], MEDIAN_ACCURACY).alias("_q"),
        F.count(measure).alias("_n"),
    )
    med = exact_median(df, by, measure, bounds=base.select(*by, "_q", "_n"))
    return base.drop("_q", "_n").join(med, list(by), "left")


MEDIAN_BAND = 0.01
MEDIAN_ACCURACY = 10_000


def exact_median(df: DataFrame, by: Sequence[str], measure: str, buckets: int = 1000,
                 band: float = MEDIAN_BAND, accuracy: int = MEDIAN_ACCURACY,
                 bounds: DataFrame | None = None) -> DataFrame:
    """Exact median of ``measure`` per group (mean of the two middle values for
    an even count), as a double, without gathering a group in one task.

    1. A mergeable sketch per group gives values a little below and above the
       middle (the ``0.5 - band`` and ``0.5 + band`` quantiles, rank error about
       1 / ``accuracy``), and the exact count.
    2. Rows are counted per (group, value), combined map-side, and each value
       is placed in one of ``buckets`` equal-width buckets between those two
       values (bucket 0 below, ``buckets + 1`` above); each bucket is counted
       exactly.
    3. Cumulative bucket counts locate the bucket holding each middle rank;
       only that bucket's values are ordered to find the exact value.
    The answer is exact whatever the sketch's error; the sketch only decides
    how little work step 3 has. ``bounds`` (columns ``by``, ``_q`` = the two
    sketch values, ``_n`` = the non-null count) may come from an aggregation
    the caller runs anyway, saving a pass.
    """
    keys = list(by)
    v = F.col(measure).cast("double")
    present = df.where(F.col(measure).isNotNull())
    stats = bounds if bounds is not None else present.groupBy(*keys).agg(
        F.percentile_approx(v, [0.5 - band, 0.5 + band], accuracy).alias("_q"), F.count("*").alias("_n"))
    vc = present.groupBy(*keys, measure).agg(F.count("*").alias("_c"))
    lo, hi = F.col("_q")[0], F.col("_q")[1]
    b = F.when(lo < hi, F.width_bucket(v, lo, hi, F.lit(buckets))).otherwise(
        F.when(v < lo, 0).when(v == lo, 1).otherwise(buckets + 1))
    placed = vc.join(stats, keys).withColumn("_b", b.cast("long"))
    per_bucket = placed.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"), F.first("_n").alias("_n"))
    upto = F.sum("_bc").over(_window(keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0))
    r1 = F.floor((F.col("_n") + 1) / 2)
    r2 = F.floor(F.col("_n") / 2) + 1
    ranges = (per_bucket.withColumn("_hi", upto)
                        .withColumn("_lo", F.col("_hi") - F.col("_bc"))
                        .where(((r1 > F.col("_lo")) & (r1 <= F.col("_hi")))
                               | ((r2 > F.col("_lo")) & (r2 <= F.col("_hi"))))
                        .select(*keys, "_b", "_lo"))
    inside = placed.join(ranges, keys + ["_b"])
    run = F.sum("_c").over(_window(keys + ["_b"]).orderBy(measure).rowsBetween(Window.unboundedPreceding, 0))
    located = (inside.withColumn("_to", F.col("_lo") + run)
                     .withColumn("_from", F.col("_to") - F.col("_c")))
    hit1 = F.when((r1 > F.col("_from")) & (r1 <= F.col("_to")), v)
    hit2 = F.when((r2 > F.col("_from")) & (r2 <= F.col("_to")), v)
    return located.groupBy(*keys).agg(((F.max(hit1) + F.max(hit2)) / 2).alias("median"))


def _window(keys):
    return Window.partitionBy(*keys)


def approx_percentiles(df: DataFrame, by: Sequence[str], measure: str,
                       probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per group, each an actual value of the group.

    A mergeable sketch per partition (rank error about 1 / ``accuracy``), so
    hot groups are combined map-side.
    """
    sketch = F.percentile_approx(measure, list(probs), accuracy)
    return df.groupBy(*by).agg(F.count("*").alias("n_lines"), sketch.alias("_p"))


def approx_distinct(df: DataFrame, by: Sequence[str], col: str, lg_entries: int = 14) -> DataFrame:
    """Estimated distinct non-null values of ``col`` per group.

    A theta sketch per partition, merged across partitions: exact while a
    group holds fewer than 2^``lg_entries`` distinct values, and about
    1 / sqrt(2^``lg_entries``) relative standard error above that.
    """
    sketch = F.theta_sketch_agg(F.col(col), lg_entries)
    return df.groupBy(*by).agg(F.theta_sketch_estimate(sketch).cast("double").alias("estimate"))
