"""Mix sources to target weights by Poisson replication.

A source that must grow or shrink by some factor has each of its documents
repeated that many times on average: the number of copies is drawn from a
Poisson distribution with that mean. The draw inverts the distribution at a
number hashed from the document, so a rerun or a retried task gives the same
copies. The copies then move to random places of the whole mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeyard.session import materialize

# Above this mean a draw is the sum of several with equal smaller means, since
# the chance of no copies, where an inversion starts, would round to zero.
LARGEST_MEAN = 32


def uniform(*parts) -> Column:
    """A number in [0, 1) hashed from the given columns or values."""
    hashed = F.xxhash64(*(p if isinstance(p, Column) else F.lit(p) for p in parts))
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


def poisson_thresholds(mean: Column) -> Column:
    """The chances of at most 0, 1, 2, ... events, for a mean of up to
    LARGEST_MEAN. The list ends where no 53-bit number lies above."""
    start = F.struct(F.exp(-mean).alias("chance"), F.array(F.exp(-mean)).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), (mean + 12 * F.sqrt(mean) + 20).cast("int")), start,
        lambda done, k: F.struct(
            (done["chance"] * mean / k).alias("chance"),
            F.array_append(done["sums"], F.element_at(done["sums"], -1) + done["chance"] * mean / k).alias("sums")),
        lambda done: done["sums"])


def replication_rates(docs: DataFrame, weight: Column, size: Column, total: float = 1.0) -> DataFrame:
    """Mean number of copies per source.

    ``weight`` gives a source's wished share (in any unit) from the columns
    ``source`` and ``amount``, the sum of ``size`` over its documents; ``total``
    is the mixture's size relative to the input. A null source is a source of
    its own. Returns source, rounds and thresholds: how often to draw, and from
    which distribution."""
    sources = docs.select("source", size.cast("double").alias("amount")).groupBy("source").agg(
        F.sum("amount").alias("amount")).withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    whole = sources.agg(F.sum("amount").alias("all_amount"), F.sum("weight").alias("all_weight"))
    mean = F.when((F.col("weight") > 0) & (F.col("amount") > 0),
                  F.lit(total) * F.col("all_amount") * F.col("weight") / F.col("all_weight") / F.col("amount")).otherwise(0.0)
    return (sources.join(F.broadcast(whole)).withColumn("mean", mean)  # ``whole`` is one row
            .withColumn("rounds", F.ceil(F.col("mean") / LARGEST_MEAN).cast("int"))
            .select("source", "mean", "rounds", poisson_thresholds(
                F.col("mean") / F.greatest("rounds", F.lit(1))).alias("thresholds")))


def mix(docs: DataFrame, weight: Column, size: Column, total: float = 1.0, seed: int = 7,
        copy: str = "copy") -> DataFrame:
    """Repeat each document as its source's rate asks, and shuffle all copies.

    Returns the columns of ``docs`` and ``copy``, counted from 1. Equal rows are
    drawn alike. The result is in random order within and across its partitions."""
    # Written first, so that Spark knows its size when it plans the join.
    rates = materialize(replication_rates(docs, weight, size, total).select(
        F.col("source").alias("rated_source"), "rounds", "thresholds"), "replication-rates")
    packed = docs.select(F.struct("*").alias("document"), F.col("source"),
                         F.xxhash64("doc_id", "text").alias("drawn_by"))
    rated = packed.join(rates, F.col("source").eqNullSafe(F.col("rated_source")))
    copies = F.aggregate(
        F.when(F.col("rounds") > 0, F.sequence(F.lit(1), F.col("rounds"))).otherwise(F.array().cast("array<int>")), F.lit(0),
        lambda sum_, k: sum_ + F.size(F.filter("thresholds", lambda t: t <= uniform(F.col("drawn_by"), k, seed))))
    repeated = rated.withColumn("copies", copies).where("copies > 0").select(
        "document", "drawn_by", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    placed = repeated.withColumn("place", F.xxhash64("drawn_by", "copy", F.lit(seed + 1)))
    mixed = placed.repartition("place").sortWithinPartitions("place")
    return mixed.select(*(F.col("document")[c].alias(c) for c in docs.columns if c != copy), F.col("copy").alias(copy))


#: Weights between proportional (1) and equal (0) shares: small sources gain.
SMOOTHING = 0.7


def mix_evenly(docs: DataFrame) -> DataFrame:
    """Mix to shares that follow the sources' sizes to the power SMOOTHING, at
    the input's total size, in UTF-8 bytes. A null or empty text counts one byte,
    so a source without any text keeps its share too."""
    return mix(docs, F.pow("amount", F.lit(SMOOTHING)), F.greatest(F.octet_length("text"), F.lit(1)))


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents mixed by ``mix_evenly``: their own columns and the copy number."""
    return mix_evenly(spark.read.parquet(f"{sf_dir}/documents.parquet"))
