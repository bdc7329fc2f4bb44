"""Exact search for the vectors with the largest inner products.

Vectors are grouped into buckets of similar length. A first bucket gives each
query a score that its results must reach. In every other bucket that score
becomes a threshold for the cosine: where even the longest vector cannot reach
it, the bucket is skipped. Else the shorter of two candidate lists is verified
with exact products: the vectors long enough, or those whose values at the
query's largest coordinates allow the cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeyard.session import materialize

BUCKET_ROWS = 8_192  # vectors compared at a time
QUERY_ROWS = 4_096  # queries compared at a time
FOCUS = 3  # largest coordinates of a query that are tried for pruning
SLACK = 1e-9  # keeps rounding from dropping a vector at the threshold
HITS = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, vector: Column) -> DataFrame:
    """(vec_id, values): each component x as floor(256 x). Rows with a null id or
    vector, or a null, infinite or undefined component, are left out."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & vector.isNotNull() & F.coalesce(fine, F.lit(False))).select(
        "vec_id", F.transform(vector, lambda x: F.floor(x.cast("double") * 256)).alias("values"))


def search_bucket(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  floors: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query, vector, score) of the ``k`` best vectors of one bucket per query.

    Vectors scoring below a query's floor are left out. Ties go to the smaller id."""
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    order = np.argsort(-lengths)
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    units = vectors / np.maximum(lengths, 1e-300)[:, None]
    by_value = np.argsort(units, axis=0)
    ranked = np.take_along_axis(units, by_value, axis=0)
    hits = []
    for query_id, query, floor in zip(query_ids, queries, floors):
        size = float(np.sqrt((query.astype(np.float64) ** 2).sum()))
        chosen = np.arange(len(ids))
        if np.isfinite(floor) and floor > 0:
            if size == 0 or floor > size * lengths[0] * (1 + SLACK):
                continue
            chosen = chosen[:np.searchsorted(-lengths, -floor / size * (1 - SLACK), side="right")]
            # A unit vector at cosine c or more to the query has, at a coordinate
            # where the query's unit vector holds q, a value within ``reach`` of c q.
            cosine = min(1.0, floor / (size * lengths[0]))
            for axis in np.argsort(-np.abs(query))[:FOCUS]:
                q = query[axis] / size
                reach = np.sqrt((1 - cosine ** 2) * max(0.0, 1 - q ** 2)) + 1e-7
                low = -1.0 if q <= -cosine else cosine * q - reach
                high = 1.0 if q >= cosine else cosine * q + reach
                first, last = np.searchsorted(ranked[:, axis], [low, high + 1e-12])
                if last - first < len(chosen):
                    chosen = by_value[first:last, axis]
        scores = vectors[chosen] @ query
        fit = np.flatnonzero((ids[chosen] != query_id) & (scores >= floor))
        if len(fit) > 4 * k:  # all that tie with the k-th best stay for now
            fit = fit[scores[fit] >= np.partition(scores[fit], -k)[-k]]
        best = np.lexsort((ids[chosen[fit]], -scores[fit]))[:k]
        hits += [(int(query_id), int(ids[chosen[i]]), int(scores[i])) for i in fit[best]]
    return hits


def largest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of
    ``queries`` (both vec_id and whole-number values), all if there are fewer.

    Ties go to the smaller vec_id; a query never finds its own id. Only vectors
    of equal dimension are compared. Returns query_id, rank, vec_id, score."""
    length = F.aggregate("values", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    sized = vectors.select("vec_id", "values", F.size("values").alias("dimension"),
                           F.coalesce(F.floor(5 * F.log(length)), F.lit(-1)).alias("level"))
    levels = sized.groupBy("dimension", "level").count().withColumn(
        "parts", F.ceil(F.col("count") / BUCKET_ROWS))  # a few rows: lengths on a logarithmic scale
    bucketed = sized.join(F.broadcast(levels), ["dimension", "level"]).withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    asked = queries.dropDuplicates(["vec_id"]).select(
        F.col("vec_id").alias("query_id"), F.col("values").alias("query"), F.size("values").alias("dimension"),
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
    buckets = levels.select("dimension", "level", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    # The fullest level holds the first bucket of each dimension.
    first = buckets.join(levels.groupBy("dimension").agg(F.max_by("level", "count").alias("level")),
                         ["dimension", "level"]).where("part = 0")
    start = materialize(_search(bucketed, asked.withColumn("floor", F.lit(float("-inf"))), first, k), "first-hits")
    floors = start.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("found"))
    informed = asked.join(floors, "query_id", "left").withColumn(
        "floor", F.when(F.col("found") >= k, F.col("least").cast("double")).otherwise(float("-inf"))).drop("least", "found")
    rest = buckets.join(first, ["dimension", "level", "part"], "left_anti")
    hits = start.union(_search(bucketed, informed, rest, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _search(bucketed: DataFrame, asked: DataFrame, buckets: DataFrame, k: int) -> DataFrame:
    """Compare each block of queries with those of ``buckets`` that can still win, one
    task at a time. Neither a query nor a copy of a vector is sent elsewhere."""
    key = ["dimension", "level", "part", "block"]
    met = F.broadcast(buckets)  # one row per bucket
    longest = F.exp((F.col("level") + 1) / 10) * (1 + SLACK)  # of any vector in the level
    size = F.sqrt(F.aggregate("query", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    # The length that a vector needs to reach the query's floor.
    needing = asked.withColumn("needed", F.when(F.col("floor") <= 0, 0.0).when(size > 0, F.col("floor") / size).otherwise(
        float("inf")))
    wanted = needing.groupBy("dimension", "block").agg(F.min("needed").alias("needed"))  # a row per QUERY_ROWS queries
    sides = (bucketed.join(met, key[:3]).join(F.broadcast(wanted), "dimension").where(F.col("needed") <= longest),
             needing.join(met, "dimension").where(F.col("needed") <= longest))

    def compared(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        hits = []
        if len(vectors) and len(queries):
            matrix = [np.asarray(t[c].combine_chunks().flatten()).reshape(len(t), -1)
                      for t, c in ((vectors, "values"), (queries, "query"))]
            hits = search_bucket(vectors["vec_id"].to_numpy(), matrix[0], queries["query_id"].to_numpy(), matrix[1],
                                 queries["floor"].to_numpy(), k)
        return pa.table({c: pa.array([h[i] for h in hits], pa.int64()) for i, c in enumerate(("query_id", "vec_id", "score"))})

    left, right = (side.select(*(F.col(c).alias(c) for c in side.columns)).groupBy(*key) for side in sides)
    return left.cogroup(right).applyInArrow(compared, HITS)


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors, by inner product, of every fiftieth embedding."""
    vectors = whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("embedding"))
    return largest_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)
