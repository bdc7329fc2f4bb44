"""Resharding, vector search and the pipeline on whole small tables."""

import numpy as np
from pyspark.sql import functions as F

from lakeyard.llm import resharding, top_products


def test_least_moves_places_everything_and_moves_only_surplus():
    rng = np.random.default_rng(2)
    for old, new in ((1, 4), (6, 4), (4, 6), (5, 5)):
        sizes = rng.integers(0, 1_000, old).tolist()
        total = sum(sizes)
        capacities = [total // new + (i < total % new) for i in range(new)]
        moves = resharding.least_moves(sizes, capacities)
        assert [sum(m[2] for m in moves if m[0] == i) for i in range(old)] == sizes
        assert [sum(m[2] for m in moves if m[1] == j) for j in range(new)] == capacities
        surplus = sum(max(0, s - (capacities[i] if i < new else 0)) for i, s in enumerate(sizes))
        assert sum(m[2] for m in moves if m[0] != m[1]) == surplus


def test_resharding_keeps_rows_and_evens_out_bytes(spark, scratch):
    rows = spark.range(3_000).select(
        F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.when(F.col("id") % 50 > 0, F.repeat(
            F.lit("x"), (F.col("id") % 97).cast("int"))).alias("text"), F.lit("s").alias("slot"))
    rows.repartitionByRange(3, F.col("id") * F.col("id")).write.parquet(f"{scratch}/in")
    moved = resharding.reshard(spark, f"{scratch}/in", 5, f"{scratch}/out")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    shards = moved.groupBy("shard").agg(F.sum(size).alias("bytes"), F.count("*").alias("n"), F.countDistinct("slot").alias("slots"),
                                        F.max("slot").alias("last")).collect()
    assert sum(s.n for s in shards) == 3_000 and all(s.n == s.slots == s.last + 1 for s in shards)
    assert max(s.bytes for s in shards) - min(s.bytes for s in shards) <= 4 * 97
    assert moved.select("doc_id", "text").exceptAll(rows.select("doc_id", "text")).count() == 0
    rows.limit(0).write.parquet(f"{scratch}/none")
    assert resharding.reshard(spark, f"{scratch}/none", 5, f"{scratch}/unused").count() == 0


def test_largest_products_match_all_products(spark):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(400, 8)) * rng.choice([0.1, 1, 5], (400, 1))
    values[10:14] = values[9]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (None, [1.0] * 8), (903, [float("inf")] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    vectors = top_products.whole_vectors(table, F.col("embedding"))
    found = top_products.largest_products(vectors, vectors.where("vec_id % 7 = 0"), 5).collect()
    whole = np.floor(values * 256).astype(int)
    expected = set()
    for q in range(0, 400, 7):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        expected |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found} == expected
    assert top_products.largest_products(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_pipeline_runs_over_a_folder(spark, data_root):
    import corpus_pipeline

    folder = f"{data_root}/sf0.001"
    result = corpus_pipeline.run(spark, folder)
    assert result.count() > 0 and result.where("NOT decodes").count() == 0
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
