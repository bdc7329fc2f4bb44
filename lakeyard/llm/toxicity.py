"""Toxicity scores from a linear classifier over character n-grams.

Each text is the set of its character 3- to 5-grams (lower case, hashed into
buckets). A bucket's feature value is its naive Bayes log-count ratio: how much
more often toxic training texts hold it than others do. Logistic regression
then weighs these scaled features. Character n-grams find insults inside longer
words, which word lists miss.

Training uses a bounded sample of the labelled rows; scoring reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeyard.llm.columns import in_slices

BUCKET_BITS = 18
SIZES = (3, 4, 5)
WINDOW = 1 << 20  # characters of a text hashed at a time, which bounds memory
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], dtype=np.uint32)


class NgramSets:
    """Finds the distinct n-gram buckets of one text after another."""

    def __init__(self) -> None:
        self.seen = np.zeros(1 << BUCKET_BITS, dtype=bool)
        self.last = np.zeros(1 << BUCKET_BITS, dtype=np.int32)

    def __call__(self, text: str | None) -> np.ndarray:
        """Distinct buckets, in no order. Null and empty texts, and texts
        shorter than the smallest n-gram, have none."""
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        found = []
        for start in range(0, len(codes), WINDOW):
            window = codes[start:start + WINDOW + max(SIZES) - 1]
            buckets = np.concatenate(list(self._hashed(window)) or [np.zeros(0, np.uint32)])
            buckets = buckets[~self.seen[buckets]]
            order = np.arange(len(buckets), dtype=np.int32)
            self.last[buckets] = order
            buckets = buckets[self.last[buckets] == order]
            self.seen[buckets] = True
            found.append(buckets)
        distinct = np.concatenate(found) if found else np.zeros(0, np.uint32)
        self.seen[distinct] = False
        return distinct

    @staticmethod
    def _hashed(codes: np.ndarray):
        for size in SIZES:
            n = len(codes) - size + 1
            if n > 0:
                mixed = np.full(n, size, dtype=np.uint32)
                for k in range(size):
                    mixed += codes[k:k + n] * MULTIPLIERS[k]
                mixed ^= mixed >> np.uint32(15)
                mixed *= np.uint32(0x2C1B3C6D)
                yield mixed >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per n-gram bucket (1 MB in all, whatever the corpus) and a bias."""

    weights: np.ndarray
    bias: float

    def probability(self, buckets: np.ndarray) -> float:
        margin = self.bias + float(self.weights[buckets].sum())
        return float(1.0 / (1.0 + np.exp(-np.clip(margin, -50.0, 50.0))))


def log_count_ratio(toxic_with, all_with, n_toxic, n_all):
    """How much likelier (natural log, smoothed by one) a toxic text holds a bucket."""
    return np.log((toxic_with + 1) / (n_toxic + 2)) - np.log((all_with - toxic_with + 1) / (n_all - n_toxic + 2))


def fit(rows: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray,
        penalty: float = 0.01, steps: int = 80, pace: float = 0.01) -> ToxicityModel:
    """Logistic regression on presence features scaled by ``ratio`` (one value
    per bucket). ``rows`` holds the distinct buckets of each training text.
    Without texts of both classes every text gets the smoothed toxic share."""
    toxic = np.asarray(toxic, dtype=np.float64)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1.0)
    bias = float(np.log(share / (1 - share)))
    weights = np.zeros(len(ratio))
    if len(set(toxic)) < 2:
        return ToxicityModel(weights.astype(np.float32), bias)
    flat = np.concatenate(rows).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    mean, spread, bias_mean, bias_spread = np.zeros(len(ratio)), np.zeros(len(ratio)), 0.0, 0.0
    for step in range(1, steps + 1):  # Adam over the whole sample
        margin = bias + np.bincount(owner, weights=(weights * ratio)[flat], minlength=len(rows))
        error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic
        slope = ratio * np.bincount(flat, weights=error[owner], minlength=len(ratio)) / len(rows) + penalty * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        bias_mean, bias_spread = 0.9 * bias_mean + 0.1 * error.mean(), 0.99 * bias_spread + 0.01 * error.mean() ** 2
        rate, correct = pace / (1 - 0.9 ** step), 1 - 0.99 ** step
        weights -= rate * mean / (np.sqrt(spread / correct) + 1e-6)
        bias -= rate * bias_mean / (np.sqrt(bias_spread / correct) + 1e-6)
    return ToxicityModel((weights * ratio).astype(np.float32), float(bias))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000,
          min_texts: int = 3, min_ratio: float = 1.0) -> ToxicityModel:
    """Train on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id,
    toxic 0 or 1) marks.

    Above ``max_rows`` labelled rows, a sample of about that many, chosen by a
    hash of the id, is used; it bounds everything the driver holds. Buckets in
    fewer than ``min_texts`` sampled texts, or with a log-count ratio within
    ``min_ratio`` of zero, carry no signal and are left out. Null ids or labels
    are ignored.
    """
    usable = labels.select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic")).where(
        F.col("labelled_id").isNotNull() & F.col("toxic").isNotNull())
    share = min(1.0, max_rows / max(1, usable.count()))
    sampled = usable.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    texts = docs.select("doc_id", "text").join(
        F.broadcast(sampled), F.col("doc_id") == F.col("labelled_id")).select("text", "toxic")

    @F.arrow_udf("array<int>")
    def buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        distinct = NgramSets()
        for batch in in_slices(batches):
            yield pa.array([distinct(t.as_py()).astype(np.int32) for t in batch], pa.list_(pa.int32()))

    # One extra entry per text, bucket -1, counts the texts themselves.
    counted = (texts.select("toxic", F.explode(F.array_append(buckets("text"), F.lit(-1))).alias("bucket"))
               .groupBy("bucket").agg(F.sum("toxic").alias("toxic_with"), F.count("*").alias("all_with")).toPandas())
    totals = counted[counted.bucket == -1]
    if totals.empty:
        return fit([], np.zeros(0), np.zeros(1 << BUCKET_BITS))
    counted = counted[(counted.bucket >= 0) & (counted.all_with >= min_texts)]
    ratio = np.zeros(1 << BUCKET_BITS)
    ratio[counted.bucket] = log_count_ratio(counted.toxic_with, counted.all_with,
                                            int(totals.toxic_with.iloc[0]), int(totals.all_with.iloc[0]))
    ratio[np.abs(ratio) < min_ratio] = 0.0
    telling = docs.sparkSession.sparkContext.broadcast(ratio != 0)

    @F.arrow_udf("array<int>")
    def telling_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        distinct = NgramSets()
        for batch in in_slices(batches):
            found = (distinct(t.as_py()) for t in batch)
            yield pa.array([np.sort(b[telling.value[b]]).astype(np.int32) for b in found], pa.list_(pa.int32()))

    rows = texts.select("toxic", telling_buckets("text").alias("buckets")).toArrow().sort_by("toxic")
    return fit([np.asarray(r.values) for r in rows["buckets"]], rows["toxic"].to_numpy(), ratio)


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add the probability (0 to 1) that each whole ``text`` is toxic.

    Null and empty texts get the probability of a text without n-grams. A column
    that already bears the new name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        distinct = NgramSets()
        for batch in in_slices(batches):
            yield pa.array([shared.value.probability(distinct(t.as_py())) for t in batch], pa.float64())

    return docs.withColumn(column, probability("text"))


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that training must not see."""
    return F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)) % folds == fold


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a fifth of the labelled ones is held out of training.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.5)."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = train(docs, labels.where(~held_out(F.col("doc_id"), 5, 0)))
    return with_toxicity(docs, model, "score").select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Keep the documents whose toxicity is below ``threshold``, with their own columns."""
    model = train(docs, labels)
    scored = with_toxicity(docs.select(F.struct("*").alias("document"), "text"), model)
    return scored.where(F.col("toxicity") < threshold).select("document.*")
