"""Near-duplicate documents by SimHash, compared around anchor points.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit of their lower or of their upper half. The 32-bit halves are covered by a
code: every half lies within one bit of a code word, its anchor. So one
fingerprint's anchor lies within two bits of the other's half, and it is enough
to send each fingerprint to the 17 anchors or fewer within that distance and to
compare it there with the fingerprints that call the anchor their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lakeyard.llm.components import connected_components, spanning_links
from lakeyard.session import materialize

BLOCK = 1 << 16  # shingles whose bits are counted at a time


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[k:] for k in range(shingle))))) or [b" ".join(words)]
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(shingles), BLOCK):
        block = shingles[start:start + BLOCK]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in block), dtype="<u8", count=len(block))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<u8")[0])


@F.arrow_udf(LongType())
def simhash(texts: pa.Array) -> pa.Array:
    """SimHash of each text over 3-word shingles, as a signed 64-bit number."""
    values = np.fromiter((fingerprint(t.as_py()) for t in texts), dtype=np.uint64, count=len(texts))
    return pa.array(values.view(np.int64))


# The syndrome of a half is the exclusive or of the positions of its set bits;
# code words are the halves with syndrome 0. Each mask marks the positions that
# have one of the five position bits set.
SYNDROME = " | ".join(f"shiftleft(bit_count(half & {mask}L) & 1, {k})" for k, mask in enumerate(
    (0xAAAAAAAA, 0xCCCCCCCC, 0xF0F0F0F0, 0xFF00FF00, 0xFFFF0000)))
OWN_ANCHOR = "if(syndrome = 0, half, half ^ shiftleft(1L, syndrome))"
ANCHORS_WITHIN_TWO = """concat(array(half ^ shiftleft(1L, syndrome)), if(syndrome = 0, array(half), transform(
    filter(sequence(0, 31), i -> i < (i ^ syndrome)),
    i -> half ^ shiftleft(1L, i) ^ shiftleft(1L, i ^ syndrome))))"""


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within
    ``max_distance`` bits (3 at most) of each other.

    Dense groups are thinned to links that still connect them."""
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must lie between 0 and 3")
    halves = (fingerprints.select("fingerprint")
              .select("fingerprint", F.explode(F.expr(
                  "array(struct(0 AS side, fingerprint & 4294967295L AS half),"
                  " struct(1 AS side, shiftrightunsigned(fingerprint, 32) AS half))")).alias("part"))
              .select("fingerprint", "part.*").withColumn("syndrome", F.expr(SYNDROME)))
    residents = halves.select(F.col("fingerprint").alias("a"), "side", F.expr(OWN_ANCHOR).alias("anchor"))
    visitors = halves.select(F.col("fingerprint").alias("b"), "side",
                             F.explode(F.expr(ANCHORS_WITHIN_TWO)).alias("anchor"))
    near = residents.join(visitors, ["side", "anchor"]).where(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
    return spanning_links(near)


def near_duplicate_groups(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Add to each row (key, fingerprint) its ``component``: the smallest key
    reachable through links of at most ``max_distance`` differing bits.

    Rows with equal fingerprints are one node, so copies cost nothing. A null
    key never becomes a component unless its whole group has none.
    """
    distinct = materialize(fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first_key")), "fingerprints")
    members = connected_components(fingerprint_links(distinct, max_distance)).select(
        F.col("node").alias("fingerprint"), F.col("component").alias("node"))
    joined = distinct.join(members, "fingerprint", "left").withColumn(
        "node", F.coalesce("node", "fingerprint"))
    least = joined.groupBy("node").agg(F.min("first_key").alias("component"))
    labels = joined.select("fingerprint", "node").join(least, "node").select("fingerprint", "component")
    return fingerprints.join(labels, "fingerprint")


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    hashed = materialize(docs.select(F.col("doc_id").alias("key"), simhash("text").alias("fingerprint")), "simhash")
    return near_duplicate_groups(hashed).select(
        F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each near-duplicate group, with its own columns.

    The rows are written once with a number each, so that repeated and null ids
    do no harm; the row with the smallest number stays."""
    numbered = materialize(docs.select(
        F.monotonically_increasing_id().alias("key"), simhash("text").alias("fingerprint"),
        F.struct("*").alias("document")), "numbered")
    surplus = materialize(near_duplicate_groups(numbered.select("key", "fingerprint")).where(
        F.col("key") != F.col("component")).select("key"), "surplus")
    return numbered.join(surplus, "key", "left_anti").select("document.*")
