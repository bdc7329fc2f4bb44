"""A Merkle tree over a table: one hash stands for all rows, and a short list of
hashes proves that a row belongs to it.

The rows of each group form a binary tree, and the groups' roots another above
them. A tall tree is split at half its height into a top tree and subtrees below
it, and these are split again until each fits a task. A subtree is stored in the
van Emde Boas order: its own top half first, then the subtrees under it, each in
the same order. So a path through it stays within few neighbouring stretches of
memory or disk, whatever their size. Addresses follow from the place in the tree
alone; no pointers are stored.
"""

from __future__ import annotations

from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from lakeyard.llm.numbering import numbered
from lakeyard.operators.joins import match_keys
from lakeyard.session import materialize

TALLEST = 10  # levels above the leaves of a stored subtree: 1,024 leaves at most
DIGEST = 64  # characters of a hash as hexadecimal text


@cache
def addresses(levels: int) -> list[np.ndarray]:
    """Where the nodes of a tree with so many levels are stored, for each level
    from the root (a single node) down to the leaves."""
    if levels == 1:
        return [np.zeros(1, dtype=np.int64)]
    top = levels // 2
    above, below = addresses(top), addresses(levels - top)
    size = (1 << levels - top) - 1
    starts = (1 << top) - 1 + size * np.arange(1 << top)
    return above + [(starts[:, None] + level).ravel() for level in below]


def heights(height: int) -> list[int]:
    """Heights of the subtrees that a tree is stored in, from the leaves up."""
    if height <= TALLEST:
        return [height]
    return heights(height - height // 2) + heights(height // 2)


def subtree(leaves: list[str], height: int) -> bytes:
    """All nodes over up to 2 ** ``height`` leaves, in storage order. Each run of
    two nodes, or of a last single one, has the hash of their text above it."""
    nodes = bytearray(DIGEST * ((2 << height) - 1))
    level = [leaf.encode() for leaf in leaves]
    for depth in range(height, -1, -1):
        for place, node in zip((DIGEST * addresses(height + 1)[depth][:len(level)]).tolist(), level):
            nodes[place:place + DIGEST] = node
        level = [sha256(b"".join(level[i:i + 2])).hexdigest().encode() for i in range(0, len(level), 2)]
    return bytes(nodes)


def siblings(nodes: bytes, count: int) -> list[list[str | None]]:
    """For each of a subtree's ``count`` leaves, the other node of its run on every
    level below the root, from the leaves up; null where a run has one node."""
    height = (len(nodes) // DIGEST + 1).bit_length() - 2
    paths, leaf = [], np.arange(count)
    for depth in range(height, 0, -1):
        other = (leaf >> height - depth) ^ 1
        present = other < -(-count // (1 << height - depth))
        place = (DIGEST * addresses(height + 1)[depth][other]).tolist()
        paths.append([nodes[p:p + DIGEST].decode() if there else None for p, there in zip(place, present.tolist())])
    return [list(path) for path in zip(*paths)] if paths else [[] for _ in range(count)]


@F.arrow_udf(StringType())
def folded(digests: pa.Array, numbers: pa.Array, paths: pa.Array) -> pa.Array:
    """The root that follows from a leaf, its number and its siblings."""
    roots = []
    for digest, number, path in zip(digests.to_pylist(), numbers.to_pylist(), paths.to_pylist()):
        for other in path:
            pair = (digest,) if other is None else (other, digest) if number & 1 else (digest, other)
            digest, number = sha256("".join(pair).encode()).hexdigest(), number >> 1
        roots.append(digest)
    return pa.array(roots, pa.string())


@F.arrow_udf(BinaryType())
def _subtrees(leaves: pa.Array, levels: pa.Array) -> pa.Array:
    return pa.array([subtree(x.as_py(), h.as_py()) for x, h in zip(leaves, levels)], pa.binary())


@F.arrow_udf(ArrayType(ArrayType(StringType())))
def _siblings(nodes: pa.Array, counts: pa.Array) -> pa.Array:
    return pa.array([siblings(x.as_py(), n.as_py()) for x, n in zip(nodes, counts)], pa.list_(pa.list_(pa.string())))


def height_of(size: Column) -> Column:
    """Levels above the leaves of a tree with ``size`` leaves."""
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


def stored_trees(leaves: DataFrame) -> list[tuple[int, DataFrame]]:
    """Build and store the trees over ``leaves``: ``tree`` (any number), ``number``
    (gapless from 0 in the tree), ``size`` (its leaves), ``digest`` and others.

    Returns the stored subtrees, from the leaves up, as pairs of their height and
    a table: tree, size, ``block`` (which of the tree's subtrees of that height),
    ``members`` (its leaves in order, as they were given) and ``nodes``. The
    roots of one table's subtrees are the leaves of the next."""
    tallest = leaves.agg(F.max(height_of(F.col("size")))).first()[0]
    stored, base = [], 0
    for height in heights(tallest or 0):
        others = [c for c in leaves.columns if c not in ("tree", "size", "number")]
        blocks = leaves.groupBy("tree", "size", F.shiftright("number", height).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("number", *others))).alias("members"))
        levels = F.least(F.lit(height), F.greatest(height_of(F.col("size")) - base, F.lit(0)))
        blocks = materialize(blocks.withColumn("nodes", _subtrees("members.digest", levels)), f"nodes-from-level-{base}")
        stored.append((height, blocks))
        leaves = blocks.select("tree", "size", F.col("block").alias("number"), F.substring("nodes", 1, DIGEST).cast("string").alias("digest"))
        base += height
    return stored


def roots(stored: list[tuple[int, DataFrame]]) -> DataFrame:
    """The root ``digest`` of each ``tree``."""
    return stored[-1][1].select("tree", F.substring("nodes", 1, DIGEST).cast("string").alias("digest"))


def proofs(stored: list[tuple[int, DataFrame]], above: DataFrame) -> DataFrame:
    """Every leaf's row with ``path``, its siblings from the leaf up.

    ``above`` gives each tree's own path in a larger tree (``tree``, ``path``) and
    further columns to pass on. Paths go down from subtree to subtree, so only
    one per stored subtree is ever shuffled."""
    passed = [c for c in above.columns if c not in ("tree", "path")]
    above = above.withColumn("block", F.lit(0).cast("long"))
    for _, blocks in reversed(stored):
        inner = blocks.join(above.withColumnRenamed("path", "_above"), ["tree", "block"]).select(
            "tree", *passed, "_above", F.explode(F.arrays_zip("members", _siblings("nodes", F.size("members")).alias("_path"))).alias("_leaf"))
        rows = inner.select("tree", *passed, "_leaf.members.*", F.concat("_leaf._path", "_above").alias("path"))
        above = rows.select("tree", *passed, "path", F.col("number").alias("block"))
    return rows


def manifest(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Hash the written table ``rows`` into one tree per ``group``, and these into one.

    ``rows`` has the leaves' hashes as ``digest`` (64 hexadecimal digits). Leaves
    ascend by ``order``, groups by their value, null first; rows equal in it are
    put in the order of their hashes. Returns the rows with ``subroot``, ``root``,
    ``place`` (whose bits tell, from the lowest, whether a node is the second of
    its run) and ``path`` (the siblings level by level, null where there is none)."""
    kept = [c for c in rows.columns if c not in ("subroot", "root", "place", "path")]
    leaves = numbered(rows.select(F.col(group).alias("_group"), F.col(order).alias("_order"), "digest", F.struct(*kept).alias("_row")),
                      ["_group"], ["_order", "digest"])
    groups = materialize(leaves.groupBy("_group").agg(height_of(F.count("*")).alias("height")), "groups")
    trees = materialize(numbered(groups, [], ["_group"]).withColumnRenamed("number", "tree"), "trees")
    lower = stored_trees(match_keys(leaves.drop("_order"), trees.select("_group", "tree"), ["_group"]).drop("_group"))
    subroots = materialize(roots(lower).join(trees, "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("number"), "size", "digest", "height"), "subroots")
    upper = stored_trees(subroots)
    top = proofs(upper, roots(upper).select("tree", F.col("digest").alias("root"), F.array().cast("array<string>").alias("path")))
    known = proofs(lower, materialize(top.select(
        F.col("number").alias("tree"), "path", "root", F.col("digest").alias("subroot"),
        F.expr("shiftleft(number, height)").alias("above")), "paths-of-trees"))
    return known.select("_row.*", "subroot", "root", (F.col("number") + F.col("above")).alias("place"), "path")


def field(value: Column) -> Column:
    """A value as text that tells where it ends: its UTF-8 length, a colon and
    the value, or a dash for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, as hexadecimal text."""
    return F.sha2(F.concat(*map(field, values)), 256)


def prove_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hash all documents into one root and check each against it.

    For one document in seven (those whose doc_id has a checksum divisible by
    seven), the check is made with a count of characters that is off by one, which
    it must detect; without a count there is nothing to alter. Returns doc_id,
    leaf, subroot, root, proof_sha256 (hash of the path), folded_root and verified."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    altered = [c + 1 if i == 3 else c for i, c in enumerate(columns)]
    chosen = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    hashed = materialize(docs.select("doc_id", "lang", row_digest(*columns).alias("digest"), F.when(
        chosen, row_digest(*altered)).alias("altered")), "leaves")
    return manifest(hashed, "lang", "doc_id").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(F.array_join("path", ""), 256).alias("proof_sha256"),
        folded(F.coalesce("altered", "digest"), "place", "path").alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
