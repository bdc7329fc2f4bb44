"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeyard.session import materialize


def spanning_links(links: DataFrame) -> DataFrame:
    """Thin out links (a, b) within each task, keeping what they connect.

    A task passes a link on only if it joins nodes not yet connected by the
    task's earlier links, so dense groups leave a task with fewer links than nodes.
    """
    def thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def root(node: int) -> int:
            while (above := parent.setdefault(node, node)) != node:
                parent[node] = node = parent[above]
            return node

        for batch in batches:
            kept = []
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                if (x := root(a)) != (y := root(b)):
                    parent[max(x, y)] = min(x, y)
                    kept.append((a, b))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[i] for k in kept], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return links.select("a", "b").mapInArrow(thinned, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """The component (its smallest node) of every node in ``links`` (a, b: long).

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. The
    number of steps grows with the logarithm of the longest chain. Each step is
    written out, so a lost executor repeats one step at most. Links that hold a
    null or join a node to itself are ignored. Returns node, component.
    """
    links = materialize(links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("near").alias("component")).union(
                links.select(F.col("near"), F.col("near")).distinct())
        before = state
        both = links.union(links.select("near", "node"))
        larger = _handed_on(both).where(F.col("near") > F.col("node")).select(
            F.col("near").alias("node"), F.col("least").alias("near"))
        smaller = _handed_on(larger)
        links = materialize(
            smaller.select(F.col("near").alias("node"), F.col("least").alias("near"))
            .union(smaller.select("node", "least")).where(F.col("node") != F.col("near")).distinct(), "links")


def _handed_on(links: DataFrame) -> DataFrame:
    """Each link with the smallest node among its node and that node's neighbours."""
    least = links.groupBy("node").agg(F.min("near").alias("least")).select(
        F.col("node").alias("of"), F.least("node", "least").alias("least"))
    return links.join(least, F.col("node") == F.col("of")).select("node", "near", "least")
