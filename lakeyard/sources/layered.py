"""Lasting tables that take changes without being rewritten.

Every load adds a layer to a table: the new rows, or for a table with a key the
new state of the rows that changed. Readers see each key's row in its latest
layer. Layers of similar size are merged as they gather, so a table has few of
them, and a row is written again only as often as the table doubles.

A load's layers become visible together, with one small commit record. Whatever a
failed load has written is never read. One load runs at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeyard.functions import conform
from lakeyard.sources.files import write_parquet_counted
from lakeyard.streaming.sinks import BATCH_COL, read_batches, write_batch

COMMIT_DDL = "table_name string, layer string, place int, n_rows bigint"


@dataclass(frozen=True)
class Table:
    """A table's schema and, where it holds the current state of something, its key."""

    ddl: str
    key: Sequence[str] = ()


@dataclass(frozen=True)
class LayeredTables:
    """One committed version of some tables; version -1 holds nothing yet."""

    spark: SparkSession
    root: str
    tables: Mapping[str, Table]
    version: int
    layers: Mapping[str, tuple[tuple[str, int], ...]]  # folder and rows of each layer, oldest first

    def table(self, name: str) -> DataFrame:
        """The table's rows in this version."""
        return self._rows(name, self.layers.get(name, ()))

    def _rows(self, name: str, layers: Sequence[tuple[str, int]]) -> DataFrame:
        table = self.tables[name]
        if not layers:
            return self.spark.createDataFrame([], table.ddl)
        read = [self.spark.read.schema(table.ddl).parquet(f"{self.root}/{name}/{folder}") for folder, _ in layers]
        if len(read) == 1 or not table.key:
            return reduce(DataFrame.unionByName, read)
        rows = reduce(DataFrame.unionByName, [df.withColumn("_layer", F.lit(i)) for i, df in enumerate(read)])
        latest = rows.groupBy(*table.key).agg(F.max_by(F.struct(*[
            c for c in rows.columns if c not in (*table.key, "_layer")]), "_layer").alias("_row"))
        return conform(latest.select(*table.key, "_row.*"), table.ddl)

    def sql(self, name: str) -> str:
        """A query for the table's rows, for views that outlast the session."""
        table, layers = self.tables[name], self.layers.get(name, ())
        columns = [c.split()[0] for c in table.ddl.split(", ")]
        if not layers:
            empty = ", ".join(f"CAST(NULL AS {c.split(' ', 1)[1]}) AS {c.split()[0]}" for c in table.ddl.split(", "))
            return f"SELECT {empty} WHERE false"
        rows = " UNION ALL ".join(f"SELECT {', '.join(columns)}, {i} AS _layer FROM parquet.`{self.root}/{name}/{folder}`"
                                  for i, (folder, _) in enumerate(layers))
        values = [c for c in columns if c not in table.key]
        if len(layers) == 1 or not table.key:
            return f"SELECT {', '.join(columns)} FROM ({rows})"
        keys = ", ".join(table.key)
        latest = f"SELECT {keys}, max_by(struct({', '.join(values)}), _layer) AS _row FROM ({rows}) GROUP BY {keys}"
        return f"SELECT {', '.join(c if c in table.key else f'_row.{c}' for c in columns)} FROM ({latest})"

    def cleared(self, name: str) -> LayeredTables:
        """The tables with ``name`` emptied; its layers stay in place for earlier versions."""
        return replace(self, layers={**self.layers, name: ()})

    def write(self, name: str, rows: DataFrame) -> LayeredTables:
        """Add a layer. The result reads it at once, other readers after ``commit``."""
        layers = [*self.layers.get(name, ()), self._layer(name, conform(rows, self.tables[name].ddl))]
        if not layers[-1][1]:
            return self
        start, total = len(layers) - 1, layers[-1][1]
        while start and layers[start - 1][1] <= 2 * total:
            start, total = start - 1, total + layers[start - 1][1]
        if start < len(layers) - 1:
            layers[start:] = [self._layer(name, self._rows(name, layers[start:]))]
        return replace(self, layers={**self.layers, name: tuple(layers)})

    def _layer(self, name: str, rows: DataFrame) -> tuple[str, int]:
        folder = uuid.uuid4().hex
        return folder, write_parquet_counted(rows, f"{self.root}/{name}/{folder}", mode="errorifexists")

    def commit(self) -> LayeredTables:
        """Make this version the one that readers open."""
        record = [(name, folder, place, rows) for name, layers in self.layers.items()
                  for place, (folder, rows) in enumerate(layers)]
        write_batch(self.spark.createDataFrame(record, COMMIT_DDL).coalesce(1), f"{self.root}/commits", self.version + 1)
        return replace(self, version=self.version + 1)


def open_tables(spark: SparkSession, root: str, tables: Mapping[str, Table]) -> LayeredTables:
    """The last committed version of the tables kept under ``root``."""
    commits = read_batches(spark, f"{root}/commits", COMMIT_DDL)
    last = commits.agg(F.max(BATCH_COL)).first()[0]
    layers: dict[str, tuple[tuple[str, int], ...]] = {}
    if last is not None:  # a few rows per table
        for row in commits.where(F.col(BATCH_COL) == last).orderBy("table_name", "place").collect():
            layers[row.table_name] = (*layers.get(row.table_name, ()), (row.layer, row.n_rows))
    return LayeredTables(spark, root, tables, -1 if last is None else last, layers)
