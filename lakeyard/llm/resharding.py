"""Even out a table's shards while moving as few bytes as possible.

Every file of the table is an old shard. A minimum-cost flow from the old
shards' sizes to the new shards' capacities tells how many bytes each hands to
each; what stays in place is free. The hand-overs become row ranges of the old
files, so rows move in blocks and only files that lose rows are rewritten.
"""

from __future__ import annotations

from collections import defaultdict
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeyard.session import materialize, run_folder

BLOCK_ROWS = 65_536  # rows whose sizes are summed up for the planning


def least_moves(sizes: list[int], capacities: list[int]) -> list[tuple[int, int, int]]:
    """(old shard, new shard, bytes) transfers that place all bytes at least cost.

    Old shard i and new shard i share a place: bytes that stay there cost
    nothing, all others one each. The capacities must add up to the sizes. As a
    flow, each old shard has a free arc to its own place and one of cost one to a
    hub that leads to every new shard. The cheapest flow fills the free arcs, since
    a byte sent through the hub instead never frees more than itself, and takes the
    surplus through the hub, in any pairing. That takes one pass over the shards."""
    moves = [(i, i, min(size, room)) for i, (size, room) in enumerate(zip(sizes, capacities)) if min(size, room)]
    spare = [max(0, room - (sizes[j] if j < len(sizes) else 0)) for j, room in enumerate(capacities)]
    to = 0
    for i, size in enumerate(sizes):
        left = size - min(size, capacities[i] if i < len(capacities) else 0)
        while left:
            while not spare[to]:
                to += 1
            amount = min(left, spare[to])
            moves.append((i, to, amount))
            left, spare[to] = left - amount, spare[to] - amount
    return moves


def reshard(spark: SparkSession, path: str, shards: int, folder: str) -> DataFrame:
    """Deal the documents of the Parquet table at ``path`` into ``shards`` shards
    of nearly equal size (UTF-8 bytes of ``text`` plus one per row).

    Files that keep all their rows stay as they are; the others are rewritten
    under ``folder``. Returns all rows with their ``shard`` and gapless ``slot``
    in it; columns that already bear these names are replaced. A range ends at
    the row nearest to its planned byte, so a shard misses its size by half a
    document for each range in it at most. Null texts count one byte.
    """
    rows = spark.read.parquet(path)
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    sized = placed.select("_file", "_row", F.floor(F.col("_row") / BLOCK_ROWS).alias("_block"),
                          (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("_size"))
    blocks = sized.groupBy("_file", "_block").agg(
        F.sum("_size").alias("bytes"), F.count("*").alias("rows")).toPandas().sort_values(["_file", "_block"])
    if blocks.empty:
        return rows.select(*kept, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))

    files = blocks.groupby("_file")[["bytes", "rows"]].sum().sort_values("bytes", ascending=False, kind="stable")
    total = int(files.bytes.sum())
    capacities = [total // shards + (i < total % shards) for i in range(shards)]
    moves = least_moves(files.bytes.tolist(), capacities)

    # Where each old file is cut: first in bytes, then in rows.
    blocks["start"] = blocks.groupby("_file").bytes.cumsum() - blocks.bytes
    cuts, reached = [], defaultdict(int)
    for old, new, amount in sorted(moves, key=lambda m: (m[0], m[0] != m[1], m[1])):
        reached[old] += amount
        cuts.append({"_file": files.index[old], "shard": new, "until": reached[old]})
    cuts = pd.merge_asof(pd.DataFrame(cuts).sort_values("until"), blocks.sort_values("start")[["_file", "_block", "start"]],
                         left_on="until", right_on="start", by="_file", allow_exact_matches=False)
    # One row per transfer. Written first, so that Spark knows the size when it plans the joins.
    asked = materialize(spark.createDataFrame(cuts[["_file", "_block", "start", "until"]]), "cuts")
    in_order = Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    reach = F.sum("_size").over(in_order) - F.col("_size") / 2
    inside = (sized.join(asked.select("_file", "_block").distinct(), ["_file", "_block"])
              .withColumn("middle", reach).join(asked, ["_file", "_block"])
              .groupBy("_file", "until").agg(F.count_if(F.col("start") + F.col("middle") <= F.col("until")).alias("inside")).toPandas())
    cuts = cuts.merge(inside, on=["_file", "until"]).sort_values(["_file", "until"])
    cuts["to_row"] = cuts._block * BLOCK_ROWS + cuts.inside
    cuts["from_row"] = cuts.groupby("_file").to_row.shift(fill_value=0)
    own = {name: i for i, name in enumerate(files.index)}
    cuts["moved"] = cuts._file.map(own) != cuts.shard
    cuts = cuts.sort_values(["shard", "moved", "_file"])  # what stays comes first
    cuts["rows"] = cuts.to_row - cuts.from_row
    cuts["first_slot"] = cuts.groupby("shard").rows.cumsum() - cuts.rows

    whole = set(cuts._file) - set(cuts._file[cuts.moved])
    ranges = materialize(spark.createDataFrame(
        cuts[~cuts._file.isin(whole)][["_file", "from_row", "to_row", "shard", "first_slot"]],
        "_range_file string, from_row long, to_row long, _shard int, first_slot long"), "ranges")
    parts = []
    if len(whole) < len(files):
        affected = spark.read.parquet(*map(unquote, sorted(set(files.index) - whole))) if whole else spark.read.parquet(path)
        (affected.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
         .join(ranges, (F.col("_file") == F.col("_range_file"))
               & (F.col("_row") >= F.col("from_row")) & (F.col("_row") < F.col("to_row")))
         .select(*kept, F.col("_shard").alias("shard"), (F.col("first_slot") + F.col("_row") - F.col("from_row")).alias("slot"))
         .write.partitionBy("shard").parquet(folder))
        parts.append(spark.read.parquet(folder).select(*kept, "shard", "slot"))
    if whole:
        places = materialize(spark.createDataFrame([(name, own[name]) for name in sorted(whole)], "_file string, shard int"), "places")
        parts.append(spark.read.parquet(*map(unquote, sorted(whole))).select(
            *kept, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("slot"))
            .join(places, "_file").select(*kept, "shard", "slot"))
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result


def reshard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal the documents into 16 shards of nearly equal bytes.

    Returns doc_id, size, text_crc32, law (what is evened out), shard, slot, and
    grown_shard, which only a law by key would fill."""
    moved = reshard(spark, f"{sf_dir}/documents.parquet", 16, run_folder(spark, "resharded"))
    return moved.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
