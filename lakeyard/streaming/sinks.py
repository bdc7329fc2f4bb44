"""Replay-safe sinks for Structured Streaming micro-batches.

``foreachBatch`` delivers each micro-batch at least once: after a failure the
last batch may run again with the same id and the same rows. These sinks
write each batch to a folder named by its id, replacing whatever a previous
attempt left there, so a replay changes nothing. Readers fold the batches into
the current table. A stream that starts anew, with another checkpoint, numbers its
batches after all that are there, so it never replaces another stream's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH_COL = "batch"


def batch_path(root: str, batch_id: int) -> str:
    """The folder holding micro-batch ``batch_id`` under ``root``."""
    return f"{root.rstrip('/')}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder (replacing an earlier
    attempt of the same batch)."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def batch_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps every batch's rows under ``root``."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, root, batch_id)
    return write


def read_batches(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """All batches written under ``root`` with their ``batch`` id (empty when
    none was written yet)."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    full = StructType(list(schema.fields)).add(BATCH_COL, "long")
    try:
        return spark.read.schema(full).parquet(root)
    except Exception as err:  # a stream that has not written yet leaves no folder
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], full)


def latest_per_key(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row from the latest batch (rows an update-mode aggregation
    emitted carry the full current value, so the latest one is current)."""
    values = [c for c in batches.columns if c not in keys and c != BATCH_COL]
    win = F.max_by(F.struct(*values), F.col(BATCH_COL))
    return batches.groupBy(*keys).agg(win.alias("_w")).select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def first_batch(spark: SparkSession, checkpoint: str, outputs: Sequence[str]) -> int:
    """The number of a stream's batch 0 among all batches under ``outputs``.

    A new checkpoint starts after the largest number there and remembers it."""
    kept = f"{checkpoint}/first_batch"
    known = read_batches(spark, kept, "first bigint").agg(F.max("first")).first()[0]
    if known is None:
        last = [read_batches(spark, root, StructType()).agg(F.max(BATCH_COL)).first()[0] for root in outputs]
        known = max((n + 1 for n in last if n is not None), default=0)
        write_batch(spark.createDataFrame([(known,)], "first bigint"), kept, 0)
    return known


def run_available(query_builder, checkpoint: str, sink: Callable[[DataFrame, int], None],
                  outputs: Sequence[str], output_mode: str = "append", name: str | None = None) -> None:
    """Run a stream over everything available now, in bounded micro-batches,
    then stop. Progress is kept in ``checkpoint``, so the next run resumes
    where this one stopped. ``outputs`` are the folders that ``sink`` writes to."""
    first = first_batch(query_builder.sparkSession, checkpoint, outputs)
    writer = (query_builder.writeStream.outputMode(output_mode)
                           .option("checkpointLocation", checkpoint)
                           .foreachBatch(lambda batch, number: sink(batch, first + number))
                           .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    q: StreamingQuery = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
