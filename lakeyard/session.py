"""Session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library's plans are written for: adaptive execution (runtime
# partition coalescing, skew-join splitting, broadcast conversion), UTC times,
# ANSI arithmetic, and a disk-backed state store for streaming
# de-duplication, whose state grows with the number of distinct keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "lakeyard", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is where lineage is cut and where jobs
    keep their intermediate tables). Only a local-mode session without the
    setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="lakeyard-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    base = checkpoint_root(spark)
    return f"{base}/lakeyard/{job}/{uuid.uuid4().hex}"


def materialize(df, name: str = "step"):
    """Write ``df`` once to a new folder under the shared checkpoint root and
    return it read back.

    The lineage is cut (a lost executor never recomputes the steps before it),
    the input is computed only once (an uncached eager checkpoint computes it
    twice), and no executor memory is held for a cache. ``name`` labels the
    folder."""
    spark = df.sparkSession
    path = f"{run_folder(spark, 'materialized')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
