"""Session settings and shared-storage helpers.

Every job here is a plain function over DataFrames. The few jobs that must stage
data (streams replayed from tables, cut lineage, labelled outputs) write below the
folder that the cluster names in ``spark.checkpoint.dir``; that folder is shared by
all executors, so a lost executor never takes staged data with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that the jobs rely on. Adaptive execution re-plans joins and splits
# skewed shuffle partitions at run time; RocksDB keeps streaming state off-heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings to a session that is already running."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            # Static settings cannot change on a live session; the defaults still work.
            pass
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    On a cluster it raises when unset: staging to a machine-local folder would lose
    data when an executor goes away, so the caller must name a shared folder first. A
    local-mode session, whose executors all run on this machine, gets a fresh folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root and spark.sparkContext.master.startswith("local"):
        # In local mode the driver's machine is the only one; a fresh folder there is
        # shared by every executor thread.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventlens-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/eventlens/{name}-{uuid.uuid4().hex[:12]}"


def default_parallelism(spark: SparkSession) -> int:
    """Number of shuffle partitions the session plans with."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except Exception:
        return max(1, spark.sparkContext.defaultParallelism)
