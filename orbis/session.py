"""Session settings and storage helpers shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution with skew-join
# splitting, so a hot key (one product, customer or location holding a large
# share of rows) is split across tasks at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state on local disk, so that seen purchase pairs need not fit in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any.

    Looks at the SparkContext checkpoint directory first and then at the
    ``spark.checkpoint.dir`` setting.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir()
    return None


def require_checkpoint_root(spark: SparkSession) -> str:
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "this job keeps state in the shared checkpoint folder; set "
            "spark.checkpoint.dir (or SparkContext.setCheckpointDir) first"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables under the checkpoint root.

    Without a checkpoint root a single-machine session (``local`` master)
    uses a new local scratch folder; any other session must name a shared
    folder, since executors on other machines could not see a local one.
    """
    if not checkpoint_root(spark) and spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix=f"orbis-{name}-")
    return f"{require_checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
