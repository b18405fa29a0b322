"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every gavel job relies on.  Timestamps with a zone are compared as
# instants and wall-clock columns are TIMESTAMP_NTZ, so UTC is only a safe
# default for display.  AQE re-plans joins from runtime sizes (including the
# size-checked broadcast of small sides) and splits skewed partitions, which
# matters because one auction can draw a large share of all bids.  Streams
# skip the extra "no-data" micro-batch Spark runs only to evict dedup state
# early; the state is evicted with the next batch that has data instead.
JOB_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Also where the rows are grouped by the same key afterwards.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "gavel", **conf) -> SparkSession:
    """Create or reuse a session with gavel's settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, job tables and lineage cuts go below it, so every
    executor and a restarted driver see the same files.  When the setting is
    absent on a local master (tests, a laptop) a private temporary folder is
    chosen and recorded in the session; on a cluster the setting is required,
    because a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    root = tempfile.mkdtemp(prefix="gavel-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


_work_dirs: set[str] = set()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing, location below the checkpoint root for one run."""
    path = f"{checkpoint_root(spark)}/gavel/{purpose}-{uuid.uuid4().hex[:12]}"
    _work_dirs.add(path)
    return path


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run got from :func:`new_work_dir`; any other path is an error."""
    _work_dirs.remove(path)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(location, True)
