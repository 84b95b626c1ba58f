"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from real
# sizes (broadcasting only what turns out small), splits skewed partitions and
# coalesces tiny ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName("hackney")
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings["spark.driver.memory"] = "8g"
    settings.update({k: str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.adaptive.enabled", "spark.sql.session.timeZone",
                "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, settings[key])
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only where none is set.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as
    is.  Only a local-mode session without the setting gets a fresh folder of
    its own, since there every task runs on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name shared storage on a cluster")
    path = tempfile.mkdtemp(prefix="hackney-ckpt-")
    sc.setCheckpointDir(path)
    return path


def _strip_uuid_leaf(path: str) -> str:
    # SparkContext appends a per-application uuid folder to the configured dir.
    head, leaf = os.path.split(path.rstrip("/"))
    try:
        uuid.UUID(leaf)
        return head
    except ValueError:
        return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, under the shared checkpoint storage.

    Jobs that materialise tables or snapshots write below it, so their output
    survives the loss of any executor and is visible to every node.
    """
    base = _strip_uuid_leaf(ensure_checkpoint_dir(spark))
    return f"{base.rstrip('/')}/hackney-work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str = "stage"):
    """Write ``df`` as a table in fresh shared storage and read it back.

    Like a checkpoint this cuts lineage and survives executor loss, and the
    re-read table's size estimate comes from its files, so repeated joins of
    an iteratively rebuilt frame do not compound the planner's estimates."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
