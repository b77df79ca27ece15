"""Session settings and the shared working folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in `spark.checkpoint.dir`, which every executor can reach. A
local session without that setting gets a fresh private folder, so tests and
single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: adaptive execution (runtime coalescing, skew-join
# splitting, broadcast of sides measured small), UTC session time and no UI server.
BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def job_session(app: str = "shopledger") -> SparkSession:
    """The session a job was submitted with: its master and settings stay, only the SQL settings jobs rely on are added."""
    builder = SparkSession.builder.appName(app)
    for k, v in BASE_CONF.items():
        if k.startswith("spark.sql."):
            builder = builder.config(k, v)
    return builder.getOrCreate()


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "shopledger",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with the job settings, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or cores)
    conf["spark.driver.memory"] = "8g"
    # Local disks need no .crc side files; skipping them halves the file operations of partitioned writes.
    conf["spark.hadoop.fs.file.impl"] = "org.apache.hadoop.fs.RawLocalFileSystem"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from `spark.checkpoint.dir`. When it is unset on a local master a new
    private folder is created and registered; on a cluster it must be set.
    """
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_CONF, None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopledger-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run's outputs."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
