"""Session helpers: building a session, pinning the time zone and finding a
shared work folder.

Jobs that persist intermediate tables write them below the folder the cluster
names in ``spark.checkpoint.dir``.  That folder must be visible to every
executor (HDFS, object store, shared mount); a machine-local folder would lose
data when an executor is replaced.  Only in local mode, where the driver is the
only machine, do we create a private folder when none is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tripwright",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Trip times are wall-clock values (``TIMESTAMP_NTZ``) and event times are
    UTC instants; any other session zone would shift the instants when they
    are cast or formatted.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if value:
        sc.setCheckpointDir(value)
        return sc.getCheckpointDir()
    return None


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, a private folder is created and registered; on a cluster an
    unset value is an error because a machine-local folder is not safe.
    """
    current = _configured_checkpoint_dir(spark)
    if current:
        return current
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tripwright-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, empty folder below the shared folder for one run of a job."""
    root = shared_dir(spark)
    path = f"{root.rstrip('/')}/work/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can open the path."""
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
