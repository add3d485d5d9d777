"""Spark session settings the library relies on, and the shared checkpoint folder.

All jobs run on the session they are given. ``build_session`` is a convenience for
scripts and tests; it sets the options the library's plans assume: UTC session time,
adaptive query execution with skew-join splitting and partition coalescing, and the
RocksDB state store for streaming state that may outgrow executor memory. A cluster
session should carry the same settings.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every plan in the library is written against.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # streaming state on local disk of each executor, checkpointed as changelogs
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "fieldline", extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, taken from the session's ``spark.checkpoint.dir``.

    When the setting is absent (a bare local session) a folder under the session's
    warehouse directory is used. ``DataFrame.checkpoint`` is pointed at the same folder
    if the context has none yet.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_fieldline_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


# optional setting: where jobs keep their outputs, progress and state (default: the checkpoint folder)
JOBS_DIR_SETTING = "spark.fieldline.jobsDir"


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A sub-folder for one job's outputs, progress and state, on shared storage."""
    base = spark.conf.get(JOBS_DIR_SETTING, None) or checkpoint_root(spark)
    return "/".join([base.rstrip("/"), *parts])


def cut_lineage(df, eager: bool = True):
    """Materialise ``df`` to the shared checkpoint folder, surviving executor loss."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=eager)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local Python code can open the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def root_tag(root: str) -> str:
    """A short stable tag of an input location, naming the job folders derived from it."""
    import hashlib

    return hashlib.sha1(root.encode()).hexdigest()[:12]
