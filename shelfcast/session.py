"""Session construction and the shared output folder.

Jobs that write files (forecasts, models, streaming checkpoints) place them under the folder
named by ``spark.checkpoint.dir``, which on a cluster is shared storage that every executor
can reach.  A machine-local folder is only chosen when the session has none, which is the
case in local tests.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings that every job relies on: UTC day boundaries, adaptive execution with skew-join
# splitting and partition coalescing, and Arrow for the grouped pandas fits.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (de-duplication keys, daily aggregates) lives on local disk in RocksDB
    # instead of executor memory, so it can outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "shelfcast",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from the session's ``spark.checkpoint.dir``; when that is unset a fresh local
    folder is created and registered, which only suits single-machine runs.
    """
    conf_value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if conf_value:
        root = conf_value
    else:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
        else:
            root = tempfile.mkdtemp(prefix="shelfcast-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A path below the shared folder; ``fresh`` appends a unique run folder.

    Jobs never overwrite or remove earlier output: every run writes a new folder, so a job
    stopped midway leaves no half-written table under a name a reader would pick up.
    """
    base = "/".join([checkpoint_root(spark), "shelfcast", *parts])
    if fresh:
        base = f"{base}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"       # names sort by time
    return base


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-supported file system."""
    hadoop_path, fs = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def files_version(spark: SparkSession, path: str) -> str:
    """Digest of the names, sizes and change times of all files below ``path``."""
    hadoop_path, fs = _filesystem(spark, path)
    found, files = [], fs.listFiles(hadoop_path, True)
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().getName()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()


def table_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file pattern under which a stream finds a table, stored as a file or a folder."""
    hadoop_path, fs = _filesystem(spark, f"{data_dir}/{name}.parquet")
    if fs.getFileStatus(hadoop_path).isDirectory():
        return f"{data_dir}/{name}.parquet", None
    return data_dir, f"{name}.parquet"


def completed_runs(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> list[str]:
    """Run folders below ``base`` that hold ``marker``, oldest first."""
    hadoop_path, fs = _filesystem(spark, base)
    if not fs.exists(hadoop_path):
        return []
    runs = []
    for status in fs.listStatus(hadoop_path):
        child = status.getPath()
        if status.isDirectory() and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, marker)):
            runs.append(child.toString())
    return sorted(runs)


def write_marker(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> None:
    """Create an empty marker file in ``folder``."""
    jvm = spark.sparkContext._jvm
    hadoop_path, fs = _filesystem(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(hadoop_path, marker), True).close()
