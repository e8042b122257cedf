"""Spark session helpers and the shared storage location for written tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs rely on: adaptive execution re-plans joins and shuffle sizes
# at run time (broadcasting a side only once its measured size is small, and
# splitting skewed partitions), and UTC keeps timestamp arithmetic stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The ids that a stream has seen are kept on disk, not in the executors' memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "driftwatch", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder that jobs write their tables, models and checkpoints to.

    It is the cluster's ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``). A session that names none falls back to its
    SQL warehouse folder, the other location a cluster configures for shared tables;
    jobs never pick a machine-local temporary folder themselves.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def storage_path(spark: SparkSession, *parts: str) -> str:
    """A path under :func:`storage_root`."""
    return "/".join([storage_root(spark), "driftwatch", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under :func:`storage_root` for one run of a job."""
    return storage_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the checkpoint folder, its partitions and their rows in order."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(storage_root(df.sparkSession))
    return df.checkpoint()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def files_version(spark: SparkSession, *paths: str) -> str:
    """A key that changes when a file at or below one of ``paths`` is added, removed or replaced.

    Spark lists folders in its tasks, so a table of very many files costs the driver no more than
    a small one. A path that does not exist counts as empty.
    """
    jvm, known = spark.sparkContext._jvm, []
    for path in paths:
        place = jvm.org.apache.hadoop.fs.Path(path)
        fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(place):
            known.append("none")
        elif (status := fs.getFileStatus(place)).isFile():
            known.append(f"{status.getLen()} {status.getModificationTime()}")
        else:
            files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
                     .agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())
            known.append(f"{files[0]} {files[1]}")
    return hashlib.md5("/".join(known).encode()).hexdigest()[:12]


_RUN_KEY = "driftwatch.run.id"


def run_path(spark: SparkSession, *parts: str) -> str:
    """A path inside this session's own run folder under :func:`storage_root`.

    Every session writes into a new run folder, so a job overwrites only what the
    same run wrote before and never a table another run produced.
    """
    try:
        run_id = spark.conf.get(_RUN_KEY)
    except Exception:
        run_id = None
    if not run_id:
        run_id = uuid.uuid4().hex[:16]
        spark.conf.set(_RUN_KEY, run_id)
    return storage_path(spark, f"run-{run_id}", *parts)
