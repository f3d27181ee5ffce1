"""Session helpers: a sensibly configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

#: Settings every eventlens job relies on: UTC session time (windows are
#: epoch-aligned in UTC), adaptive execution for runtime coalescing and
#: skew-join splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of shuffle partitions after adaptive coalescing/splitting.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (windows x keys, per-key buffers) lives off the JVM heap
    # in RocksDB, with incremental changelog checkpoints.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, app_name: str = "eventlens", conf: dict | None = None
) -> SparkSession:
    """Create (or reuse) a SparkSession with the eventlens defaults.

    ``conf`` holds extra Spark settings, which override the defaults.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all windows are UTC epoch-aligned."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. A local session that names none gets
    a fresh local folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if sc.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventlens-"))
        d = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can reason about a local path."""
    return path[5:] if path.startswith("file:") else path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system (works on any store)."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of the session.

    Operators that run Python on executors (``mapInPandas``, stateful stream
    functions) refer to code in this package. On a cluster where the package
    is installed this is a no-op; otherwise the package is zipped once on
    the driver and shipped with ``addPyFile``.
    """
    if spark.conf.get("spark.eventlens.shipped", "false") == "true":
        return
    here = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(here)
    target = os.path.join(tempfile.mkdtemp(prefix="eventlens-pkg-"), "eventlens.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(here):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(target)
    spark.conf.set("spark.eventlens.shipped", "true")


__all__ = [
    "ship_package",
    "DEFAULT_CONF",
    "build_session",
    "ensure_utc",
    "shared_dir",
    "run_dir",
    "path_exists",
    "is_local",
    "local_path",
]
