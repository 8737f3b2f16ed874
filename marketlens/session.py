"""Session settings the jobs rely on and the shared work folder.

Every job parses JSON with "last repeated key wins" semantics and does its
time arithmetic in UTC, so both settings are applied by :func:`configure`.
Intermediate tables, streaming checkpoints and side outputs live below the
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC session time and last-wins duplicate JSON keys.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app: str = "marketlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and the job settings."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Streaming dedup state lives off-heap in RocksDB, not in executor memory.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               # A micro-batch then saves the records it added, not the whole state.
               .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). Only a local-mode session without one gets a fresh temporary
    folder; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="marketlens-")
        spark.sparkContext.setCheckpointDir(local)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system."""
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on the cluster file system."""
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def total_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the given files (or folders) on the cluster file system."""
    total = 0
    for path in paths:
        fs, jpath = _fs_path(spark, path)
        total += int(fs.getContentSummary(jpath).getLength())
    return total


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote earlier in the same run (callers track that)."""
    fs, jpath = _fs_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder on the cluster file system."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


__all__ = ["REQUIRED_CONF", "configure", "build_session", "work_dir", "run_dir",
           "exists", "is_dir", "list_dirs", "remove_own_folder", "total_bytes"]
