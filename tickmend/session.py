"""Spark session helpers and the shared scratch storage that jobs use to truncate lineage."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MIN_SPLITTABLE_BYTES = 16 * 2**20

# Directories created by `stage` inside the current `short_lived_stages` block.
_staged_folders: ContextVar[list[str]] = ContextVar("staged_folders")
# Number of active `session_defaults` blocks per (session, config key), across all threads.
_conf_ref_counts: Counter[tuple[str, str]] = Counter()
_defaults_lock = threading.Lock()


def build_session(master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the one passed to `spark-submit` is used."""
    builder = SparkSession.builder.appName("tickmend").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.adaptive.enabled": "true",
            # Ticks compress to a few bytes each, so even input well under a megabyte justifies its own task.
            "spark.sql.files.openCostInBytes": "512k",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **conf,
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_defaults(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Apply the `conf` entries that the session does not set itself, until the last block using them exits."""
    session_id = spark._jsparkSession.sessionUUID()
    with _defaults_lock:
        managed_keys = [
            key
            for key in conf
            if _conf_ref_counts[session_id, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, conf[key])
            _conf_ref_counts[session_id, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in managed_keys:
                _conf_ref_counts[session_id, key] -= 1
                if not _conf_ref_counts[session_id, key]:
                    spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's `spark.checkpoint.dir`, accessible to all executors."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="tickmend-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/tickmend-{label}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists, on any file system that Spark supports."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch all paths from the JVM as a single string, since one Py4J call per entry would be slow.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def stage(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize `rows` to a new staging table and read it back, using the `reader` session if given.

    The table survives executor loss and is deleted when the application exits.
    """
    spark = reader or rows.sparkSession
    staging_dir = make_scratch_path(spark, "stage")
    rows.write.parquet(staging_dir)
    file_system, hadoop_path = resolve_hadoop_path(spark, staging_dir)
    file_system.deleteOnExit(hadoop_path)
    _staged_folders.get([]).append(staging_dir)
    return spark.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged in this block on exit, so that long-running streams do not accumulate them."""
    staging_dirs: list[str] = []
    token = _staged_folders.set(staging_dirs)
    try:
        yield
    finally:
        _staged_folders.reset(token)
        for file_system, hadoop_path in (
            resolve_hadoop_path(spark, staging_dir) for staging_dir in staging_dirs
        ):
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan too small to split so that expensive parsing uses all cores. Larger scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    scanned_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return (
        df.repartition(parallelism)
        if scanned_bytes < parallelism * _MIN_SPLITTABLE_BYTES
        else df
    )


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan of many small files based on total size. Spark would otherwise run a task per few files."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    scanned_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return df.coalesce(max(2 * parallelism, scanned_bytes // _MIN_SPLITTABLE_BYTES))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
