"""Directory utilities for the cluster's shared Hadoop-compatible file system."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
LOCAL_WORK_DIR_VARIABLE = "MILLRACE_LOCAL_WORK_DIR"

_temp_work_dirs: ContextVar[list[str]] = ContextVar("temporary_work")


def join_path(base_path: str, *parts: str) -> str:
    """Join path components onto a local path or URI."""
    return "/".join([base_path.rstrip("/"), *parts])


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which is shared by executors and outlives them.

    Uses ``spark.checkpoint.dir`` or the SparkContext's checkpoint directory. If neither is set,
    local mode tries the ``MILLRACE_LOCAL_WORK_DIR`` environment variable. The final fallback is a
    subdirectory of the session's warehouse, which executors also share.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not configured_dir and sc.master.partition("[")[0] == "local":
        configured_dir = os.environ.get(LOCAL_WORK_DIR_VARIABLE)
    return configured_dir or join_path(
        spark.conf.get("spark.sql.warehouse.dir"), "millrace-work"
    )


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique work directory path under `get_shared_root`."""
    path = join_path(get_shared_root(spark), f"{prefix}-{uuid.uuid4().hex}")
    _temp_work_dirs.get([]).append(path)
    return path


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the work directories that this thread created inside the block.

    Any result that still reads from them must be written elsewhere before the block exits.
    """
    created_dirs = []
    token = _temp_work_dirs.set(created_dirs)
    try:
        yield
    finally:
        _temp_work_dirs.reset(token)
        for path in created_dirs:
            file_system, jvm_path = hadoop_path(spark, path)
            file_system.delete(jvm_path, True)


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path; PySpark has no API for them."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Return sorted names of immediate subdirectories, or an empty list if the path is missing."""
    entries = _entries(spark, path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.create(jvm_path).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    file_system, source_path = hadoop_path(spark, source)
    _, target_path = hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"could not move {source} to {target}")


class OwnedDirectories:
    """Tracks the directories written by a job run, which are the only ones it may delete."""

    def __init__(self) -> None:
        self._contents: dict[str, set[str]] = {}

    def add(self, spark: SparkSession, path: str) -> None:
        """Register a newly written directory and snapshot its listing."""
        self._contents[path] = _contents(spark, path)

    def holds(self, spark: SparkSession, path: str) -> bool:
        """Check whether this run wrote the directory and its listing is unchanged."""
        return path in self._contents and self._contents[path] == _contents(spark, path)

    def discard(self, spark: SparkSession, path: str) -> None:
        """Stop tracking the directory, deleting it if this run still owns it (see `holds`)."""
        if self.holds(spark, path):
            file_system, jvm_path = hadoop_path(spark, path)
            file_system.delete(jvm_path, True)
        self._contents.pop(path, None)


def _contents(spark: SparkSession, path: str) -> set[str]:
    return {entry.getPath().getName() for entry in _entries(spark, path)}


def _entries(spark: SparkSession, path: str) -> list:
    file_system, jvm_path = hadoop_path(spark, path)
    return (
        list(file_system.listStatus(jvm_path)) if file_system.exists(jvm_path) else []
    )
