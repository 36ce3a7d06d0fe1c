"""Helpers for Hadoop file system paths and scratch space in the cluster's shared directory."""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the directory shared by all executors."""
    return posixpath.join(
        _get_shared_folder(spark), "rollscore", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, folder_by: Sequence[str] = ()) -> DataFrame:
    """Write an intermediate DataFrame to the shared directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and makes the result cheap to
    count and reuse.
    """
    spark = rows.sparkSession
    scratch_dir = _scratch_folder.get()
    path = (
        posixpath.join(scratch_dir, uuid.uuid4().hex)
        if scratch_dir
        else new_scratch_path(spark, "scratch")
    )
    rows.write.partitionBy(*folder_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store a block's intermediate tables in a new scratch directory, and delete it on exit.

    Lazy results must be written or collected before the block exits.
    """
    scratch_dir = new_scratch_path(spark, "scratch")
    file_system, hadoop_path = get_fs_and_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    token = _scratch_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        file_system.delete(hadoop_path, True)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that processes every new file, regardless of its age.

    By default Spark ignores files more than a week older than the newest one it has seen.
    The reader uses a cloned session, so that the stream's settings do not affect other jobs.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    reader = session.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob."""
    file_system, path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a Hadoop glob."""
    file_system, path = get_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return a location's path within its file system, without scheme or authority."""
    file_system, path = get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toUri().getPath()


def get_fs_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return Hadoop's file system and path objects, for which PySpark has no public wrapper."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollscore-"))
    return sc.getCheckpointDir()
