"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardcast.errors import SetupError

_CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_file_system(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, which MLlib also uses to truncate lineage.

    Falls back to a temporary directory only in local mode, where all executors share one disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(_CHECKPOINT_SETTING, None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise SetupError(
                f"Set {_CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="wardcast-"))
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage for jobs with no explicit output location."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, preserving its partitioning and row order."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def new_temp_folder(spark: SparkSession) -> str:
    """Return a unique path on shared storage with the same lifetime as a ``materialize`` result."""
    return _location(spark, _current_scope.get())


class ScratchScope:
    """Owns the scratch tables created in one ``scratch_scope`` block."""

    def __init__(self, spark: SparkSession, enclosing: ScratchScope | None):
        self.folder = _new_app_scoped_folder(spark)
        self._enclosing = enclosing

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in the enclosing scope so that it outlives this one."""
        return _write_scratch_table(df, self._enclosing)


_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[ScratchScope]:
    """Open a scope that deletes the tables ``materialize`` creates within it on exit."""
    scope = ScratchScope(spark, _current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        fs, path = get_file_system(spark, scope.folder)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def releases_scratch(job: Callable) -> Callable:
    """Decorate a job to run in its own scratch scope.

    The job must take the session as its first argument and must not return a DataFrame that
    depends on the scope's scratch tables.
    """

    @functools.wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to avoid recomputation across passes.

    Unlike a cache, the table survives executor loss, and each pass benefits from column pruning.
    It lasts until the innermost ``scratch_scope`` exits or, without one, the application ends.
    """
    return _write_scratch_table(df, _current_scope.get())


def _write_scratch_table(df: DataFrame, scope: ScratchScope | None) -> DataFrame:
    location = _location(df.sparkSession, scope)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def _location(spark: SparkSession, scope: ScratchScope | None) -> str:
    return (
        f"{scope.folder if scope else _new_app_scoped_folder(spark)}/{uuid.uuid4().hex}"
    )


def _new_app_scoped_folder(spark: SparkSession) -> str:
    location = new_output_folder(spark, "scratch")
    fs, path = get_file_system(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location
