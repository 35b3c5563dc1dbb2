"""Intermediate tables materialized to shared storage so they survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from instep.sources.files import TemporaryFolder, generate_unique_name

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(
        TemporaryFolder(spark, Path(tempfile.gettempdir()).as_uri()).path
    )
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for a job with no output path."""
    return posixpath.join(get_checkpoint_dir(spark), generate_unique_name(prefix))


def write_table(
    df: DataFrame, path: str, partition_by: str | None = None, compact: bool = False
) -> DataFrame:
    """Write a new Parquet table and read it back. Never overwrites."""
    write_parquet(df, path, partition_by, compact)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None, compact: bool = False
) -> None:
    """Write a new Parquet directory. Rebalance partitioned writes to avoid skew and small files.

    Use ``compact`` for text-heavy tables: it selects zstd unless the session configures a codec.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    if partition_by:
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    else:
        writer = df.write
    writer.parquet(path, compression="zstd" if compact and not codec else None)


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Eagerly compute ``df`` and truncate its lineage so later steps share one immutable copy.

    Uses Parquet rather than ``checkpoint()`` to allow column pruning and give Spark
    accurate size statistics for planning the next join.
    """
    return write_table(df, _new_scratch_path(df.sparkSession), compact=compact)


def materialize_with_max_file_rows(df: DataFrame, max_rows_per_file: int) -> DataFrame:
    """Like :func:`materialize`, but write at most ``max_rows_per_file`` rows to each file."""
    path = _new_scratch_path(df.sparkSession)
    df.write.option("maxRecordsPerFile", max_rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    path = _new_scratch_path(spark)
    with scratch_scope(spark):
        return write_table(compute(), path)


def _new_scratch_path(spark: SparkSession) -> str:
    scratch_dir = _active_scope.get() or TemporaryFolder(
        spark, get_checkpoint_dir(spark)
    )
    return posixpath.join(scratch_dir.path, generate_unique_name("rows"))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this context when it ends, rather than at application exit."""
    scratch_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _active_scope.set(scratch_dir)
    try:
        yield
    finally:
        _active_scope.reset(token)
        scratch_dir.remove()
