"""Intermediate data that must outlive an executor, kept under ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

CHECKPOINT_DIR = "spark.checkpoint.dir"
_checkpoints_to_free: ContextVar[list[str] | None] = ContextVar(
    "checkpoints_to_free", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="batchgate-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_shared_root(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (cleanup_paths := _checkpoints_to_free.get()) is not None:
        cleanup_paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Materialize a small per-batch summary and coalesce it to one partition to avoid further shuffles."""
    return materialize(summary_df).coalesce(1)


@contextmanager
def freeing_checkpoints(spark: SparkSession) -> Iterator[None]:
    """On exit, delete checkpoints created in the block via :func:`materialize` or :func:`new_checkpoint_path`."""
    cleanup_paths: list[str] = []
    token = _checkpoints_to_free.set(cleanup_paths)
    try:
        yield
    finally:
        _checkpoints_to_free.reset(token)
        for path in cleanup_paths:
            _delete_directory(spark, path)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the shared root."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a :func:`new_scratch_path` for a table used as a checkpoint, to be cleaned up with other checkpoints."""
    path = new_scratch_path(spark, prefix)
    if (cleanup_paths := _checkpoints_to_free.get()) is not None:
        cleanup_paths.append(path)
    return path


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a temporary directory path and delete the directory on exit."""
    path = new_scratch_path(spark, prefix)
    try:
        yield path
    finally:
        _delete_directory(spark, path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new path as Parquet and read it back. Unlike a checkpoint, this allows column pruning."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_and_count(df: DataFrame, path: str, condition: str) -> tuple[DataFrame, int]:
    """Run :func:`stage` and also return the number of rows matching a SQL condition, counted during the write."""
    observation = Observation()
    staged_df = stage(
        df.observe(observation, expr(f"count_if({condition}) AS n")), path
    )
    return staged_df, observation.get.get("n", 0)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``, using the filesystem for that path."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the entries directly under ``path``, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _delete_directory(spark: SparkSession, scratch_path: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, scratch_path)
    filesystem.delete(hadoop_path, True)
