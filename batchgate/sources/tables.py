"""Read and write helpers for Parquet tables and JSON reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from batchgate.runtime.frames import empty_table
from batchgate.runtime.workspace import exists
from batchgate.sources.versioned_table import VersionedTable


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the Parquet file or directory at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist.

    The schema is explicit rather than inferred, so that partition columns keep their types.
    """
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. See also :func:`replace_table`."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str, *partition_by: str) -> None:
    """Append rows to the table at ``path``."""
    df.write.parquet(path, mode="append", partitionBy=list(partition_by))


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df``.

    The write is idempotent, so it is safe to retry. Existing files remain until the new
    ones are complete, so ``df`` may be derived from the table itself.
    """
    writer = df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    )
    writer.parquet(path, mode="overwrite")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Commit ``df`` as the next version of a table with concurrent readers, and read it back.

    A failed write leaves the current version intact, and ``df`` may be derived from that version.
    """
    return VersionedTable(df.sparkSession, path).replace(df)


def read_current_version(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table written by :func:`replace_table`. If a schema is given, a missing table reads as empty."""
    return VersionedTable(spark, path).read(schema)


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the JSON Lines report directory at ``path`` and read it back."""
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)
