"""Streaming file sources for a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from batchgate.sources.text_blocks import FILE

# By default Spark skips files more than a week older than the newest one, such as a backfill copied in
# with its original timestamp. Raise maxFileAge so that every file is processed.
_ALL_FILES_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": True}


def read_arriving_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str | bool,
) -> DataFrame:
    """Stream the files under ``path`` recursively with the given schema, reading each file once."""
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**_ALL_FILES_OPTIONS, **options)
        .load(path)
    )


def list_arriving_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream the ``uri`` of each file under ``path`` once, recursively, without reading file contents."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return read_arriving_files(spark, path, schema, "binaryFile").selectExpr(
        f"{FILE} AS uri"
    )
