"""Helpers for creating DataFrames and aligning their schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batchgate.functions.sql import quote


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = [
        f"cast(NULL AS {f.dataType.simpleString()}) AS {quote(f.name)}" for f in fields
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def create_local_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a local relation from a small set of driver-side rows, so no Spark task is needed to compute it."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def collected(summary_df: DataFrame) -> DataFrame:
    """Collect a small per-batch summary into a local relation on the driver, so filtering it runs no Spark job."""
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema.toNullable()
    )


def union_all(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping ``None`` entries and filling missing columns with null."""
    non_null_dfs = (df for df in dfs if df is not None)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), non_null_dfs)


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Return ``df`` with exactly the columns in ``schema``, filling missing columns with null."""
    empty_df = empty_table(df.sparkSession, schema)
    return union_all([empty_df, df]).select(*map(quote, empty_df.columns))
