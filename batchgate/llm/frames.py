"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batchgate.functions.sql import quote
from batchgate.llm.arrays import flatten, iter_row_slices
from batchgate.llm.joins import unbounded_side
from batchgate.runtime.workspace import new_checkpoint_path, scratch_folder

SLICE_BYTES = 4 << 20
_ROWS_PER_CHUNK = 256
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Sequence[pa.Array | np.ndarray | list]
Batches = Iterator[pa.RecordBatch]
CheckpointFn = Callable[[DataFrame], DataFrame]


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return col(quote(name))


def utf8_bytes(name: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return coalesce(column(name).cast("binary"), lit(b""))


def let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that evaluates ``value`` once and binds it to ``name`` within ``body``.

    A column alias is not enough: the optimizer may inline it into a lambda and re-evaluate it per element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand the struct's fields into top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def pack_columns(
    docs: DataFrame, *exposed_cols: str, text_col: str = "text"
) -> DataFrame:
    """Select ``text`` and ``exposed_cols``, packing the rest into a ``_row`` struct so operators cannot overwrite them."""
    row_fields = (
        lit(None).cast("string").alias(name) if name == text_col else column(name)
        for name in docs.columns
    )
    return docs.select(
        F.struct(*row_fields).alias("_row"),
        column(text_col).alias("text"),
        *map(column, exposed_cols),
    )


def unpack_columns(
    docs: DataFrame, *, text_col: str = "text", **overrides: Column
) -> DataFrame:
    """Reverse ``pack_columns``, using the current ``text`` and applying ``overrides`` to existing columns only."""
    overrides = {text_col: col("text"), **overrides}
    names = docs.schema["_row"].dataType.names
    return docs.select(
        *(overrides.get(name, col("_row")[name]).alias(name) for name in names)
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert the columns to an Arrow record batch with the given schema."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def apply_arrow_udf(
    kernel: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to the inputs as Arrow arrays and return a struct column with one value per row.

    The first input must be binary and non-null. It is passed in slices of ``slice_bytes`` to
    bound the kernel's memory usage.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in iter_row_slices(flatten(arrays[0])[1], slice_bytes):
                yield to_record_batch(
                    kernel(*(array[row_slice] for array in arrays)), arrow_schema
                ).to_struct_array()

    # Mark as nondeterministic so that filters on the result are not pushed down, which would run the kernel twice.
    kernel_udf = arrow_udf(evaluate, schema).asNondeterministic()
    return kernel_udf(
        F.struct(*(value.alias(f"input_{i}") for i, value in enumerate(inputs)))
    )


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition and return its output as a DataFrame."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield each row as a dictionary, converting in small chunks to limit memory usage."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield from batch[start : start + _ROWS_PER_CHUNK].to_pylist()


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Return the key columns ``doc_id`` and ``variant``, a text hash that disambiguates duplicate ids."""
    return [
        column(id_col).cast("long").alias("doc_id"),
        F.hash(column(text_col)).alias("variant"),
    ]


def attach(
    docs: DataFrame,
    results: DataFrame,
    value_col: str,
    id_col: str,
    text_col: str,
    prepare_join: CheckpointFn = unbounded_side,
) -> tuple[DataFrame, str]:
    """Left join ``value_col`` from ``results``, which must have at most one row per ``document_key``, onto ``docs``.

    Returns the joined DataFrame and the name of the new column, chosen to avoid collisions with ``docs``.
    The column is null for unmatched documents. ``prepare_join`` is applied to ``results`` before the join.
    """
    aliases = [
        unique_column_name(docs, f"_{name}")
        for name in ("doc_id", "variant", value_col)
    ]
    right_df = prepare_join(
        results.select("doc_id", "variant", value_col).toDF(*aliases)
    )
    doc_id, variant = document_key(id_col, text_col)
    joined = docs.join(
        right_df,
        doc_id.eqNullSafe(col(aliases[0])) & (variant == col(aliases[1])),
        "left",
    )
    return joined.drop(*aliases[:2]), aliases[2]


def checkpoint_table(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` into a table under ``spark.checkpoint.dir``, which stays for lazy results to read.

    Inside :func:`~batchgate.runtime.workspace.freeing_checkpoints` it stays until that block ends.
    """
    return write_table(df, new_checkpoint_path(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[CheckpointFn]:
    """Yield a function like ``checkpoint_table`` whose tables are deleted when the context exits."""
    with scratch_folder(spark, purpose) as folder:
        yield lambda df: write_table(df, f"{folder}/{uuid.uuid4().hex}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new path and read it back. The table survives executor loss, so shuffle files are deleted eagerly."""
    _with_shuffle_cleanup(df).write.option("parquet.block.size", 16 << 20).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Rebind the plan to a cloned session with shuffle file cleanup enabled, since that setting is session-wide.

    The clone inherits the caller's other settings and shares its cached tables and Python workers.
    """
    spark = df.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set(_SHUFFLE_CLEANUP, "true")
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            cloned_session, df._jdf.logicalPlan()
        ),
        spark,
    )
