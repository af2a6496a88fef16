"""Basic jobs that convert CSV to Parquet without validating or transforming values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from batchgate.functions.csv import strip_carriage_return
from batchgate.functions.sql import quote, quote_identifiers
from batchgate.operators.csv_lines import extract_leading_fields
from batchgate.plans.sales import SALES_CONTRACT
from batchgate.sources.csv_files import read_csv, read_csv_by_position
from batchgate.sources.csv_scan import scan_csv
from batchgate.sources.tables import overwrite_table
from batchgate.sources.text_blocks import read_text, with_blocks


def convert_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    metrics_path: str | None = None,
    columns: Sequence[str] | None = tuple(SALES_CONTRACT.headers),
) -> DataFrame:
    """Overwrite the output with the input rows as strings and return the written table.

    Fields are mapped to ``columns`` by position, so files with header drift can still be
    converted. With ``columns=None``, column names come from the files' shared header.
    No metrics are computed; ``metrics_path`` is accepted so that all jobs take the same paths.
    """
    if columns is None:
        return overwrite_table(read_csv(spark, input_path), output_path)
    return overwrite_table(
        read_csv_by_position(spark, input_path, columns).select(
            *quote_identifiers(columns)
        ),
        output_path,
    )


def trace_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    columns: Sequence[str] = tuple(SALES_CONTRACT.headers),
) -> DataFrame:
    """Convert CSV like :func:`convert_job`, allowing multiline quoted values and adding lineage columns.

    Each record gets its file's ``key=value`` partition values and ``uri``, its starting ``byte_offset`` and its
    ``first_line``. Each file's first record and any blank records are skipped. Files of any size are read in blocks.
    """
    with scan_csv(with_blocks(read_text(spark, input_path)), multi_line=True) as scan:
        lineage_cols = {name: name for name in ("uri", "byte_offset", "first_line")}
        partition_cols = {name: f"file.{quote(name)}" for name in scan.folders}
        records_df = scan.records.filter("filled AND first_line > 1")
        return overwrite_table(
            extract_leading_fields(
                records_df,
                strip_carriage_return("value"),
                columns,
                partition_cols | lineage_cols,
            ),
            output_path,
        )
