"""Audit of ``year=YYYY`` partitions for rows stored under the wrong year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from batchgate.functions.text import full_match
from batchgate.plans.sales import FIELDS, PATTERNS
from batchgate.sources.csv_files import read_csv_by_position


def audit_years(spark: SparkSession, root_path: str, first_year: int) -> DataFrame:
    """Count the files, rows, dated rows and rows dated in another year for each partition.

    Partitions before ``first_year`` are pruned and never read.
    """
    raw_df = read_csv_by_position(
        spark, root_path, FIELDS, {"year": "int"}, only=f"year >= {first_year:d}"
    )
    sale_year_expr = f"if({full_match('sale_date', PATTERNS['sale_date'])}, int(left(sale_date, 4)), NULL)"
    years_df = raw_df.selectExpr(
        "year AS folder_year", "_file AS file", f"{sale_year_expr} AS dated_year"
    )
    return years_df.groupBy("folder_year").agg(
        expr("count(DISTINCT file) AS n_files"),
        expr("count(1) AS n_rows"),
        expr("count(dated_year) AS n_dated"),
        expr("count_if(dated_year != folder_year) AS n_other_year"),
    )
