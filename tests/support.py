"""Shared test helpers for Spark sessions, DataFrames and assertions."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_session(checkpoint_dir: Path | str, **settings: str) -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(checkpoint_dir))
    )
    spark = builder.config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each Parquet table in ``tables_dir``."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def table(
    spark: SparkSession, schema: str, data: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in data
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    expected = create_duckdb_connection(tables_dir).sql(sql)
    assert df.columns == expected.columns
    assert [_DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in df.dtypes] == [
        str(t) for t in expected.types
    ]
    assert_same_rows([tuple(row) for row in df.collect()], expected.fetchall())


def assert_approx_quantile(
    estimate: float, values: Sequence[float], rank: float = 0.5
) -> None:
    """Assert that the estimate's rank error among ``values`` is at most one percent."""
    assert sum(value < estimate for value in values) <= (rank + 0.01) * len(values)
    assert sum(value > estimate for value in values) <= (1.01 - rank) * len(values)


def assert_approx_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(0.05 * exact, 1) and (estimate == 0) == (
        exact == 0
    )


def count_started_jobs(spark: SparkSession) -> int:
    """Return the number of Spark jobs the application has started."""
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def with_block_bytes(spark: SparkSession, block_bytes: int) -> SparkSession:
    """Create a session that caps input partitions at ``block_bytes``, so even small files can be split."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    return session


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def coalesces_a_shuffle(df: DataFrame) -> bool:
    """Return whether the plan coalesces a multi-partition shuffle, so one task reads its partitions serially."""

    def visit(node, under_coalesce: bool) -> bool:
        if node.nodeName() == "Exchange":
            if under_coalesce and node.numPartitions() > 1:
                return True
            under_coalesce = False
        children, under_coalesce = (
            node.children(),
            under_coalesce or node.nodeName() == "Coalesce",
        )
        return any(
            visit(children.apply(i), under_coalesce) for i in range(children.size())
        )

    plan = df._jdf.queryExecution().executedPlan()
    return visit(
        plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan, False
    )


def get_broadcast_sizes(df: DataFrame) -> list[int]:
    """Return the in-memory size in bytes of each table broadcast when the DataFrame was executed."""

    def visit(node) -> list[int]:
        if node.nodeName() == "BroadcastQueryStage":
            return [int(str(node.getRuntimeStatistics().sizeInBytes()))]
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return visit(node.plan())
        children = node.children()
        return [
            size for i in range(children.size()) for size in visit(children.apply(i))
        ]

    return visit(df._jdf.queryExecution().executedPlan())


def record_calls(monkeypatch: pytest.MonkeyPatch, target, name: str) -> list:
    """Spy on a function without changing its behavior, returning a list that records each call's first argument."""
    calls, original = [], getattr(target, name)

    def spy(first_arg, *args, **kwargs):
        calls.append(first_arg)
        return original(first_arg, *args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key that compares non-float values first, so floating-point error does not change the order."""
    exact_keys = [
        (0, value, "") if isinstance(value, int) else (1, 0, str(value))
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_keys, [value is None for value in row], [repr(value) for value in row]
