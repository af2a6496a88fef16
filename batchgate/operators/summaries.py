"""Compute statistics for many fields in as few scans as possible."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from string import Template

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, DecimalType, NumericType

from batchgate.functions.sql import array_of, literal, quote_identifiers, struct_of
from batchgate.operators.frequencies import count_distinct_values
from batchgate.operators.statistics import (
    NUMBER_STATISTICS,
    SCALAR_STATISTICS,
    StatisticsByOperand,
    split_scalar_and_frequency,
)
from batchgate.runtime.frames import union_all


def compute_field_statistics(
    df: DataFrame, required_stats: StatisticsByOperand, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the required statistics, using one scan per kind (scalar or frequency) requested."""
    scalar_stats, frequency_operands = split_scalar_and_frequency(required_stats)
    for operand in frequency_operands:
        scalar_stats[operand] -= {"n_rows", "n_present"}
    scalar_stats = {operand: names for operand, names in scalar_stats.items() if names}
    stats_dfs = (
        [compute_scalar_statistics(df, scalar_stats, by)] if scalar_stats else []
    )
    if frequency_operands:
        stats_dfs.append(count_distinct_values(df, frequency_operands, by))
    return combine_statistics(stats_dfs, by)


def compute_scalar_statistics(
    df: DataFrame, required_stats: StatisticsByOperand, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the required scalar statistics for all operands in a single scan."""
    operands_df, aggregate_sql = build_scalar_aggregate(df, required_stats)
    return operands_df.groupBy(*quote_identifiers(by)).agg(
        expr(f"inline({aggregate_sql})")
    )


def build_scalar_aggregate(
    df: DataFrame, required_stats: StatisticsByOperand
) -> tuple[DataFrame, str]:
    """Return ``df`` with operand columns added, and aggregate SQL with one statistics struct per operand."""
    operands_df = df.selectExpr(
        "*",
        *(f"{operand.sql} AS _value{i}" for i, operand in enumerate(required_stats)),
        *(
            f"{operand.number or operand.sql} AS _number{i}"
            for i, operand in enumerate(required_stats)
        ),
    )
    column_types = {field.name: field.dataType for field in operands_df.schema}
    null_defaults = {
        name: f"cast(NULL AS {data_type})"
        for name, (data_type, _) in SCALAR_STATISTICS.items()
        if any(name in names for names in required_stats.values())
    }
    input_exprs, structs = [], []
    for i, (operand, names) in enumerate(required_stats.items()):
        number_type = column_types[f"_number{i}"]
        if NUMBER_STATISTICS.intersection(names):
            if not isinstance(number_type, NumericType):
                raise TypeError(
                    f"{operand.name} is {number_type.simpleString()}, not a number"
                )
            input_exprs.append(f"double(_number{i}) AS _double{i}")
        if "distinct_sketch" in names:
            input_exprs.append(
                f"if(_value{i} IS NULL, NULL, xxhash64(_value{i})) AS _hash{i}"
            )
        structs.append(
            struct_of(
                {"field_name": literal(operand.name)}
                | null_defaults
                | _build_aggregate_exprs(names, i, number_type)
            )
        )
    return operands_df.selectExpr("*", *input_exprs), array_of(structs)


def _build_aggregate_exprs(
    stat_names: Collection[str], i: int, number_type: DataType
) -> dict[str, str]:
    """Build the aggregate SQL for each statistic over the input columns of operand ``i``."""
    # Sum decimals such as money exactly, so that rounding cannot push a mean across a threshold it equals.
    is_exact = isinstance(number_type, DecimalType) and number_type.precision <= 18
    mean_sql = (
        f"double(try_divide(sum(_number{i}), count(_number{i})))"
        if is_exact
        else f"avg(_double{i})"
    )
    substitutions = {
        "value": f"_value{i}",
        "number": f"_double{i}",
        "hash": f"_hash{i}",
        "mean": mean_sql,
    }
    return {
        name: Template(SCALAR_STATISTICS[name][1]).substitute(substitutions)
        for name in stat_names
    }


def combine_statistics(
    stats_dfs: Sequence[DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Combine tables with different statistics of the same data into one row per group and field."""
    return (
        stats_dfs[0]
        if len(stats_dfs) == 1
        else collapse_field_rows(union_all(stats_dfs), by)
    )


def collapse_field_rows(stats_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collapse to one row per group and field, taking any non-null value of each statistic."""
    keys = [*by, "field_name"]
    agg_exprs = [
        expr(f"any_value({c}, TRUE) AS {c}") for c in stats_df.columns if c not in keys
    ]
    return stats_df.groupBy(*quote_identifiers(keys)).agg(*agg_exprs)
