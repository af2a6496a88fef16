"""Exact value counts and the frequency statistics derived from them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import DataType, StringType, StructType

from batchgate.functions.sql import (
    array_of,
    literal,
    quote,
    quote_identifiers,
    explode_rows,
    struct_of,
)
from batchgate.operators.statistics import Operand

# Longer strings are grouped by their SHA-256 digest when the original values are not needed.
_MAX_KEY_BYTES = 64


def count_values(
    df: DataFrame,
    fields: Iterable[str | Operand],
    group_by: Sequence[str] = (),
    filters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the exact count, ``n_rows``, of each ``field_value``, with values cast to string.

    Nulls get their own row, so every group and field appears. ``filters`` optionally maps field
    names to SQL predicates that restrict which rows are counted for that field.
    """
    operands = [Operand.of(field) for field in fields]
    if not operands:
        return count_values(df.limit(0), [Operand("", "''")], group_by)
    structs = []
    for operand, schema_field in zip(
        operands, df.selectExpr(*(operand.sql for operand in operands)).schema
    ):
        struct_expr = struct_of(
            {
                "field_name": literal(operand.name),
                "field_value": _cast_to_string(operand.sql, schema_field.dataType),
            }
        )
        structs.append(
            f"if({filters[operand.name]}, {struct_expr}, NULL)"
            if operand.name in (filters or {})
            else struct_expr
        )
    unpivoted_df = df.selectExpr(
        *quote_identifiers(group_by), f"inline({array_of(structs)})"
    )
    grouped = unpivoted_df.filter("field_name IS NOT NULL").groupBy(
        *quote_identifiers(group_by), "field_name", "field_value"
    )
    return grouped.agg(expr("count(1) AS n_rows"))


def _cast_to_string(sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields_expr = array_of(
            _cast_to_string(f"({sql}).{quote(field.name)}", field.dataType)
            for field in data_type
        )
        return f"if({sql} IS NULL, NULL, to_json({fields_expr}))"
    if data_type.typeName() in ("float", "double"):
        return f"string(if({sql} = 0, abs({sql}), {sql}))"
    return f"string({sql})"


def compute_frequency_statistics(
    counts: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``n_present``, ``n_distinct`` and ``n_once`` from value counts.

    Merged counts also produce ``n_shared``, the number of values found in more than one batch.
    """
    return _aggregate_counts(
        counts.selectExpr("*", "field_value IS NOT NULL AS _present"), group_by
    )


def _aggregate_counts(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    agg_exprs = [
        "sum(n_rows) AS n_rows",
        "sum(if(_present, n_rows, 0)) AS n_present",
        "count_if(_present) AS n_distinct",
        "count_if(_present AND n_rows = 1) AS n_once",
    ]
    if "n_batches" in counts.columns:
        agg_exprs.append("count_if(_present AND n_batches > 1) AS n_shared")
    return counts.groupBy(*quote_identifiers(group_by), "field_name").agg(
        *map(expr, agg_exprs)
    )


def count_keys(
    df: DataFrame, operands: Sequence[Operand], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact count, ``n_rows``, of each value in a table or stream, identified by a compact key.

    The key consists of all other output columns: ``group_by``, ``field_name``, ``_present`` (false for nulls) and
    the slot columns. Values keep their types instead of being cast to string, and fields of the same type share
    a slot column. Long strings are hashed before the shuffle.
    """
    values_df = df.selectExpr(
        *quote_identifiers(group_by),
        *(f"{operand.sql} AS _value{i}" for i, operand in enumerate(operands)),
    )
    types = [field.dataType for field in values_df.schema.fields[len(group_by) :]]
    slot_cols = [f"_slot{types.index(data_type)}" for data_type in types]
    typed_nulls = {
        slot: f"if(FALSE, _value{i}, NULL)" for i, slot in enumerate(slot_cols)
    }
    unpivot_expr = explode_rows(
        {
            "_field": str(i),
            "_present": f"_value{i} IS NOT NULL",
            **typed_nulls,
            slot: _compact_key_sql(f"_value{i}", types[i]),
        }
        for i, slot in enumerate(slot_cols)
    )
    keyed_df = values_df.selectExpr(*quote_identifiers(group_by), unpivot_expr)
    counts = keyed_df.groupBy(*quote_identifiers(keyed_df.columns)).agg(
        expr("count(1) AS n_rows")
    )
    field_name_expr = f"{_operand_names_sql(operands)}[_field] AS field_name"
    return counts.selectExpr(
        *quote_identifiers(group_by),
        field_name_expr,
        "_present",
        *typed_nulls,
        "n_rows",
    )


def count_distinct_values(
    df: DataFrame, fields: Iterable[str | Operand], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the same result as :func:`compute_frequency_statistics` when the values themselves are not needed."""
    operands = [Operand.of(field) for field in fields]
    counts = count_keys(df, operands, group_by).select(
        *quote_identifiers(group_by), "field_name", "_present", "n_rows"
    )
    if not group_by:
        # Match global aggregate semantics: return a row per field even when the input is empty.
        zero_count_exprs = [
            f"explode({_operand_names_sql(operands)}) AS field_name",
            "FALSE AS _present",
            "0L AS n_rows",
        ]
        counts = counts.unionByName(
            df.sparkSession.range(0, 1, 1, 1).selectExpr(*zero_count_exprs)
        )
    return _aggregate_counts(counts, group_by)


def find_duplicate_value_keys(
    df: DataFrame, operands: Sequence[Operand], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``field_name``, ``value_key`` and ``n_rows`` for non-null values duplicated within a group."""
    counts = count_keys(df, operands, group_by).filter("_present AND n_rows > 1")
    slot_cols = counts.drop(*group_by, "field_name", "_present", "n_rows").columns
    return counts.select(
        *quote_identifiers(group_by),
        "field_name",
        struct(*slot_cols).alias("value_key"),
        "n_rows",
    )


def _operand_names_sql(operands: Sequence[Operand]) -> str:
    return array_of(literal(operand.name) for operand in operands)


def _compact_key_sql(value: str, data_type: DataType) -> str:
    if not isinstance(data_type, StringType):
        return value
    # The prefixed digest is one byte longer than the longest unhashed string, so the two cannot collide.
    digest = f"concat('#', sha2({value}, 256))"
    return f"if(octet_length({value}) > {_MAX_KEY_BYTES}, {digest}, {value})"
