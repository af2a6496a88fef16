"""Profile every column of a table without per-column configuration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, DataType, NumericType, StringType

from batchgate.functions.parsing import finite_or_null, parse_double
from batchgate.functions.sql import literal, over, quote, quote_identifiers
from batchgate.operators.frequencies import count_values
from batchgate.operators.lookup import Lookup
from batchgate.operators.statistics import (
    FORMULAS,
    NUMBER_STATISTICS,
    SCALAR_STATISTICS,
    TEXT_STATISTICS,
    Operand,
    get_statistics_for_measures,
)
from batchgate.operators.summaries import combine_statistics, compute_field_statistics
from batchgate.runtime.workspace import materialize

MAX_HISTOGRAM_VALUES = 100

NUMERIC_MEASURES = ("minimum", "maximum", "mean", "stddev", "approx_median")
TYPE_MEASURES = (
    "n_null",
    "n_boolean",
    "n_integral",
    "n_fractional",
    "n_string",
    "inferred_type",
)
BASIC_MEASURES = (
    "n_rows",
    "n_present",
    "completeness",
    "inferred_type",
    "n_numbers",
    *NUMERIC_MEASURES,
)


def profile(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    fields: Sequence[str] | None = None,
    read_numbers: bool = False,
) -> DataFrame:
    """Return one row per group and field, with ``data_type`` and one column per measure.

    A measure is a statistic or a formula from :mod:`~batchgate.operators.statistics`, and is null
    for data types it does not apply to. Numeric measures use only finite values. With
    ``read_numbers`` they also cover string fields whose non-null values all parse as numbers.
    """
    field_types = get_field_types(df, by, fields)
    statistics = compute_field_statistics(
        df, get_profile_requirements(field_types, measures, read_numbers), by
    )
    return build_profile(statistics, field_types, measures, by)


def get_field_types(
    df: DataFrame, by: Sequence[str] = (), fields: Sequence[str] | None = None
) -> dict[str, DataType]:
    """Return the data types of ``fields``, defaulting to all columns not in ``by``."""
    schema = df.schema
    names = (
        [name for name in schema.names if name not in by] if fields is None else fields
    )
    return {name: schema[name].dataType for name in names}


def get_profile_requirements(
    field_types: dict[str, DataType],
    measures: Sequence[str],
    read_numbers: bool = False,
) -> dict[Operand, set[str]]:
    """Return the statistics required to profile each field."""
    required_statistics = {}
    for name, data_type in field_types.items():
        column = quote(name)
        statistics = {"n_rows", *get_statistics_for_measures(measures)}
        numeric_sql = (
            finite_or_null(column)
            if data_type.typeName() in ("float", "double")
            else None
        )
        if not isinstance(data_type, StringType):
            statistics -= TEXT_STATISTICS
        if (
            isinstance(data_type, StringType)
            and read_numbers
            and statistics & NUMBER_STATISTICS
        ):
            numeric_sql = parse_double(column)
            statistics |= {"n_present", "n_numbers"}
        elif not isinstance(data_type, NumericType):
            statistics -= NUMBER_STATISTICS
        required_statistics[Operand(name, column, numeric_sql)] = statistics
    return required_statistics


def build_profile(
    statistics: DataFrame,
    field_types: dict[str, DataType],
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Build a profile from the statistics specified by :func:`get_profile_requirements`."""
    missing_statistics = sorted(
        {"n_present", "n_numbers", *get_statistics_for_measures(measures)}
        - set(statistics.columns)
    )
    type_map_entries = ", ".join(
        f"{literal(name)}, {literal(t.simpleString())}"
        for name, t in field_types.items()
    )
    typed_df = statistics.selectExpr(
        "*",
        f"try_element_at(map({type_map_entries}), field_name) AS data_type",
        *(
            f"cast(NULL AS {SCALAR_STATISTICS[name][0]}) AS {name}"
            for name in missing_statistics
        ),
    )
    columns = []
    for name in measures:
        formula = FORMULAS.get(name, name)
        if name in NUMERIC_MEASURES:
            formula = (
                f"if(data_type = 'string' AND n_numbers < n_present, NULL, {formula})"
            )
        columns.append(f"{formula} AS {name}")
    return typed_df.filter("data_type IS NOT NULL").selectExpr(
        *quote_identifiers(by), "field_name", "data_type", *columns
    )


def histograms(
    counts_df: DataFrame, by: Sequence[str] = (), max_values: int = MAX_HISTOGRAM_VALUES
) -> DataFrame:
    """Return value counts and their ``ratio`` for fields with at most ``max_values`` distinct values.

    Nulls get a row but do not count toward the limit. One value over the limit is enough to exclude
    a field, so each task emits no more than that, regardless of the field's cardinality.
    """
    partition_keys = [*by, "field_name"]
    ranked_df = counts_df.selectExpr(
        "*", f"row_number() {over(partition_keys, ['field_value'])} AS _rank"
    )
    truncated_df = ranked_df.filter(f"_rank <= {max_values + 2}").selectExpr(
        *quote_identifiers(counts_df.columns),
        f"n_rows / sum(n_rows) {over(partition_keys)} AS ratio",
        f"count(field_value) {over(partition_keys)} AS _n_values",
    )
    return truncated_df.filter(f"_n_values <= {max_values}").drop("_n_values")


def may_have_histogram(max_values: int = MAX_HISTOGRAM_VALUES) -> str:
    """Return a SQL predicate that excludes fields whose ``approx_distinct`` is over twice the limit.

    That margin is 100 times the sketch's standard error; the remaining fields are counted exactly.
    """
    return f"approx_distinct <= {2 * max_values}"


def find_histograms(
    df: DataFrame,
    estimates_df: DataFrame,
    by: Sequence[str] = (),
    max_values: int = MAX_HISTOGRAM_VALUES,
) -> DataFrame:
    """Compute :func:`histograms`, pruning high-cardinality fields before the shuffle.

    ``estimates_df`` is a profile of ``df`` that includes ``approx_distinct``.
    """
    candidates_df = estimates_df.filter(may_have_histogram(max_values))
    if not by:
        return histograms(
            count_values(df, _get_scalar_fields(df, candidates_df)), by, max_values
        )

    candidate_lookup = Lookup(
        candidates_df.groupBy(*quote_identifiers(by)).agg(
            expr("collect_set(field_name) AS _fields")
        ),
        by,
    )
    fields = _get_scalar_fields(
        df, candidate_lookup.table.selectExpr("explode(_fields) AS field_name")
    )
    field_filters = {
        name: f"array_contains(_fields, {literal(name)})" for name in fields
    }
    return histograms(
        count_values(candidate_lookup.attach(df, "inner"), fields, by, field_filters),
        by,
        max_values,
    )


def _get_scalar_fields(df: DataFrame, candidates_df: DataFrame) -> list[str]:
    """Return the columns of ``df`` listed in ``candidates_df.field_name``, excluding arrays, maps and structs."""
    names = {row[0] for row in candidates_df.select("field_name").distinct().collect()}
    return [
        field.name
        for field in df.schema
        if field.name in names and isinstance(field.dataType, AtomicType)
    ]


def with_histograms(
    profiles_df: DataFrame, histograms_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``histogram`` column to the profiles: an array sorted by value, or null if there is none."""
    histogram_sql = (
        "array_sort(collect_list(struct(field_value, n_rows, ratio))) AS histogram"
    )
    return combine_statistics(
        [
            profiles_df,
            histograms_df.groupBy(*quote_identifiers(by), "field_name").agg(
                expr(histogram_sql)
            ),
        ],
        by,
    )


def full_profile(
    df: DataFrame,
    by: Sequence[str] = (),
    fields: Sequence[str] | None = None,
    measures: Sequence[str] = BASIC_MEASURES,
    read_numbers: bool = True,
) -> DataFrame:
    """Compute measures, approximate distinct counts and histograms in two scans, with no large shuffle."""
    profiles_df = materialize(
        profile(df, [*measures, "approx_distinct"], by, fields, read_numbers)
    )
    return with_histograms(profiles_df, find_histograms(df, profiles_df, by), by)
