"""Candidate key discovery and duplicate key detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, lit

from batchgate.functions.sql import (
    literal,
    quote,
    quote_identifiers,
    explode_rows,
    struct_of,
)
from batchgate.operators.frequencies import count_distinct_values
from batchgate.operators.lookup import Lookup
from batchgate.operators.profiling import profile
from batchgate.operators.statistics import Operand, derive_measures
from batchgate.operators.summaries import compute_scalar_statistics
from batchgate.runtime.frames import empty_table, union_all

# Prune a candidate only if its sketch estimate is below this fraction of the threshold, a margin
# of over ten standard errors. The remaining candidates are verified with exact counts.
SKETCH_MARGIN = 0.9

_KEY_COLUMNS_SCHEMA = "table_name string, field_name string, n_rows bigint, n_present bigint, n_distinct bigint"
_NEAR_KEYS_SCHEMA = (
    "field_names string, n_fields int, n_rows bigint, n_distinct bigint, is_key boolean"
)


def find_key_columns(tables: Mapping[str, DataFrame], min_share: float) -> DataFrame:
    """Return the columns whose distinct count is at least ``min_share`` of their table's row count."""
    estimates_df = union_all(
        profile(df, ["n_rows", "approx_distinct"]).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name, df in tables.items()
    )
    candidates_df = estimates_df.filter(
        f"n_rows > 0 AND approx_distinct >= {min_share * SKETCH_MARGIN} * n_rows"
    )
    candidates_by_table = (
        candidates_df.groupBy("table_name").agg(collect_list("field_name")).collect()
    )
    exact_counts = [
        count_distinct_values(tables[name], sorted(fields)).withColumn(
            "table_name", lit(name)
        )
        for name, fields in candidates_by_table
    ]
    empty_df = empty_table(estimates_df.sparkSession, _KEY_COLUMNS_SCHEMA)
    counts_df = union_all([empty_df, *exact_counts]).select(empty_df.columns)
    return counts_df.filter(f"try_divide(n_distinct, n_rows) >= {literal(min_share)}")


def find_near_keys(
    df: DataFrame, fields: Sequence[str], min_share: float, max_fields: int
) -> DataFrame:
    """Return the minimal field sets whose cardinality is at least ``min_share`` of the distinct row count.

    Null counts as a value. Sets are searched in order of size, pruning supersets of a near key and
    sets whose cardinality upper bound is too low. Each size takes two scans: one to build a sketch
    per set, and one to count the remaining candidates exactly.
    """
    n_rows = df.select(*quote_identifiers(fields)).distinct().count()
    near_keys: dict[tuple[str, ...], int] = {}
    upper_bounds: dict[tuple[str, ...], float] = {(): 1}
    for size in range(1, max_fields + 1 if n_rows else 0):
        field_sets = [
            s
            for s in combinations(fields, size)
            if not any(set(k) <= set(s) for k in near_keys)
        ]
        for s in field_sets:
            upper_bounds[s] = min(
                upper_bounds[s[:i] + s[i + 1 :]] * upper_bounds.get((s[i],), n_rows)
                for i in range(size)
            )
        estimates = _estimate_combinations(
            df, fields, [s for s in field_sets if upper_bounds[s] / n_rows >= min_share]
        )
        upper_bounds |= {
            s: estimate / SKETCH_MARGIN for s, estimate in estimates.items()
        }
        candidates = [s for s in field_sets if upper_bounds[s] / n_rows >= min_share]
        near_keys |= {
            s: n
            for s, n in _count_combinations(df, candidates).items()
            if n / n_rows >= min_share
        }

    if not near_keys:
        return empty_table(df.sparkSession, _NEAR_KEYS_SCHEMA)
    rows_sql = explode_rows(
        {
            "field_names": literal(",".join(key)),
            "n_fields": str(len(key)),
            "n_rows": literal(n_rows),
            "n_distinct": literal(n_distinct),
            "is_key": literal(n_distinct == n_rows),
        }
        for key, n_distinct in near_keys.items()
    )
    return df.sparkSession.range(0, 1, 1, 1).selectExpr(rows_sql)


def _estimate_combinations(
    df: DataFrame, fields: Sequence[str], field_sets: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], int]:
    if not field_sets:
        return {}
    hashed_df = df.selectExpr(
        *(f"xxhash64({column}) AS {column}" for column in quote_identifiers(fields))
    )
    required_statistics = {
        Operand(str(i), f"xxhash64({', '.join(quote_identifiers(names))})"): [
            "distinct_sketch"
        ]
        for i, names in enumerate(field_sets)
    }
    estimates_df = derive_measures(
        compute_scalar_statistics(hashed_df, required_statistics),
        ["approx_distinct"],
        ["field_name"],
    )
    return {field_sets[int(i)]: estimate for i, estimate in estimates_df.collect()}


def _count_combinations(
    df: DataFrame, field_sets: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], int]:
    if not field_sets:
        return {}
    operands = [
        Operand(
            str(i),
            struct_of(
                {f"c{j}": column for j, column in enumerate(quote_identifiers(names))}
            ),
        )
        for i, names in enumerate(field_sets)
    ]
    counts_df = count_distinct_values(df, operands).select("field_name", "n_distinct")
    return {field_sets[int(i)]: n_distinct for i, n_distinct in counts_df.collect()}


def find_duplicate_keys(
    df: DataFrame, key: str, fields: Sequence[str], batch_column: str
) -> DataFrame:
    """Return one row per duplicated non-null key, with its batch range and row, batch and version counts.

    Only the key column is shuffled for the whole table; full rows are shuffled only for duplicate keys.
    """
    key_counts_df = (
        df.filter(f"{quote(key)} IS NOT NULL")
        .groupBy(quote(key))
        .agg(expr("count(1) AS _n"))
    )
    duplicates_df = Lookup(key_counts_df.filter("_n > 1").drop("_n"), [key]).matching(
        df
    )
    summary_df = duplicates_df.groupBy(quote(key)).agg(
        expr("count(1) AS n_rows"),
        expr(f"count(DISTINCT {quote(batch_column)}) AS n_batches"),
        expr(f"min({quote(batch_column)}) AS first_batch_id"),
        expr(f"max({quote(batch_column)}) AS last_batch_id"),
        expr(
            f"count(DISTINCT struct({', '.join(quote_identifiers(fields))})) AS n_versions"
        ),
    )
    return summary_df.selectExpr("*", "n_rows > n_batches AS within_batch")
