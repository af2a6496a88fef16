"""Per-field statistics from which all metrics, profiles and states are derived.

There are two kinds. *Scalar* statistics for any number of fields share one scan and shuffle one
row per group and task. *Frequency* statistics require value counts; all fields share one
additional scan, with map-side aggregation of hot values before the shuffle. Both produce one
row per group and ``field_name``, with one column per statistic.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from batchgate.functions import log_histogram
from batchgate.functions.parsing import is_fractional, is_integral
from batchgate.functions.sql import literal, quote, quote_identifiers

# Sketch sizes: about 0.3% rank error for quantiles and 0.8% standard error for distinct counts.
QUANTILE_SKETCH_K = 1024
DISTINCT_SKETCH_LG_K = 14

# Data type and aggregate SQL template for each scalar statistic. $value is the operand, $number
# is its value as a double and $mean is the mean of $number. $hash is the operand's hash, used
# because the HLL sketch skips empty strings and supports few input types. Constant values are
# special-cased so that their variance is exactly 0.
SCALAR_STATISTICS = {
    "n_rows": ("bigint", "count(1)"),
    "n_present": ("bigint", "count($value)"),
    "n_boolean": ("bigint", "count_if($value IN ('true', 'false'))"),
    "n_integral": ("bigint", f"count_if({is_integral('$value')})"),
    "n_fractional": ("bigint", f"count_if({is_fractional('$value')})"),
    "n_numbers": ("bigint", "count($number)"),
    "n_negative": ("bigint", "count_if($number < 0)"),
    "min_value": ("double", "min($number)"),
    "max_value": ("double", "max($number)"),
    "max_id": ("bigint", "bigint(max($value))"),
    "mean_value": ("double", "if(min($number) = max($number), min($number), $mean)"),
    "m2": (
        "double",
        "if(min($number) = max($number), 0, var_pop($number) * count($number))",
    ),
    "quantile_sketch": (
        "binary",
        f"kll_sketch_agg_double($number, {QUANTILE_SKETCH_K})",
    ),
    "log_histogram": (
        log_histogram.HISTOGRAM_TYPE,
        log_histogram.build_histogram("$number"),
    ),
    "distinct_sketch": ("binary", f"hll_sketch_agg($hash, {DISTINCT_SKETCH_LG_K})"),
}
FREQUENCY_STATISTICS = frozenset({"n_distinct", "n_once", "n_seen_before"})
TEXT_STATISTICS = frozenset({"n_boolean", "n_integral", "n_fractional"})
NUMBER_STATISTICS = frozenset(
    n for n, (_, sql) in SCALAR_STATISTICS.items() if "$number" in sql
)


class Operand(NamedTuple):
    """A SQL expression to aggregate and the ``field_name`` that labels its statistics.

    ``number`` overrides ``sql`` for numeric statistics, for example to parse strings as numbers.
    """

    name: str
    sql: str
    number: str | None = None

    @classmethod
    def of(cls, field: str | Operand) -> Operand:
        """Create an operand from a column name, or return an existing operand unchanged."""
        return field if isinstance(field, Operand) else cls(field, quote(field))


# Maps each operand to the names of its required statistics.
StatisticsByOperand = Mapping[Operand, Collection[str]]


def get_referenced_statistics(formula: str) -> frozenset[str]:
    """Return the statistics referenced by a SQL formula."""
    return frozenset(re.findall(r"\w+", formula)) & {
        *SCALAR_STATISTICS,
        *FREQUENCY_STATISTICS,
    }


def quantile_formula(rank: float) -> str:
    """Build the SQL for an approximate quantile, which is null if the sketch is empty."""
    estimate = (
        f"kll_sketch_get_quantile_double(quantile_sketch, {literal(float(rank))})"
    )
    return f"if(kll_sketch_get_n_double(quantile_sketch) > 0, {estimate}, NULL)"


# Measures derived from statistics. Ratios are null when the denominator is zero.
FORMULAS = {
    "n_null": "n_rows - n_present",
    "completeness": "try_divide(n_present, n_rows)",
    "non_negative": "try_divide(n_rows - n_negative, n_rows)",
    "uniqueness": "try_divide(n_once, n_present)",
    "minimum": "min_value",
    "maximum": "max_value",
    "mean": "mean_value",
    "stddev": "sqrt(try_divide(m2, n_numbers))",
    "approx_median": quantile_formula(0.5),
    "approx_distinct": "hll_sketch_estimate(distinct_sketch)",
    "n_string": "n_present - n_boolean - n_integral - n_fractional",
    "inferred_type": """CASE WHEN n_boolean IS NULL THEN NULL
        WHEN n_present = 0 THEN 'Unknown'
        WHEN n_boolean = n_present THEN 'Boolean'
        WHEN n_integral = n_present THEN 'Integral'
        WHEN n_integral + n_fractional = n_present THEN 'Fractional'
        ELSE 'String' END""",
}


def get_statistics_for_measures(measures: Iterable[str]) -> frozenset[str]:
    """Return the statistics required by ``measures``, each a statistic name or a ``FORMULAS`` key."""
    return frozenset().union(
        *(get_referenced_statistics(FORMULAS.get(name, name)) for name in measures)
    )


def derive_measures(
    stats_df: DataFrame, measures: Iterable[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` from a statistics table and derive one column per measure."""
    measure_exprs = (f"{FORMULAS.get(name, name)} AS {name}" for name in measures)
    return stats_df.selectExpr(*quote_identifiers(keep_cols), *measure_exprs)


def split_scalar_and_frequency(
    required_stats: StatisticsByOperand,
) -> tuple[dict[Operand, set[str]], list[Operand]]:
    """Return the scalar statistics per operand and the operands that require value counts."""
    scalar_stats = {
        operand: set(names) - FREQUENCY_STATISTICS
        for operand, names in required_stats.items()
    }
    frequency_operands = [
        operand
        for operand in required_stats
        if FREQUENCY_STATISTICS.intersection(required_stats[operand])
    ]
    return scalar_stats, frequency_operands
