"""Outlier-resistant value ranges, computed by iterative sigma clipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType

from batchgate.functions.sql import literal, quote, quote_identifiers
from batchgate.operators.lookup import Lookup
from batchgate.runtime.frames import union_all
from batchgate.runtime.workspace import materialize, scratch_folder, stage

_EXACT_DECIMAL_TYPE = "decimal(38,0)"
# Contribution of a value _x with frequency _n to its group's count, sum and sum of squares.
_SUM_TERMS = {
    "n_kept": "_n",
    "_sum": f"cast(_x AS {_EXACT_DECIMAL_TYPE}) * _n",
    "_squares": f"cast(_x AS {_EXACT_DECIMAL_TYPE}) * _x * _n",
}
# Bounds are widened by their rounding error so that a value exactly on a bound is retained.
_ROUNDING_TOLERANCE = 4e-15


def compute_clipped_ranges(
    df: DataFrame,
    field: str,
    by: Sequence[str],
    num_stddevs: float = 3,
    max_passes: int = 10,
) -> DataFrame:
    """Return the bounds, mean and standard deviation of a decimal field per group after sigma clipping.

    Each pass drops values strictly more than ``num_stddevs`` standard deviations from the mean of
    the remaining values. These always form a contiguous range, so a pass narrows each group's range
    and subtracts the clipped values from the group's sums. The sums are exact, in integer units
    such as cents, so dropped outliers leave no residual rounding error.
    """
    data_type = df.schema[field].dataType
    if not isinstance(data_type, DecimalType) or data_type.precision > 18:
        raise TypeError(f"{field} must be a decimal of at most 18 digits")
    keys = quote_identifiers(by)
    scale_factor = 10**data_type.scale
    values_df = df.selectExpr(
        *keys, f"bigint({quote(field)} * {scale_factor}) AS _x"
    ).filter("_x IS NOT NULL")

    with scratch_folder(df.sparkSession, "clipping") as staging_dir:
        counts_df = stage(
            values_df.groupBy(*keys, "_x").agg(expr("count(1) AS _n")), staging_dir
        )
        sums_df = counts_df.groupBy(*keys).agg(
            *(expr(f"sum({term}) AS {name}") for name, term in _SUM_TERMS.items()),
            *map(expr, ["sum(_n) AS n_values", "min(_x) AS _low", "max(_x) AS _high"]),
            *map(expr, ["TRUE AS _changed", "0 AS n_passes"]),
        )
        group_stats = Lookup(_with_next_range(sums_df, num_stddevs), by)
        for _ in range(max_passes):
            if group_stats.table.filter("_unsettled").isEmpty():
                break
            group_stats = Lookup(
                _with_next_range(
                    _apply_clipping_pass(group_stats, counts_df), num_stddevs
                ),
                by,
            )

        inliers_df = group_stats.attach(counts_df, "inner").filter(
            "_x BETWEEN _low AND _high"
        )
        decimal_value_sql = f"cast(cast(_x AS decimal(19,0)) / {scale_factor} AS {data_type.simpleString()})"
        return materialize(
            inliers_df.groupBy(*keys, "n_values", "n_kept", "n_passes").agg(
                expr(f"min({decimal_value_sql}) AS lower_bound"),
                expr(f"max({decimal_value_sql}) AS upper_bound"),
                expr(f"max(_mean) / {scale_factor} AS mean"),
                expr(f"max(_stddev) / {scale_factor} AS stddev"),
            )
        )


def _apply_clipping_pass(group_stats: Lookup, counts_df: DataFrame) -> DataFrame:
    """Subtract the values outside each group's next range from the group's sums."""
    keys = quote_identifiers(group_stats.on)
    is_clipped = "_unsettled AND _x BETWEEN _low AND _high AND _x NOT BETWEEN _next_low AND _next_high"
    deltas_df = (
        group_stats.attach(counts_df, "inner")
        .filter(is_clipped)
        .selectExpr(
            *keys,
            *(f"-({term}) AS {name}" for name, term in _SUM_TERMS.items()),
            "TRUE AS _changed",
        )
    )
    previous_sums_df = group_stats.table.selectExpr(
        *keys,
        *_SUM_TERMS,
        "n_values",
        "n_passes",
        "_next_low AS _low",
        "_next_high AS _high",
        "FALSE AS _changed",
    )
    return (
        union_all([previous_sums_df, deltas_df])
        .groupBy(*keys)
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in _SUM_TERMS),
            *(
                expr(f"max({name}) AS {name}")
                for name in ("n_values", "_low", "_high", "_changed")
            ),
            expr("max(n_passes) + int(max(_changed)) AS n_passes"),
        )
    )


def _with_next_range(sums_df: DataFrame, num_stddevs: float) -> DataFrame:
    """Add each group's mean, standard deviation and bounds for the next clipping pass."""
    # Centre the sums on an integer near the mean to avoid losing precision in the cast to double.
    centre = "(_sum DIV n_kept)"
    remainder = f"(_sum - {centre} * cast(n_kept AS {_EXACT_DECIMAL_TYPE}))"
    moments_df = sums_df.selectExpr(
        "*",
        f"{centre} + double({remainder}) / n_kept AS _mean",
        f"sqrt(double(_squares - {centre} * (_sum + {remainder})) / n_kept - pow(double({remainder}) / n_kept, 2)) AS _stddev",
    )
    margin = f"({literal(float(num_stddevs))} * _stddev + {_ROUNDING_TOLERANCE} * (abs(_mean) + _stddev))"
    low = f"greatest(_low, ceil(_mean - {margin}))"
    high = f"least(_high, floor(_mean + {margin}))"
    return moments_df.selectExpr(
        "*",
        f"{low} AS _next_low",
        f"{high} AS _next_high",
        f"_changed AND ({low} > _low OR {high} < _high) AS _unsettled",
    )
