"""Impute a missing count from quantities that are proportional to it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from batchgate.functions.sql import literal, quote, quote_identifiers, explode_rows
from batchgate.operators.lookup import Lookup

# Two estimates agree if the ratio of the larger to the smaller does not exceed this value.
_AGREEMENT_RATIO = 1.5


def predict_count(
    training: DataFrame,
    rows: DataFrame,
    count: str,
    key: str,
    quantity: str,
    cross_check: str,
    unit_factors: Sequence[float] = (),
) -> DataFrame:
    """Return ``rows`` with a non-null integer ``predicted`` column, which defaults to 1.

    The model is the most common ``quantity`` and ``cross_check`` per unit for each key, such as
    litres and price per bottle. The count is derived from the quantity. If the cross-check shows
    a unit mismatch, in the input or the training data, the matching factor in ``unit_factors``
    corrects it. Unseen keys fall back to the most common unit size for the row's quantity, then
    to the global unit sizes.
    """
    sizes_by_key = _fit_unit_sizes(
        training, count, [key], {"_size": quantity, "_check_size": cross_check}
    )
    sizes_by_quantity = _fit_unit_sizes(
        training, count, [quantity], {"_likely_size": quantity}
    )
    global_sizes = _fit_unit_sizes(
        training, count, [], {"size": quantity, "check_size": cross_check}
    ).first()
    enriched_df = Lookup(sizes_by_quantity, [quantity]).attach(
        Lookup(sizes_by_key, [key]).attach(rows)
    )

    quantity_sql = f"double({quote(quantity)})"
    check_sql = f"double({quote(cross_check)})"
    estimates_df = enriched_df.selectExpr(
        *quote_identifiers(rows.columns),
        f"{quantity_sql} / coalesce(_size, _likely_size, {literal(global_sizes.size)}) AS _estimate",
        f"{check_sql} / _check_size AS _second_opinion",
        f"{check_sql} / {literal(global_sizes.check_size)} AS _guess",
    )
    factors = [
        literal(f)
        for f in (1.0, *unit_factors, *(1 / factor for factor in unit_factors))
    ]
    validated_estimates = (
        f"if(try_divide(_estimate * {factor}, _second_opinion) BETWEEN {1 / _AGREEMENT_RATIO} AND {_AGREEMENT_RATIO}, "
        f"_estimate * {factor}, NULL)"
        for factor in factors
    )
    best_estimate = f"coalesce({', '.join(validated_estimates)}, _estimate, _second_opinion, _guess)"
    return estimates_df.selectExpr(
        *quote_identifiers(rows.columns),
        f"coalesce(try_cast(rint({best_estimate}) AS int), 1) AS predicted",
    )


def _fit_unit_sizes(
    training: DataFrame,
    count: str,
    by: Sequence[str],
    amount_columns: Mapping[str, str],
) -> DataFrame:
    """Return the mode of each amount column's per-unit value in each group. It is never 0.

    Per-unit values are binned to two decimal places, so outliers and discounts do not affect the mode.
    Rows in the modal bin are then pooled to recover the precision that small amounts lost to rounding.
    """
    unpivot_sql = explode_rows(
        {
            "_name": literal(name),
            "_amount": f"double({quote(column)})",
            "_units": f"double({quote(count)})",
        }
        for name, column in amount_columns.items()
    )
    valid_df = training.selectExpr(*quote_identifiers(by), unpivot_sql).filter(
        "_amount * _units > 0"
    )
    bins_df = valid_df.groupBy(
        *quote_identifiers(by), "_name", expr("rint(100 * _amount / _units) AS _step")
    ).agg(
        expr("count(1) AS _votes"),
        expr("sum(abs(_amount)) / sum(abs(_units)) AS _pooled"),
    )
    mode_exprs = (
        expr(
            f"max(if(_name = {literal(name)}, struct(_votes, _step, _pooled), NULL))._pooled AS {name}"
        )
        for name in amount_columns
    )
    return bins_df.groupBy(*quote_identifiers(by)).agg(*mode_exprs)
