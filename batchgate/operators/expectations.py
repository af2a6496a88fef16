"""Expectations learned from a time series' history: normal range, weekly seasonality and arrival interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from batchgate.functions.parsing import finite_or_null
from batchgate.functions.sql import literal, over, quote, quote_identifiers
from batchgate.operators.lookup import Lookup
from batchgate.operators.series import Series
from batchgate.runtime.frames import union_all
from batchgate.runtime.workspace import materialize

# Number of most recent training days used to estimate a series' forecast level.
LEVEL_WINDOW_DAYS = 14


def check_normal_range(
    points: DataFrame,
    series: Series,
    recent_days: int,
    min_points: int,
    deviations: float,
) -> DataFrame:
    """Check recent points against the mean and standard deviation of their series' accepted history.

    Series with fewer than ``min_points`` accepted historical points produce no rows.
    """
    is_constant = "min(metric_value) = max(metric_value)"
    mean = f"if({is_constant}, min(metric_value), avg(metric_value))"
    margin = f"if({is_constant}, 0D, {literal(float(deviations))} * stddev_pop(metric_value))"

    def fit(history_df: DataFrame) -> DataFrame:
        bounds_df = (
            history_df.filter("accepted")
            .groupBy(*quote_identifiers(series.keys))
            .agg(
                expr("count(1) AS n_train"),
                expr(f"{mean} - {margin} AS lower_bound"),
                expr(f"{mean} + {margin} AS upper_bound"),
            )
        )
        return bounds_df.filter(f"n_train >= {min_points}")

    recent_df = series.recent_with_model(points, recent_days, fit)
    return recent_df.selectExpr(
        "*", "metric_value NOT BETWEEN lower_bound AND upper_bound AS is_anomaly"
    )


def forecast_by_weekday(
    points: DataFrame, series: Series, recent_days: int, min_points: int
) -> DataFrame:
    """Return recent points with ``expected_value``, the series' latest level times the weekday's seasonal factor."""

    def fit(history_df: DataFrame) -> DataFrame:
        return _fit_weekly_seasonality(history_df, series).filter(
            f"n_train >= {min_points}"
        )

    forecast_expr = finite_or_null(
        f"_level * coalesce(_factors[weekday({quote(series.time)})], 1D)"
    )
    recent_df = series.recent_with_model(points, recent_days, fit)
    return recent_df.selectExpr(
        *quote_identifiers(points.columns),
        f"coalesce({forecast_expr}, 0D) AS expected_value",
    )


def _fit_weekly_seasonality(history_df: DataFrame, series: Series) -> DataFrame:
    """Estimate each series' ``_level`` and its seasonal ``_factors`` for Monday through Sunday.

    A weekday's factor is the median ratio of its daily values to the centered 7-day rolling median. The level
    is the median of the latest deseasonalized days, so it tracks a sustained shift but is robust to spikes.
    Points are first aggregated to one per day, which bounds window sizes by the number of calendar days.
    """
    keys = list(series.keys)
    daily_df = history_df.groupBy(
        *quote_identifiers(keys), expr(f"date({quote(series.time)}) AS _day")
    ).agg(
        expr("count(1) AS _n"),
        expr("greatest(percentile_approx(metric_value, 0.5), 0D) AS _size"),
    )
    week_window = over(keys, ["_age"], "RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING")
    seasonal_df = (
        daily_df.selectExpr(
            "*", "weekday(_day) AS _weekday", "-unix_date(_day) AS _age"
        )
        .selectExpr(
            "*",
            f"try_divide(_size, percentile(_size, 0.5) {week_window}) AS _relative",
            f"row_number() {over(keys, ['_age'])} AS _recency",
        )
        .selectExpr(
            "*",
            f"coalesce(percentile(_relative, 0.5) {over([*keys, '_weekday'])}, 1D) AS _factor",
        )
    )
    factors = ", ".join(
        f"max(if(_weekday = {weekday}, _factor, NULL))" for weekday in range(7)
    )
    return seasonal_df.groupBy(*quote_identifiers(keys)).agg(
        expr("sum(_n) AS n_train"),
        expr(
            f"median(if(_recency <= {LEVEL_WINDOW_DAYS}, try_divide(_size, _factor), NULL)) AS _level"
        ),
        expr(f"array({factors}) AS _factors"),
    )


def find_long_gaps(
    points: DataFrame, series: Series, factor: int, as_of: str
) -> DataFrame:
    """Find gaps longer than ``factor`` times their series' mean gap, each with the point that ended it.

    A gap that is still open at ``as_of``, a SQL timestamp expression, has a null time and is measured up to then.
    """
    points = materialize(points)
    time_col = quote(series.time)
    gap_stats = points.groupBy(*quote_identifiers(series.keys)).agg(
        expr(f"bigint(max({time_col}) - min({time_col})) AS _seconds"),
        expr("count(1) - 1 AS _n_gaps"),
        expr(f"max({time_col}) AS _last"),
    )
    stats_lookup = Lookup(gap_stats, series.keys)
    closed_gaps_df = stats_lookup.attach(series.with_previous(points))
    gaps_df = union_all(
        [closed_gaps_df, stats_lookup.table.selectExpr("*", "_last AS previous_time")]
    )
    gap_seconds = f"bigint(coalesce({time_col}, {as_of}) - previous_time)"
    return gaps_df.filter(
        f"double({gap_seconds}) * _n_gaps > {factor} * _seconds"
    ).selectExpr(
        *quote_identifiers(series.point_key),
        "previous_time",
        f"{gap_seconds} / 3600 AS gap_hours",
        "_seconds / _n_gaps / 3600 AS mean_gap_hours",
    )
