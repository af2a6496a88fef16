"""Cumulative statistics as of each batch, computed from per-batch states only.

``batch_col`` names the batch column. States with a null batch represent data stored before the
first batch: they contribute to every batch but produce no output row. No window partition here
holds more than one row per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from batchgate.functions import log_histogram
from batchgate.functions.sql import PRECEDING_FRAME, CUMULATIVE_FRAME, over, quote
from batchgate.operators.state import HISTOGRAM, MERGE_FUNCTIONS, MOMENTS, State
from batchgate.runtime.frames import union_all

BATCHES_PER_SWEEP = 256
_VALUE_KEY = ("field_name", "field_value")
# SQL template for the two-argument equivalent of each merge aggregate.
_PAIRWISE_MERGE_SQL = {
    "sum": "{} + {}",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
    "kll_merge_agg_double": "kll_sketch_merge_double({}, {})",
    "hll_union_agg": "hll_union({}, {})",
}


def running_statistics(
    state: State,
    batch_col: str,
    carry_forward: str = "TRUE",
    totals: DataFrame | None = None,
) -> DataFrame:
    """Merge scalar and frequency states up to and including each batch. A field may have several rows per batch.

    If the SQL predicate ``carry_forward`` is false for a batch, it contributes to its own statistics but not to
    those of later batches. See :func:`running_frequencies` for ``totals``.
    """
    stats_dfs = [running_scalars(state.scalars, batch_col, carry_forward)]
    if HISTOGRAM in state.scalars.columns:
        stats_dfs.append(running_histograms(state.scalars, batch_col, carry_forward))
    if state.frequencies is not None:
        stats_dfs.append(
            running_frequencies(state.frequencies, batch_col, carry_forward, totals)
        )
    return union_all(stats_dfs)


def running_scalars(
    states: DataFrame, batch_col: str, carry_forward: str = "TRUE"
) -> DataFrame:
    """Merge scalar states up to and including each batch."""
    cumulative_window = over(["field_name"], [batch_col], CUMULATIVE_FRAME)
    preceding_window = over(["field_name"], [batch_col], PRECEDING_FRAME)

    def running_agg(value: str, agg_func: str = "sum") -> str:
        total = f"{agg_func}(if({carry_forward}, {value}, NULL)) {cumulative_window}"
        return f"if({carry_forward}, {total}, coalesce({_PAIRWISE_MERGE_SQL[agg_func].format(f'({value})', total)}, {value}, {total}))"

    merge_exprs = [
        f"{running_agg(c, agg_func)} AS {c}"
        for c, agg_func in MERGE_FUNCTIONS.items()
        if c in states.columns
    ]
    if MOMENTS <= set(states.columns):
        # Means are centered on the first mean, and m2 accumulates only non-negative terms
        # (Chan, Golub and LeVeque), which avoids catastrophic cancellation.
        weighted_offset = "n_numbers * (mean_value - _origin)"
        n_before = f"sum(if({carry_forward}, n_numbers, NULL)) {preceding_window}"
        states = states.selectExpr(
            "*", f"first(mean_value, TRUE) {cumulative_window} AS _origin"
        ).selectExpr(
            "*",
            f"{n_before} AS _n_before",
            f"mean_value - _origin - try_divide(sum(if({carry_forward}, {weighted_offset}, NULL)) {preceding_window}, {n_before}) AS _step",
        )
        m2_correction = (
            "try_divide(_step * _step * n_numbers * _n_before, n_numbers + _n_before)"
        )
        merge_exprs += [
            f"_origin + try_divide({running_agg(weighted_offset)}, {running_agg('n_numbers')}) AS mean_value",
            f"{running_agg(f'm2 + coalesce({m2_correction}, 0D)')} AS m2",
        ]
    return states.selectExpr(quote(batch_col), "field_name", *merge_exprs).filter(
        f"{quote(batch_col)} IS NOT NULL"
    )


def running_histograms(
    states: DataFrame, batch_col: str, carry_forward: str = "TRUE"
) -> DataFrame:
    """Merge the states' histograms up to and including each batch.

    Batches are processed in chunks of ``BATCHES_PER_SWEEP``, each seeded with the sum of the preceding chunks.
    A window would re-merge all earlier histograms for every batch, and a single chunk would hold the histograms
    of all batches in one row.
    """
    histograms_df = states.filter(f"{HISTOGRAM} IS NOT NULL").selectExpr(
        "field_name",
        f"struct({quote(batch_col)}, {carry_forward} AS lasts, {HISTOGRAM} AS own) AS step",
        f"(row_number() {over(['field_name'], [batch_col])} - 1) DIV {BATCHES_PER_SWEEP} AS _sweep",
    )
    grouped_df = histograms_df.groupBy("field_name", "_sweep").agg(
        expr("sort_array(collect_list(step)) AS step")
    )
    chunk_total = log_histogram.merge_histograms("filter(step, next -> next.lasts).own")
    # Only a full chunk can be followed by another, so partial chunks need no total.
    chunks_df = grouped_df.selectExpr(
        "*", f"if(size(step) = {BATCHES_PER_SWEEP}, {chunk_total}, NULL) AS _added"
    ).selectExpr(
        "field_name",
        "step",
        f"collect_list(_added) {over(['field_name'], ['_sweep'], PRECEDING_FRAME)} AS _before",
    )
    next_sum = log_histogram.merge_histograms(
        f"array(element_at(sums, -1), if(next.lasts, next.own, {log_histogram.EMPTY_HISTOGRAM}))"
    )
    prefix_sums = f"aggregate(step, array({log_histogram.merge_histograms('_before')}), (sums, next) -> concat(sums, array({next_sum})))"
    exploded_df = chunks_df.selectExpr("*", f"{prefix_sums} AS earlier").selectExpr(
        "field_name", "inline(arrays_zip(step, earlier))"
    )
    return exploded_df.filter(f"step.{quote(batch_col)} IS NOT NULL").selectExpr(
        f"step.{quote(batch_col)}",
        "field_name",
        f"{log_histogram.merge_histograms('array(earlier, step.own)')} AS {HISTOGRAM}",
    )


def running_frequencies(
    counts: DataFrame,
    batch_col: str,
    carry_forward: str = "TRUE",
    totals: DataFrame | None = None,
) -> DataFrame:
    """Compute frequency statistics up to and including each batch. Negative counts retract earlier rows.

    ``n_seen_before``, ``batch_present`` and ``batch_once`` are per-batch rather than cumulative. Each
    value is converted to deltas, which avoids joining each batch to all earlier ones.

    ``totals`` provides each field's ``n_present``, ``n_distinct`` and ``n_once`` before the first batch. When it
    is given, stored counts are needed only for the values that appear in a batch.
    """
    prior_count = f"sum(if({carry_forward}, n_rows, NULL)) {over(_VALUE_KEY, [batch_col], PRECEDING_FRAME)}"
    counts = _with_multiplicity(counts).selectExpr(
        "*", f"if(field_value IS NULL, 0, coalesce({prior_count}, 0)) AS _earlier"
    )
    singleton_count = "if(n_rows = n_values, n_values, 0)"
    updated_count = "_earlier + n_rows"
    deltas_df = counts.groupBy(quote(batch_col), "field_name").agg(
        expr("sum(if(n_values > 0, n_rows, 0)) AS batch_present"),
        expr(f"sum({singleton_count}) AS batch_once"),
        expr("count_if(_earlier > 0) AS n_seen_before"),
        expr(f"sum(if(_earlier = 0, n_values, -int({updated_count} = 0))) AS _new"),
        expr(
            f"sum(if(_earlier = 0, {singleton_count}, int({updated_count} = 1) - int(_earlier = 1))) AS _once"
        ),
        expr(f"every({carry_forward}) AS _lasts"),
    )
    delta_cols = {"n_present": "batch_present", "n_distinct": "_new", "n_once": "_once"}
    if totals is not None:
        initial_df = (
            totals.filter("n_distinct IS NOT NULL")
            .select("field_name", *delta_cols)
            .withColumnsRenamed(delta_cols)
        )
        deltas_df = union_all(
            [
                deltas_df.filter(f"{quote(batch_col)} IS NOT NULL"),
                initial_df.withColumn("_lasts", lit(True)),
            ]
        )
    preceding_window = over(["field_name"], [batch_col], PRECEDING_FRAME)
    running_df = deltas_df.coalesce(1).selectExpr(
        "*",
        *(
            f"{delta} + coalesce(sum(if(_lasts, {delta}, 0)) {preceding_window}, 0) AS {name}"
            for name, delta in delta_cols.items()
        ),
    )
    return running_df.drop("_new", "_once", "_lasts").filter(
        f"{quote(batch_col)} IS NOT NULL"
    )


def compact_frequencies(counts: DataFrame, batch_col: str) -> DataFrame:
    """Compact value counts to what :func:`running_frequencies` needs for any subset of batches.

    A value that appears in only one batch cannot affect other batches, so such values are set to
    null and their counts are aggregated. This removes almost all rows for a near-unique field.
    """
    is_shared = f"count(1) {over(_VALUE_KEY)} > 1"
    masked_df = _with_multiplicity(counts).selectExpr(
        quote(batch_col),
        "field_name",
        f"if({is_shared}, field_value, NULL) AS field_value",
        "n_rows",
        "n_values",
    )
    bucket_expr = "if(field_value IS NULL, n_values * least(n_rows, 2), NULL) AS _lump"
    compacted_df = masked_df.groupBy(
        quote(batch_col), *_VALUE_KEY, expr(bucket_expr)
    ).agg(
        expr("sum(n_rows) AS n_rows"),
        expr("if(field_value IS NULL, sum(n_values), 1L) AS n_values"),
    )
    return compacted_df.drop("_lump")


def _with_multiplicity(counts: DataFrame) -> DataFrame:
    """Add ``n_values``, the number of distinct non-null values that each row represents, if it is missing."""
    if "n_values" in counts.columns:
        return counts
    return counts.selectExpr("*", "if(field_value IS NULL, 0L, 1L) AS n_values")
