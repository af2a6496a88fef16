"""Delivery processing shared by all jobs: validation, cleaning, profiling and quality checks."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from batchgate.functions.fingerprint import EMPTY_FINGERPRINT, fingerprint, row_hash
from batchgate.functions.sql import literal, over
from batchgate.jobs.dataset import ALREADY_PUBLISHED, RESULT_SCHEMA, Dataset
from batchgate.jobs.deliveries import Deliveries
from batchgate.operators import profiling
from batchgate.operators.checks import VerificationSuite
from batchgate.operators.cleaning import apply_cleaners
from batchgate.operators.frequencies import count_values, compute_frequency_statistics
from batchgate.operators.lookup import IdSet, Lookup
from batchgate.operators.metrics import get_required_statistics
from batchgate.operators.state import State, with_merge_dependencies
from batchgate.operators.statistics import Operand, split_scalar_and_frequency
from batchgate.operators.suggestions import (
    count_for_suggestions,
    suggest,
    shortlist_fields,
)
from batchgate.operators.summaries import combine_statistics, compute_scalar_statistics
from batchgate.plans.plan import QualityPlan
from batchgate.runtime.concurrency import run_concurrently
from batchgate.runtime.frames import collected, empty_table, union_all
from batchgate.runtime.workspace import (
    materialize,
    materialize_summary,
    scratch_folder,
    stage_and_count,
)
from batchgate.sources.state_store import BATCH_ID_COLUMN

SAMPLE_SIZE = 10
IS_CHECKED = "stopped_by IS NULL"
_KEEP_NULLS_JSON_OPTIONS = "map('ignoreNullFields', 'false')"
_PROFILE_MEASURES = (*profiling.BASIC_MEASURES, "approx_distinct")


@dataclass(frozen=True)
class InspectionResult:
    """A run's deliveries after row validation. All DataFrames are materialized and cheap to reuse.

    Attributes:
        arrivals: One row per delivery, with ``stopped_by`` set if it is excluded from further checks.
        rows: Typed and cleaned rows. Includes the rows of stopped deliveries, which may be invalid.
        statistics: Statistics of the checked deliveries, or ``None`` if all were stopped.
        counts: Value counts of the checked deliveries, if required.
        n_state_values: Number of value count rows that belong to the state.
        in_output: Whether the rows are already stored in the dataset's output.
    """

    plan: QualityPlan
    arrivals: DataFrame
    rows: DataFrame
    statistics: DataFrame | None = None
    counts: DataFrame | None = None
    n_state_values: int = 0
    in_output: bool = False

    @cached_property
    def verification(self) -> VerificationSuite:
        """The plan's checks and metrics for each checked delivery, including empty deliveries."""
        statistics = union_all(
            [self.statistics, self.arrivals.filter(IS_CHECKED).select(BATCH_ID_COLUMN)]
        ).coalesce(1)
        return VerificationSuite(
            statistics, self.plan.checks, self.plan.delivery_metrics, [BATCH_ID_COLUMN]
        )

    @property
    def state(self) -> State:
        """The state that the plan persists for each checked delivery."""
        return State(self.statistics, self.counts).only(self.plan.state_needs)

    def estimate_state_values(self, batch_ids: Collection[int]) -> int:
        """Estimate the number of value counts in the state of the given checked deliveries from their share of rows."""
        row_counts = dict(
            self.arrivals.filter(IS_CHECKED).select(BATCH_ID_COLUMN, "n_rows").collect()
        )
        return (
            self.n_state_values
            * sum(row_counts[batch_id] for batch_id in batch_ids)
            // max(sum(row_counts.values()), 1)
        )

    def report_profiles(self, dataset: Dataset) -> None:
        """Write column profiles and suggested constraints if the plan enables profiling."""
        if not self.plan.profile:
            return
        field_types = profiling.get_field_types(
            self.rows, fields=self.plan.contract.names
        )
        profiles = profiling.build_profile(
            self.statistics,
            field_types,
            [*_PROFILE_MEASURES, "n_distinct"],
            [BATCH_ID_COLUMN],
        )
        is_single = _is_single_delivery(self.arrivals.filter(IS_CHECKED))
        histograms = _coalesce_if_single(
            profiling.histograms(
                self.counts if is_single else self._few_counts(), [BATCH_ID_COLUMN]
            ),
            is_single,
        )
        profiles = materialize_summary(
            profiling.with_histograms(profiles, histograms, [BATCH_ID_COLUMN])
        )
        run_concurrently(
            dataset.spark,
            lambda: dataset.report("profiles", profiles),
            lambda: dataset.report(
                "suggestions", suggest(profiles, by=[BATCH_ID_COLUMN])
            ),
        )

    def _few_counts(self) -> DataFrame:
        """Return value counts only for fields that get a histogram, to avoid sorting those of high-cardinality keys."""
        histogram_fields = self.statistics.filter(
            f"n_distinct <= {profiling.MAX_HISTOGRAM_VALUES}"
        ).select(BATCH_ID_COLUMN, "field_name")
        return Lookup(collected(histogram_fields), histogram_fields.columns).matching(
            self.counts
        )

    def outcomes(self, results: DataFrame | None) -> DataFrame:
        """Return one row per delivery with its ``outcome``, given the check results from all gates."""
        empty_results = empty_table(
            self.arrivals.sparkSession, f"{BATCH_ID_COLUMN} bigint, {RESULT_SCHEMA}"
        )
        is_failure = "status = 'Failure'"
        results_by_batch = (
            union_all([empty_results, results])
            .coalesce(1)
            .groupBy(BATCH_ID_COLUMN)
            .agg(
                expr(f"int(count_if({is_failure})) AS n_failed"),
                expr(
                    f"min(if({is_failure} AND check_level = 'Error', gate, NULL)) AS _gate"
                ),
                expr(
                    f"array_sort(collect_list(struct({', '.join(empty_results.columns[1:])}))) AS results"
                ),
            )
        )
        outcome_expr = """CASE WHEN stopped_by IS NOT NULL THEN stopped_by
            WHEN _gate = 'cumulative' THEN 'failed_cumulative'
            WHEN _gate IS NOT NULL THEN 'failed_checks'
            WHEN n_rows = 0 THEN 'no_rows' ELSE 'published' END"""
        joined_df = self.arrivals.coalesce(1).join(
            results_by_batch.hint("merge"), BATCH_ID_COLUMN, "left"
        )
        return joined_df.selectExpr("*", f"{outcome_expr} AS outcome").drop(
            "_gate", "stopped_by"
        )


@contextmanager
def inspect(
    deliveries: Deliveries, plan: QualityPlan, published: DataFrame | None = None
) -> Iterator[InspectionResult]:
    """Validate, clean and measure deliveries. Previously ``published`` ones are only compared with their log rows.

    The source is parsed once and staged in a scratch table in the shared folder. This guarantees
    that the published rows are exactly the rows that were checked, even if the source files change
    or an executor is lost. The table is deleted when the context exits.
    """
    spark = deliveries.rows.sparkSession
    with scratch_folder(spark, "inspection") as scratch_path:
        hash_expr = row_hash(sorted(set(deliveries.rows.columns) - {BATCH_ID_COLUMN}))
        validated_df = apply_cleaners(
            plan.contract.judge(
                deliveries.rows.selectExpr("*", f"{hash_expr} AS _hash")
            ),
            plan.cleaners,
        )
        error_json = expr(
            f"if(reasons IS NULL, NULL, to_json(struct(raw_row.*, reasons), {_KEEP_NULLS_JSON_OPTIONS}))"
        )
        typed_df = validated_df.withColumn("_fault", error_json).drop(
            "raw_row", "reasons"
        )
        staged_df, n_invalid = stage_and_count(
            typed_df, f"{scratch_path}/rows", "_fault IS NOT NULL"
        )
        validation_summary = _summarize_row_validation(
            staged_df, deliveries.ids, published, has_invalid=n_invalid > 0
        )
        delivery_summary = collected(
            union_all([validation_summary, deliveries.refused])
        )
        checked_ids = IdSet(delivery_summary.filter(IS_CHECKED).select(BATCH_ID_COLUMN))
        rows = staged_df.drop("_fault", "_hash")
        stats_and_counts = (
            _compute_statistics(
                checked_ids.matching(rows),
                plan,
                f"{scratch_path}/counts",
                len(checked_ids) == 1,
            )
            if checked_ids
            else ()
        )
        yield InspectionResult(plan, delivery_summary, rows, *stats_and_counts)


@contextmanager
def inspect_output(rows: DataFrame, plan: QualityPlan) -> Iterator[InspectionResult]:
    """Inspect the typed batches of an output in place, without validating, cleaning or copying them."""
    hash_expr = row_hash(sorted(plan.contract.names))
    text_df = Deliveries.of_typed(rows, plan.contract).rows
    hashed_df = text_df.selectExpr(
        BATCH_ID_COLUMN, f"{hash_expr} AS _hash", "string(NULL) AS _fault"
    )
    delivery_summary = collected(
        _summarize_row_validation(
            hashed_df, ids=None, published=None, has_invalid=False
        )
    )
    with scratch_folder(rows.sparkSession, "inspection") as scratch_path:
        stats_and_counts = (
            ()
            if delivery_summary.isEmpty()
            else _compute_statistics(
                rows,
                plan,
                f"{scratch_path}/counts",
                _is_single_delivery(delivery_summary),
            )
        )
        yield InspectionResult(
            plan, delivery_summary, rows, *stats_and_counts, in_output=True
        )


def _is_single_delivery(deliveries: DataFrame) -> bool:
    return len(deliveries.select(BATCH_ID_COLUMN).take(2)) <= 1


def _coalesce_if_single(summary: DataFrame, is_single: bool) -> DataFrame:
    """Coalesce a single delivery's summary to one partition to avoid further shuffles.

    A multi-delivery summary stays distributed, because coalescing it would run the sorts and
    aggregations of all its shuffle partitions in one task.
    """
    return summary.coalesce(1) if is_single else summary


def _summarize_row_validation(
    staged_df: DataFrame,
    ids: DataFrame | None,
    published: DataFrame | None,
    has_invalid: bool,
) -> DataFrame:
    """Return each delivery's row count, fingerprint, invalid row count and sample, and stop reason."""
    batch_totals = staged_df.groupBy(BATCH_ID_COLUMN).agg(
        expr("count(1) AS n_rows"),
        expr("count(_fault) AS n_invalid"),
        expr(f"{fingerprint('_hash')} AS fingerprint"),
    )
    invalid_samples = (
        staged_df.filter("_fault IS NOT NULL" if has_invalid else "FALSE")
        .selectExpr(
            BATCH_ID_COLUMN,
            "_fault",
            f"row_number() {over([BATCH_ID_COLUMN], ['_fault'])} AS _rank",
        )
        .filter(f"_rank <= {SAMPLE_SIZE}")
    )
    is_single = ids is not None and _is_single_delivery(ids)
    delivery_summary = (
        _coalesce_if_single(union_all([batch_totals, invalid_samples, ids]), is_single)
        .groupBy(BATCH_ID_COLUMN)
        .agg(
            expr("coalesce(max(n_rows), 0) AS n_rows"),
            expr("coalesce(max(n_invalid), 0) AS n_invalid"),
            expr(
                f"coalesce(max(fingerprint), {literal(EMPTY_FINGERPRINT)}) AS fingerprint"
            ),
            expr("array_sort(collect_list(_fault)) AS invalid_sample"),
        )
    )
    if published is None:
        published = empty_table(
            staged_df.sparkSession,
            f"{BATCH_ID_COLUMN} bigint, fingerprint string, withdrawn_in bigint",
        )
    stopped_by_expr = f"""CASE WHEN withdrawn_in IS NOT NULL THEN 'was_withdrawn'
        WHEN _before = fingerprint THEN {literal(ALREADY_PUBLISHED)}
        WHEN _before IS NOT NULL THEN 'changed_after_publishing'
        WHEN n_invalid > 0 THEN 'invalid_rows' END"""
    published_fingerprints = published.selectExpr(
        BATCH_ID_COLUMN, "fingerprint AS _before", "withdrawn_in"
    )
    joined_df = delivery_summary.join(
        published_fingerprints.hint("merge"), BATCH_ID_COLUMN, "left"
    )
    return joined_df.selectExpr("*", f"{stopped_by_expr} AS stopped_by").drop(
        "_before", "withdrawn_in"
    )


def _compute_statistics(
    rows: DataFrame, plan: QualityPlan, counts_path: str, is_single: bool
) -> tuple[DataFrame, DataFrame | None, int]:
    """Compute the statistics and value counts for checks, metrics, state and profiling in two scans.

    Profiling adds value counts only for fields that its sketches cannot rule out. The number of
    value counts that belong to the state is computed during the staging write.
    """
    required_stats = with_merge_dependencies(
        get_required_statistics([*plan.delivery_metrics, *plan.dataset_metrics])
    )
    field_types = profiling.get_field_types(rows, fields=plan.contract.names)
    if plan.profile:
        for operand, stat_names in profiling.get_profile_requirements(
            field_types, _PROFILE_MEASURES, read_numbers=True
        ).items():
            required_stats[operand] = {
                *stat_names,
                *required_stats.pop(Operand.of(operand.name), ()),
            }
    scalar_stats, frequency_operands = split_scalar_and_frequency(required_stats)
    summary = _coalesce_if_single(
        materialize(compute_scalar_statistics(rows, scalar_stats, [BATCH_ID_COLUMN])),
        is_single,
    )
    if plan.profile:
        estimates = profiling.build_profile(
            summary,
            field_types,
            ["n_rows", "n_present", "approx_distinct"],
            [BATCH_ID_COLUMN],
        )
        shortlist = collected(shortlist_fields(estimates, [BATCH_ID_COLUMN]))
        shortlisted_names = {
            name for (names,) in shortlist.select("_fields").collect() for name in names
        }
        counts = count_for_suggestions(
            rows,
            shortlist,
            [name for name in field_types if name in shortlisted_names],
            [BATCH_ID_COLUMN],
            frequency_operands,
        )
    elif frequency_operands:
        counts = count_values(rows, frequency_operands, [BATCH_ID_COLUMN])
    else:
        return summary.coalesce(1), None, 0
    state_predicates = (
        f"field_name = {literal(operand.name)}"
        for operand in split_scalar_and_frequency(plan.state_needs)[1]
    )
    counts, n_state_values = stage_and_count(
        counts, counts_path, " OR ".join(state_predicates) or "FALSE"
    )
    statistics = combine_statistics(
        [
            summary,
            _coalesce_if_single(
                compute_frequency_statistics(counts, [BATCH_ID_COLUMN]), is_single
            ),
        ],
        [BATCH_ID_COLUMN],
    )
    return materialize_summary(statistics), counts, n_state_values
