"""Compare each exact query with its DuckDB reference SQL."""

import pytest

from batchgate.queries import (
    checks,
    checks_sql,
    files,
    files_sql,
    history,
    history_sql,
    ledger,
    ledger_sql,
    metrics,
    metrics_sql,
    profiles,
    profiles_sql,
    states,
    states_sql,
    suggestions,
    suggestions_sql,
    validation,
    validation_sql,
)
from tests.support import assert_matches_sql, get_physical_plan

EXPECTED_SQL = {
    validation.contract_valid_rows: validation_sql.CONTRACT_VALID_ROWS,
    validation.contract_rejects: validation_sql.CONTRACT_REJECTS,
    validation.contract_reject_counts: validation_sql.CONTRACT_REJECT_COUNTS,
    validation.contract_change_impact: validation_sql.CONTRACT_CHANGE_IMPACT,
    validation.zip_clean: validation_sql.ZIP_CLEAN,
    validation.date_plausibility: validation_sql.DATE_PLAUSIBILITY,
    validation.spelling_variants: validation_sql.SPELLING_VARIANTS,
    validation.conflicting_values: validation_sql.CONFLICTING_VALUES,
    files.csv_read_by_header: files_sql.CSV_READ_BY_HEADER,
    files.csv_header_audit: files_sql.CSV_HEADER_AUDIT,
    files.csv_malformed_lines: files_sql.CSV_MALFORMED_LINES,
    files.csv_admission_job: files_sql.CSV_ADMISSION_OUTCOMES,
    metrics.metrics_report: metrics_sql.METRICS_REPORT,
    metrics.metric_completeness: metrics_sql.METRIC_COMPLETENESS,
    metrics.numeric_metrics: metrics_sql.NUMERIC_METRICS,
    metrics.categorical_metrics: metrics_sql.CATEGORICAL_METRICS,
    metrics.metric_uniqueness: metrics_sql.METRIC_UNIQUENESS,
    metrics.metric_pattern_match: metrics_sql.METRIC_PATTERN_MATCH,
    metrics.metric_compliance: metrics_sql.METRIC_COMPLIANCE,
    metrics.store_scorecard: metrics_sql.STORE_SCORECARD,
    checks.snapshot_check_report: checks_sql.SNAPSHOT_CHECK_REPORT,
    checks.incremental_check_report: checks_sql.INCREMENTAL_CHECK_REPORT,
    checks.check_batch_size: checks_sql.CHECK_BATCH_SIZE,
    checks.declared_rule_results: checks_sql.DECLARED_RULE_RESULTS,
    checks.declared_rule_gate: checks_sql.DECLARED_RULE_GATE,
    checks.row_level_failures: checks_sql.ROW_LEVEL_FAILURES,
    checks.duplicate_invoices: checks_sql.DUPLICATE_INVOICES,
    checks.warehouse_verification: checks_sql.WAREHOUSE_VERIFICATION,
    profiles.profile_types: profiles_sql.PROFILE_TYPES,
    profiles.profile_histograms: profiles_sql.PROFILE_HISTOGRAMS,
    profiles.profile_warehouse: profiles_sql.PROFILE_WAREHOUSE,
    suggestions.suggest_constraints: suggestions_sql.SUGGEST_CONSTRAINTS,
    suggestions.suggest_completeness: suggestions_sql.SUGGEST_COMPLETENESS,
    suggestions.suggest_value_sets: suggestions_sql.SUGGEST_VALUE_SETS,
    suggestions.suggest_unique: suggestions_sql.SUGGEST_UNIQUE,
    suggestions.composite_key_discovery: suggestions_sql.COMPOSITE_KEYS,
    suggestions.clipped_sale_bounds: suggestions_sql.CLIPPED_SALE_BOUNDS,
    suggestions.suggestions_holdout: suggestions_sql.SUGGESTIONS_HOLDOUT,
    history.history_save: history_sql.SAVED_HISTORY,
    history.history_load: history_sql.HISTORY_BY_BATCH,
    history.anomaly_relative_rate: history_sql.ANOMALY_RELATIVE_RATE,
    history.anomaly_size_check: history_sql.ANOMALY_SIZE_CHECK,
    history.anomaly_gate_replay: history_sql.ANOMALY_GATE_REPLAY,
    history.anomaly_missed_runs: history_sql.MISSED_RUNS,
    history.anomaly_store_sizes: history_sql.ANOMALY_STORE_SIZES,
    history.anomaly_unit_change: history_sql.ANOMALY_UNIT_CHANGE,
    history.histogram_drift: history_sql.HISTOGRAM_DRIFT,
    history.learned_metric_bounds: history_sql.LEARNED_METRIC_BOUNDS,
    states.state_compute: states_sql.BATCH_STATES,
    states.state_replace_batch: states_sql.METRICS_AFTER_REPAIR,
    states.state_merge: states_sql.MERGED_STATES,
    states.state_compaction: states_sql.MONTHLY_STATES,
    states.state_merge_frequencies: states_sql.MERGED_FREQUENCIES,
    states.state_rolling_window: states_sql.ROLLING_STATES,
    states.verify_cumulative: states_sql.DATASET_CHECK_RESULTS,
    states.cumulative_metrics_report: states_sql.CUMULATIVE_METRICS,
    states.cumulative_uniqueness: states_sql.CUMULATIVE_UNIQUENESS,
    ledger.legacy_backfill: ledger_sql.LEGACY_BACKFILL,
    ledger.legacy_admission_job: ledger_sql.LEGACY_ADMISSION_OUTCOMES,
    ledger.reject_repair: ledger_sql.REPAIRED_REJECTS,
    ledger.ledger_upsert: ledger_sql.UPSERTED_LEDGER,
    ledger.key_state_job: ledger_sql.SCREENED_INVOICES,
}

# Queries that switch plans when a table is too large to broadcast or a key is skewed.
ADAPTIVE_QUERIES = [
    files.csv_read_by_header,
    checks.row_level_failures,
    checks.declared_rule_gate,
    history.anomaly_relative_rate,
    history.anomaly_size_check,
    history.learned_metric_bounds,
    ledger.ledger_upsert,
]
# Queries that still return rows, or make an up-front decision, when an input table is empty.
EMPTY_INPUT_QUERIES = [
    metrics.metric_uniqueness,
    checks.snapshot_check_report,
    checks.declared_rule_results,
    profiles.profile_histograms,
    suggestions.composite_key_discovery,
    suggestions.suggestions_holdout,
    history.history_save,
    history.anomaly_gate_replay,
    states.state_replace_batch,
    ledger.key_state_job,
]


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=name_of)
def test_matches_sql_on_edge_cases(spark, odd_tables, query):
    result = query(spark, odd_tables)
    assert not any(
        node in get_physical_plan(result)
        for node in ("EvalPython", "CartesianProduct", "NestedLoop")
    )
    assert_matches_sql(result, EXPECTED_SQL[query], odd_tables)


@pytest.mark.parametrize("query", ADAPTIVE_QUERIES, ids=name_of)
def test_matches_sql_with_large_table_plans(spark, odd_tables, at_scale, query):
    assert_matches_sql(query(spark, odd_tables), EXPECTED_SQL[query], odd_tables)


@pytest.mark.parametrize("query", EMPTY_INPUT_QUERIES, ids=name_of)
def test_matches_sql_on_empty_input(spark, empty_tables, query):
    assert_matches_sql(query(spark, empty_tables), EXPECTED_SQL[query], empty_tables)
