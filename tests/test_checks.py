"""Tests for metrics and data quality checks, using synthetic rows."""

import pytest
from pyspark.errors import AnalysisException

from batchgate import ERROR, WARNING, Check, CheckFailed, metrics, verify
from batchgate.operators.checks import find_failing_rows
from batchgate.plans.sales import INCREMENTAL_PLAN
from batchgate.sources.tables import load_table
from tests.support import data_dir, get_physical_plan, rows, table

SCHEMA = "`a b` string, `n.m` int"
ALL_METRICS = {
    "size": metrics.size(),
    "completeness": metrics.completeness("a b"),
    "distinct": metrics.count_distinct("a b"),
    "approx_distinct": metrics.approx_count_distinct("a b"),
    "uniqueness": metrics.uniqueness("a b"),
    "pair_uniqueness": metrics.uniqueness("a b", "n.m"),
    "lower_case": metrics.pattern_match("a b", "[a-z]"),
    "upper_case": metrics.pattern_match("a b", "[A-Z]"),
    "positive": metrics.compliance("positive", "`n.m` > 0"),
    "non_negative": metrics.non_negative("n.m"),
    "minimum": metrics.minimum("n.m"),
    "maximum": metrics.maximum("n.m"),
    "mean": metrics.mean("n.m"),
    "stddev": metrics.standard_deviation("n.m"),
    "median": metrics.approx_quantile("n.m"),
}


@pytest.fixture
def letters(spark):
    return table(spark, SCHEMA, [("a", -1), ("a", 3), ("b", None), ("", 3), (None, -1)])


def test_all_metrics_match_expected_values(letters):
    expected = [5, 0.8, 3, 3, 0.5, 1.0, 0.6, 0.0, 0.4, 0.6, -1, 3, 1, 2, -1]
    assert metrics.compute_scorecard(
        letters, ALL_METRICS
    ).first().asDict() == pytest.approx(dict(zip(ALL_METRICS, expected)))


def test_empty_input_has_zero_counts_and_otherwise_null_metrics(spark):
    values = (
        metrics.compute_scorecard(table(spark, SCHEMA, []), ALL_METRICS)
        .first()
        .asDict()
    )
    assert values == dict.fromkeys(ALL_METRICS) | {
        "size": 0,
        "distinct": 0,
        "approx_distinct": 0,
    }


def test_all_null_column_has_null_numeric_metrics(spark):
    metrics_df = metrics.compute_metrics(
        table(spark, SCHEMA, [("a", None)]), metrics.numeric_metrics("n.m")
    )
    assert [row.metric_value for row in metrics_df.collect()] == [None] * 5


def test_invalid_checks_raise_before_any_job_runs(letters):
    with pytest.raises(AnalysisException):
        verify(letters, [Check("c").is_complete("nothing")])
    with pytest.raises(TypeError, match="not a number"):
        verify(letters, [Check("c").is_non_negative("a b")])
    with pytest.raises(ValueError):
        Check("c", "Fatal")


def test_failed_check_reports_its_level_and_suite_reports_highest_severity(letters):
    passing_check = (
        Check("fine", ERROR)
        .has_size("value = 5")
        .satisfies("any", "`n.m` > 0", "value >= 0.4")
    )
    warning_check = Check("noisy", WARNING).has_size("value > 0").is_complete("a b")
    error_check = Check("broken", ERROR).has_size("value > 9", "Too small")

    verification = verify(
        letters, [passing_check, warning_check, error_check]
    ).materialized()
    assert set(
        rows(verification.results(), "check_name", "check_status", "status", "message")
    ) == {
        ("fine", "Success", "Success", None),
        ("noisy", "Warning", "Success", None),
        (
            "noisy",
            "Warning",
            "Failure",
            "Completeness(a b): value = 1 does not hold for 0.8",
        ),
        ("broken", "Error", "Failure", "Too small"),
    }
    assert rows(verification.status()) == [(1, 1, "Error")]
    with pytest.raises(CheckFailed, match="Too small"):
        verification.raise_on_error()
    verify(letters, [passing_check, warning_check]).raise_on_error()


def test_null_metric_fails_constraint(spark):
    results_df = verify(
        table(spark, SCHEMA, []), [Check("c").is_unique("a b")]
    ).results()
    assert rows(results_df, "status", "message") == [("Failure", "No value")]


def test_all_groups_pass_without_constraints(letters):
    assert (
        rows(verify(letters, [], by=["n.m"]).status(), "suite_status")
        == [("Success",)] * 3
    )


def test_rows_with_duplicate_composite_key_are_flagged(spark):
    df = table(spark, SCHEMA, [("a", 1), ("a", 1), ("a", 2), (None, 1), (None, 1)])
    failing_df = find_failing_rows(
        df, [Check("c").is_unique("a b", "n.m").has_size("value = 0")]
    )
    assert rows(failing_df) == [("a", 1, ["a b,n.m:unique"])] * 2


def test_metrics_share_two_scans_with_column_pruning(spark):
    ledger_df = load_table(spark, data_dir("sf0.001"), "sales_ledger")
    plan = INCREMENTAL_PLAN
    assert (
        get_physical_plan(
            verify(ledger_df, plan.checks, plan.metrics, ["batch_id"]).results()
        ).count("FileScan")
        == 2
    )

    scalar_plan = get_physical_plan(
        metrics.compute_metrics(
            ledger_df, metrics.numeric_metrics("sale_amount", "bottles_sold")
        )
    )
    assert scalar_plan.count("FileScan") == 1 and "store_name" not in scalar_plan
