"""Tests for the JSON files that report queries write as a side effect."""

from pathlib import Path

import pytest

from batchgate.queries import checks, metrics, profiles, states, suggestions
from tests.deliveries import read_report
from tests.support import data_dir


@pytest.fixture
def written_by(spark):
    """Provide a function that runs a query and returns the report directory it created."""
    root = Path(spark.conf.get("spark.checkpoint.dir"))

    def run_query(query):
        existing_reports = set(root.glob("*/*.json"))
        query(spark, data_dir("sf0.001"))
        (report_path,) = set(root.glob("*/*.json")) - existing_reports
        return str(report_path.parent)

    return run_query


def test_failed_constraints_have_a_message(written_by):
    report = read_report(written_by(checks.snapshot_check_report), "checks")
    assert len(report) == 16 and {row["status"] for row in report} == {
        "Success",
        "Failure",
    }
    assert all(
        (row["message"] is None) == (row["status"] == "Success") for row in report
    )


def test_metrics_include_medians(written_by):
    report = read_report(written_by(metrics.metrics_report), "metrics")
    median_fields = {
        row["field_name"] for row in report if row["metric_name"] == "ApproxQuantile"
    }
    assert median_fields == {"bottles_sold", "sale_amount", "volume_sold"}


def test_profiles_have_types_and_histograms(written_by):
    report = {
        row["field_name"]: row
        for row in read_report(written_by(profiles.profile_report), "profiles")
    }
    profile = report["bottles_sold"]
    assert (profile["data_type"], report["invoice_no"]["histogram"]) == ("int", None)
    assert sum(entry["n_rows"] for entry in profile["histogram"]) == profile["n_rows"]


def test_value_set_suggestions_include_allowed_values(written_by):
    report = read_report(written_by(suggestions.suggest_constraints), "suggestions")
    assert any(row["rule_name"] == "value_set" for row in report)
    assert all(
        bool(row["allowed_values"]) == (row["rule_name"] == "value_set")
        for row in report
    )


def test_cumulative_report_counts_all_ledger_rows(spark, written_by):
    (latest,) = read_report(
        written_by(states.cumulative_metrics_report), "cumulative_metrics"
    )
    assert (
        latest["n_rows"]
        == spark.read.parquet(f"{data_dir('sf0.001')}/sales_ledger.parquet").count()
    )
