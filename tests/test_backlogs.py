"""Tests that runs with many deliveries do not compute their summaries in one task. All sales data is synthetic."""

from dataclasses import replace

import pytest

from batchgate.functions import log_histogram
from batchgate.jobs import inspection
from batchgate.jobs.admission import admission_job
from batchgate.jobs.dataset import DeliveryBlockedError
from batchgate.jobs.deliveries import read_deliveries
from batchgate.jobs.uploads import upload_job
from batchgate.operators import cumulative, profiling
from batchgate.plans.sales import INCREMENTAL_PLAN
from tests.deliveries import write_delivery, write_backlog, read_report, make_sales
from tests.support import coalesces_a_shuffle, record_calls, rows, table

MINIMAL_PLAN = replace(
    INCREMENTAL_PLAN,
    checks=(),
    metrics=(),
    profile=False,
    anomaly_checks=(),
    cumulative_metrics=(),
)


def test_uploads_are_counted_and_sampled_in_parallel(
    spark, dataset, tmp_path, monkeypatch
):
    invalid_records = make_sales(0, 12, sale_amount="n/a")
    uploads = {
        (1, 1): make_sales(0, 2),
        (1, 2): make_sales(0, 2),
        (2, 1): invalid_records,
        (2, 2): invalid_records[:3],
    }
    for (batch_id, attempt_no), records in uploads.items():
        write_delivery(
            tmp_path
            / "in"
            / f"batch_id={batch_id}"
            / f"attempt_no={attempt_no}"
            / "sales.csv",
            records,
        )
    summary_dfs = record_calls(monkeypatch, inspection, "collected")
    with pytest.raises(DeliveryBlockedError):
        upload_job(
            spark,
            str(tmp_path / "in"),
            dataset.output_path,
            dataset.metrics_path,
            MINIMAL_PLAN,
        )
    assert rows(
        dataset.runs().selectExpr(
            "batch_id", "attempt_no", "outcome", "size(invalid_sample)"
        )
    ) == [
        (1, 1, "published", 0),
        (1, 2, "already_published", 0),
        (2, 1, "invalid_rows", 10),
        (2, 2, "invalid_rows", 3),
    ]
    assert summary_dfs and not any(map(coalesces_a_shuffle, summary_dfs))


def test_admission_computes_metrics_and_profiles_in_parallel(
    spark, dataset, tmp_path, monkeypatch
):
    for i in range(3):
        write_delivery(tmp_path / "in" / f"{i}.csv", make_sales(10 * i, 2))
    checkpointed_dfs = record_calls(monkeypatch, type(spark.range(0)), "checkpoint")
    runs_df = admission_job(
        spark, str(tmp_path / "in"), dataset.output_path, dataset.metrics_path
    )
    assert rows(runs_df, "outcome", "n_rows") == [("published", 2)] * 3
    assert len(read_report(dataset.metrics_path, "profiles")) == 3 * len(
        INCREMENTAL_PLAN.contract.names
    )
    summary_dfs = [
        df
        for df in checkpointed_dfs
        if {"distinct_sketch", "histogram"} & set(df.columns)
    ]
    assert len(summary_dfs) == 3 and not any(map(coalesces_a_shuffle, summary_dfs))


def test_running_histograms_accumulate_across_passes(spark, monkeypatch):
    monkeypatch.setattr(cumulative, "BATCHES_PER_SWEEP", 2)
    counts = {None: 1, 1: 2, 2: 4, 3: 8, 4: 16, 5: 32, 6: 64}
    state_rows = [
        (batch_id, "amount", [{"bucket": 7, "n": n}]) for batch_id, n in counts.items()
    ]
    states_df = table(
        spark,
        f"batch_id bigint, field_name string, log_histogram {log_histogram.HISTOGRAM_TYPE}",
        state_rows,
    )
    cumulative_df = cumulative.running_histograms(
        states_df, "batch_id", "NOT batch_id <=> 3"
    )
    expected = [(1, [3]), (2, [7]), (3, [15]), (4, [23]), (5, [55]), (6, [119])]
    assert rows(cumulative_df, "batch_id", "log_histogram.n") == expected


def test_value_counts_are_ranked_only_for_fields_with_histograms(
    dataset, tmp_path, monkeypatch
):
    path = write_backlog(
        tmp_path / "in", {1: make_sales(0, 100), 2: make_sales(100, 101)}
    )
    histogram_inputs = record_calls(monkeypatch, profiling, "histograms")
    with (
        read_deliveries(dataset, path, INCREMENTAL_PLAN.contract) as deliveries,
        inspection.inspect(deliveries, INCREMENTAL_PLAN) as inspection_result,
    ):
        inspection_result.report_profiles(dataset)
        assert rows(
            histogram_inputs[0]
            .filter("field_name = 'invoice_no'")
            .groupBy("batch_id")
            .count()
        ) == [(1, 100)]
    invoice_profiles = [
        row
        for row in read_report(dataset.metrics_path, "profiles")
        if row["field_name"] == "invoice_no"
    ]
    assert {
        row["batch_id"]: len(row["histogram"] or ()) for row in invoice_profiles
    } == {1: 100, 2: 0}
