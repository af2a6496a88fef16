"""Tests that no delivery is lost, duplicated or silently ignored. All data is synthetic, some deliberately invalid."""

import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from batchgate.jobs.convert import convert_job
from batchgate.jobs.dataset import DeliveryBlockedError
from batchgate.jobs.uploads import upload_job
from batchgate.jobs.year_audit import audit_years
from batchgate.plans.sales import SALES_CONTRACT
from batchgate.runtime.workspace import get_shared_root
from batchgate.sources.tables import read_current_version, replace_table
from batchgate.streaming.deliveries import summarize_destinations, start_delivery_stream
from tests.deliveries import write_delivery, write_backlog, make_sales
from tests.support import rows
from tests.test_jobs import OLD_HEADERS, NO_PROFILE_PLAN
from tests.test_streaming import delete_last_commit


def test_stream_handles_invalid_headers_and_quarantines_late_parts(
    spark, dataset, tmp_path
):
    landing_dir = tmp_path / "landing"

    def run_stream():
        paths = str(landing_dir), dataset.output_path, dataset.metrics_path
        start_delivery_stream(spark, *paths, NO_PROFILE_PLAN).awaitTermination()

    write_backlog(landing_dir, {1: make_sales(0, 3)})
    write_delivery(
        landing_dir / "batch_id=2" / "old.csv", make_sales(10, 2), OLD_HEADERS
    )
    run_stream()
    write_delivery(landing_dir / "batch_id=1" / "late.csv", make_sales(20, 3))
    write_delivery(landing_dir / "batch_id=2" / "late.csv", make_sales(30, 1))
    run_stream()
    delete_last_commit(tmp_path / "metrics" / "bookmark")
    run_stream()
    expected = [
        (1, "published", 3, 3),
        (1, "quarantine", 3, 3),
        (2, "quarantine", 3, 3),
    ]
    assert rows(summarize_destinations(dataset, "invoice_no")) == expected
    outcomes = [
        (1, "late_part"),
        (1, "published"),
        (2, "late_part"),
        (2, "missing_column"),
    ]
    assert rows(dataset.runs(), "batch_id", "outcome") == outcomes


def test_uploads_are_validated_in_order(spark, dataset, tmp_path):
    uploads = {
        (1, 1): make_sales(0, 2, sale_amount="tbd"),
        (1, 3): make_sales(0, 2),
        (1, 4): make_sales(0, 2)[::-1],
        (2, 2): make_sales(10, 2),
        (2, 5): make_sales(10, 2, sale_amount="10.5"),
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
    with pytest.raises(DeliveryBlockedError, match="2 of 5"):
        upload_job(
            spark,
            str(tmp_path / "in"),
            dataset.output_path,
            dataset.metrics_path,
            NO_PROFILE_PLAN,
        )
    outcomes = [
        "invalid_rows",
        "published",
        "already_published",
        "published",
        "changed_after_publishing",
    ]
    assert rows(dataset.runs(), "batch_id", "attempt_no", "outcome") == [
        (*u, o) for u, o in zip(uploads, outcomes)
    ]


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(3), path)
    with pytest.raises(SparkRuntimeException):
        replace_table(
            spark.range(0, 100, 1, 4).selectExpr(
                "if(id < 99, id, raise_error('lost')) AS id"
            ),
            path,
        )
    assert rows(read_current_version(spark, path)) == [(0,), (1,), (2,)]
    assert rows(
        replace_table(read_current_version(spark, path).filter("id > 0"), path)
    ) == [(1,), (2,)]
    assert (
        rows(replace_table(read_current_version(spark, path).filter("id > 5"), path))
        == []
    )


def test_handles_malformed_lines_in_file_with_multiple_splits(spark, dataset, tmp_path):
    lines = [
        "header",
        "\t",
        'x,y,"',
        "   ",
        "",
        'a,"",",""b',
        "header",
        *["k,2020-01-01"] * 200,
    ]
    (tmp_path / "in" / "year=2021").mkdir(parents=True)
    (tmp_path / "in" / "year=2021" / "a.csv").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    converted_df = convert_job(
        session, str(tmp_path / "in"), dataset.output_path, columns=["a", "b", "c"]
    )
    expected = [
        ("\t", None, None),
        ("x", "y", None),
        ("a", None, ',"b'),
        ("header", None, None),
    ]
    assert sorted(rows(converted_df), key=str) == sorted(
        expected + [("k", "2020-01-01", None)] * 200, key=str
    )
    assert len(converted_df.inputFiles()) > 3
    assert rows(audit_years(session, str(tmp_path / "in"), 2021)) == [
        (2021, 1, 204, 200, 200)
    ]
