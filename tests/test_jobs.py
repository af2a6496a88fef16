"""End-to-end job tests using synthetic deliveries, some deliberately corrupt."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest

from batchgate import MissingColumns, metrics
from batchgate.__main__ import main
from batchgate.jobs.convert import convert_job
from batchgate.jobs.dataset import Dataset, DeliveryBlockedError
from batchgate.jobs.ledger import upsert_sales
from batchgate.jobs.snapshot import read_snapshot, snapshot_job
from batchgate.jobs.year_audit import audit_years
from batchgate.plans.sales import FIELDS, INCREMENTAL_PLAN, SALES_CONTRACT
from batchgate.sources.tables import load_table, replace_table
from tests.deliveries import write_delivery, get_file_mtimes, read_report, make_sales
from tests.odd_tables import make_sale
from tests.support import data_dir, rows

NO_PROFILE_PLAN = replace(INCREMENTAL_PLAN, profile=False)
OLD_HEADERS = [*SALES_CONTRACT.headers[:-1], "Volume Sold"]


def run_snapshot_job(dataset, path):
    return snapshot_job(
        dataset.spark, "nightly", path, dataset.output_path, dataset.metrics_path
    )


def test_convert_preserves_values_and_overwrites_output(spark, dataset, tmp_path):
    record = make_sale(
        1, store_name=' "Big", \\ café ', bottles_sold=None, item_number="007"
    )
    path = write_delivery(tmp_path / "in.csv", [record], OLD_HEADERS)
    assert (
        convert_job(spark, path, dataset.output_path, columns=None).columns
        == OLD_HEADERS
    )
    assert main(["convert", path, dataset.output_path, dataset.metrics_path]) == 0
    output_df = spark.read.parquet(dataset.output_path)
    assert (output_df.columns, rows(output_df)) == (
        SALES_CONTRACT.headers,
        [tuple(record.values())],
    )


def test_snapshot_is_replaced_only_by_valid_delivery(dataset, tmp_path, caplog):
    with pytest.raises(DeliveryBlockedError):
        run_snapshot_job(
            dataset,
            write_delivery(
                tmp_path / "invalid.csv",
                make_sales(0, 12, sale_amount="tbd") + make_sales(12, 3),
            ),
        )
    assert (
        "12 invalid rows" in caplog.messages[-1]
        and caplog.messages[-1].count('"sale_amount":"tbd"') == 10
    )
    assert (
        not list(Path(dataset.metrics_path).glob("*.json"))
        and read_snapshot(dataset).isEmpty()
    )

    run_snapshot_job(
        dataset,
        write_delivery(
            tmp_path / "good.csv",
            make_sales(0, 20, zip_code="ZIP 01234a", volume_sold=None),
        ),
    )
    assert set(rows(read_snapshot(dataset), "zip_code", "sale_amount")) == {
        ("01234", Decimal("10.50"))
    }
    assert (
        dataset.spark.read.parquet(dataset.output_path).columns
        == SALES_CONTRACT.headers
    )
    assert len(read_report(dataset.metrics_path, "profiles")) == 9
    suggested_rules = {
        (s["field_name"], s["rule_name"])
        for s in read_report(dataset.metrics_path, "suggestions")
    }
    assert {
        ("invoice_no", "unique"),
        ("store_name", "value_set"),
        ("zip_code", "type"),
    } <= suggested_rules

    mtimes_before = get_file_mtimes(dataset.output_path)
    with pytest.raises(DeliveryBlockedError):
        run_snapshot_job(
            dataset, write_delivery(tmp_path / "repeated.csv", make_sales(0, 2) * 2)
        )
    failures = [
        r
        for r in read_report(dataset.metrics_path, "checks")
        if r["status"] == "Failure"
    ]
    assert [(r["batch_id"], r["rule_kind"]) for r in failures] == [(3, "unique")]
    assert get_file_mtimes(dataset.output_path) == mtimes_before
    assert rows(dataset.runs(), "batch_id", "outcome", "live_batch_id", "job_name") == [
        (1, "invalid_rows", None, "nightly"),
        (2, "published", 2, "nightly"),
        (3, "failed_checks", 2, "nightly"),
    ]


def test_missing_column_fails_run_before_any_write(dataset, tmp_path):
    path = write_delivery(tmp_path / "old.csv", make_sales(0, 1), OLD_HEADERS)
    with pytest.raises(MissingColumns, match="Liters"):
        run_snapshot_job(dataset, path)
    assert main(["incremental", path, dataset.output_path, dataset.metrics_path]) == 1
    assert not get_file_mtimes(dataset.output_path, dataset.metrics_path)


BACKLOG = {
    1: make_sales(0, 4),
    2: make_sales(10, 9, sale_amount="20.50", store_name="Other"),
    3: make_sales(20, 30, sale_date="05/04/2022"),
    4: make_sales(3, 2),
    5: make_sales(4, 1, bottles_sold=None),
    6: make_sales(60, 1, item_number=None),
    7: [],
}
EXPECTED_STRICT_LOG = [
    (1, "published", None, "Skipped", 0, 4),
    (2, "published", 4, "Warning", 0, 13),
    (3, "failed_checks", 9, "Warning", None, 13),
    (4, "failed_cumulative", 9, "Success", 1, 13),
    (5, "published", 9, "Success", 0, 14),
    (6, "invalid_rows", 1, None, None, 14),
    (7, "failed_checks", 1, "Success", None, 14),
]


def test_year_audit_prunes_earlier_partitions(spark, tmp_path):
    write_delivery(
        tmp_path / "year=2021" / "a.csv",
        make_sales(0, 2) + make_sales(2, 1, sale_date="2021-01-01"),
        OLD_HEADERS,
    )
    write_delivery(tmp_path / "year=2021" / "b.csv", make_sales(0, 1, sale_date=None))
    write_delivery(tmp_path / "year=2021" / "c.csv", [])
    (tmp_path / "year=2020").mkdir()
    # Write invalid gzip data so that any attempt to read this file fails.
    (tmp_path / "year=2020" / "a.csv.gz").write_bytes(b"not gzip")
    assert rows(audit_years(spark, str(tmp_path), 2021)) == [(2021, 2, 4, 3, 2)]


def test_upsert_sales_is_idempotent(spark, dataset):
    feed_df, ledger_df = (
        load_table(spark, data_dir("sf0.001"), name)
        for name in ("sales_feed", "sales_ledger")
    )
    replace_table(ledger_df, dataset.output_path)
    first_result = rows(upsert_sales(feed_df, dataset.output_path), *FIELDS)
    assert (
        len(first_result) > ledger_df.count()
        and rows(upsert_sales(feed_df, dataset.output_path), *FIELDS) == first_result
    )
