"""Streaming tests that restart each query and replay a micro-batch to simulate crash recovery."""

import os
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from batchgate import metrics
from batchgate.jobs.dataset import Dataset
from batchgate.operators.series import Series
from batchgate.plans.sales import FIELDS, INCREMENTAL_PLAN
from batchgate.sources.arrivals import read_arriving_files
from batchgate.streaming import sales as live_sales
from batchgate.streaming.anomalies import StreamingAnomalyDetector
from batchgate.streaming.deliveries import summarize_destinations, start_delivery_stream
from batchgate.streaming.metrics import StreamingMetrics
from batchgate.streaming.quarantine import read_quarantine
from batchgate.streaming.repeats import DuplicateKeyAlerts
from batchgate.streaming.rows import RowRouter
from tests.deliveries import write_delivery, make_sales
from tests.odd_tables import make_sale
from tests.support import rows, table

TYPED_SALES_SCHEMA = (
    "batch_id bigint, store_name string, invoice_no string, sale_date string, "
    "sale_amount decimal(12,2), bottles_sold int"
)


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last sink write."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def run(spark, base_dir: Path, schema: str, micro_batches, start_query) -> None:
    landing_dir = str(base_dir / "landing")
    for micro_batch in micro_batches:
        table(spark, schema, micro_batch).coalesce(1).write.parquet(
            landing_dir, mode="append"
        )
        start_query(read_arriving_files(spark, landing_dir, schema)).awaitTermination()
    delete_last_commit(base_dir / "checkpoint")
    start_query(read_arriving_files(spark, landing_dir, schema)).awaitTermination()


def test_each_file_is_processed_exactly_once(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path / "output"), str(tmp_path / "metrics"))
    landing_dir = tmp_path / "landing"

    def process_available_files():
        plan = replace(INCREMENTAL_PLAN, profile=False)
        start_delivery_stream(
            spark, str(landing_dir), dataset.output_path, dataset.metrics_path, plan
        ).awaitTermination()

    write_delivery(landing_dir / "a.csv", make_sales(0, 3, zip_code="01234a"))
    process_available_files()
    write_delivery(
        landing_dir / "b.csv",
        make_sales(0, 2) + make_sales(2, 1, zip_code="503", bottles_sold=" 2"),
    )
    os.utime(write_delivery(landing_dir / "c.csv", make_sales(0, 2)), (10**9, 10**9))
    process_available_files()
    delete_last_commit(tmp_path / "metrics" / "bookmark")
    process_available_files()
    expected = [(1, "published", 3, 1), (2, "quarantine", 3, 2), (3, "published", 2, 1)]
    assert rows(summarize_destinations(dataset, "zip_code")) == expected
    assert ("503", " 2") in rows(read_quarantine(dataset), "zip_code", "bottles_sold")
    assert dataset.published().count() == 2


def test_invalid_rows_are_quarantined_without_blocking_valid_rows(spark, tmp_path):
    router = RowRouter(INCREMENTAL_PLAN, str(tmp_path))
    micro_batches = [
        [make_sale(1, zip_code="x")],
        [
            make_sale(2),
            make_sale(2),
            make_sale(3, zip_code="x", sale_amount="", store_name=None),
        ],
    ]
    run(
        spark,
        tmp_path,
        ", ".join(f"{field} string" for field in FIELDS),
        micro_batches,
        router.start,
    )
    expected = [
        ("output", "", 0),
        ("output", "01234", 0),
        ("output", "01234", 0),
        ("quarantine", "x", 2),
    ]
    assert rows(router.trace(spark, ["zip_code"])) == expected


def test_store_metrics_count_each_row_exactly_once(spark, tmp_path):
    micro_batches = [
        [(5, "a", "1", None, Decimal(-1), 1), (5, None, "2", None, None, None)],
        [(2, "a", "3", None, Decimal(3), None)],
    ]
    run(
        spark,
        tmp_path,
        TYPED_SALES_SCHEMA,
        micro_batches,
        lambda stream: live_sales.start_store_metrics(stream, str(tmp_path)),
    )
    assert set(rows(live_sales.read_store_metrics(spark, str(tmp_path)))) == {
        ("a", 2, 5, 0.5, 0.5, -1.0, 3.0, 1.0, 2.0),
        (None, 1, 5, 0.0, 1.0, None, None, None, None),
    }


def test_late_arriving_rows_update_daily_checks(spark, tmp_path):
    def make_row(invoice_no, sale_date):
        return 1, "a", invoice_no, sale_date, Decimal(1), 1

    micro_batches = [
        [
            make_row("x", "2018-01-01"),
            make_row("y", "2018-01-01"),
            make_row("x", "2019-06-01"),
            make_row("z", "2019-02-30"),
        ],
        [make_row("x", "2018-01-01"), make_row(None, "2018-01-01")],
        [make_row("x", "2018-01-01")],
    ]
    run(
        spark,
        tmp_path,
        TYPED_SALES_SCHEMA,
        micro_batches,
        lambda stream: live_sales.start_daily_checks(stream, str(tmp_path)),
    )
    daily_checks_df = live_sales.read_daily_checks(spark, str(tmp_path))
    assert set(
        rows(daily_checks_df, "sale_day", "n_rows", "invoice_uniqueness", "status")
    ) == {
        (date(2018, 1, 1), 5, 0.25, "Error"),
        (date(2019, 6, 1), 1, 1.0, "Success"),
        (None, 1, 1.0, "Error"),
    }


def test_streaming_metrics_match_batch_metrics(spark, tmp_path):
    schema = "a string, b string"
    metric_specs = {
        "pairs": metrics.uniqueness("a", "b"),
        "bs": metrics.count_distinct("b"),
    }
    micro_batches = [
        [("x, y", "z"), ("x", "y, z"), ("x", None)],
        [("x, y", "z"), ("x", "y, z"), ("x", None), ("x", "z")],
    ]
    streaming_metrics = StreamingMetrics([], metric_specs, str(tmp_path))
    run(spark, tmp_path, schema, micro_batches, streaming_metrics.start)
    expected_df = metrics.compute_scorecard(
        table(spark, schema, micro_batches[0] + micro_batches[1]), metric_specs
    )
    assert rows(streaming_metrics.current(spark)) == rows(expected_df) == [(0.2, 2)]


def test_state_store_holds_only_count_and_bounded_key_per_value(spark, tmp_path):
    def make_row(invoice_no):
        return 1, "a", invoice_no, "2018-01-01", Decimal(1), 1

    long_prefix = "x" * 5000
    micro_batches = [
        [make_row(f"{long_prefix}1"), make_row(f"{long_prefix}2"), make_row("")],
        [make_row(f"{long_prefix}1")],
    ]
    run(
        spark,
        tmp_path,
        TYPED_SALES_SCHEMA,
        micro_batches,
        lambda stream: live_sales.start_daily_checks(stream, str(tmp_path)),
    )
    assert rows(
        live_sales.read_daily_checks(spark, str(tmp_path)),
        "n_rows",
        "invoice_uniqueness",
    ) == [(4, 0.5)]
    operator_states = (
        spark.read.load(
            str(tmp_path / "checkpoint"), "statestore", operatorId=n
        ).collect()
        for n in (0, 1)
    )
    daily_state, frequency_state = sorted(operator_states, key=len)
    assert len(daily_state) == 1 and sorted(
        tuple(row.value) for row in frequency_state
    ) == [(1,), (1,), (2,)]
    assert all(len(str(tuple(row.key))) < 200 for row in frequency_state)


def test_detects_duplicate_keys_within_and_across_micro_batches(spark, tmp_path):
    alerts = DuplicateKeyAlerts("key", str(tmp_path))
    micro_batches = [
        [(1, "a"), (1, "a"), (1, "b"), (1, "b"), (1, None), (2, "a")],
        [(3, "a"), (3, "a"), (4, "a"), (4, None)],
    ]
    run(spark, tmp_path, "batch_id bigint, key string", micro_batches, alerts.start)
    assert rows(alerts.read(spark)) == [
        ("a", 2, 1, 1, 2),
        ("a", 3, 1, 2, 3),
        ("a", 4, 1, 1, 5),
    ]


def test_late_and_corrected_records_update_anomaly_status(spark, tmp_path):
    def make_point(series, batch_day, value, saved_day):
        return series, datetime(2022, 1, batch_day), value, datetime(2022, 2, saved_day)

    detector = StreamingAnomalyDetector(Series(("series",)), str(tmp_path))
    micro_batches = [
        [
            make_point("late", 1, 1.0, 1),
            make_point("late", 3, 10.0, 1),
            make_point("corrected", 1, 4.0, 1),
            make_point("corrected", 2, 4.0, 1),
        ],
        [
            make_point("late", 2, 9.0, 2),
            make_point("corrected", 2, 1.0, 5),
            make_point("corrected", 2, 8.0, 3),
            make_point("new", 1, 1.0, 1),
        ],
    ]
    schema = "series string, batch_time timestamp_ntz, metric_value double, saved_at timestamp_ntz"
    run(spark, tmp_path, schema, micro_batches, detector.start)
    assert rows(
        detector.current(spark), "series", "metric_value", "previous_value", "verdict"
    ) == [
        ("corrected", 1.0, 4.0, "decrease"),
        ("late", 10.0, 9.0, "pass"),
        ("new", 1.0, None, "skipped"),
    ]
    run(spark, tmp_path, schema, [[make_point("new", 2, 5.0, 6)]], detector.start)
    (last_update_dir,) = tmp_path.glob("status/*/_updates/2")
    assert rows(spark.read.parquet(str(last_update_dir)), "series") == [("new",)] * 2
    assert detector.current(spark).count() == 3
