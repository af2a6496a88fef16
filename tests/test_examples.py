"""Small synthetic test cases with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from batchgate.functions.parsing import plain_integer
from batchgate.jobs.ledger import compact_states
from batchgate.operators import rules, state
from batchgate.operators.expectations import find_long_gaps
from batchgate.operators.series import Series
from batchgate.queries import history, ledger, states, validation
from batchgate.sources.tables import load_table, replace_table
from batchgate.streaming.micro_batches import UpsertLog
from tests.odd_tables import make_sale
from tests.support import assert_same_rows, data_dir, rows, table

RULES_SCHEMA = """rule_id long, check_name string, check_level string, rule_kind string, field_name string,
    regex_text string, lower_bound double, upper_bound double"""


@pytest.fixture
def batches(spark):
    records = [(1, "a1", 2), (1, "a1", None), (1, "b", 4), (2, None, -1)]
    return table(spark, "batch int, code string, units int", records)


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes records as Parquet tables with the standard schemas and returns their directory."""

    def write_tables(**records_by_table: list[dict]) -> str:
        for name, records in records_by_table.items():
            schema = pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet")
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


def make_ledger_rows(stores_by_batch: dict[int, str]) -> list[dict]:
    """Build one ledger row per character in each batch's string, using the character as the store name."""
    return [
        {"batch_id": batch_id, "store_name": store}
        for batch_id, stores in stores_by_batch.items()
        for store in stores
    ]


def test_histogram_drift(spark, tables):
    drift_df = history.histogram_drift(
        spark, tables(sales_ledger=make_ledger_rows({1: "aaab", 5: "ac"}))
    )
    assert rows(drift_df.filter("field_name IN ('store_name', 'zip_code')")) == [
        (5, "store_name", 1, 0.5, 0.5, 1, 1),
        (5, "zip_code", 1, 0.0, 0.0, 0, 0),
    ]


def test_store_size_anomalies(spark, tables):
    tables_dir = tables(
        sales_ledger=make_ledger_rows({1: "abbbcdd", 2: "aaabddddn", 3: "aaabcdd"})
    )
    assert rows(history.anomaly_store_sizes(spark, tables_dir)) == [
        ("a", 2, 3, 1, "increase"),
        ("b", 2, 1, 3, "decrease"),
        ("c", 2, 0, 1, "silent"),
        ("c", 3, 1, 0, "resumed"),
        ("n", 3, 0, 1, "silent"),
    ]


def test_date_plausibility(spark, tables):
    sale_dates = [
        None,
        "3/2/2022",
        "2022-02-30",
        "2022-03-03",
        "2022-03-02",
        "2022-01-01",
        "2021-12-31",
    ]
    feed = [{"batch_id": 1, "sale_date": day} for day in sale_dates] + [
        {"batch_id": 2, "sale_date": "2022-03-02"}
    ]
    tables_dir = tables(
        sales_feed=feed,
        feed_batches=[{"batch_id": 1, "received_at": datetime(2022, 3, 2, 8)}],
    )
    assert rows(
        validation.date_plausibility(spark, tables_dir),
        "batch_id",
        "verdict",
        "n_rows",
        "first_date",
    ) == [
        (1, "bad_shape", 1, None),
        (1, "future", 1, date(2022, 3, 3)),
        (1, "impossible", 1, None),
        (1, "late", 1, date(2021, 12, 31)),
        (1, "missing", 1, None),
        (1, "ok", 2, date(2022, 1, 1)),
        (2, "unregistered", 1, date(2022, 3, 2)),
    ]


def test_rolling_and_monthly_states(spark, tables):
    def make_state(month, day, n, mean):
        counts = {"n_rows": n, "n_present": n, "n_negative": 0, "m2": 0.0}
        values = dict.fromkeys(("min_value", "max_value", "mean_value"), mean)
        return {
            "dataset_id": 1,
            "field_name": "x",
            "batch_time": datetime(2022, month, day),
            **counts,
            **values,
        }

    tables_dir = tables(
        scalar_states=[
            make_state(1, 4, 1, 8.0),
            *[make_state(1, 31, 3, 4.0)] * 2,
            make_state(2, 1, 1, 0.0),
        ]
    )
    assert rows(
        states.state_rolling_window(spark, tables_dir),
        "batch_day",
        "n_batches",
        "n_rows",
        "maximum",
        "mean",
    ) == [
        (date(2022, 1, 4), 1, 1, 8.0, 8.0),
        (date(2022, 1, 31), 2, 4, 8.0, 5.0),
        (date(2022, 2, 1), 2, 4, 4.0, 3.0),
    ]
    assert rows(
        states.state_compaction(spark, tables_dir),
        "month",
        "n_batches",
        "n_rows",
        "mean_value",
        "m2",
    ) == [
        (date(2022, 1, 1), 2, 4, 5.0, 12.0),
        (date(2022, 2, 1), 1, 1, 0.0, 0.0),
    ]


def test_conflicting_values(spark, tables):
    store_zips = [
        ("a", "1"),
        ("a", "1"),
        ("a", "2"),
        ("a", None),
        ("b", "3"),
        ("b", "3"),
    ]
    tables_dir = tables(
        sales_ledger=[
            {"batch_id": 1, "store_name": store, "zip_code": code}
            for store, code in store_zips
        ]
    )
    conflicts_df = validation.conflicting_values(spark, tables_dir)
    assert rows(
        conflicts_df, "key_value", "n_rows", "n_values", "usual_value", "n_conflicting"
    ) == [("a", 3, 2, "1", 1)]


def test_accepts_legacy_formats_and_repairs_number_formats(spark, tables):
    legacy = {"folder_year": 2020, "sale_date": "05/04/2020", "volume_sold": "10"}
    current = {"folder_year": 2022}
    feed = [
        make_sale(1, batch_id=1, **legacy),
        make_sale(2, batch_id=2, **legacy | current),
        make_sale(
            3, batch_id=3, sale_amount="$1,204.80", bottles_sold="12.0", **current
        ),
        make_sale(4, batch_id=4, sale_amount="0,75", **current),
        make_sale(5, batch_id=4, bottles_sold="1.000", **current),
    ]
    tables_dir = tables(sales_feed=feed)
    assert rows(ledger.reject_repair(spark, tables_dir)) == [
        (3, 1, 1, True),
        (4, 2, 1, False),
    ]
    assert rows(
        ledger.legacy_admission_job(spark, tables_dir),
        "batch_id",
        "outcome",
        "published_liters",
    ) == [
        (1, "published", Decimal("37.85")),
        (2, "failed_checks", None),
        (3, "invalid_rows", None),
        (4, "invalid_rows", None),
    ]


def test_evaluates_declared_rules(spark, batches, monkeypatch):
    monkeypatch.setattr(rules, "METRICS_PER_PASS", 2)
    rule_rows = [
        (1, "Shape", "Warning", "pattern", "code", "a[0-9]", 0.5, None),
        (2, "Shape", "Warning", "size", "ignored", None, None, 3.0),
        (3, "Units", "Error", "mean", "units", None, 3.0, 3.0),
        (4, "Nonsense", "Other", "pattern", "code", "(", None, None),
        (5, "Nonsense", "Other", "mean", "code", None, None, None),
    ]
    results_df = rules.evaluate_rules(
        batches, table(spark, RULES_SCHEMA, rule_rows), ["code", "units"], ["batch"]
    )
    assert rows(
        results_df, "batch", "rule_id", "metric_value", "status", "check_status"
    ) == [
        (1, 1, 2 / 3, "Success", "Success"),
        (1, 2, 3.0, "Success", "Success"),
        (1, 3, 3.0, "Success", "Success"),
        (1, 4, None, "Failure", "Warning"),
        (1, 5, None, "Failure", "Warning"),
        (2, 1, 0.0, "Failure", "Warning"),
        (2, 2, 1.0, "Success", "Warning"),
        (2, 3, -1.0, "Failure", "Error"),
        (2, 4, None, "Failure", "Warning"),
        (2, 5, None, "Failure", "Warning"),
    ]


def test_evaluates_twenty_thousand_rules(spark, batches):
    rule_rows = [
        (n, "Many", "Error", "maximum", "units", None, float(n), None)
        for n in range(20_000)
    ]
    results_df = rules.evaluate_rules(
        batches, table(spark, RULES_SCHEMA, rule_rows), ["units"], ["batch"]
    )
    assert rows(results_df.groupBy("status").count()) == [
        ("Failure", 39_995),
        ("Success", 5),
    ]


def test_flags_ongoing_gap(spark):
    days = {"stopped": (1, 2, 3), "paused": (1, 2, 3, 4, 9), "once": (1,)}
    records = [
        (name, datetime(2022, 1, day), 1.0) for name in days for day in days[name]
    ]
    points_df = table(
        spark, "name string, batch_time timestamp_ntz, metric_value double", records
    )
    assert rows(
        find_long_gaps(points_df, Series(("name",)), 2, "timestamp_ntz'2022-01-10'")
    ) == [
        ("paused", datetime(2022, 1, 9), datetime(2022, 1, 4), 120.0, 48.0),
        ("stopped", None, datetime(2022, 1, 3), 168.0, 24.0),
    ]


def test_ambiguous_thousands_separator_is_not_repaired(spark):
    repaired_df = table(
        spark, "n string", [("12.0",), ("12.00",), ("1.000",), ("3.0000",)]
    ).selectExpr(plain_integer("n"))
    assert [row[0] for row in repaired_df.collect()] == ["12", "12", "1.000", "3"]


def test_state_compaction_preserves_merged_metrics(spark, tmp_path, at_scale):
    states_df = load_table(spark, data_dir("sf0.001"), "scalar_states")
    group_cols = ["dataset_id"]
    replace_table(states_df, str(tmp_path))
    n_states = compact_states(spark, str(tmp_path), group_cols).count()
    compacted_df = compact_states(spark, str(tmp_path), group_cols)
    assert compacted_df.count() == n_states < states_df.count() / 3
    columns = (
        *group_cols,
        "field_name",
        "n_batches",
        "n_rows",
        "n_present",
        "min_value",
        "max_value",
        "mean_value",
        "m2",
    )
    expected_df = state.merge_scalars(
        state.normalize_saved_scalars(states_df), group_cols
    )
    assert_same_rows(
        rows(state.merge_saved_scalars(compacted_df, group_cols), *columns),
        rows(expected_df, *columns),
    )


def test_upsert_log_is_compacted_and_idempotent(spark, tmp_path):
    log = UpsertLog(spark, str(tmp_path), ["key"], max_updates=2)
    latest_by_key = {}
    for epoch in (0, 1, 2, 2, 3, 4, 4, 5, 6):
        key = "first" if epoch == 0 else f"key {epoch % 2}"
        log.write(table(spark, "key string, value int", [(key, epoch)]), epoch)
        latest_by_key[key] = epoch
        assert rows(log.read()) == sorted(latest_by_key.items())
    assert log.versions().count() == 4 and len(list(tmp_path.glob("*/_updates/*"))) == 3
