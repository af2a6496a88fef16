"""Tests for approximate, sampling and model-based queries, checked against exact results or holdout rows."""

import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from batchgate.queries import (
    history,
    ledger,
    metrics,
    profiles,
    shared_sql,
    states,
    validation,
)
from tests.support import (
    assert_approx_count,
    assert_approx_quantile,
    data_dir,
    create_duckdb_connection,
)


@pytest.fixture(params=["odd rows", "enough rows to fill the sketches"])
def tables(request, odd_tables):
    return odd_tables if request.param == "odd rows" else data_dir("sf0.1")


def query_values_by_group(tables_dir, sql):
    """Run the query in DuckDB and return the last column's non-null values, grouped by the other columns."""
    values_by_group = defaultdict(list)
    for *key, value in create_duckdb_connection(tables_dir).sql(sql).fetchall():
        values_by_group[tuple(key)] += [] if value is None else [value]
    return values_by_group


def test_median_per_store(spark, tables):
    exact = query_values_by_group(
        tables,
        shared_sql.unpivot_fields(
            "sales_ledger", shared_sql.MEASURES, "store_name", "DOUBLE"
        ),
    )
    result = metrics.metric_approx_median(spark, tables).collect()
    assert len(result) == len(exact)
    for store, field, n_values, median in result:
        assert n_values == len(exact[store, field]) and (median is None) == (
            n_values == 0
        )
        assert_approx_quantile(median, exact[store, field])


def test_quantiles_per_batch(spark, tables):
    exact = query_values_by_group(
        tables,
        shared_sql.unpivot_fields(
            "sales_ledger", shared_sql.MEASURES, data_type="DOUBLE"
        ),
    )
    result = metrics.metric_quantiles(spark, tables).collect()
    assert len(result) == len(exact) * len(metrics.QUANTILE_RANKS)
    for batch_id, field, rank, estimate in result:
        assert (estimate is None) == (not exact[batch_id, field])
        assert_approx_quantile(estimate, exact[batch_id, field], rank)


def test_cumulative_median(spark, tables):
    exact = query_values_by_group(
        tables,
        shared_sql.unpivot_fields(
            "sales_ledger", shared_sql.MEASURES, data_type="DOUBLE"
        ),
    )
    result = sorted(states.cumulative_median(spark, tables).collect())
    cumulative_values = defaultdict(list)
    assert len(result) == len(exact)
    for batch_id, field, n_values, median in result:
        cumulative_values[field] += exact[batch_id, field]
        assert n_values == len(cumulative_values[field]) and (median is None) == (
            n_values == 0
        )
        assert_approx_quantile(median, cumulative_values[field])


def test_per_batch_and_cumulative_distinct_estimates(spark, tables):
    exact = query_values_by_group(tables, shared_sql.unpivot_fields("sales_feed"))
    result = profiles.profile_columns(spark, tables).collect()
    assert len(result) == len(exact)
    for batch_id, field, n_rows, completeness, estimate in result:
        assert completeness == len(exact[batch_id, field]) / n_rows
        assert_approx_count(estimate, len(set(exact[batch_id, field])))

    cumulative_counts = defaultdict(Counter)
    for batch_id, field, n_values, estimate in sorted(
        states.cumulative_distinct_estimate(spark, tables).collect()
    ):
        cumulative_counts[field].update(exact[batch_id, field])
        assert n_values == cumulative_counts[field].total()
        assert_approx_count(estimate, len(cumulative_counts[field]))


def assert_estimates_match(row, values):
    numbers = [float(value) for value in values]
    exact = (
        min(numbers),
        max(numbers),
        statistics.fmean(numbers),
        statistics.pstdev(numbers),
    )
    assert (row.minimum, row.maximum, row.mean, row.stddev) == pytest.approx(
        exact, rel=1e-9
    )
    assert_approx_quantile(row.approx_median, numbers)


def test_numeric_profile_of_string_columns(spark, odd_tables):
    numeric_values = query_values_by_group(
        odd_tables,
        f"""SELECT * FROM ({shared_sql.unpivot_fields("sales_feed")}) QUALIFY
        bool_and(regexp_full_match(v, '[+-]?[0-9]*\\.?[0-9]+')) OVER (PARTITION BY batch_id, field_name)""",
    )
    result = profiles.profile_numeric(spark, odd_tables).collect()
    assert {(row.batch_id, row.field_name) for row in result} == set(numeric_values)
    for row in result:
        assert row.n_values == len(numeric_values[row.batch_id, row.field_name])
        assert_estimates_match(row, numeric_values[row.batch_id, row.field_name])


def test_profile_report(spark, odd_tables):
    valid_sql = (
        f"SELECT * FROM sales_feed WHERE NOT {shared_sql.is_invalid('bottles_sold')}"
    )
    exact = (
        create_duckdb_connection(odd_tables)
        .sql(f"SELECT {shared_sql.CLEANED_TYPED_COLUMNS} FROM ({valid_sql})")
        .fetchall()
    )
    result = {
        row.field_name: row
        for row in profiles.profile_report(spark, odd_tables).collect()
    }
    assert set(result) == set(shared_sql.FIELDS)
    for field, column in zip(shared_sql.FIELDS, zip(*exact)):
        row, values = result[field], [value for value in column if value is not None]
        assert (row.n_rows, row.completeness) == (
            len(column),
            len(values) / len(column),
        )
        assert_approx_count(row.approx_distinct, len(set(values)))
        if field in shared_sql.NUMERIC_FIELDS:
            assert_estimates_match(row, values)
        else:
            assert row.mean is None and row.approx_median is None


def test_reject_sample(spark, odd_tables):
    sql = f"SELECT batch_id, ({shared_sql.FIELDS_SQL}) FROM sales_feed WHERE {shared_sql.is_invalid('bottles_sold')}"
    invalid_by_batch = query_values_by_group(odd_tables, sql)
    samples = defaultdict(list)
    for batch, sample_no, n_invalid, *raw in sorted(
        validation.contract_reject_sample(spark, odd_tables).collect()
    ):
        samples[batch,].append(tuple(raw))
        assert (sample_no, n_invalid) == (
            len(samples[batch,]),
            len(invalid_by_batch[batch,]),
        )
    for batch, invalid_rows in invalid_by_batch.items():
        assert len(samples[batch]) == min(10, len(invalid_rows)) and Counter(
            samples[batch]
        ) <= Counter(invalid_rows)


def test_size_forecast_outperforms_median_baseline(spark, tables):
    sizes = query_values_by_group(
        tables,
        f"""SELECT dataset_id, (batch_time, metric_value) FROM ({shared_sql.LATEST_METRIC_RECORDS})
        WHERE field_name = '*' AND metric_name = 'Size' AND isfinite(metric_value)""",
    )
    baseline = {}
    for (dataset_id,), points in sizes.items():
        cutoff = max(points)[0] - timedelta(days=14)
        training_sizes = [size for time, size in points if time <= cutoff]
        if len(training_sizes) >= 28:
            baseline |= {
                (dataset_id, time): statistics.median(training_sizes)
                for time, _ in points
                if time > cutoff
            }

    result = history.learned_size_forecast(spark, tables).collect()
    assert sorted((row.dataset_id, row.batch_time) for row in result) == sorted(
        baseline
    )
    for _, _, size, expected, is_anomaly in result:
        assert expected >= 0 and is_anomaly == (
            size > 2 * expected or size < expected / 2
        )
    eval_rows = [row for row in result if row.batch_size > 0]
    median_error = statistics.median(
        abs(row.expected_size / row.batch_size - 1) for row in eval_rows
    )
    assert median_error <= 0.75 * statistics.median(
        abs(baseline[row[:2]] / row.batch_size - 1) for row in eval_rows
    )


def test_bottle_imputation_is_accurate_on_holdout_batch(spark, tables):
    connection = create_duckdb_connection(tables)
    is_latest_batch = "batch_id = (SELECT max(batch_id) FROM sales_ledger)"
    target_rows = connection.sql(
        f"SELECT 1 FROM sales_ledger WHERE {is_latest_batch} OR bottles_sold IS NULL"
    ).fetchall()
    result = ledger.learned_bottles_fill(spark, tables).collect()
    assert len(result) == len(target_rows) and all(
        row.predicted_bottles is not None for row in result
    )
    is_correct = [
        row.predicted_bottles == row.bottles_sold
        for row in result
        if row.bottles_sold is not None
    ]
    assert statistics.fmean(is_correct) >= 0.8


def test_bottle_imputation_does_not_leak_holdout_labels(spark, tmp_path):
    source_dir = data_dir("sf0.001")
    ledger_table = pq.read_table(f"{source_dir}/sales_ledger.parquet")
    is_latest_batch = pc.equal(
        ledger_table["batch_id"], pc.max(ledger_table["batch_id"])
    )
    altered_labels = pc.if_else(
        is_latest_batch, pa.scalar(999, pa.int32()), ledger_table["bottles_sold"]
    )
    col_index = ledger_table.schema.get_field_index("bottles_sold")
    pq.write_table(
        ledger_table.set_column(col_index, "bottles_sold", altered_labels),
        tmp_path / "sales_ledger.parquet",
    )

    before_df, after_df = (
        ledger.learned_bottles_fill(spark, path).drop("bottles_sold")
        for path in (source_dir, tmp_path)
    )
    assert Counter(before_df.collect()) == Counter(after_df.collect())
