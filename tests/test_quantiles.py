"""Tests for deterministic quantile estimates and the load gate that depends on them."""

import math
import random

import pytest

from batchgate import metrics
from batchgate.jobs.load_gate import get_baseline_results, gate_loads
from batchgate.operators.cumulative import running_statistics
from batchgate.operators.state import compute_state
from batchgate.plans.sales import MEASURES
from tests.support import rows, table

RANKS = (0, 0.25, 0.5, 0.9, 1)
QUANTILE_METRICS = {
    f"q{i}": metrics.repeatable_quantile("x", rank) for i, rank in enumerate(RANKS)
}
REQUIRED_STATISTICS = metrics.get_required_statistics(
    [*QUANTILE_METRICS.values(), metrics.mean("x")]
)


def approx_expected_quantile(values: list, rank: float = 0.5):
    if not values:
        return None
    return pytest.approx(
        float(sorted(values)[max(math.ceil(rank * len(values)), 1) - 1]),
        rel=0.0055,
        abs=0,
    )


def assert_matches_exact_median_gate(results: list[tuple], records: list[dict]) -> None:
    """Assert that the gate results match validating each batch in order using its exact values."""
    actual, published_rows = {result[:2]: result[2:] for result in results}, []
    batch_ids = sorted({record["batch_id"] for record in records})
    assert len(results) == len(actual) == len(batch_ids) * len(MEASURES)
    for batch_id in batch_ids:
        batch_rows = [record for record in records if record["batch_id"] == batch_id]
        passed = all(actual[batch_id, field][3] != "Failure" for field in MEASURES)
        for field in MEASURES:
            values, baseline_values = (
                [row[field] for row in subset if row.get(field) is not None]
                for subset in (batch_rows, published_rows)
            )
            _, median, baseline, *_ = actual[batch_id, field]
            is_skipped = median is None or baseline is None or baseline <= 0
            status = (
                "Skipped"
                if is_skipped
                else "Success" if baseline / 2 <= median <= 2 * baseline else "Failure"
            )
            assert actual[batch_id, field] == (
                len(values),
                approx_expected_quantile(values),
                approx_expected_quantile(baseline_values),
                status,
                passed,
            )
        published_rows += batch_rows if passed else []


def test_estimates_are_accurate_and_invariant_to_ordering_partitioning_and_merging(
    spark,
):
    rng = random.Random(0)
    values = [
        rng.choice([-1, 1, 1, 1]) * rng.lognormvariate(0, 30) for _ in range(30_000)
    ] + [0.0] * 500
    estimates = set()
    for n_partitions in (1, 7):
        rng.shuffle(values)
        input_df = table(
            spark,
            "part int, x double",
            [(i % n_partitions, x) for i, x in enumerate([*values, None])],
        )
        state = compute_state(
            input_df.repartition(n_partitions), REQUIRED_STATISTICS, ["part"]
        )
        cumulative_df = metrics.to_metric_columns(
            running_statistics(state, "part"), QUANTILE_METRICS, ["part"]
        )
        estimates |= {
            *rows(metrics.compute_scorecard(input_df, QUANTILE_METRICS)),
            rows(cumulative_df)[-1][1:],
        }
        estimates |= {
            *rows(
                metrics.to_metric_columns(state.merge().statistics(), QUANTILE_METRICS)
            )
        }
    assert list(estimates) == [
        tuple(approx_expected_quantile(values, rank) for rank in RANKS)
    ]


def test_median_handles_edge_case_values(spark):
    groups = [
        [None],
        [0.0, -0.0],
        [-4.0],
        [5e-324],
        [1e308],
        [math.nan],
        [-math.inf],
        [1.0, 2.0],
        [7.3],
        [14.6],
    ]
    input_df = table(
        spark,
        "part int, x double",
        [(i, x) for i, group in enumerate(groups) for x in group],
    )
    medians = [
        row[1]
        for row in rows(
            metrics.compute_scorecard(
                input_df, {"m": metrics.repeatable_quantile("x")}, ["part"]
            )
        )
    ]
    assert medians[:8] == [
        None,
        0,
        -4,
        5e-324,
        approx_expected_quantile([1e308]),
        math.inf,
        -math.inf,
        1,
    ]
    assert medians[9] == 2 * medians[8]
    assert rows(metrics.compute_scorecard(input_df.limit(0), QUANTILE_METRICS)) == [
        (None,) * len(RANKS)
    ]
