"""Compare metrics from merged states with metrics computed directly from synthetic rows."""

import random

import pytest

from batchgate import Check, metrics
from batchgate.operators.cumulative import (
    compact_frequencies,
    running_frequencies,
    running_statistics,
)
from batchgate.operators.frequencies import count_values
from batchgate.operators.state import compute_state
from batchgate.sources.state_store import StateStore
from tests.support import assert_same_rows, rows, table

SCHEMA = "batch_id bigint, word string, x double"
METRICS = {
    "size": metrics.size(),
    "completeness": metrics.completeness("x"),
    "non_negative": metrics.non_negative("x"),
    "pattern": metrics.pattern_match("word", "w1.*"),
    "minimum": metrics.minimum("x"),
    "maximum": metrics.maximum("x"),
    "mean": metrics.mean("x"),
    "stddev": metrics.standard_deviation("x"),
    "median": metrics.approx_quantile("x"),
    "distinct": metrics.count_distinct("word"),
    "approx_distinct": metrics.approx_count_distinct("word"),
    "uniqueness": metrics.uniqueness("word"),
    "pair_uniqueness": metrics.uniqueness("word", "batch_id"),
}
REQUIRED_STATISTICS = metrics.get_required_statistics(METRICS.values())


@pytest.fixture
def batches(spark):
    rng = random.Random(7)
    words = [None, "", *(f"w{i}" for i in range(150))]
    records = [
        (rng.randrange(1, 6), rng.choice(words), rng.choice([None, rng.gauss(1, 3)]))
        for _ in range(200)
    ]
    return table(
        spark, SCHEMA, [*records, (0, None, None), (3, "w1", 1e6), (9, None, None)]
    )


def test_merged_state_matches_direct_metrics_regardless_of_merge_grouping(batches):
    expected = rows(metrics.compute_scorecard(batches, METRICS))
    state = compute_state(
        batches.selectExpr("*", "batch_id > 2 AS half"),
        REQUIRED_STATISTICS,
        ["half", "batch_id"],
    )
    for merged_state in (state.merge(), state.merge(["half"]).merge()):
        assert_same_rows(
            rows(metrics.to_metric_columns(merged_state.statistics(), METRICS)),
            expected,
        )


def test_running_state_matches_cumulative_metrics_at_each_batch(batches):
    state = compute_state(batches, REQUIRED_STATISTICS, ["batch_id"])
    running_df = metrics.to_metric_columns(
        running_statistics(state, "batch_id"), METRICS, ["batch_id"]
    )
    prefixes_df = batches.selectExpr(
        "explode(filter(array(0L, 1, 2, 3, 4, 5, 9), b -> b >= batch_id)) AS upto", "*"
    )
    assert_same_rows(
        rows(running_df),
        rows(metrics.compute_scorecard(prefixes_df, METRICS, ["upto"])),
    )


def test_compaction_preserves_running_frequencies_for_batch_subsets(batches):
    counts_df = count_values(batches, ["word"], ["batch_id"])
    compacted_df = compact_frequencies(counts_df, "batch_id")
    assert compacted_df.count() < counts_df.count()
    for predicate in ("TRUE", "batch_id NOT IN (1, 4)"):
        expected_df, actual_df = (
            running_frequencies(df.filter(predicate), "batch_id")
            for df in (counts_df, compacted_df)
        )
        assert rows(actual_df) == rows(expected_df)


def test_stddev_is_numerically_stable_with_large_mean(spark):
    records = [(i % 4, "", 1e12 + (i % 2) / 4) for i in range(40)] + [
        (i % 3, "equal", 0.1) for i in range(31)
    ]
    state = compute_state(
        table(spark, SCHEMA, records), REQUIRED_STATISTICS, ["word", "batch_id"]
    ).merge(["word"])
    metrics_df = metrics.to_metric_columns(
        state.statistics(["word"]), METRICS, ["word"]
    )
    assert rows(metrics_df, "word", "mean", "stddev") == [
        ("", 1e12 + 0.125, 0.125),
        ("equal", 0.1, 0.0),
    ]


def test_merged_state_detects_duplicates_across_batches(spark):
    df = table(
        spark, SCHEMA, [(1, "a", 0.0), (1, "b", 0.0), (2, "b", 0.0), (2, "c", 0.0)]
    )
    state = compute_state(df, REQUIRED_STATISTICS, ["batch_id"])
    checks = [Check("key").is_unique("word")]
    assert (
        rows(state.verify(checks, by=["batch_id"]).results(), "status")
        == [("Success",)] * 2
    )
    assert rows(state.merge().verify(checks).results(), "metric_value", "status") == [
        (0.5, "Failure")
    ]


def test_state_store_overwrites_only_incoming_batches(spark, tmp_path):
    store = StateStore(spark, str(tmp_path / "states"))
    assert store.load().scalars.isEmpty()
    (tmp_path / "states" / "scalars").mkdir(parents=True)
    assert store.load().scalars.isEmpty()

    for records in ([(1, "a", 1.0), (2, "b", 2.0), (2, "c", 4.0)], [(2, None, 5.0)]):
        store.save(
            compute_state(
                table(spark, SCHEMA, records), REQUIRED_STATISTICS, ["batch_id"]
            )
        )
    metrics_df = metrics.to_metric_columns(store.load().merge().statistics(), METRICS)
    assert rows(metrics_df, "size", "mean", "distinct", "median") == [(2, 3.0, 1, 1.0)]
