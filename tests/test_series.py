"""Compare time series operators, gate replay and models with plain Python results on synthetic data."""

import random
from datetime import datetime, timedelta

from hypothesis import given
from hypothesis import strategies as st

from batchgate.operators.anomalies import (
    DOUBLING,
    DOUBLING_OR_HALVING,
    with_rate_verdict,
)
from batchgate.operators.gate_replay import advance_transitions, replay_gate
from batchgate.operators.imputation import predict_count
from batchgate.operators.series import Series
from batchgate.sources.history import MetricHistory
from tests.deliveries import get_file_mtimes
from tests.support import rows, table

SERIES = Series(("dataset_id",))
SCHEMA = "dataset_id bigint, batch_time timestamp_ntz, metric_value double, accepted boolean, saved_at timestamp_ntz"
START_TIME = datetime(2022, 1, 1)


def hours_after_start(hours):
    return START_TIME + timedelta(hours=hours)


def test_rate_of_change_verdicts(spark):
    values = [10, 20, 41, 20, 10, 0, 0, 5, 0, -1]
    points_df = SERIES.with_previous(
        table(
            spark,
            SCHEMA,
            [
                (1, hours_after_start(i), v, True, START_TIME)
                for i, v in enumerate(values)
            ],
        )
    )
    two_sided, increase_only = (
        [r.verdict for r in with_rate_verdict(points_df, bounds).collect()]
        for bounds in (DOUBLING_OR_HALVING, DOUBLING)
    )
    assert (
        two_sided
        == "skipped pass increase decrease pass decrease pass increase decrease decrease".split()
    )
    assert increase_only == [
        verdict.replace("decrease", "pass") for verdict in two_sided
    ]


def test_skewed_series_forward_fills_across_ranges_without_eligible_points(
    spark, at_scale
):
    rng = random.Random(3)
    points = [
        (1, hours_after_start(i / 200), float(i), rng.random() < 0.1, START_TIME)
        for i in range(200)
    ]
    points += [
        (2, hours_after_start(30 * i), float(i), True, START_TIME) for i in range(3)
    ]
    expected, last_accepted = [], {}
    for dataset_id, batch_time, value, accepted, _ in points:
        expected.append(
            (dataset_id, batch_time, *last_accepted.get(dataset_id, (None, None)))
        )
        if accepted:
            last_accepted[dataset_id] = batch_time, value
    result = SERIES.with_previous(table(spark, SCHEMA, points), "accepted")
    assert set(
        rows(result, "dataset_id", "batch_time", "previous_time", "previous_value")
    ) == set(expected)
    assert result.count() == len(points)


def replay_in_order(sizes, baseline=None):
    for size in sizes:
        accepted = (
            size > 0 if baseline is None else baseline / 2 <= size <= baseline * 2
        )
        yield baseline, accepted
        baseline = size if accepted else baseline
    yield baseline, None


SIZE_STRATEGY = st.sampled_from(
    [0, -1, 0.5, 1, 1.5, 2, 3, 4, 6, 8, 12, 16, 33]
) | st.floats(1e-3, 1e3)


@given(
    st.lists(SIZE_STRATEGY, max_size=40), SIZE_STRATEGY.filter(lambda size: size > 0)
)
def test_transitions_match_sequential_replay_for_any_baseline(sizes, baseline):
    transitions = []
    for size in sizes:
        transitions = advance_transitions(transitions, size, 2.0)
    final_baselines = [t.exit for t in transitions if t.low <= baseline <= t.high] or [
        baseline
    ]
    assert final_baselines == [list(replay_in_order(sizes, baseline))[-1][0]]
    assert len(transitions) <= 21


def test_gate_replay_is_exact_across_range_partitions(spark):
    rng = random.Random(5)
    lengths = {0: 600, 1: 3, 2: 250, 3: 1}
    series = {
        key: [rng.choice([0, 1, 2, 3, 5, 9, 40, 70.0]) for _ in range(n)]
        for key, n in lengths.items()
    }
    series[4] = [0.0] * 300 + [1.0] + [50.0] * 300 + [2.0]
    points = [
        (key, i, float(size))
        for key, sizes in series.items()
        for i, size in enumerate(sizes)
    ]
    decisions = [
        step for sizes in series.values() for step in list(replay_in_order(sizes))[:-1]
    ]

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "23")
    result = replay_gate(
        table(session, "k int, t int, size double", points), "k", "t", "size"
    )
    assert rows(result) == [
        point + decision for point, decision in zip(points, decisions)
    ]


def test_history_keeps_latest_record_regardless_of_write_order(spark, tmp_path):
    original = (1, hours_after_start(0), 5.0, True, hours_after_start(1))
    correction = (1, hours_after_start(0), None, False, hours_after_start(2))
    other_month = (1, hours_after_start(2000), 7.0, True, hours_after_start(2001))
    history = MetricHistory(spark, str(tmp_path / "history"), SCHEMA, SERIES)
    assert history.load().isEmpty()
    history.save(table(spark, SCHEMA, [correction, other_month]))
    other_month_files = sorted((tmp_path / "history" / "period=202203").iterdir())
    history.save(table(spark, SCHEMA, [original, original]))
    assert set(rows(history.load())) == {correction, other_month}
    assert (
        sorted((tmp_path / "history" / "period=202203").iterdir()) == other_month_files
    )


def test_history_save_is_append_only_and_compaction_preserves_results(spark, tmp_path):
    history = MetricHistory(spark, str(tmp_path), SCHEMA, SERIES)
    points = [
        (1, hours_after_start(hour), 5.0, True, hours_after_start(50))
        for hour in range(20)
    ]
    correction = (1, hours_after_start(3), 9.0, False, hours_after_start(51))
    history.save(table(spark, SCHEMA, points))
    mtimes_before = get_file_mtimes(tmp_path / "period=202201")
    history.save(table(spark, SCHEMA, [correction]))
    mtimes_after = get_file_mtimes(tmp_path / "period=202201")
    new_files = [
        str(path)
        for path in mtimes_after.keys() - mtimes_before.keys()
        if path.suffix == ".parquet"
    ]
    assert mtimes_before.items() <= mtimes_after.items() and rows(
        spark.read.parquet(*new_files)
    ) == [correction]

    expected = {*points[:3], correction, *points[4:]}
    assert set(rows(history.load())) == expected
    history.compact()
    assert set(rows(history.load())) == expected and spark.read.parquet(
        str(tmp_path)
    ).count() == len(points)


def test_count_prediction_handles_mixed_units_and_unseen_keys(spark):
    schema = "item int, n int, volume double, price double"
    litre_rows = [(1, 2, 1.5, 20.0)] * 3 + [
        (1, 2, 0.4, 20.0),
        (1, -4, -3.0, -4000.0),
        (1, 0, 1.0, 1.0),
    ]
    gallon_only_rows = [(2, 12, 3.17, 60.0)]
    cases = {
        (1, None, 9.0, 120.0): 12,
        (1, None, 2.38, 120.0): 12,
        (1, None, 9.0, 12000.0): 12,
        (1, None, None, 60.0): 6,
        (1, None, -1.5, -20.0): -2,
        (2, None, 6.0, 30.0): 6,
        (None, None, 3.0, None): 4,
        (3, None, None, None): 1,
    }
    args = table(spark, schema, cases), "n", "item", "volume", "price", [3.785]
    predictions_df = predict_count(
        table(spark, schema, litre_rows + gallon_only_rows), *args
    )
    assert {row[:4]: row.predicted for row in predictions_df.collect()} == cases
    assert set(rows(predict_count(table(spark, schema, []), *args), "predicted")) == {
        (1,)
    }
