import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from batchgate.sources import count_runs
from batchgate.sources.count_runs import ValueCountStore
from tests.deliveries import get_file_mtimes
from tests.support import rows, table

COUNTS_SCHEMA = "field_name string, field_value string, n_rows bigint"


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(count_runs, "MIN_BUCKET_VALUES", 20)


def keys(spark, start: int, count: int):
    return spark.range(start, start + count).selectExpr(
        "'id' field_name", "sha1(string(id)) field_value", "1L n_rows"
    )


def corrupt_other_buckets(run_dir: Path, excluded_buckets=()) -> int:
    """Corrupt the count files outside ``excluded_buckets``, so that reading any of them fails the test."""
    part_files = [
        path
        for path in run_dir.glob("counts/*/*.parquet")
        if path.parent.name not in excluded_buckets
    ]
    for path in part_files:
        path.write_bytes(b"made unreadable")
    return len(part_files)


def test_store_matches_counter_after_random_deltas(spark, tmp_path, small_buckets):
    rng, store, expected, max_runs = (
        random.Random(0),
        ValueCountStore(spark, str(tmp_path)),
        Counter(),
        0,
    )
    for size in (150, 40, 12, 0, 12, 100):
        delta = Counter(
            (rng.choice("ab"), rng.choice(["", "é", *map(str, range(200))]))
            for _ in range(size)
        )
        delta.subtract(
            {
                key: expected[key]
                for key in rng.sample(sorted(expected), min(len(expected), 3))
            }
        )
        delta_rows = [(*key, n) for key, n in delta.items()]
        previous_store, store = store, store.add(
            table(spark, COUNTS_SCHEMA, [*delta_rows, ("a", None, 5)]), len(delta_rows)
        )
        assert rows(previous_store.counts()) == sorted(
            (*key, n) for key, n in expected.items()
        )
        expected, max_runs = expected + delta, max(max_runs, len(store.runs))
        assert all(
            old.n_values > 2 * new.n_values
            for old, new in zip(store.runs, store.runs[1:])
        )

        actual = Counter()
        for name, value, n in rows(
            store.rows_for(table(spark, COUNTS_SCHEMA, delta_rows))
        ):
            actual[name, value] += n
        assert all(actual[key] == expected[key] for key in delta)
    assert len(list(tmp_path.iterdir())) <= max_runs + 1
    assert rows(
        store.reset(table(spark, COUNTS_SCHEMA, [("c", "x", 1)] * 2)).counts()
    ) == [("c", "x", 2)]


def test_small_delta_reads_and_writes_small_fraction_of_large_state(spark, tmp_path):
    store = ValueCountStore(spark, str(tmp_path)).add(keys(spark, 0, 600_000), 600_000)
    file_sizes = {path: path.stat().st_size for path in get_file_mtimes(tmp_path)}
    assert sum(
        size for path, size in file_sizes.items() if "filters" in path.parts
    ) < 0.1 * sum(file_sizes.values())

    delta_df = keys(spark, 599_999, 100)
    (bucket,) = store.runs[0].place(delta_df).select("bucket").first()
    assert corrupt_other_buckets(tmp_path / "slot-0", {f"bucket={bucket}"}) > 15
    assert rows(store.rows_for(delta_df)) == rows(delta_df.limit(1))

    mtimes_before = get_file_mtimes(tmp_path)
    assert [run.n_values for run in store.add(delta_df, 100).runs] == [600_000, 100]
    mtimes_after = get_file_mtimes(tmp_path)
    assert mtimes_before.items() <= mtimes_after.items()
    assert sum(
        path.stat().st_size for path in mtimes_after.keys() - mtimes_before.keys()
    ) < 0.001 * sum(file_sizes.values())


def test_skips_filter_probe_when_lookup_size_is_close_to_run_size(
    spark, tmp_path, small_buckets
):
    store = ValueCountStore(spark, str(tmp_path)).add(keys(spark, 0, 100), 100)
    assert rows(store.rows_for(keys(spark, 95, 10))) == rows(keys(spark, 95, 5))
    filter_files = list(tmp_path.glob("slot-0/filters/*/*.parquet"))
    for path in filter_files:
        path.write_bytes(b"made unreadable")
    assert filter_files and rows(store.rows_for(keys(spark, 50, 100))) == rows(
        keys(spark, 0, 100)
    )
