"""Tests for the utilities that distribute large and skewed tables across tasks."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from batchgate.operators.lookup import IdSet, Lookup
from batchgate.runtime import workspace
from batchgate.runtime.concurrency import run_concurrently
from tests.support import get_broadcast_sizes, get_physical_plan, rows, table


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a hot key in every third row and some null keys."""
    return spark.range(0, 3000, 1, 8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id END AS k"
    )


@pytest.fixture
def facts(spark):
    return table(
        spark,
        "k int, fact string",
        [(0, "hot"), (1, "cold"), (None, "null"), (-1, "unused")],
    )


def run_lookup_joins(lookup, keys_df):
    return [
        rows(join(keys_df))
        for join in (lookup.attach, lookup.matching, lookup.not_matching)
    ]


def test_salted_joins_match_broadcast_joins(skewed, facts, request):
    broadcast_lookup = Lookup(facts, ["k"])
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_lookup.attach(skewed))
    expected = run_lookup_joins(broadcast_lookup, skewed)
    assert [len(result) for result in expected] == [3000, 1041, 1959]

    request.getfixturevalue("at_scale")
    salted_lookup = Lookup(facts, ["k"])
    assert "Broadcast" not in get_physical_plan(salted_lookup.attach(skewed))
    assert run_lookup_joins(salted_lookup, skewed) == expected


@pytest.mark.parametrize("is_stored", [False, True])
def test_integer_keys_join_correctly_with_small_broadcast(spark, is_stored):
    lookup_df = table(
        spark, "k bigint, fact string", [(-1, "a"), (0, "b"), (0, "c"), (10**12, "d")]
    )
    keys_df = table(spark, "k bigint", [(None,), (-1,), (0,), (7,), (10**12,)])
    lookup = Lookup(lookup_df.repartition(2) if is_stored else lookup_df, ["k"])
    enriched, matched, unmatched = map(set, run_lookup_joins(lookup, keys_df))
    assert enriched == {
        (None, None),
        (-1, "a"),
        (0, "b"),
        (0, "c"),
        (7, None),
        (10**12, "d"),
    }
    assert (matched, unmatched) == ({(-1,), (0,), (10**12,)}, {(None,), (7,)})

    joined_df = lookup.attach(keys_df)
    assert len(joined_df.collect()) == 6
    (n_bytes,) = get_broadcast_sizes(joined_df)
    assert n_bytes < 2 * 1024 * 1024


def test_salting_spreads_hot_key_across_partitions(spark, skewed, facts, at_scale):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = (
            Lookup(facts, ["k"])
            .attach(skewed)
            .selectExpr("fact", "spark_partition_id() AS task")
        )
        assert len({row.task for row in joined_df.collect() if row.fact == "hot"}) > 2
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_id_set_predicate_pushdown_matches_join_fallback(
    spark, skewed, tmp_path, request
):
    skewed.write.parquet(str(tmp_path / "rows"))
    parquet_df = spark.read.parquet(str(tmp_path / "rows"))
    ids_df = table(spark, "k bigint", [(1,), (2,), (0,)])
    pushdown_ids = IdSet(ids_df)
    assert "PushedFilters: [In(k" in get_physical_plan(
        pushdown_ids.matching(parquet_df)
    )
    request.getfixturevalue("at_scale")
    join_ids = IdSet(ids_df)
    assert rows(join_ids.matching(parquet_df)) == rows(
        pushdown_ids.matching(parquet_df)
    )
    assert rows(join_ids.not_matching(parquet_df)) == rows(
        pushdown_ids.not_matching(parquet_df)
    )


def test_scratch_folder_uses_checkpoint_dir_and_is_cleaned_up(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    with workspace.scratch_folder(spark, "test") as scratch_dir:
        spark.range(1).write.parquet(scratch_dir)
        assert Path(scratch_dir).parent == root and Path(scratch_dir).exists()
    assert not Path(scratch_dir).exists()

    with pytest.raises(KeyError), workspace.scratch_folder(
        spark, "test"
    ) as scratch_dir:
        spark.range(1).write.parquet(scratch_dir)
        raise KeyError
    assert not Path(scratch_dir).exists()


def test_frees_only_checkpoints_created_inside_context(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = workspace.materialize(spark.range(2))
    existing_checkpoints = set(root.glob("*/rdd-*"))
    with workspace.freeing_checkpoints(spark):
        run_concurrently(spark, lambda: workspace.materialize(spark.range(3)))
        assert len(set(root.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert set(root.glob("*/rdd-*")) == existing_checkpoints and outer_df.count() == 2


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
