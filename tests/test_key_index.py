"""Tests for the key index against a Counter-based reference implementation, using synthetic keys."""

import random
from collections import Counter

import pytest

from batchgate.jobs.key_index import KeyIndex
from batchgate.runtime.lease import LeaseConflictError
from batchgate.sources import count_runs
from batchgate.sources.commits import CommitLog
from tests.deliveries import get_file_mtimes
from tests.support import rows, table
from tests.test_count_runs import corrupt_other_buckets

SCHEMA = "batch_id bigint, id string"


def compute_expected_findings(seed_keys: list, records: list[tuple]) -> list[tuple]:
    seen = Counter(key for key in seed_keys if key is not None)
    findings = []
    for batch_id in sorted(
        {batch_id for batch_id, _ in records if batch_id is not None}
    ):
        batch_counts = Counter(
            key
            for row_batch_id, key in records
            if row_batch_id == batch_id and key is not None
        )
        n_seen_before = len(batch_counts.keys() & seen.keys())
        seen += batch_counts
        findings.append(
            (
                batch_id,
                batch_counts.total(),
                n_seen_before,
                seen.total(),
                len(seen),
                [*seen.values()].count(1),
            )
        )
    return findings


def test_findings_match_reference_after_failed_commit_and_resubmissions(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    index = KeyIndex(spark, str(tmp_path), "id")
    keys = [None, "", "é", "a", "A", "x" * 5000, *map(str, range(60))]
    seed_keys = rng.choices(keys, k=40)
    first_rows = [(rng.choice([1, 2, None]), rng.choice(keys)) for _ in range(40)]
    second_rows = [*((3, rng.choice(keys)) for _ in range(20)), (4, None)]
    assert index.seed(table(spark, "id string", zip(seed_keys))) and not index.seed(
        table(spark, SCHEMA, first_rows)
    )
    assert rows(
        index.screen(table(spark, SCHEMA, first_rows))
    ) == compute_expected_findings(seed_keys, first_rows)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CommitLog, "add", lambda *_: 1 / 0)
        index.screen(table(spark, SCHEMA, second_rows))
    assert rows(index.findings()) == compute_expected_findings(seed_keys, first_rows)
    assert rows(
        index.screen(table(spark, SCHEMA, first_rows + second_rows)), "batch_id"
    ) == [(3,), (4,)]
    assert index.screen(table(spark, SCHEMA, second_rows)).isEmpty()
    assert rows(index.findings()) == compute_expected_findings(
        seed_keys, first_rows + second_rows
    )


def test_new_keys_do_not_read_or_rewrite_stored_counts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(count_runs, "MIN_BUCKET_VALUES", 50)
    index = KeyIndex(spark, str(tmp_path), "id")
    seed_counts_dir = tmp_path / "counts" / "slot-0"
    index.seed(spark.range(300))
    assert corrupt_other_buckets(seed_counts_dir) == 6
    mtimes_before = get_file_mtimes(seed_counts_dir)
    assert rows(index.screen(table(spark, SCHEMA, [(1, "a"), (1, "a"), (1, "b")]))) == [
        (1, 3, 0, 303, 302, 301)
    ]
    assert get_file_mtimes(seed_counts_dir) == mtimes_before


def test_rejects_concurrent_writer_and_mismatched_key_column(spark, tmp_path):
    index = KeyIndex(spark, str(tmp_path), "id")
    delivery_df = table(spark, SCHEMA, [(1, "a")])
    with CommitLog(spark, f"{tmp_path}/commits").lease(), pytest.raises(
        LeaseConflictError
    ):
        index.screen(delivery_df)
    assert index.seed(delivery_df.limit(0)) and index.findings().isEmpty()
    with pytest.raises(ValueError, match="index of id"):
        KeyIndex(spark, str(tmp_path), "other").screen(
            delivery_df.withColumnRenamed("id", "other")
        )
