"""Tests for leases, commit manifests and snapshot isolation. All deliveries are synthetic."""

import os
import time
from dataclasses import replace

import pytest

from batchgate import metrics
from batchgate.jobs.snapshot import read_snapshot
from batchgate.plans.sales import STRICT_INCREMENTAL_PLAN
from batchgate.runtime.concurrency import run_concurrently
from batchgate.runtime.lease import Lease, LeaseConflictError
from batchgate.sources.commits import CommitLog
from batchgate.sources.versioned_table import VersionedTable
from tests.deliveries import write_delivery, get_file_mtimes, make_sales
from tests.support import rows
from tests.test_jobs import run_snapshot_job

PLAN = replace(STRICT_INCREMENTAL_PLAN, profile=False)
STATE_METRICS = {
    "n": metrics.size(),
    "keys": metrics.count_distinct("invoice_no"),
    "top": metrics.maximum("sale_amount"),
}


def test_lease_is_renewed_only_while_holder_is_alive(spark, tmp_path):
    with Lease(spark, str(tmp_path), seconds=2) as lease:
        time.sleep(2.5)
        lease.confirm()
        with pytest.raises(LeaseConflictError), Lease(spark, str(tmp_path), seconds=2):
            pass
    assert not get_file_mtimes(tmp_path)

    (tmp_path / "of-a-writer-that-died").touch()
    with pytest.raises(LeaseConflictError), Lease(spark, str(tmp_path)):
        pass
    os.utime(tmp_path / "of-a-writer-that-died", (10**9, 10**9))
    with Lease(spark, str(tmp_path)) as lease:
        lease.confirm()


def test_lease_is_exclusive_across_concurrent_writers(spark, tmp_path):
    holders, holder_counts = [], []

    def contend_for_lease():
        for _ in range(15):
            try:
                with Lease(spark, str(tmp_path)):
                    holders.append(1)
                    time.sleep(0.01)
                    holder_counts.append(len(holders))
                    holders.pop()
            except LeaseConflictError:
                time.sleep(0.05)

    run_concurrently(spark, *[contend_for_lease] * 4)
    assert set(holder_counts) == {1}


def test_manifests_are_write_once_and_require_active_lease(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    with log.lease() as lease:
        for commit_no in range(1, 10):
            assert log.last_number() == commit_no - 1
            log.add(commit_no, {"é": commit_no}, lease)
        with pytest.raises(LeaseConflictError, match="another writer"):
            log.add(9, {}, lease)
    with pytest.raises(LeaseConflictError, match="lapsed"):
        log.add(10, {}, lease)
    assert (log.last_number(), log.read(9)) == (9, {"é": 9}) and not list(
        tmp_path.glob("draft*")
    )


def test_versioned_table_provides_snapshot_isolation(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    assert versioned_table.read("id long").isEmpty()
    first_version_df = versioned_table.replace(spark.range(2))

    def increment_ids(current_df):
        with pytest.raises(LeaseConflictError):
            versioned_table.replace(spark.range(99))
        return current_df.selectExpr("id + 10 AS id")

    assert rows(versioned_table.update(increment_ids)) == [(10,), (11,)]
    assert (
        rows(first_version_df)
        == rows(versioned_table.read(version_no=1))
        == [(0,), (1,)]
    )
    for _ in range(2):
        versioned_table.update(increment_ids)
    assert (
        rows(versioned_table.read(version_no=3)) == [(20,), (21,)]
        and len(list(tmp_path.glob("slot-*"))) == 3
    )
    with pytest.raises(FileNotFoundError):
        versioned_table.read(version_no=1)


def test_previous_snapshot_stays_readable_after_next_publish(dataset, tmp_path):
    run_snapshot_job(dataset, write_delivery(tmp_path / "a.csv", make_sales(0, 2)))
    previous_df = read_snapshot(dataset)
    run_snapshot_job(dataset, write_delivery(tmp_path / "b.csv", make_sales(0, 5)))
    assert (previous_df.count(), read_snapshot(dataset).count()) == (2, 5)
    assert rows(dataset.spark.read.parquet(dataset.output_path)) == rows(
        read_snapshot(dataset)
    )
