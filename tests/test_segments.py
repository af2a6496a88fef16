"""Tests for segmented log compaction."""

from batchgate.jobs.dataset import RUN_SCHEMA
from batchgate.runtime.frames import empty_table, create_local_df
from batchgate.sources import segments
from batchgate.sources.segments import SegmentedLog
from tests.support import rows


def test_appends_use_tiered_compaction_and_preserve_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(segments, "FAN_IN", 3)
    snapshots = [SegmentedLog(spark, str(tmp_path), "id bigint")]
    for n in range(1, 12):
        snapshots.append(snapshots[-1].append(spark.range(n - 1, n)))
        sizes = [segment.n_appends for segment in snapshots[n].segments]
        assert sizes == [9] * (n // 9) + [3] * (n % 9 // 3) + [1] * (n % 3)

    stale_writer_log = snapshots[8].append(spark.range(99, 100))
    assert (99,) in rows(stale_writer_log.read())
    for n in (0, 8, 9, 11):
        assert sorted(rows(snapshots[n].read())) == [(i,) for i in range(n)]


def test_compacted_run_log_preserves_runs_and_token_lookup(spark, dataset, monkeypatch):
    monkeypatch.setattr(segments, "FAN_IN", 2)
    with dataset.writing() as writer:
        for batch_id, token in enumerate([None, "second", None, None]):
            runs_df = create_local_df(
                spark, "batch_id bigint, outcome string", [(batch_id, "no_rows")]
            )
            writer.commit(runs_df, "nightly", token=token)
    assert len(dataset.runs().inputFiles()) == 1 and rows(
        dataset.runs(), "batch_id"
    ) == [(0,), (1,), (2,), (3,)]
    assert (
        rows(dataset.committed_with("second"), "batch_id") == [(1,)]
        and dataset.committed_with("other") is None
    )
    assert (
        dataset.runs().columns
        == dataset.committed_with("second").columns
        == empty_table(spark, RUN_SCHEMA).columns
    )
