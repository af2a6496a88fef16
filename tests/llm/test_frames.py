import os

from pyspark.sql import DataFrameWriter

from batchgate.llm.frames import checkpoint_table, map_partitions
from batchgate.runtime.concurrency import run_concurrently
from tests.support import rows


def test_concurrent_checkpoints_never_modify_caller_session_conf(spark, monkeypatch):
    original_conf = spark.conf.getAll
    conf_snapshots = []
    original_write = DataFrameWriter.parquet

    def record_conf_and_write(writer, *args, **options):
        conf_snapshots.append(spark.conf.getAll)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_conf_and_write)
    writes = (
        lambda size=size: checkpoint_table(
            spark.range(size).repartition(2), "rows"
        ).count()
        for size in (1, 10**6, 10)
    )
    assert run_concurrently(spark, *writes) == [1, 10**6, 10]
    assert conf_snapshots == [original_conf] * 3 and spark.conf.getAll == original_conf


def test_checkpoint_uses_caller_conf_and_cleans_up_shuffle_files(spark):
    session = spark.newSession()
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)

    def list_shuffle_files() -> set[str]:
        return {
            path
            for path in block_manager.getAllFiles().mkString("\n").splitlines()
            if "/shuffle_" in path
        }

    files_before = list_shuffle_files()
    assert (
        len(
            checkpoint_table(session.range(1000).repartition("id"), "rows").inputFiles()
        )
        == 3
    )
    assert list_shuffle_files() <= files_before


def test_checkpoints_reuse_python_worker_daemon(spark):
    daemon_pid_df = map_partitions(
        spark.range(0, 1, 1, 1),
        lambda batches: ([[os.getppid()]] for _ in batches),
        "pid long",
    )
    assert (
        rows(checkpoint_table(daemon_pid_df, "rows"))
        == rows(checkpoint_table(daemon_pid_df, "rows"))
        == rows(daemon_pid_df)
    )
