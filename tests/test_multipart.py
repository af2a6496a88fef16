"""Tests for multipart deliveries. All data is synthetic, some deliberately invalid."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from batchgate.jobs import inspection
from batchgate.plans.sales import SALES_CONTRACT
from batchgate.streaming import multipart
from batchgate.streaming.deliveries import start_delivery_stream
from batchgate.streaming.multipart import (
    PART_SCHEMA,
    late_lines,
    start_multipart_stream,
    summarize_multipart_destinations,
)
from batchgate.streaming.quarantine import read_quarantined_lines
from batchgate.streaming.waiting import DELIVERY_PART_SCHEMA, PendingDeliveryBuffer
from tests.deliveries import write_delivery, make_sales
from tests.odd_tables import HEADER
from tests.support import coalesces_a_shuffle, record_calls, rows, table
from tests.test_jobs import NO_PROFILE_PLAN
from tests.test_streaming import delete_last_commit


def make_line_rows(file_id: int, *lines: str) -> list[tuple]:
    return [(file_id, line_no, text) for line_no, text in enumerate(lines, 1)]


def marker(file_id: int, n_lines: int) -> tuple:
    return file_id, None, None, n_lines


def make_sale_lines(count: int) -> list[str]:
    return [",".join(record.values()) for record in make_sales(0, count)]


@pytest.fixture
def send(spark, dataset, tmp_path):
    """Return a function that writes parts to the landing directory and runs the stream until they are processed."""

    def ingest_parts(*parts: list[tuple], **options):
        for part in parts:
            table(spark, PART_SCHEMA, part).coalesce(1).write.parquet(
                str(tmp_path / "landing"), mode="append"
            )
        paths = str(tmp_path / "landing"), dataset.output_path, dataset.metrics_path
        start_multipart_stream(
            spark, *paths, NO_PROFILE_PLAN, **options
        ).awaitTermination()
        return rows(dataset.runs(), "batch_id", "outcome")

    return ingest_parts


def test_delivery_is_validated_once_after_last_part_arrives(
    dataset, tmp_path, send, monkeypatch
):
    valid_lines = make_line_rows(1, HEADER, *make_sale_lines(3))
    malformed_lines = make_line_rows(2, "Note," + HEADER, "", 'é,"cut off', " , ")
    header_only = [*make_line_rows(3, HEADER), marker(3, 1)]
    # Line 3 is duplicated, so delivery 1 reaches its expected count of four lines but is still incomplete.
    assert send(
        [marker(1, 4), *valid_lines[1:], *malformed_lines],
        [valid_lines[2]],
        header_only,
    ) == [(3, "failed_checks")]

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(multipart, "quarantine_blocked", lambda *_: 1 / 0)
        send([valid_lines[0], marker(2, 4)])
    outcomes = [(1, "published"), (2, "invalid_rows"), (3, "failed_checks")]
    assert send([(1, 5, "too late"), marker(3, 1)]) == outcomes
    delete_last_commit(tmp_path / "metrics" / "bookmark")
    assert send() == outcomes

    assert (
        rows(read_quarantined_lines(dataset), "batch_id", "line_no", "line_text")
        == malformed_lines + header_only[:1]
    )
    assert rows(late_lines(dataset).drop("epoch")) == [(1, 5, "too late")]
    assert rows(summarize_multipart_destinations(dataset, "sale_amount")) == [
        (1, "published", 3, Decimal("31.50"), 0, 0),
        (
            2,
            "quarantine",
            0,
            0,
            4,
            sum(len(line[2].encode()) for line in malformed_lines),
        ),
        (3, "quarantine", 0, 0, 1, len(HEADER)),
    ]


def test_buffer_retains_only_pending_deliveries_and_replays_idempotently(
    spark, tmp_path
):
    buffer = PendingDeliveryBuffer(spark, str(tmp_path), patience=timedelta(hours=1))

    def process_epoch(
        epoch: int, parts: list[tuple], processed_ids: list[int]
    ) -> list[tuple]:
        processed_ids = table(spark, "batch_id bigint", zip(processed_ids))
        return rows(
            buffer.take_in(
                table(spark, DELIVERY_PART_SCHEMA, parts), epoch, processed_ids
            ),
            "batch_id",
            "uri",
            "status",
        )

    assert process_epoch(0, [(1, "a", 1, 1), (2, "a", 1, None)], []) == [
        (1, "a", "complete"),
        (2, "a", "waiting"),
    ]
    expected = [(1, "b", "late"), (2, "a", "complete"), (2, "b", "complete")]
    assert process_epoch(1, [(1, "b", 1, None), (2, "b", 1, 2)], [1]) == expected
    assert process_epoch(1, [(1, "b", 1, None), (2, "b", 1, 2)], [1, 2]) == expected
    assert process_epoch(2, [], [1, 2]) == []


def test_quarantine_preserves_rejected_files_byte_for_byte(spark, dataset, tmp_path):
    extra_column_records = [
        record | {"note": 'kept,\n"too"'} for record in make_sales(0, 2)
    ]
    files = write_delivery(
        tmp_path / "in" / "a.csv",
        extra_column_records,
        [*SALES_CONTRACT.headers, "Note"],
    ), write_delivery(tmp_path / "in" / "b.csv", [])
    with open(files[0], "a", newline="") as file:
        file.write("\n  \r\n")
    paths = str(tmp_path / "in"), dataset.output_path, dataset.metrics_path
    start_delivery_stream(
        spark, *paths, NO_PROFILE_PLAN, multi_line=True
    ).awaitTermination()
    assert rows(dataset.runs(), "batch_id", "outcome") == [
        (1, "unexpected_header"),
        (2, "failed_checks"),
    ]
    quarantined = rows(
        read_quarantined_lines(dataset), "batch_id", "line_no", "line_text"
    )
    for batch_id, path in enumerate(files, 1):
        assert (
            "".join(
                f"{text}\n"
                for row_batch_id, _, text in quarantined
                if row_batch_id == batch_id
            ).encode()
            == Path(path).read_bytes()
        )


def test_deliveries_completed_together_are_aggregated_in_parallel(send, monkeypatch):
    summaries = record_calls(monkeypatch, inspection, "collected")
    parts = [
        [*make_line_rows(file_id, HEADER, "only,two"), marker(file_id, 2)]
        for file_id in (1, 2)
    ]
    assert send(*parts) == [(1, "invalid_rows"), (2, "invalid_rows")]
    assert summaries and not any(map(coalesces_a_shuffle, summaries))
