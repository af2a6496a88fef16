"""Run input: raw string rows, each tagged with the ``batch_id`` of its delivery."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from batchgate.functions.sql import quote
from batchgate.jobs.dataset import Dataset
from batchgate.operators.contract import MissingColumns, RowContract
from batchgate.runtime.frames import create_local_df
from batchgate.sources.csv_scan import CsvFile, CsvScan, folder_number, scan_csv
from batchgate.sources.state_store import BATCH_ID_COLUMN
from batchgate.sources.text_blocks import read_text, with_blocks

MISSING_COLUMN = "missing_column"


@dataclass(frozen=True)
class Deliveries:
    """Deliveries to validate.

    rows: ``batch_id`` and the contract's fields as strings.
    ids: the ``batch_id`` of deliveries to include even if they have no rows.
    refused: ``batch_id``, ``n_rows`` and ``stopped_by`` of deliveries rejected by an upstream gate.
    attempts: ``batch_id`` and ``attempt_no``, if the sender numbers its uploads.
    """

    rows: DataFrame
    ids: DataFrame | None = None
    refused: DataFrame | None = None
    attempts: DataFrame | None = None

    @classmethod
    def of_typed(cls, typed_df: DataFrame, contract: RowContract) -> Deliveries:
        """Build deliveries from rows that already have the contract's types. The cast to string round-trips losslessly."""
        return cls(
            typed_df.withColumns(
                {name: expr(f"string({quote(name)})") for name in contract.names}
            )
        )


@contextmanager
def read_deliveries(
    dataset: Dataset,
    path: str,
    contract: RowContract,
    batch_id: int | None = None,
    multi_line: bool = False,
) -> Iterator[Deliveries]:
    """Read each CSV file once, using its own header. The deliveries are only valid inside the ``with`` block.

    A directory of ``batch_id=N`` partitions is read as a backlog; see :func:`build_deliveries`. Any other input is a
    single delivery, and a missing column raises before any row is validated. Its ID is ``batch_id`` if given. Otherwise
    the registry reuses the ID previously assigned to the same path and content, or allocates a new one.
    """
    with scan_csv(with_blocks(read_text(dataset.spark, path)), multi_line) as scan:
        if batch_id is None and BATCH_ID_COLUMN in scan.folders:
            yield build_deliveries(
                scan, {file: get_partition_id(file) for file in scan.files}, contract
            )
            return
        missing_per_file = [
            file.lacks(contract.headers) for file in scan.files if file.header
        ] or [contract.headers]
        if any(missing_per_file):
            raise MissingColumns(max(missing_per_file, key=len))
        if batch_id is None:
            content_hash = hashlib.sha256(
                " ".join(file.identity for file in scan.files).encode()
            ).hexdigest()
            (batch_id,) = dataset.register.number(
                {f"{path.rstrip('/')}#{content_hash}": None}
            ).values()
        yield build_deliveries(scan, dict.fromkeys(scan.files, batch_id), contract)


def get_partition_id(file: CsvFile, key: str = BATCH_ID_COLUMN) -> int:
    """Return the integer value of the file's ``key=N`` partition directory, or raise ``ValueError`` if it has none."""
    if (partition_id := folder_number(file.uri, key)) is None:
        raise ValueError(f"{file.uri} is not in a {key}=N folder")
    return partition_id


def build_deliveries(
    scan: CsvScan,
    batch_ids: Mapping[CsvFile, int],
    contract: RowContract,
    rejected: Mapping[int, str] | None = None,
) -> Deliveries:
    """Group scanned files into deliveries by ``batch_ids``. ``rejected`` maps already rejected IDs to their reasons.

    A file missing one of the contract's columns blocks only its own delivery. Extra columns and
    ``key=value`` partition columns are passed through.
    """
    missing_column_ids = (
        batch_id
        for file, batch_id in batch_ids.items()
        if file.header and file.lacks(contract.headers)
    )
    rejection_reasons = dict.fromkeys(missing_column_ids, MISSING_COLUMN) | dict(
        rejected or {}
    )
    accepted_files = {
        file: batch_id
        for file, batch_id in batch_ids.items()
        if batch_id not in rejection_reasons
    }
    reserved = [BATCH_ID_COLUMN, *contract.names, *contract.headers]
    partition_cols = _dedupe_column_names(scan.folders, reserved)
    extra_cols = _dedupe_column_names(
        (name for file in accepted_files for name in file.header),
        [*reserved, *partition_cols],
    )
    rows_df = contract.from_headers(
        scan.rows(
            accepted_files,
            BATCH_ID_COLUMN,
            [*contract.headers, *extra_cols],
            partition_cols,
        )
    )

    row_counts = Counter()
    for file, batch_id in batch_ids.items():
        row_counts[batch_id] += file.n_rows
    rejections = [
        (batch_id, row_counts[batch_id], reason)
        for batch_id, reason in rejection_reasons.items()
    ]
    return Deliveries(
        rows_df,
        ids=create_local_df(
            rows_df.sparkSession,
            f"{BATCH_ID_COLUMN} bigint",
            zip(set(accepted_files.values())),
        ),
        refused=create_local_df(
            rows_df.sparkSession,
            f"{BATCH_ID_COLUMN} bigint, n_rows bigint, stopped_by string",
            rejections,
        ),
    )


def _dedupe_column_names(
    names: Iterable[str | None], reserved: Collection[str]
) -> list[str]:
    """Keep the first occurrence of each non-reserved name, ignoring case because Spark column names are case-insensitive."""
    seen = {name.lower(): None for name in reserved}
    for name in filter(None, names):
        seen.setdefault(name.lower(), name)
    return [name for name in seen.values() if name]
