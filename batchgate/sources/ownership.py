"""Ownership markers that link an output table to its log and state directory."""

from __future__ import annotations

import uuid
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

from batchgate.runtime.workspace import list_directory, resolve_hadoop_path

_DATASET_ID_FILE = "_dataset_id"


class OutputMismatchError(RuntimeError):
    """Raised when the output directory does not match the dataset's logs."""


@dataclass(frozen=True)
class OutputOwnership:
    """Links two directories by a shared random ID in a hidden file, so that both can be moved or copied.

    Without this check, a mistyped path would restart batch IDs at 1 and overwrite another table's batches.
    """

    spark: SparkSession
    output_path: str
    metrics_path: str

    def contents(self) -> list[str]:
        """List the entries in the output directory that are visible to a Parquet reader."""
        return [
            name
            for name in list_directory(self.spark, self.output_path)
            if not name.startswith(("_", "."))
        ]

    def held_by_another(self) -> bool:
        """Return whether a different dataset owns the output."""
        return self._id_in(self.output_path) not in (
            None,
            self._id_in(self.metrics_path),
        )

    def verify(self, has_published: bool) -> None:
        """Raise :class:`OutputMismatchError` unless this dataset owns the output or both are still unused."""
        if self.held_by_another():
            raise OutputMismatchError(
                f"{self.output_path} belongs to another dataset than that of {self.metrics_path}"
            )
        if self._id_in(self.output_path) is not None:
            return
        if has_published:
            raise OutputMismatchError(
                f"{self.output_path} is not where the dataset of {self.metrics_path} was published"
            )
        if self.contents():
            raise OutputMismatchError(
                f"{self.output_path} holds data that {self.metrics_path} does not know; adopt it first"
            )

    def claim(self) -> None:
        """Take ownership of the output. Any previous owner fails verification from then on."""
        if (dataset_id := self._id_in(self.metrics_path)) is None:
            self._mark(self.metrics_path, dataset_id := uuid.uuid4().hex)
        if self._id_in(self.output_path) != dataset_id:
            self._mark(self.output_path, dataset_id)

    def _id_in(self, directory: str) -> str | None:
        filesystem, id_path = resolve_hadoop_path(
            self.spark, f"{directory}/{_DATASET_ID_FILE}"
        )
        if not filesystem.exists(id_path):
            return None
        with closing(filesystem.open(id_path)) as stream:
            return bytes(stream.readAllBytes()).decode() or None

    def _mark(self, directory: str, dataset_id: str) -> None:
        filesystem, id_path = resolve_hadoop_path(
            self.spark, f"{directory}/{_DATASET_ID_FILE}"
        )
        with closing(filesystem.create(id_path, True)) as stream:
            stream.write(dataset_id.encode())
