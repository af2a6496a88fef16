"""A commit log of numbered manifests that publishes multiple writes atomically."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

from batchgate.runtime.lease import Lease, LeaseConflictError
from batchgate.runtime.workspace import resolve_hadoop_path


@dataclass(frozen=True)
class CommitLog:
    """Immutable JSON manifests under ``path``, numbered consecutively from 1.

    A writer stages its data in a location the latest manifest does not reference, then commits a manifest that
    references it. Readers always start from a manifest, so they never see a partial commit.
    """

    spark: SparkSession
    path: str

    def lease(self) -> Lease:
        """Return the writer lease. Acquire it before reading the latest manifest and hold it through the commit."""
        return Lease(self.spark, f"{self.path}/writers")

    def last_number(self) -> int:
        """Return the latest commit number, or 0. Uses binary search, since listing cost grows with the log."""
        filesystem, log_dir = resolve_hadoop_path(self.spark, self.path)

        def is_missing(commit_no: int) -> bool:
            return not filesystem.exists(
                log_dir.suffix(f"/{_manifest_file_name(commit_no)}")
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self, commit_no: int) -> dict:
        """Read the manifest of the given commit."""
        filesystem, manifest_path = resolve_hadoop_path(
            self.spark, f"{self.path}/{_manifest_file_name(commit_no)}"
        )
        with closing(filesystem.open(manifest_path)) as stream:
            return json.loads(stream.readAllBytes())

    def add(self, commit_no: int, manifest: dict, lease: Lease) -> None:
        """Commit a manifest by writing a temporary file and renaming it, provided the lease is still held."""
        filesystem, temp_path = resolve_hadoop_path(
            self.spark, f"{self.path}/draft-{uuid.uuid4().hex}"
        )
        manifest_path = temp_path.getParent().suffix(
            f"/{_manifest_file_name(commit_no)}"
        )
        try:
            with closing(filesystem.create(temp_path, False)) as stream:
                stream.write(json.dumps(manifest).encode())
            lease.confirm()
            if filesystem.exists(manifest_path) or not filesystem.rename(
                temp_path, manifest_path
            ):
                raise LeaseConflictError(
                    f"Commit {commit_no} of {self.path} was made by another writer"
                )
        finally:
            filesystem.delete(temp_path, False)


def _manifest_file_name(commit_no: int) -> str:
    return f"{commit_no:010d}.json"
