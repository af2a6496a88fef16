"""File-based lease that restricts a directory to one writer at a time."""

from __future__ import annotations

import threading
import time
import uuid
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from batchgate.runtime.workspace import resolve_hadoop_path

LEASE_SECONDS = 120.0


class LeaseConflictError(RuntimeError):
    """Raised when another writer holds the lease, or may have acquired it since this writer started."""


class Lease:
    """An exclusive write lease, held for the duration of a ``with`` block.

    A writer creates a lease file in ``folder``, then backs off if it finds another writer's unexpired file.
    If two writers race, at least one is rejected, provided the filesystem has list-after-write consistency.
    A background thread renews the file. A crashed writer's file expires ``seconds`` after its last renewal,
    measured by the filesystem's clock.
    """

    def __init__(
        self, spark: SparkSession, folder: str, seconds: float = LEASE_SECONDS
    ):
        self._folder, self._seconds = folder, seconds
        self._filesystem, self._file = resolve_hadoop_path(
            spark, f"{folder}/{uuid.uuid4().hex}"
        )
        self._valid_until = time.time() + seconds
        self._ended = threading.Event()
        self._renewals = threading.Thread(target=self._keep_alive, daemon=True)

    def __enter__(self) -> Lease:
        self._announce()
        statuses = self._filesystem.listStatus(self._file.getParent())
        mtimes = {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }
        now = mtimes.pop(self._file.getName())
        if any(now - mtime <= self._seconds for mtime in mtimes.values()):
            self._filesystem.delete(self._file, False)
            raise LeaseConflictError(
                f"Another writer holds the lease in {self._folder}"
            )
        self._renewals.start()
        return self

    def __exit__(self, *_) -> None:
        self._ended.set()
        self._renewals.join()
        self._filesystem.delete(self._file, False)

    def confirm(self) -> None:
        """Raise :class:`LeaseConflictError` if the lease was released or ever expired, e.g. after a stall."""
        if self._ended.is_set() or time.time() >= self._valid_until:
            raise LeaseConflictError(f"The lease in {self._folder} has lapsed")

    def _announce(self) -> None:
        self._filesystem.create(self._file, True).close()

    def _keep_alive(self) -> None:
        while (
            not self._ended.wait(self._seconds / 4)
            and (renewal_start := time.time()) < self._valid_until
        ):
            # Failed renewals are retried. If none succeeds before the lease expires, the commit is rejected.
            with suppress(Py4JJavaError):
                self._announce()
                if time.time() < self._valid_until:
                    self._valid_until = renewal_start + self._seconds
