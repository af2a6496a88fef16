"""Versioned tables that can be replaced atomically while being read."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from batchgate.runtime.frames import empty_table
from batchgate.sources.commits import CommitLog

MAX_RETAINED_VERSIONS = 2


@dataclass(frozen=True)
class VersionedTable:
    """A table under ``path`` with versions numbered from 1. The latest ``MAX_RETAINED_VERSIONS`` are readable.

    Each version is a plain Parquet directory, written to a slot no retained version uses and then committed with a
    manifest. Readers never see a missing or partially written table, and a failed write leaves it unchanged.
    """

    spark: SparkSession
    path: str

    def current_version(self) -> int:
        """Return the latest version number, or 0 if there is none."""
        return self._log.last_number()

    def read(
        self, schema: StructType | str | None = None, version_no: int | None = None
    ) -> DataFrame:
        """Read a version, by default the latest. If a schema is given, a missing table reads as empty."""
        latest_version = self.current_version()
        version_no = latest_version if version_no is None else version_no
        if version_no == 0 and schema is not None:
            return empty_table(self.spark, schema)
        if (
            not max(latest_version - MAX_RETAINED_VERSIONS, 0)
            < version_no
            <= latest_version
        ):
            raise FileNotFoundError(f"{self.path} does not have version {version_no}")
        manifest = self._log.read(version_no)
        reader = self.spark.read.schema(
            StructType.fromJson(manifest["schema"]) if schema is None else schema
        )
        return reader.parquet(f"{self.path}/{manifest['folder']}")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Commit ``rows`` as the next version and read it back."""
        return self.update(lambda _: rows, rows.schema)

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Apply ``transform`` to the latest version and commit the result, holding the writer lease throughout.

        Raises :class:`~batchgate.runtime.lease.LeaseConflictError` if another writer holds the lease.
        """
        with self._log.lease() as lease:
            version_no = self.current_version() + 1
            updated_df = transform(self.read(schema))
            slot_dir = f"slot-{version_no % (MAX_RETAINED_VERSIONS + 1)}"
            updated_df.write.parquet(f"{self.path}/{slot_dir}", mode="overwrite")
            self._log.add(
                version_no,
                {"folder": slot_dir, "schema": updated_df.schema.jsonValue()},
                lease,
            )
        return self.read(version_no=version_no)

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/commits")
