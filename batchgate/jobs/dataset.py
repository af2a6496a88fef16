"""Dataset storage: the output table and its associated reports, state and logs."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from batchgate.functions.sql import CUMULATIVE_FRAME, literal, over
from batchgate.operators.series import Series
from batchgate.runtime.frames import collected, conform_to_schema
from batchgate.runtime.lease import Lease
from batchgate.sources.commits import CommitLog
from batchgate.sources.history import MetricHistory
from batchgate.sources.ownership import OutputOwnership
from batchgate.sources.register import DeliveryRegistry
from batchgate.sources.segments import Segment, SegmentedLog
from batchgate.sources.state_store import BATCH_ID_COLUMN, StatePointer, StateStore
from batchgate.sources.tables import write_report

logger = logging.getLogger("batchgate")

PUBLISHED = "published"
ALREADY_PUBLISHED = "already_published"
WITHDRAWN = "withdrawn"
IS_PUBLISHED = f"outcome = {literal(PUBLISHED)}"
IS_VERSION = f"outcome IN ({literal(PUBLISHED)}, {literal(WITHDRAWN)})"
IS_BLOCKED = f"NOT ({IS_VERSION} OR outcome = {literal(ALREADY_PUBLISHED)})"

RESULT_SCHEMA = """gate string, check_name string, check_level string, rule_kind string, field_name string,
    metric_value double, baseline_value double, status string, message string"""
RUN_SCHEMA = f"""{BATCH_ID_COLUMN} bigint, outcome string, n_rows bigint, n_invalid bigint, invalid_sample array<string>,
    n_failed int, results array<struct<{RESULT_SCHEMA}>>, live_batch_id bigint, baseline_rows bigint,
    total_rows bigint, fingerprint string, attempt_no int, version_no bigint, job_name string, finished_at timestamp"""
HISTORY_SCHEMA = (
    f"{BATCH_ID_COLUMN} bigint, field_name string, metric_name string, detail string, "
    "metric_value double, accepted boolean, saved_at timestamp"
)
_BATCH_SERIES = Series(
    ("field_name", "metric_name", "detail"),
    BATCH_ID_COLUMN,
    span=f"{BATCH_ID_COLUMN} DIV 10000",
)
_COMMITS_PER_TASK = 32


class DeliveryBlockedError(RuntimeError):
    """Raised when a run ends with blocked deliveries. ``runs`` holds the full log for that run."""

    def __init__(self, message: str, runs: DataFrame):
        super().__init__(message)
        self.runs = runs


@dataclass(frozen=True)
class Manifest:
    """Metadata made visible by a commit: run log segments, the latest version number and the merged state pointer.

    ``token`` is the most recently committed idempotency token, and ``token_commit_no`` is the commit that recorded it.
    """

    commit_no: int = 0
    version_no: int = 0
    state: StatePointer = field(default_factory=StatePointer)
    token: str | None = None
    token_commit_no: int = 0
    log: tuple[Segment, ...] = ()


@dataclass(frozen=True)
class Dataset:
    """An output table at ``output_path`` with its reports, state and logs under ``metrics_path``.

    A run commits by writing its manifest last. Uncommitted data from an interrupted run is ignored by readers and
    later runs, and is overwritten when the delivery is reprocessed.

    A delivery's ``outcome`` is ``published`` or the reason it was not published: ``missing_column``, ``invalid_rows``,
    ``failed_checks``, ``failed_cumulative``, ``no_rows``, ``already_published``, ``was_withdrawn``, or
    ``changed_after_publishing`` if a published ID was resubmitted with different rows. Streaming jobs add
    ``unexpected_header``, ``late_part``, ``incomplete`` and ``conflicting_parts``. Withdrawals are logged as ``withdrawn``.
    """

    spark: SparkSession
    output_path: str
    metrics_path: str
    lease: Lease | None = None

    @contextmanager
    def writing(self) -> Iterator[Dataset]:
        """Yield a dataset that holds the exclusive writer lease. Only the lease holder can commit.

        Raises :class:`~batchgate.runtime.lease.LeaseConflictError` if another writer holds the lease.
        """
        if self.lease is not None:
            yield self
            return
        with self._commits.lease() as lease:
            yield replace(self, lease=lease)

    @contextmanager
    def appending(self) -> Iterator[Dataset]:
        """Like :meth:`writing`, but verify output ownership before a job that appends deliveries writes anything."""
        with self.writing() as dataset:
            dataset.verify_output()
            yield dataset

    @property
    def ownership(self) -> OutputOwnership:
        return OutputOwnership(self.spark, self.output_path, self.metrics_path)

    def verify_output(self) -> None:
        """Raise :class:`~batchgate.sources.ownership.OutputMismatchError` if it is unsafe to append to the output."""
        self.ownership.verify(has_published=self.manifest().version_no > 0)

    @property
    def states(self) -> StateStore:
        return StateStore(self.spark, f"{self.metrics_path}/state")

    @property
    def history(self) -> MetricHistory:
        path = f"{self.metrics_path}/history"
        return MetricHistory(
            self.spark, path, HISTORY_SCHEMA, _BATCH_SERIES, _BATCH_SERIES.span
        )

    @property
    def cumulative_history(self) -> MetricHistory:
        return replace(self.history, path=f"{self.metrics_path}/cumulative_history")

    @property
    def register(self) -> DeliveryRegistry:
        return DeliveryRegistry(
            self.spark, f"{self.metrics_path}/deliveries", self.runs()
        )

    def report(self, name: str, df: DataFrame) -> None:
        """Overwrite the named JSON report. Reports are small, with only a few rows per delivery."""
        write_report(df.coalesce(1), f"{self.metrics_path}/{name}.json")

    def manifest(self) -> Manifest:
        """Return the manifest of the latest commit, or an empty manifest if there are no commits."""
        if not (commit_no := self._commits.last_number()):
            return Manifest()
        payload = self._commits.read(commit_no)
        log = tuple(Segment(*segment) for segment in payload["log"])
        return Manifest(
            **payload | {"state": StatePointer(**payload["state"]), "log": log}
        )

    def runs(self) -> DataFrame:
        """Return the run log, with one row per delivery validation or withdrawal."""
        return self._log(self.manifest()).read().drop("commit_no").coalesce(1)

    def n_log_tasks(self) -> int:
        """Return the number of tasks to use when reading a table that gains one small file per commit."""
        return self._commits.last_number() // _COMMITS_PER_TASK + 1

    def committed_with(self, token: str) -> DataFrame | None:
        """Return the log of the run committed with ``token``, or None if it is not the latest committed token."""
        manifest = self.manifest()
        if token != manifest.token:
            return None
        return (
            self._log(manifest)
            .read()
            .filter(f"commit_no = {manifest.token_commit_no}")
            .drop("commit_no")
        )

    def versions(self) -> DataFrame:
        """Return the run log rows that published or withdrew a delivery."""
        return self.runs().filter(IS_VERSION)

    def ever_published(self) -> DataFrame:
        """Return the run log rows that published a delivery, with ``withdrawn_in`` set to its withdrawal version, if any."""
        withdrawn_in = f"max(if({IS_PUBLISHED}, NULL, version_no)) {over([BATCH_ID_COLUMN])} AS withdrawn_in"
        return self.versions().selectExpr("*", withdrawn_in).filter(IS_PUBLISHED)

    def published(self) -> DataFrame:
        """Return the run log rows for currently published deliveries."""
        return self.ever_published().filter("withdrawn_in IS NULL").drop("withdrawn_in")

    def commit(
        self,
        runs: DataFrame,
        job_name: str,
        state: StatePointer | None = None,
        token: str | None = None,
    ) -> DataFrame:
        """Append a run's deliveries to the run log and return them conformed to the run log schema.

        If a new merged ``state`` is given, each published or withdrawn delivery gets a version number in ``batch_id``
        order. Already published resubmissions are logged only if they have an ``attempt_no``. The result has one row
        per delivery and is materialized, so it does not depend on any stored files.
        """
        previous = self.manifest()
        metadata_cols = [
            f"{literal(job_name)} AS job_name",
            "current_timestamp() AS finished_at",
        ]
        if state is not None:
            running_count = f"count_if({IS_VERSION}) {over([], [BATCH_ID_COLUMN], CUMULATIVE_FRAME)}"
            metadata_cols.append(
                f"if({IS_VERSION}, {literal(previous.version_no)} + {running_count}, NULL) AS version_no"
            )
        result_df = collected(
            conform_to_schema(runs.selectExpr("*", *metadata_cols), RUN_SCHEMA)
        )
        new_entries_df = result_df.filter(
            f"outcome != {literal(ALREADY_PUBLISHED)} OR attempt_no IS NOT NULL"
        )
        if state is None and new_entries_df.isEmpty():
            return result_df

        n_versions = len(
            new_entries_df.filter("version_no IS NOT NULL")
            .select(BATCH_ID_COLUMN)
            .collect()
        )
        manifest = replace(
            previous,
            commit_no=previous.commit_no + 1,
            version_no=previous.version_no + n_versions,
            state=state or previous.state,
        )
        if token is not None:
            manifest = replace(
                manifest, token=token, token_commit_no=manifest.commit_no
            )
        self.lease.confirm()
        log = self._log(previous).append(
            new_entries_df.selectExpr("*", f"bigint({manifest.commit_no}) AS commit_no")
        )
        self._commits.add(
            manifest.commit_no, asdict(replace(manifest, log=log.segments)), self.lease
        )
        return result_df

    @property
    def _commits(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.metrics_path}/commits")

    def _log(self, manifest: Manifest) -> SegmentedLog:
        return SegmentedLog(
            self.spark,
            f"{self.metrics_path}/runs",
            f"{RUN_SCHEMA}, commit_no bigint",
            manifest.log,
        )


def log_blocked_deliveries(runs: DataFrame) -> int:
    """Log the failure reasons for each blocked delivery in a run and return the number blocked."""
    n_blocked = 0
    for run in runs.filter(IS_BLOCKED).collect():
        reasons = (
            [f"{run.n_invalid} invalid rows of {run.n_rows}", *run.invalid_sample]
            if run.n_invalid
            else []
        )
        reasons += [
            f"{r.check_name}: {r.message}"
            for r in run.results or ()
            if r.status == "Failure"
        ]
        logger.error(
            "Delivery %s is blocked: %s",
            run.batch_id,
            "\n  ".join([run.outcome, *reasons]),
        )
        n_blocked += 1
    return n_blocked


def raise_if_blocked(runs: DataFrame) -> DataFrame:
    """Raise :class:`DeliveryBlockedError` if any delivery was blocked; otherwise return ``runs``."""
    if n_blocked := log_blocked_deliveries(runs):
        raise DeliveryBlockedError(
            f"Blocked {n_blocked} of {len(runs.select(BATCH_ID_COLUMN).collect())} deliveries",
            runs,
        )
    return runs
