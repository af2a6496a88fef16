"""Declarative data quality requirements for a dataset's batches."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from batchgate.operators.anomalies import AnomalyCheck, BaselineCheck
from batchgate.operators.checks import WARNING, Check, get_required_metrics
from batchgate.operators.contract import RowContract
from batchgate.operators.metrics import Metric, size, get_required_statistics
from batchgate.operators.state import with_merge_dependencies
from batchgate.operators.statistics import StatisticsByOperand


@dataclass(frozen=True)
class QualityPlan:
    """A job's quality gates, in the order in which they are applied to a batch.

    contract: every row must satisfy it, or the whole batch is blocked.
    cleaners: SQL expressions that replace fields of the valid rows before checks run.
    checks: evaluated on each batch independently.
    metrics: reported for each batch, in addition to those used by the checks.
    profile: whether to report column profiles and suggested constraints.
    anomaly_checks: compare a batch with the last published batch (incremental jobs).
    cumulative_checks: evaluated on all published rows plus the batch (incremental jobs).
    cumulative_metrics: reported for all published rows plus the batch (incremental jobs).
    baseline_checks: compare a batch with all published rows combined (incremental jobs).
    """

    contract: RowContract
    cleaners: Mapping[str, str] = field(default_factory=dict)
    checks: tuple[Check, ...] = ()
    metrics: tuple[Metric, ...] = ()
    profile: bool = True
    anomaly_checks: tuple[AnomalyCheck, ...] = ()
    cumulative_checks: tuple[Check, ...] = ()
    cumulative_metrics: tuple[Metric, ...] = ()
    baseline_checks: tuple[BaselineCheck, ...] = ()

    def only_warning(self) -> QualityPlan:
        """Return a copy of the plan with all checks downgraded to non-blocking warnings."""
        check_attrs = (
            "checks",
            "anomaly_checks",
            "cumulative_checks",
            "baseline_checks",
        )
        warning_checks = {
            attr: tuple(replace(check, level=WARNING) for check in getattr(self, attr))
            for attr in check_attrs
        }
        return replace(self, **warning_checks)

    @property
    def delivery_metrics(self) -> list[Metric]:
        """All metrics computed on a single batch."""
        monitored_metrics = (
            check.metric for check in (*self.anomaly_checks, *self.baseline_checks)
        )
        return [
            size(),
            *get_required_metrics(self.checks),
            *self.metrics,
            *monitored_metrics,
        ]

    @property
    def dataset_metrics(self) -> list[Metric]:
        """All metrics computed from state for the whole dataset."""
        baseline_metrics = (check.metric for check in self.baseline_checks)
        return [
            size(),
            *get_required_metrics(self.cumulative_checks),
            *self.cumulative_metrics,
            *baseline_metrics,
        ]

    @property
    def state_needs(self) -> StatisticsByOperand:
        """The statistics to persist for each batch in order to compute ``dataset_metrics``."""
        return with_merge_dependencies(get_required_statistics(self.dataset_metrics))
