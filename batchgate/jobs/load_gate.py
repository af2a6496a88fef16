"""Quality gate that compares typed loads against a baseline of all published data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchgate.jobs.dataset import IS_PUBLISHED, Dataset
from batchgate.jobs.deliveries import Deliveries
from batchgate.jobs.incremental import run_incremental
from batchgate.plans.plan import QualityPlan
from batchgate.plans.sales import MEDIAN_GATE_PLAN
from batchgate.sources.state_store import BATCH_ID_COLUMN


def gate_loads(
    loads: DataFrame, dataset: Dataset, plan: QualityPlan = MEDIAN_GATE_PLAN
) -> DataFrame:
    """Run the incremental job on each ``batch_id`` of a typed table, and return one log row per load.

    By default, a load is appended unchanged unless the median of a measure doubles or halves relative to that of
    all published rows. This detects unit changes, and neither outliers nor retries can flip the decision.
    """
    return run_incremental(
        Deliveries.of_typed(loads, plan.contract), plan, dataset, "loads"
    )


def get_baseline_results(dataset: Dataset) -> DataFrame:
    """Return the baseline check results for each load, and whether the load was ``published``.

    ``n_values`` is the field's non-null count in the load, if the plan computes that metric.
    """
    results = dataset.runs().selectExpr(
        BATCH_ID_COLUMN, f"{IS_PUBLISHED} AS published", "inline(results)"
    )
    non_null_counts = dataset.history.load().filter("metric_name = 'CountPresent'")
    joined_df = results.filter("gate = 'baseline'").join(
        non_null_counts.selectExpr(
            BATCH_ID_COLUMN, "field_name", "bigint(metric_value) AS n_values"
        ),
        [BATCH_ID_COLUMN, "field_name"],
        "left",
    )
    return joined_df.select(
        BATCH_ID_COLUMN,
        "field_name",
        "n_values",
        "metric_value",
        "baseline_value",
        "status",
        "published",
    )
