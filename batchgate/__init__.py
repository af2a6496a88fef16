"""Data-quality gates for tables and file streams, on PySpark."""

from batchgate.operators import metrics
from batchgate.operators.anomalies import AnomalyCheck, BaselineCheck, RateOfChange
from batchgate.operators.checks import ERROR, WARNING, Check, CheckFailed, verify
from batchgate.operators.contract import Field, MissingColumns, RowContract
from batchgate.operators.profiling import full_profile, profile
from batchgate.operators.suggestions import suggest_constraints
from batchgate.plans.plan import QualityPlan

__all__ = [
    "ERROR",
    "WARNING",
    "AnomalyCheck",
    "BaselineCheck",
    "Check",
    "CheckFailed",
    "Field",
    "MissingColumns",
    "QualityPlan",
    "RateOfChange",
    "RowContract",
    "full_profile",
    "metrics",
    "profile",
    "suggest_constraints",
    "verify",
]
