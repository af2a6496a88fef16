"""Schema and quality plans for the wholesale liquor sales dataset."""

from __future__ import annotations

from dataclasses import replace

from batchgate.functions.parsing import (
    parse_date,
    plain_decimal,
    plain_integer,
    us_date_to_iso,
)
from batchgate.functions.text import first_match
from batchgate.operators import metrics
from batchgate.operators.anomalies import DOUBLING, AnomalyCheck, BaselineCheck
from batchgate.operators.checks import ERROR, WARNING, Check
from batchgate.operators.contract import Field, RowContract
from batchgate.plans.plan import QualityPlan

# Batch schema, with the CSV header name of each column.
SALES_CONTRACT = RowContract(
    (
        Field("invoice_no", "string", header="Invoice/Item Number"),
        Field("sale_date", "string", header="Date"),
        Field("store_name", "string", header="Store Name"),
        Field("zip_code", "string", header="Zip Code"),
        Field("vendor_name", "string", header="Vendor Name"),
        Field("item_number", "int", header="Item Number"),
        Field("bottles_sold", "int", header="Bottles Sold"),
        Field("sale_amount", "decimal(12,2)", header="Sale"),
        Field(
            "volume_sold",
            "decimal(12,2)",
            header="Volume Sold (Liters)",
            former_headers=("Volume Sold",),
        ),
    )
)
FIELDS = tuple(SALES_CONTRACT.names)
NUMERIC_FIELDS = tuple(
    field.name for field in SALES_CONTRACT.fields if not field.is_text
)
MEASURES = ("bottles_sold", "sale_amount", "volume_sold")
CATEGORICAL_FIELDS = ("store_name", "vendor_name")

# Regex that each formatted field must match.
PATTERNS = {
    "invoice_no": "INV-[0-9]{11}",
    "sale_date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "zip_code": "[0-9]{5}",
}
EMPTY_HINT = "Dataset should not be empty"

# Batches up to and including this year use US date format and volumes in US gallons.
LAST_LEGACY_YEAR = 2020
LITRES_PER_GALLON = 3.785411784

SNAPSHOT_CONTRACT = SALES_CONTRACT.allowing_null("volume_sold")
INCREMENTAL_CONTRACT = SALES_CONTRACT.allowing_null("bottles_sold")

# Extract zip codes from surrounding text. A value without five consecutive digits becomes an
# empty string, which then fails the pattern check.
CLEANERS = {"zip_code": first_match("zip_code", PATTERNS["zip_code"])}

# Requires ``folder_year`` and a numeric volume. A volume that overflows on conversion becomes null.
IS_LEGACY = f"folder_year <= {LAST_LEGACY_YEAR}"
LEGACY_CONVERSIONS = {
    "sale_date": f"if({IS_LEGACY}, {us_date_to_iso('sale_date')}, sale_date)",
    "volume_sold": f"if({IS_LEGACY}, try_cast(volume_sold * {LITRES_PER_GALLON}BD AS decimal(12,2)), volume_sold)",
}

# Applied to raw strings: normalize malformed but unambiguous number formats sent by producers.
REPAIRS = {
    field.name: (plain_integer if field.data_type == "int" else plain_decimal)(
        field.name
    )
    for field in SALES_CONTRACT.fields
    if not field.is_text
}


def _build_checks(contract: RowContract) -> tuple[Check, ...]:
    """Build the sixteen sales constraints. Size is only recorded; an empty batch fails on completeness."""
    validity_check = Check("Validity checks")
    for field, pattern in PATTERNS.items():
        validity_check = validity_check.has_pattern(field, pattern)
    return (
        Check("Dataset checks").has_size("value >= 0", EMPTY_HINT),
        Check("Completeness checks").is_complete(
            *(f.name for f in contract.fields if not f.nullable)
        ),
        Check("Uniqueness checks").is_unique("invoice_no"),
        validity_check.is_non_negative(*MEASURES),
    )


_DESCRIPTIVE_METRICS = (
    *metrics.numeric_metrics(*MEASURES),
    *metrics.categorical_metrics(*CATEGORICAL_FIELDS),
)

SNAPSHOT_PLAN = QualityPlan(
    contract=SNAPSHOT_CONTRACT,
    cleaners=CLEANERS,
    checks=_build_checks(SNAPSHOT_CONTRACT),
    metrics=(*_DESCRIPTIVE_METRICS, metrics.completeness("volume_sold")),
)

INCREMENTAL_PLAN = QualityPlan(
    contract=INCREMENTAL_CONTRACT,
    cleaners=CLEANERS,
    checks=(
        Check(
            "Batch checks",
            ERROR,
            sum((c.constraints for c in _build_checks(INCREMENTAL_CONTRACT)), ()),
        ),
    ),
    metrics=(*_DESCRIPTIVE_METRICS, metrics.completeness("bottles_sold")),
    anomaly_checks=(AnomalyCheck("Size anomaly", metrics.size(), DOUBLING, WARNING),),
    cumulative_checks=(Check("Cumulative checks").has_size("value >= 0", EMPTY_HINT),),
    cumulative_metrics=(*_DESCRIPTIVE_METRICS, metrics.completeness("bottles_sold")),
)

# Also rejects invoice numbers published by an earlier batch. This is a separate plan because it
# stores every published invoice number in the state.
STRICT_INCREMENTAL_PLAN = replace(
    INCREMENTAL_PLAN,
    cumulative_checks=(
        *INCREMENTAL_PLAN.cumulative_checks,
        Check("Cumulative uniqueness")
        .is_unique("invoice_no")
        .has(
            metrics.count_seen_before("invoice_no"),
            "value = 0",
            "Invoice numbers were published before",
        ),
    ),
)

# Converts legacy batches before validation so that they can be appended to the same dataset.
BACKFILL_PLAN = replace(INCREMENTAL_PLAN, cleaners=CLEANERS | LEGACY_CONVERSIONS)

# Counts distinct invoice numbers in the whole dataset, but allows duplicates across batches.
COUNTING_PLAN = replace(
    INCREMENTAL_PLAN,
    cumulative_metrics=(
        *INCREMENTAL_PLAN.cumulative_metrics,
        metrics.count_distinct("invoice_no"),
    ),
)

# The quality gates validate only the date format. This finds published batches with invalid calendar dates.
CALENDAR_CHECK = Check("Calendar checks").satisfies(
    "sale_date", f"{parse_date('sale_date')} IS NOT NULL"
)

# For already typed batches in which every column is nullable. Only median drift can block them.
MEDIAN_GATE_PLAN = QualityPlan(
    contract=RowContract(
        tuple(
            Field(field.name, field.data_type, nullable=True)
            for field in SALES_CONTRACT.fields
        )
    ),
    metrics=tuple(map(metrics.count_present, MEASURES)),
    profile=False,
    baseline_checks=tuple(
        BaselineCheck("Median drift", metrics.repeatable_quantile(field))
        for field in MEASURES
    ),
)
