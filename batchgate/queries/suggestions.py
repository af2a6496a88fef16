"""Constraint suggestions inferred from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.functions.sql import literal
from batchgate.operators import keys, suggestions
from batchgate.operators.checks import verify
from batchgate.operators.outliers import compute_clipped_ranges
from batchgate.operators.profiling import full_profile, profile
from batchgate.operators.suggestions import (
    COMPLETE,
    COMPLETENESS_BOUND,
    NON_NEGATIVE,
    VALUE_SET,
    suggest,
)
from batchgate.plans.sales import FIELDS
from batchgate.runtime.workspace import materialize, new_scratch_path
from batchgate.sources.tables import load_table, write_report

CATEGORY_TABLES = ("sales_ledger", "orders", "lineitem", "customer", "part", "events")
KEY_TABLES = ("sales_ledger", "orders", "lineitem", "customer", "events", "documents")


def suggest_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default rules to each batch and write the suggestions, including value sets, to a report."""
    ledger = load_table(spark, data_dir, "sales_ledger")
    constraints = suggestions.suggest_constraints(ledger, ["batch_id"], FIELDS)
    return write_report(
        constraints, f"{new_scratch_path(spark, 'reports')}/suggestions.json"
    ).selectExpr(
        "batch_id",
        "field_name",
        "rule_name",
        f"if(rule_name = {literal(COMPLETENESS_BOUND.name)}, lower_bound, NULL) AS lower_bound",
        "type_name",
        "bigint(array_size(allowed_values)) AS n_values",
    )


def suggest_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a completeness constraint per store and field, with a margin based on the store's row count."""
    feed = load_table(spark, data_dir, "sales_feed").filter("store_name IS NOT NULL")
    fields = [field for field in FIELDS if field != "store_name"]
    profiles = profile(feed, ["n_rows", "completeness"], ["store_name"], fields)
    constraints = suggest(profiles, [COMPLETE, COMPLETENESS_BOUND], ["store_name"])
    return constraints.select(
        "store_name", "field_name", "n_rows", "completeness", "rule_name", "lower_bound"
    )


def suggest_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest allowed values for the categorical string columns of several tables."""
    value_sets = suggestions.value_sets(
        {name: load_table(spark, data_dir, name) for name in CATEGORY_TABLES}
    )
    return value_sets.selectExpr(
        "table_name",
        "field_name",
        "n_rows",
        "bigint(size(allowed_values)) AS n_values",
        "allowed_values",
    )


def suggest_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unique key columns, plus near-unique columns with a few duplicates or nulls."""
    tables = {name: load_table(spark, data_dir, name) for name in KEY_TABLES}
    return keys.find_key_columns(tables, min_share=0.8).selectExpr(
        "*", "n_distinct = n_rows AS suggested"
    )


def composite_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal sets of up to three fields whose distinct count is at least 90% of the distinct ledger rows."""
    return keys.find_near_keys(
        load_table(spark, data_dir, "sales_ledger"), FIELDS, min_share=0.9, max_fields=3
    )


def clipped_sale_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's sale amount range after iterative sigma clipping at three standard deviations."""
    ledger = load_table(spark, data_dir, "sales_ledger").filter(
        "store_name IS NOT NULL"
    )
    return compute_clipped_ranges(
        ledger, "sale_amount", ["store_name"]
    ).withColumnRenamed("n_passes", "n_rounds")


def suggestions_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer constraints from all earlier batches and evaluate them on the latest batch."""
    ledger = load_table(spark, data_dir, "sales_ledger")
    is_latest_batch = (
        f"batch_id <=> {literal(ledger.agg(F.max('batch_id')).first()[0])}"
    )
    profiles = full_profile(
        ledger.filter(f"NOT ({is_latest_batch})"),
        fields=FIELDS,
        measures=suggestions.RULE_MEASURES,
        read_numbers=False,
    )
    constraints = materialize(
        suggest(profiles, [COMPLETE, COMPLETENESS_BOUND, VALUE_SET, NON_NEGATIVE])
    )
    results = verify(
        ledger.filter(is_latest_batch), [suggestions.to_check(constraints)]
    ).results()
    evaluated = results.withColumnRenamed("rule_kind", "rule_name").join(
        constraints, ["field_name", "rule_name"]
    )
    return evaluated.select(
        "field_name", "rule_name", "lower_bound", "metric_value", "status"
    )
