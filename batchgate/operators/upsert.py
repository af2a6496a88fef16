"""Upsert batches into a table by key, so that corrected rows replace existing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from batchgate.functions.sql import quote, quote_identifiers
from batchgate.operators.lookup import Lookup


def upsert(
    target_df: DataFrame, changes_df: DataFrame, key_col: str, version_col: str
) -> DataFrame:
    """Return the target with changes applied and an ``origin`` of ``kept``, ``updated`` or ``inserted``.

    For each key, the distinct change rows with the highest ``version_col`` replace all its target
    rows. Changes with a null key are dropped; target rows with a null key are kept. Only keys are
    fully shuffled. In the common case, a new key that occurs once in the changes is inserted
    without conflict resolution.
    """
    columns = quote_identifiers(target_df.columns)
    quoted_key = quote(key_col)
    changes_df = changes_df.filter(f"{quoted_key} IS NOT NULL")
    all_keys_df = changes_df.selectExpr(
        quoted_key, f"{quote(version_col)} AS _version"
    ).unionByName(
        target_df.filter(f"{quoted_key} IS NOT NULL").select(quoted_key),
        allowMissingColumns=True,
    )
    key_stats_df = all_keys_df.groupBy(quoted_key).agg(
        expr("max(_version) AS _latest"),
        expr("bool_or(_version IS NULL) AS _is_stored"),
        expr("count(1) AS _n"),
    )
    conflicting_keys = Lookup(
        key_stats_df.filter("_latest IS NOT NULL AND _n > 1").drop("_n"), [key_col]
    )

    unchanged_df = conflicting_keys.not_matching(target_df).selectExpr(
        "'kept' AS origin", *columns
    )
    joined_df = conflicting_keys.attach(changes_df)
    inserts_df = joined_df.filter("_latest IS NULL").selectExpr(
        "'inserted' AS origin", *columns
    )
    latest_df = joined_df.filter(f"{quote(version_col)} = _latest")
    resolved_df = latest_df.selectExpr(
        "if(_is_stored, 'updated', 'inserted') AS origin", *columns
    ).distinct()
    return unchanged_df.unionByName(inserts_df).unionByName(resolved_df)
