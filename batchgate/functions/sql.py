"""Helpers for quoting identifiers, escaping literals and building SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

# Window frames: the rows up to and including the current one, and those strictly before it.
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each name as a SQL identifier."""
    return [quote(name) for name in names]


def literal(value: str | float | bool | None) -> str:
    """Convert a Python value to a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    # Escape ${...} to prevent Spark's variable substitution.
    return "'" + escaped.replace("${", "\\u0024{") + "'"


def text_literal(value: str | None) -> str:
    """Return a SQL literal of type string, even for null."""
    return "string(NULL)" if value is None else literal(value)


def array_of(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a generator expression that expands each input row into one output row per mapping."""
    return f"inline({array_of(struct_of(row) for row in rows)})"


def matching_labels(conditions: Iterable[tuple[str, str]]) -> str:
    """Build an array of the labels from ``(label, condition)`` pairs whose condition is true, preserving order."""
    label_exprs = [
        f"if({condition}, {literal(label)}, NULL)" for label, condition in conditions
    ]
    return f"array_compact({array_of(label_exprs or ['string(NULL)'])})"


def over(
    partition_by: Iterable[str], order_by: Iterable[str] = (), frame: str = ""
) -> str:
    """Build an ``OVER`` clause from partition columns, sort columns and an optional window frame."""
    partition_cols = ", ".join(quote_identifiers(partition_by))
    order_cols = ", ".join(quote_identifiers(order_by))
    clauses = [
        partition_cols and f"PARTITION BY {partition_cols}",
        order_cols and f"ORDER BY {order_cols}",
        frame,
    ]
    return f"OVER ({' '.join(filter(None, clauses))})"
