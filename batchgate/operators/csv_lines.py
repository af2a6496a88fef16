"""Parse CSV files with differing headers from a table of ``file_id``, ``line_no`` and ``line_text``.

Spark's CSV reader applies a single header to every file. Here each line is parsed using the header
(line 1) of its own file. Only the headers move between executors; data lines are not shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from batchgate.functions.csv import (
    count_fields,
    count_char,
    unquote_field,
    parse_fields,
    split_line,
)
from batchgate.functions.sql import array_of, literal, quote
from batchgate.functions.text import is_blank
from batchgate.operators.contract import RowContract
from batchgate.operators.lookup import Lookup

IS_DATA_LINE = f"line_no != 1 AND NOT {is_blank('line_text')}"


def extract_fields(
    lines: DataFrame,
    line_expr: str,
    positions: Mapping[str, str],
    passthrough: Mapping[str, str],
) -> DataFrame:
    """Extract CSV fields at the given zero-based ``positions``, followed by the ``passthrough`` columns.

    ``line_expr`` and the values of both mappings are SQL expressions.
    """
    # Use three projections so that each line is split once and each field is looked up once.
    passthrough_aliases = [f"_kept{i}" for i in range(len(passthrough))]
    split_df = lines.selectExpr("*", f"{split_line(line_expr)} AS _fields")
    extracted_df = split_df.selectExpr(
        *(
            f"get(_fields, {position}) AS _field{i}"
            for i, position in enumerate(positions.values())
        ),
        *(
            f"{sql} AS {alias}"
            for sql, alias in zip(passthrough.values(), passthrough_aliases)
        ),
    )
    return extracted_df.selectExpr(
        *(
            f"{unquote_field(f'_field{i}')} AS {quote(name)}"
            for i, name in enumerate(positions)
        ),
        *(
            f"{alias} AS {quote(name)}"
            for alias, name in zip(passthrough_aliases, passthrough)
        ),
    )


def extract_leading_fields(
    lines: DataFrame,
    line_expr: str,
    names: Sequence[str],
    passthrough: Mapping[str, str],
) -> DataFrame:
    """Extract the first ``len(names)`` fields of each line using :func:`extract_fields`."""
    return extract_fields(
        lines, line_expr, {name: str(i) for i, name in enumerate(names)}, passthrough
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no = 1").selectExpr(
        "file_id", f"{parse_fields('line_text')} AS names"
    )


def audit_headers(lines: DataFrame, contract: RowContract) -> DataFrame:
    """Report each file's row count and how its header differs from the contract's headers."""
    expected_headers = array_of(literal(header) for header in contract.headers)
    row_counts = lines.groupBy("file_id").agg(
        expr(f"count_if({IS_DATA_LINE}) AS n_rows")
    )
    actual_headers = "coalesce(array_compact(names), array())"
    diff_df = row_counts.join(_parse_headers(lines), "file_id", "left").selectExpr(
        "*",
        f"filter({expected_headers}, name -> NOT array_contains({actual_headers}, name)) AS missing_columns",
        f"filter({actual_headers}, name -> NOT array_contains({expected_headers}, name)) AS extra_columns",
    )
    status_expr = (
        "CASE WHEN size(missing_columns) > 0 THEN 'missing' "
        f"WHEN names = {expected_headers} THEN 'exact' ELSE 'rearranged' END"
    )
    return diff_df.selectExpr(
        "file_id",
        f"{status_expr} AS status",
        "missing_columns",
        "extra_columns",
        "n_rows",
    )


def read_by_header(lines: DataFrame, contract: RowContract) -> DataFrame:
    """Read the contract's fields as strings, resolving positions from each file's header. Missing fields are null.

    For duplicate header names, the first is used. Legacy names are a fallback when the current name is absent.
    """
    position_exprs = []
    for i, field in enumerate(contract.fields):
        header_names = (field.header, *field.former_headers)
        candidates = ", ".join(
            f"nullif(array_position(names, {literal(name)}), 0)"
            for name in header_names
        )
        position_exprs.append(f"int(coalesce({candidates})) - 1 AS _position{i}")
    position_lookup = Lookup(
        _parse_headers(lines).selectExpr("file_id", *position_exprs), ["file_id"]
    )
    position_cols = {name: f"_position{i}" for i, name in enumerate(contract.names)}
    key_cols = {"file_id": "file_id", "line_no": "line_no"}
    parsed_df = extract_fields(
        position_lookup.attach(lines.filter(IS_DATA_LINE)),
        "line_text",
        position_cols,
        key_cols,
    )
    return parsed_df.select(*key_cols, *map(quote, contract.names))


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that a permissive reader would skip, pad or truncate, each with its first ``fault``."""
    field_counts = lines.selectExpr(
        "file_id", "line_no", "line_text", f"{count_fields('line_text')} AS n_fields"
    )
    headers_df = field_counts.filter("line_no = 1").selectExpr(
        "file_id", "line_text AS _header", "n_fields AS _width"
    )
    error_expr = f"""CASE WHEN {is_blank("line_text")} THEN 'blank'
        WHEN _header IS NULL THEN 'no_header'
        WHEN line_text = _header THEN 'repeated_header'
        WHEN {count_char('"', "line_text")} % 2 = 1 THEN 'open_quote'
        WHEN n_fields < _width THEN 'too_few'
        WHEN n_fields > _width THEN 'too_many' END"""
    body_df = Lookup(headers_df, ["file_id"]).attach(
        field_counts.filter("line_no != 1")
    )
    validated_df = body_df.selectExpr(
        "file_id", "line_no", f"{error_expr} AS fault", "n_fields", "line_text"
    )
    return validated_df.filter("fault IS NOT NULL")
