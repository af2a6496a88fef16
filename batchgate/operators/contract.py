"""Row contracts that define the required columns, data types and nullability of raw text rows."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from batchgate.functions.parsing import parse_decimal, parse_integer
from batchgate.functions.sql import (
    matching_labels,
    literal,
    over,
    quote,
    quote_identifiers,
    explode_rows,
    struct_of,
)
from batchgate.runtime.frames import union_all
from batchgate.runtime.workspace import materialize

_DECIMAL_TYPE_PATTERN = re.compile(r"decimal\((\d+), ?(\d+)\)")


class MissingColumns(ValueError):
    """Raised when the input lacks columns declared in the contract, so no row can be validated."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"Missing columns: {', '.join(missing)}")
        self.missing = list(missing)


@dataclass(frozen=True)
class Field:
    """A column definition in a row contract.

    ``data_type`` is ``string``, ``int``, ``bigint`` or ``decimal(p,s)``. ``header`` is the column's
    name in CSV files if it differs from ``name``, and ``former_headers`` lists its legacy header names.
    """

    name: str
    data_type: str = "string"
    nullable: bool = False
    header: str = ""
    former_headers: tuple[str, ...] = ()

    def __post_init__(self):
        is_simple_type = self.data_type in ("string", "int", "bigint")
        if not is_simple_type and not _DECIMAL_TYPE_PATTERN.fullmatch(self.data_type):
            raise ValueError(
                f"Field {self.name} has the unsupported type {self.data_type}"
            )
        object.__setattr__(self, "header", self.header or self.name)

    @property
    def is_text(self) -> bool:
        return self.data_type == "string"

    @property
    def parsed(self) -> str:
        """SQL expression that parses the raw column to its declared type, yielding null on failure."""
        column = quote(self.name)
        if decimal_match := _DECIMAL_TYPE_PATTERN.fullmatch(self.data_type):
            return parse_decimal(column, int(decimal_match[1]), int(decimal_match[2]))
        return column if self.is_text else parse_integer(column, self.data_type)


@dataclass(frozen=True)
class RowContract:
    """A schema for validating raw rows.

    A row is valid if no required field is null and every non-null value parses. An empty string
    is not null: it is valid in a string field and a type error in a numeric field.
    Columns that the contract does not declare pass through unchanged.
    """

    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def stored_schema(self) -> str:
        """DDL schema of published rows, which keep their CSV header names."""
        return ", ".join(
            f"{quote(field.header)} {field.data_type}" for field in self.fields
        )

    def allowing_null(self, *names: str) -> RowContract:
        """Return a copy of the contract in which exactly the named fields are nullable."""
        _require_columns(names, self.names)
        return RowContract(
            tuple(replace(f, nullable=f.name in names) for f in self.fields)
        )

    def from_headers(self, df: DataFrame) -> DataFrame:
        """Rename columns from their CSV header names to the field names."""
        _require_columns(self.headers, df.columns)
        return _rename_columns(df, dict(zip(self.headers, self.names)))

    def to_headers(self, df: DataFrame) -> DataFrame:
        """Rename columns from the field names to their CSV header names."""
        return _rename_columns(df, dict(zip(self.names, self.headers)))

    def parse(self, raw_df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
        """Parse the named fields (default: all) to their declared types. Unparseable values become null."""
        _require_columns(names or self.names, raw_df.columns)
        parse_exprs = {
            field.name: field.parsed
            for field in self.fields
            if field.name in (names or self.names)
        }
        return raw_df.selectExpr(
            *(f"{parse_exprs.get(c, quote(c))} AS {quote(c)}" for c in raw_df.columns)
        )

    def judge(self, raw_df: DataFrame) -> DataFrame:
        """Parse and validate all rows, populating ``reasons`` and ``raw_row`` for the invalid ones.

        Persist or cache the result when calling both :meth:`passed` and :meth:`rejected` on it.
        """
        raw_row = struct_of({name: quote(name) for name in self.names})
        return self._with_parsed(raw_df).selectExpr(
            *self._typed_columns(raw_df),
            f"if({self._invalid}, {self._reasons}, NULL) AS reasons",
            f"if({self._invalid}, {raw_row}, NULL) AS raw_row",
        )

    def passed(self, validated_df: DataFrame) -> DataFrame:
        """Return the equivalent of :meth:`valid_rows` from the output of :meth:`judge`."""
        return validated_df.filter("raw_row IS NULL").drop("reasons", "raw_row")

    def rejected(self, validated_df: DataFrame) -> DataFrame:
        """Return the equivalent of :meth:`invalid_rows` from the output of :meth:`judge`."""
        columns = (
            f"raw_row.{quote(c)}" if c in self.names else quote(c)
            for c in validated_df.columns
            if c != "raw_row"
        )
        return validated_df.filter("raw_row IS NOT NULL").selectExpr(*columns)

    def valid_rows(self, raw_df: DataFrame) -> DataFrame:
        """Return the rows that satisfy the contract, parsed to their declared types."""
        valid_df = self._with_parsed(raw_df).filter(f"NOT {self._invalid}")
        return valid_df.selectExpr(*self._typed_columns(raw_df))

    def invalid_rows(self, raw_df: DataFrame) -> DataFrame:
        """Return the rows that violate the contract, unchanged, with ``reasons`` such as ``sale_amount:type``."""
        invalid_df = self._with_parsed(raw_df).filter(self._invalid)
        return invalid_df.selectExpr(
            *quote_identifiers(raw_df.columns), f"{self._reasons} AS reasons"
        )

    def compare(self, other: RowContract, raw_df: DataFrame) -> DataFrame:
        """Add ``is_valid`` and ``other_is_valid`` flags for two contracts that differ only in nullability."""
        if self.allowing_null() != other.allowing_null():
            raise ValueError(
                "The contracts may differ only in which fields may be null"
            )
        flags = (
            f"NOT {self._invalid} AS is_valid",
            f"NOT {other._invalid} AS other_is_valid",
        )
        return self._with_parsed(raw_df).selectExpr(
            *quote_identifiers(raw_df.columns), *flags
        )

    def count_rejects(
        self, raw_df: DataFrame, group_by: Sequence[str] = ()
    ) -> DataFrame:
        """Count rejected rows per group, field and reason, along with group totals, in a single scan."""
        counts_expr = explode_rows(
            {
                "field_name": literal(name),
                "reason": literal(reason),
                "n_rejected": f"count_if({violation})",
                "n_invalid": f"count_if({self._invalid})",
                "n_rows": "count(1)",
            }
            for name, reason, violation in self._rules
        )
        grouped = self._with_parsed(raw_df).groupBy(*quote_identifiers(group_by))
        return grouped.agg(expr(counts_expr)).filter("n_rejected > 0")

    def sample_invalid(
        self, raw_df: DataFrame, group_by: Sequence[str] = (), size: int = 10
    ) -> DataFrame:
        """Return up to ``size`` invalid rows per group, with a 1-based ``sample_no`` and the group's ``n_invalid``.

        Spark applies the rank limit in every task before the shuffle, so a group with a billion
        invalid rows shuffles no more data than a small one.
        """
        invalid_df = materialize(self.invalid_rows(raw_df))
        ranked_df = invalid_df.selectExpr(
            "*", f"row_number() {over(group_by, self.names)} AS sample_no"
        )
        totals_df = invalid_df.groupBy(*quote_identifiers(group_by)).agg(
            expr("count(1) AS _total")
        )
        combined_df = union_all([ranked_df.filter(f"sample_no <= {size}"), totals_df])
        with_totals_df = combined_df.selectExpr(
            "*", f"max(_total) {over(group_by)} AS n_invalid"
        )
        return with_totals_df.filter("sample_no IS NOT NULL").drop("_total")

    @property
    def _rules(self) -> list[tuple[str, str, str]]:
        """Validation rules in field order, as (field name, reason, SQL predicate that is true on violation)."""
        rules = []
        for position, field in enumerate(self.fields):
            column = quote(field.name)
            if not field.nullable:
                rules.append((field.name, "null", f"{column} IS NULL"))
            if not field.is_text:
                parse_failed = f"({column} IS NOT NULL AND _parsed{position} IS NULL)"
                rules.append((field.name, "type", parse_failed))
        return rules

    @property
    def _invalid(self) -> str:
        return (
            f"({' OR '.join(violation for _, _, violation in self._rules) or 'FALSE'})"
        )

    @property
    def _reasons(self) -> str:
        return matching_labels(
            (f"{name}:{reason}", violation) for name, reason, violation in self._rules
        )

    def _with_parsed(self, raw_df: DataFrame) -> DataFrame:
        _require_columns(self.names, raw_df.columns)
        parse_exprs = {
            f"_parsed{i}": f.parsed for i, f in enumerate(self.fields) if not f.is_text
        }
        # Predicates are not pushed down through a generator, so each value is parsed only once.
        return (
            raw_df.selectExpr("*", explode_rows([parse_exprs]))
            if parse_exprs
            else raw_df
        )

    def _typed_columns(self, raw_df: DataFrame) -> list[str]:
        parsed_cols = {
            f.name: f"_parsed{i}" for i, f in enumerate(self.fields) if not f.is_text
        }
        return [f"{parsed_cols.get(c, quote(c))} AS {quote(c)}" for c in raw_df.columns]


def _require_columns(required: Sequence[str], available: Sequence[str]) -> None:
    if missing := [name for name in required if name not in available]:
        raise MissingColumns(missing)


def _rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.toDF(*(mapping.get(column, column) for column in df.columns))
