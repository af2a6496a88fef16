"""Strict string parsers that return null for invalid input instead of raising.

A cast alone is too lenient: it accepts tabs, non-ASCII digits and partial dates. Validating the
format first also avoids a JVM exception for every invalid value.
"""

from __future__ import annotations

from batchgate.functions.sql import literal
from batchgate.functions.text import full_match

# Number and date patterns. Possessive quantifiers keep matching linear on long digit sequences.
INTEGRAL = r"[+-]?+[0-9]++"
FRACTIONAL = r"[+-]?+[0-9]*+\.[0-9]++"
PLAIN_NUMBER = r"[+-]?+(?:[0-9]++(?:\.[0-9]++)?+|\.[0-9]++)"
MANTISSA = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
EXPONENT = r"[eE][+-]?+[0-9]++"
ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
US_DATE = "[0-9]{2}/[0-9]{2}/[0-9]{4}"


def parse_integer(text: str, data_type: str = "int") -> str:
    """Parse optionally signed ASCII digits as ``data_type``, ignoring surrounding spaces; null on overflow."""
    return f"if({full_match(text, f' *+{INTEGRAL} *+')}, try_cast({text} AS {data_type}), NULL)"


def parse_decimal(text: str, precision: int, scale: int) -> str:
    """Parse plain or scientific notation as a decimal, rounding half away from zero; null if the result overflows."""
    data_type = f"decimal({precision},{scale})"
    cast = f"try_cast({text} AS {data_type})"
    # Spark rejects 0e100 and would expand 1e-999999999 digit by digit; both should parse as zero.
    rounds_to_zero = f"abs(try_cast({text} AS double)) < 1e-{scale + 1}"
    return (
        f"CASE WHEN {full_match(text, f' *+{MANTISSA} *+')} THEN {cast} "
        f"WHEN {full_match(text, f' *+{MANTISSA}{EXPONENT} *+')} "
        f"THEN if({rounds_to_zero}, cast(0 AS {data_type}), {cast}) END"
    )


def is_integral(text: str) -> str:
    """Check whether the untrimmed text is an integer of any length."""
    return f"({_may_be_number(text)} AND {full_match(text, INTEGRAL)})"


def is_fractional(text: str) -> str:
    """Check whether the untrimmed text is a number with digits after the decimal point."""
    return f"({_may_be_number(text)} AND contains({text}, '.') AND {full_match(text, FRACTIONAL)})"


def parse_double(text: str) -> str:
    """Parse untrimmed integral or fractional text as a double."""
    return f"if({_may_be_number(text)} AND {full_match(text, PLAIN_NUMBER)}, try_cast({text} AS double), NULL)"


def _may_be_number(text: str) -> str:
    """Cheaply rule out most non-numeric text: signs, the decimal point and digits all sort in the range ['+', ':')."""
    return f"{text} >= '+' AND {text} < ':'"


def parse_date(text: str) -> str:
    """Parse ``yyyy-MM-dd`` as a proleptic Gregorian date in years 1 to 9999."""
    return (
        f"if({full_match(text, f'(?!0000){ISO_DATE}')}, try_cast({text} AS date), NULL)"
    )


def us_date_to_iso(text: str) -> str:
    """Reformat ``MM/dd/yyyy`` as ``yyyy-MM-dd`` without validating the date. Other text is unchanged."""
    reordered = f"concat_ws('-', substr({text}, 7, 4), substr({text}, 1, 2), substr({text}, 4, 2))"
    return f"if({full_match(text, US_DATE)}, {reordered}, {text})"


def plain_decimal(text: str) -> str:
    """Normalize text such as ``$12.50``, ``1,204.80`` or ``0,75`` to plain decimal notation.

    ``1,204`` is ambiguous and is left unchanged.
    """
    amount = f"regexp_replace({text}, {literal(r'\A\$')}, '')"
    has_thousands_separator = full_match(amount, r"-?[0-9]{1,3}(?:,[0-9]{3})+\.[0-9]+")
    has_decimal_comma = full_match(amount, "-?[0-9]+,[0-9]{1,2}")
    return (
        f"CASE WHEN {has_thousands_separator} THEN replace({amount}, ',', '') "
        f"WHEN {has_decimal_comma} THEN replace({amount}, ',', '.') ELSE {amount} END"
    )


def plain_integer(text: str) -> str:
    """Normalize spreadsheet-style integers such as ``12.0`` by removing the zero fractional part.

    ``1.000`` may mean one thousand and is left unchanged.
    """
    return f"regexp_replace({text}, {literal(r'\.(?:0{1,2}|0{4,})\z')}, '')"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"
