"""SQL expressions for parsing CSV lines whose field count and order are not known in advance."""

from __future__ import annotations

from batchgate.functions.sql import literal

# Matches the contents of a quoted field, where "" is an escaped quote. The closing quote may be missing.
_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
_COMMA_AND_FIELD = f',((?:"{_QUOTED_TEXT})?+[^,]*+)'


def split_line(line: str) -> str:
    """Split a line into an array of raw fields, preserving quotes; see :func:`unquote_field`."""
    quote_aware_split = (
        f"regexp_extract_all(concat(',', {line}), {literal(_COMMA_AND_FIELD)}, 1)"
    )
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def unquote_field(field: str) -> str:
    """Unquote a field from :func:`split_line` without trimming it. Empty values become null."""
    quoted_content = f"""regexp_extract({field}, {literal(f'"({_QUOTED_TEXT})')}, 1)"""
    return f"""nullif(if(startswith({field}, '"'), replace({quoted_content}, '""', '"'), {field}), '')"""


def parse_fields(line: str) -> str:
    """Split a line and apply :func:`unquote_field` to each field."""
    return f"transform({split_line(line)}, field -> {unquote_field('field')})"


def strip_carriage_return(line: str) -> str:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return f"if(endswith({line}, '\\r'), left({line}, length({line}) - 1), {line})"


def count_char(character: str, text: str) -> str:
    """Count the occurrences of an ASCII character in the text."""
    return f"(octet_length({text}) - octet_length(replace({text}, {literal(character)}, '')))"


def count_fields(line: str) -> str:
    """Count fields as one plus the number of unquoted commas (those preceded by an even number of quotes)."""
    outside_quotes = f"""regexp_replace({line}, '"[^"]*+"?', '')"""
    return f"(regexp_count({outside_quotes}, ',') + 1)"
