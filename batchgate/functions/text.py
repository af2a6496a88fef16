"""SQL expressions for matching and normalizing text. Patterns are Java regular expressions."""

from __future__ import annotations

from batchgate.functions.sql import literal

# Anchors for matching the entire string. $ would also match before a trailing line break.
_START, _END = r"\A(?:", r")\z"


def full_match(text: str, pattern: str) -> str:
    """Check whether the entire text matches the pattern; null for null input."""
    return f"regexp_like({text}, {literal(_START + pattern + _END)})"


def is_valid_pattern(pattern: str) -> str:
    """Check whether a column value is a valid regular expression for :func:`full_match`."""
    variants = pattern, f"concat({literal(_START)}, {pattern}, {literal(_END)})"
    compile_checks = (
        f"try_reflect('java.util.regex.Pattern', 'matches', {variant}, '') IS NOT NULL"
        for variant in variants
    )
    return f"({pattern} IS NOT NULL AND {' AND '.join(compile_checks)})"


def first_match(text: str, pattern: str) -> str:
    """Extract the leftmost match; an empty string if there is none, null for null input."""
    return f"regexp_extract({text}, {literal(pattern)}, 0)"


def is_blank(text: str) -> str:
    """Check whether the text is empty or contains only spaces."""
    return f"(trim({text}) = '')"


def normalize_text(text: str) -> str:
    """Lowercase the text, trim surrounding spaces and collapse repeated spaces."""
    return f"regexp_replace(trim(lower({text})), ' {{2,}}', ' ')"
