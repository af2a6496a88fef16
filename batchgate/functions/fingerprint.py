"""Content fingerprints that identify identical data regardless of row order or file layout."""

from __future__ import annotations

from collections.abc import Iterable

from batchgate.functions.sql import quote_identifiers

EMPTY_FINGERPRINT = "0:0:0"


def row_hash(columns: Iterable[str]) -> str:
    """Compute a 64-bit hash of the columns' exact values, including which columns are null."""
    return f"xxhash64({', '.join(f'{column} IS NULL, {column}' for column in quote_identifiers(columns))})"


def fingerprint(hash_expr: str) -> str:
    """Aggregate row hashes into a fingerprint that is equal for groups with the same multiset of hashes.

    The high and low 32 bits are summed separately, so the sums cannot overflow below four billion identical rows.
    """
    half_sums = f"sum(shiftright({hash_expr}, 32)), sum(shiftright(shiftleft({hash_expr}, 32), 32))"
    return f"concat_ws(':', count(1), {half_sums})"
