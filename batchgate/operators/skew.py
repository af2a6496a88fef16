"""Data skew detection: find hot keys with too many rows for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from batchgate.functions.sql import quote_identifiers

# Keys are counted in this many hash buckets, which bounds both the shuffle and the data collected to the driver.
NUM_KEY_BUCKETS = 8192
# A bucket is hot if it holds more than 1 / SALT_PARTITIONS of all rows and more than MIN_HOT_ROWS rows.
SALT_PARTITIONS = 2048
MIN_HOT_ROWS = 100_000


@dataclass(frozen=True)
class HotKeys:
    """The number of salt partitions for each hot key bucket; at most ``SALT_PARTITIONS`` entries."""

    pieces: dict[int, int]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by counting rows per hash bucket, scanning only the key columns."""
        bucket_counts = rows.groupBy(expr(_bucket_sql(keys))).count().collect()
        skew_threshold = max(
            sum(n for _, n in bucket_counts) / SALT_PARTITIONS, MIN_HOT_ROWS
        )
        return cls(
            {
                bucket: math.ceil(n / skew_threshold)
                for bucket, n in bucket_counts
                if n > skew_threshold
            }
        )

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def pieces_for(self, keys: Sequence[str]) -> str:
        """Return a SQL expression for the number of salt partitions of a row's key: 1 unless it is hot."""
        if not self.pieces:
            return "1"
        map_entries = ", ".join(
            f"{bucket}, {n_salts}" for bucket, n_salts in self.pieces.items()
        )
        return f"coalesce(try_element_at(map({map_entries}), {_bucket_sql(keys)}), 1)"


def _bucket_sql(keys: Sequence[str]) -> str:
    return (
        f"int(pmod(xxhash64({', '.join(quote_identifiers(keys))}), {NUM_KEY_BUCKETS}))"
    )
