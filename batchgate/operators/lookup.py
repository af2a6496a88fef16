"""Lookup joins that adapt to the size of the lookup table and to key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from batchgate.functions.sql import literal, quote, quote_identifiers
from batchgate.operators.skew import HotKeys
from batchgate.runtime.frames import create_local_df
from batchgate.runtime.workspace import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_LISTED_IDS = 1000


class Lookup:
    """A lookup table keyed by ``on``, materialized and sized up front to choose a join strategy.

    A table no larger than ``MAX_BROADCAST_BYTES`` is broadcast, which avoids shuffling the
    input rows. Otherwise both sides are shuffled, with hot keys salted. Joins are null-safe:
    null keys match each other, as they do in a ``groupBy``.

    A single non-null integral key is broadcast as a compact hash map. Any other key takes at least one
    Spark memory page, up to 64 MiB, which is charged to a task for each partition that it joins.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self.on = list(on)
        row_size_sql = " + ".join(["32L", *map(_field_size_sql, table.schema)])
        is_integral_key = _has_integral_key(table, self.on)
        if table.isLocal():
            self.table = table
            row_stats = table.selectExpr(row_size_sql, is_integral_key).collect()
            self.n_rows = len(row_stats)
            n_bytes = sum(row[0] for row in row_stats)
            n_integral_keys = sum(row[1] for row in row_stats)
        else:
            self.table = materialize(table)
            agg_exprs = (
                "count(1)",
                f"coalesce(sum({row_size_sql}), 0)",
                f"count_if({is_integral_key})",
            )
            self.n_rows, n_bytes, n_integral_keys = self.table.selectExpr(
                *agg_exprs
            ).first()
        self.fits_broadcast: bool = n_bytes <= MAX_BROADCAST_BYTES
        # Without null keys, = and <=> are equivalent, but Spark rewrites <=> into two join keys.
        self._equals = (
            "=" if self.fits_broadcast and 0 < n_integral_keys == self.n_rows else "<=>"
        )

    def attach(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup table's non-key columns onto ``rows``; ``how="inner"`` drops unmatched rows."""
        return self._join(rows, self.table, how)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the lookup table (left semi join)."""
        return self._join(
            rows, self.table.select(*quote_identifiers(self.on)), "left_semi"
        )

    def not_matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the lookup table (left anti join)."""
        return self._join(
            rows, self.table.select(*quote_identifiers(self.on)), "left_anti"
        )

    def _join(self, rows: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        column_types = {
            field.name: field.dataType.simpleString() for field in rows.schema
        }
        join_keys = [f"_key{i}" for i in range(len(self.on))]
        lookup_df = lookup_df.selectExpr(
            *(
                f"cast({quote(name)} AS {column_types[name]}) AS {key}"
                for name, key in zip(self.on, join_keys)
            ),
            *quote_identifiers(
                column for column in lookup_df.columns if column not in self.on
            ),
        )
        condition = " AND ".join(
            f"{name} {self._equals} {key}"
            for name, key in zip(quote_identifiers(self.on), join_keys)
        )
        if self.fits_broadcast:
            return rows.join(broadcast(lookup_df), expr(condition), how).drop(
                *join_keys
            )

        hot_keys = HotKeys.of(rows, self.on)
        # Salting by partition ID also distributes identical rows, and is deterministic across retries.
        salt_sql = f"pmod(spark_partition_id(), {hot_keys.pieces_for(self.on)})"
        explode_salts_sql = (
            f"explode(sequence(0, {hot_keys.pieces_for(join_keys)} - 1))"
        )
        joined_df = rows.selectExpr("*", f"{salt_sql} AS _salt").join(
            lookup_df.selectExpr("*", f"{explode_salts_sql} AS _key_salt").hint(
                "merge"
            ),
            expr(f"{condition} AND _salt = _key_salt"),
            how,
        )
        return joined_df.drop(*join_keys, "_salt", "_key_salt")


class IdSet:
    """A filter built from a single-column DataFrame of distinct integer IDs.

    Up to ``MAX_LISTED_IDS`` IDs are inlined as an ``IN`` list, so predicate pushdown can skip
    files and row groups. Larger sets are joined as a :class:`Lookup`.
    """

    def __init__(self, ids: DataFrame):
        (self.column,) = ids.columns
        collected_ids = [row[0] for row in ids.take(MAX_LISTED_IDS + 1)]
        self._n_listed = len(collected_ids)
        self._lookup = (
            Lookup(ids, ids.columns) if len(collected_ids) > MAX_LISTED_IDS else None
        )
        self._listed = (
            f"{quote(self.column)} IN ({', '.join(map(literal, collected_ids))})"
            if collected_ids
            else "FALSE"
        )

    @classmethod
    def of(cls, spark: SparkSession, column: str, ids: Iterable[int]) -> IdSet:
        """Create a set from IDs that are already on the driver."""
        return cls(
            create_local_df(spark, f"{quote(column)} bigint", zip(sorted(set(ids))))
        )

    def __len__(self) -> int:
        return self._n_listed if self._lookup is None else self._lookup.n_rows

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ID is in the set."""
        return (
            rows.filter(self._listed)
            if self._lookup is None
            else self._lookup.matching(rows)
        )

    def not_matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ID is null or not in the set."""
        if self._lookup is None:
            return rows.filter(f"{quote(self.column)} IS NULL OR NOT {self._listed}")
        return self._lookup.not_matching(rows)

    def flagged(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether each row's ID is in the set."""
        if self._lookup is None:
            return rows.selectExpr(
                "*", f"coalesce({self._listed}, FALSE) AS {quote(name)}"
            )
        matched_df = self.matching(rows)
        unmatched_df = self.not_matching(rows)
        return matched_df.withColumn(name, lit(True)).union(
            unmatched_df.withColumn(name, lit(False))
        )


def _has_integral_key(table: DataFrame, on: Sequence[str]) -> str:
    """Return a SQL predicate that is true if a row's key is a single non-null integer."""
    key_types = [
        field.dataType for field in table.select(*quote_identifiers(on)).schema
    ]
    return (
        f"{quote(on[0])} IS NOT NULL"
        if len(key_types) == 1 and isinstance(key_types[0], IntegralType)
        else "FALSE"
    )


def _field_size_sql(field: StructField) -> str:
    column = quote(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"16 + 8L * coalesce(octet_length(string({column})), 0)"
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({column}), 0)"
    return "16"
