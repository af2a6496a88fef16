"""Log-structured storage for exact value counts, so that small updates touch little data.

Each update is written as a *run*, bucketed by value hash, with a Bloom filter per bucket. A value's count is
its sum across all runs, so negative counts retract rows. A lookup probes the Bloom filters and reads only the
buckets that may contain a requested value. A run that is not much larger than the set of lookup keys is
scanned in full, which is cheaper than probing it.

A new run is compacted with preceding runs that are at most twice its size. This leaves at most log n runs, and
each value is rewritten about log n times.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitmap_construct_agg, count

from batchgate.functions.sql import array_of
from batchgate.operators.lookup import Lookup
from batchgate.runtime.concurrency import run_concurrently
from batchgate.runtime.frames import empty_table, union_all

MIN_BUCKET_VALUES = 1 << 15
# Probe a run's Bloom filters only if it holds more than this many values per lookup key.
_MIN_VALUES_PER_PROBE = 8
_VALUE_KEY_COLUMNS = ["field_name", "field_value"]
_COUNTS_SCHEMA = "field_name string, field_value string, n_rows bigint"
# Each Bloom filter is split into pages the size of a Spark bitmap. With 16 bits per value and 8 hash functions,
# all within one page, the false positive rate is about 1 in 1,700.
_BLOOM_PAGE_BITS = 1 << 15
_VALUES_PER_PAGE = _BLOOM_PAGE_BITS // 16
_BLOOM_BIT_EXPRS = [
    f"(xxhash64(_hash, {i}) & {_BLOOM_PAGE_BITS - 1})" for i in range(8)
]


class RunMetadata(NamedTuple):
    """The storage slot and bucket layout of a run. Single-bucket runs are small and have no Bloom filter."""

    slot: int
    n_values: int
    n_buckets: int
    pages_per_bucket: int

    @classmethod
    def for_values(cls, slot: int, n_values: int) -> RunMetadata:
        """Choose a run's layout. Beyond 128 buckets, bucket size and count grow with the square root of ``n_values``."""
        values_per_bucket = max(
            MIN_BUCKET_VALUES, math.isqrt(n_values * MIN_BUCKET_VALUES // 128)
        )
        n_buckets = max(math.ceil(n_values / values_per_bucket), 1)
        return cls(
            slot,
            n_values,
            n_buckets,
            max(math.ceil(n_values / n_buckets / _VALUES_PER_PAGE), 1),
        )

    def place(self, values_df: DataFrame) -> DataFrame:
        """Add each value's ``_hash`` and the ``page`` and ``bucket`` derived from it."""
        page_expr = f"pmod(_hash, {self.n_buckets * self.pages_per_bucket})"
        hashed_df = values_df.selectExpr(
            "*", "xxhash64(field_name, field_value) AS _hash"
        )
        return hashed_df.selectExpr(
            "*",
            f"{page_expr} AS page",
            f"int({page_expr} DIV {self.pages_per_bucket}) AS bucket",
        )


@dataclass(frozen=True)
class ValueCountStore:
    """Stores ``n_rows`` per ``field_name`` and non-null ``field_value`` in ``runs`` under ``path``.

    An update returns a new store and leaves this one readable, so it takes effect only when the caller commits the
    new runs. Updates reuse the directories of runs that this store no longer references.
    """

    spark: SparkSession
    path: str
    runs: tuple[RunMetadata, ...] = ()

    def counts(self) -> DataFrame:
        """Return one row per value with a non-zero count."""
        return _sum_counts(self._read_whole(self.runs), _VALUE_KEY_COLUMNS)

    def rows_for(self, values_df: DataFrame) -> DataFrame:
        """Return the stored partial counts for the given values. The result may also include other values."""
        indexed_runs = [run for run in self.runs if run.n_buckets > 1]
        n_probes = values_df.count() if indexed_runs else 0
        large_runs = [
            run
            for run in indexed_runs
            if run.n_values > _MIN_VALUES_PER_PROBE * n_probes
        ]
        small_runs_df = self._read_whole(
            run for run in self.runs if run not in large_runs
        )
        if not large_runs:
            return small_runs_df
        lookup = Lookup(
            values_df.select(*_VALUE_KEY_COLUMNS).dropna().distinct(),
            _VALUE_KEY_COLUMNS,
        )
        candidate_dfs = run_concurrently(
            self.spark,
            *(partial(self._buckets_with, lookup.table, run) for run in large_runs),
        )
        return small_runs_df.unionByName(lookup.matching(union_all(candidate_dfs)))

    def add(self, changes_df: DataFrame, n_changes: int) -> ValueCountStore:
        """Return a store with the changes applied. ``n_changes``, their estimated row count, only sizes the new run."""
        retained_runs = list(self.runs)
        n_values = n_changes
        while retained_runs and retained_runs[-1].n_values <= max(
            2 * n_values, MIN_BUCKET_VALUES // 2
        ):
            n_values += retained_runs.pop().n_values
        to_compact_df = self._read_whole(self.runs[len(retained_runs) :])
        return self._with_run(
            retained_runs,
            to_compact_df.unionByName(changes_df.select(*to_compact_df.columns)),
            n_values,
        )

    def reset(self, counts_df: DataFrame) -> ValueCountStore:
        """Return a store that contains only the given counts."""
        return self._with_run([], counts_df, counts_df.count())

    def _with_run(
        self, kept: Sequence[RunMetadata], counts_df: DataFrame, n_values: int
    ) -> ValueCountStore:
        used_slots = {run.slot for run in self.runs}
        run = RunMetadata.for_values(
            next(slot for slot in itertools.count() if slot not in used_slots), n_values
        )
        bucketed_df = run.place(counts_df.filter("field_value IS NOT NULL"))
        observation = Observation()
        partitioned_df = (
            bucketed_df.coalesce(1)
            if run.n_buckets == 1
            else bucketed_df.repartition(run.n_buckets, "bucket")
        )
        summed_df = _sum_counts(
            partitioned_df, ["bucket", *_VALUE_KEY_COLUMNS]
        ).observe(observation, count("*").alias("n_values"))
        self._write(
            summed_df.sortWithinPartitions("bucket", *_VALUE_KEY_COLUMNS), run, "counts"
        )
        if run.n_buckets > 1:
            bits_df = run.place(self._read_whole([run])).selectExpr(
                "bucket", "page", f"explode({array_of(_BLOOM_BIT_EXPRS)}) AS bit"
            )
            pages_df = bits_df.groupBy("bucket", "page").agg(
                bitmap_construct_agg("bit").alias("bitmap")
            )
            self._write(pages_df.repartition("bucket"), run, "filters")
        return replace(
            self,
            runs=(*kept, run._replace(n_values=observation.get.get("n_values", 0))),
        )

    def _buckets_with(self, values_df: DataFrame, run: RunMetadata) -> DataFrame:
        """Read the buckets of the run whose Bloom filters match any of the values."""
        probes_df = run.place(values_df).select("_hash", "page", "bucket")
        pages_df = self._read(run, "filters", "page bigint, bitmap binary").filter(
            _build_bucket_filter(probes_df)
        )
        hits_df = probes_df.join(pages_df.hint("merge"), ["bucket", "page"]).filter(
            " AND ".join(map(_bit_is_set_sql, _BLOOM_BIT_EXPRS))
        )
        return (
            self._read(run, "counts", _COUNTS_SCHEMA)
            .filter(_build_bucket_filter(hits_df))
            .drop("bucket")
        )

    def _read_whole(self, runs: Iterable[RunMetadata]) -> DataFrame:
        run_dfs = (
            self._read(run, "counts", _COUNTS_SCHEMA).drop("bucket") for run in runs
        )
        return union_all([empty_table(self.spark, _COUNTS_SCHEMA), *run_dfs])

    def _read(self, run: RunMetadata, part: str, schema: str) -> DataFrame:
        return self.spark.read.schema(f"{schema}, bucket int").parquet(
            f"{self.path}/slot-{run.slot}/{part}"
        )

    def _write(self, rows: DataFrame, run: RunMetadata, part: str) -> None:
        writer = rows.write.option("partitionOverwriteMode", "static").partitionBy(
            "bucket"
        )
        writer.parquet(f"{self.path}/slot-{run.slot}/{part}", mode="overwrite")


def _sum_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        counts_df.groupBy(*keys)
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter("n_rows != 0")
    )


def _build_bucket_filter(rows: DataFrame) -> str:
    """Build a partition pruning predicate for the buckets in ``rows``. It has at most one entry per file in the run."""
    buckets = [str(row.bucket) for row in rows.select("bucket").distinct().collect()]
    return f"bucket IN ({', '.join(buckets)})" if buckets else "FALSE"


def _bit_is_set_sql(bit: str) -> str:
    byte_expr = (
        f"ascii(decode(substring(bitmap, int({bit} DIV 8) + 1, 1), 'ISO-8859-1'))"
    )
    return f"getbit({byte_expr}, int({bit} % 8)) = 1"
