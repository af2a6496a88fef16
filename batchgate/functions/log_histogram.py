"""Deterministic approximate quantiles from histograms with logarithmic buckets.

A value's bucket depends only on that value, and counts merge exactly. The same values therefore give the same
histogram and estimates regardless of ordering, partitioning or merging. Estimates are within 0.55% of the true
quantile, the relative-error guarantee of DDSketch (Masson, Rim and Lee, 2019). Zero and powers of two are exact.

A histogram is an array of (bucket, count) entries sorted by bucket. Values from 0.01 to one billion need at most
2,340 entries. NaN is treated as infinity because Spark sorts it last.
"""

from __future__ import annotations

from batchgate.functions.sql import literal

HISTOGRAM_TYPE = "array<struct<bucket: int, n: bigint>>"
EMPTY_HISTOGRAM = f"cast(array() AS {HISTOGRAM_TYPE})"

_BUCKETS_PER_OCTAVE = 64
# Finite doubles lie between 2^-1075 and 2^1024.
_LOWEST_EXPONENT, _HIGHEST_EXPONENT = -1075, 1024
_N_BUCKETS = 2 * _BUCKETS_PER_OCTAVE * (_HIGHEST_EXPONENT - _LOWEST_EXPONENT) + 1


def build_histogram(value: str) -> str:
    """Aggregate the non-null values of a double expression into a histogram.

    ``approx_top_k`` is exact when its capacity covers all distinct items, and only allocates the memory it uses.
    """
    exponent = f"least(log2(abs({value})), {_HIGHEST_EXPONENT}) - {_LOWEST_EXPONENT}"
    index = f"int(rint({_BUCKETS_PER_OCTAVE} * ({exponent})))"
    bucket = f"CASE WHEN {value} > 0 THEN {index} WHEN {value} < 0 THEN -{index} WHEN {value} = 0 THEN 0 END"
    counts = f"approx_top_k({bucket}, {_N_BUCKETS + 1}, {_N_BUCKETS + 1})"
    return _sort_buckets(f"filter({counts}, entry -> entry.item IS NOT NULL)")


def merge_histograms(histograms: str) -> str:
    """Merge an array of histograms by summing the counts for each bucket."""
    merge = "map_zip_with(total, map_from_entries(part), (_, a, b) -> coalesce(a + b, a, b))"
    return _sort_buckets(
        f"map_entries(aggregate({histograms}, cast(map() AS map<int, bigint>), (total, part) -> {merge}))"
    )


def quantile(histogram: str, probability: float) -> str:
    """Estimate the smallest value whose cumulative frequency is at least ``probability``; null for an empty histogram."""
    total = f"aggregate({histogram}, 0L, (total, entry) -> total + entry.n)"
    initial = f"named_struct('to_go', greatest(ceil({literal(float(probability))} * {total}), 1L), 'bucket', int(NULL))"
    step = "if(walk.to_go > 0, named_struct('to_go', walk.to_go - entry.n, 'bucket', entry.bucket), walk)"
    return f"aggregate({histogram}, {initial}, (walk, entry) -> {step}, walk -> {_bucket_midpoint('walk.bucket')})"


def _bucket_midpoint(bucket: str) -> str:
    """Compute a bucket's midpoint. The power of two is factored out so doubling the values exactly doubles the estimate."""
    power_of_two = (
        f"pow(2, abs({bucket}) DIV {_BUCKETS_PER_OCTAVE} + {_LOWEST_EXPONENT})"
    )
    return f"signum({bucket}) * {power_of_two} * pow(2, abs({bucket}) % {_BUCKETS_PER_OCTAVE} / {_BUCKETS_PER_OCTAVE})"


def _sort_buckets(entries: str) -> str:
    return f"sort_array(cast({entries} AS {HISTOGRAM_TYPE}))"
