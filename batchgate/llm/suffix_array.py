"""Longest previous factors from a suffix array (Crochemore and Ilie, 2008), for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, times: np.ndarray, depth: int
) -> np.ndarray:
    """For the suffix at each start, the most bytes up to ``depth`` that it shares with one of an earlier time.

    Every start must have ``depth`` bytes after it. Common prefixes only shrink with distance in suffix
    order, so the best earlier suffix is the nearest one with a smaller time on either side.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    fixed_width = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes)]
    )
    suffix_array = pc.sort_indices(fixed_width).to_numpy()
    prefixes = prefixes[suffix_array]
    times = times[suffix_array]
    factors = np.zeros(len(starts), np.int32)
    next_smaller = len(times) - 1 - previous_smaller(times[::-1])[::-1]
    for neighbour in (previous_smaller(times), next_smaller):
        ranks = np.flatnonzero((neighbour >= 0) & (neighbour < len(times)))
        differs = prefixes[ranks] != prefixes[neighbour[ranks]]
        first = differs.argmax(1)
        common = np.where(differs[np.arange(len(ranks)), first], first, depth)
        factors[suffix_array[ranks]] = np.maximum(factors[suffix_array[ranks]], common)
    return factors


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """The index of the nearest strictly smaller value to the left of each, or -1.

    Each search climbs through ever longer stretches until one holds a smaller value, and then descends
    into it. Most end at once, and none takes more than twice the logarithm of the length.
    """
    nearest = np.arange(len(values)) - 1
    searching = np.arange(1, len(values))
    minima = [values]
    stopped = []
    while len(searching):
        length, least = 1 << len(stopped), minima[-1]
        found = least[nearest[searching]] < values[searching]
        stopped.append(searching[found])
        searching = searching[~found]
        nearest[searching] = np.maximum(nearest[searching] - length, -1)
        searching = searching[nearest[searching] >= 0]
        minima.append(
            np.concatenate(
                [least[:length], np.minimum(least[length:], least[:-length])]
            )
        )
    for level in reversed(range(len(stopped) - 1)):
        searching = np.concatenate([searching, stopped[level + 1]])
        nearest[searching] -= (
            minima[level][nearest[searching]] >= values[searching]
        ) << level
    return nearest
