"""Batches of texts as flat NumPy arrays, for use inside tasks.

A ragged array is a pair of ``values`` and ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(pattern: bytes) -> np.ndarray:
    """For each of the 256 bytes, whether it matches the regular expression."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The row of a ragged array that holds each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any few bits serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * ODD_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a binary array without nulls."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A ragged array as one binary value per row."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """A ragged array as one list per row."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """The values of a binary array as Python objects."""
    return texts.to_numpy(zero_copy_only=False)


def iter_row_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive rows in groups of about ``size`` values. No row is cut, however long."""
    starts = run_starts(offsets[:-1] // size).tolist()
    return map(slice, starts, [*starts[1:], len(offsets) - 1])


def concat_by_codes(
    table: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """For each row of codes, the table's binary values at those codes, joined."""
    data, ends = flatten(table.take(codes))
    return binary_array(data, ends[offsets])


@dataclass(frozen=True)
class SplitTexts:
    """Texts cut into pieces. Work that depends only on a piece is done once, on ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray

    @classmethod
    def of(
        cls, pieces: pa.Array, byte_starts: np.ndarray, text_offsets: np.ndarray
    ) -> SplitTexts:
        encoded = pieces.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            byte_starts.searchsorted(text_offsets),
            byte_starts,
        )

    def lowered(self) -> SplitTexts:
        """With A to Z in lower case."""
        data, offsets = flatten(self.distinct)
        return replace(
            self,
            distinct=binary_array(
                np.frombuffer(data.tobytes().lower(), np.uint8), offsets
            ),
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every piece."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(self.distinct)), np.uint64
        )[self.codes]


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> SplitTexts:
    """The longest runs of the bytes in a ``byte_class``."""
    data, offsets = flatten(texts)
    inside = word_bytes.take(data)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[offsets < len(data)]
    begins[firsts] = inside[firsts]
    letters = data[inside]
    words = binary_array(
        letters, np.append(np.flatnonzero(begins[inside]), len(letters))
    )
    return SplitTexts.of(words, np.flatnonzero(begins), offsets)


def split_runs(texts: pa.Array, kinds: np.ndarray) -> SplitTexts:
    """The longest runs of bytes of one kind, given the kind of every byte. Those of kind 0 are left out."""
    data, offsets = flatten(texts)
    begins = np.ones(len(data), bool)
    begins[1:] = kinds[1:] != kinds[:-1]
    begins[offsets[offsets < len(data)]] = True
    inside = kinds > 0
    letters = data[inside]
    runs = binary_array(
        letters, np.append(np.flatnonzero(begins[inside]), len(letters))
    )
    return SplitTexts.of(runs, np.flatnonzero(begins & inside), offsets)


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every ``size`` consecutive values within a row, as a ragged array."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    n_starts = max(len(hashes) - size + 1, 0)
    rolled = np.zeros(n_starts, np.uint64)
    for shift in range(size):
        rolled = mix64(rolled + hashes[shift : shift + n_starts])
    return rolled[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)


class PieceCache:
    """Replaces every piece by some bytes, and remembers the replacements within a memory budget."""

    _ENTRY_BYTES = 130

    def __init__(
        self, convert: Callable[[list[bytes]], list[bytes]], max_bytes: int = 96 << 20
    ):
        self._convert = convert
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._used = 0

    def replace(self, pieces: SplitTexts) -> pa.Array:
        """For each text, the replacements of its pieces, joined."""
        if self._used > self._max_bytes:
            self._known, self._used = {}, 0
        distinct = as_bytes(pieces.distinct)
        table = pa.array(list(map(self._known.get, distinct)), pa.large_binary())
        missing = distinct[np.asarray(table.is_null())].tolist()
        converted = self._convert(missing)
        self._known.update(zip(missing, converted))
        self._used += (
            self._ENTRY_BYTES * len(missing)
            + sum(map(len, missing))
            + sum(map(len, converted))
        )
        table = pc.replace_with_mask(
            table, table.is_null(), pa.array(converted, pa.large_binary())
        )
        return concat_by_codes(table, pieces.codes, pieces.offsets)
