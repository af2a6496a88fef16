"""Benchmark decontamination: find word n-grams of benchmark items in documents using Wu-Manber search.

Each word in the benchmark vocabulary is one symbol. A shift table, keyed on the last two words at the
cursor, gives how far the cursor can advance without missing a match. Where the shift is zero, the n-grams
ending in those words are filtered by a hash of their prefix and then verified word by word.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from batchgate.llm import arrays
from batchgate.llm.files import create_folder, mmap_object, save_object, qualify_path
from batchgate.llm.frames import (
    Columns,
    column,
    pack_columns,
    apply_arrow_udf,
    unpack_columns,
    utf8_bytes,
    with_struct_fields,
)
from batchgate.runtime.workspace import new_scratch_path

_BLOCK_WORDS = 2
_LANE_WORDS = 256
_SCHEMA = (
    "n_words long, hit_words array<int>, item_ids array<string>, contaminated boolean"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag benchmark overlap by adding ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` columns.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. ``hit_words`` holds the
    0-based positions of words inside any matched n-gram. ``item_ids`` are deduplicated and sorted as strings.

    Documents that are null or have no words are not contaminated, and such items match nothing. An item with
    a null id still matches but is omitted from ``item_ids``. Duplicate items count once, and duplicate documents
    get identical results. Texts are never truncated. Empty input gives empty output, and an empty benchmark
    gives no matches. Existing columns with the same names are overwritten.

    The documents are scanned once regardless of benchmark size. Tasks index the benchmark in shards of about
    ``shard_bytes`` and write them to files, which are memory-mapped and shared by each executor's workers.
    """
    items = benchmark.select(
        column(item_id_col).cast("string").alias("id"),
        utf8_bytes(item_text_col).alias("text"),
    )
    items = items.distinct()
    total_bytes = items.agg(
        F.sum(F.length("text") + coalesce(octet_length("id"), lit(0)))
    ).first()[0]
    n_shards = max(math.ceil((total_bytes or 0) / shard_bytes), 1)
    index_dir = qualify_path(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "benchmark")
    )
    create_folder(index_dir)
    shards = items.groupBy(pmod(xxhash64("id", "text"), n_shards))
    shard_files = shards.applyInArrow(
        lambda shard: _build_index_shard(shard, window_words, index_dir), "name string"
    )
    filenames = [row.name for row in shard_files.collect()]
    for filename in filenames:
        docs.sparkSession.sparkContext.addFile(f"{index_dir}/{filename}")
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            partial(_search_shards, filenames), _SCHEMA, utf8_bytes(text_col)
        ),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", **options
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags with the given options, leaving the other rows unchanged."""
    flagged_docs = find_leaks(
        pack_columns(docs, text_col=text_col), benchmark, **options
    )
    return unpack_columns(flagged_docs.filter(~col("contaminated")), text_col=text_col)


class WuManber:
    """Multi-pattern matcher for equal-length patterns over a sequence of integer symbols."""

    def __init__(self, patterns: np.ndarray):
        self._patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_WORDS, self.length)
        # Eight slots per block keep hash collisions rare. A collision only shortens a shift.
        self._table_bits = min(max((8 * patterns.size).bit_length(), 16), 24)
        self._shifts = np.full(
            1 << self._table_bits, self.length - self._block + 1, np.int16
        )
        symbols = patterns.ravel()
        starts = np.arange(len(patterns)) * self.length
        for block_end in range(self._block - 1, self.length):
            self._shifts[self._slot(symbols, starts + block_end)] = (
                self.length - 1 - block_end
            )
        keys = self._key(symbols, starts + self.length - 1)
        self._by_key = keys.argsort()
        self._keys = keys[self._by_key]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match."""
        ends = self._stops(symbols)
        keys = self._key(symbols, ends)
        first_candidate = self._keys.searchsorted(keys)
        n_candidates = self._keys.searchsorted(keys, side="right") - first_candidate
        starts = np.repeat(ends, n_candidates) - self.length + 1
        pattern_ids = self._by_key[arrays.concat_ranges(first_candidate, n_candidates)]
        is_match = np.ones(len(starts), bool)
        for i in range(self.length):
            is_match &= symbols[starts + i] == self._patterns[pattern_ids, i]
        return starts[is_match], pattern_ids[is_match]

    def _stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the positions with a zero shift. The scan is vectorized, with one cursor per fixed-size range."""
        cursors = np.arange(self.length - 1, len(symbols), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(symbols))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slot(symbols, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)

    def _slot(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._hash(symbols, ends, range(self._block)) >> np.uint64(
            64 - self._table_bits
        )

    def _key(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build lookup keys with the last block's slot in the high bits and the prefix hash in the low bits."""
        prefix_hash = self._hash(
            symbols, ends, range(self._block, self.length)
        ) >> np.uint64(self._table_bits)
        return (
            self._slot(symbols, ends) << np.uint64(64 - self._table_bits) | prefix_hash
        )

    @staticmethod
    def _hash(symbols: np.ndarray, ends: np.ndarray, distances: range) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for distance in distances:
            hashes = arrays.mix64(hashes + symbols[ends - distance].astype(np.uint64))
        return hashes


class _BenchmarkIndex:
    """Index of benchmark n-grams, grouped by length so that short items do not limit shifts for longer ones."""

    def __init__(self, items: pa.Table, window_words: int):
        words = arrays.split_words(
            items["text"].combine_chunks(), arrays.ALPHANUMERIC
        ).lowered()
        self.item_ids = items["id"].combine_chunks()
        self._vocabulary = words.distinct.unique()
        symbols = self.symbols(words)
        lengths = np.diff(words.offsets)
        self._groups = []
        for length in np.unique(np.minimum(lengths[lengths > 0], window_words)):
            ngram_counts = np.where(
                np.minimum(lengths, window_words) == length, lengths - length + 1, 0
            )
            ngrams = symbols[
                arrays.concat_ranges(words.offsets[:-1], ngram_counts)[:, None]
                + np.arange(length)
            ]
            patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
            pattern_item_keys = np.unique(
                pattern_ids.ravel() * len(lengths)
                + np.repeat(np.arange(len(lengths)), ngram_counts)
            )
            offsets = pattern_item_keys.searchsorted(
                np.arange(len(patterns) + 1) * len(lengths)
            )
            self._groups.append(
                (WuManber(patterns), pattern_item_keys % len(lengths), offsets)
            )

    def symbols(self, words: arrays.SplitTexts) -> np.ndarray:
        """Map words to benchmark vocabulary ids. Out-of-vocabulary words share one extra id."""
        vocab_ids = pc.index_in(words.distinct, value_set=self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        return vocab_ids.to_numpy()[words.codes]

    def occurrences(
        self, words: arrays.SplitTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each pattern length, yield the matched word positions and parallel arrays of document and item indices."""
        symbols = self.symbols(words)
        for matcher, item_indices, offsets in self._groups:
            starts, pattern_ids = matcher.search(symbols)
            doc_indices = arrays.positions_to_rows(words.offsets, starts)
            within_doc = starts + matcher.length <= words.offsets[doc_indices + 1]
            doc_indices, pattern_ids = np.divmod(
                np.unique(
                    doc_indices[within_doc] * len(offsets) + pattern_ids[within_doc]
                ),
                len(offsets),
            )
            n_items = offsets[pattern_ids + 1] - offsets[pattern_ids]
            hit_positions = (
                starts[within_doc, None] + np.arange(matcher.length)
            ).ravel()
            yield hit_positions, np.repeat(doc_indices, n_items), item_indices[
                arrays.concat_ranges(offsets[pattern_ids], n_items)
            ]


def _build_index_shard(items: pa.Table, window_words: int, index_dir: str) -> pa.Table:
    filename = f"{uuid.uuid4().hex}.patterns"
    save_object(_BenchmarkIndex(items, window_words), index_dir, filename)
    return pa.table({"name": [filename]})


def _search_shards(shards: Sequence[str], texts: pa.Array) -> Columns:
    words = arrays.split_words(texts, arrays.ALPHANUMERIC).lowered()
    is_hit = np.zeros(len(words.codes), bool)
    item_ids = [set() for _ in range(len(texts))]
    for filename in shards:
        index = mmap_object(SparkFiles.get(filename))
        for hit_positions, doc_indices, item_indices in index.occurrences(words):
            is_hit[hit_positions] = True
            item_indices, doc_indices = np.divmod(
                np.unique(item_indices * len(texts) + doc_indices), len(texts)
            )
            for row, item_id in zip(
                doc_indices.tolist(), index.item_ids.take(item_indices).to_pylist()
            ):
                item_ids[row].add(item_id)
    hit_positions = np.flatnonzero(is_hit)
    hit_offsets = hit_positions.searchsorted(words.offsets)
    return (
        np.diff(words.offsets),
        arrays.list_array(
            hit_positions
            - words.offsets[arrays.positions_to_rows(words.offsets, hit_positions)],
            hit_offsets,
        ),
        [sorted(ids - {None}) for ids in item_ids],
        np.diff(hit_offsets) > 0,
    )
