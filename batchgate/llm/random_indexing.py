"""Random-indexing word vectors (Kanerva, Kristofersson and Holst, 2000) and mean-pooled document vectors.

Each word has a sparse random index vector with a few +1 and -1 entries. Its context vector is the sum of
its neighbours' index vectors across the corpus, so words used in similar contexts get similar vectors.
Integer sums can be merged in any order, and training takes a single pass over the corpus.

A word is a case-sensitive run of alphanumeric characters or of punctuation. Words are hashed into a fixed
number of slots (the hashing trick), which bounds the size of the vector table regardless of vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from batchgate.llm import arrays
from batchgate.llm.frames import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_partitions,
    utf8_bytes,
)

# Byte classes: 0 for whitespace, 1 for punctuation, 2 for alphanumeric.
_BYTE_KINDS = arrays.NOT_SPACE.astype(np.uint8) + arrays.ALPHANUMERIC
_SLOTS_PER_STRIPE = 128
_STRIPES_SCHEMA = "stripe int, sums binary"


@dataclass(frozen=True)
class RandomIndex:
    """Index vectors with ``n_nonzero`` of ``n_dimensions`` set, and a context window of ``reach`` words per side."""

    n_slots: int = 1 << 15
    n_dimensions: int = 64
    n_nonzero: int = 4
    reach: int = 1
    seed: int = 0

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the dimensions and signs of the index vectors' nonzero entries, each shaped ``(n_nonzero, n_slots)``."""
        rng = np.random.default_rng(self.seed)
        shape = (self.n_nonzero, self.n_slots)
        return rng.integers(self.n_dimensions, size=shape), rng.choice([-1, 1], shape)

    def slots(self, words: arrays.SplitTexts) -> np.ndarray:
        """Return the hash slot of each word."""
        return (words.hashes() % np.uint64(self.n_slots)).astype(np.int64)


@dataclass(frozen=True)
class WordVectors:
    """One vector per slot: its context and index vectors concatenated, each L2-normalized unless it is zero."""

    index: RandomIndex
    table: np.ndarray

    @classmethod
    def of(cls, index: RandomIndex, context_vectors: np.ndarray) -> WordVectors:
        index_vectors = np.zeros(context_vectors.shape)
        for dimensions, signs in zip(*index.entries()):
            index_vectors[np.arange(index.n_slots), dimensions] += signs
        normalized = [
            vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
            for vectors in (context_vectors, index_vectors)
        ]
        return cls(index, np.hstack(normalized).astype(np.float32))

    @property
    def n_features(self) -> int:
        """The number of features in a pooled document vector."""
        return self.table.shape[1] + 3

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Mean-pool each text's word vectors, then append the mean's L2 norm and two features that averaging loses.

        These are ``log1p`` of the word count and the fraction of distinct words. A text with no words gives all zeros.
        """
        words = split_words(texts)
        n_words = np.diff(words.offsets)
        text_slot_keys = np.repeat(
            np.arange(len(texts)), n_words
        ) * self.index.n_slots + self.index.slots(words)
        unique_keys, counts = np.unique(text_slot_keys, return_counts=True)
        text_idx, slots = np.divmod(unique_keys, self.index.n_slots)
        bounds = text_idx.searchsorted(np.arange(len(texts) + 1))
        term_frequencies = (counts / n_words[text_idx]).astype(np.float32)
        means = np.zeros((len(texts), self.table.shape[1]))
        for mean, start, end in zip(means, bounds, bounds[1:]):
            mean[:] = term_frequencies[start:end] @ self.table[slots[start:end]]
        distinct_ratio = np.diff(bounds) / np.maximum(n_words, 1)
        return np.column_stack(
            [means, np.linalg.norm(means, axis=1), np.log1p(n_words), distinct_ratio]
        )


def compute_context_vectors(
    docs: DataFrame, index: RandomIndex, *, text_col: str = "text"
) -> np.ndarray:
    """Sum the index vectors of each slot's neighbours over all untruncated texts. Context never crosses texts.

    Null text is treated as empty, duplicate rows each count, and empty input gives zeros. Each task computes partial
    sums, which are merged by stripe (a range of slots), so only the fixed-size total is collected to the driver.
    """
    partial_sums = map_partitions(
        docs.select(utf8_bytes(text_col).alias("text")),
        partial(_sum_contexts, index),
        _STRIPES_SCHEMA,
    )
    totals = map_partitions(
        partial_sums.repartition("stripe"), _sum_stripes, _STRIPES_SCHEMA
    )
    context_vectors = np.zeros((index.n_slots, index.n_dimensions), np.int64)
    for stripe, sums in totals.collect():
        context_vectors[stripe : stripe + _SLOTS_PER_STRIPE] = np.frombuffer(
            sums, np.int64
        ).reshape(-1, index.n_dimensions)
    return context_vectors


def split_words(texts: pa.Array) -> arrays.SplitTexts:
    """Split texts into maximal runs of alphanumeric characters or of punctuation."""
    return arrays.split_runs(texts, _BYTE_KINDS.take(arrays.flatten(texts)[0]))


def _sum_contexts(index: RandomIndex, batches: Batches) -> Iterator[Columns]:
    entries = list(zip(*index.entries()))
    sums = np.zeros(index.n_slots * index.n_dimensions, np.int64)
    for batch in batches:
        for rows in arrays.iter_row_slices(
            arrays.flatten(batch["text"])[1], SLICE_BYTES
        ):
            for word_slots, neighbour_slots in _iter_context_pairs(
                split_words(batch["text"][rows]), index
            ):
                for dimensions, signs in entries:
                    np.add.at(
                        sums,
                        word_slots * index.n_dimensions + dimensions[neighbour_slots],
                        signs[neighbour_slots],
                    )
    sums_by_slot = sums.reshape(index.n_slots, index.n_dimensions)
    stripes = {
        start: sums_by_slot[start : start + _SLOTS_PER_STRIPE]
        for start in range(0, len(sums_by_slot), _SLOTS_PER_STRIPE)
    }
    nonzero_stripe_starts = [start for start, stripe in stripes.items() if stripe.any()]
    yield nonzero_stripe_starts, [
        stripes[start].tobytes() for start in nonzero_stripe_starts
    ]


def _iter_context_pairs(
    words: arrays.SplitTexts, index: RandomIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(word_slots, neighbour_slots)`` for each distance and direction in the context window."""
    slots = index.slots(words)
    text_idx = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    for distance in range(1, index.reach + 1):
        is_same_text = text_idx[:-distance] == text_idx[distance:]
        left = slots[:-distance][is_same_text]
        right = slots[distance:][is_same_text]
        yield left, right
        yield right, left


def _sum_stripes(batches: Batches) -> Iterator[Columns]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for stripe, sums in zip(batch["stripe"].to_pylist(), batch["sums"]):
            totals[stripe] = totals.get(stripe, 0) + np.frombuffer(
                sums.as_buffer(), np.int64
            )
    yield list(totals), [sums.tobytes() for sums in totals.values()]
