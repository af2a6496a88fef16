"""Canonical, length-limited Huffman codes for token ids."""

from __future__ import annotations

import numpy as np

from batchgate.llm.arrays import lengths_to_offsets, run_starts

# The decoder reads 32 bits from the byte where a code starts, so the code must fit at any bit offset in that byte.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot have codes of at most {max_bits} bits (at most {MAX_CODE_BITS})"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) <= 1:
        lengths[used_ids] = 1
        return lengths
    ids_by_count = used_ids[counts[used_ids].argsort(kind="stable")]
    leaves = level = counts[ids_by_count].astype(np.int64)
    leaf_masks = [np.ones(len(leaves), bool)]
    for _ in range(max_bits - 1):
        weights = np.concatenate([leaves, level[:-1:2] + level[1::2]])
        order = weights.argsort(kind="stable")
        level = weights[order]
        leaf_masks.append(order < len(leaves))
    n_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[ids_by_count[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths. Codes are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths
        self._bits = max(int(lengths.max(initial=0)), 1)
        used_ids = np.flatnonzero(lengths)
        sorted_ids = used_ids[lengths[used_ids].argsort(kind="stable")]
        # When padded to the maximum length, each code covers a contiguous range of lookup table entries.
        run_lengths = 1 << (self._bits - lengths[sorted_ids].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[sorted_ids] = lengths_to_offsets(run_lengths)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._bits)
        self._id_table = np.repeat(sorted_ids.astype(np.uint32), run_lengths)
        self._length_table = np.repeat(lengths[sorted_ids], run_lengths)

    def encode(self, ids: np.ndarray, block_tokens: int) -> tuple[bytes, np.ndarray]:
        """Encode ids as an MSB-first bitstream padded to 32-bit words, and return it with each block's bit offset."""
        bit_offsets = lengths_to_offsets(self._lengths.take(ids))
        starts = bit_offsets[:-1]
        shifted_codes = self._left_aligned.take(ids) >> (starts & 31).view(np.uint64)
        # At least one code starts in every word, except possibly the last. Codes may spill into the next word.
        word_pairs = np.bitwise_or.reduceat(shifted_codes, run_starts(starts >> 5))
        words = np.append(word_pairs >> np.uint64(32), np.uint64(0)).astype(np.uint32)
        words[1:] |= word_pairs.astype(np.uint32)
        return (
            words[: (bit_offsets[-1] + 31) >> 5].astype(">u4").tobytes(),
            starts[::block_tokens].copy(),
        )

    def decode(
        self, data: bytes, block_offsets: np.ndarray, block_tokens: int
    ) -> np.ndarray:
        """Decode ``block_tokens`` ids from each bit offset, vectorized across blocks with one table lookup per id.

        If the last block is partial, the values past its end are undefined.
        """
        windows = np.ndarray(len(data), ">u4", data + bytes(3), strides=1).astype(
            np.uint32
        )
        positions = block_offsets.astype(np.uint32)
        keys = np.empty((block_tokens, len(positions)), np.uint32)
        for key in keys:
            np.right_shift(
                windows.take(positions >> 3, mode="clip") << (positions & 7),
                32 - self._bits,
                out=key,
            )
            positions += self._length_table.take(key, mode="clip")
        return self._id_table.take(keys.T.ravel(), mode="clip")
