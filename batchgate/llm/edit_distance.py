"""Edit distance over code points in Spark SQL. Text arguments and return values are SQL expression strings."""

from __future__ import annotations

from batchgate.llm.frames import let

MAX_EDITS = 30
# A single edit removes at most two character bigrams and adds at most two.
PARITY_FLIPS_PER_EDIT = 4


def bigram_parity(text: str) -> str:
    """Return SQL for a 64-bit signature in which each bigram flips one bit, a cheap prefilter for candidate pairs."""
    bit_masks = "transform(chars, (c, i) -> shiftleft(1L, hash(c, get(chars, i + 1))))"
    return let(
        "chars",
        _split_chars(text),
        f"aggregate({bit_masks}, 0L, (parity, flip) -> parity ^ flip)",
    )


def within_edit_distance(a: str, b: str, max_edits: int) -> str:
    """Return a SQL predicate for whether the Levenshtein distance between two texts is at most ``max_edits``.

    Uses Myers' bit-vector algorithm with Hyyrö's diagonal band. Only ``2 * max_edits + 1`` diagonals of the
    dynamic programming matrix can contain such an alignment. Each column of the band is stored as two bit
    vectors, holding the positive and negative vertical deltas. The distance never decreases along the diagonal
    that ends in the last cell, so state updates are skipped once it exceeds ``max_edits``.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_EDITS}")
    band_width = 2 * max_edits + 1
    band_mask = (1 << band_width) - 1
    top_padding_mask = (1 << max_edits) - 1
    match_mask = " | ".join(
        f"if(get(chars, j + {bit - max_edits}) = c, {1 << bit}L, 0L)"
        for bit in range(band_width)
    )
    horizontal_positive = "(state.falls | ~(level | state.rises))"
    next_state = f"""named_struct(
        'rises', ((level & state.rises) | ~(shiftright(level, 1) | {horizontal_positive})) & {band_mask}L,
        'falls', shiftright(level, 1) & {horizontal_positive},
        'edits', state.edits + 1 - (shiftright(level, {max_edits} + surplus) & 1))"""
    diagonal_zero = f"((((equal & state.rises) + state.rises) ^ state.rises) | equal | state.falls) & {band_mask}L"
    distance = f"""aggregate(
        transform({_split_chars(b)}, (c, j) -> {match_mask}),
        named_struct('rises', {band_mask - top_padding_mask}L, 'falls', {top_padding_mask}L, 'edits', bigint(abs(surplus))),
        (state, equal) -> if(state.edits > {max_edits}, state, {let("level", diagonal_zero, next_state)}),
        state -> state.edits)"""
    predicate = f"if(abs(surplus) > {max_edits}, false, {let('chars', _split_chars(a), distance)} <= {max_edits})"
    return let("surplus", f"length({a}) - length({b})", predicate)


def _split_chars(text: str) -> str:
    return f"if({text} = '', array(), split({text}, ''))"
