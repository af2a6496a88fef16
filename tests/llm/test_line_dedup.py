import random

import pytest

from batchgate.llm import line_dedup
from batchgate.llm.edit_distance import (
    PARITY_FLIPS_PER_EDIT,
    bigram_parity,
    within_edit_distance,
)
from batchgate.llm.line_dedup import dedup_lines
from batchgate.operators import lookup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edit_distance,
    apply_random_edits,
    generate_random_text,
    spaced_words,
    with_conflicting_columns,
    make_docs_df,
)
from tests.support import get_physical_plan, rows, table


def brute_force_line_dedup(texts, max_edits, min_chars):
    def is_duplicate(line, other):
        comparable = (
            min(len(line), len(other)) >= min_chars
            and abs(len(line) - len(other)) <= max_edits
        )
        return line == other or (comparable and edit_distance(line, other) <= max_edits)

    seen, results = [], []
    for doc_id, text in enumerate(texts):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_number, line in enumerate(lines):
            if spaced_words(line):
                removed += [line_number] * any(
                    is_duplicate(line, other) for other in seen
                )
                seen.append(line)
        deduped_text = text and "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        results.append((doc_id, deduped_text, len(lines), removed))
    return results


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_bit_parallel_edit_distance_matches_dynamic_programming(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices("abé😀", k=rng.choice([0, 1, 2, 5, 12, 70])))
        for _ in range(1500)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, 2 * max_edits + 2)))
        for text in texts
    ]
    flips_expr = f"bit_count({bigram_parity('a')} ^ {bigram_parity('b')})"
    result_df = table(spark, "a string, b string", pairs).selectExpr(
        "a", "b", within_edit_distance("a", "b", max_edits), flips_expr
    )
    for a, b, is_close, n_flips in result_df.collect():
        distance = edit_distance(a, b)
        assert (
            is_close == (distance <= max_edits)
            and n_flips <= PARITY_FLIPS_PER_EDIT * distance
        )


@pytest.mark.parametrize(
    "max_edits, min_chars, max_bucket",
    [(2, 20, 2048), (1, 1, 2048), (3, 8, 2048), (2, 6, 12)],
)
def test_matches_brute_force(spark, max_edits, min_chars, max_bucket):
    rng = random.Random(max_edits)
    base_lines = [generate_random_text(rng, n) for n in (1, 2, 3, 4, 5, 7, 9)]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 6))
        for _ in range(220)
    ]
    lines += [f"Posted by the editors at {rng.randrange(10**5)}" for _ in range(40)]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join([*lines[n : n + 5], "", " "]) for n in range(0, len(lines), 5)),
    ]
    result_df = dedup_lines(
        documents(spark, texts),
        max_edits=max_edits,
        min_fuzzy_chars=min_chars,
        max_bucket=max_bucket,
    )
    assert rows(
        result_df, "doc_id", "text", "n_lines", "removed_lines"
    ) == brute_force_line_dedup(texts, max_edits, min_chars)


def test_handles_edge_case_ids_long_texts_and_conflicting_columns(spark):
    rng = random.Random(5)
    long_line = generate_random_text(rng, 20_000)
    pairs = [
        (1, "a\nb"),
        (1, "a\nb"),
        (None, "a\nc"),
        (2, "a\nc"),
        (2, "d\nb"),
        (3, long_line),
    ]
    pairs += [(4, apply_random_edits(rng, long_line, 2) + "\ne"), (5, "f\n" * 20_000)]
    result_df = dedup_lines(
        with_conflicting_columns(
            make_docs_df(spark, pairs), "numbers", "_numbers", "n_lines"
        )
    )
    assert "Python" not in get_physical_plan(result_df) and rows(
        result_df.select("numbers").distinct()
    ) == [("mine",)]
    expected = [
        (1, "a\nb"),
        (1, "a\nb"),
        (None, "a\nc"),
        (2, "c"),
        (2, "d"),
        (3, long_line),
        (4, "e"),
        (5, "f\n"),
    ]
    assert rows(result_df, "doc_id", "text") == rows(make_docs_df(spark, expected))


def test_templated_lines_with_outliers_match_brute_force(spark):
    rng = random.Random(0)
    templates = [
        "Sent from my phone, ticket {} is open",
        "{} was sent from my phone, ticket",
    ]
    lines = [
        rng.choice(templates).format("".join(rng.choices("0123456789", k=5)))
        for _ in range(130)
    ]
    lines += [
        apply_random_edits(rng, rng.choice(lines), rng.randint(1, 3)) for _ in range(16)
    ]
    rng.shuffle(lines)
    result_df = dedup_lines(documents(spark, lines), max_bucket=40)
    assert rows(
        result_df, "doc_id", "text", "n_lines", "removed_lines"
    ) == brute_force_line_dedup(lines, 2, 20)


@pytest.mark.parametrize("n_chars", [300, 3000])
def test_strips_long_template_in_one_iteration(spark, monkeypatch, n_chars):
    rng = random.Random(1)
    row_counts = []
    original_shortened = line_dedup._shortened
    template = generate_random_text(rng, n_chars)[:n_chars]
    lines = [
        template + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))
        for _ in range(3000)
    ]
    lines += [apply_random_edits(rng, line, 2) for line in lines[:40]]

    def shorten_and_record_count(*args):
        row_counts.append((pending_df := original_shortened(*args)).count())
        return pending_df

    monkeypatch.setattr(line_dedup, "_shortened", shorten_and_record_count)
    duplicates_df = dedup_lines(documents(spark, lines)).filter(
        "size(removed_lines) > 0"
    )
    assert {n for (n,) in rows(duplicates_df, "doc_id")} >= set(
        range(3000, 3040)
    ) and duplicates_df.count() < 45
    assert len(row_counts) == 1 and row_counts[0] <= 2 * len(lines)


@pytest.mark.parametrize(
    "max_bytes, join", [(1 << 20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_broadcasts_removed_line_numbers_unless_over_size_limit(
    spark, monkeypatch, max_bytes, join
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", max_bytes)
    rng = random.Random(2)
    a = generate_random_text(rng, 9)
    b = generate_random_text(rng, 9)
    texts = [
        f"{a}\n{b}",
        f"new\n{apply_random_edits(rng, a, 1)}\n{b}",
        None,
        generate_random_text(rng, 9),
    ]
    result_df = dedup_lines(documents(spark, texts))
    assert get_physical_plan(result_df).count(
        "Join"
    ) == 1 and join in get_physical_plan(result_df)
    assert rows(
        result_df, "doc_id", "text", "n_lines", "removed_lines"
    ) == brute_force_line_dedup(texts, 2, 20)
