import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from batchgate.llm import substring_dedup
from batchgate.llm.substring_dedup import dedup_substrings
from batchgate.llm.suffix_array import longest_previous_factors, previous_smaller
from batchgate.operators import lookup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_random_text,
    with_conflicting_columns,
    make_docs_df,
)
from tests.support import get_physical_plan, rows


def brute_force_substring_dedup(texts, min_bytes):
    seen, results = set(), []
    for doc_id, data in enumerate((text or "").encode() for text in texts):
        windows = [
            data[start : start + min_bytes]
            for start in range(len(data) - min_bytes + 1)
        ]
        removed = {
            start + n
            for start, window in enumerate(windows)
            if window in seen
            for n in range(min_bytes)
        }
        spans = zip(
            sorted(n for n in removed if n - 1 not in removed),
            sorted(n + 1 for n in removed if n + 1 not in removed),
        )
        results.append(
            (
                doc_id,
                bytes(byte for n, byte in enumerate(data) if n not in removed),
                list(spans),
            )
        )
        seen.update(windows)
    return results


@given(st.lists(st.integers(0, 6), max_size=70))
def test_previous_smaller(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller(np.array(values, np.int64)).tolist() == expected


def test_longest_previous_factors():
    rng = np.random.default_rng(0)
    data = rng.choice(np.array([0, 97, 255], np.uint8), 400)
    starts = np.arange(394)
    ranks = rng.integers(0, 30, len(starts))
    suffixes = [data[n : n + 6].tobytes() for n in starts]
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other, other_rank in zip(suffixes, ranks)
                if other_rank < rank
            ),
            default=0,
        )
        for suffix, rank in zip(suffixes, ranks)
    ]
    assert longest_previous_factors(data, starts, ranks, 6).tolist() == expected


@pytest.mark.parametrize(
    "size, max_group, bucket_bytes",
    [(50, 10_000, 1 << 23), (50, 5, 2000), (7, 20, 5000)],
)
def test_matches_brute_force(spark, monkeypatch, size, max_group, bucket_bytes):
    monkeypatch.setattr(substring_dedup, "_TEXT_BYTES_PER_BUCKET", bucket_bytes)
    monkeypatch.setattr(substring_dedup, "_SORTED_AT_ONCE", bucket_bytes // 10)
    rng = random.Random(size)
    passages = [generate_random_text(rng, n, "abcdé") for n in (8, 11, 30, 90)] + [
        "ab" * 200,
        "q" * 49,
        "r" * 50,
    ]
    texts = [
        "".join(
            apply_random_edits(rng, rng.choice(passages), rng.randint(0, 2))
            + generate_random_text(rng, rng.randint(0, 9))
            for _ in range(3)
        )
        for _ in range(70)
    ]
    unique_text = generate_random_text(rng, 40)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        unique_text * 2,
        unique_text[:30],
        unique_text[30:60],
        *passages,
        *passages,
    ]
    result_df = dedup_substrings(
        documents(spark, texts), min_bytes=size, max_group=max_group
    )
    assert rows(
        result_df, "doc_id", "kept_bytes", "removed_spans"
    ) == brute_force_substring_dedup(texts, size)


def test_handles_edge_case_ids_long_texts_and_conflicting_columns(spark):
    rng = random.Random(1)
    a = generate_random_text(rng, 30)
    b = generate_random_text(rng, 30)
    long_text = generate_random_text(rng, 150_000)
    pairs = [
        (-1, a),
        (-1, a),
        (None, a),
        (None, b),
        (2, a + "1"),
        (2, b),
        (2, b + "2"),
        (3, long_text),
        (4, long_text),
    ]
    result_df = dedup_substrings(
        with_conflicting_columns(
            make_docs_df(spark, pairs), "spans", "_spans", "kept_bytes"
        )
    )
    expected = [
        (-1, a),
        (-1, a),
        (None, a),
        (None, b),
        (2, "1"),
        (2, b),
        (2, b + "2"),
        (3, long_text),
        (4, ""),
    ]
    assert rows(result_df.selectExpr("doc_id", "string(kept_bytes)")) == rows(
        make_docs_df(spark, expected)
    )
    assert rows(result_df.select("spans", "_spans").distinct()) == [("mine", "mine")]


@pytest.mark.parametrize("max_group", [2, 10_000])
def test_removes_only_spans_covered_by_previous_factors(spark, monkeypatch, max_group):
    passage = generate_random_text(random.Random(0), 40)
    docs = documents(
        spark, [passage, passage, *(f"{n} {passage} {n}" for n in range(6))]
    )
    monkeypatch.setattr(
        substring_dedup,
        "longest_previous_factors",
        lambda data, starts, ranks, depth: 0 * starts,
    )
    assert (
        rows(dedup_substrings(docs, max_group=max_group), "removed_spans")
        == [([],)] * 8
    )


def test_each_anchor_bucket_gets_own_partition_with_one_shuffle(spark, monkeypatch):
    rng = random.Random(0)
    texts = [
        generate_random_text(rng, 200).encode()[:500].decode() for _ in range(20)
    ] * 2
    monkeypatch.setattr(substring_dedup, "_TEXT_BYTES_PER_BUCKET", 1000)
    sites_df = substring_dedup._find_shared_sites(
        documents(spark, texts).selectExpr("doc_id", "binary(text) AS text"), 50
    )
    assert get_physical_plan(sites_df).count("Exchange") == 1 + get_physical_plan(
        documents(spark, texts)
    ).count("Exchange")
    assert len(set(rows(sites_df.selectExpr("spark_partition_id()")))) == 20


@pytest.mark.parametrize(
    "max_bytes, join", [(1 << 20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_broadcasts_removed_spans_unless_over_size_limit(
    spark, monkeypatch, max_bytes, join
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", max_bytes)
    rng = random.Random(2)
    a = generate_random_text(rng, 30)
    b = generate_random_text(rng, 30)
    texts = [a, b, f"{a}{b}", f"{b} between {a}", None, generate_random_text(rng, 30)]
    result_df = dedup_substrings(documents(spark, texts))
    assert get_physical_plan(result_df).count(
        "Join"
    ) == 1 and join in get_physical_plan(result_df)
    assert rows(
        result_df, "doc_id", "kept_bytes", "removed_spans"
    ) == brute_force_substring_dedup(texts, 50)
