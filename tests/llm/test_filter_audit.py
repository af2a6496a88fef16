import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from batchgate.llm.filter_audit import (
    HEURISTICS,
    audit_filters,
    flag_heuristic_failures,
    compute_removal_steps,
)
from batchgate.llm.queries import filter_interactions
from batchgate.llm.queries_sql import FILTER_INTERACTIONS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    spaced_words,
    with_conflicting_columns,
    make_docs_df,
)
from tests.support import assert_matches_sql, rows, table


def brute_force_audit(docs: list[tuple], filter_names: str) -> list[tuple]:
    """Compute the expected audit by applying every filter permutation to ``(part, failed filters, is good)`` tuples."""
    audit = []
    for part in {doc[0] or "" for doc in docs}:
        part_docs, steps = [doc for doc in docs if (doc[0] or "") == part], []
        for order in itertools.permutations(filter_names):
            remaining = part_docs
            for step, name in enumerate(order, 1):
                removed, remaining = [doc for doc in remaining if name in doc[1]], [
                    doc for doc in remaining if name not in doc[1]
                ]
                n_redundant = sum(
                    name in doc[1] and bool(doc[1] & set(order[: step - 1]))
                    for doc in part_docs
                )
                n_unique = sum(doc[1] == {name} for doc in part_docs)
                n_good_removed = sum(bool(doc[2]) for doc in removed)
                steps.append(
                    (
                        name,
                        (
                            part,
                            "".join(order),
                            step,
                            len(remaining),
                            len(removed),
                            n_redundant,
                            n_unique,
                            n_good_removed,
                        ),
                    )
                )
        audit += [
            (
                *row,
                sum(
                    other_row[4]
                    for other_name, other_row in steps
                    if other_name == name
                ),
            )
            for name, row in steps
        ]
    return sorted(audit)


@pytest.mark.parametrize("names", ["x", "wxyz"])
def test_audit_matches_brute_force(spark, names):
    rng = random.Random(0)
    docs = [
        (
            rng.choice(["web", "", None]),
            {name for name in names if rng.random() < 0.4},
            rng.choice([True, False, None]),
        )
        for _ in range(200)
    ]
    docs += [("clean", set(), True)] * 2
    records = [
        (part, "".join(failed_filters) or None, is_good)
        for part, failed_filters, is_good in docs
    ]
    input_df = with_conflicting_columns(
        table(spark, "pattern string, weights string, kept boolean", records),
        "part",
        "step",
    )
    filters = {name: col("weights").contains(name) for name in names}
    audit_df = audit_filters(
        input_df.repartition(3),
        filters,
        part=col("pattern"),
        losses={"good lost": col("kept")},
    )
    assert sorted(rows(audit_df)) == brute_force_audit(docs, names)


def test_removal_step_is_first_failed_filter():
    failure_patterns = np.array([[0, 0, 0], [1, 0, 0], [0, 1, 1]], bool)
    assert compute_removal_steps(
        failure_patterns, np.array([[0, 1, 2], [2, 1, 0]])
    ).tolist() == [[3, 0, 1], [3, 2, 0]]


def test_heuristics_handle_boundary_values_and_edge_cases(spark):
    distinct_words = [f"w{i}" for i in range(100)]
    boundary_cases = [
        distinct_words[:49],
        distinct_words[:50],
        distinct_words[:65] + ["w0"] * 35,
        distinct_words[:64] + ["w0"] * 36,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        "A" + "😀" * 19,
        "A" + "😀" * 18,
        generate_random_text(random.Random(0), 200_000),
    ]
    records = [
        *enumerate(texts),
        (50, "x"),
        (5, "x"),
        (None, "x"),
        (-1, "é|"),
        (-2, "é|"),
    ]
    expected = []
    for doc_id, text in records:
        text, words = text or "", spaced_words(text)
        earlier_duplicate_ids = [
            other_id
            for other_id, other_text in records
            if (other_text or "") == text
            and None not in (other_id, doc_id)
            and other_id < doc_id
        ]
        word_flags = len(words) < 50, 100 * len(set(words)) < 65 * len(words)
        char_flags = 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(
            set(text) & set("#$%&*|")
        )
        expected.append(
            (
                doc_id,
                "mine",
                "mine",
                *word_flags,
                *char_flags,
                bool(earlier_duplicate_ids),
            )
        )
    docs = with_conflicting_columns(
        make_docs_df(spark, records), "digest", "id", "row", "is_copy"
    )
    failures_df = flag_heuristic_failures(docs, ["digest", "a.b", "is_copy"])
    assert failures_df.columns == ["doc_id", "digest", "a.b", *HEURISTICS]
    assert sorted(rows(failures_df), key=str) == sorted(expected, key=str)


def test_rejects_multi_character_filter_names(spark):
    with pytest.raises(ValueError, match="one character"):
        audit_filters(spark.range(1), {"long": lit(True)}, part=lit(""))


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
def test_filter_interactions_matches_reference_sql(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    assert_matches_sql(
        filter_interactions(spark, corpus_dir), FILTER_INTERACTIONS, corpus_dir
    )
