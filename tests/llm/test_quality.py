import random
from collections import Counter

import numpy as np

from batchgate.llm import decision_list, quality
from batchgate.llm.decision_list import Condition, DecisionList
from batchgate.sources.tables import load_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    spaced_words,
    with_conflicting_columns,
    make_docs_df,
)
from tests.support import data_dir, get_physical_plan, rows, table

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force_quality_counts(text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "c\n", "é#", "<|> ", "\n", " \n", "\r"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(200)),
    ]
    texts += [
        "a a a a",
        "a a a",
        generate_random_text(rng, 100_000, "abcd"),
        "spam " * 50_000,
    ]
    features_df = quality.compute_quality_features(documents(spark, texts))
    assert rows(features_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *brute_force_quality_counts(text)) for n, text in enumerate(texts)
    ]


def test_rules_recover_target_function_from_noisy_labels():
    rng = np.random.default_rng(0)
    x_train, x_test = rng.random((2, 4000, 3))

    def compute_true_labels(x):
        return (x[:, 0] > 0.9) | ((x[:, 1] <= 0.3) & (x[:, 2] > 0.6))

    model = decision_list.learn_decision_list(
        "abc", x_train, compute_true_labels(x_train) ^ (rng.random(len(x_train)) < 0.03)
    )
    features = dict(zip("abc", x_test.T))
    predicted = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in model.rules
        ],
        axis=0,
    )
    assert (predicted == compute_true_labels(x_test)).mean() > 0.98 and len(
        model.rules
    ) <= 5


def test_predicts_quality_of_held_out_documents(spark):
    docs, labels = (
        load_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    rules = quality.learn_rules(docs, labels.filter("doc_id % 3 != 0"))
    result_df = quality.apply_rules(
        docs.join(labels.filter("doc_id % 3 = 0"), "doc_id"), rules
    ).filter("NOT base_failed")
    assert "Python" not in get_physical_plan(result_df)
    pass_rate_by_label = dict(
        rows(
            result_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert pass_rate_by_label[1] > 0.98 and pass_rate_by_label[0] < 0.25


def test_rejection_reason_is_first_matching_rule(spark):
    rng = random.Random(1)
    rules = DecisionList(
        (
            (Condition("symbols_per_word", True, 0.5),),
            (Condition("capital_share", True, 0.5),),
        )
    )
    pairs = [
        (1, generate_random_text(rng, 60)),
        (2, generate_random_text(rng, 60, "AB#")),
        (None, generate_random_text(rng, 60).upper()),
        (3, None),
        (3, None),
    ]
    result_df = quality.apply_rules(
        with_conflicting_columns(
            make_docs_df(spark, pairs), "kept", "n_words", "whole"
        ),
        rules,
    )
    assert rows(result_df, "doc_id", "kept", "rejected_by", "whole") == rows(
        table(
            spark,
            "doc_id long, kept boolean, rejected_by string, whole string",
            [(1, True, None, "mine"), (2, False, "symbols_per_word > 0.5", "mine")]
            + [
                (None, False, "capital_share > 0.5", "mine"),
                *[(3, False, "base", "mine")] * 2,
            ],
        )
    )


def test_learns_no_rules_from_single_class_labels(spark):
    docs = documents(
        spark, [generate_random_text(random.Random(n), 60) for n in range(6)]
    )
    labels = table(
        spark,
        "doc_id long, quality int",
        [(0, 1), (0, 1), (1, None), (None, 0), (99, 0)],
    )
    assert quality.learn_rules(docs, labels) == DecisionList()
