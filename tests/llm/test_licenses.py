import random

import pytest

from batchgate.llm import licenses
from batchgate.llm.license_texts import NOTICES, TEMPLATES, LicenseTemplate
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    documents,
    generate_random_text,
    with_conflicting_columns,
    make_docs_df,
)


def findings(docs, *args):
    scanned = licenses.detect_licenses(docs, *args).collect()
    return {
        row.doc_id: [(f.label, f.start, f.end, round(f.score, 2)) for f in row.licenses]
        for row in scanned
    }


@pytest.mark.parametrize("broadcast_words", [0, licenses.MAX_BROADCAST_WORDS])
def test_finds_all_phrase_occurrences(spark, monkeypatch, broadcast_words):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_WORDS", broadcast_words)
    rng = random.Random(0)
    phrases = ["a", "a a", "a b a", "a b a b", "b b b b b"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices("aAb", k=rng.randint(1, 40))) for _ in range(40)),
        "a " * 3000,
    ]
    expected = {}
    for doc_id, words in enumerate(map(alphanumeric_words, texts)):
        candidates = [
            (phrase, start, start + len(phrase.split()))
            for start in range(len(words))
            for phrase in phrases
        ]
        expected[doc_id] = [
            (phrase, start, end, 1.0)
            for phrase, start, end in candidates
            if words[start:end] == phrase.split()
        ]
    assert (
        findings(
            documents(spark, texts),
            [LicenseTemplate(phrase, phrase) for phrase in phrases],
        )
        == expected
    )


def test_detects_edited_notice_across_alignment_diagonals(spark):
    rng = random.Random(1)
    notice = alphanumeric_words(NOTICES[0].text)
    edited = " ".join(
        [
            *notice[:15],
            "three",
            "more",
            "words",
            *notice[15:30],
            *notice[33:45],
            "other",
            *notice[46:],
        ]
    )
    shuffled = " ".join(rng.sample(notice, len(notice)))
    texts = [
        f"{generate_random_text(rng, 100)} {edited} {generate_random_text(rng, 50)}",
        " ".join(notice[:25]),
        shuffled,
        " ".join(notice * 2),
    ]
    n = len(notice)
    assert findings(documents(spark, texts)) == {
        0: [("mit", 100, 100 + n, round((n - 4) / n, 2))],
        1: [],
        2: [],
        3: [("mit", 0, n, 1.0), ("mit", n, 2 * n, 1.0)],
    }


def test_every_template_matches_its_own_text(spark):
    matches = findings(documents(spark, [template.text for template in TEMPLATES]))
    assert all(
        template.label in [label for label, *_ in matches[n]]
        for n, template in enumerate(TEMPLATES)
    )


def test_scans_rows_with_duplicate_or_null_ids_independently(spark):
    pairs = [
        (1, "MIT license"),
        (1, "MIT license"),
        (1, "no license"),
        (None, "an Apache license"),
    ]
    scanned = licenses.detect_licenses(
        with_conflicting_columns(
            make_docs_df(spark, pairs), "spans", "_spans", "n_words"
        )
    ).collect()
    assert sorted(
        (row.text, row.n_words, [f.label for f in row.licenses], row.spans)
        for row in scanned
    ) == [
        ("MIT license", 2, ["mit"], "mine"),
        ("MIT license", 2, ["mit"], "mine"),
        ("an Apache license", 3, ["apache"], "mine"),
        ("no license", 2, [], "mine"),
    ]
