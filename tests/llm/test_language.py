import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from batchgate.llm import arrays, language, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    read_sample_rows,
    with_conflicting_columns,
    make_docs_df,
)
from tests.support import data_dir, table

# Alphabets for three synthetic languages; the first two share a script.
ALPHABETS = {"aa": "abcdefgh", "bb": "ghijklmé", "cc": "абвгдежз"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_random_text(rng, 200, letters), lang)
        for lang, letters in ALPHABETS.items()
        for _ in range(5)
    ]
    return language.train(
        table(
            spark, "text string, lang string", [*rows, (None, "aa"), ("no label", None)]
        )
    )


def test_viterbi_paths_are_optimal():
    rng = np.random.default_rng(0)
    lengths = np.array([0, 1, 7, 3, 0, 6, 7, 2] * 6)
    offsets = arrays.lengths_to_offsets(lengths)
    scores = rng.integers(-6, 1, (3, offsets[-1])).astype(np.float32)
    starts, labels = language.viterbi_spans(scores, offsets, 2.0)
    decoded = np.repeat(labels, np.diff(starts, append=offsets[-1]))

    def score_path(path, start):
        return sum(
            scores[label, start + n] for n, label in enumerate(path)
        ) - 2 * np.count_nonzero(np.diff(path))

    for start, length in zip(offsets, lengths):
        best_score = max(
            score_path(path, start)
            for path in itertools.product(range(3), repeat=length)
        )
        assert score_path(decoded[start : start + length], start) == best_score


def test_predicts_language_of_held_out_documents(spark):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_sample_rows("documents", "sf0.01")
    }
    held_out = (
        queries.document_languages(spark, data_dir("sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert len(held_out) > 200
    assert (
        np.mean([row.lang_pred == true_langs[row.doc_id] for row in held_out]) >= 0.97
    )


def test_splits_mixed_text_at_language_boundaries(spark, model):
    rng = random.Random(2)
    parts = [
        generate_random_text(rng, n, ALPHABETS[lang]) + " "
        for lang, n in (("bb", 40), ("cc", 2), ("aa", 90))
    ]
    row = language.identify_language(documents(spark, ["".join(parts)]), model).first()
    ends = list(itertools.accumulate(map(len, parts)))
    assert [tuple(span) for span in row.spans] == list(
        zip(("bb", "cc", "aa"), [0, *ends], ends)
    )
    assert row.lang_pred == "aa" and 0.6 < row.score < 0.75


def test_single_foreign_word_does_not_start_new_span(spark, model):
    rng = random.Random(3)
    text = f"{generate_random_text(rng, 30, ALPHABETS['aa'])} jklmé {generate_random_text(rng, 30, ALPHABETS['aa'])}"
    assert [
        span.lang
        for span in language.identify_language(documents(spark, [text]), model)
        .first()
        .spans
    ] == ["aa"]


def test_handles_edge_case_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 — …",
        "ไทย",
        generate_random_text(random.Random(4), 60_000, ALPHABETS["bb"]),
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, [*enumerate(texts), (5, "x"), (None, "abc")]),
        "score",
        "spans",
    )
    predictions = language.identify_language(docs, model).collect()
    assert len(predictions) == len(texts) + 2 and all(
        row["a.b"] == row["_fields"] == "mine" for row in predictions
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in ALPHABETS) == has_letter == bool(
            row.spans
        ) and 0 <= row.score <= 1
    by_text = {row.text: row for row in predictions}
    assert by_text["ไทย"].score == 0 and by_text[texts[-1]].lang_pred == "bb"


def test_predicts_undetermined_without_training_labels(spark):
    docs = table(spark, "text string, lang string", [("some words", None)])
    assert (
        language.identify_language(docs, language.train(docs)).first().lang_pred
        == "und"
    )


def detect_languages_by_doc_id(spark, corpus_dir, docs: list[dict]) -> dict:
    corpus_dir.mkdir()
    pq.write_table(pa.Table.from_pylist(docs), corpus_dir / "documents.parquet")
    return {
        row.doc_id: row
        for row in queries.document_languages(spark, str(corpus_dir)).collect()
    }


def test_learns_a_thousand_languages_without_label_leakage(spark, tmp_path):
    rng = random.Random(5)
    docs = [
        {"doc_id": n, "text": generate_random_text(rng, 6), "lang": f"l{n}"}
        for n in range(1400)
    ]
    predictions = detect_languages_by_doc_id(spark, tmp_path / "given", docs)
    assert all(
        row.held_out == (zlib.crc32(str(n).encode()) % 4 == 2)
        for n, row in predictions.items()
    )
    assert all(
        (row.lang_pred == f"l{n}") != row.held_out for n, row in predictions.items()
    )
    assert len({row.lang_pred for row in predictions.values()}) > 1000
    relabelled = [
        doc | {"lang": "other"} if predictions[doc["doc_id"]].held_out else doc
        for doc in docs
    ]
    assert (
        detect_languages_by_doc_id(spark, tmp_path / "relabelled", relabelled)
        == predictions
    )


def test_splits_at_script_boundaries_without_whitespace(spark):
    chinese = "中文没有空格，" * 80
    hindi = "हिन्दी भाषा"
    training_rows = [("the phone is new", "en"), (chinese, "zh"), (hindi, "hi")]
    model = language.train(table(spark, "text string, lang string", training_rows))
    row = language.identify_language(
        documents(spark, [f"iPhone{chinese}{hindi}"]), model
    ).first()
    ends = 6 + len(chinese), len(row.text)
    assert row.lang_pred == "zh" and list(map(tuple, row.spans)) == [
        ("en", 0, 6),
        ("zh", 6, ends[0]),
        ("hi", *ends),
    ]


def test_breaks_language_ties_alphabetically(spark):
    docs = table(
        spark, "text string, lang string", [("same words", "y"), ("same words", "x")]
    )
    assert tuple(
        language.identify_language(docs, language.train(docs))
        .select("lang_pred", "score")
        .first()
    ) == ("x", 0.5)
