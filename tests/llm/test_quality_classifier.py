import random
import re
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from batchgate.llm.network import fit_temperature, fit_network, compute_gradients
from batchgate.llm.quality_classifier import classify, train
from batchgate.llm.queries import quality_scores
from batchgate.llm.random_indexing import (
    RandomIndex,
    WordVectors,
    compute_context_vectors,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    read_sample_rows,
    with_conflicting_columns,
    make_docs_df,
)
from tests.support import data_dir, rows, table

SMALL_INDEX = RandomIndex(n_slots=300, n_dimensions=16, reach=2)
LABELS_SCHEMA = "doc_id long, quality int"


def slots_of(text: str | None) -> list[int]:
    words = re.findall(
        rb"[0-9A-Za-z\x80-\xFF]+|[^0-9A-Za-z\x80-\xFF\x20\x09-\x0D]+",
        (text or "").encode(),
    )
    return [xxhash.xxh3_64_intdigest(word) % SMALL_INDEX.n_slots for word in words]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_word_and_document_vectors_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, *[generate_random_text(random.Random(0), 500)] * 2]
    dimensions, signs = SMALL_INDEX.entries()
    expected = np.zeros((SMALL_INDEX.n_slots, SMALL_INDEX.n_dimensions), np.int64)
    for slots in map(slots_of, texts):
        for position, slot in enumerate(slots):
            for neighbour in (
                slots[max(position - 2, 0) : position]
                + slots[position + 1 : position + 3]
            ):
                np.add.at(expected[slot], dimensions[:, neighbour], signs[:, neighbour])
    assert (
        compute_context_vectors(documents(spark, texts), SMALL_INDEX) == expected
    ).all()

    word_vectors = WordVectors.of(SMALL_INDEX, expected)
    for pooled, slots in zip(
        word_vectors.pool(pa.array([(text or "").encode() for text in texts])),
        map(slots_of, texts),
    ):
        mean = word_vectors.table[slots].sum(axis=0) / max(len(slots), 1)
        scalar_features = [
            np.linalg.norm(mean),
            np.log1p(len(slots)),
            len(set(slots)) / max(len(slots), 1),
        ]
        assert pooled == pytest.approx([*mean, *scalar_features], abs=1e-5)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20, 3))
    labels = rng.integers(2, size=20)
    weights = [rng.normal(size=shape) for shape in [(3, 4), 4, 4, 1]]

    def compute_loss() -> float:
        logits = (
            np.maximum(features @ weights[0] + weights[1], 0) @ weights[2] + weights[3]
        )
        return (np.logaddexp(0, logits) - labels * logits).mean() + 0.05 * sum(
            (w**2).sum() for w in weights[::2]
        )

    for weight, gradient in zip(
        weights, compute_gradients(weights, features, labels, 0.1)
    ):
        for index in np.ndindex(weight.shape):
            loss_before = compute_loss()
            weight[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(12_000, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    network = fit_network(features[:10_000], labels[:10_000])
    assert (
        (network.probabilities(features[10_000:]) >= 0.5) == labels[10_000:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_scores_held_out_documents_accurately_without_label_leakage(spark, tmp_path):
    predictions = {
        row.doc_id: row for row in quality_scores(spark, data_dir("sf0.01")).collect()
    }
    labels = read_sample_rows("labels", "sf0.01")
    assert all(
        row.held_out == is_held_out(n) and row.predicted == (row.score >= 0.5)
        for n, row in predictions.items()
    )
    held_out = [label for label in labels if is_held_out(label["doc_id"])]
    y_true, scores = np.array(
        [(label["quality"], predictions[label["doc_id"]].score) for label in held_out]
    ).T
    assert ((scores >= 0.5) == y_true).mean() >= max(0.9, y_true.mean() + 0.04)
    assert ((scores - y_true) ** 2).mean() < 0.7 * y_true.var() and abs(
        scores.mean() - y_true.mean()
    ) < 0.05

    flipped_labels = [
        label | {"quality": 1 - label["quality"]} if label in held_out else label
        for label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{data_dir('sf0.01')}/documents.parquet", tmp_path)
    assert {
        row.doc_id: row for row in quality_scores(spark, str(tmp_path)).collect()
    } == predictions


def test_edge_case_row_scores_depend_only_on_text(spark):
    rng = random.Random(0)
    # Clean synthetic text is the positive class; text with punctuation noise between words is the negative class.
    texts = [
        generate_random_text(rng, 60).replace(" ", " " if n % 2 else "!!! ")
        for n in range(120)
    ]
    edge_cases = [
        *enumerate([*EDGE_CASE_TEXTS, generate_random_text(rng, 200_000)], 200),
        (None, texts[1]),
        (1, texts[1]),
        (2, "another text"),
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, [*enumerate(texts), *edge_cases]),
        "score",
        "id",
        "label",
        "lot",
        "features",
    )
    label_rows = [
        *((n, n % 2) for n in range(100)),
        (0, 1),
        (1, 1),
        (None, 1),
        (101, None),
        (102, 7),
        (999, 0),
    ]
    model = train(
        docs,
        table(spark, LABELS_SCHEMA, label_rows),
        index=SMALL_INDEX,
        max_examples=80,
    )
    scored_df = classify(docs, model)
    assert scored_df.columns == [
        *docs.columns,
        "predicted",
    ] and scored_df.count() == len(texts) + len(edge_cases)
    score_by_text = {}
    for text, score in rows(scored_df, "text", "score"):
        assert 0 <= score <= 1 and score == pytest.approx(
            score_by_text.setdefault(text or "", score)
        )
    assert [score_by_text[text] >= 0.5 for text in texts] == [
        bool(n % 2) for n in range(len(texts))
    ]

    retrained_model = train(
        docs.repartition(5),
        table(spark, LABELS_SCHEMA, label_rows[::-1]),
        index=SMALL_INDEX,
        max_examples=80,
    )
    assert (
        retrained_model.network.hidden_weights == model.network.hidden_weights
    ).all()


def test_scores_default_to_one_half_without_training_examples(spark, empty_corpus):
    docs = documents(spark, ["some words", None])
    model = train(docs, table(spark, LABELS_SCHEMA, []), index=SMALL_INDEX)
    assert rows(classify(docs, model), "score", "predicted") == [(0.5, 1)] * 2
    assert quality_scores(spark, empty_corpus).count() == 0
