"""Document quality classifier: pooled random-indexing word vectors fed to a small calibrated neural network."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from batchgate.llm import arrays
from batchgate.llm.frames import (
    Columns,
    column,
    apply_arrow_udf,
    utf8_bytes,
    with_struct_fields,
)
from batchgate.llm.joins import unbounded_side
from batchgate.llm.network import Network, fit_network
from batchgate.llm.random_indexing import (
    RandomIndex,
    WordVectors,
    compute_context_vectors,
)


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. Its size depends only on the ``RandomIndex`` (16 MiB by default)."""

    words: WordVectors
    network: Network


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    index: RandomIndex = RandomIndex(),
    max_examples: int = 30_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train word vectors on all texts and fit the network on at most ``max_examples`` labelled documents.

    Examples are sampled by smallest id hash, so the sample is independent of partitioning. Only their pooled
    vectors are collected to the driver. Labels other than 0 and 1, null ids and labels with no matching document
    are ignored. An id with conflicting labels is labelled 0, and an id with multiple texts uses the minimum text.
    Null text is treated as empty. With no examples (e.g. empty tables), every score is 0.5. Other columns are ignored.
    """
    word_vectors = WordVectors.of(
        index, compute_context_vectors(docs, index, text_col=text_col)
    )
    texts = docs.select(column(id_col).alias("id"), utf8_bytes(text_col).alias("text"))
    raw_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    )
    valid_labels = (
        raw_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    matched_labels = valid_labels.join(
        unbounded_side(texts.select("id").distinct()), "id"
    ).withColumn("lot", xxhash64("id"))
    sampled_labels = broadcast(matched_labels.orderBy("lot", "id").limit(max_examples))
    examples = (
        texts.join(sampled_labels, "id")
        .groupBy("lot", "id", "label")
        .agg(F.min("text").alias("text"))
    )
    return QualityModel(
        word_vectors, fit_network(*_collect_training_data(examples, word_vectors))
    )


def classify(
    docs: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if the score is at least 0.5, else 0).

    Both depend only on the row's full, untruncated text, so duplicate rows get the same result. Null text is
    treated as empty. Empty input gives empty output. Existing columns with these names are replaced. Does not shuffle.
    """
    pool = _make_broadcast_pooler(docs.sparkSession, model.words)
    network = model.network

    def score_batch(texts: pa.Array) -> Columns:
        scores = network.probabilities(pool(texts))
        return scores, (scores >= 0.5).astype(np.int32)

    return with_struct_fields(
        docs,
        apply_arrow_udf(
            score_batch, "score double, predicted int", utf8_bytes(text_col)
        ),
    )


def _collect_training_data(
    examples: DataFrame, word_vectors: WordVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the examples' features and labels to the driver, sorted by id hash (``lot``) and then id."""
    pool = _make_broadcast_pooler(examples.sparkSession, word_vectors)

    def extract_features(texts: pa.Array) -> Columns:
        pooled = pool(texts).astype(np.float32)
        return [
            arrays.list_array(
                pooled.ravel(), np.arange(len(texts) + 1) * pooled.shape[1]
            )
        ]

    features_df = with_struct_fields(
        examples,
        apply_arrow_udf(extract_features, "features array<float>", col("text")),
    ).drop("text")
    table = features_df.toArrow().sort_by([("lot", "ascending"), ("id", "ascending")])
    features = (
        table["features"].combine_chunks().flatten().to_numpy().astype(np.float64)
    )
    return features.reshape(-1, word_vectors.n_features), table["label"].to_numpy()


def _make_broadcast_pooler(
    spark: SparkSession, word_vectors: WordVectors
) -> Callable[[pa.Array], np.ndarray]:
    """Wrap ``word_vectors.pool`` so the vectors are broadcast once per executor instead of sent with every task."""
    index = word_vectors.index
    broadcast_table = spark.sparkContext.broadcast(word_vectors.table)
    return lambda texts: WordVectors(index, broadcast_table.value).pool(texts)
