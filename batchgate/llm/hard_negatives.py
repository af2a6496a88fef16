"""Exact hard negative mining for contrastive training, using a secondary sort.

Anchors are scored against all rows in tiles of bounded size. Each scored pair is encoded as a binary key that
sorts by anchor, descending score and id. The shuffle sorts the keys, and an iterator scans each anchor's
scores: a positive opens a score window below its own score, and negatives that fall within an open window are
emitted immediately. The open windows are the iterator's only state.

Each tile outputs only its local top-k candidates, which never drops a pair from the global result. Selecting
negative candidates requires the anchors' positives, so the tiles are scored twice.
"""

from __future__ import annotations

import itertools
import math
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, desc, lit, row_number
from xxhash import xxh3_64_intdigest

from batchgate.llm.frames import column, checkpoint_table, scratch_tables
from batchgate.llm.joins import unbounded_side

_PAIRS_SCHEMA = "anchor_id long, score long, id long"
_RESULT_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_INT64_MAX = (1 << 63) - 1
_SCORES_PER_CHUNK = 1 << 21
# Anchor id, inverted score, is_negative flag and row id. Unsigned big-endian, so byte order matches numeric order.
_KEY_FORMAT = ">QQ?Q"
_ANCHOR_BYTES = 8

# Takes an anchor, its scores, and the ids and labels of a tile's rows. Returns the indices of the candidate rows.
CandidateSelector = Callable[[dict, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class MiningConfig:
    """The number of positives per anchor, the number of negatives per positive, and the score range for negatives.

    A negative scores between ``min_percent`` and ``max_percent`` of its positive, inclusive. Scores are inner
    products of ``floor(scale * x)``, so they are integers and reproducible across machines.
    """

    n_positives: int = 5
    n_negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256

    def __post_init__(self):
        if not 0 <= self.min_percent < self.max_percent <= 100:
            raise ValueError("Percentages must rise, and lie from 0 to 100")
        if min(self.n_positives, self.n_negatives, self.scale) < 1:
            raise ValueError("Counts and scale must be positive")

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive score bounds for a negative. The range is empty if ``positive_score`` is below 0."""
        return (
            -(-self.min_percent * positive_score // 100),
            self.max_percent * positive_score // 100,
        )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows are ranked by descending score against the anchor, with ties broken by ascending id. Positives are
    the top rows with the anchor's integer label and a different id. Each positive's negatives are the top
    rows in its score window that have a different label.

    Rows are skipped if their id, label or vector is null, or if a component is null or non-finite after scaling.
    Shorter vectors, including empty ones, are zero-padded. Scores that overflow 64 bits are clamped. Duplicate
    rows count as separate candidates, while anchors are deduplicated by id, keeping the minimum label and vector.
    Empty input yields no rows, and other columns are ignored. Each task holds two blocks of about ``block_values``
    vector components; this setting does not affect the result.
    """
    rows = embeddings.select(
        column(id_col).cast("long").alias("id"),
        column(label_col).cast("long").alias("label"),
        column(vector_col).alias("vector"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    ).filter(f"forall(vector, x -> abs(double(x) * {config.scale}) < double('inf'))")
    with scratch_tables(embeddings.sparkSession, "negatives") as checkpoint:
        rows = checkpoint(rows.dropna(subset=["id", "label"]))
        grid = _TileGrid.covering(rows, block_values, config.scale)
        anchors = (
            rows.filter("is_anchor")
            .groupBy("id")
            .agg(F.min(F.struct("label", "vector")).alias("least"))
        )
        anchors = anchors.selectExpr("id AS anchor_id", "least.*")

        candidates = grid.pairs(anchors, partial(_select_positive_candidates, config))
        rank = row_number().over(
            Window.partitionBy("anchor_id").orderBy(desc("score"), "id")
        )
        positives = checkpoint(
            candidates.withColumn("place", rank)
            .filter(col("place") <= config.n_positives)
            .drop("place")
        )

        positive_scores = positives.groupBy("anchor_id").agg(
            collect_set("score").alias("positive_scores")
        )
        negatives = grid.pairs(
            anchors.join(unbounded_side(positive_scores), "anchor_id"),
            partial(_select_negative_candidates, config),
        )
        pairs = positives.selectExpr("*", "FALSE AS is_negative").union(
            negatives.selectExpr("*", "TRUE")
        )
        sorted_rdd = pairs.rdd.map(
            lambda pair: (pack_key(*pair), None)
        ).repartitionAndSortWithinPartitions(
            grid.n_tasks, lambda key: xxh3_64_intdigest(key[:_ANCHOR_BYTES])
        )
        triplets = sorted_rdd.keys().mapPartitions(partial(stream_negatives, config))
        return checkpoint_table(
            embeddings.sparkSession.createDataFrame(
                triplets, _RESULT_SCHEMA, verifySchema=False
            ),
            "negatives",
        )


def pack_key(anchor_id: int, score: int, row_id: int, is_negative: bool) -> bytes:
    """Encode a pair as a sort key. Positives sort first on ties, so their windows open before negatives are read."""
    return struct.pack(
        _KEY_FORMAT,
        anchor_id + _INT64_MAX + 1,
        _INT64_MAX - score,
        is_negative,
        row_id + _INT64_MAX + 1,
    )


def stream_negatives(
    config: MiningConfig, sorted_keys: Iterable[bytes]
) -> Iterator[tuple]:
    """Yield result rows from the sorted keys of all positives and any different-label superset of the negatives."""
    for anchor_id, pairs in itertools.groupby(
        map(_unpack_key, sorted_keys), itemgetter(0)
    ):
        windows: list[_ScoreWindow] = []
        for _, score, row_id, is_negative in pairs:
            if not is_negative:
                windows.append(_ScoreWindow(row_id, score, *config.window(score)))
                continue
            windows = [
                window
                for window in windows
                if window.low <= score and window.n_emitted < config.n_negatives
            ]
            for window in windows:
                if score <= window.high:
                    window.n_emitted += 1
                    yield anchor_id, window.positive_id, window.n_emitted, row_id, window.positive_score, score


@dataclass
class _ScoreWindow:
    positive_id: int
    positive_score: int
    low: int
    high: int
    n_emitted: int = 0


def _unpack_key(key: bytes) -> tuple[int, int, int, bool]:
    unsigned_anchor_id, inverted_score, is_negative, unsigned_row_id = struct.unpack(
        _KEY_FORMAT, key
    )
    return (
        unsigned_anchor_id - _INT64_MAX - 1,
        _INT64_MAX - inverted_score,
        unsigned_row_id - _INT64_MAX - 1,
        is_negative,
    )


@dataclass(frozen=True)
class _TileGrid:
    """A blocked cross join of anchors and the checkpointed ``rows``. Each pair is scored in exactly one tile."""

    rows: DataFrame
    n_anchor_blocks: int
    n_row_blocks: int
    scale: int

    @classmethod
    def covering(cls, rows: DataFrame, block_values: int, scale: int) -> _TileGrid:
        n_rows, n_anchors, max_dim = rows.selectExpr(
            "count(1)", "count_if(is_anchor)", "max(size(vector))"
        ).first()
        rows_per_block = max(block_values // (max_dim or 1), 1)
        return cls(
            rows,
            max(math.ceil(n_anchors / rows_per_block), 1),
            max(math.ceil(n_rows / rows_per_block), 1),
            scale,
        )

    @property
    def n_tasks(self) -> int:
        """The partition count, set explicitly because tiles are CPU-bound and Spark sizes partitions by bytes."""
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return min(
            self.n_anchor_blocks * self.n_row_blocks,
            max(self.n_row_blocks, 16 * n_cores),
        )

    def pairs(self, anchors: DataFrame, selector: CandidateSelector) -> DataFrame:
        """Return the pairs chosen by ``selector`` in each tile. Rows are hashed by position so duplicates cause no skew."""
        anchor_side = anchors.selectExpr(
            "*",
            f"pmod(xxhash64(anchor_id), {self.n_anchor_blocks}) AS anchor_block",
            f"explode(sequence(0L, {self.n_row_blocks - 1})) AS row_block",
        )
        row_block_expr = f"pmod(xxhash64(monotonically_increasing_id()), {self.n_row_blocks}) AS row_block"
        row_side = self.rows.selectExpr(
            "id", "label", "vector", row_block_expr
        ).selectExpr(
            "*", f"explode(sequence(0L, {self.n_anchor_blocks - 1})) AS anchor_block"
        )
        tile_keys = ("anchor_block", "row_block")
        scale = self.scale
        left, right = (
            side.repartition(self.n_tasks, *tile_keys).groupBy(*tile_keys)
            for side in (anchor_side, row_side)
        )
        return left.cogroup(right).applyInArrow(
            lambda tile_anchors, tile_rows: _score_tile(
                tile_anchors, tile_rows, scale, selector
            ),
            _PAIRS_SCHEMA,
        )


def _score_tile(
    anchors: pa.Table, rows: pa.Table, scale: int, selector: CandidateSelector
) -> pa.Table:
    selected_pairs = [np.zeros((3, 0), np.int64)]
    if len(anchors) and len(rows):
        rows = rows.sort_by("id")
        ids = rows["id"].to_numpy()
        labels = rows["label"].to_numpy()
        all_scores = _inner_products(
            _quantize(anchors["vector"], scale), _quantize(rows["vector"], scale)
        )
        for anchor, scores in zip(
            anchors.drop_columns("vector").to_pylist(), all_scores
        ):
            indices = selector(anchor, scores, ids, labels)
            selected_pairs.append(
                np.stack(
                    [
                        np.full(len(indices), anchor["anchor_id"]),
                        scores[indices],
                        ids[indices],
                    ]
                )
            )
    return pa.table(list(np.hstack(selected_pairs)), ["anchor_id", "score", "id"])


def _quantize(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Scale and floor the vectors into a float64 matrix with one zero-padded row per vector."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.floor(matrix * scale)


def _inner_products(anchors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each anchor's exact scores. Falls back to Python ints if a partial sum could reach 2**53 and lose precision."""
    dim = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :dim], rows[:, :dim]
    if (
        int(np.abs(anchors).max(initial=0)) * int(np.abs(rows).max(initial=0)) * dim
        >= 1 << 53
    ):
        anchors, rows = (np.frompyfunc(int, 1, 1)(matrix) for matrix in (anchors, rows))
    chunk_size = max(_SCORES_PER_CHUNK // len(rows), 1)
    for start in range(0, len(anchors), chunk_size):
        yield from (anchors[start : start + chunk_size] @ rows.T).clip(
            -_INT64_MAX, _INT64_MAX
        ).astype(np.int64)


def _select_positive_candidates(
    config: MiningConfig,
    anchor: dict,
    scores: np.ndarray,
    ids: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    return _top_k_indices(
        scores,
        (labels == anchor["label"]) & (ids != anchor["anchor_id"]),
        config.n_positives,
    )


def _select_negative_candidates(
    config: MiningConfig,
    anchor: dict,
    scores: np.ndarray,
    ids: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    label_differs = labels != anchor["label"]
    windows = map(config.window, anchor["positive_scores"])
    indices = [
        _top_k_indices(
            scores,
            label_differs & (low <= scores) & (scores <= high),
            config.n_negatives,
        )
        for low, high in windows
    ]
    return np.unique(np.concatenate(indices))


def _top_k_indices(scores: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest eligible scores, breaking ties by lower index."""
    indices = np.flatnonzero(eligible)
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]
