import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from batchgate.llm.hard_negatives import (
    MiningConfig,
    mine_hard_negatives,
    pack_key,
    stream_negatives,
)
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import rows, table

SCHEMA = "vec_id long, embedding array<double>, label int"
MAX_LONG = 2**63 - 1


def brute_force_triplets(
    vectors: list[tuple], anchor_stride: int, config: MiningConfig
) -> list[tuple]:
    valid_rows = [
        (vec_id, label, vector)
        for vec_id, vector, label in vectors
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triplets = []
    for anchor_id in {row[0] for row in valid_rows if row[0] % anchor_stride == 0}:
        _, anchor_label, anchor_vector = min(
            row for row in valid_rows if row[0] == anchor_id
        )
        ranked = []
        for vec_id, label, vector in valid_rows:
            score = sum(
                math.floor(config.scale * x) * math.floor(config.scale * y)
                for x, y in zip(anchor_vector, vector)
            )
            ranked.append((max(-MAX_LONG, min(score, MAX_LONG)), vec_id, label))
        ranked.sort(key=lambda row: (-row[0], row[1]))
        positives = [
            row for row in ranked if row[2] == anchor_label and row[1] != anchor_id
        ][: config.n_positives]
        for positive_score, positive_id, _ in positives:
            low, high = (
                config.min_percent * positive_score,
                config.max_percent * positive_score,
            )
            negatives = [
                row
                for row in ranked
                if row[2] != anchor_label and low <= 100 * row[0] <= high
            ][: config.n_negatives]
            triplets += [
                (anchor_id, positive_id, rank, row[1], positive_score, row[0])
                for rank, row in enumerate(negatives, 1)
            ]
    return sorted(triplets)


def mine_sorted_triplets(
    spark,
    vectors: list[tuple],
    anchor_stride: int,
    config: MiningConfig = MiningConfig(),
    **options
) -> list[tuple]:
    input_df = with_conflicting_columns(
        table(spark, SCHEMA, vectors), "id", "vector", "score", "is_anchor"
    )
    return sorted(
        rows(
            mine_hard_negatives(
                input_df.repartition(3),
                col("vec_id") % anchor_stride == 0,
                config,
                **options
            )
        )
    )


def test_sample_embeddings_match_brute_force(spark):
    vectors = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_sample_rows("embeddings")
    ]
    assert (
        mine_sorted_triplets(spark, vectors, 50)
        == brute_force_triplets(vectors, 50, MiningConfig())
        != []
    )


@pytest.mark.parametrize("block_values", [40, 1 << 20], ids=["many tiles", "one tile"])
def test_ties_and_edge_cases_match_brute_force(spark, block_values):
    rng = random.Random(0)
    config = MiningConfig(n_positives=3, n_negatives=4)
    vectors = [
        (n, rng.choices([-0.5, -0.001, 0, 0.25, 0.5], k=3), rng.randrange(3))
        for n in range(-40, 100)
    ]
    edge_cases = [
        None,
        [],
        [0.5],
        [0.5] * 4,
        [0, 0, 0],
        [None, 1, 1],
        [math.nan, 1, 1],
        [1, math.inf, 1],
        [1e30, 1e30, 0],
    ]
    vectors += [
        (200 + 5 * n, vector, 1)
        for n, vector in enumerate([*edge_cases, [2.0**44 + 1, 0.3, -0.7]])
    ]
    vectors += [
        (None, [1, 1, 1], 0),
        (300, [1, 1, 1], None),
        (305, [1, 1, 1], 77),
        (0, [1, 1, 1], 2),
        *vectors[:20],
    ]
    assert mine_sorted_triplets(
        spark, vectors, 5, config, block_values=block_values
    ) == brute_force_triplets(vectors, 5, config)


@pytest.mark.parametrize(
    "vectors", [[], [(1, [1.0], 0), (2, [0.5], 1)]], ids=["no rows", "no anchors"]
)
def test_returns_no_triplets_without_anchors(spark, vectors):
    assert mine_sorted_triplets(spark, vectors, 5) == []


def test_score_windows_are_inclusive_and_capped_at_n_negatives():
    scores = {1: 91, 2: 90, 3: 45, 4: 45, 5: 30, 6: 15, 7: 14}
    keys = [pack_key(0, 100, 8, False), pack_key(0, 50, 9, False)]
    keys += [pack_key(0, score, row_id, True) for row_id, score in scores.items()]
    emitted = stream_negatives(
        MiningConfig(n_negatives=3), sorted([*keys, pack_key(1, 40, 2, True)])
    )
    assert sorted(row[1:4] for row in emitted) == [
        (8, 1, 2),
        (8, 2, 3),
        (8, 3, 4),
        (9, 1, 3),
        (9, 2, 4),
        (9, 3, 5),
    ]
    assert [
        row[3] for row in stream_negatives(MiningConfig(), sorted(keys)) if row[1] == 9
    ] == [3, 4, 5, 6]


def test_streams_negatives_without_buffering_anchor_group():
    def generate_infinite_keys():
        yield pack_key(0, 10, 1, False)
        while True:
            yield pack_key(0, 5, 2, True)

    assert next(stream_negatives(MiningConfig(), generate_infinite_keys())) == (
        0,
        1,
        1,
        2,
        10,
        5,
    )


@given(
    st.lists(
        st.tuples(
            *[st.integers(-MAX_LONG, MAX_LONG) | st.integers(-1, 1)] * 3, st.booleans()
        )
    )
)
def test_keys_sort_by_anchor_descending_score_and_id(pairs):
    assert sorted(pairs, key=lambda pair: pack_key(*pair)) == sorted(
        pairs, key=lambda p: (p[0], -p[1], p[3], p[2])
    )


def test_rejects_max_percent_above_100():
    with pytest.raises(ValueError, match="Percentages"):
        MiningConfig(max_percent=110)
