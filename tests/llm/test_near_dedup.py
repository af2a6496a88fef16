import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from batchgate.llm import near_dedup
from batchgate.llm.components import connected_components
from batchgate.llm.frames import scratch_tables
from batchgate.llm.near_dedup import MinHash, drop_near_duplicates, near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    generate_random_text,
    spaced_words,
    with_conflicting_columns,
    make_docs_df,
)
from tests.support import rows, table


def find_component_roots(n_nodes, edges):
    roots = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return roots


def brute_force_near_dedup(texts, shingle_size, threshold_percent):
    shingles = []
    for words in (spaced_words(lower(text)) for text in texts):
        shingles.append(
            {
                tuple(words[n : n + shingle_size])
                for n in range(max(len(words) - shingle_size, 0) + 1)
            }
            if words
            else set()
        )
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    return [
        (n, len(shingles[n]), root, n == root)
        for n, root in enumerate(find_component_roots(len(texts), edges))
    ]


def replace_random_words(rng, text, n_changes):
    words = text.split()
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = generate_random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize(
    "size, percent, leaders, tile",
    [(2, 80, 3, 1 << 19), (5, 80, 0, 1024), (1, 55, 1, 4096)],
)
def test_matches_brute_force(spark, monkeypatch, size, percent, leaders, tile):
    monkeypatch.setattr(near_dedup, "_LEADERS_TRIED", leaders)
    rng = random.Random(size)
    base_texts = [generate_random_text(rng, n) for n in (12, 60, 60, 100, 700)]
    texts = [
        replace_random_words(rng, base, rng.randint(0, len(base.split()) // (3 * size)))
        for base in base_texts
        for _ in range(25)
    ]
    chain = itertools.accumulate(
        range(20),
        lambda text, _: replace_random_words(rng, text, 2),
        initial=generate_random_text(rng, 100),
    )
    texts += [
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "x  y",
        "X\ty",
        "x y x y",
        "Ü",
        "ü",
        *base_texts[:1] * 30,
    ]
    rng.shuffle(texts)
    result_df = near_duplicates(
        documents(spark, texts), MinHash(size, percent), tile_shingles=tile
    )
    assert rows(result_df) == brute_force_near_dedup(texts, size, percent)


def test_pairs_at_threshold_share_lsh_band_and_pass_sketch_filter():
    minhash, rng = MinHash(1, 80), random.Random(0)
    word_lists = [[f"{rng.random()}" for _ in range(100)] for _ in range(1500)]
    texts = pa.array(
        [
            " ".join(part).encode()
            for words in word_lists
            for part in (words[:90], words[10:])
        ]
    )
    _, _, bands, sketches = minhash.signatures(texts)
    bands, sketches = (
        list_array.flatten().to_numpy().reshape(len(word_lists), 2, -1)
        for list_array in (bands, sketches)
    )
    hamming_distances = np.unpackbits(
        (sketches[:, 0] ^ sketches[:, 1]).view(np.uint8), axis=1
    ).sum(1)
    assert (bands[:, 0] == bands[:, 1]).any(
        1
    ).all() and hamming_distances.max() <= minhash.max_flips
    estimated_mismatches = (
        -near_dedup.SKETCH_BITS
        / 4
        * np.log(1 - 2 * hamming_distances / near_dedup.SKETCH_BITS)
    )
    jaccard_estimates = 1 - estimated_mismatches / np.prod(minhash.banding)
    assert (
        abs(jaccard_estimates.mean() - 0.8) < 0.005 and jaccard_estimates.std() < 0.03
    )


def test_connected_components_of_path_and_star_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((299, n) for n in range(200, 260)),
        (270, 270),
        (280, 281),
        (281, 280),
    ]
    with scratch_tables(spark, "test") as store:
        actual = rows(
            connected_components(table(spark, "a long, b long", edges), store)
        )
    assert actual == [
        (node, root)
        for node, root in enumerate(find_component_roots(300, edges))
        if node != root
    ]


def test_handles_edge_case_ids_long_texts_and_conflicting_columns(spark):
    rng = random.Random(1)
    a = generate_random_text(rng, 50)
    b = generate_random_text(rng, 50)
    long_text = generate_random_text(rng, 50_000)
    pairs = [
        (1, a),
        (1, a),
        (None, a),
        (2, a),
        (2, b),
        (3, b),
        (4, long_text),
        (5, long_text + " more"),
        (6, None),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(
            make_docs_df(spark, pairs), "kept", "root", "_rank", "_kept_id"
        )
    )
    assert rows(deduped_df, "doc_id", "kept", "_rank") == [
        (n, "mine", "mine") for n in (1, 4, 6, None)
    ]
