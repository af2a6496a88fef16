import random

import numpy as np
import pytest

from batchgate.llm.decontamination import WuManber, decontaminate, find_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    documents,
    with_conflicting_columns,
    make_docs_df,
)
from tests.support import get_physical_plan, rows, table

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(text, items, ngram_size):
    words = alphanumeric_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = alphanumeric_words(item)
        length = min(ngram_size, len(item))
        ngrams = (
            {tuple(item[i : i + length]) for i in range(len(item) - length + 1)}
            if item
            else ()
        )
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.update([] if item_id is None else [str(item_id)])
    return len(words), sorted(hit_positions), sorted(matched_ids), bool(hit_positions)


@pytest.mark.parametrize("length", [1, 2, 3, 10])
def test_search_finds_every_occurrence(length):
    rng = np.random.default_rng(length)
    symbols = rng.integers(0, 4, 5000)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, length)
    patterns = np.unique(windows[rng.integers(0, len(windows), 30)], axis=0)
    expected = np.argwhere((windows[:, None] == patterns).all(2)).tolist()
    assert sorted(map(list, zip(*WuManber(patterns).search(symbols)))) == expected


@pytest.mark.parametrize("shard_bytes", [300, 1 << 20])
def test_find_leaks_matches_brute_force(spark, shard_bytes):
    rng = random.Random(0)

    def make_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é", "7", "c"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(n_words)
        )

    items = [
        *enumerate(make_text(n) for n in (3, 4, 5, 6, 9, 30, 30, 30, 30, 30, 30)),
        (11, None),
        (12, "!"),
        (None, "x"),
    ]
    items += [items[5], (100, items[6][1])]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(rng.randint(1, 80)) for _ in range(80)),
        make_text(20_000),
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        table(spark, ITEMS_SCHEMA, items),
        window_words=5,
        shard_bytes=shard_bytes,
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 5))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        rows(leaks_df, "doc_id", "n_words", "hit_words", "item_ids", "contaminated")
        == expected
    )
    assert (
        not leaks_df.inputFiles()
        and get_physical_plan(leaks_df).count("ArrowEvalPython") == 1
    )


def test_preserves_uncontaminated_rows(spark):
    records = [
        (1, "the answer is 42"),
        (2, "the answer"),
        (2, "the answer"),
        (None, "is 42"),
        (3, None),
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, records), "contaminated", "n_words"
    )
    clean_df = decontaminate(
        docs, table(spark, ITEMS_SCHEMA, [(1, "The answer: is 42")])
    )
    assert clean_df.columns == docs.columns and rows(clean_df) == rows(
        docs.filter("NOT doc_id <=> 1")
    )
    assert decontaminate(docs, table(spark, ITEMS_SCHEMA, [])).count() == len(records)
