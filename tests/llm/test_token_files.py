import heapq
import itertools
import json
import random
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from batchgate.llm import queries, token_files
from batchgate.llm.files import get_tokenizer_path
from batchgate.llm.huffman import HuffmanCode, compute_code_lengths
from batchgate.llm.tokenizing import tokenize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import rows, table

ENCODED_SCHEMA = "doc_id long, token_ids binary"


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_code_lengths_match_huffman_cost_under_loose_limit():
    counts = np.random.default_rng(0).zipf(1.7, 300).clip(max=5000)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert compute_code_lengths(counts, 25) @ counts == cost


def test_code_lengths_are_optimal_under_tight_limit():
    counts = np.array([1, 1, 2, 4, 8, 16, 100])
    valid_lengths = (
        n
        for n in itertools.product(range(1, 5), repeat=7)
        if sum(0.5**bits for bits in n) <= 1
    )
    lengths = compute_code_lengths(counts, 4)
    assert lengths.max() == 4 and lengths @ counts == min(
        counts @ n for n in valid_lengths
    )
    with pytest.raises(ValueError):
        compute_code_lengths(counts, 2)


@pytest.mark.parametrize("n_ids, max_bits", [(1, 20), (2, 1), (3000, 12), (3000, 25)])
def test_blocks_decode_independently(n_ids, max_bits):
    ids = np.random.default_rng(1).zipf(1.3, 20_011) % n_ids
    code = HuffmanCode(compute_code_lengths(np.bincount(ids), max_bits))
    data, checkpoints = code.encode(ids, 100)
    assert (code.decode(data, checkpoints, 100)[: len(ids)] == ids).all()
    assert (code.decode(data, checkpoints[7:8], 100) == ids[700:800]).all()


def test_round_trip_with_edge_case_rows(spark, tmp_path):
    rng = np.random.default_rng(2)
    input_rows = [
        (n, pack_token_ids(rng.zipf(1.5, rng.integers(0, 90)) % 70_000))
        for n in range(-3, 200)
    ]
    input_rows += [
        (None, pack_token_ids([5])),
        (7, pack_token_ids([1, 2])),
        (7, pack_token_ids([1, 2])),
        (300, None),
        (301, pack_token_ids([9] * 1_200_000)),
    ]
    docs_df = with_conflicting_columns(
        table(spark, ENCODED_SCHEMA, input_rows), "ids", "start"
    ).repartition(3)
    token_files.write_tokens(docs_df, str(tmp_path), block_tokens=64)
    sorted_rows = sorted(
        ((n, ids or b"") for n, ids in input_rows),
        key=lambda row: (row[0] is not None, *row),
    )
    starts = itertools.accumulate((len(ids) // 4 for _, ids in sorted_rows), initial=0)
    expected = [(n, start, ids) for (n, ids), start in zip(sorted_rows, starts)]
    assert Counter(rows(token_files.read_tokens(spark, str(tmp_path)))) == Counter(
        expected
    )

    shards = json.loads((tmp_path / token_files.MANIFEST).read_text())["shards"]
    with open(tmp_path / shards[1]["name"], "rb") as stream:
        expected_ids = np.frombuffer(b"".join(ids for _, ids in sorted_rows), "<u4")[
            shards[1]["start"] :
        ]
        assert (
            token_files.ShardReader(stream).tokens(70, 200) == expected_ids[70:200]
        ).all()
    with pytest.raises(FileExistsError):
        token_files.write_tokens(docs_df, str(tmp_path))


@pytest.mark.parametrize(
    "name, by_word", [(queries.WORD_TOKENIZER, True), (queries.BYTE_TOKENIZER, False)]
)
def test_token_ids_match_reference_tokenizer(spark, name, by_word):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(0)
    fragments = [
        *"  \n\xa0\x1c\x00aAbs't12.,éÉİ×ǅ́Σ中",
        "<|endoftext|>",
        "'ll",
        "the",
        "ing",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(2000)),
    ]
    encoded_df = tokenize(
        documents(spark, texts), get_tokenizer_path(name), by_word=by_word
    )
    expected = [
        pack_token_ids(tokenizer.encode(text or "", add_special_tokens=False).ids)
        for text in texts
    ]
    assert rows(encoded_df, "doc_id", "token_ids") == list(enumerate(expected))


def test_query_reports_offsets_and_checksums(spark, odd_corpus):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    start = 0
    for doc in (
        pq.read_table(f"{odd_corpus}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc["doc_id"], start, len(ids), zlib.crc32(pack_token_ids(ids)))
        )
        start += len(ids)
    assert rows(queries.token_file_index(spark, odd_corpus)) == expected
