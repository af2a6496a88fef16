import hashlib
import random
import struct

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from batchgate.llm import bpe, queries
from batchgate.llm.files import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    make_docs_df,
)
from tests.support import rows, table

TOKENIZER_PATH = get_tokenizer_path(queries.BYTE_TOKENIZER)


def pack(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER_PATH)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.ByteBPE.from_file(TOKENIZER_PATH)


def test_encode_matches_reference_tokenizer_and_round_trips(spark, library, tokenizer):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0 ᠎  　",
        *"aab'slt1é©Ã中😀.-",
        "<|endoftext|>",
        "the",
        "  ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(3000)),
        "ab" * 50_000,
    ]
    actual = bpe.decode(
        bpe.encode(documents(spark, texts), tokenizer), tokenizer
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            pack(ids),
            len(ids),
            row.text or "",
        )


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, library, tokenizer
):
    rng = random.Random(1)
    id_sequences = [
        [],
        [50256, 99_999],
        *([rng.randrange(300) for _ in range(12)] for _ in range(300)),
    ]
    encoded_df = table(
        spark,
        "n int, token_ids binary",
        [*enumerate(map(pack, id_sequences)), (len(id_sequences), None)],
    )
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in [*id_sequences, []]
    ]
    assert rows(bpe.decode(encoded_df, tokenizer), "n", "decoded") == list(
        enumerate(expected)
    )


def test_query_reports_digests(spark, library, odd_corpus):
    expected = []
    for doc in pq.read_table(f"{odd_corpus}/documents.parquet").to_pylist():
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack(ids), (doc["text"] or "").encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert rows(queries.bpe_round_trip(spark, odd_corpus)) == sorted(expected)


def test_handles_duplicate_rows_and_conflicting_column_names(spark, tokenizer):
    docs = with_conflicting_columns(
        make_docs_df(spark, [(1, "hi"), (1, "hi"), (None, "hi")]), "n_tokens", "decoded"
    )
    assert (
        rows(bpe.round_trip(docs, tokenizer), "n_tokens", "decoded", "words")
        == [(1, "hi", "mine")] * 3
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBPE.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
