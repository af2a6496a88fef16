"""Tokenize text with any tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import json
import struct
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit
from tokenizers import Tokenizer

from batchgate.llm import arrays
from batchgate.llm.bpe import ID_TYPE, byte_alphabet
from batchgate.llm.bpe_merges import MergeTable
from batchgate.llm.files import open_file
from batchgate.llm.frames import (
    Columns,
    apply_arrow_udf,
    utf8_bytes,
    with_struct_fields,
)

# Printable ASCII and Latin letters up to U+023F, which all regex engines handle identically.
_PLAIN_WORD = r"\A(?:[!-~]|[\xC3-\xC8][\x80-\xBF])+\z"


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int | None = None,
    by_word: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``token_ids`` column of little-endian 32-bit integers, using a ``tokenizers`` JSON file.

    Texts are neither truncated nor padded, and no special tokens are added except ``end_id``. Null text is
    treated as empty. ``by_word`` caches the encoding of each distinct word, which is many times faster but
    is only valid for tokenizers that discard whitespace and tokenize each word independently.
    """
    with open_file(tokenizer_path) as stream:
        encoder = _LibraryEncoder(stream.read().decode(), by_word)
    tokenized_df = with_struct_fields(
        docs, apply_arrow_udf(encoder.encode, "token_ids binary", utf8_bytes(text_col))
    )
    if end_id is None:
        return tokenized_df
    return tokenized_df.withColumn(
        "token_ids", concat("token_ids", lit(struct.pack("<I", end_id)))
    )


class _LibraryEncoder:
    def __init__(self, tokenizer_json: str, by_word: bool):
        self._definition = tokenizer_json
        self._by_word = by_word

    def encode(self, texts: pa.Array) -> Columns:
        if self._by_word:
            return (self._words.replace(arrays.split_words(texts, arrays.NOT_SPACE)),)
        return (list(map(self._encode_one, arrays.as_bytes(texts))),)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> arrays.PieceCache:
        return arrays.PieceCache(self._encode_words)

    @cached_property
    def _bulk(self) -> _PlainWordEncoder | None:
        config = json.loads(self._definition)
        return (
            _PlainWordEncoder(config, self._tokenizer)
            if _PlainWordEncoder.suits(config)
            else None
        )

    def _encode_one(self, text: bytes) -> bytes:
        ids = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        is_plain = (
            self._bulk.accepts(words) if self._bulk else np.zeros(len(words), bool)
        )
        words, encoded = np.array(words, object), np.empty(len(words), object)
        if is_plain.any():
            encoded[is_plain] = self._bulk.encode(words[is_plain])
        encoded[~is_plain] = np.array(
            list(map(self._encode_one, words[~is_plain])), object
        )
        return encoded.tolist()


class _PlainWordEncoder:
    """Vectorized BPE encoder for words matching ``_PLAIN_WORD``, at a quarter of the cost of per-word library calls."""

    def __init__(self, config: dict, tokenizer: Tokenizer):
        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._merges = MergeTable(
            np.array(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
            ).reshape(-1, 3)
        )
        self._byte_ids = np.array(
            [[vocab[byte + end] for byte in byte_alphabet()] for end in ("", suffix)],
            np.int32,
        )
        self._pieces = regex.compile(
            config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "| "
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._added = [token["content"] for token in config["added_tokens"]]

    @staticmethod
    def suits(config: dict) -> bool:
        """Return whether the tokenizer is a supported byte-level BPE with regex splitting and an end-of-word suffix."""
        model = config["model"]
        steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        return (
            (model["type"], [step["type"] for step in steps])
            == ("BPE", ["Split", "ByteLevel"])
            and (steps[0]["behavior"], steps[0]["invert"], list(steps[0]["pattern"]))
            == ("Removed", True, ["Regex"])
            and not (steps[1]["use_regex"] or steps[1]["add_prefix_space"])
            and not any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            and not any(token["normalized"] for token in config["added_tokens"])
            and bool(suffix := model["end_of_word_suffix"])
            and all(
                byte + end in model["vocab"]
                for byte in byte_alphabet()
                for end in ("", suffix)
            )
        )

    def accepts(self, words: list[bytes]) -> np.ndarray:
        texts = pa.array(words, pa.large_binary())
        is_plain = pc.match_substring_regex(texts, _PLAIN_WORD)
        for token in self._added:
            is_plain = pc.and_not(is_plain, pc.match_substring(texts, token))
        return np.asarray(is_plain)

    def encode(self, words: np.ndarray) -> np.ndarray:
        pieces = self._pieces.findall(
            f" {self._normalize(b' '.join(words).decode())} ", concurrent=False
        )
        data, offsets = arrays.flatten(
            pa.array(pieces, pa.large_string()).cast(pa.large_binary())
        )
        symbols = self._byte_ids[0, data]
        last_byte_indices = offsets[1:] - 1
        symbols[last_byte_indices] = self._byte_ids[1, data[last_byte_indices]]
        ids, token_starts = self._merges.apply(symbols, offsets)
        is_space = data[token_starts] == ord(" ")
        word_offsets = np.flatnonzero(is_space) - np.arange(len(words) + 1)
        return arrays.as_bytes(
            arrays.binary_array(ids[~is_space].astype(ID_TYPE), word_offsets)
        )
