"""Byte-level BPE encoding and decoding, split at forced boundaries.

A forced boundary lies between two bytes that are never adjacent in any vocabulary token, so no merge
can cross it. Text is split at these boundaries, each fragment is merged independently, and the results
are concatenated. The fragments are short, so thousands can be merged in one vectorized batch.

Token ids are stored as one binary value per text: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from batchgate.llm import arrays
from batchgate.llm.bpe_merges import MergeTable
from batchgate.llm.files import open_file
from batchgate.llm.frames import (
    Columns,
    apply_arrow_udf,
    utf8_bytes,
    with_struct_fields,
)

ID_TYPE = np.dtype("<u4")
# The final UTF-8 byte of every current or former Unicode whitespace character.
_MAY_END_SPACE = arrays.byte_class(
    rb"[\x09-\x0D\x1C-\x20\x80-\x8E\x9F\xA0\xA8\xA9\xAF]"
)
# A two-byte character whose lead byte is this value or higher is never whitespace.
_LOWEST_LETTER_LEAD = 0xC3
# The byte-level pre-tokenizer regex, adapted to text mapped to ASCII placeholders with \0 terminating each segment.
_WORD = re.compile(
    r"\0|'(?:[stmd]|re|ve|ll)| ?[a-z]+| ?0+| ?[.']+|[ \n]+(?![^ \n\0])|[ \n]+"
)
_LITERAL_IN_PATTERN = " 'stmdrevl"


def byte_alphabet() -> str:
    """Return the vocabulary character for each byte: itself if printable, otherwise one from U+0100 upward."""
    fallback_code_points = iter(range(0x100, 0x200))
    return "".join(
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(fallback_code_points)
        )
        for byte in range(256)
    )


@dataclass(frozen=True)
class ByteBPE:
    """A byte-level BPE tokenizer.

    spellings: the token bytes, indexed by token id.
    byte_ids: the token id of each single byte.
    merges: (left id, right id, merged id) rows, ordered by rank.
    added: the added tokens, which are matched verbatim, mapped to their ids.
    """

    spellings: list[bytes]
    byte_ids: np.ndarray
    merges: np.ndarray
    added: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> ByteBPE:
        """Load a ``tokenizers`` JSON file, ignoring its truncation and padding settings."""
        with open_file(path) as stream:
            config = json.load(stream)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        alphabet = byte_alphabet()
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (
                model["type"],
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
            )
            != ("BPE", "ByteLevel", True)
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(model.get(option) for option in unsupported_options)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in config["added_tokens"]
            )
            or any(
                re.search(r"\s", token["content"]) for token in config["added_tokens"]
            )
            or not set(alphabet) <= model["vocab"].keys()
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        to_latin1 = str.maketrans(alphabet, "".join(map(chr, range(256))))
        bytes_by_id = {
            i: token.translate(to_latin1).encode("latin-1")
            for token, i in vocab.items()
            if token not in added_tokens
        }
        bytes_by_id |= {i: token.encode() for token, i in added_tokens.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)],
            np.array([vocab[character] for character in alphabet], np.int32),
            np.array(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in pairs
                ],
                np.int32,
            ).reshape(-1, 3),
            added_tokens,
        )


def encode(docs: DataFrame, tokenizer: ByteBPE, *, text_col: str = "text") -> DataFrame:
    """Tokenize each row's text and add ``token_ids`` and ``n_tokens`` columns.

    Null text is treated as empty and yields no tokens. Special tokens in the text are recognized, but none
    are inserted. Invalid UTF-8 is replaced with U+FFFD. Duplicate rows get identical results. Texts and words
    are never truncated. Empty input gives empty output. Existing columns with the same names are overwritten.
    """
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            _BPECodec(tokenizer).encode,
            "token_ids binary, n_tokens long",
            utf8_bytes(text_col),
        ),
    )


def decode(
    docs: DataFrame, tokenizer: ByteBPE, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids, including special tokens, into a ``decoded`` column.

    Null is treated as an empty sequence. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            _BPECodec(tokenizer).decode, "decoded string", utf8_bytes(ids_col)
        ),
    )


def round_trip(
    docs: DataFrame, tokenizer: ByteBPE, *, text_col: str = "text"
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one UDF to avoid sending the ids to a second Python worker."""
    schema = "token_ids binary, n_tokens long, decoded string"
    return with_struct_fields(
        docs,
        apply_arrow_udf(_BPECodec(tokenizer).round_trip, schema, utf8_bytes(text_col)),
    )


class _BPECodec:
    """Per-task encoder and decoder. Lookup tables are built lazily inside the task."""

    def __init__(self, tokenizer: ByteBPE):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> Columns:
        ids = self._chunks.replace(self._cut_before_spaces(texts))
        return ids, np.diff(arrays.flatten(ids)[1]) // ID_TYPE.itemsize

    def decode(self, ids: pa.Array) -> Columns:
        data, offsets = arrays.flatten(ids)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError(f"Token ids must have {ID_TYPE.itemsize} bytes each")
        clipped_ids = np.minimum(data.view(ID_TYPE), len(self._spellings) - 1)
        texts = arrays.concat_by_codes(
            self._spellings, clipped_ids, offsets // ID_TYPE.itemsize
        )
        return ([text.decode(errors="replace") for text in arrays.as_bytes(texts)],)

    def round_trip(self, texts: pa.Array) -> Columns:
        ids, n_tokens = self.encode(texts)
        return ids, n_tokens, *self.decode(ids)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry for unknown ids."""
        return pa.array([*self._tokenizer.spellings, b""], pa.large_binary())

    @cached_property
    def _is_forced(self) -> np.ndarray:
        """Lookup table marking the byte pairs that are never adjacent in any token."""
        data, offsets = arrays.flatten(self._spellings)
        pair_starts = arrays.concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - 1, 0)
        )
        is_forced = np.ones((256, 256), bool)
        is_forced[data[pair_starts], data[pair_starts + 1]] = False
        return is_forced

    @cached_property
    def _merges(self) -> MergeTable:
        return MergeTable(self._tokenizer.merges)

    @cached_property
    def _chunks(self) -> arrays.PieceCache:
        return arrays.PieceCache(self._encode_chunks)

    @staticmethod
    def _cut_before_spaces(texts: pa.Array) -> arrays.SplitTexts:
        """Split a batch of texts into chunks where runs of whitespace begin.

        The pre-tokenizer regex never looks across these boundaries, so no token spans them.
        """
        data, offsets = arrays.flatten(texts)
        space_positions = np.flatnonzero((data == 0x20) | (data == 0x0A))
        prev_bytes = data.take(space_positions - 1, mode="clip")
        lead_bytes = data.take(space_positions - 2, mode="clip")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            space_positions[
                ~_MAY_END_SPACE[prev_bytes] | (lead_bytes >= _LOWEST_LETTER_LEAD)
            ]
        ] = True
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return arrays.SplitTexts.of(
            arrays.binary_array(data, chunk_offsets), chunk_offsets[:-1], offsets
        )

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Split chunks at added tokens, word boundaries and forced boundaries, then apply merges to each fragment."""
        added_tokens = self._tokenizer.added
        added_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
        )
        split_chunks = [
            added_pattern.split(chunk.decode(errors="replace")) for chunk in chunks
        ]
        segments = [segment for parts in split_chunks for segment in parts]
        data, offsets = arrays.flatten(
            pa.array(segments, pa.large_string()).cast(pa.large_binary())
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_forced[data[:-1], data[1:]]
        is_boundary[_find_word_starts(segments, data)] = is_boundary[offsets] = True

        chunk_offsets = arrays.lengths_to_offsets(
            np.fromiter(map(len, split_chunks), np.int64, len(split_chunks))
        )
        symbols = self._tokenizer.byte_ids[data]
        is_symbol = np.ones(len(data) + 1, bool)
        for i in np.flatnonzero(arrays.concat_ranges(0, np.diff(chunk_offsets)) % 2):
            symbols[offsets[i]], is_symbol[offsets[i] + 1 : offsets[i + 1]] = (
                added_tokens[segments[i]],
                False,
            )
        ids, starts = self._merges.apply(
            symbols[is_symbol[:-1]], np.flatnonzero(is_boundary[is_symbol])
        )
        id_offsets = np.flatnonzero(is_symbol)[starts].searchsorted(
            offsets[chunk_offsets]
        )
        return arrays.as_bytes(
            arrays.binary_array(ids.astype(ID_TYPE), id_offsets)
        ).tolist()


def _find_word_starts(segments: list[str], data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of pre-tokenizer regex matches in ``data``, the segments' concatenated UTF-8."""
    code_points = np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    placeholders = np.zeros(distinct_code_points.max(initial=0) + 1, np.uint8)
    placeholders[distinct_code_points] = [
        ord(_ascii_placeholder(chr(code_point))) for code_point in distinct_code_points
    ]
    segment_ends = np.fromiter(map(len, segments), np.int64, len(segments)).cumsum()
    ascii_text = np.insert(placeholders[code_points], segment_ends, 0)
    starts = arrays.lengths_to_offsets(
        np.fromiter(map(len, _WORD.findall(ascii_text.tobytes().decode())), np.int64)
    )[:-1]
    is_word_start = np.zeros(len(ascii_text), bool)
    is_word_start[starts] = True
    return np.flatnonzero(data & 0xC0 != 0x80)[is_word_start[ascii_text != 0]]


def _ascii_placeholder(character: str) -> str:
    """Return an ASCII character of the same class, probing ``tokenizers`` because classes vary by Unicode version."""
    if character in _LITERAL_IN_PATTERN:
        return character
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            candidate
            for candidate in "a0."
            if len(pre_tokenize(candidate + character)) == 1
        ),
        "\n",
    )
