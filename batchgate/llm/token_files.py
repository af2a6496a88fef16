"""Read and write token ids as compressed binary training shards, in document order.

All shards in a folder share one Huffman code, built from the global token frequencies. Shard layout::

    codes        concatenated Huffman-encoded token ids of all documents, most significant bit first
    checkpoints  uint64 starting bit offset of each block, followed by the end offset of the codes
    documents    int64 document id, uint8 flag for a non-null id, int64 token count
    lengths      uint8 code length for each token id
    footer       magic, then uint64 code size in bytes, tokens per block, block count, document count, vocabulary size

Numbers are little-endian. Blocks decode independently, which allows random access to any document.
``manifest.json`` is written last and lists each shard with the global offset of its first token.
"""

from __future__ import annotations

import itertools
import json
import math
import os
import struct
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm import arrays
from batchgate.llm.bpe import ID_TYPE
from batchgate.llm.files import create_folder, open_file, publish_file, qualify_path
from batchgate.llm.frames import (
    Batches,
    Columns,
    column,
    map_partitions,
    iter_rows,
    scratch_tables,
    utf8_bytes,
)
from batchgate.llm.huffman import HuffmanCode, compute_code_lengths

MANIFEST = "manifest.json"
_MAGIC = b"HUFTOK01"
_FOOTER_FORMAT = "<8s5Q"
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_BLOCKS_PER_WRITE = 256
_TOKENS_PER_READ = 1 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    *,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
    max_code_bits: int = 20,
    block_tokens: int = 512,
    shard_tokens: int = 1 << 24,
) -> None:
    """Write the token ids of all rows to a new or empty folder, sorted by ascending document id.

    Null document ids sort first. Rows with duplicate ids are all written, ordered by their tokens.
    A null ``ids_col`` value is treated as empty. An empty DataFrame produces a manifest with no shards.
    Only one count per token id and one row per shard are collected to the driver. A long document spans
    multiple blocks of a single shard. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = qualify_path(docs.sparkSession, folder)
    create_folder(folder)
    with scratch_tables(spark, "tokens") as checkpoint:
        tokens_df = checkpoint(
            docs.select(
                column(id_col).cast("long").alias("doc_id"),
                utf8_bytes(ids_col).alias("ids"),
            )
        )
        partial_counts = map_partitions(
            tokens_df.select("ids"), _count_ids, "id long, n long"
        )
        totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
        counts = np.bincount(totals["id"].to_numpy(), totals["n"].to_numpy()).astype(
            np.int64
        )
        code_lengths = compute_code_lengths(counts, max_code_bits)
        n_shards = max(
            math.ceil(counts.sum() / shard_tokens),
            spark.sparkContext.defaultParallelism,
        )
        min_dtype = np.min_scalar_type(max(len(code_lengths) - 1, 0))
        downcast_df = map_partitions(
            tokens_df,
            partial(_downcast_token_ids, min_dtype),
            "doc_id long, ids binary",
        )
        sorted_df = downcast_df.repartitionByRange(
            n_shards, "doc_id"
        ).sortWithinPartitions("doc_id", "ids")
        write_partition = partial(
            _write_shard, folder, code_lengths, block_tokens, min_dtype
        )
        shards = sorted(
            map_partitions(
                sorted_df, write_partition, "name string, n_tokens long"
            ).collect()
        )
    start_offsets = itertools.accumulate(
        (shard.n_tokens for shard in shards), initial=0
    )
    manifest_entries = [
        {**shard.asDict(), "start": start}
        for shard, start in zip(shards, start_offsets)
    ]
    with publish_file(folder, MANIFEST) as stream:
        stream.write(json.dumps({"shards": manifest_entries}, indent=1).encode())


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset) and ``token_ids`` for every document in a folder."""
    folder = qualify_path(spark, folder)
    with open_file(f"{folder}/{MANIFEST}") as stream:
        manifest_entries = json.load(stream)["shards"]
    schema = pa.schema({"name": pa.string(), "start": pa.int64()})
    shards_df = spark.createDataFrame(
        pa.Table.from_pylist(manifest_entries, schema)
    ).repartition(max(len(manifest_entries), 1))
    return map_partitions(
        shards_df,
        partial(_read_shards, folder),
        "doc_id long, start long, token_ids binary",
    )


class ShardReader:
    """Random-access reader for the token ids in an open shard."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        stream.seek(-struct.calcsize(_FOOTER_FORMAT), os.SEEK_END)
        magic, code_bytes, self._block_tokens, n_blocks, n_documents, vocab_size = (
            struct.unpack(_FOOTER_FORMAT, stream.read())
        )
        if magic != _MAGIC:
            raise ValueError("Not a token shard, or an incomplete one")
        stream.seek(code_bytes)
        self._checkpoints = np.frombuffer(stream.read(8 * (n_blocks + 1)), "<i8")
        self.documents = np.frombuffer(
            stream.read(_DOCUMENT_DTYPE.itemsize * n_documents), _DOCUMENT_DTYPE
        )
        self._code = HuffmanCode(np.frombuffer(stream.read(vocab_size), np.uint8))

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, decoding only the blocks that contain them."""
        if start == end:
            return np.zeros(0, ID_TYPE)
        first_block = start // self._block_tokens
        bit_offsets = self._checkpoints[
            first_block : math.ceil(end / self._block_tokens) + 1
        ]
        first_byte = int(bit_offsets[0]) // 8
        self._stream.seek(first_byte)
        data = self._stream.read((int(bit_offsets[-1]) + 7) // 8 - first_byte)
        ids = self._code.decode(
            data, bit_offsets[:-1] - 8 * first_byte, self._block_tokens
        )
        return ids[start - first_block * self._block_tokens :][: end - start].astype(
            ID_TYPE, copy=False
        )


def _unpack_token_ids(
    batch: pa.RecordBatch, id_type: np.dtype = ID_TYPE
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten(batch["ids"])
    if (offsets % id_type.itemsize).any():
        raise ValueError(f"Token ids must have {id_type.itemsize} bytes each")
    return data.view(id_type), offsets // id_type.itemsize


def _downcast_token_ids(id_type: np.dtype, batches: Batches) -> Iterator[Columns]:
    """Downcast token ids to ``id_type``, the smallest dtype that fits the vocabulary, to reduce shuffle size."""
    for batch in batches:
        ids, offsets = _unpack_token_ids(batch)
        yield batch["doc_id"], arrays.binary_array(ids.astype(id_type), offsets)


def _count_ids(batches: Batches) -> Iterator[Columns]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        ids, _ = _unpack_token_ids(batch)
        for start in range(0, len(ids), _TOKENS_PER_READ):
            updated_counts = np.bincount(
                ids[start : start + _TOKENS_PER_READ], minlength=len(counts)
            )
            updated_counts[: len(counts)] += counts
            counts = updated_counts
    observed_ids = np.flatnonzero(counts)
    yield observed_ids, counts[observed_ids]


def _write_shard(
    folder: str,
    code_lengths: np.ndarray,
    block_tokens: int,
    id_type: np.dtype,
    batches: Batches,
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    filename = f"part-{TaskContext.get().partitionId():08d}.tokens"
    codec = HuffmanCode(code_lengths)
    documents, checkpoints, code_bytes = [], [], 0

    def iter_aligned_chunks() -> Iterator[np.ndarray]:
        """Yield token ids in block-aligned chunks, followed by the remaining partial block."""
        buffer = np.zeros(0, id_type)
        chunk_size = block_tokens * _BLOCKS_PER_WRITE
        for batch in itertools.chain([first_batch], batches):
            ids, offsets = _unpack_token_ids(batch, id_type)
            has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            columns = [
                batch["doc_id"].fill_null(0).to_numpy(),
                has_id,
                np.diff(offsets),
            ]
            documents.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))
            for start in range(0, len(ids), chunk_size):
                buffer = np.concatenate([buffer, ids[start : start + chunk_size]])
                full_blocks, buffer = np.split(
                    buffer, [len(buffer) // block_tokens * block_tokens]
                )
                yield full_blocks
        yield buffer

    with publish_file(folder, filename) as stream:
        for ids in filter(len, iter_aligned_chunks()):
            data, block_starts = codec.encode(ids, block_tokens)
            checkpoints.append(block_starts + 8 * code_bytes)
            code_bytes += stream.write(data)
        doc_index = np.concatenate(documents)
        bit_offsets = np.concatenate([*checkpoints, [8 * code_bytes]]).astype("<i8")
        footer = struct.pack(
            _FOOTER_FORMAT,
            _MAGIC,
            code_bytes,
            block_tokens,
            len(bit_offsets) - 1,
            len(doc_index),
            len(code_lengths),
        )
        stream.write(
            bit_offsets.tobytes()
            + doc_index.tobytes()
            + code_lengths.tobytes()
            + footer
        )
    yield [filename], [int(doc_index["n_tokens"].sum())]


def _read_shards(folder: str, batches: Batches) -> Iterator[Columns]:
    for entry in iter_rows(batches):
        with open_file(f"{folder}/{entry['name']}") as stream:
            reader = ShardReader(stream)
            offsets = arrays.lengths_to_offsets(reader.documents["n_tokens"])
            for row_slice in arrays.iter_row_slices(offsets, _TOKENS_PER_READ):
                documents, bounds = (
                    reader.documents[row_slice],
                    offsets[row_slice.start : row_slice.stop + 1],
                )
                yield (
                    pa.array(documents["id"].copy(), mask=~documents["has_id"]),
                    bounds[:-1] + entry["start"],
                    arrays.binary_array(
                        reader.tokens(int(bounds[0]), int(bounds[-1])),
                        bounds - bounds[0],
                    ),
                )
