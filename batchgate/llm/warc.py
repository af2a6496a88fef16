"""Write web pages to WARC archives and read archives in parallel splits.

A task that starts mid-file cannot distinguish a real record from a payload that looks like one. Each task
therefore only reports candidates: offsets where a record parses, along with the offset of its successor.
The real records are those reachable by following the successor chain from the start of the file.
Pointer jumping finds them in a logarithmic number of steps: first where each candidate's chain exits its split,
then where the real chain enters each split, and finally which candidates it visits there. Only those are read.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    raise_error,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)

from batchgate.llm import arrays, warc_records
from batchgate.llm.files import create_folder, open_file, publish_file, qualify_path
from batchgate.llm.frames import (
    SLICE_BYTES,
    Batches,
    Columns,
    CheckpointFn,
    column,
    checkpoint_table,
    map_partitions,
    iter_rows,
    scratch_tables,
    utf8_bytes,
)
from batchgate.llm.joins import prepare_for_skew_join, unbounded_side
from batchgate.llm.warc_records import (
    GZIP_MAGIC,
    PAGE_ID_FIELD,
    PLAIN_MAGIC,
    read_record_at,
)

_RECORDS_SCHEMA = "path string, offset long, record_type string, fields map<string, string>, payload binary"
_SPLITS_SCHEMA = "path string, length long, start long, offsets array<long>, successors array<long>, exits array<long>"
UNREADABLE = "unreadable"


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    gzip: bool = True,
) -> None:
    """Write one WARC record per row to a new or empty folder, followed by a ``_SUCCESS`` marker.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written
    as a response and the others as revisits of it. All other pages are responses, including those with a null
    id and those tied for the largest id. A null payload is written as empty and a null URL as ``about:blank``.
    Duplicate rows are all written. Each task writes one file, which is overwritten on retry. URLs and payloads
    have no length limit. An empty DataFrame produces no archives. Other columns are ignored.
    """
    folder = qualify_path(pages.sparkSession, folder)
    create_folder(folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = utf8_bytes(payload_col)
    hashed_pages = pages.select(
        column(id_col).cast("long").alias("page_id"),
        column(url_col).alias("url"),
        payload.alias("payload"),
        when(F.length(payload) >= min_revisit_bytes, unhex(sha2(payload, 256))).alias(
            "digest"
        ),
    )
    with scratch_tables(pages.sparkSession, "warc") as checkpoint:
        revisits = checkpoint(
            _find_revisits(
                checkpoint(
                    hashed_pages.drop("payload").dropna(subset=["page_id", "digest"])
                )
            )
        )
        captures = hashed_pages.join(
            unbounded_side(revisits), ["page_id", "digest"], "left"
        ).drop("digest")
        record_counts = map_partitions(
            captures, partial(_write_archive, folder, date, gzip), "n_records long"
        )
        record_counts.write.format("noop").mode("overwrite").save()
    with publish_file(folder, "_SUCCESS"):
        pass


def read_warc(
    spark: SparkSession, path: str, *, split_bytes: int = 16 << 20
) -> DataFrame:
    """Read WARC archives into rows of ``path``, ``offset``, ``record_type``, ``fields`` and ``payload``.

    Files may be uncompressed or have one gzip member per record. Field names are lowercased. A corrupt file
    yields one ``unreadable`` row where its record chain breaks, and the rest of that file is skipped.
    Empty files and folders produce no rows. The result does not depend on ``split_bytes``.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS path", "length")
    )
    with scratch_tables(spark, "warc") as checkpoint:
        files = checkpoint(files.filter("length > 0"))
        splits_per_file = ceil(col("length") / split_bytes)
        n_splits, max_splits_per_file = files.agg(
            F.sum(splits_per_file), F.max(splits_per_file)
        ).first()
        splits = files.withColumn(
            "start", explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
        )
        linked_splits = checkpoint(
            map_partitions(
                splits.repartition(n_splits or 1),
                partial(_link_splits, split_bytes),
                _SPLITS_SCHEMA,
            )
        )
        exits = linked_splits.selectExpr(
            "path",
            "length",
            "start",
            "inline(arrays_zip(offsets, exits)) AS (offset, exit)",
        )
        exits = exits.filter(f"exit >= start + {split_bytes} AND exit < length").drop(
            "start"
        )
        entry_points = _find_split_entry_points(
            files.selectExpr("*", "0L AS offset"),
            exits,
            max_splits_per_file or 1,
            checkpoint,
        )
        entry_points = entry_points.withColumn(
            "start", col("offset") - col("offset") % split_bytes
        )
        reachable_splits = checkpoint_table(
            unbounded_side(linked_splits.drop("exits")).join(
                entry_points, ["path", "length", "start"]
            ),
            "warc",
        )
    return map_partitions(
        reachable_splits.repartition(n_splits or 1),
        partial(_read_splits, split_bytes),
        _RECORDS_SCHEMA,
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` for each
    response or revisit.

    The size and SHA-1 digest are computed from the payload as read. A revisit gets these and ``refers_to`` from
    the response it references, or nulls if that response is not in ``records``. An ``unreadable`` row raises an
    error, because the index would otherwise be silently incomplete.
    """
    corruption_error = raise_error(expr("concat(path, ' is damaged at byte ', offset)"))
    record_type = when(col("record_type") == UNREADABLE, corruption_error).otherwise(
        col("record_type")
    )
    captures = records.filter(record_type.isin("response", "revisit")).selectExpr(
        f"try_cast(fields['{PAGE_ID_FIELD.lower()}'] AS bigint) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "fields[if(record_type = 'revisit', 'warc-refers-to', 'warc-record-id')] AS response_id",
    )
    captures = checkpoint_table(captures, "warc-index")
    responses = captures.filter("record_type = 'response'")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .dropDuplicates(["response_id"])
    )
    revisits = captures.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response_id"
    )
    resolved_revisits = revisits.join(
        prepare_for_skew_join(originals), "response_id", "left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response_id"
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return the id and digest of each duplicate page, with the id and URL of its ``original``."""
    digest_groups = pages.groupBy("digest").agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("n")
    )
    duplicates = pages.join(
        prepare_for_skew_join(digest_groups.filter("n > 1")), "digest"
    ).filter("page_id < original.page_id")
    return duplicates.select("page_id", "digest", "original").distinct()


def _write_archive(
    folder: str, date: str, gzip: bool, batches: Batches
) -> Iterator[Columns]:
    pages = iter_rows(batches)
    first_page, n_records = next(pages, None), 0
    if first_page is None:
        return
    with publish_file(
        folder,
        f"part-{TaskContext.get().partitionId():08d}.warc{'.gz' if gzip else ''}",
    ) as stream:
        for page in itertools.chain([first_page], pages):
            record = warc_records.build_record(date=date, **page)
            stream.write(warc_records.compressed(record) if gzip else record)
            n_records += 1
    yield ([n_records],)


def _scan_candidate_records(
    stream: BinaryIO, start: int, end: int, length: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(offset, successor)`` for every offset in ``[start, end)`` where a record parses."""
    stream.seek(start)
    data = stream.read(end - start + len(PLAIN_MAGIC))
    magic_offsets = [
        start + match.start()
        for magic in (GZIP_MAGIC, PLAIN_MAGIC)
        for match in re.finditer(re.escape(magic), data)
    ]
    for offset in sorted(magic_offsets):
        if offset < end and (
            record := read_record_at(stream, offset, length, with_block=False)
        ):
            yield offset, record.successor


def _link_splits(split_bytes: int, batches: Batches) -> Iterator[Columns]:
    """Yield each split's candidate offsets, their successors, and the offsets where their chains end or exit it."""
    for split in iter_rows(batches):
        path = split["path"]
        length = split["length"]
        start = split["start"]
        with open_file(path) as stream:
            candidates = list(
                _scan_candidate_records(
                    stream, start, min(start + split_bytes, length), length
                )
            )
        offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T.copy()
        *_, tail_indices = _iter_jump_tables(offsets, successors)
        yield [path], [length], [start], [offsets], [successors], [
            successors[tail_indices]
        ]


def _iter_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the index each candidate reaches in 1, 2, 4, ... steps, until all point to the tail of their chain."""
    successor_indices = offsets.searchsorted(successors).clip(max=len(offsets) - 1)
    jump_table = np.where(
        offsets[successor_indices] == successors,
        successor_indices,
        np.arange(len(offsets)),
    )
    for _ in range(len(offsets).bit_length() + 1):
        yield jump_table
        jump_table = jump_table[jump_table]


def reached_from(
    entry_offset: int, offsets: np.ndarray, successors: np.ndarray
) -> np.ndarray:
    """Return a mask of the candidates reachable from ``entry_offset``. Each iteration doubles the distance covered."""
    is_reachable = offsets == entry_offset
    for jump_table in _iter_jump_tables(offsets, successors):
        is_reachable[jump_table[is_reachable]] = True
    return is_reachable


def _find_split_entry_points(
    file_starts: DataFrame,
    exits: DataFrame,
    max_chain_length: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Find where the real record chain enters each split. Each iteration doubles the known prefix and jump length."""
    join_keys = ["path", "length", "offset"]
    jumps = exits.join(file_starts.union(exits.drop("offset")), join_keys, "semi")
    entry_points = file_starts
    for remaining_iterations in reversed(range(math.ceil(math.log2(max_chain_length)))):
        jumps = checkpoint(jumps)
        entry_points = checkpoint(
            entry_points.union(entry_points.join(jumps, join_keys).drop("offset"))
        )
        if remaining_iterations:
            next_jumps = jumps.toDF("path", "length", "exit", "landing")
            jumps = jumps.join(next_jumps, ["path", "length", "exit"]).select(
                *join_keys, col("landing").alias("exit")
            )
    return entry_points


def _read_splits(split_bytes: int, batches: Batches) -> Iterator[Columns]:
    for split in iter_rows(batches):
        path, length = split["path"], split["length"]
        offsets, successors = (
            np.array(split[name], np.int64) for name in ("offsets", "successors")
        )
        bounds = np.append(
            split["offset"],
            successors[reached_from(split["offset"], offsets, successors)],
        )
        with open_file(path) as stream:
            for row_slice in arrays.iter_row_slices(bounds, SLICE_BYTES // 4):
                yield list(
                    zip(
                        *(
                            _read_row_at(stream, path, offset, length)
                            for offset in bounds[row_slice].tolist()
                        )
                    )
                )
        if bounds[-1] < min(split["start"] + split_bytes, length):
            yield [path], bounds[-1:], [UNREADABLE], [{}], [None]


def _read_row_at(stream: BinaryIO, path: str, offset: int, length: int) -> tuple:
    record = read_record_at(stream, offset, length)
    return path, offset, record.fields.get("warc-type"), record.fields, record.payload
