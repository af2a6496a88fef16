"""Exact substring deduplication across documents, using longest-previous-factor (LPF) arrays.

Building one suffix array for the whole corpus would take many times the corpus size. Instead, each window of
``min_bytes`` is assigned an anchor (a minimizer): the minimum hash of its shorter substrings. Identical windows
have the same anchor, so suffixes can be sorted per anchor without missing a match. Adjacent windows usually
share an anchor and are shuffled together as one snippet. A site is a snippet's anchor and location, without its bytes.

1. Shuffle only the sites, to find anchors that occur in multiple documents.
2. Extract and shuffle only the snippets for those anchors.
3. Sort their suffixes and mark a window for removal if its longest previous factor covers it.
4. Merge the windows into spans. If their measured size is small, broadcast them to avoid shuffling the texts again.

Identical snippets would be adjacent in any suffix order, so only the earliest and latest copies are sorted.
The factors of the latest copy apply to every copy except the earliest.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    length,
    lit,
    pmod,
    sequence,
    struct,
)

from batchgate.llm import arrays
from batchgate.llm.frames import (
    Batches,
    Columns,
    CheckpointFn,
    attach,
    column,
    document_key,
    checkpoint_table,
    map_partitions,
    apply_arrow_udf,
    scratch_tables,
    utf8_bytes,
    with_struct_fields,
)
from batchgate.llm.joins import measured_side, prepare_for_skew_join, unbounded_side
from batchgate.llm.suffix_array import longest_previous_factors

_MAX_SNIPPET_WINDOWS = 64
_TEXT_BYTES_PER_BUCKET = 8 << 20
_HASH_CHUNK_SIZE = 1 << 18
_SORTED_AT_ONCE = 1 << 16
# Snippets overlap, so their shuffle is the largest. Each round frees its shuffle data before the next starts.
_SORT_ROUNDS = 2
_SITE_COLUMNS = ("anchor", "doc_id", "start", "n_windows")
_SITE_LISTS_SCHEMA = "bucket int, anchor array<long>, doc_id array<long>, start array<int>, n_windows array<tinyint>"
_RANGES_SCHEMA = "doc_id long, variant int, start int, end int"
_SPANS_SCHEMA = "doc_id long, variant int, spans binary"
_SPAN_DTYPE = np.dtype([("start", "<i4"), ("end", "<i4")])
_RESULT_SCHEMA = "kept_bytes binary, removed_spans array<struct<start: int, end: int>>"


def dedup_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_group: int = 10_000,
) -> DataFrame:
    """Add ``removed_spans`` (maximal byte ranges, zero-based and end-exclusive) and ``kept_bytes`` (the remainder).

    A byte of the UTF-8 text is removed if it is in a window of ``min_bytes`` that also occurs in a document with a
    smaller id. Matches never cross document boundaries and are evaluated against the original input, so the first
    occurrence is kept, as are its repeats in the same document. A span may split a character, so the output is binary.

    Null text is treated as empty. Rows with a null id are left intact and do not affect other rows. Rows that share
    an id are each evaluated on their own text and never compared with each other. Long texts are split into snippets
    like any other. Empty input gives empty output, and existing columns with these names are replaced. Skewed anchors
    (more than ``max_group`` snippets) have their suffixes sorted across multiple tasks, which does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.filter(column(id_col).isNotNull()).select(
        *document_key(id_col, text_col), utf8_bytes(text_col).alias("text")
    )
    with scratch_tables(docs.sparkSession, "substrings") as checkpoint:
        with scratch_tables(docs.sparkSession, "anchors") as checkpoint_sites:
            snippets = checkpoint(
                _extract_snippets(
                    texts,
                    checkpoint_sites(_find_shared_sites(texts, min_bytes)),
                    min_bytes,
                )
            )
        ranges = _find_duplicate_ranges(snippets, min_bytes, max_group, checkpoint)
        packed_ranges = collect_list(expr("shiftleft(bigint(start), 32) | end")).alias(
            "ranges"
        )
        removed_spans = checkpoint_table(
            map_partitions(
                ranges.groupBy("doc_id", "variant").agg(packed_ranges),
                _merge_ranges,
                _SPANS_SCHEMA,
            ),
            "substrings",
        )
    docs, spans_col = attach(
        docs, removed_spans, "spans", id_col, text_col, measured_side
    )
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            _remove_spans, _RESULT_SCHEMA, utf8_bytes(text_col), utf8_bytes(spans_col)
        ),
    ).drop(spans_col)


def _find_shared_sites(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the sites (runs of windows) whose anchor also occurs in another document.

    Sites are shuffled as one row of arrays per batch and bucket, which is much cheaper than one row per site. Each
    bucket gets its own partition. Hash partitioning would put several buckets in one task, and more as the corpus grows.
    """
    n_buckets = math.ceil(
        (texts.agg(F.sum(length("text"))).first()[0] or 1) / _TEXT_BYTES_PER_BUCKET
    )
    site_lists = map_partitions(
        texts.select("doc_id", "text"),
        partial(_bucket_sites, min_bytes, n_buckets),
        _SITE_LISTS_SCHEMA,
    )
    by_bucket = site_lists.repartitionById(n_buckets, col("bucket")).groupBy("bucket")
    return by_bucket.applyInArrow(
        _filter_shared_sites, "anchor int, doc_id long, start int, n_windows tinyint"
    )


def _find_anchor_runs(texts: pa.Array, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Return the anchor, text index, start offset and window count of each run of windows that share an anchor."""
    data, offsets = arrays.flatten(texts)
    n_windows = max(len(data) - min_bytes + 1, 0)
    gram_bytes = max(min_bytes // 16 * 8, min(min_bytes, 8))
    # Read the eight bytes starting at each position as one uint64.
    packed_bytes = np.ndarray(
        len(data), "<u8", data.tobytes() + bytes(7), strides=1
    ).copy()
    packed_bytes &= np.uint64((1 << 8 * min(gram_bytes, 8)) - 1)
    min_hashes = np.zeros(max(len(data) - gram_bytes + 1, 0), np.uint64)
    for shift in range(0, gram_bytes, 8):
        min_hashes = arrays.mix64(
            min_hashes + packed_bytes[shift : shift + len(min_hashes)]
        )
    n_covered, n_grams = 1, min_bytes - gram_bytes + 1
    while n_covered < n_grams:
        step = min(n_covered, n_grams - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step

    first_invalid = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    is_run_start = np.zeros(len(data) + 1, bool)
    is_run_start[arrays.run_starts(min_hashes[:n_windows])] = is_run_start[offsets] = (
        is_run_start[first_invalid]
    ) = True
    bounds = np.flatnonzero(is_run_start)
    text_idx = arrays.positions_to_rows(offsets, bounds[:-1])
    is_valid = bounds[:-1] < first_invalid[text_idx]
    starts, lengths, text_idx = (
        bounds[:-1][is_valid],
        np.diff(bounds)[is_valid],
        text_idx[is_valid],
    )
    n_chunks = -(-lengths // _MAX_SNIPPET_WINDOWS)
    chunk_offsets = arrays.concat_ranges(0, n_chunks) * _MAX_SNIPPET_WINDOWS
    starts, lengths, text_idx = (
        np.repeat(values, n_chunks) for values in (starts, lengths, text_idx)
    )
    return (
        arrays.mix64(min_hashes[starts]).view(np.int64),
        text_idx,
        (starts + chunk_offsets - offsets[text_idx]).astype(np.int32),
        np.minimum(lengths - chunk_offsets, _MAX_SNIPPET_WINDOWS).astype(np.int8),
    )


def _bucket_sites(
    min_bytes: int, n_buckets: int, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        for rows in arrays.iter_row_slices(
            arrays.flatten(batch["text"])[1], _TEXT_BYTES_PER_BUCKET
        ):
            texts, ids, site_chunks = (
                batch["text"][rows],
                batch["doc_id"][rows].to_numpy(),
                [],
            )
            for chunk_rows in arrays.iter_row_slices(
                arrays.flatten(texts)[1], _HASH_CHUNK_SIZE
            ):
                anchors, text_idx, starts, n_windows = _find_anchor_runs(
                    texts[chunk_rows], min_bytes
                )
                site_chunks.append(
                    (anchors, ids[chunk_rows][text_idx], starts, n_windows)
                )
            sites = [np.concatenate(values) for values in zip(*site_chunks)]
            # Sites that already match another document in this slice can be salted into any bucket together. Only
            # one representative also has to go to the anchor's unsalted bucket, so a hot anchor causes no skew.
            is_shared, representatives = _find_shared_anchors(sites[0], sites[1])
            salt = np.where(
                is_shared,
                1 + int(arrays.mix64(ids[:1].view(np.uint64))[0]) % n_buckets,
                0,
            )
            site_idx = np.append(np.arange(len(is_shared)), representatives)
            buckets = (
                sites[0][site_idx] % n_buckets
                + np.append(salt, np.zeros_like(representatives))
            ) % n_buckets
            order = buckets.astype(np.min_scalar_type(n_buckets)).argsort(kind="stable")
            bucket_starts = arrays.run_starts(buckets[order])
            offsets = np.append(bucket_starts, len(order))
            yield buckets[order[bucket_starts]], *(
                arrays.list_array(values[site_idx[order]], offsets) for values in sites
            )


def _find_shared_anchors(
    anchors: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the sites whose anchor occurs in multiple documents, and one site index per such anchor."""
    order = anchors.argsort()
    group_starts = arrays.run_starts(anchors[order])
    has_multiple_docs = np.minimum.reduceat(
        ids[order], group_starts
    ) != np.maximum.reduceat(ids[order], group_starts)
    is_shared = np.empty(len(anchors), bool)
    is_shared[order] = np.repeat(
        has_multiple_docs, np.diff(group_starts, append=len(order))
    )
    return is_shared, order[group_starts[has_multiple_docs]]


def _filter_shared_sites(site_lists: pa.Table) -> pa.Table:
    sites = {
        name: site_lists[name].combine_chunks().flatten().to_numpy()
        for name in _SITE_COLUMNS
    }
    is_shared, _ = _find_shared_anchors(sites["anchor"], sites["doc_id"])
    # Truncating to 32 bits is safe: later stages compare bytes, so colliding anchors are just sorted together.
    sites["anchor"] = sites["anchor"].astype(np.int32)
    return pa.table({name: values[is_shared] for name, values in sites.items()})


def _extract_snippets(texts: DataFrame, sites: DataFrame, min_bytes: int) -> DataFrame:
    """Extract the bytes covered by each site's windows. Duplicate sites are harmless."""
    sites_by_doc = sites.groupBy("doc_id").agg(
        collect_list(struct("anchor", "start", "n_windows")).alias("sites")
    )
    sites_with_text = texts.join(unbounded_side(sites_by_doc), "doc_id").selectExpr(
        "doc_id", "variant", "text", "inline(sites)"
    )
    snippet_expr = f"substring(text, start + 1, int(n_windows) + {min_bytes - 1})"
    return sites_with_text.selectExpr(
        "anchor", "doc_id", "variant", "start", f"{snippet_expr} AS snippet"
    ).filter(length("snippet") >= min_bytes)


def _find_duplicate_ranges(
    snippets: DataFrame, min_bytes: int, max_group: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return possibly overlapping byte ranges that cover every window also found in an earlier document."""
    skewed_anchors = checkpoint(
        snippets.groupBy("anchor")
        .count()
        .filter(col("count") > max_group)
        .drop("count")
    )
    unskewed_snippets = snippets.join(skewed_anchors, "anchor", "anti")
    shards = (
        unskewed_snippets.filter(pmod("anchor", _SORT_ROUNDS) == n)
        for n in range(_SORT_ROUNDS)
    )
    sorted_shards = (
        shard.repartition("anchor").sortWithinPartitions("anchor") for shard in shards
    )
    range_dfs = [
        checkpoint(
            map_partitions(
                shard, partial(_sweep, min_bytes, _rebatch_by_anchor), _RANGES_SCHEMA
            )
        )
        for shard in sorted_shards
    ]
    if not skewed_anchors.isEmpty():
        skewed_snippets = _with_first_doc_id(
            snippets.join(skewed_anchors, "anchor", "semi")
        )
        shifts = explode(sequence(lit(0), length("snippet") - min_bytes))
        windows = (
            skewed_snippets.filter("doc_id = first")
            .withColumn("shift", shifts)
            .selectExpr(
                "doc_id",
                "variant",
                "start + shift AS start",
                f"substring(snippet, shift + 1, {min_bytes}) AS snippet",
            )
        )
        skewed_candidates = skewed_snippets.filter("doc_id > first").union(
            _with_first_doc_id(checkpoint(windows))
        )
        range_dfs.append(
            map_partitions(
                skewed_candidates,
                partial(_sweep, min_bytes, _rebatch_by_size),
                _RANGES_SCHEMA,
            )
        )
    return reduce(DataFrame.union, range_dfs)


def _with_first_doc_id(snippets: DataFrame) -> DataFrame:
    """Add ``first``, the minimum document id per snippet, so any task can include the earliest copy in its suffix sort."""
    first_doc_ids = snippets.groupBy("snippet").agg(F.min("doc_id").alias("first"))
    return snippets.join(prepare_for_skew_join(first_doc_ids), "snippet").select(
        "doc_id", "variant", "start", "snippet", "first"
    )


def _sweep(
    min_bytes: int, rebatch: Callable[[Batches, int], Batches], batches: Batches
) -> Iterator[Columns]:
    for batch in rebatch(batches, min_bytes):
        yield _find_lpf_ranges(batch, min_bytes)


def _find_lpf_ranges(snippets: pa.RecordBatch, min_bytes: int) -> Columns:
    """Return the runs of windows whose longest previous factor within this batch covers the whole window."""
    ids = snippets["doc_id"].to_numpy()
    encoded = snippets["snippet"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_distinct = len(encoded.dictionary)
    earliest_ids = np.full(n_distinct, ids.max())
    latest_ids = np.full(n_distinct, ids.min())
    np.minimum.at(earliest_ids, codes, snippets["first"].to_numpy())
    np.maximum.at(latest_ids, codes, ids)
    repeated_codes = np.flatnonzero(latest_ids > earliest_ids)
    representatives = encoded.dictionary.take(
        np.append(np.arange(n_distinct), repeated_codes)
    )
    run_to_representative, starts, ends = _find_duplicate_runs(
        representatives, np.append(earliest_ids, latest_ids[repeated_codes]), min_bytes
    )

    row_to_representative = np.where(
        ids > earliest_ids[codes],
        n_distinct + repeated_codes.searchsorted(codes),
        codes,
    )
    bounds = run_to_representative.searchsorted(np.arange(len(representatives) + 1))
    n_runs = np.diff(bounds)[row_to_representative]
    row_idx = np.repeat(np.arange(len(ids)), n_runs)
    run_idx = arrays.concat_ranges(bounds[row_to_representative], n_runs)
    snippet_starts = snippets["start"].to_numpy()[row_idx]
    return (
        ids[row_idx],
        snippets["variant"].take(row_idx),
        snippet_starts + starts[run_idx],
        snippet_starts + ends[run_idx],
    )


def _find_duplicate_runs(
    snippets: pa.Array, doc_ids: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the snippet index, start and end of each run of windows also found in an earlier document's snippet."""
    data, offsets = arrays.flatten(snippets)
    n_windows = np.diff(offsets) - min_bytes + 1
    window_starts = arrays.concat_ranges(offsets[:-1], n_windows)
    duplicate_starts = window_starts[
        longest_previous_factors(
            data, window_starts, np.repeat(doc_ids, n_windows), min_bytes
        )
        == min_bytes
    ]
    snippet_idx = arrays.positions_to_rows(offsets, duplicate_starts)
    run_start_idx = arrays.run_starts(
        duplicate_starts - np.arange(len(duplicate_starts)) + snippet_idx
    )
    starts = duplicate_starts[run_start_idx] - offsets[snippet_idx[run_start_idx]]
    return (
        snippet_idx[run_start_idx],
        starts,
        starts + np.diff(run_start_idx, append=len(duplicate_starts)) + min_bytes - 1,
    )


def _rebatch_by_anchor(batches: Batches, min_bytes: int) -> Batches:
    """Regroup rows sorted by anchor into small batches, keeping each anchor's rows in the same batch."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches(
            [*pending, batch.append_column("first", batch["doc_id"])]
        )
        group_starts = arrays.run_starts(batch["anchor"].to_numpy())
        window_offsets = arrays.flatten(batch["snippet"])[1][
            group_starts
        ] - group_starts * (min_bytes - 1)
        for group_slice in arrays.iter_row_slices(window_offsets, _SORTED_AT_ONCE):
            yield batch[
                group_starts[group_slice.start] : group_starts[group_slice.stop]
            ]
        pending = [batch[group_starts[-1] :]]
    yield from pending


def _rebatch_by_size(batches: Batches, min_bytes: int) -> Batches:
    """Split rows that already have a ``first`` column into small batches, ignoring anchor boundaries."""
    for batch in batches:
        window_offsets = arrays.flatten(batch["snippet"])[1] - np.arange(
            len(batch) + 1
        ) * (min_bytes - 1)
        yield from (
            batch[rows]
            for rows in arrays.iter_row_slices(window_offsets, _SORTED_AT_ONCE)
        )


def _merge_ranges(batches: Batches) -> Iterator[Columns]:
    """Merge each document's overlapping or adjacent ranges (start and end packed in one int64) into packed spans."""
    for batch in batches:
        packed_ranges = batch["ranges"].flatten().to_numpy()
        row_idx = np.repeat(
            np.arange(len(batch)), batch["ranges"].value_lengths().to_numpy()
        )
        # Offset each row into a disjoint position range, so one sort and one running maximum handle all rows.
        row_base = row_idx << 32
        order = (row_base + (packed_ranges >> 32)).argsort()
        starts = row_base + (packed_ranges[order] >> 32)
        max_ends = np.maximum.accumulate(row_base + (packed_ranges[order] & 0xFFFFFFFF))
        span_start_idx = np.flatnonzero(starts > np.append(-1, max_ends[:-1]))
        spans = np.empty(len(span_start_idx), _SPAN_DTYPE)
        spans["start"] = starts[span_start_idx] - row_base[span_start_idx]
        spans["end"] = (
            max_ends[np.append(span_start_idx, len(max_ends))[1:] - 1]
            - row_base[span_start_idx]
        )
        offsets = row_idx[span_start_idx].searchsorted(np.arange(len(batch) + 1))
        yield batch["doc_id"], batch["variant"], arrays.binary_array(
            spans.view(np.int64), offsets
        )


def _remove_spans(texts: pa.Array, packed_spans: pa.Array) -> Columns:
    """Return each text with its spans removed, along with the list of removed spans."""
    data, offsets = arrays.flatten(texts)
    packed, packed_offsets = arrays.flatten(packed_spans)
    spans = packed.view(_SPAN_DTYPE)
    span_offsets = packed_offsets // _SPAN_DTYPE.itemsize
    starts = spans["start"].copy()
    ends = spans["end"].copy()
    is_kept = np.ones(len(data), bool)
    is_kept[
        arrays.concat_ranges(
            np.repeat(offsets[:-1], np.diff(span_offsets)) + starts, ends - starts
        )
    ] = False
    return (
        arrays.binary_array(
            data[is_kept],
            offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
        ),
        arrays.list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_offsets
        ),
    )
