"""Near-duplicate document detection using MinHash LSH, odd sketches and exact verification.

Documents whose MinHash signatures agree in a band are candidates. An odd sketch (Mitzenmacher, Pagh
and Pham, 2014) flips one bit per MinHash value, so equal values cancel in the XOR of two sketches and
its population count estimates how many differ. The estimate is most precise for similar documents, and
is used to filter candidates before comparing their full shingle sets.

Only connected components are needed, so a large cluster is never expanded into all its pairs:

1. Documents with identical shingle sets are collapsed to the one with the smallest id.
2. Each document is compared with the closest few leaders of its buckets, which connects most of any cluster.
3. Buckets that still span several components are split into tiles and searched for all edges between them.
   A tile's pairs stay within one task, which emits only the edges that merge components.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    row_number,
    xxhash64,
)

from batchgate.llm import arrays
from batchgate.llm.components import connected_components
from batchgate.llm.frames import (
    Columns,
    CheckpointFn,
    column,
    unique_column_name,
    checkpoint_table,
    apply_arrow_udf,
    scratch_tables,
    utf8_bytes,
)
from batchgate.llm.joins import prepare_for_skew_join, unbounded_side

SKETCH_BITS = 1024
_MISS_RATE = 1e-5
_SKETCH_MARGIN_SIGMAS = 5.0
_LEADERS_TRIED = 3
_SHINGLES_PER_CHUNK = 256
# Minimum weight of a row, in shingles, when sizing tiles.
_ROW_WEIGHT = 256
_TILE_KEY = ["bucket", "tile_row", "tile_column"]
_EDGES_SCHEMA = "doc_id long, other_doc_id long"
_SIGNATURE_SCHEMA = (
    "n_shingles long, fingerprint binary, bands array<long>, sketch array<long>"
)
_SIZE_COLUMNS = "n_shingles, other_n_shingles"
_HAMMING_DISTANCE = " + ".join(
    f"bit_count(sketch[{n}] ^ other_sketch[{n}])" for n in range(SKETCH_BITS // 64)
)


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria, and the LSH banding and sketch parameters derived from them.

    Words are split on ASCII whitespace, with ASCII letters lowercased. A text's shingle set is its distinct
    n-grams of ``shingle_words`` words, or a single shingle of all its words if it has fewer. Two texts are near
    duplicates if their sets have a Jaccard similarity of at least ``min_percent``. There are no false positives.
    The false negative rate is about 1 in 100,000 exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent between 1 and 100"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The number of bands and rows per band. At the threshold, about one band in five matches."""
        threshold = min(self.min_percent / 100, 0.95)
        rows_per_band = max(round(math.log(0.2) / math.log(threshold)), 1)
        return (
            math.ceil(math.log(_MISS_RATE) / math.log(1 - threshold**rows_per_band)),
            rows_per_band,
        )

    @cached_property
    def max_flips(self) -> int:
        """A probabilistic upper bound on the Hamming distance between the sketches of near duplicates."""
        n_hashes = math.prod(self.banding)
        threshold = min(self.min_percent / 100, 0.95)
        load = 4 * n_hashes * (1 - threshold) / SKETCH_BITS
        sampling_variance = (
            4 * math.exp(-2 * load) * n_hashes * threshold * (1 - threshold)
        )
        collision_variance = (
            SKETCH_BITS / 4 * (1 - (1 + 2 * load) * math.exp(-2 * load))
        )
        expected_distance = SKETCH_BITS / 2 * (1 - math.exp(-load))
        return math.ceil(
            expected_distance
            + _SKETCH_MARGIN_SIGMAS * math.sqrt(sampling_variance + collision_variance)
        )

    def signatures(self, texts: pa.Array) -> Columns:
        """Compute the shingle count, shingle set fingerprint, band keys and odd sketch of each text."""
        n_bands, rows_per_band = self.banding
        salts = arrays.mix64(np.arange(1, n_bands * rows_per_band + 1, dtype=np.uint64))
        multipliers = salts.astype(np.uint32) | np.uint32(1)
        minhashes = np.full(
            (len(texts), len(salts)), np.iinfo(np.uint32).max, np.uint32
        )
        sizes, fingerprints = [], []
        for signature, shingles in zip(minhashes, self._hashed_sets(texts)):
            sizes.append(len(shingles))
            fingerprints.append(xxhash.xxh3_128_digest(shingles))
            hashes32 = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(hashes32), _SHINGLES_PER_CHUNK):
                np.minimum(
                    signature,
                    (hashes32[start : start + _SHINGLES_PER_CHUNK] * multipliers).min(
                        0
                    ),
                    out=signature,
                )
        salted_hashes = arrays.mix64(minhashes + salts)
        row_offsets = np.arange(len(texts) + 1)
        bands = arrays.list_array(
            salted_hashes.reshape(-1, rows_per_band).sum(1).view(np.int64),
            row_offsets * n_bands,
        )
        bits = np.zeros((len(texts), SKETCH_BITS), np.uint8)
        np.bitwise_xor.at(
            bits,
            (np.arange(len(texts))[:, None], salted_hashes % np.uint64(SKETCH_BITS)),
            1,
        )
        sketches = arrays.list_array(
            np.packbits(bits).view(np.int64), row_offsets * (SKETCH_BITS // 64)
        )
        return sizes, fingerprints, bands, sketches

    def linked(self, texts: pa.Array, other_texts: pa.Array) -> Columns:
        """Return whether each pair of texts meets the threshold, using exact Jaccard similarity of their shingles."""
        return (
            list(
                map(
                    self._are_linked,
                    arrays.as_bytes(texts),
                    arrays.as_bytes(other_texts),
                )
            ),
        )

    def joining_links(self, tile: pa.Table) -> pa.Table:
        """Return a minimal set of edges from a tile's ``is_outsider`` rows to its other rows to merge their components."""
        texts = tile["text"].combine_chunks()
        ids = tile["doc_id"].to_numpy()
        shingle_sets = self._hashed_sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        distinct, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
        offsets = arrays.lengths_to_offsets(sizes)
        roots = tile["root"].to_numpy().copy()
        row_mask = np.zeros(len(distinct), bool)
        edges = []
        for row in np.flatnonzero(tile["is_outsider"].to_numpy()):
            row_codes = codes[offsets[row] : offsets[row + 1]]
            row_mask[row_codes] = True
            n_common = np.add.reduceat(
                np.append(row_mask[codes], False), offsets[:-1], dtype=np.int64
            )
            row_mask[row_codes] = False
            is_similar = 100 * n_common >= self.min_percent * (
                sizes + sizes[row] - n_common
            )
            for other in np.flatnonzero(is_similar & (roots != roots[row])):
                if roots[other] != roots[row] and self._are_linked(
                    texts[row].as_py(), texts[other].as_py()
                ):
                    roots[roots == roots[other]] = roots[row]
                    edges.append((ids[row], ids[other]))
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T.copy()),
            ["doc_id", "other_doc_id"],
        )

    def _are_linked(self, text: bytes, other_text: bytes) -> bool:
        a = self._shingles(text)
        b = self._shingles(other_text)
        n_common = len(a & b)
        return n_common > 0 and 100 * n_common >= self.min_percent * (
            len(a) + len(b) - n_common
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = arrays.split_words(texts, arrays.NOT_SPACE).lowered()
        hashes = words.hashes()
        ngrams, offsets = arrays.ngram_hashes(hashes, words.offsets, self.shingle_words)
        shingle_sets = []
        for row, n_words in enumerate(np.diff(words.offsets).tolist()):
            shingles = np.sort(ngrams[offsets[row] : offsets[row + 1]])
            if 0 < n_words < self.shingle_words:
                row_hashes = hashes[words.offsets[row] : words.offsets[row + 1]]
                shingles, _ = arrays.ngram_hashes(
                    row_hashes, np.array([0, n_words]), n_words
                )
            shingle_sets.append(shingles[arrays.run_starts(shingles)])
        return shingle_sets


def near_duplicates(
    docs: DataFrame,
    similarity: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_shingles: int = 1 << 19,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the document's connected component, and that document is
    kept. Null or blank text matches nothing. Neither does a row with a null id: it is kept, with a null
    component. Rows that share an id are treated as one document with the edges of all its texts.
    ``tile_shingles`` bounds how much a task compares at a time, and never changes the result. Texts are
    never truncated. Empty input gives empty output, and other columns are ignored.
    """
    texts = docs.select(
        column(id_col).cast("long").alias("doc_id"), utf8_bytes(text_col).alias("text")
    )
    with scratch_tables(docs.sparkSession, "near-duplicates") as checkpoint:
        signature = apply_arrow_udf(
            similarity.signatures, _SIGNATURE_SCHEMA, col("text")
        )
        signatures = checkpoint(
            texts.select("doc_id", signature.alias("signature")).select(
                "doc_id", "signature.*"
            )
        )
        eligible = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        exact_duplicates = checkpoint(_find_exact_duplicates(eligible))
        unique_signatures = eligible.join(
            unbounded_side(exact_duplicates), ["doc_id", "fingerprint"], "anti"
        ).drop("fingerprint")
        edges = _find_duplicate_edges(
            unique_signatures, texts, similarity, tile_shingles, checkpoint
        )
        roots = connected_components(
            edges.union(exact_duplicates.select("doc_id", "first")), checkpoint
        )
        labelled = signatures.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "root IS NULL AS kept",
        )
        return checkpoint_table(labelled, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHash = MinHash(),
    *,
    former_texts: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, unchanged.

    Rows that share an id are deduplicated to the one whose text sorts first. ``former_texts`` holds ids from
    ``docs`` with their texts from before an earlier cleaning step. These texts are also used for matching.
    """
    texts = docs.select(column(id_col), column(text_col))
    if former_texts is not None:
        texts = texts.union(former_texts.select(column(id_col), column(text_col)))
    components = near_duplicates(texts, similarity, id_col=id_col, text_col=text_col)
    kept_id_col = unique_column_name(docs, "_kept_id")
    rank_col = unique_column_name(docs, "_rank")
    kept_ids = components.filter("kept").select(col("doc_id").alias(kept_id_col))
    id_window = Window.partitionBy(column(id_col)).orderBy(
        column(text_col).asc_nulls_last()
    )
    kept_docs = docs.join(
        unbounded_side(kept_ids), column(id_col) == col(kept_id_col), "semi"
    )
    ranked = kept_docs.withColumn(rank_col, row_number().over(id_window))
    return (
        ranked.filter(col(rank_col) == 1)
        .drop(rank_col)
        .union(docs.filter(column(id_col).isNull()))
    )


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as an earlier one, with the smallest such id as ``first``."""
    groups = (
        signatures.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = signatures.join(prepare_for_skew_join(groups), "fingerprint").filter(
        "doc_id > first"
    )
    return duplicates.select("doc_id", "fingerprint", "first")


def _find_duplicate_edges(
    signatures: DataFrame,
    texts: DataFrame,
    similarity: MinHash,
    tile_shingles: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return verified edges that give the same connected components as the full similarity graph."""
    entries = signatures.select("doc_id", explode("bands").alias("bucket"))
    # Choosing leaders by hash pairs the members of a large cluster with a different document in each bucket.
    leader = min_by("doc_id", xxhash64("doc_id", "bucket")).alias("other_doc_id")
    is_shared = (F.min("doc_id") != F.max("doc_id")).alias("shared")
    leaders = (
        entries.groupBy("bucket").agg(leader, is_shared).filter("shared").drop("shared")
    )
    members = checkpoint(entries.join(prepare_for_skew_join(leaders), "bucket"))
    candidate_ids = unbounded_side(members.select("doc_id").distinct())
    signatures, texts = (
        checkpoint(df.join(candidate_ids, "doc_id", "semi"))
        for df in (signatures, texts)
    )
    prefilter = f"100 * least({_SIZE_COLUMNS}) >= {similarity.min_percent} * greatest({_SIZE_COLUMNS}) AND {_HAMMING_DISTANCE} <= {similarity.max_flips}"
    sketches = signatures.drop("bands")
    leader_pairs = (
        members.filter("doc_id != other_doc_id")
        .select("doc_id", "other_doc_id")
        .distinct()
    )
    leader_pairs = (
        leader_pairs.join(_with_other_prefix(sketches), "other_doc_id")
        .join(sketches, "doc_id")
        .filter(prefilter)
    )
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(expr(_HAMMING_DISTANCE), "other_doc_id")
    )
    top_pairs = (
        leader_pairs.withColumn("rank", rank)
        .filter(col("rank") <= _LEADERS_TRIED)
        .select("doc_id", "other_doc_id")
    )
    text_pairs = top_pairs.join(texts, "doc_id").join(
        _with_other_prefix(texts), "other_doc_id"
    )
    is_duplicate = apply_arrow_udf(
        similarity.linked, "linked boolean", col("text"), col("other_text")
    )["linked"]
    verified_edges = (
        text_pairs.select("doc_id", "other_doc_id", is_duplicate.alias("linked"))
        .filter("linked")
        .drop("linked")
    )
    roots = connected_components(verified_edges, checkpoint)

    labelled = signatures.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.withColumn("root", coalesce("root", "doc_id"))
    tiles = _assign_tiles(checkpoint(labelled), prefilter, tile_shingles, checkpoint)
    by_tile = tiles.join(texts, "doc_id").groupBy(_TILE_KEY)
    return roots.union(
        by_tile.applyInArrow(lambda tile: similarity.joining_links(tile), _EDGES_SCHEMA)
    )


def _assign_tiles(
    labelled: DataFrame, prefilter: str, tile_shingles: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Assign documents to tiles that cover every pair that passes ``prefilter`` and shares a bucket but not a ``root``.

    A bucket's largest component is not compared with itself. The remaining members (``is_outsider``) are
    compared with the whole bucket. A document stays in a tile only if it passes the prefilter with another
    document there and this is their smallest shared bucket, which avoids repeating a pair across buckets.
    """
    members = labelled.withColumn("bucket", explode("bands"))
    component_sizes = members.groupBy("bucket", "root").agg(
        expr(f"sum(greatest(n_shingles, {_ROW_WEIGHT})) AS size")
    )
    tile_grids = component_sizes.groupBy("bucket").agg(
        expr("max((size, root)).root AS main_root"),
        expr(f"int(ceil(sum(size) / {tile_shingles})) AS n_columns"),
        expr(f"int(ceil((sum(size) - max(size)) / {tile_shingles})) AS n_rows"),
    )
    member_keys = members.select("bucket", "doc_id").join(
        prepare_for_skew_join(tile_grids.filter("n_rows > 0")), "bucket"
    )
    members = checkpoint(member_keys).join(labelled, "doc_id")
    minority_members = members.filter("root != main_root").withColumns(
        {
            "tile_row": expr("pmod(hash(doc_id), n_rows)"),
            "tile_column": expr("explode(sequence(0, n_columns - 1))"),
        }
    )
    all_members = members.withColumns(
        {
            "tile_row": expr("explode(sequence(0, n_rows - 1))"),
            "tile_column": expr("pmod(hash(doc_id), n_columns)"),
        }
    )
    join_condition = f"""{" AND ".join(f"{key} = other_{key}" for key in _TILE_KEY)} AND root != other_root
        AND if({prefilter}, array_min(array_intersect(bands, other_bands)) = bucket, false)"""

    def filter_matched(
        left: DataFrame, right: DataFrame, is_outsider: bool
    ) -> DataFrame:
        matched = left.join(_with_other_prefix(right), expr(join_condition), "semi")
        return matched.select(
            *_TILE_KEY, "doc_id", "root", lit(is_outsider).alias("is_outsider")
        )

    return filter_matched(minority_members, all_members, True).union(
        filter_matched(all_members, minority_members, False)
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))
