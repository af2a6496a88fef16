"""License detection by n-gram matching and diagonal voting.

The word n-grams of each document are joined to an index of template n-grams. Each match votes for a
diagonal: its position in the document minus its position in the template. A copy of a template puts its
votes on one diagonal, or on nearby diagonals if words were inserted or deleted. Nearby diagonals are merged
into bands, and candidate spans with enough votes are verified by word-level alignment with the template.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    lag,
    posexplode,
    when,
)

from batchgate.llm import arrays
from batchgate.llm.frames import (
    Columns,
    attach,
    document_key,
    apply_arrow_udf,
    utf8_bytes,
    with_struct_fields,
)
from batchgate.llm.joins import measured_side
from batchgate.llm.license_texts import TEMPLATES, LicenseTemplate

NGRAM_SIZE = 3
MAX_BROADCAST_WORDS = 500_000
_SCHEMA = "n_words long, licenses array<struct<label: string, template: int, start: long, end: long, score: double>>"


def detect_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_drift: int = 8,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches sorted by start position.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. Each match
    has the template's label and index, its span as zero-based word offsets (end exclusive), and a
    score: the fraction of the template's words that appear in the span in order. For a template with a
    ``min_score`` of 1, every occurrence is reported, including overlapping ones. Other templates tolerate
    up to ``max_drift`` inserted or deleted words at any one position.

    Null or empty text has no words and no matches. Each row is evaluated on its own text, of any length, even
    if its id is null or duplicated. Empty input gives empty output, and the two columns overwrite existing
    columns of the same name.
    """
    template_words = _words(
        pa.array([template.text.encode() for template in templates], pa.binary())
    )
    template_lengths = np.diff(template_words.offsets)
    if not len(template_lengths) or not template_lengths.all():
        raise ValueError("There must be templates, and each must have a word")
    ngram_sizes = sorted(set(np.minimum(template_lengths, NGRAM_SIZE).tolist()))
    index = _build_template_index(docs.sparkSession, templates, template_words)

    ngram_hashes = apply_arrow_udf(
        partial(_hash_ngrams, ngram_sizes),
        ", ".join(f"of_{n} array<long>" for n in ngram_sizes),
        utf8_bytes(text_col),
    )
    ngrams = (
        docs.select(*document_key(id_col, text_col), ngram_hashes.alias("grams"))
        .select("doc_id", "variant", explode(array("grams.*")).alias("hashes"))
        .select("doc_id", "variant", posexplode("hashes").alias("place", "gram"))
    )
    votes = ngrams.join(
        broadcast(index) if template_lengths.sum() <= MAX_BROADCAST_WORDS else index,
        "gram",
    )
    docs, spans_col = attach(
        docs,
        _candidate_spans(votes, max_drift),
        "spans",
        id_col,
        text_col,
        measured_side,
    )
    verified = apply_arrow_udf(
        partial(_verify_candidates, tuple(templates)),
        _SCHEMA,
        utf8_bytes(text_col),
        col(spans_col),
    )
    return with_struct_fields(docs, verified).drop(spans_col)


def _words(texts: pa.Array) -> arrays.SplitTexts:
    return arrays.split_words(texts, arrays.ALPHANUMERIC).lowered()


def _hash_ngrams(ngram_sizes: list[int], texts: pa.Array) -> Columns:
    words = _words(texts)
    hashes = words.hashes()
    ngrams = (arrays.ngram_hashes(hashes, words.offsets, size) for size in ngram_sizes)
    return [
        arrays.list_array(values.view(np.int64), offsets) for values, offsets in ngrams
    ]


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], words: arrays.SplitTexts
) -> DataFrame:
    """Build an inverted index with one row per n-gram of each template."""
    hashes, rows = words.hashes(), []
    for template_idx, (template, start, end) in enumerate(
        zip(templates, words.offsets, words.offsets[1:])
    ):
        length = int(end - start)
        ngram_size = min(NGRAM_SIZE, length)
        ngrams, _ = arrays.ngram_hashes(
            hashes[start:end], np.array([0, length]), ngram_size
        )
        # Each missing word loses at most the votes of the n-grams that contain it.
        min_votes = max(
            len(ngrams)
            - ngram_size * (length - math.ceil(template.min_score * length)),
            min(2, len(ngrams)),
        )
        template_fields = {
            "template": template_idx,
            "length": length,
            "needed": min_votes,
            "exact": template.min_score >= 1,
        }
        rows += [
            {"gram": ngram, "offset": offset, **template_fields}
            for offset, ngram in enumerate(ngrams.view(np.int64).tolist())
        ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _candidate_spans(votes: DataFrame, max_drift: int) -> DataFrame:
    """Aggregate diagonal votes into the candidate template spans of each document."""
    group_cols = ["doc_id", "variant", "template", "length", "needed", "exact"]
    diagonals = votes.groupBy(
        *group_cols, (col("place") - col("offset")).alias("diagonal")
    ).agg(count_distinct("offset").alias("votes"))
    diagonal_window = Window.partitionBy(*group_cols).orderBy("diagonal")
    is_same_band = ~col("exact") & (
        col("diagonal") - lag("diagonal").over(diagonal_window) <= max_drift
    )
    bands = (
        diagonals.withColumn("opens", when(is_same_band, 0).otherwise(1))
        .withColumn("band", F.sum("opens").over(diagonal_window))
        .groupBy(*group_cols, "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("diagonal").alias("low"),
            F.max("diagonal").alias("high"),
        )
        .filter("votes >= needed")
    )
    span = expr(
        "named_struct('template', template, 'start', greatest(low, 0), 'end', high + length)"
    )
    return bands.groupBy("doc_id", "variant").agg(collect_list(span).alias("spans"))


def _verify_candidates(
    templates: tuple[LicenseTemplate, ...], texts: pa.Array, candidates: pa.Array
) -> Columns:
    words = _words(texts)
    template_words = _words(
        pa.array([template.text.encode() for template in templates])
    )
    vocabulary = arrays.as_bytes(words.distinct)
    template_tokens = np.split(
        arrays.as_bytes(template_words.distinct)[template_words.codes],
        template_words.offsets[1:-1],
    )
    matches = []
    for row, spans in enumerate(candidates.to_pylist()):
        codes = words.codes[words.offsets[row] : words.offsets[row + 1]]
        row_matches = []
        for span in spans or ():
            template_idx = span["template"]
            span_start = span["start"]
            start, end, score = _align_template(
                vocabulary[codes[span_start : span["end"]]].tolist(),
                template_tokens[template_idx].tolist(),
            )
            if score >= templates[template_idx].min_score:
                row_matches.append(
                    (
                        templates[template_idx].label,
                        template_idx,
                        span_start + start,
                        span_start + end,
                        score,
                    )
                )
        matches.append(sorted(set(row_matches), key=lambda match: (match[2], match[1])))
    return np.diff(words.offsets), matches


def _align_template(span: list[bytes], template: list[bytes]) -> tuple[int, int, float]:
    """Return the start and end of the match within the span, and the fraction of template words matched in order."""
    if span == template:
        return 0, len(span), 1.0
    blocks = SequenceMatcher(
        None, span, template, autojunk=False
    ).get_matching_blocks()[:-1]
    if not blocks:
        return 0, 0, 0.0
    return (
        blocks[0].a,
        blocks[-1].a + blocks[-1].size,
        sum(block.size for block in blocks) / len(template),
    )
