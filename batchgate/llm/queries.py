"""Queries that apply each corpus operator to a full table. Each takes ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``benchmark``, ``labels`` and ``pages`` as ``<name>.parquet``. Large outputs
are reported as digests. Vocabularies are loaded from the directory set by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, expr, lit

from batchgate.llm import (
    bpe,
    language,
    licenses,
    quality,
    quality_classifier,
    token_files,
    warc,
)
from batchgate.llm.decontamination import find_leaks
from batchgate.llm.files import get_tokenizer_path
from batchgate.llm.filter_audit import (
    HEURISTICS,
    audit_filters,
    flag_heuristic_failures,
)
from batchgate.llm.joins import unbounded_side
from batchgate.llm.license_texts import NAMES, TEMPLATES
from batchgate.llm.line_dedup import dedup_lines
from batchgate.llm.near_dedup import MinHash, near_duplicates
from batchgate.llm.substring_dedup import dedup_substrings
from batchgate.llm.tokenizing import tokenize
from batchgate.runtime.workspace import new_scratch_path
from batchgate.sources.tables import load_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans. A quarter are ``held_out`` of training to measure accuracy."""
    docs = load_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions = language.identify_language(
        docs, language.train(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "spans")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded text."""
    tokenizer = bpe.ByteBPE.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    return bpe.round_trip(
        load_table(spark, data_dir, "documents"), tokenizer
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document. The base columns count only name matches for MIT, Apache and GPL."""
    detections = licenses.detect_licenses(
        load_table(spark, data_dir, "documents"), TEMPLATES
    )
    name_matches = F.filter(
        "licenses",
        lambda match: match["template"].isin([TEMPLATES.index(name) for name in NAMES]),
    )
    return detections.select(
        "doc_id", "n_words", "licenses", name_matches.alias("base")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.score), 0D) AS score",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or within an edit distance of two."""
    return dedup_lines(load_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
        "text",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents that share 80% of their word bigrams."""
    return near_duplicates(
        load_table(spark, data_dir, "documents"),
        MinHash(shingle_words=2, min_percent=80),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the base rule and the rules learned from the quality labels."""
    docs = load_table(spark, data_dir, "documents")
    rule_results = quality.apply_rules(
        docs, quality.learn_rules(docs, load_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rule_results.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, and which items it matches."""
    leaks = find_leaks(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )
    return leaks.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read them back to report each document's offset and checksum."""
    docs = load_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "token-files")
    encoded = tokenize(
        docs,
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=END_OF_DOCUMENT_ID,
        by_word=True,
    )
    token_files.write_tokens(encoded, output_dir)
    return token_files.read_tokens(spark, output_dir).selectExpr(
        "doc_id",
        "start",
        f"length(token_ids) div {bpe.ID_TYPE.itemsize} AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, then read them back to report the record stored for each page."""
    output_dir = new_scratch_path(spark, "archives")
    warc.write_warc(load_table(spark, data_dir, "pages"), output_dir)
    return warc.build_page_index(warc.read_warc(spark, output_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that also occur in an earlier document."""
    return dedup_substrings(load_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that filters A to E remove per source in every ordering, and how many are good or toxic."""
    failures = flag_heuristic_failures(
        load_table(spark, data_dir, "documents"), ["source"]
    )
    labels_by_doc = load_table(spark, data_dir, "labels").groupBy("doc_id")
    label_flags = labels_by_doc.agg(
        expr("bool_or(quality = 1) AS is_good"), expr("bool_or(toxic = 1) AS is_toxic")
    )
    return audit_filters(
        failures.join(unbounded_side(label_flags), "doc_id", "left"),
        dict(zip("ABCDE", map(col, HEURISTICS))),
        part=col("source"),
        losses={"good_lost": col("is_good"), "toxic_lost": col("is_toxic")},
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good. A third of the labels are ``held_out`` to measure accuracy."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = quality_classifier.train(
        docs, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    return quality_classifier.classify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in ``fold`` when documents are split into ``of`` folds by id hash."""
    return coalesce(crc32(col("doc_id").cast("string")) % of == fold, lit(False))
