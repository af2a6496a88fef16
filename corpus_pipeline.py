"""Corpus pipeline from raw documents to token ids: language ID, line dedup, near dedup, decontamination and BPE.

Every stage takes ``(spark, docs, data_dir)``. All stages except the last preserve their input columns,
regardless of column names. Every stage accepts an empty table, and texts are never truncated.
``data_dir`` contains the ``documents`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from batchgate.llm import bpe, language
from batchgate.llm.decontamination import decontaminate
from batchgate.llm.files import get_tokenizer_path
from batchgate.llm.frames import pack_columns, unpack_columns, write_table
from batchgate.llm.joins import unbounded_side
from batchgate.llm.line_dedup import dedup_lines
from batchgate.llm.near_dedup import drop_near_duplicates
from batchgate.llm.queries import BYTE_TOKENIZER
from batchgate.runtime.workspace import (
    freeing_checkpoints,
    new_scratch_path,
    scratch_folder,
)
from batchgate.sources.tables import load_table

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Predict ``lang`` with a model trained on the labelled documents, and drop documents in no known language.

    This drops null text, text without letters, and text that scores below ``MIN_LANGUAGE_SCORE``.
    If no document is labelled, documents containing letters are returned unchanged. Duplicate rows are preserved.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    identified_df = language.identify_language(pack_columns(docs), model).filter(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return unpack_columns(identified_df, lang=col("lang_pred"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and update ``n_chars``.

    Documents that lose all their words are dropped. Those that had no words, including null texts, are kept.
    """
    deduped_df = dedup_lines(pack_columns(docs, "doc_id"))
    should_keep = (size("removed_lines") == 0) | col("text").rlike(r"[^\x20\x09-\x0D]")
    return unpack_columns(
        deduped_df.filter(should_keep), n_chars=length("text").cast("long")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles, and keep one row per cluster: the smallest id.

    Line dedup has already removed most of the text that near-duplicates share, so a document that lost lines is
    also matched on its original text in ``documents``. Documents without words or without an id are kept.
    """
    source_df = load_table(spark, data_dir, "documents").select("doc_id", "text")
    line_hashes_expr = r"transform(split(text, '\n'), line -> xxhash64(line))"
    before_df = source_df.selectExpr("doc_id", f"{line_hashes_expr} AS lines")
    after_df = docs.selectExpr("doc_id", f"{line_hashes_expr} AS rest")
    has_removed_lines = (
        "size(rest) < size(lines) AND size(array_except(rest, lines)) = 0"
    )
    shortened_ids_df = (
        after_df.join(unbounded_side(before_df), "doc_id")
        .filter(has_removed_lines)
        .select("doc_id")
    )
    with scratch_folder(spark, "uncut") as scratch_path:
        original_texts_df = write_table(
            source_df.join(unbounded_side(shortened_ids_df), "doc_id", "semi"),
            scratch_path,
        )
        return drop_near_duplicates(docs, former_texts=original_texts_df)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Null texts are kept."""
    return decontaminate(docs, load_table(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, and flag in ``lossless`` whether the text round-trips.

    Null text is treated as an empty string.
    """
    encoded_df = bpe.round_trip(
        docs, bpe.ByteBPE.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    )
    return encoded_df.withColumn(
        "lossless", col("decoded") == coalesce("text", lit(""))
    ).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Intermediate results are written as Parquet and deleted once consumed."""
    return _run_stages(new_scratch_path(spark, "corpus"), STAGES, spark, data_dir)


def _run_stages(
    output_path: str, stages: list, spark: SparkSession, data_dir: str
) -> DataFrame:
    *upstream_stages, (name, stage) = stages
    with scratch_folder(spark, f"before-{name}") as input_path, freeing_checkpoints(
        spark
    ):
        docs = (
            _run_stages(input_path, upstream_stages, spark, data_dir)
            if upstream_stages
            else load_table(spark, data_dir, "documents")
        )
        return write_table(stage(spark, docs, data_dir), output_path)
