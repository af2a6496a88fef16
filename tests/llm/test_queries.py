import hashlib
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from batchgate.llm import queries, queries_sql
from tests.llm import (
    test_decontamination,
    test_line_dedup,
    test_near_dedup,
    test_substring_dedup,
)
from tests.llm.corpus import alphanumeric_words, spaced_words
from tests.support import assert_matches_sql, rows

REPORT_QUERIES = [
    queries.document_languages,
    queries.bpe_round_trip,
    queries.license_report,
    queries.deduplicated_lines,
    queries.near_duplicate_groups,
    queries.quality_verdicts,
    queries.benchmark_leaks,
    queries.token_file_index,
    queries.archived_pages,
    queries.repeated_passages,
]


def read_ids_and_texts(corpus_dir):
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id")
    return docs["doc_id"].to_pylist(), docs["text"].to_pylist()


@pytest.mark.parametrize("report", REPORT_QUERIES)
def test_empty_tables_return_no_rows(spark, empty_corpus, report):
    assert report(spark, empty_corpus).collect() == []


def test_license_names(spark, odd_corpus):
    report = queries.license_report(spark, odd_corpus).drop("labels", "score")
    assert_matches_sql(report, queries_sql.LICENSE_NAMES, odd_corpus)


def test_benchmark_leaks(spark, odd_corpus):
    assert_matches_sql(
        queries.benchmark_leaks(spark, odd_corpus),
        queries_sql.BENCHMARK_LEAKS,
        odd_corpus,
    )


def test_archived_pages(spark, odd_corpus):
    assert_matches_sql(
        queries.archived_pages(spark, odd_corpus),
        queries_sql.ARCHIVED_PAGES,
        odd_corpus,
    )


def test_near_duplicate_groups(spark, odd_corpus):
    ids, texts = read_ids_and_texts(odd_corpus)
    expected = [
        (ids[n], n_shingles, ids[root], is_kept)
        for n, n_shingles, root, is_kept in test_near_dedup.brute_force_near_dedup(
            texts, 2, 80
        )
    ]
    assert rows(queries.near_duplicate_groups(spark, odd_corpus)) == expected


def test_repeated_passages(spark, odd_corpus):
    ids, texts = read_ids_and_texts(odd_corpus)
    expected = []
    for n, kept_bytes, spans in test_substring_dedup.brute_force_substring_dedup(
        texts, 50
    ):
        n_bytes = len((texts[n] or "").encode())
        expected.append(
            (
                ids[n],
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert rows(queries.repeated_passages(spark, odd_corpus)) == expected


def test_license_names_match_brute_force(spark, odd_corpus):
    label_by_phrase = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    expected = []
    for doc_id, text in zip(*read_ids_and_texts(odd_corpus)):
        words = alphanumeric_words(text)
        ngrams = (
            (start, " ".join(words[start:end]))
            for start in range(len(words))
            for end in (start + 2, start + 3)
        )
        matches = {
            start: label_by_phrase[ngram]
            for start, ngram in ngrams
            if ngram in label_by_phrase
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *position_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    assert (
        rows(queries.license_report(spark, odd_corpus).drop("labels", "score"))
        == expected
    )


def test_benchmark_leaks_match_brute_force(spark, odd_corpus):
    items = [
        (item["item_id"], item["text"])
        for item in pq.read_table(f"{odd_corpus}/benchmark.parquet").to_pylist()
    ]
    expected = []
    for doc_id, text in zip(*read_ids_and_texts(odd_corpus)):
        n_words, hits, ids, is_contaminated = (
            test_decontamination.brute_force_contamination(text, items, 10)
        )
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        expected.append((doc_id, n_words, len(hits), len(ids), digest, is_contaminated))
    assert rows(queries.benchmark_leaks(spark, odd_corpus)) == expected


def test_quality_verdicts_match_brute_force(spark, odd_corpus):
    expected = []
    for doc_id, text in zip(*read_ids_and_texts(odd_corpus)):
        words = spaced_words(text)
        lines = list(filter(spaced_words, (text or "").split("\n")))
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        n_repeat_words = len(
            {
                start + n
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for n in range(3)
            }
        )
        counts = (
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text or "")),
            len(lines) - len({*lines}),
        )
        expected.append(
            (
                doc_id,
                *counts,
                n_repeat_words,
                len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
            )
        )
    verdicts = queries.quality_verdicts(spark, odd_corpus).collect()
    assert sorted(row[:7] for row in verdicts) == expected and not any(
        row.kept and row.base_failed for row in verdicts
    )


def test_deduplicated_lines_match_brute_force(spark, tmp_path):
    footer = "Subscribe to our newsletter today"
    texts = [
        f"first\n{footer}",
        None,
        f"{footer}!!\n\nfirst\nfirs",
        f"{footer} now\n",
        "",
        f"é{footer[1:]}",
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    result_df = queries.deduplicated_lines(spark, str(tmp_path))
    assert rows(
        result_df, "doc_id", "text", "n_lines", "removed_lines"
    ) == test_line_dedup.brute_force_line_dedup(texts, 2, 20)
