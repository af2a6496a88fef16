"""Quality filtering with fixed rules and a learned decision list, using only built-in DataFrame functions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, xxhash64

from batchgate.functions.sql import quote
from batchgate.llm import decision_list
from batchgate.llm.decision_list import DecisionList
from batchgate.llm.frames import column, let, with_struct_fields

BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Features available to learned rules. All are ratios, so that rules apply to texts of any length.
FEATURES = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "non_letter_share": "n_non_letters / greatest(word_chars, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "closed_line_share": "n_closed_lines / greatest(n_lines, 1)",
}

_WHITESPACE = r"\\x20\\x09-\\x0D"
_WINDOW_WORDS = 3
_POSITION_BITS = 31


def compute_quality_features(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add counts computed over each row's full text, the ``FEATURES`` columns, and ``base_failed``.

    Words are split on ASCII whitespace, and blank lines are not counted.
    ``word_chars`` counts the code points in words, ``n_symbols`` the characters in ``#*$%&|<>``, ``n_dup_lines``
    the lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by any trigram that occurs
    more than once in the text. Null or empty text gets 0 for every count and fails the base rule.
    """
    counts_sql = f"""named_struct(
        'n_words', bigint(size(words)),
        'word_chars', bigint(length(array_join(words, ''))),
        'n_symbols', bigint(regexp_count(whole, '[#*$%&|<>]')),
        'n_dup_lines', bigint(size(lines) - size(array_distinct(lines))),
        'n_repeat_words', {_count_repeated_words()},
        'n_lines', bigint(size(lines)),
        'n_closed_lines', bigint(size(filter(lines, line -> right(rtrim(' \\t\\r', line), 1) IN ('.', '!', '?', '"')))),
        'n_capitals', bigint(regexp_count(whole, '\\\\p{{Lu}}')),
        'n_non_letters', bigint(regexp_count(whole, '[^\\\\p{{L}}{_WHITESPACE}]')))"""
    counts_sql = let(
        "lines",
        f"filter(split(whole, '\\n'), line -> line RLIKE '[^{_WHITESPACE}]')",
        counts_sql,
    )
    counts_sql = let(
        "words", f"regexp_extract_all(whole, '[^{_WHITESPACE}]+', 0)", counts_sql
    )
    counts_sql = let("whole", f"coalesce({quote(text_col)}, '')", counts_sql)
    # The generator blocks predicate pushdown, so a downstream filter does not recompute the counts.
    with_counts = with_struct_fields(docs, expr(f"explode(array({counts_sql}))"))
    return with_counts.withColumns(
        {
            name: expr(sql)
            for name, sql in {**FEATURES, "base_failed": BASE_RULE}.items()
        }
    )


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 20_000,
) -> DecisionList:
    """Learn rules to reject documents that pass the base rule but are labelled 0.

    The training sample is the ``max_examples`` labelled documents with the smallest id hashes. Null
    labels and ids are ignored, and a document with several labels takes the lowest. No rules are learned
    unless the sample has both good and bad examples.
    """
    id_hash = xxhash64("id")
    valid_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    ).dropna()
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    valid_labels = (
        valid_labels.groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts, "id", "semi")
    )
    sample = broadcast(valid_labels.orderBy(id_hash, "id").limit(max_examples))
    features = compute_quality_features(texts.join(sample, "id")).select(
        id_hash.alias("lot"), "base_failed", "label", *FEATURES
    )
    rows = features.orderBy(*features.columns).limit(max_examples).collect()
    examples = np.array(
        [row[2:] for row in rows if not row.base_failed], float
    ).reshape(-1, len(FEATURES) + 1)
    return decision_list.learn_decision_list(
        list(FEATURES), examples[:, 1:], examples[:, 0] == 0
    )


def apply_rules(
    docs: DataFrame, rules: DecisionList, *, text_col: str = "text"
) -> DataFrame:
    """Add the ``compute_quality_features`` columns, ``rejected_by`` (``base``, a rule's text or null) and ``kept``.

    Each row is evaluated on its own full text, of any length, so duplicate rows get the same result. Null text has
    no words and fails the base rule. Empty input gives empty output, and added columns overwrite existing columns
    of the same name.
    """
    reason = expr(f"if(base_failed, 'base', {rules.first_rule_sql()})")
    return compute_quality_features(docs, text_col=text_col).withColumns(
        {"rejected_by": reason, "kept": reason.isNull()}
    )


def _count_repeated_words() -> str:
    """Return SQL that counts the ``words`` covered by a repeated n-gram, in O(n log n) time.

    Sorting integers is much faster than sorting strings, so n-grams are first sorted as hashes with their
    position packed into the low bits. Only those with a duplicate hash are then sorted and compared as strings.
    """
    ngram = ", ".join(f"words[i + {n}]" for n in range(_WINDOW_WORDS))
    starts = f"sequence(0, size(words) - {_WINDOW_WORDS})"
    packed_hashes = f"sort_array(transform({starts}, i -> shiftleft(xxhash64({ngram}), {_POSITION_BITS}) | i))"
    duplicate_hashes = let(
        "sorted",
        packed_hashes,
        _filter_adjacent_duplicates(f"shiftright({{}}, {_POSITION_BITS})"),
    )
    positions = f"transform({duplicate_hashes}, packed -> int(packed & {(1 << _POSITION_BITS) - 1}))"
    candidate_ngrams = f"sort_array(transform({positions}, i -> named_struct('text', concat_ws(' ', {ngram}), 'start', i)))"
    repeated_starts = let(
        "sorted",
        candidate_ngrams,
        f"sort_array({_filter_adjacent_duplicates('{}.text')}.start)",
    )
    new_word_counts = f"transform(starts, (start, i) -> least(start - get(starts, i - 1), {_WINDOW_WORDS}))"
    total = let(
        "starts",
        repeated_starts,
        f"aggregate({new_word_counts}, 0L, (total, n) -> total + n)",
    )
    return f"if(size(words) <= {_WINDOW_WORDS}, 0L, {total})"


def _filter_adjacent_duplicates(key_format: str) -> str:
    """Return SQL for the elements of ``sorted`` that have the same key as an adjacent element.

    ``key_format`` is a format string for the key expression, with one placeholder for the element.
    """
    prev_key = key_format.format("get(sorted, i - 1)")
    next_key = key_format.format("get(sorted, i + 1)")
    return f"filter(sorted, (element, i) -> {key_format.format('element')} IN ({prev_key}, {next_key}))"
