"""Language identification, including span detection in mixed-language text.

A word is a run of letters in a single script. Languages that do not use that script are excluded, and the
rest get a naive Bayes score from the word's character n-grams. The Viterbi algorithm then labels the
words of each text to maximize the total score, minus a penalty for each language switch.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm import arrays
from batchgate.llm.frames import (
    SLICE_BYTES,
    Batches,
    Columns,
    column,
    map_partitions,
    apply_arrow_udf,
    utf8_bytes,
    with_struct_fields,
)

UNDETERMINED = "und"

# Code point ranges of each script's Unicode blocks. All other letters belong to one additional catch-all script.
SCRIPTS = {
    "Latin": (
        (0x0041, 0x02AF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

_N_SCRIPTS = len(SCRIPTS) + 1
_ASCII_LETTERS = arrays.byte_class(rb"[A-Za-z]")
_COMBINING_MARK = _N_SCRIPTS + 1
_MAX_BUFFERED_LANGUAGES = 32
_SCORING_CHUNK_SIZE = 1 << 15
_WORD_SEPARATOR = ord(" ")
_MAX_NGRAM_SIZE = 4
_MIN_SCRIPT_SHARE = 0.02
_BACKGROUND_WEIGHT = 0.02
# Cap (in nats) on one word's evidence against a language, so that a name or loanword does not start a new span.
_MAX_WORD_EVIDENCE = 6.0
_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language weights of hashed n-grams in CSR format, and the scripts that each language uses.

    The entries for n-gram ``f`` are at ``offsets[f]:offsets[f + 1]``. For each entry, ``users`` holds the language
    index and ``lifts`` holds the gain in log probability over a language in which the n-gram was never observed.
    """

    languages: tuple[str, ...]
    offsets: np.ndarray
    users: np.ndarray
    lifts: np.ndarray
    uses_script: np.ndarray


def train(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    n_features: int = 1 << 17,
) -> LanguageModel:
    """Train a model from the n-gram counts of all labelled rows. Duplicate rows are counted each time.

    Any number of labels is supported. The model stores only the n-grams observed for each label, at most
    ``n_features`` regardless of table size. Empty or unlabelled input produces a model with no languages.
    """
    labelled = docs.select(
        utf8_bytes(text_col).alias("text"),
        column(lang_col).cast("string").alias("lang"),
    ).dropna()
    partial_counts = map_partitions(
        labelled, partial(_count_ngrams, n_features), "lang string, slot int, n double"
    )
    totals = partial_counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    totals = totals.sort_by([("slot", "ascending"), ("lang", "ascending")])
    languages = totals["lang"].unique().sort()
    lang_ids, slots, counts = (
        values.to_numpy()
        for values in (pc.index_in(totals["lang"], languages), *totals.columns[1:])
    )

    is_ngram = slots < n_features
    script_counts = np.zeros((len(languages), _N_SCRIPTS))
    script_counts[lang_ids[~is_ngram], slots[~is_ngram] - n_features] = counts[
        ~is_ngram
    ]
    lang_ids = lang_ids[is_ngram]
    slots = slots[is_ngram]
    counts = counts[is_ngram]
    probability = counts / np.bincount(lang_ids, counts)[lang_ids]
    # Smooth towards the mean distribution across languages, so that unseen n-grams favour no language.
    background = np.bincount(slots, probability)[slots] / max(len(languages), 1)
    return LanguageModel(
        languages=tuple(languages.to_pylist()),
        offsets=slots.searchsorted(np.arange(n_features + 1)),
        users=lang_ids,
        lifts=np.log1p((1 / _BACKGROUND_WEIGHT - 1) * probability / background).astype(
            np.float32
        ),
        uses_script=script_counts
        >= _MIN_SCRIPT_SHARE * np.maximum(script_counts.sum(1, keepdims=True), 1),
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    switch_penalty: float = 15.0,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, computed independently from each row's full text.

    ``spans`` partition the text into half-open ranges of 0-based code point offsets. ``lang_pred`` is the
    language whose spans contain the most letters, with ties broken alphabetically. ``score`` is the
    fraction of letters that are in that language's spans and scripts, multiplied by the probability that
    those spans are in that language. Text in a script that no language uses therefore scores 0.

    Null text, text with no letters, or a model with no languages yields ``und``, 0 and no spans.
    Duplicate rows get identical results. Texts are never truncated, so memory usage is proportional to words
    times languages. Empty input yields empty output. Existing columns with the same names are replaced.
    """
    slice_bytes = 4 * SLICE_BYTES // max(len(model.languages), 4)
    kernel = partial(_identify_batch, model, switch_penalty)
    return with_struct_fields(
        docs,
        apply_arrow_udf(kernel, _SCHEMA, utf8_bytes(text_col), slice_bytes=slice_bytes),
    )


def viterbi_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Viterbi decoding on a batch of texts and return each span's first word index and label, in order.

    ``scores`` has shape ``(n_labels, n_words)``, and ``offsets`` gives the text boundaries as word indices.
    """
    path_scores = _viterbi_forward(scores, offsets, penalty)
    n_words = path_scores.shape[1]
    # If a label trails the best by more than the penalty, the best path to it at the next word switches labels.
    switches = np.append(-1, np.flatnonzero(path_scores < path_scores.max(0) - penalty))
    non_empty = np.diff(offsets) > 0
    first = offsets[:-1][non_empty]
    last = offsets[1:][non_empty] - 1
    starts = [np.zeros(0, np.int64)]
    labels = [np.zeros(0, np.int64)]
    while len(last):
        label = path_scores[:, last].argmax(0)
        prev_last = (
            switches[switches.searchsorted(label * n_words + last) - 1]
            - label * n_words
        )
        starts.append(np.maximum(prev_last + 1, first))
        labels.append(label)
        first, last = first[prev_last >= first], prev_last[prev_last >= first]
    starts = np.concatenate(starts)
    labels = np.concatenate(labels)
    order = starts.argsort()
    return starts[order], labels[order]


def _viterbi_forward(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Compute the best score of a path ending at each word and label, up to a per-word constant.

    Vectorized across texts, which are sorted by descending length so that the active ones always form a prefix.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    n_active = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
    word_indices = offsets[longest_first][
        arrays.concat_ranges(0, n_active)
    ] + np.repeat(np.arange(len(n_active)), n_active)
    step_scores = scores.take(word_indices, axis=1)
    step_offsets = arrays.lengths_to_offsets(n_active).tolist()
    for prev_start, start, end in zip(step_offsets, step_offsets[1:], step_offsets[2:]):
        prev_scores = step_scores[:, prev_start : prev_start + end - start]
        step_scores[:, start:end] += np.maximum(
            prev_scores - prev_scores.max(0), -penalty
        )
    path_scores = np.empty_like(step_scores)
    path_scores[:, word_indices] = step_scores
    return path_scores


def _split_words(texts: pa.Array) -> arrays.SplitTexts:
    """Split texts into maximal runs of same-script letters, including any trailing combining marks."""
    data, offsets = arrays.flatten(texts)
    byte_classes = _ASCII_LETTERS.take(data).view(np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    char_classes, n_bytes = _map_characters(
        data[non_ascii].tobytes().decode(errors="surrogateescape"), _kind_and_size
    )
    byte_classes[non_ascii] = np.repeat(char_classes, n_bytes)
    marks = non_ascii[byte_classes[non_ascii] == _COMBINING_MARK]
    mark_starts = arrays.run_starts(
        marks - np.arange(len(marks)) + arrays.positions_to_rows(offsets, marks)
    )
    base_classes = np.where(
        np.isin(marks[mark_starts], offsets), 0, byte_classes[marks[mark_starts] - 1]
    )
    byte_classes[marks] = np.repeat(
        base_classes, np.diff(mark_starts, append=len(marks))
    )
    return arrays.split_runs(texts, byte_classes)


def _kind_and_size(character: str) -> tuple[int, int]:
    """Return a character's class (1-based script index for letters, ``_COMBINING_MARK`` or 0) and UTF-8 byte length."""
    char_class = (
        _COMBINING_MARK
        if unicodedata.category(character).startswith("M")
        else _char_features(character)[1] + 1
    )
    return char_class, len(character.encode(errors="surrogateescape"))


def _map_characters(text: str, func: Callable[[str], tuple[int, int]]) -> np.ndarray:
    """Map ``func`` over the text into an array of shape ``(2, len(text))``, calling it once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros((2, code_points.max(initial=0) + 1), np.int32)
    lookup[:, distinct_points] = np.array(
        [func(chr(code_point)) for code_point in distinct_points]
    ).T
    return lookup.take(code_points, axis=1)


class _WordFeatures:
    """Letter counts, scripts and character n-grams for an array of words."""

    def __init__(self, words: pa.Array):
        text = b" ".join([b"", *arrays.as_bytes(words), b""]).decode(errors="replace")
        self._folded, char_scripts = _map_characters(text, _char_features)
        self._word = (
            np.cumsum(
                np.frombuffer(text.encode("utf-32-le"), np.uint32) == _WORD_SEPARATOR
            )
            - 1
        )
        is_letter = char_scripts >= 0
        word_indices = self._word[is_letter]
        self.n_letters = np.bincount(word_indices, minlength=len(words))
        self.script = np.full(len(words), len(SCRIPTS))
        first_letters = arrays.run_starts(word_indices)
        self.script[word_indices[first_letters]] = char_scripts[is_letter][
            first_letters
        ]

    def grams(self, n_features: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word indices and hashed feature ids for each n-gram size. N-grams may start or end with a word boundary."""
        in_word = self._folded != _WORD_SEPARATOR
        characters = self._folded.astype(np.uint64)
        hashes, valid = arrays.mix64(characters), in_word
        for n in range(1, _MAX_NGRAM_SIZE + 1):
            yield self._word[: len(valid)][valid], (
                hashes[valid] % np.uint64(n_features)
            ).astype(np.int64)
            hashes = arrays.mix64(hashes[:-1] + characters[n:])
            valid = (
                in_word[:-1] | in_word[1:]
                if n == 1
                else valid[:-1] & in_word[n - 1 : -1]
            )


def _char_features(character: str) -> tuple[int, int]:
    """Return a character's normalized code point for n-grams and its script index, or -1 if it is not a letter."""
    code_point = ord(character)
    if not character.isalpha():
        return (
            code_point
            if unicodedata.category(character).startswith("M")
            else _WORD_SEPARATOR
        ), -1
    scripts = (
        i
        for i, blocks in enumerate(SCRIPTS.values())
        if any(low <= code_point <= high for low, high in blocks)
    )
    return ord(character.lower()[0]), next(scripts, len(SCRIPTS))


def _count_ngrams(n_features: int, batches: Batches) -> Iterator[Columns]:
    """Yield partial n-gram and script counts per language. Buffers are dense, so they are flushed early to bound memory."""
    counts_by_lang: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            if language not in counts_by_lang:
                if len(counts_by_lang) == _MAX_BUFFERED_LANGUAGES:
                    yield _nonzero_counts(*counts_by_lang.popitem())
                counts_by_lang[language] = np.zeros(n_features + _N_SCRIPTS)
            texts, counts = (
                batch["text"].filter(pc.equal(batch["lang"], language)),
                counts_by_lang[language],
            )
            for row_slice in arrays.iter_row_slices(
                arrays.flatten(texts)[1], SLICE_BYTES
            ):
                words = _split_words(texts[row_slice])
                features = _WordFeatures(words.distinct)
                word_counts = np.bincount(words.codes)
                for word_indices, feature_ids in features.grams(n_features):
                    counts[:n_features] += np.bincount(
                        feature_ids, word_counts[word_indices], n_features
                    )
                counts[n_features:] += np.bincount(
                    features.script, word_counts * features.n_letters, _N_SCRIPTS
                )
    yield from (
        _nonzero_counts(language, counts) for language, counts in counts_by_lang.items()
    )


def _nonzero_counts(language: str, counts: np.ndarray) -> Columns:
    slots = np.flatnonzero(counts)
    return pa.repeat(language, len(slots)), slots, counts[slots]


def _ngram_scores(model: LanguageModel, features: _WordFeatures) -> np.ndarray:
    """Sum the weights of each word's n-grams into an array of shape ``(n_languages, n_words)``."""
    n_languages = len(model.languages)
    scores = np.zeros(len(features.script) * n_languages, np.float32)
    chunk_size = max(_SCORING_CHUNK_SIZE // n_languages, 1)
    for word_indices, feature_ids in features.grams(len(model.offsets) - 1):
        for start in range(0, len(word_indices), chunk_size):
            chunk_words = word_indices[start : start + chunk_size]
            chunk_features = feature_ids[start : start + chunk_size]
            entry_starts = model.offsets.take(chunk_features)
            n_entries = model.offsets[1:].take(chunk_features) - entry_starts
            entries = arrays.concat_ranges(entry_starts, n_entries)
            flat_indices = np.repeat(
                (chunk_words - chunk_words[0]) * n_languages, n_entries
            ) + model.users.take(entries)
            sums = np.bincount(flat_indices, model.lifts.take(entries))
            scores[chunk_words[0] * n_languages :][: len(sums)] += sums
    return scores.reshape(-1, n_languages).T.copy()


def _word_scores(
    model: LanguageModel, features: _WordFeatures, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's per-language scores relative to the best, and a mask of the languages that use its script."""
    script_mask = model.uses_script[:, features.script] & (features.n_letters > 0)
    scores = _ngram_scores(model, features)
    best_scores = np.where(script_mask, scores, -np.inf).max(0)
    # Normalize, because each letter was scored once per n-gram size.
    relative_scores = np.clip(
        (scores - best_scores) / _MAX_NGRAM_SIZE, -_MAX_WORD_EVIDENCE, 0
    )
    mismatch_scores = np.where(script_mask.any(0), -2 * penalty - _MAX_WORD_EVIDENCE, 0)
    return (
        np.where(script_mask, relative_scores, mismatch_scores).astype(np.float32),
        script_mask,
    )


def _identify_batch(model: LanguageModel, penalty: float, texts: pa.Array) -> Columns:
    words = _split_words(texts)
    if not model.languages or not len(words.codes):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
    features = _WordFeatures(words.distinct)
    word_scores, script_mask = _word_scores(model, features, penalty)
    scores = word_scores.take(words.codes, axis=1)
    starts, labels = viterbi_spans(scores, words.offsets, penalty)

    span_rows = arrays.positions_to_rows(words.offsets, starts)
    letters_per_word = features.n_letters[words.codes]
    in_script = script_mask[
        np.repeat(labels, np.diff(starts, append=len(letters_per_word))), words.codes
    ]
    letters_per_lang = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        letters_per_lang,
        (span_rows, labels),
        np.add.reduceat(letters_per_word * in_script, starts),
    )
    predicted = letters_per_lang.argmax(1)
    n_letters = np.bincount(
        span_rows, np.add.reduceat(letters_per_word, starts), len(texts)
    )

    logits = np.zeros_like(letters_per_lang)
    is_predicted = labels == predicted[span_rows]
    np.add.at(
        logits,
        span_rows[is_predicted],
        np.add.reduceat(scores, starts, axis=1).T[is_predicted],
    )
    odds = np.exp(logits - logits.max(1, keepdims=True))
    probability = odds[np.arange(len(texts)), predicted] / odds.sum(1)

    lang_names = pa.array([*model.languages, UNDETERMINED])
    has_letters = n_letters[span_rows] > 0
    return (
        lang_names.take(np.where(n_letters > 0, predicted, len(model.languages))),
        probability * letters_per_lang.max(1) / np.maximum(n_letters, 1),
        _spans(
            texts,
            span_rows[has_letters],
            words.byte_starts[starts[has_letters]],
            lang_names.take(labels[has_letters]),
        ),
    )


def _spans(
    texts: pa.Array, span_rows: np.ndarray, byte_starts: np.ndarray, languages: pa.Array
) -> pa.Array:
    """Build contiguous spans that cover each text, converting byte offsets to code point offsets."""
    data, offsets = arrays.flatten(texts)
    first_spans = arrays.run_starts(span_rows)
    byte_starts[first_spans] = offsets[span_rows[first_spans]]
    byte_ends = np.minimum(
        np.append(byte_starts, len(data))[1:], offsets[span_rows + 1]
    )
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    text_start, start, end = (
        positions - continuations.searchsorted(positions)
        for positions in (offsets[span_rows], byte_starts, byte_ends)
    )
    spans = pa.StructArray.from_arrays(
        [languages, start - text_start, end - text_start], ["lang", "start", "end"]
    )
    return arrays.list_array(spans, span_rows.searchsorted(np.arange(len(texts) + 1)))
