"""Language identification for documents and for spans within mixed-language documents.

A word's script determines its candidate languages, which are scored using character n-grams.
Viterbi decoding then finds the highest-scoring label sequence, with a penalty for each language
switch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from beatbook.errors import DataError
from beatbook.llm.batches import (
    BLOCK_BYTES,
    add_text_columns,
    map_text_blocks,
    to_string_list,
    sanitized_text_column,
)
from beatbook.llm.inputs import is_in_fold, read_table
from beatbook.llm.scripts import SCRIPTS, to_code_points
from beatbook.llm.words import (
    LetterWords,
    counts_to_bounds,
    dictionary,
    extract_letter_words,
    count_values,
)
from beatbook.operators.grouping import aggregate
from beatbook.sources.scratch import materialize_with_metrics

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NUM_BUCKETS = 2**16
# Above this many labels the model would exceed 128 MB, and `lang` is unlikely to hold languages.
MAX_LANGUAGES = 512
# A language is a candidate for the scripts that make up at least this fraction of its letters.
MIN_SCRIPT_SHARE = 0.02
# In nats. Per-word evidence is capped below the switch penalty so a lone name cannot start a span.
MAX_WORD_EVIDENCE = 8.0
SWITCH_PENALTY = 14.0

# Weight of the mean distribution across languages when smoothing each n-gram distribution.
_SMOOTHING = 0.01
# Scores are quantised to multiples of this many nats, so that sums and ties are exact.
_SCORE_UNIT = 1 / 64
_EXCLUDED_SCORE = -(2**24)
_LANE_WORDS = 128
_NUM_FEATURES = NUM_BUCKETS + 1 + len(SCRIPTS)
# Multiplier for 32-bit Fibonacci hashing.
_GOLDEN_RATIO = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class LanguageModel:
    """Model parameters learned by `fit_language_model`. Languages are in sorted order."""

    languages: list[str]
    log_likelihoods: np.ndarray  # indexed by [n-gram bucket, language]
    candidates: np.ndarray  # indexed by [language, script]


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on the full `text` of each row with a non-null `lang` and at least one letter."""
    labelled = docs.filter("lang IS NOT NULL").select("lang", sanitized_text_column())
    partial_counts = map_text_blocks(
        labelled, _count_features, "lang string, feature int, n double"
    )
    materialized, metrics = materialize_with_metrics(
        aggregate(partial_counts, ["lang", "feature"], "sum(n) AS n"),
        "count(DISTINCT lang) AS languages",
    )
    if metrics["languages"] > MAX_LANGUAGES:
        raise DataError(
            f"lang has {metrics['languages']} values; a model holds {MAX_LANGUAGES}"
        )
    count_table = materialized.toArrow()
    languages, codes = dictionary(count_table["lang"].combine_chunks())
    counts = np.zeros((len(languages), _NUM_FEATURES))
    counts[codes, count_table["feature"].to_numpy()] = count_table["n"].to_numpy()
    ngram_counts, _, letter_counts = np.hsplit(
        counts[pc.sort_indices(languages).to_numpy()], [NUM_BUCKETS, NUM_BUCKETS + 1]
    )

    ngram_probs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    background = (ngram_probs.sum(axis=0) + 1 / NUM_BUCKETS) / (len(languages) + 1)
    log_likelihoods = np.zeros((NUM_BUCKETS + 1, len(languages)), np.float32)
    log_likelihoods[:NUM_BUCKETS] = np.log(
        (1 - _SMOOTHING) * ngram_probs + _SMOOTHING * background
    ).T
    candidates = letter_counts >= MIN_SCRIPT_SHARE * letter_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(sorted(to_string_list(languages)), log_likelihoods, candidates)


def _count_features(block: pa.RecordBatch) -> list:
    """Count n-gram bucket and script features per language. Scripts are indexed after buckets."""
    words = extract_letter_words(block["text"])
    languages, codes = dictionary(block["lang"])
    word_labels = codes.astype(np.int64)[words.owners]
    size = len(languages) * _NUM_FEATURES
    counts = np.zeros(size)
    counts += np.bincount(
        word_labels * _NUM_FEATURES + NUM_BUCKETS + 1 + words.scripts,
        words.lengths,
        size,
    )

    word_keys, word_counts = count_values(word_labels << 32 | words.codes)
    buckets, bounds = _hash_ngrams(words.distinct.take(word_keys & 0xFFFFFFFF))
    row_offsets, weights = (
        np.repeat(values, np.diff(bounds))
        for values in (word_keys >> 32, word_counts * 1.0)
    )
    row_offsets *= _NUM_FEATURES
    for bucket_ids in buckets:
        counts += np.bincount(row_offsets + bucket_ids, weights, size)
    nonzero_idx = np.flatnonzero(counts)
    return [
        languages.take(nonzero_idx // _NUM_FEATURES),
        nonzero_idx % _NUM_FEATURES,
        counts[nonzero_idx],
    ]


def _hash_ngrams(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at each character for every n-gram length, and the word bounds.

    Words are padded with a space on each side. N-grams that extend past the padding are assigned
    the sentinel bucket `NUM_BUCKETS`.
    """
    bounds = counts_to_bounds(pc.utf8_length(words).to_numpy() + 2)
    code_points = to_code_points(
        f" {'  '.join(to_string_list(words))}{' ' * MAX_NGRAM_LENGTH}"
    )
    hashes = np.zeros(bounds[-1], np.uint32)
    buckets = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes ^= hashes >> 15
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= _GOLDEN_RATIO
        buckets.append(hashes // (2**32 // NUM_BUCKETS))
        buckets[-1][bounds[1:, None] - 1 - np.arange(offset)] = NUM_BUCKETS
    return buckets, bounds


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns, computed only from each row's full `text`.

    Each span has a `lang` and a zero-based character range [`start`, `end`). `lang_pred` is the
    language whose spans contain the most letters, with ties broken by sort order. `score` is that
    language's fraction of the letters times the model's confidence in its spans. The result is
    'und' with score 0 if the text is null or has no letters, or if the model has no languages.
    Words in an unknown script score equally for all languages. Duplicate rows get the same result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    penalty = round(switch_penalty / _SCORE_UNIT)
    return add_text_columns(
        docs,
        lambda texts: list(
            zip(*_identify_block(texts, broadcast_model.value, penalty))
        ),
        "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>",
        block_bytes=BLOCK_BYTES // (1 + len(model.languages) // 8),
    )


def _identify_block(
    texts: pa.Array, model: LanguageModel, penalty: int
) -> Iterator[tuple]:
    words = extract_letter_words(texts)
    if not model.languages or not len(words.distinct):
        yield from [(UNDETERMINED, 0.0, [])] * len(texts)
        return
    scores = _score_words(words, model)
    word_ends = words.starts + words.lengths
    for spans in decode_viterbi_spans(scores, words.bounds, penalty):
        if not spans:
            yield UNDETERMINED, 0.0, []
            continue
        letter_counts = np.zeros(len(model.languages))
        for start, end, label in spans:
            letter_counts[label] += words.lengths[start:end].sum()
        predicted = letter_counts.argmax()
        evidence = sum(
            scores[:, start:end].sum(axis=1)
            for start, end, label in spans
            if label == predicted
        )
        odds = np.exp((evidence - evidence.max()) * _SCORE_UNIT)
        yield (
            model.languages[predicted],
            letter_counts[predicted]
            / letter_counts.sum()
            * odds[predicted]
            / odds.sum(),
            [
                (words.starts[start], word_ends[end - 1], model.languages[label])
                for start, end, label in spans
            ],
        )


def _score_words(words: LetterWords, model: LanguageModel) -> np.ndarray:
    """Score each word in every language, relative to the word's best candidate language."""
    buckets, bounds = _hash_ngrams(words.distinct)
    char_scores = sum(
        model.log_likelihoods.take(bucket_ids, axis=0) for bucket_ids in buckets
    )
    word_scores = np.array(
        [np.add.reduceat(column, bounds[:-1]) for column in char_scores.T]
    )
    scripts = np.zeros(len(words.distinct), np.uint8)
    scripts[words.codes] = words.scripts
    is_candidate = model.candidates[:, scripts]
    is_unknown_script = ~is_candidate.any(axis=0)
    is_candidate[:, is_unknown_script], word_scores[:, is_unknown_script] = True, 0
    # N-grams of all lengths cover the same letters, so their evidence is averaged.
    log_ratios = (
        word_scores - np.where(is_candidate, word_scores, -np.inf).max(axis=0)
    ) / MAX_NGRAM_LENGTH
    scores = np.where(
        is_candidate,
        np.rint(np.maximum(log_ratios, -MAX_WORD_EVIDENCE) / _SCORE_UNIT),
        _EXCLUDED_SCORE,
    )
    return scores.astype(np.int32).take(words.codes, axis=1)


def decode_viterbi_spans(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> Iterator[list[tuple[int, int, int]]]:
    """Yield each text's Viterbi path as a list of (start, end, label) word spans.

    `scores` is an integer array indexed by [label, word].
    """
    path_scores = _viterbi_forward(scores, bounds, penalty)
    # The best path switches to a label after the last word where that label trailed the best score
    # by more than the penalty.
    switch_points = [np.flatnonzero(row < -penalty) for row in path_scores]
    for start, end in pairwise(bounds.tolist()):
        spans = []
        while end > start:
            label = int(path_scores[:, end - 1].argmax())
            idx = switch_points[label].searchsorted(end)
            span_start = (
                max(start, int(switch_points[label][idx - 1]) + 1) if idx else start
            )
            spans.append((span_start, end, label))
            end = span_start
        yield spans[::-1]


def _viterbi_forward(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the best path score ending at each label and word, relative to the best at that word.

    Words are split into fixed-size lanes for vectorised processing. Each lane starts from a guessed
    state and is recomputed until that state matches the final state of the previous lane. Score
    gaps are clamped to the penalty at each step, so the effect of the guess fades quickly and two
    passes usually give the exact result.
    """
    num_labels, num_words = scores.shape
    num_lanes = math.ceil((num_words + 1) / _LANE_WORDS)
    floors = np.full(num_lanes * _LANE_WORDS, -penalty, np.int32)
    floors[bounds] = 0
    floors = floors.reshape(num_lanes, _LANE_WORDS).T
    padded = np.pad(scores, [(0, 0), (0, num_lanes * _LANE_WORDS - num_words)])
    emissions = (
        padded.reshape(num_labels, num_lanes, _LANE_WORDS).transpose(2, 0, 1).copy()
    )
    path_scores = np.empty_like(emissions)
    initial_states = np.zeros_like(emissions[0])
    stale_lanes = np.arange(num_lanes)
    while len(stale_lanes):
        lane_scores = emissions.take(stale_lanes, axis=2)
        state = initial_states[:, stale_lanes]
        for step_scores, floor in zip(lane_scores, floors.take(stale_lanes, axis=1)):
            step_scores += np.maximum(state, floor)
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        path_scores[:, :, stale_lanes] = lane_scores
        final_states = np.maximum(path_scores[-1, :, :-1], floors[0, 1:])
        stale_lanes = 1 + np.flatnonzero(
            (final_states != initial_states[:, 1:]).any(axis=0)
        )
        initial_states[:, 1:] = final_states
    return path_scores.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_words]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language and spans, holding one of four folds out of training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_in_fold(2, folds=4)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    predictions = identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return predictions.drop("text")
