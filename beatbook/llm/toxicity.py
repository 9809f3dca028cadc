"""Score toxicity with FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Each weight has its own learning rate, and L1 regularisation keeps most weights at exactly zero, so
the model is small enough to broadcast (McMahan et al., "Ad click prediction: a view from the
trenches", 2013). Features are binary, so a long text does not dilute a few slurs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from beatbook.llm.batches import add_text_columns, map_groups, map_text_blocks
from beatbook.llm.inputs import is_in_fold, read_table
from beatbook.llm.training import sample_labelled_documents, build_score_report, sigmoid
from beatbook.llm.words import (
    hash_windows,
    hash_words,
    extract_letter_words,
    bounds_to_run_indices,
    count_values,
)
from beatbook.operators.grouping import aggregate
from beatbook.sources.scratch import materialize_with_metrics

MAX_EXAMPLES = 30_000
# Word offsets for each feature type: unigram, bigram and 1-skip bigram.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
# Each word's stem is also a feature, so the model generalises to other forms of the word.
STEM_LETTERS = 5
# Long texts have so many features that, in a smaller hash space, one would collide with a slur.
HASH_BITS = 32
# A feature is selected only if it occurs in this many toxic examples and its per-label counts reach
# this G statistic. Otherwise the model would overfit to incidental word pairs in each example.
MIN_SUPPORT = 2
MIN_EVIDENCE = 8.0
# A feature's support must also reach this fraction of the maximum feature count of the toxic
# examples (two per byte). This bounds the broadcast feature list regardless of example length.
MIN_SHARE = 2**-24
# Each task trains on this many examples, and the weights are averaged across tasks.
TASK_EXAMPLES = 16_000

_PREFILTER_BITS = 24


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The learning rate is `alpha / (beta + sqrt(sum(gradient**2)))`."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.01
    epochs: int = 12
    batch_examples: int = 16


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model: sorted feature `buckets`, their non-zero `weights` and the `bias`."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    ftrl: FtrlParams = FtrlParams(),
) -> ToxicityModel:
    """Train a classifier for `labels.toxic` on at most `max_examples` untruncated documents.

    Examples come from `sample_labelled_documents`. With no examples every score is 0.5; with only
    one class, every score is close to that class's label.
    """
    sample, metrics = materialize_with_metrics(
        sample_labelled_documents(docs, labels, "toxic", max_examples),
        "count_if(label = 1) AS toxic",
        "count_if(label = 0) AS clean",
        "coalesce(sum(label * (octet_length(text) + 1L)), 0) AS toxic_bytes",
    )
    min_support = max(MIN_SUPPORT, math.ceil(2 * metrics["toxic_bytes"] * MIN_SHARE))
    buckets = _select_feature_buckets(
        sample, metrics["toxic"], metrics["clean"], min_support
    )
    broadcast_buckets = docs.sparkSession.sparkContext.broadcast(buckets)
    num_tasks = max(1, math.ceil((metrics["toxic"] + metrics["clean"]) / TASK_EXAMPLES))
    # The last weight is the bias, modelled as a feature present in every example.
    num_features = len(buckets) + 1

    def featurize(texts: pa.Array) -> list[pa.Array]:
        text_indices, feature_indices = _match_known_buckets(
            texts, broadcast_buckets.value
        )
        return [
            pa.ListArray.from_arrays(
                text_indices.searchsorted(range(len(texts) + 1)), feature_indices
            )
        ]

    def fit_group(group: pa.Table) -> list[np.ndarray]:
        group = group.sort_by("key")
        features = group["features"].combine_chunks()
        group_labels = group["label"].to_numpy()
        weights = fit_ftrl(features, group_labels, num_features, ftrl)
        return [np.flatnonzero(weights), weights[weights != 0]]

    examples = add_text_columns(sample, featurize, "features array<bigint>").selectExpr(
        "key",
        "label",
        f"array_append(features, {num_features - 1}L) AS features",
        f"pmod(key, {num_tasks}) AS task",
    )
    fitted = map_groups(
        examples, "task", fit_group, "feature bigint, weight double"
    ).toArrow()
    weights = (
        np.bincount(
            fitted["feature"].to_numpy(), fitted["weight"].to_numpy(), num_features
        )
        / num_tasks
    )
    nonzero_indices = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        buckets[nonzero_indices], weights[nonzero_indices], float(weights[-1])
    )


def _select_feature_buckets(
    sample: DataFrame, num_toxic: int, num_clean: int, min_support: int
) -> np.ndarray:
    """Return the sorted buckets in at least `min_support` toxic examples that pass the G-test."""

    def count_all(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        text_indices, buckets = extract_hashed_features(batch["text"])
        return count_values(count_values(buckets << 24 | text_indices)[0] >> 24)

    def count_supported(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return count_values(
            _match_known_buckets(batch["text"], broadcast_buckets.value)[1]
        )

    def collect_doc_frequencies(
        label: int, count_fn, min_count: int
    ) -> list[np.ndarray]:
        counts = map_text_blocks(
            sample.filter(f"label = {label}"), count_fn, "id bigint, n bigint"
        )
        frequencies = (
            aggregate(counts, ["id"], "sum(n) AS n")
            .filter(f"n >= {min_count}")
            .toArrow()
        )
        return [column.to_numpy() for column in frequencies.sort_by("id").columns]

    buckets, toxic_counts = collect_doc_frequencies(1, count_all, min_support)
    broadcast_buckets = sample.sparkSession.sparkContext.broadcast(buckets)
    clean_counts = np.bincount(
        *collect_doc_frequencies(0, count_supported, 1), len(buckets)
    )
    observed = np.array(
        [
            [toxic_counts, num_toxic - toxic_counts],
            [clean_counts, num_clean - clean_counts],
        ]
    )
    expected = (
        observed.sum(axis=0)
        * observed.sum(axis=1, keepdims=True)
        / max(1, num_toxic + num_clean)
    )
    ratios = np.divide(
        observed, expected, out=np.ones_like(expected), where=observed > 0
    )
    return buckets[2 * (observed * np.log(ratios)).sum(axis=(0, 1)) >= MIN_EVIDENCE]


def fit_ftrl(
    features: pa.ListArray, labels: np.ndarray, num_features: int, ftrl: FtrlParams
) -> np.ndarray:
    """Fit `num_features` weights with FTRL-proximal, given each example's active feature indices."""
    z, grad_sq_sums = np.zeros((2, num_features))

    def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
        soft_thresholded = np.maximum(np.abs(z[indices]) - ftrl.l1, 0)
        curvature = (ftrl.beta + np.sqrt(grad_sq_sums[indices])) / ftrl.alpha + ftrl.l2
        return -np.sign(z[indices]) * soft_thresholded / curvature

    batches = []
    for start in range(0, len(features), ftrl.batch_examples):
        batch = slice(start, start + ftrl.batch_examples)
        active, col_indices = np.unique(
            features[batch].flatten().to_numpy(), return_inverse=True
        )
        batches.append(
            (
                active,
                col_indices,
                bounds_to_run_indices(features[batch].offsets.to_numpy()),
                labels[batch],
            )
        )

    for active, col_indices, row_indices, batch_labels in batches * ftrl.epochs:
        weights = compute_weights(active)
        errors = (
            sigmoid(np.bincount(row_indices, weights[col_indices], len(batch_labels)))
            - batch_labels
        )
        gradient = np.bincount(col_indices, errors[row_indices], len(active))
        grad_norm_delta = np.sqrt(grad_sq_sums[active] + gradient**2) - np.sqrt(
            grad_sq_sums[active]
        )
        z[active] += gradient - grad_norm_delta / ftrl.alpha * weights
        grad_sq_sums[active] += gradient**2
    return compute_weights(slice(None))


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every feature occurrence."""
    words = extract_letter_words(texts)
    word_hashes = hash_words(words.distinct)[words.codes]
    stem_hashes = hash_words(pc.utf8_slice_codeunits(words.distinct, 0, STEM_LETTERS))[
        words.codes
    ]
    windows = [
        hash_windows(word_hashes, words.owners, offsets) for offsets in NGRAM_OFFSETS
    ]
    windows.append(hash_windows(stem_hashes, words.owners, (0,)))
    hashes, starts = map(np.concatenate, zip(*windows))
    return words.owners[starts], (hashes >> (64 - HASH_BITS)).view(np.int64)


def _match_known_buckets(
    texts: pa.Array, known_buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct matching (text index, `known_buckets` index) pairs, in text order."""
    text_indices, buckets = extract_hashed_features(texts)
    # Prefilter on the leading bits so that most features skip the lookup.
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[known_buckets >> (HASH_BITS - _PREFILTER_BITS)] = True
    candidates = np.flatnonzero(
        prefilter.take(buckets >> (HASH_BITS - _PREFILTER_BITS))
    )
    feature_indices = (
        pc.index_in(buckets[candidates], pa.array(known_buckets))
        .fill_null(-1)
        .to_numpy()
    )
    pairs, _ = count_values(
        (text_indices[candidates] << 32 | feature_indices)[feature_indices >= 0]
    )
    return pairs >> 32, pairs & 0xFFFFFFFF


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the full `text` is toxic; no other column is read.

    Text that is null, empty or has no letters is scored from the bias alone. Identical texts get
    identical scores.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        text_indices, feature_indices = _match_known_buckets(
            texts, broadcast_model.value.buckets
        )
        logits = np.bincount(
            text_indices, broadcast_model.value.weights[feature_indices], len(texts)
        )
        return [sigmoid(logits + broadcast_model.value.bias)]

    return add_text_columns(docs, score_batch, "score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained with a third of the labels held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = is_in_fold(1, folds=3)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return build_score_report(score_toxicity(docs, model), held_out)
