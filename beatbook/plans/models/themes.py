"""Topic modelling of crime reports by MO codes, premises and weapon.

Each report is treated as a short document whose terms are its MO, premises and weapon codes. Latent
Dirichlet allocation (LDA) learns a term distribution per topic and a topic distribution per report.
Each iteration of variational inference makes a full pass over the reports.

The updates and priors match Spark ML's online optimiser, which is slow on large numbers of short
documents because it processes them one at a time. Here reports with identical terms are
deduplicated and weighted by their count, each task runs vectorised inference on thousands of
documents at a time, and Spark aggregates the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size

from beatbook.errors import DataError
from beatbook.feeds import CRIME
from beatbook.functions.text import distinct_words
from beatbook.operators.grouping import aggregate
from beatbook.parallel import run_in_parallel
from beatbook.plans.curation.tables import read_curated
from beatbook.sources.scratch import materialize, create_scratch_folder
from beatbook.sources.snapshots import Run

_TERMS_EXPR = (
    f"transform({distinct_words('mocodes')}, code -> 'method:' || code)"
    " || array_compact(array('premises:' || premis_cd, 'weapon:' || weapon_used_cd))"
)
# A small offset gives a high initial learning rate; the usual value suits thousands of iterations.
_LEARNING_OFFSET = 1.0
_LEARNING_DECAY = 0.51
# A document has converged once the mean absolute change in its topic weights is at most this value.
_TOLERANCE = 1e-3


class TopicModel(NamedTuple):
    """An LDA model: the vocabulary `terms` and Dirichlet `weights` of shape (terms, topics)."""

    terms: pa.Array
    weights: np.ndarray

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> Self:
        """Load a model from a DataFrame produced by `to_frame`."""
        table = model_df.toArrow().sort_by("term")
        weights = pc.list_flatten(table["weights"]).to_numpy().reshape(len(table), -1)
        return cls(table["term"].combine_chunks(), weights)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per `term` with its per-topic `weights`."""
        table = pa.table({"term": self.terms, "weights": self.weights.tolist()})
        return spark.createDataFrame(table)


def extract_report_terms(crimes: DataFrame) -> DataFrame:
    """Return each crime's `dr_no` and distinct `terms`, e.g. 'method:0692' and 'premises:101'."""
    return crimes.selectExpr("dr_no", f"{_TERMS_EXPR} AS terms")


def fit_topic_model(
    reports: DataFrame, themes: int, steps: int, seed: int = 1
) -> TopicModel:
    """Fit an LDA model with `themes` topics to the output of `extract_report_terms`."""
    if themes < 2 or steps < 0:
        raise ValueError(f"cannot learn {themes} themes in {steps} steps")
    vocabulary = (
        reports.selectExpr("explode(terms) AS term")
        .distinct()
        .toArrow()
        .sort_by("term")
    )
    if not len(vocabulary):
        raise DataError(
            "no report has a method code, premises or weapon to learn themes from"
        )
    terms = vocabulary["term"].combine_chunks()
    document_counts = aggregate(
        reports.filter("size(terms) > 0"), ["terms"], "count(*) AS n"
    )
    documents = materialize(_encode_terms(document_counts, terms))
    weights = np.random.default_rng(seed).gamma(100, 1 / 100, (len(terms), themes))
    for step in range(1, steps + 1):
        learning_rate = (_LEARNING_OFFSET + step) ** -_LEARNING_DECAY
        weights = (1 - learning_rate) * weights + learning_rate * (
            1 / themes + _expected_uses(documents, weights)
        )
    return TopicModel(terms, weights)


def _encode_terms(reports: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Replace `terms` with vocabulary `ids`, dropping unknown terms.

    Each partition is sorted by term count so that reports of equal length are batched together.
    """

    def to_term_ids(terms: pa.Array) -> pa.Array:
        ids = pc.index_in(terms.flatten(), vocabulary)
        parent_indices = pc.list_parent_indices(terms).filter(ids.is_valid()).to_numpy()
        offsets = np.bincount(parent_indices + 1, minlength=len(terms) + 1).cumsum()
        return pa.ListArray.from_arrays(offsets, ids.drop_null())

    ids = arrow_udf(to_term_ids, "array<int>")("terms")
    return (
        reports.sortWithinPartitions(size("terms")).withColumn("ids", ids).drop("terms")
    )


def _expected_uses(documents: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Compute expected term-topic counts (the E-step), weighting each document by its count `n`."""
    infer = _make_inference_fn(weights)
    shape = weights.shape

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros(shape)
        for batch in batches:
            for row_indices, ids, _, phi in infer(batch["ids"]):
                phi *= batch["n"].to_numpy()[row_indices] / phi.sum(axis=0)
                for topic, topic_counts in enumerate(phi):
                    expected_counts[:, topic] += np.bincount(
                        ids.ravel(), topic_counts.ravel(), len(expected_counts)
                    )
        nonzero_indices = np.flatnonzero(expected_counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": expected_counts.flat[nonzero_indices]}
        )

    partial_counts = documents.mapInArrow(accumulate_counts, "cell bigint, uses double")
    totals = aggregate(partial_counts, ["cell"], "sum(uses) AS uses").toArrow()
    expected_counts = np.zeros(shape)
    expected_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return expected_counts


def _make_inference_fn(
    weights: np.ndarray,
) -> Callable[[pa.Array], Iterator[tuple[np.ndarray, ...]]]:
    """Build a function that infers topics for documents (lists of term ids), batched by length.

    For each length it yields the row indices, the term ids (term, document), the Dirichlet
    parameters `gamma` (topic, document) and the unnormalised topic responsibilities `phi`
    (topic, term, document). The helpers are nested so executors do not need this package installed.
    """
    num_topics = weights.shape[1]

    def exp_digamma(x: np.ndarray) -> np.ndarray:
        # Asymptotic series at x + 3, shifted back with the recurrence; accurate to five digits.
        z = x + 2.5
        series = z + (1 / 24 - 37 / 5760 / (z * z)) / z
        return series * np.exp(-1 / x - 1 / (x + 1) - 1 / (x + 2)) + 1e-100

    exp_elog_beta = (exp_digamma(weights) / exp_digamma(weights.sum(axis=0))).T.copy()

    def fit_gamma(term_weights: np.ndarray) -> np.ndarray:
        final_gamma = np.empty((num_topics, term_weights.shape[2]))
        gamma, doc_indices = np.ones_like(final_gamma), np.arange(term_weights.shape[2])
        active = np.ones(len(doc_indices), dtype=bool)
        while len(doc_indices):
            topic_weights = exp_digamma(gamma)
            prev_gamma = gamma
            inverse_norms = 1 / np.einsum("ktd,kd->td", term_weights, topic_weights)
            gamma = 1 / num_topics + topic_weights * np.einsum(
                "ktd,td->kd", term_weights, inverse_norms
            )
            converged = np.flatnonzero(
                active & ~(abs(gamma - prev_gamma).mean(axis=0) > _TOLERANCE)
            )
            final_gamma[:, doc_indices[converged]], active[converged] = (
                gamma[:, converged],
                False,
            )
            if active.mean() < 0.8:
                term_weights, gamma, doc_indices, active = (
                    values.compress(active, axis=-1)
                    for values in (term_weights, gamma, doc_indices, active)
                )
        return final_gamma

    def infer(id_lists: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        lengths = pc.list_value_length(id_lists).to_numpy()
        for length in np.unique(lengths[lengths > 0]):
            row_indices = np.flatnonzero(lengths == length)
            ids = (
                id_lists.take(row_indices)
                .flatten()
                .to_numpy()
                .reshape(-1, length)
                .T.astype(np.intp, "C")
            )
            term_weights = exp_elog_beta.take(ids, axis=1)
            gamma = fit_gamma(term_weights)
            yield row_indices, ids, gamma, term_weights * exp_digamma(gamma)[:, None]

    return infer


def describe_topics(
    spark: SparkSession, model: TopicModel, terms: int = 10
) -> DataFrame:
    """Return the top `terms` terms per topic (`theme`), with their rank (`place`) and `weight`."""
    term_distributions = model._replace(
        weights=model.weights / model.weights.sum(axis=0)
    ).to_frame(spark)
    rank_expr = (
        "row_number() OVER (PARTITION BY position ORDER BY weight DESC, term) AS place"
    )
    return (
        term_distributions.selectExpr(
            "term", "posexplode(weights) AS (position, weight)"
        )
        .selectExpr("position + 1 AS theme", rank_expr, "term", "weight")
        .filter(f"place <= {terms}")
    )


def infer_topic_distributions(model: TopicModel, reports: DataFrame) -> DataFrame:
    """Infer each report's topic distribution (`theme_mix`) and 1-based top topic (`main_theme`).

    The distribution sums to 1. Both columns are null for reports with no terms in the vocabulary.
    """
    infer = _make_inference_fn(model.weights)
    num_topics = model.weights.shape[1]

    def infer_proportions(ids: pa.Array) -> pa.Array:
        proportions = np.zeros((len(ids), num_topics))
        for row_indices, _, gamma, _ in infer(ids):
            proportions[row_indices] = (gamma / gamma.sum(axis=0)).T
        return pa.ListArray.from_arrays(
            np.arange(len(ids) + 1) * num_topics, proportions.ravel()
        )

    distributions = _encode_terms(reports, model.terms).select(
        "dr_no", arrow_udf(infer_proportions, "array<double>")("ids").alias("shares")
    )
    return distributions.selectExpr(
        "dr_no",
        "int(array_position(shares, nullif(array_max(shares), 0))) AS main_theme",
        "if(array_max(shares) > 0, shares, NULL) AS theme_mix",
    )


def train_and_publish_topics(
    crimes: DataFrame, folder: str, themes: int = 12, steps: int = 12
) -> DataFrame:
    """Train a topic model on curated crimes and return each report's topic distribution.

    The tables `model` (loadable with `TopicModel.from_frame`), `themes` and `mixes` are published
    to `folder` as a single snapshot, replacing the snapshot from any previous training run.
    """
    reports = materialize(extract_report_terms(crimes))
    model = fit_topic_model(reports, themes, steps)
    run = Run(crimes.sparkSession, folder)
    run_in_parallel(
        run.spark,
        lambda: run.stage("mixes", lambda: infer_topic_distributions(model, reports)),
        lambda: run.stage("themes", lambda: describe_topics(run.spark, model)),
        lambda: run.stage("model", lambda: model.to_frame(run.spark)),
    )
    return run.publish(["mixes", "themes", "model"]).read("mixes")


def mo_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each curated crime's distribution over 12 topics of MO, premises and weapon codes."""
    return train_and_publish_topics(
        read_curated(spark, data_dir, CRIME), create_scratch_folder(spark, "themes")
    )
