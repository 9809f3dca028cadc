"""Document quality scoring with a byte-level convolutional network.

The network is trained with local SGD: in each epoch, every task updates the shared weights on its
own partition of the sample, and the results are averaged (Stich, "Local SGD converges fast and
communicates little", 2019).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from beatbook.llm.batches import add_text_columns, map_groups, to_utf8_bytes
from beatbook.llm.byte_network import (
    ForwardPass,
    Weights,
    train_with_adam,
    init_weights,
)
from beatbook.llm.inputs import is_in_fold, read_table
from beatbook.llm.training import sample_labelled_documents, build_score_report
from beatbook.sources.scratch import materialize_with_metrics

MAX_EXAMPLES = 10_000


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters. The learning rate decays linearly over `passes` epochs."""

    passes: int = 5
    steps: int = 80
    batch_examples: int = 16
    rate: float = 0.01
    task_bytes: int = 2**23
    seed: int = 0


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> Weights:
    """Train a model to predict `labels.quality` on a sample of up to `max_examples` full documents.

    With no examples, every score is 0.5. With a single class, every score is close to that label.
    """
    sample_df, metrics = materialize_with_metrics(
        sample_labelled_documents(docs, labels, "quality", max_examples),
        "coalesce(sum(octet_length(text) + 1), 0) AS bytes",
    )
    num_tasks = math.ceil(metrics["bytes"] / schedule.task_bytes)
    weights = init_weights(schedule.seed)
    if not num_tasks:
        return weights
    train_df = sample_df.selectExpr("*", f"int(pmod(key, {num_tasks})) AS task")
    train_df = train_df.repartitionById(num_tasks, "task")
    for epoch in range(schedule.passes):
        weights = _train_epoch(weights, train_df, schedule, epoch)
    return weights


def _train_epoch(
    weights: Weights, train_df: DataFrame, schedule: TrainingSchedule, epoch: int
) -> Weights:
    def train_partition(examples: pa.Table) -> list:
        examples = examples.sort_by("key")
        order = np.random.default_rng([schedule.seed, epoch]).permutation(len(examples))
        batches = np.resize(
            order, (schedule.steps, min(len(order), schedule.batch_examples))
        )
        learning_rate = schedule.rate * (1 - epoch / schedule.passes)
        texts = to_utf8_bytes(examples["text"])
        labels = examples["label"].to_numpy()
        local_weights = train_with_adam(weights, texts, labels, batches, learning_rate)
        return [[values.ravel()] for values in local_weights.values()]

    schema = ", ".join(f"{name} array<float>" for name in weights)
    task_weights = map_groups(train_df, "task", train_partition, schema).toArrow()
    return {
        name: np.stack(task_weights[name].to_numpy()).mean(axis=0).reshape(values.shape)
        for name, values in weights.items()
    }


def score_quality(docs: DataFrame, weights: Weights) -> DataFrame:
    """Add `score`, the probability that the full `text` is high quality. No other column is read.

    Null text is scored as an empty string. Identical texts get the same score, up to rounding.
    """
    return add_text_columns(
        docs,
        lambda texts: [ForwardPass(weights, to_utf8_bytes(texts)).scores],
        "score double",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality using a model trained with one of four folds held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = is_in_fold(2, folds=4)
    weights = fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return build_score_report(score_quality(docs, weights), is_held_out)
