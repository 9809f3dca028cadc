"""Shared helpers for the document classifiers: training data sampling and score reporting."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from beatbook.llm.batches import sanitized_text_column
from beatbook.operators.grouping import aggregate

THRESHOLD = 0.7


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled documents as a hash `key`, the full `text` and `label`.

    Ids are sampled by hash, so the sample is deterministic. Labels other than 0 and 1, null labels
    and null ids are ignored. If an id has several labels or texts, the maximum is used. Examples
    with the same text and label are deduplicated.
    """
    valid_labels = labels.filter(f"doc_id IS NOT NULL AND {label_col} IN (0, 1)")
    doc_labels = aggregate(valid_labels, ["doc_id"], f"int(max({label_col})) AS label")
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    sampled_docs = docs.select("doc_id", sanitized_text_column()).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = aggregate(sampled_docs, ["doc_id", "label"], "max(text) AS text")
    return examples.selectExpr(
        "xxhash64(text, label) AS key", "text", "label"
    ).distinct()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def build_score_report(scored_docs: DataFrame, held_out: Column) -> DataFrame:
    """Return each document's `score`, `held_out` flag and `predicted` label."""
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored_docs.select("doc_id", held_out.alias("held_out"), "score", predicted)
