"""Tests for the toxicity and quality models. The toxic terms and low-quality text are synthetic."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from beatbook.llm import byte_network
from beatbook.llm.byte_network import ForwardPass, init_weights
from beatbook.llm.inputs import read_table
from beatbook.llm.quality_model import (
    TrainingSchedule,
    fit_quality,
    quality_scores,
    score_quality,
)
from beatbook.llm.toxicity import (
    FtrlParams,
    fit_toxicity,
    fit_ftrl,
    score_toxicity,
    toxicity_scores,
)
from beatbook.llm.training import sample_labelled_documents
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
    create_docs_df,
)
from tests.rows import create_df_from_tuples


def create_labels_df(spark, label_column, rows):
    return create_df_from_tuples(spark, f"doc_id bigint, {label_column} int", rows)


def collect_scores(scored_df):
    return [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]


def test_sampling_respects_limit_and_ignores_invalid_labels(spark):
    docs = create_docs_df(
        spark, zip([1, 1, 2, 3, 4, 5, None], ["A", "a", "a", None, "d", "e", "f"])
    )
    label_rows = [(1, 0), (1, 1), (2, 1), (3, 0), (4, None), (5, 7), (None, 1)]
    labels_df = create_labels_df(spark, "toxic", label_rows)
    sample_df = sample_labelled_documents(
        with_conflicting_columns(docs, "label", "key"), labels_df, "toxic", 10
    )
    assert collect_sorted_rows(sample_df, "text", "label") == [("", 0), ("a", 1)]
    assert sample_labelled_documents(docs, labels_df, "toxic", 1).count() == 1


def test_ftrl_matches_published_update_rule():
    rng = random.Random(0)
    params = FtrlParams(epochs=2, batch_examples=1)
    rows = [rng.sample(range(30), 4) for _ in range(200)]
    labels = [int(0 in row) for row in rows]
    z, n = [0.0] * 31, [0.0] * 31

    def compute_weight(i):
        denominator = (params.beta + math.sqrt(n[i])) / params.alpha + params.l2
        return (
            0.0
            if abs(z[i]) <= params.l1
            else -(z[i] - math.copysign(params.l1, z[i])) / denominator
        )

    for row, label in [*zip(rows, labels)] * 2:
        error = 1 / (1 + math.exp(-sum(map(compute_weight, row)))) - label
        for i in row:
            z[i] += error - (
                math.sqrt(n[i] + error**2) - math.sqrt(n[i])
            ) / params.alpha * compute_weight(i)
            n[i] += error**2
    actual = fit_ftrl(pa.array(rows), np.array(labels), 31, params)
    assert actual == pytest.approx([compute_weight(i) for i in range(31)])


def test_detects_toxic_words_and_skip_grams_at_any_position(spark):
    rng = random.Random(0)

    def generate_text(template, num_prefix_words=20):
        return f"{prose(rng, num_prefix_words)} {template.format(prose(rng, 1))} {prose(rng, 5)}"

    label_by_template = {
        "grobnak": 1,
        "vex {} dolt": 1,
        "vex {}": 0,
        "{} dolt": 0,
        "dolt {} vex": 0,
        "": 0,
    }
    cases = list(label_by_template.items()) * 50
    docs = documents(spark, [generate_text(template) for template, _ in cases])
    model = fit_toxicity(
        docs, create_labels_df(spark, "toxic", enumerate(label for _, label in cases))
    )
    assert len(model.weights) < 40

    texts = [
        *map(generate_text, label_by_template),
        generate_text("GROBNAK!", 300_000),
        generate_text("", 300_000),
        *EDGE_CASE_TEXTS,
    ]
    scores = collect_scores(
        score_toxicity(
            with_conflicting_columns(documents(spark, texts), "score"), model
        )
    )
    expected = [*label_by_template.values(), 1, 0] + [0] * len(EDGE_CASE_TEXTS)
    assert [int(score >= 0.7) for score in scores] == expected


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    return {
        name: values + rng.normal(0, 0.1, values.shape)
        for name, values in init_weights(0).items()
    }


def test_forward_pass_covers_every_window(weights):
    width = byte_network.KERNEL_WIDTH
    stride = byte_network.STRIDE
    text = prose(random.Random(0), 1500).encode()
    padded_length = len(text) + 2 * width
    embedded = weights["embedding"][
        list(b"\xff" * width + text + b"\xff" * (stride + 2 * width))
    ]
    hidden, pool_sizes = [], []
    for start in range(0, padded_length, stride):
        windows = [embedded[i : i + width] for i in range(start, start + stride)]
        pooled = np.einsum("nwe,wef->nf", windows, weights["filters"]).max(axis=0)
        pre_activations = (pooled + weights["filter_bias"]) @ weights[
            "hidden"
        ] + weights["hidden_bias"]
        hidden.append(np.maximum(pre_activations, 0))
        pool_sizes.append(min(stride, padded_length - start))
    features = np.concatenate(
        [np.average(hidden, axis=0, weights=pool_sizes), np.max(hidden, axis=0)]
    )
    expected = 1 / (
        1 + np.exp(-features @ weights["output"] - weights["output_bias"][0])
    )
    for is_training in (False, True):
        scores = ForwardPass(weights, [b"before", text, b"after"], is_training).scores
        assert scores[1] == pytest.approx(expected)


def test_gradient_matches_finite_differences(weights):
    texts = [prose(random.Random(n), 40 * n).encode() for n in range(4)]
    labels = np.array([0, 1, 1, 0])
    gradient = ForwardPass(weights, texts, learning=True).gradient(labels)

    def compute_loss(weight_overrides):
        scores = ForwardPass(weights | weight_overrides, texts).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, values in weights.items():
        step = np.random.default_rng(1).normal(0, 1e-7, values.shape)
        loss_delta = (
            compute_loss({name: values + step}) - compute_loss({name: values - step})
        ) / 2
        assert loss_delta == pytest.approx(
            (gradient[name] * step).sum(), rel=1e-3, abs=1e-14
        )


def test_model_averaging_learns_to_detect_low_quality_text(spark):
    rng = random.Random(0)

    def generate_text(is_high_quality, num_words=40):
        return prose(rng, num_words).replace(" ", " " if is_high_quality else "### ")

    docs = documents(spark, [generate_text(n % 2) for n in range(200)])
    labels_df = create_labels_df(spark, "quality", [(n, n % 2) for n in range(200)])
    model = fit_quality(
        docs,
        labels_df,
        schedule=TrainingSchedule(passes=2, steps=30, task_bytes=25_000),
    )
    texts = [
        generate_text(True),
        generate_text(False),
        generate_text(True, 3000) + generate_text(False, 300_000),
        *EDGE_CASE_TEXTS,
    ]
    scores = collect_scores(
        score_quality(with_conflicting_columns(documents(spark, texts), "score"), model)
    )
    assert [score >= 0.7 for score in scores[:3]] == [True, False, False]
    assert all(0 <= score <= 1 for score in scores) and scores[3] == pytest.approx(
        scores[4]
    )


@pytest.mark.parametrize(
    ("label", "fit", "score"),
    [("toxic", fit_toxicity, score_toxicity), ("quality", fit_quality, score_quality)],
)
def test_handles_empty_and_single_class_training_data(spark, label, fit, score):
    empty_df = documents(spark, [])
    docs = documents(spark, [None, *(f"word {n}" for n in range(20))])
    untrained_model = fit(empty_df, create_labels_df(spark, label, []))
    assert score(empty_df, untrained_model).isEmpty()
    assert set(collect_scores(score(docs, untrained_model))) == {0.5}
    single_class_model = fit(
        docs, create_labels_df(spark, label, [(n, 0) for n in range(21)])
    )
    assert max(collect_scores(score(docs, single_class_model))) < 0.2


@pytest.mark.parametrize(
    ("label", "job", "fold", "folds"),
    [("toxic", toxicity_scores, 1, 3), ("quality", quality_scores, 2, 4)],
)
def test_held_out_accuracy_on_sample_data(spark, sample, label, job, fold, folds):
    predictions = collect_by_doc_id(job(spark, sample))
    labels = collect_by_doc_id(read_table(spark, sample, "labels"))
    assert len(predictions) == read_table(spark, sample, "documents").count()
    for doc_id, row in predictions.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert row["predicted"] == (row["score"] >= 0.7)
    held_out_ids = [doc_id for doc_id in labels if predictions[doc_id]["held_out"]]
    assert (
        np.mean(
            [
                predictions[doc_id]["predicted"] == labels[doc_id][label]
                for doc_id in held_out_ids
            ]
        )
        > 0.93
    )
