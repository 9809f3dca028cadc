"""Tests for Viterbi decoding against brute force and for identifying synthetic languages."""

from __future__ import annotations

import random
import zlib
from itertools import pairwise

import numpy as np
import pytest

from beatbook.llm.inputs import read_table
from beatbook.llm.language import (
    decode_viterbi_spans,
    document_languages,
    fit_language_model,
    identify_languages,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.rows import create_df_from_tuples

LANGUAGES = {
    "north": SYLLABLES,
    "south": ("ción", "ar", "os", "que", "ll", "mi", "ez", "ado"),
    "east": ("ов", "ни", "ка", "ст", "пр", "же"),
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (lang, prose(rng, 2000, syllables)) for lang, syllables in LANGUAGES.items()
    ]
    rows += [(None, "unlabelled"), ("silent", None), ("silent", "123")]
    return fit_language_model(
        create_df_from_tuples(spark, "lang string, text string", rows).coalesce(2)
    )


@pytest.mark.parametrize("penalty", [0, 5, 40, 100_000])
def test_viterbi_spans_maximize_total_score(penalty):
    scores = np.random.default_rng(penalty).integers(-9, 1, (3, 1024), dtype=np.int32)
    bounds = np.array([0, 0, 1, 128, 130, 1024, 1024])
    spans_per_doc = decode_viterbi_spans(scores, bounds, penalty)
    for (start, end), spans in zip(pairwise(bounds), spans_per_doc, strict=True):
        best_scores = [0, 0, 0]
        for word_scores in scores.T[start:end]:
            best_scores = [
                word_scores[b]
                + max(best_scores[a] - penalty * (a != b) for a in range(3))
                for b in range(3)
            ]
        assert [i for a, b, _ in spans for i in range(a, b)] == list(range(start, end))
        total = sum(scores[label, a:b].sum() for a, b, label in spans)
        assert total - penalty * max(0, len(spans) - 1) == max(best_scores)


def test_labels_spans_in_mixed_language_text(spark, model):
    rng = random.Random(1)
    word_counts = {"north": 20, "south": 90, "east": 1}
    segments = [
        (lang, prose(rng, count, LANGUAGES[lang]))
        for lang, count in word_counts.items()
    ]
    mixed_text = " 😀 ".join(text for _, text in segments)
    text_with_foreign_word = f"{prose(rng, 30)} ciónllez {prose(rng, 30)}"
    predictions = collect_by_doc_id(
        identify_languages(
            documents(spark, [mixed_text, text_with_foreign_word]), model
        )
    )
    assert [
        (s["lang"], mixed_text[s["start"] : s["end"]]) for s in predictions[0]["spans"]
    ] == segments
    assert (
        predictions[0]["lang_pred"] == "south" and 0.6 < predictions[0]["score"] < 0.9
    )
    assert [span["lang"] for span in predictions[1]["spans"]] == ["north"]


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(2)
    text = f"{prose(rng, 150_000)} {prose(rng, 250_000, LANGUAGES['south'])}"
    predictions_df = identify_languages(documents(spark, [text]), model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "spans.lang") == [
        ("south", ["north", "south"])
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "score", "spans"
    )
    for row in collect_by_doc_id(identify_languages(docs, model)).values():
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (LANGUAGES if has_letter else ["und"])
        assert 0 <= row["score"] <= has_letter


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    untrained_model = fit_language_model(
        create_df_from_tuples(spark, "lang string, text string", [])
    )
    predictions_df = identify_languages(documents(spark, ["word"]), untrained_model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0.0)]


def test_held_out_accuracy_on_sample_data(spark, sample):
    docs = collect_by_doc_id(read_table(spark, sample, "documents"))
    predictions = collect_by_doc_id(document_languages(spark, sample))
    held_out_ids = [
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert sorted(held_out_ids) == sorted(
        doc_id for doc_id in docs if predictions[doc_id]["held_out"]
    )
    assert (
        np.mean(
            [
                predictions[doc_id]["lang_pred"] == docs[doc_id]["lang"]
                for doc_id in held_out_ids
            ]
        )
        > 0.98
    )
