"""Tests for text metrics against a Python reference, and quality thresholds on synthetic text."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from beatbook.llm.inputs import read_table, get_vocabulary_path
from beatbook.llm.quality_rules import (
    COUNT_METRICS,
    apply_quality_rules,
    add_text_metrics,
    quality_verdicts,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.rows import create_df_from_tuples

REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=get_vocabulary_path("piece_bpe_32k.model")
)
SCHEMA = "doc_id bigint, lang string, text string"


def compute_expected_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return [
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "a b c d e",
        "a\na\n \n \na \na\r\na",
        prose(rng, 400_000),
    ]
    texts += ["".join(rng.choices(["a ", "b ", "#\n", "\n"], k=60)) for _ in range(50)]
    actual = collect_by_doc_id(add_text_metrics(documents(spark, texts)).drop("text"))
    for doc_id, text in enumerate(texts):
        row, ids = actual[doc_id], REFERENCE_TOKENIZER.encode(" ".join(words_of(text)))
        assert [row[name] for name in COUNT_METRICS] == compute_expected_counts(text)
        assert row["n_pieces"] == len(ids)
        entropy = sum(
            n / len(ids) * math.log2(len(ids) / n) for n in Counter(ids).values()
        )
        assert row["token_entropy"] == pytest.approx(entropy)
        assert row["byte_fallback_share"] * len(ids) == pytest.approx(
            sum(REFERENCE_TOKENIZER.is_byte(ids))
        )
        assert row["chars_per_piece"] * len(ids) == pytest.approx(row["word_chars"])
    assert [actual[doc_id]["script"] for doc_id in (0, 3, 4)] == [
        "None",
        "Latin",
        "None",
    ]


def test_thresholds_are_computed_per_language_and_script(spark):
    rng = random.Random(1)
    rare_latin = "qxzjkvwğşıçöü"
    ethiopic = "ሀለሐመሠረሰሸቀበተቸኀነኘአከ"
    rows = [("plain", prose(rng, 300)) for _ in range(20)]
    rows += [("costly", prose(rng, 300, rare_latin)) for _ in range(5)]
    rows += [(None, prose(rng, 300, ethiopic)) for _ in range(5)]
    clean_count = len(rows)
    rows += [
        ("plain", prose(rng, 300, rare_latin)),
        ("plain", prose(rng, 300, ("the", "ing", "or", "an"))),
        ("plain", "the same five words again " * 20),
        ("plain", "only nine words are in this very short text"),
        (None, None),
    ]
    docs_df = create_df_from_tuples(
        spark, SCHEMA, [(n, *row) for n, row in enumerate(rows)] * 2
    ).coalesce(2)
    verdicts_df = apply_quality_rules(
        add_text_metrics(
            with_conflicting_columns(docs_df, "kept", "row", "usual_token_evenness")
        )
    )
    reasons = [None] * clean_count + [
        "chars_per_piece",
        "token_evenness",
        "base",
        "base",
        "base",
    ]
    expected = [
        (n, reason, reason is None, reason == "base", "mine")
        for n, reason in enumerate(reasons)
    ]
    assert collect_sorted_rows(
        verdicts_df, "doc_id", "reason", "kept", "base_failed", "row"
    ) == sorted(expected * 2)


def test_empty_input_returns_empty_output(spark):
    assert apply_quality_rules(
        add_text_metrics(create_df_from_tuples(spark, SCHEMA, []))
    ).isEmpty()


def test_keeps_high_quality_sample_documents(spark, sample):
    actual = collect_by_doc_id(quality_verdicts(spark, sample))
    for doc_id, doc in collect_by_doc_id(
        read_table(spark, sample, "documents")
    ).items():
        assert [
            actual[doc_id][name] for name in COUNT_METRICS
        ] == compute_expected_counts(doc["text"])
    labels = collect_by_doc_id(read_table(spark, sample, "labels"))
    confusion_matrix = Counter(
        (label["quality"], actual[doc_id]["kept"])
        for doc_id, label in labels.items()
        if not actual[doc_id]["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]
