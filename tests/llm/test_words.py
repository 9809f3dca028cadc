"""Tests for word splitting, hashing and cached tokenisation against a Python reference."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from beatbook.llm import batches
from beatbook.llm.batches import add_text_columns, to_string_list
from beatbook.llm.words import (
    WordEncoder,
    expand_ids,
    hash_windows,
    extract_letter_words,
    pack_lists,
    split_on_whitespace,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words_of,
)

TEXTS = st.lists(st.text("ab é\n\t\x0b\x1c\xa0漢", max_size=12), min_size=1, max_size=6)


def to_word_lists(words):
    return [
        to_string_list(words.distinct.take(words.codes[start:end]))
        for start, end in pairwise(words.bounds)
    ]


@settings(deadline=None)
@given(TEXTS)
def test_splits_on_ascii_whitespace_only(texts):
    sliced = pa.array(["skipped", *texts])[1:]
    assert to_word_lists(split_on_whitespace(sliced)) == list(map(words_of, texts))


def test_letter_words_split_on_script_change_and_keep_combining_marks():
    accented = "Cafe\N{COMBINING ACUTE ACCENT}"
    words = extract_letter_words(
        pa.array([f"😀{accented}, мир2go漢字", "", "\N{COMBINING TILDE}1", "हिन्दी"])
    )
    assert to_word_lists(words) == [
        [accented.lower(), "мир", "go", "漢字"],
        [],
        [],
        ["हिन्दी"],
    ]
    assert words.starts.tolist() == [1, 8, 12, 14, 0]
    assert words.lengths.tolist() == [5, 3, 2, 2, 6]


def test_window_hashes_respect_text_boundaries_and_are_order_sensitive():
    values = np.array([1, 2, 1, 2, 1], np.uint64)
    text_indices = np.array([0, 0, 1, 1, 1])
    hashes, starts = hash_windows(values, text_indices, (0, 1))
    assert starts.tolist() == [0, 2, 3]
    assert hashes[0] == hashes[1] != hashes[2]
    assert not len(hash_windows(values, text_indices, range(9))[0])


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=4))
def test_encoder_cache_eviction_does_not_change_ids(blocks):
    encoder = WordEncoder(
        lambda words: pack_lists([list(map(ord, w)) for w in words]), capacity=2
    )
    for texts in blocks:
        words = split_on_whitespace(pa.array(texts))
        ids, offsets = expand_ids(encoder(words.distinct), words)
        actual = ["".join(map(chr, ids[start:end])) for start, end in pairwise(offsets)]
        assert actual == ["".join(words_of(text)) for text in texts]


def test_worker_cache_is_scoped_to_one_step():
    load = batches.kept_for_step(lambda _path: object())
    loaded = []
    for step in ("measure", "measure", "pack"):
        batches._begin_task(step)
        loaded.append(load("vocabulary"))
    assert loaded[0] is loaded[1] is not loaded[2]


def test_arrow_batch_size_is_capped_unless_already_configured(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(config_key, "100m")
    for session in (default_session, tuned_session):
        add_text_columns(
            documents(session, ["a"]), lambda texts: [texts], "seen string"
        )
    assert int(default_session.conf.get(config_key)) <= 2**23
    assert tuned_session.conf.get(config_key) == "100m"


def test_add_text_columns_processes_all_rows_and_preserves_other_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "_result", "chars"
    )
    result_df = add_text_columns(
        docs_df,
        lambda texts: [list(map(len, to_string_list(texts)))],
        "chars int",
        block_bytes=8,
    )
    assert result_df.columns == docs_df.columns
    assert collect_sorted_rows(result_df, "doc_id", "chars", "_result") == [
        (doc_id, len(text or ""), "mine") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_invalid_utf8_is_replaced_before_it_reaches_python(spark):
    docs_df = spark.range(1).selectExpr("cast(X'61FF62' AS string) AS text")
    result_df = add_text_columns(
        docs_df, lambda texts: [to_string_list(texts)], "seen string"
    )
    assert collect_sorted_rows(result_df, "seen") == [("a\N{REPLACEMENT CHARACTER}b",)]
