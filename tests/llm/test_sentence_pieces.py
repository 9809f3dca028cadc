"""Tests for chunked encoding against the SentencePiece library and a brute-force search."""

from __future__ import annotations

import random
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from beatbook.llm.inputs import read_table, get_vocabulary_path
from beatbook.llm.piece_lattice import Lattice, find_boundary_states
from beatbook.llm.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    load_lattice,
    sentence_piece_ids,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
    create_docs_df,
)

MODEL_PATH = get_vocabulary_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)

# A synthetic unigram model in which the best path can depend on distant characters.
PIECE_SCORES = {
    "a": -3.1,
    "b": -2.9,
    "aa": -3.3,
    "ab": -3.4,
    "ba": -3.2,
    "aab": -7.0,
    "abab": -6.5,
}
UNIGRAM_LATTICE = Lattice(
    {piece: (256 + n, score) for n, (piece, score) in enumerate(PIECE_SCORES.items())},
    range(256),
    merging=False,
)


def encode_in_chunks(lattice, text, chunk_size):
    chunks = list(lattice.chunks(text, chunk_size))
    states = find_boundary_states([lattice.transfer_matrix(chunk) for chunk in chunks])
    ids_per_chunk = [
        lattice.backtrace(chunk, *state_pair)
        for chunk, state_pair in zip(chunks, pairwise(states))
    ]
    return np.concatenate(ids_per_chunk).tolist()


@settings(deadline=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=30), st.integers(1, 9))
def test_chunked_encoding_finds_best_unigram_path(text, chunk_size):
    scores = PIECE_SCORES | {"c": -17.0}

    @cache
    def best_score(suffix):
        candidates = (
            s + best_score(suffix[len(p) :])
            for p, s in scores.items()
            if suffix.startswith(p)
        )
        return max(candidates, default=0.0)

    path = [
        chr(n) if n < 256 else list(PIECE_SCORES)[n - 256]
        for n in encode_in_chunks(UNIGRAM_LATTICE, text, chunk_size)
    ]
    assert "".join(path) == text
    assert sum(map(scores.get, path)) == pytest.approx(best_score(text))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*"aeinst =.\n1é梦😀", "     ", "====", "tion", " the"]),
        min_size=1,
    ),
    st.integers(1, 40),
)
def test_chunked_encoding_matches_sentencepiece_for_any_chunk_size(
    fragments, chunk_size
):
    text = "".join(fragments)
    assert encode_in_chunks(
        load_lattice(MODEL_PATH), f" {text}", chunk_size
    ) == REFERENCE_TOKENIZER.encode(text)


def test_edge_case_large_and_duplicate_rows_round_trip(spark):
    long_text = prose(random.Random(0), 30_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " " * 5000, long_text.replace(" ", "")[:9000]])
    ]
    rows += [(None, long_text), (7, long_text), (7, long_text), (3, "a")]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, rows), "ids", "key", "_key", "number"
    )
    actual = decode_pieces(
        encode_pieces(docs_df, MODEL_PATH, chunk_chars=700), MODEL_PATH
    )
    actual = collect_sorted_rows(
        actual.filter("round_trip"), "doc_id", "decoded", "ids", "_key"
    )
    expected = [
        (doc_id, text or "", REFERENCE_TOKENIZER.encode(text or ""), "mine")
        for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_decode_handles_null_special_and_invalid_ids(spark):
    word_id = REFERENCE_TOKENIZER.piece_to_id("▁the")
    lead_byte_id = REFERENCE_TOKENIZER.piece_to_id("<0xE6>")
    arrays_sql = f"NULL, array(), array(1, {word_id}, NULL, -1, 32000, {word_id}, 2), array({lead_byte_id})"
    ids_df = spark.sql(f"SELECT explode(array({arrays_sql})) AS ids")
    assert collect_sorted_rows(decode_pieces(ids_df, MODEL_PATH), "decoded") == [
        (None,),
        ("",),
        ("the the",),
        ("�",),
    ]


def test_empty_input_returns_empty_output(spark):
    assert decode_pieces(
        encode_pieces(documents(spark, []), MODEL_PATH), MODEL_PATH
    ).isEmpty()


def test_sample_ids_match_sentencepiece(spark, sample):
    docs = collect_by_doc_id(read_table(spark, sample, "documents"))
    actual = collect_by_doc_id(sentence_piece_ids(spark, sample))
    assert actual.keys() == docs.keys()
    for doc_id, row in actual.items():
        assert row["round_trip"] and row["ids"] == REFERENCE_TOKENIZER.encode(
            docs[doc_id]["text"]
        )
