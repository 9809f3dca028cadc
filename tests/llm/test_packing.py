"""Tests for best-two-fit packing against a reference implementation and the tokenizer's ids."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from beatbook.llm.inputs import read_table, get_vocabulary_path
from beatbook.llm.packing import (
    assemble_sequences,
    pack_best_two_fit,
    tokenise_and_split,
    packed_sequences,
    assign_pieces_to_sequences,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    create_docs_df,
)

WORD_BPE_PATH = get_vocabulary_path("word_bpe_49k.json")


def reference_best_two_fit(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        packed = []
        for length in list(remaining):
            if sum(packed) + length <= capacity:
                packed.append(length)
                remaining.remove(length)
        free_space = capacity - sum(packed[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if packed[-1] < sum(pair) <= free_space
        ]
        if pairs and len(packed) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted(
                (Counter([*remaining, packed.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            packed += pair
        bins.append(sorted(packed))
    return bins


def expected_pieces(rows, vocab_path, capacity):
    tokenizer = Tokenizer.from_file(vocab_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_ids), zlib.crc32(piece_ids)


def sequence_lengths(packed_df):
    lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


def test_two_short_items_replace_smallest_item_in_bin():
    bins, offsets = pack_best_two_fit([5, 4, 3, 2, 4, 2], 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 0, 0, 1, 1], [0, 0, 5, 8, 4, 8])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=25), st.integers(30, 70))
def test_bins_match_reference_implementation(lengths, capacity):
    bins, _ = pack_best_two_fit(lengths, capacity)
    actual = [sorted(np.array(lengths)[bins == bin_id]) for bin_id in np.unique(bins)]
    assert actual == reference_best_two_fit(lengths, capacity)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_preserves_token_ids_of_edge_case_and_duplicate_rows(spark, name):
    rng = random.Random(0)
    vocab_path = get_vocabulary_path(name)
    texts = [*EDGE_CASE_TEXTS, "a " * 62 + "a", "a " * 63 + "a", prose(rng, 5000)]
    rows = [*enumerate(texts), *[(None, "one more copy")] * 200]
    pieces_df = tokenise_and_split(
        create_docs_df(spark, rows),
        vocab_path,
        1,
        capacity=64,
        by_word=vocab_path == WORD_BPE_PATH,
    )
    packed_df = assign_pieces_to_sequences(
        with_conflicting_columns(pieces_df, "offset", "_pool", "_metadata"),
        64,
        pool_pieces=100,
    )
    actual = collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "crc32(ids)"
    )
    assert Counter(actual) == Counter(expected_pieces(rows, vocab_path, 64))
    assert max(sequence_lengths(packed_df)) == 64

    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert assign_pieces_to_sequences(
        tokenise_and_split(documents(spark, []), WORD_BPE_PATH, 1)
    ).isEmpty()
    with pytest.raises(ValueError, match="1 to 2 tokens"):
        assign_pieces_to_sequences(
            tokenise_and_split(documents(spark, ["a b"]), WORD_BPE_PATH, 1), capacity=2
        )


def test_sample_packing_is_near_optimal(spark, sample):
    rows = collect_sorted_rows(read_table(spark, sample, "documents"), "doc_id", "text")
    packed_df = packed_sequences(spark, sample)
    actual = collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert actual == list(expected_pieces(rows, WORD_BPE_PATH, 4096))
    lengths = sequence_lengths(packed_df)
    assert max(lengths) == 4096 and len(lengths) <= sum(lengths) / 4096 + 2
