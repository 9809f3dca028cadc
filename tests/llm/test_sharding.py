"""Tests for exact shard sizes, shuffle uniformity and the query plan."""

from __future__ import annotations

from collections import Counter
from math import comb

import numpy as np
import pytest

from beatbook.llm.sharding import (
    DOCUMENT_SIZES_SQL,
    document_shards,
    sample_allocation_matrix,
    shuffle_into_shards,
)
from tests.compare import assert_tables_equal, run_duckdb_query, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    create_docs_df,
)


def get_expected_shard_positions(num_rows, num_shards):
    return sorted((n % num_shards, n // num_shards) for n in range(num_rows))


def test_allocation_counts_follow_hypergeometric_distribution():
    draws = [
        sample_allocation_matrix(np.array([4, 0, 6]), np.array([2, 5, 3]), seed)
        for seed in range(4000)
    ]
    frequencies = Counter(matrix[0, 1] for matrix in draws)
    for num_rows in range(5):
        probability = comb(4, num_rows) * comb(6, 5 - num_rows) / comb(10, 5)
        assert frequencies[num_rows] / len(draws) == pytest.approx(
            probability, abs=0.025
        )


def test_allocation_marginals_are_exact_for_a_trillion_rows():
    source_sizes = np.array([10**12, 7, 3 * 10**11])
    shard_sizes = np.array([65 * 10**10 + 4, 65 * 10**10 + 3])
    matrix = sample_allocation_matrix(source_sizes, shard_sizes, seed=0)
    assert (matrix.sum(axis=1) == source_sizes).all() and (
        matrix.sum(axis=0) == shard_sizes
    ).all()


def test_shard_and_slot_are_independent_of_input_position(spark):
    skewed_df = spark.range(0, 20_000, 1, 1).union(spark.range(20_000, 24_001, 1, 4))
    sharded_df = shuffle_into_shards(skewed_df, 6, part_rows=500)
    actual = collect_sorted_rows(sharded_df)
    assert sorted(row[1:] for row in actual) == get_expected_shard_positions(24_001, 6)
    ids, shards, slots = np.array(actual).T
    assert ids.tolist() == list(range(24_001))
    histogram, _ = np.histogramdd((ids, shards, slots), bins=6)
    assert ((histogram - histogram.mean()) ** 2 / histogram.mean()).sum() < 260
    assert (shards[1:] == shards[:-1]).mean() == pytest.approx(1 / 6, abs=0.01)
    assert actual == collect_sorted_rows(
        shuffle_into_shards(skewed_df, 6, part_rows=500)
    )
    assert actual != collect_sorted_rows(
        shuffle_into_shards(skewed_df, 6, seed=1, part_rows=500)
    )


def test_preserves_edge_case_and_duplicate_rows(spark):
    docs_df = create_docs_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, "copy")] * 9]
    )
    sharded_df = shuffle_into_shards(
        with_conflicting_columns(docs_df, "shard", "row", "source", "id"), 24
    )
    assert collect_sorted_rows(sharded_df, "doc_id", "text") == collect_sorted_rows(
        docs_df
    )
    expected = [(shard, 0, "mine") for shard in range(len(EDGE_CASE_TEXTS) + 9)]
    assert collect_sorted_rows(sharded_df, "shard", "slot", "source") == expected


def test_empty_input_returns_empty_output(spark):
    assert shuffle_into_shards(documents(spark, []), 3).isEmpty()


def test_shards_all_sample_rows_without_python_udfs(spark, sample, capsys):
    sharded_df = document_shards(spark, sample)
    expected = run_duckdb_query(sample, DOCUMENT_SIZES_SQL)
    assert_tables_equal(sharded_df.select(expected.column_names).toArrow(), expected)
    assert collect_sorted_rows(
        sharded_df, "shard", "slot"
    ) == get_expected_shard_positions(len(expected), 24)
    sharded_df.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
