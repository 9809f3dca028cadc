"""Tests for multiprobe LSH search against brute force on random vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from beatbook.llm.inputs import read_table
from beatbook.llm.neighbours import (
    nearest_embeddings,
    search_nearest_neighbours,
    tune_probing,
    prepare_vectors,
)
from beatbook.llm.stable_hashing import LshIndex, ProbeConfig, perturbations
from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(2)


def brute_force_knn(vectors, k):
    for query_id, query in vectors.items():
        if query_id % 20 == 0:
            scores = [
                (-np.dot(query, vector), vec_id)
                for vec_id, vector in vectors.items()
                if vec_id != query_id
            ]
            yield from (
                (query_id, rank, vec_id)
                for rank, (_, vec_id) in enumerate(sorted(scores)[:k], 1)
            )


def recall(neighbours, vectors, k):
    ground_truth = {
        (query_id, vec_id) for query_id, _, vec_id in brute_force_knn(vectors, k)
    }
    assert len(neighbours) == len(ground_truth)
    for query_id, _, vec_id, score in neighbours:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    assert neighbours == sorted(neighbours, key=lambda row: (row[0], -row[3], row[2]))
    return np.mean(
        [(query_id, vec_id) in ground_truth for query_id, _, vec_id, _ in neighbours]
    )


def test_probes_start_at_query_bucket_and_visit_each_neighbouring_bucket_once():
    perturbation_sets = [tuple(np.flatnonzero(row)) for row in perturbations(3, 1000)]
    assert perturbation_sets[:4] == [(), (0,), (1,), (0, 1)]
    assert len(set(perturbation_sets)) == len(
        perturbation_sets
    ) == 3**3 and perturbation_sets[-1] == (3, 4, 5)


def test_more_probes_improve_recall_with_bounded_candidate_count():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(50, 32)), 100, axis=0)
    vectors += rng.normal(0, 0.3, vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    single_probe_ids, multiprobe_ids = (
        LshIndex(vectors, 1.0, ProbeConfig(width=1.5, probes=probes)).candidates(
            vectors[0]
        )
        for probes in (1, 64)
    )
    assert set(single_probe_ids) < set(multiprobe_ids)
    assert (
        (single_probe_ids < 100).sum() < 70
        and (multiprobe_ids < 100).sum() > 90
        and len(multiprobe_ids) < 500
    )


def test_sharded_search_preserves_recall_with_varying_norms_and_skew(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 16)) * rng.lognormal(0, 0.5, (1500, 1))
    matrix[::3] = matrix[0]
    embeddings_df = embeddings(spark, enumerate(matrix))
    queries = prepare_vectors(embeddings_df.filter("vec_id % 20 = 0"))
    vectors = prepare_vectors(embeddings_df)
    probe_config, tuning_recall = tune_probing(queries, vectors, 10, tuning_queries=40)
    neighbours = collect_sorted_rows(
        search_nearest_neighbours(
            queries, vectors, 10, probe_config, shard_vectors=600, block_queries=40
        )
    )
    assert (
        tuning_recall >= 0.96 and recall(neighbours, dict(enumerate(matrix)), 10) >= 0.9
    )
    exact_df = search_nearest_neighbours(queries, vectors, 10, None, shard_vectors=600)
    assert collect_sorted_rows(exact_df.drop("score")) == list(
        brute_force_knn(dict(enumerate(matrix)), 10)
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0, 0], [1, None], [1, nan], [1, -inf], [1, 2, 3]]
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, 7]),
        (1, [-1, 0]),
        (None, [9, 9]),
    ]
    rows += [(20 * n, vector) for n, vector in enumerate(invalid_vectors, start=1)]
    embeddings_df = with_conflicting_columns(embeddings(spark, rows), "score", "rank")
    queries = prepare_vectors(embeddings_df.filter("vec_id % 20 = 0"))
    vectors = prepare_vectors(embeddings_df)
    neighbours_df = search_nearest_neighbours(
        queries, vectors, 20, tune_probing(queries, vectors, 20)[0]
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_vectors = prepare_vectors(embeddings(spark, []))
    assert search_nearest_neighbours(
        empty_vectors,
        empty_vectors,
        5,
        tune_probing(empty_vectors, empty_vectors, 5)[0],
    ).isEmpty()


def test_recall_on_sample_data(spark, large_sample):
    rows = collect_sorted_rows(
        read_table(spark, large_sample, "embeddings"), "vec_id", "embedding"
    )
    neighbours = collect_sorted_rows(
        nearest_embeddings(spark, large_sample), "query_id", "rank", "vec_id", "score"
    )
    assert (
        recall(neighbours, {vec_id: np.array(vector) for vec_id, vector in rows}, 20)
        >= 0.93
    )
