"""Approximate nearest neighbour search by inner product, using multiprobe LSH and exact reranking.

Vectors are hash-partitioned into shards, and queries into blocks. Each task indexes one shard,
probes it with one query block, and computes exact scores for the candidates from all hash tables.
The per-shard top-k results are then merged for each query (Sundaram et al., "Streaming similarity
search over one billion tweets", 2013). This spreads hot buckets across all shards, and no bucket or
candidate list is ever truncated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, xxhash64

from beatbook.llm.batches import distribute_package
from beatbook.llm.inputs import read_table
from beatbook.llm.stable_hashing import LshIndex, ProbeConfig, to_unit_vector
from beatbook.operators.grouping import aggregate
from beatbook.sources.scratch import materialize, materialize_with_metrics

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 16_384
# Probing is tuned until it reaches this recall on a sample of this many queries.
TARGET_RECALL = 0.96
TUNING_QUERIES = 128

_MAX_PROBES = 256


@dataclass(frozen=True)
class VectorDataset:
    """Materialized (`vec_id`, `embedding`) `rows`, their `count` and maximum L2 norm (`radius`)."""

    rows: DataFrame
    count: int
    radius: float


def prepare_vectors(df: DataFrame) -> VectorDataset:
    """Validate, deduplicate and materialize `vec_id` and `embedding`; other columns are not read.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros, or contains a
    null, NaN or infinity. For duplicate ids, the lexicographically greatest vector is kept.
    """
    valid_df = (
        df.selectExpr(
            "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS embedding"
        )
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)")
        .filter("forall(embedding, x -> abs(x) < double('infinity'))")
    )
    materialized, metrics = materialize_with_metrics(
        aggregate(valid_df, ["vec_id"], "max(embedding) AS embedding"),
        "count(*) AS vectors",
        "max(aggregate(embedding, 0D, (length, x) -> hypot(length, x))) AS radius",
    )
    return VectorDataset(materialized, metrics["vectors"], metrics["radius"] or 1.0)


def search_nearest_neighbours(
    queries: VectorDataset,
    vectors: VectorDataset,
    k: int,
    probing: ProbeConfig | None,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top `k` results per query: `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    Candidates are vectors with the query's dimension, excluding the query's own id. Ties are broken
    by ascending id. A shard whose buckets yield fewer than `k` candidates falls back to a full
    scan, so each query gets `k` rows, or all candidates if there are fewer. If `probing` is None,
    every shard is fully scanned, which gives the exact neighbours.
    """
    spark = vectors.rows.sparkSession
    distribute_package(spark)
    num_shards = max(1, math.ceil(vectors.count / shard_vectors))
    num_blocks = max(1, math.ceil(queries.count / block_queries))
    radius = vectors.radius

    def group_by_cell(df: DataFrame, shard_expr: str, block_expr: str):
        cells = df.selectExpr("*", f"{shard_expr} AS shard").selectExpr(
            "*", f"{block_expr} AS block"
        )
        keyed = cells.selectExpr(
            "vec_id",
            "embedding",
            f"shard * {num_blocks}L + block AS cell",
            "size(embedding) AS width",
        )
        # A (shard, block) cell is CPU-heavy for its size, so AQE must not coalesce the partitions.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return keyed.repartition(num_partitions, "cell", "width").groupBy(
            "cell", "width"
        )

    def search_cell(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return _search_shard(query_table, vector_table, k, radius, probing)

    grouped_queries = group_by_cell(
        queries.rows,
        f"explode(sequence(0L, {num_shards - 1}L))",
        f"pmod(xxhash64(vec_id), {num_blocks})",
    )
    grouped_vectors = group_by_cell(
        vectors.rows,
        f"pmod(xxhash64(vec_id), {num_shards})",
        f"explode(sequence(0L, {num_blocks - 1}L))",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        grouped_queries.cogroup(grouped_vectors)
        .applyInArrow(search_cell, "query_id bigint, vec_id bigint, score double")
        .selectExpr("query_id", rank_expr, "vec_id", "score")
        .filter(f"rank <= {k}")
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _search_shard(
    query_table: pa.Table,
    vector_table: pa.Table,
    k: int,
    radius: float,
    probing: ProbeConfig | None,
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(query_table) and len(vector_table):
        vector_table = vector_table.sort_by("vec_id")
        ids = vector_table["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(vector_table)
        lsh_index = probing and LshIndex(vectors, radius, probing)
        scaled_vectors = (vectors / radius).astype(np.float32)
        for query_id, query in zip(
            query_table["vec_id"].to_numpy(), _to_embedding_matrix(query_table)
        ):
            candidates = (
                lsh_index.candidates(query) if lsh_index else np.arange(len(ids))
            )
            candidates = candidates[ids[candidates] != query_id]
            if len(candidates) < k:
                candidates = np.flatnonzero(ids != query_id)
            candidates = _prune_candidates(scaled_vectors, candidates, query, k)
            # Unlike matmul, einsum sums every row in the same order, so duplicates tie exactly.
            scores = np.einsum("ij,j->i", vectors.take(candidates, axis=0), query)
            top_k = np.argsort(-scores, kind="stable")[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _prune_candidates(
    scaled_vectors: np.ndarray, candidates: np.ndarray, query: np.ndarray, k: int
) -> np.ndarray:
    """Keep the candidates that could be in the top `k`, allowing for worst-case float32 error."""
    if len(candidates) <= k:
        return candidates
    scores = scaled_vectors.take(candidates, axis=0) @ to_unit_vector(query).astype(
        np.float32
    )
    error_bound = (len(query) + 2) * np.finfo(np.float32).eps
    return candidates[scores >= np.partition(scores, -k)[-k] - 2 * error_bound]


def tune_probing(
    queries: VectorDataset,
    vectors: VectorDataset,
    k: int,
    target_recall: float = TARGET_RECALL,
    tuning_queries: int = TUNING_QUERIES,
    probing: ProbeConfig = ProbeConfig(),
) -> tuple[ProbeConfig, float]:
    """Return the first probe config to reach `target_recall`, and its recall against brute force.

    Ground truth comes from an exact search of all vectors for up to `tuning_queries` queries,
    sampled by hash. The probe count is increased up to its limit, followed by the bucket width,
    until the target recall is reached.
    """
    sampled_queries = materialize(
        queries.rows.orderBy(xxhash64("vec_id")).limit(tuning_queries)
    )
    ground_truth = search_nearest_neighbours(
        replace(queries, rows=sampled_queries, count=tuning_queries),
        vectors,
        k,
        probing=None,
    )
    true_neighbours = vectors.rows.join(broadcast(ground_truth), "vec_id").toArrow()
    eval_cases = [
        (np.array(query["embedding"]), neighbour_idx)
        for query in sampled_queries.toArrow().to_pylist()
        if len(
            neighbour_idx := np.flatnonzero(
                true_neighbours["query_id"].to_numpy() == query["vec_id"]
            )
        )
    ]
    while (
        recall := _compute_recall(eval_cases, true_neighbours, vectors.radius, probing)
    ) < min(target_recall, 1):
        if probing.probes < _MAX_PROBES:
            probing = replace(
                probing, probes=min(_MAX_PROBES, math.ceil(probing.probes * 1.5))
            )
        else:
            probing = replace(probing, width=probing.width * 1.1)
    return probing, recall


def _compute_recall(
    eval_cases: list[tuple[np.ndarray, np.ndarray]],
    true_neighbours: pa.Table,
    radius: float,
    probing: ProbeConfig,
) -> float:
    """Return the fraction of `true_neighbours` retrieved as candidates for their own query."""
    hits = 0
    for dim in {len(query) for query, _ in eval_cases}:
        dim_cases = [
            (query, neighbour_idx)
            for query, neighbour_idx in eval_cases
            if len(query) == dim
        ]
        row_idx = np.concatenate([neighbour_idx for _, neighbour_idx in dim_cases])
        lsh_index = LshIndex(
            _to_embedding_matrix(true_neighbours.take(row_idx)), radius, probing
        )
        hits += sum(
            np.isin(neighbour_idx, row_idx[lsh_index.candidates(query)]).sum()
            for query, neighbour_idx in dim_cases
        )
    return hits / len(true_neighbours) if eval_cases else 1.0


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = prepare_vectors(embeddings.filter("vec_id % 20 = 0"))
    vectors = prepare_vectors(embeddings)
    probing, recall = tune_probing(queries, vectors, k=20)
    return search_nearest_neighbours(queries, vectors, 20, probing).withColumn(
        "sample_recall", lit(float(recall))
    )
