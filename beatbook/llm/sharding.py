"""A uniformly random shuffle into shards of exact sizes, with one exchange and no global sort.

The number of rows each input partition sends to each shard is sampled first, from the
hypergeometric distribution implied by a uniform permutation. Each partition then permutes its rows
and routes them according to those counts, and each shard permutes the rows it receives (Gustedt,
"Efficient sampling of random permutations", 2008). All row-level work uses built-in Spark SQL.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from beatbook.llm.inputs import read_table
from beatbook.operators.grouping import aggregate
from beatbook.sources.scratch import checkpoint_partitions

# Size limit for the broadcast matrix. Input partitions are coalesced to fit, without a shuffle.
MATRIX_CELLS = 2**20
# Shards are permuted in parts of about this many rows, so no task holds an entire large shard.
PART_ROWS = 2048
# `monotonically_increasing_id` puts the row index in these low bits and the partition id above.
_ROW_BITS = 33

# DuckDB query for the sizes that `document_shards` must report, regardless of shard assignment.
DOCUMENT_SIZES_SQL = (
    "SELECT doc_id, strlen(coalesce(text, '')) + 8 AS size FROM documents"
)


def shuffle_into_shards(
    df: DataFrame, shards: int, seed: int = 0, part_rows: int = PART_ROWS
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Shard sizes differ by at most one row, with extra rows going to the lowest-numbered shards. Rows
    are identified only by position, so nulls, duplicates, long texts and hot keys have no effect.
    Empty input produces empty output. The result is deterministic for a given input, partitioning
    and `seed`. The input is checkpointed so that retried tasks route the rows that were counted.
    """
    if not 1 <= shards <= MATRIX_CELLS:
        raise ValueError(f"shards must be between 1 and {MATRIX_CELLS}")
    spark = df.sparkSession
    wrapped_df = df.drop("shard", "slot").select(struct("*").alias("row"))
    checkpointed_df = checkpoint_partitions(wrapped_df.coalesce(MATRIX_CELLS // shards))
    counts_df = aggregate(
        checkpointed_df.selectExpr("spark_partition_id() AS source"),
        ["source"],
        "count(*)",
    )
    counts = dict(sorted(counts_df.collect()))
    total_rows = sum(counts.values())
    shard_sizes = total_rows // shards + (np.arange(shards) < total_rows % shards)
    matrix = sample_allocation_matrix(
        np.array(list(counts.values()), np.int64), shard_sizes, seed
    )

    permuted_df = (
        checkpointed_df.withColumn(
            "draw", xxhash64(lit(seed), monotonically_increasing_id())
        )
        .sortWithinPartitions("draw")
        .select("row", monotonically_increasing_id().alias("id"))
        .selectExpr(
            "row", f"id >> {_ROW_BITS} AS source", f"id % {2**_ROW_BITS} AS place"
        )
    )
    routed_df = (
        permuted_df.join(
            broadcast(_build_routing_table(spark, list(counts), matrix)), "source"
        )
        .filter("place >= sent_before AND place < sent_before + sent")
        .selectExpr("row", "shard", "received_before + place - sent_before AS arrival")
    )
    sharded_df = _permute_shards(routed_df, total_rows, shards, seed, part_rows)
    return sharded_df.select("row.*", "shard", "slot")


def sample_allocation_matrix(
    source_sizes: np.ndarray, shard_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample how many rows each partition sends to each shard in a uniformly random permutation."""
    rng = np.random.default_rng(seed)
    matrix = np.zeros((len(source_sizes), len(shard_sizes)), np.int64)
    remaining = source_sizes.copy()
    for shard, shard_size in enumerate(shard_sizes):
        matrix[:, shard] = _sample_hypergeometric(remaining, shard_size, rng)
        remaining -= matrix[:, shard]
    return matrix


def _sample_hypergeometric(
    counts: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the count per category in a sample of `size` items drawn without replacement.

    NumPy's sampler is limited to a population of one billion. Repeatedly halving the population
    with binomial draws selects the items with the smallest random keys and is exact at any size.
    """
    sampled = np.zeros_like(counts)
    while size:
        subset = rng.binomial(counts, 0.5)
        if subset.sum() > size:
            counts = subset
        else:
            sampled = sampled + subset
            counts = counts - subset
            size = size - subset.sum()
    return sampled


def _build_routing_table(
    spark: SparkSession, source_ids: list[int], matrix: np.ndarray
) -> DataFrame:
    """Return one row per non-zero matrix cell, with its source partition and shard offsets."""
    idx = np.nonzero(matrix)
    offsets = [(matrix.cumsum(axis) - matrix)[idx] for axis in (1, 0)]
    cells = np.column_stack(
        [np.array(source_ids, np.int64)[idx[0]], idx[1], matrix[idx], *offsets]
    )
    cells_col = from_json(lit(json.dumps(cells.tolist())), "array<array<bigint>>")
    return (
        spark.range(0, 1, numPartitions=1)
        .select(explode(cells_col).alias("cell"))
        .selectExpr(
            "cell[0] AS source",
            "int(cell[1]) AS shard",
            "cell[2] AS sent",
            "cell[3] AS sent_before",
            "cell[4] AS received_before",
        )
    )


def _permute_shards(
    routed_df: DataFrame, total_rows: int, shards: int, seed: int, part_rows: int
) -> DataFrame:
    """Add `slot` by ranking the rows of each shard on a random sort key.

    For a given seed, the key depends only on `shard` and `arrival`, whose values are known in
    advance. Part sizes can therefore be computed from a range, and the rows are shuffled only once.
    """
    num_parts = max(1, math.ceil(total_rows / shards / part_rows))
    sort_key = xxhash64(lit(seed), "shard", "arrival")
    part = pmod(sort_key, lit(num_parts))
    positions_df = routed_df.sparkSession.range(total_rows).selectExpr(
        f"int(id % {shards}) AS shard", f"id div {shards} AS arrival"
    )
    sizes_df = aggregate(
        positions_df.withColumn("part", part), ["shard", "part"], "count(*) AS n"
    )
    offsets_df = sizes_df.selectExpr(
        "shard",
        "part",
        "sum(n) OVER (PARTITION BY shard ORDER BY part) - n AS first_slot",
    )
    rank = row_number().over(
        Window.partitionBy("shard", "part").orderBy(sort_key, "arrival")
    )
    ranked_df = routed_df.withColumn("part", part).withColumn("rank", rank)
    return ranked_df.join(offsets_df, ["shard", "part"]).selectExpr(
        "*", "first_slot + rank - 1 AS slot"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into 24 equal-count shards."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(docs, shards=24).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
