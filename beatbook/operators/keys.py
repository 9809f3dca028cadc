"""Primary key validation and deduplication by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from beatbook.errors import KeyViolationError
from beatbook.operators.grouping import aggregate
from beatbook.operators.joins import salted_lookup_join
from beatbook.sources.scratch import materialize


def compute_key_stats(rows: DataFrame, key: str) -> DataFrame:
    """Return one row with `row_count`, `null_keys` and `bad_key_rows` (null or duplicate key)."""
    return aggregate(
        aggregate(rows, [key], "count(*) AS n"),
        [],
        "coalesce(sum(n), 0) AS row_count",
        f"coalesce(sum(n) FILTER (WHERE {key} IS NULL), 0) AS null_keys",
        f"coalesce(sum(n) FILTER (WHERE {key} IS NULL OR n > 1), 0) AS bad_key_rows",
    )


def require_primary_key(rows: DataFrame, key: str) -> None:
    """Raise `KeyViolationError` unless `key` is non-null and unique; Parquet cannot enforce it."""
    stats = compute_key_stats(rows, key).first()
    if stats.bad_key_rows:
        raise KeyViolationError(
            f"{key} is null in {stats.null_keys} and repeated in "
            f"{stats.bad_key_rows - stats.null_keys} of {stats.row_count} rows"
        )


def find_invalid_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate values of `key`, scanning only that column.

    The result is materialized so that a join can use its size to decide whether to broadcast it.
    """
    counts = aggregate(rows, [key], "count(*) AS n")
    return materialize(counts.filter(f"n > 1 OR {key} IS NULL").drop("n"))


def drop_invalid_keys(rows: DataFrame, key: str) -> DataFrame:
    """Drop every row whose key is null or occurs more than once, including exact duplicates."""
    return salted_lookup_join(
        rows, find_invalid_keys(rows, key), [key], how="left_anti"
    )


def row_fingerprint(columns: Iterable[str], seed: int = 0) -> str:
    """Return SQL for a 64-bit row hash, to avoid shuffling columns only to compare them.

    Spark's hash skips nulls, so their positions are hashed as well.
    """
    hash_args = ", ".join(f"{name}, isnull({name})" for name in columns)
    return f"xxhash64({seed}, {hash_args})"


def deduplicate_by_key(rows: DataFrame, key: str, having: str) -> DataFrame:
    """Return one row for each non-null key that satisfies the aggregate condition `having`.

    `having` must imply that a key's rows are identical. Partial aggregation runs before the
    shuffle, so a hot key costs one row per task, and columns unused downstream are pruned.
    """
    agg_exprs = [f"min({name}) AS {name}" for name in rows.columns if name != key]
    grouped_df = aggregate(
        rows.filter(f"{key} IS NOT NULL"), [key], *agg_exprs, f"{having} AS _keep"
    )
    return grouped_df.filter("_keep").drop("_keep")


def get_latest_per_key(
    rows: DataFrame, key: str, order_by: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return the latest full row per key according to `order_by`, plus any extra aggregates.

    Uses an aggregation, so it supports streaming and partial aggregation before the shuffle.
    """
    other_columns = [
        name for name in rows.columns if name != key and name not in order_by
    ]
    latest_expr = f"max(struct({', '.join([*order_by, *other_columns])})) AS _latest"
    grouped_df = aggregate(rows, [key], latest_expr, *agg_exprs)
    return grouped_df.selectExpr(key, "_latest.*", *grouped_df.columns[2:])
