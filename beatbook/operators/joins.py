"""Many-to-one joins that preserve row cardinality and handle skewed keys.

No broadcast hints are used. Spark broadcasts a side only when its known or measured size is under
`spark.sql.autoBroadcastJoinThreshold`, and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, lit

from beatbook.operators.grouping import aggregate

# A hot key has at least about 10,000 rows and 0.1% of all rows, so there are at most 1,000 of them.
# Detection uses a 0.1% sample, which affects only how work is distributed, never the result.
_SKEW_SAMPLE_FRACTION = 0.001
_HOT_KEY_MIN_SAMPLED_ROWS = 10
_HOT_KEY_MIN_FRACTION = 0.001


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join of the distinct rows in `df` to `lookup_df`, which must be unique on `keys`.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly
    from a shuffle, which a freshly aggregated table normally does not. Null-safe keys are hashed
    differently from grouping keys, so here both sides always do.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(aliases), expr(join_condition), how
    ).drop(*aliases.values())


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    shuffle: Literal["merge", "shuffle_hash"] | None = None,
) -> DataFrame:
    """Run `lookup_join` with hot keys salted, for stored data that may be highly repetitive.

    Repetitive rows compress so well that AQE's size-based skew detection misses them. Unless
    `lookup_df` is small enough to broadcast, a first pass finds the hot keys. Their rows are salted
    by input partition, and the matching lookup rows are replicated for each salt.
    `shuffle` is a join strategy hint that prevents a broadcast regardless of the size estimate.
    """
    dtypes = dict(df.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)})"
    )
    hot_hashes = (
        _find_hot_keys(df, key_hash) if shuffle or not fits_broadcast(lookup_df) else []
    )
    if shuffle:
        lookup_df = lookup_df.hint(shuffle)
    if not hot_hashes:
        return lookup_join(df, lookup_df, keys, how)
    num_partitions = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    num_salts = (
        f"if({key_hash} IN ({', '.join(map(str, hot_hashes))}), {num_partitions}, 1)"
    )
    salted_df = df.selectExpr("*", f"spark_partition_id() % {num_salts} AS _salt")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return lookup_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, key_expr: str) -> list[int]:
    counts = aggregate(
        df.sample(_SKEW_SAMPLE_FRACTION, seed=0),
        [f"{key_expr} AS value"],
        "count(*) AS n",
    )
    sample_size = aggregate(counts, [], "sum(n)").scalar()
    hot_keys = counts.filter(
        col("n")
        >= greatest(lit(_HOT_KEY_MIN_SAMPLED_ROWS), sample_size * _HOT_KEY_MIN_FRACTION)
    )
    return [row.value for row in hot_keys.collect()]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the file-based size estimate of `df` is within the broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled in the session, at any threshold."""
    return spark._jconf.autoBroadcastJoinThreshold() > 0


def with_keys_of(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join the distinct rows in `df` to `other_df`, which may contain duplicate keys."""
    return lookup_join(df, other_df.selectExpr(*keys).distinct(), keys, how="left_semi")


def with_group_totals(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Add group aggregates to each distinct row, avoiding a window's single task per group."""
    return lookup_join(df, aggregate(df, keys, *agg_exprs), keys)


def flag_matches(
    df: DataFrame, key: str, other_df: DataFrame, other_key: str, flag_column: str
) -> DataFrame:
    """Add boolean `flag_column`, true where a non-null `key` matches `other_key` in `other_df`.

    The keys are never broadcast. Spark can estimate one column of wide, compressed files at a few
    megabytes when its hash table would need hundreds on the driver.
    """
    distinct_keys = (
        other_df.filter(f"{other_key} IS NOT NULL")
        .selectExpr(f"{other_key} AS {key}")
        .distinct()
    )
    flagged_df = salted_lookup_join(
        df,
        distinct_keys.selectExpr(key, f"true AS {flag_column}"),
        [key],
        shuffle="merge",
    )
    return flagged_df.withColumn(flag_column, expr(f"{flag_column} IS NOT NULL"))
