"""Helpers to aggregate, union, unpivot and replicate rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Extra grouping key for two-stage aggregation of large partial results, such as sketches. Merging
# in bundles of 256 tasks first keeps a single task from merging the results of all the others.
TASK_BUNDLE = "spark_partition_id() div 256 AS bundle"


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply `groupBy(keys).agg(agg_exprs)` using SQL expressions. Without keys, return one row."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def aggregate_in_bundles(
    df: DataFrame, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Like `aggregate`, but return partial aggregates per `TASK_BUNDLE` for the caller to merge."""
    return aggregate(
        df.selectExpr("*", TASK_BUNDLE), [*keys, "bundle"], *agg_exprs
    ).drop("bundle")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def unpivot_columns(
    df: DataFrame, columns: Iterable[str], value_type: str, *id_cols: str
) -> DataFrame:
    """Unpivot `columns` into rows of `id_cols`, `column_name` and `value` cast to `value_type`."""
    pairs = [f"'{name}', cast({name} AS {value_type})" for name in columns]
    return df.selectExpr(
        *id_cols, f"stack({len(pairs)}, {', '.join(pairs)}) AS (column_name, value)"
    )


def aggregate_values(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str,
    keys: Sequence[str],
    *agg_exprs: str,
) -> DataFrame:
    """Aggregate all `columns` in one scan by `column_name`, `value` (as `value_type`) and `keys`.

    Columns are identified by position until after the aggregation, which is cheaper than by name.
    """
    values = ", ".join(f"cast({name} AS {value_type})" for name in columns)
    names = ", ".join(f"'{name}'" for name in columns)
    exploded = df.selectExpr("*", f"posexplode(array({values})) AS (_column, _value)")
    return aggregate(exploded, ["_column", "_value", *keys], *agg_exprs).selectExpr(
        f"array({names})[_column] AS column_name",
        "_value AS value",
        "* EXCEPT (_column, _value)",
    )


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row the number of times given by `count_col`, and drop that column.

    Large counts are first split into chunks and repartitioned, so no single task has to generate
    all copies of a row.
    """
    columns = [name for name in df.columns if name != count_col]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.filter(f"{count_col} > 0")
        .selectExpr("*", f"explode(sequence(0L, {count_col} - 1, {chunk}L)) AS _done")
        .repartition(num_partitions)
        .selectExpr(
            "*", f"explode(array_repeat(0, int(least({chunk}, {count_col} - _done))))"
        )
        .selectExpr(*columns)
    )
