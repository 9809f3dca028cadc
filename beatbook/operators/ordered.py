"""Exact rolling sums, running totals and medians for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from beatbook.operators.grouping import aggregate
from beatbook.operators.joins import lookup_join


def sum_preceding(value: str, partition_by: str, order_by: str, lookback: int) -> str:
    """Return SQL that sums `value` over the range from `lookback` preceding to 1 preceding.

    Computed as the difference of two expanding window frames, which run in linear time. Spark
    would recompute a sliding frame for each row.
    """
    frame = f"PARTITION BY {partition_by} ORDER BY {order_by} RANGE BETWEEN UNBOUNDED PRECEDING AND"
    sum_before_row, sum_before_range = (
        f"sum({value}) OVER ({frame} {offset} PRECEDING)"
        for offset in (1, lookback + 1)
    )
    return f"(coalesce({sum_before_row}, 0) - coalesce({sum_before_range}, 0))"


def running_total(
    df: DataFrame, group_by: Sequence[str], order_by: str, value: str, stretch: str
) -> DataFrame:
    """Add each group's `running_total` of `value`, ordered by `order_by`, and its `group_total`.

    `stretch` is a SQL expression that buckets `order_by`, such as the month of a timestamp. Buckets
    are summed in parallel, and only their subtotals are combined in a single task.
    """
    df = df.selectExpr("*", f"{stretch} AS _stretch")
    bucket_keys = [*group_by, "_stretch"]
    partition_clause = f"PARTITION BY {', '.join(group_by)}" if group_by else ""
    bucket_offsets = aggregate(df, bucket_keys, f"sum({value}) AS _sum").selectExpr(
        *bucket_keys,
        f"sum(_sum) OVER ({partition_clause} ORDER BY _stretch) - _sum AS _carried",
        f"sum(_sum) OVER ({partition_clause}) AS group_total",
    )
    bucket_running_totals = df.selectExpr(
        "*",
        f"sum({value}) OVER (PARTITION BY {', '.join(bucket_keys)} ORDER BY {order_by}) AS _inside",
    )
    return (
        lookup_join(bucket_running_totals, bucket_offsets, bucket_keys)
        .withColumn("running_total", expr("_carried + _inside"))
        .drop("_stretch", "_carried", "_inside")
    )


def exact_median(
    df: DataFrame, group_by: Sequence[str], value: str, step: float
) -> DataFrame:
    """Return each group's `median` of non-null `value`, averaging the middle two for even counts.

    The built-in median holds all of a group's values in one task's memory. This counts equal
    values first, and each task ranks only the values within one bucket of width `step`.
    """
    counts = aggregate(
        df.filter(f"{value} IS NOT NULL"), [*group_by, value], "count(*) AS n"
    )
    cumulative_counts = running_total(
        counts, group_by, value, "n", stretch=f"floor({value} / {step}D)"
    )
    middle_values = cumulative_counts.filter(
        "2 * running_total >= group_total AND 2 * (running_total - n) <= group_total"
    )
    return aggregate(
        middle_values, group_by, f"(min({value}) + max({value})) / 2 AS median"
    )
