"""Hot spot analysis on the block grid.

Rows are aggregated to per-block counts during the scan. The region bounds the number of
blocks, so the cost of downstream steps is independent of the input row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from beatbook.functions.geo import BLOCK_COLUMNS, IN_REGION
from beatbook.functions.text import literal
from beatbook.operators.components import connected_components
from beatbook.operators.grid import ADJACENT_OFFSETS, explode_to_blocks
from beatbook.operators.grouping import aggregate
from beatbook.operators.joins import lookup_join, with_group_totals
from beatbook.plans.events import read_crime_events
from beatbook.sources.scratch import materialize_with_metrics

# Pack (y, x) into a single graph node ID. Block coordinates fit well within 32 bits.
_BLOCK_ID_EXPR = "shiftleft(bigint(y), 32) + x"


def count_by_block(crimes: DataFrame, *extra_keys: str) -> DataFrame:
    """Count the `crimes` in each non-empty block (`y`, `x`) in the region."""
    keys = [*BLOCK_COLUMNS, *extra_keys]
    return aggregate(crimes.filter(IN_REGION), keys, "count(*) AS crimes")


def score_blocks(crimes: DataFrame, critical_z: float = 1.96) -> DataFrame:
    """Compute the Getis-Ord Gi* z-score over each non-empty block and its non-empty neighbours.

    Counts are transformed to ln(1 + crimes) so that a single default address does not dominate the
    citywide scale. A block is 'hot' above `critical_z` and 'cold' below `-critical_z`.
    """
    blocks, city_stats = materialize_with_metrics(
        count_by_block(crimes),
        "count(*) AS blocks",
        "coalesce(avg(log1p(crimes)), 0) AS mean",
        "if(min(crimes) < max(crimes), stddev_pop(log1p(crimes)), 0) AS deviation",
    )
    neighbourhoods = aggregate(
        explode_to_blocks(blocks),
        ["y", "x"],
        "max(crimes) FILTER (WHERE dy = 0 AND dx = 0) AS crimes",
        "int(count(*)) AS neighbours",
        "sum(log1p(crimes)) AS total",
    )
    n, mean, stddev = (
        literal(float(city_stats[name])) for name in ("blocks", "mean", "deviation")
    )
    std_error_expr = (
        f"{stddev} * sqrt(try_divide(neighbours * ({n} - neighbours), {n} - 1))"
    )
    scored = neighbourhoods.filter("crimes IS NOT NULL").selectExpr(
        "* EXCEPT (total)",
        f"try_divide(total - neighbours * {mean}, {std_error_expr}) AS z_score",
    )
    return scored.selectExpr(
        "*",
        f"CASE WHEN z_score > {critical_z}D THEN 'hot' WHEN z_score < -{critical_z}D THEN 'cold'"
        " ELSE 'none' END AS verdict",
    )


def significant_hot_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every non-empty block to identify statistically significant hot and cold spots."""
    return score_blocks(read_crime_events(spark, data_dir))


def _flag_hot_blocks(yearly_counts: DataFrame, mean_multiplier: int) -> DataFrame:
    """Flag a block as `hot` if its count is at least `mean_multiplier` times that year's mean."""
    city_totals = aggregate(
        yearly_counts, ["year"], "sum(crimes) AS city_crimes", "count(*) AS city_blocks"
    )
    # Years have four digits, which bounds the size of the broadcast and of any per-block year list.
    return yearly_counts.join(broadcast(city_totals), "year").selectExpr(
        "*", f"crimes * city_blocks >= {mean_multiplier} * city_crimes AS hot"
    )


def _count_by_block_and_year(crimes: DataFrame) -> DataFrame:
    return count_by_block(
        crimes.filter("event_date IS NOT NULL"), "year(event_date) AS year"
    )


def find_hot_years(crimes: DataFrame, mean_multiplier: int = 2) -> DataFrame:
    """Summarise the years in which each block reached `mean_multiplier` times that year's mean."""
    blocks = aggregate(
        _flag_hot_blocks(_count_by_block_and_year(crimes), mean_multiplier),
        ["y", "x"],
        "sort_array(collect_list(year) FILTER (WHERE hot)) AS years",
        "sum(crimes) AS crimes",
    )
    # Gaps and islands: consecutive years have the same difference between value and array index.
    run_lengths_expr = (
        "transform(years, (a, i) -> size(filter(years, (b, j) -> b - j = a - i)))"
    )
    return blocks.filter("size(years) > 0").selectExpr(
        "y",
        "x",
        "size(years) AS hot_years",
        "array_min(years) AS first_hot",
        "array_max(years) AS last_hot",
        f"array_max({run_lengths_expr}) AS longest_run",
        "crimes",
    )


def hotspot_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hot spot frequency and duration to distinguish persistent from transient ones."""
    return find_hot_years(read_crime_events(spark, data_dir))


def backtest_hot_blocks(crimes: DataFrame, mean_multiplier: int = 2) -> DataFrame:
    """Compute the share of each year's crime that occurred in the previous year's hot blocks.

    `hit_rate` is that share, and `share_before` is the same blocks' share in the year they were
    selected. The difference shows how much of the earlier pattern was noise or has since shifted.
    """
    yearly_counts = _flag_hot_blocks(_count_by_block_and_year(crimes), mean_multiplier)
    prev_year_window = (
        "PARTITION BY y, x ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    outcomes = aggregate(
        yearly_counts.selectExpr("*", f"max(hot) OVER ({prev_year_window}) AS was_hot"),
        ["year AS event_year"],
        "sum(crimes) AS crimes",
        "sum(if(was_hot, crimes, 0)) AS hits",
    )
    predictions = aggregate(
        yearly_counts.filter("hot"),
        ["year + 1 AS event_year"],
        "count(*) AS hot_blocks",
        "sum(crimes) / max(city_crimes) AS share_before",
    )
    return predictions.join(outcomes, "event_year").selectExpr(
        "*", "hits / crimes AS hit_rate"
    )


def hotspot_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each year's hot blocks predict the next year's crime locations."""
    return backtest_hot_blocks(read_crime_events(spark, data_dir))


def merge_zones(crimes: DataFrame) -> DataFrame:
    """Label each block that has at least the mean count with its zone of adjacent hot blocks.

    A zone is identified by its block with the smallest `y`, then the smallest `x`.
    """
    blocks, city_totals = materialize_with_metrics(
        count_by_block(crimes),
        "count(*) AS blocks",
        "coalesce(sum(crimes), 0) AS crimes",
    )
    min_crimes = -(-city_totals["crimes"] // max(city_totals["blocks"], 1))
    hot_blocks = blocks.filter(f"crimes >= {min_crimes}").selectExpr(
        "*", f"{_BLOCK_ID_EXPR} AS node"
    )
    forward_neighbours = explode_to_blocks(
        hot_blocks, (offset for offset in ADJACENT_OFFSETS if offset > (0, 0))
    )
    edges = forward_neighbours.selectExpr("node AS a", f"{_BLOCK_ID_EXPR} AS b").join(
        hot_blocks.selectExpr("node AS b"), "b"
    )
    labelled = lookup_join(
        hot_blocks, connected_components(edges), ["node"]
    ).selectExpr("y", "x", "crimes", "node", "coalesce(component, node) AS zone")
    return with_group_totals(
        labelled,
        ["zone"],
        "min_by(y, node) AS zone_y",
        "min_by(x, node) AS zone_x",
        "count(*) AS zone_blocks",
        "sum(crimes) AS zone_crimes",
    ).drop("node", "zone")


def hot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge high-crime blocks into contiguous zones of any shape."""
    return merge_zones(read_crime_events(spark, data_dir))
