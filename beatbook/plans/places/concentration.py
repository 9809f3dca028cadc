"""Spatial concentration of crime within each area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.geo import CELL_COLUMNS, IN_REGION
from beatbook.operators.grouping import aggregate
from beatbook.plans.events import read_crime_events


def measure_concentration(crimes: DataFrame) -> DataFrame:
    """Compute each area's Gini index and the fewest cells covering 25% and 50% of its crimes.

    Cells with equal counts are ranked together as one bucket. An area with N crimes has at most
    sqrt(2N) buckets, so the window partitions stay small regardless of the number of cells.
    """
    cells = aggregate(
        crimes.filter(IN_REGION), ["area_name", *CELL_COLUMNS], "count(*) AS each"
    )
    descending_window = "PARTITION BY area_name ORDER BY each DESC"
    buckets = aggregate(cells, ["area_name", "each"], "count(*) AS size").selectExpr(
        "*",
        f"sum(size) OVER ({descending_window}) - size AS cells_above",
        f"sum(size * each) OVER ({descending_window}) - size * each AS crimes_above",
        "sum(size) OVER (PARTITION BY area_name) AS cells",
        "sum(size * each) OVER (PARTITION BY area_name) AS crimes",
    )
    # Pairwise differences: add a cell's count per lower-ranked cell, subtract it per higher one.
    pairwise_diff_expr = "double(size * each) * (cells - size - 2 * cells_above)"
    return aggregate(
        buckets,
        ["area_name", "crimes", "cells"],
        f"{_cells_to_reach_share_expr(parts=4)} AS cells_for_quarter",
        f"{_cells_to_reach_share_expr(parts=2)} AS cells_for_half",
        f"sum({pairwise_diff_expr}) / cells / crimes AS gini",
    )


def _cells_to_reach_share_expr(parts: int) -> str:
    """Build a SQL expression for the fewest cells that cover 1 / `parts` of the crimes.

    It counts all cells above the bucket that reaches the threshold, plus those needed from it.
    """
    shortfall_expr = f"(crimes - {parts} * crimes_above)"
    return f"max(cells_above + ({shortfall_expr} - 1) div ({parts} * each) + 1) FILTER (WHERE {shortfall_expr} > 0)"


def crime_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each area's crime is concentrated at a few addresses."""
    return measure_concentration(read_crime_events(spark, data_dir))
