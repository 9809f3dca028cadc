"""The arrest-to-crime map: a smoothed ratio per area and grid cell, and the top and bottom cells.

Coordinates are floats in curated crimes and doubles in curated arrests, so the same position
rarely compares equal. Integer cell indices are used as the join key instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc, asc_nulls_last, desc, row_number

from beatbook.feeds import ARREST, CRIME, FEEDS
from beatbook.functions.geo import cell_to_degrees, unbounded_cell_index
from beatbook.functions.metrics import (
    MARKER_CAPTIONS,
    arrest_ratio,
    heat_weight,
    format_marker_caption,
)
from beatbook.operators.grouping import aggregate, union_all
from beatbook.plans.curation.tables import read_curated
from beatbook.plans.maps.points import HAS_COORDINATES
from beatbook.sources.tables import create_scratch_table


def count_by_cell(**inputs: DataFrame) -> DataFrame:
    """Count each named DataFrame's rows that have coordinates, by `area` and cell (`lat`, `lon`).

    Equivalent to a full outer join of the per-input counts, but with a single shuffle: an input
    with no rows in a cell has a null count, and null areas never match across inputs.
    """
    points = union_all(
        df.filter(HAS_COORDINATES).selectExpr(
            f"'{name}' AS side",
            "area_name AS area",
            f"{unbounded_cell_index('lat')} AS lat_cell",
            f"{unbounded_cell_index('lon')} AS lon_cell",
        )
        for name, df in inputs.items()
    )
    return aggregate(
        points,
        ["area", "lat_cell", "lon_cell", "if(area IS NULL, side, NULL)"],
        *(f"sum(if(side = '{name}', 1L, NULL)) AS {name}" for name in inputs),
    ).selectExpr(
        "area",
        f"{cell_to_degrees('lat_cell')} AS lat",
        f"{cell_to_degrees('lon_cell')} AS lon",
        *inputs,
    )


def with_arrest_ratio(cells: DataFrame) -> DataFrame:
    """Add `arrest_ratio` and the map weight `normalized_ratio` to counts of crimes and arrests."""
    return cells.selectExpr(
        "*", f"{arrest_ratio('arrests', 'crimes')} AS arrest_ratio"
    ).selectExpr("*", f"{heat_weight('arrest_ratio')} AS normalized_ratio")


def build_ratio_layer(crimes: DataFrame, arrests: DataFrame) -> DataFrame:
    """Build the weighted arrest ratio layer from curated crimes and arrests."""
    return with_arrest_ratio(count_by_cell(crimes=crimes, arrests=arrests))


def rank_cells_by_ratio(layer: DataFrame, kind: str, count: int = 5) -> DataFrame:
    """Return the top ('high') or bottom ('low') `count` cells by ratio, with their rank in `place`.

    Many cells share a ratio, so ties are broken by area and position to keep the markers
    deterministic across runs.
    """
    ratio_order = {"high": desc, "low": asc}[kind]("arrest_ratio")
    sort_keys = [ratio_order, asc_nulls_last("area"), "lat", "lon"]
    selected = (
        layer.orderBy(*sort_keys).limit(count).selectExpr(f"'{kind}' AS kind", "*")
    )
    return selected.withColumn("place", row_number().over(Window.orderBy(*sort_keys)))


def map_markers(layer: DataFrame, count: int = 5) -> DataFrame:
    """Return the top and bottom cells of a ratio layer, each with its caption."""
    return union_all(
        rank_cells_by_ratio(layer, kind, count).selectExpr(
            "kind",
            "place",
            "area",
            "lat",
            "lon",
            "arrest_ratio",
            f"{format_marker_caption(kind, 'arrest_ratio')} AS marker",
        )
        for kind in MARKER_CAPTIONS
    )


def _load_ratio_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_ratio_layer(*(read_curated(spark, data_dir, feed) for feed in FEEDS))


def ratio_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the arrest-to-crime heat map layer."""
    return create_scratch_table(spark, "ratio-surface").replace(
        _load_ratio_layer(spark, data_dir)
    )


def ratio_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return captioned map markers for the five highest and five lowest arrest ratios."""
    return map_markers(_load_ratio_layer(spark, data_dir))


def crime_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count curated crimes per area and cell."""
    return count_by_cell(crimes=read_curated(spark, data_dir, CRIME))


def arrest_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count curated arrests per area and cell."""
    return count_by_cell(arrests=read_curated(spark, data_dir, ARREST))


def cell_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crime and arrest counts for every area and cell that has either."""
    return _load_ratio_layer(spark, data_dir).drop("arrest_ratio", "normalized_ratio")


def smoothed_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's arrest-to-crime ratio, with add-one smoothing to handle missing counts."""
    return _load_ratio_layer(spark, data_dir).selectExpr(
        "area", "lat", "lon", "arrest_ratio"
    )


def log_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's coordinates and weight, the only columns a heat map needs."""
    return _load_ratio_layer(spark, data_dir).selectExpr(
        "lat", "lon", "normalized_ratio"
    )


def top_ratio_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cells with the highest arrest ratio, with their counts."""
    return rank_cells_by_ratio(_load_ratio_layer(spark, data_dir), "high").drop("kind")


def bottom_ratio_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cells with the lowest arrest ratio, with their counts."""
    return rank_cells_by_ratio(_load_ratio_layer(spark, data_dir), "low").drop("kind")


def hotspot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each marker's coordinates and caption, the only columns needed to render it."""
    return ratio_hotspots(spark, data_dir).selectExpr("lat", "lon", "marker")
