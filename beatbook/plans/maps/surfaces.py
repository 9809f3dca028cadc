"""Precomputed heat maps, so that a viewer does not need to load every point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.geo import BLOCK_COLUMNS, IN_REGION, tile_x, tile_y
from beatbook.operators.grid import explode_to_blocks, offsets_within_radius
from beatbook.operators.grouping import aggregate
from beatbook.plans.events import COUNT_ARRESTS, COUNT_CRIMES, read_all_events
from beatbook.sources.tables import create_scratch_table

_IN_WEB_MERCATOR_BOUNDS = "lat >= -85 AND lat <= 85 AND lon >= -180 AND lon < 180"


def count_by_tile(
    events: DataFrame, min_zoom: int = 11, max_zoom: int = 17
) -> DataFrame:
    """Count crime and arrest events per Web Mercator tile and zoom level.

    Events are counted once, at `max_zoom`. The counts are then rolled up to coarser tiles by
    right-shifting the tile indices one bit per level.
    """
    max_zoom_counts = aggregate(
        events.filter(_IN_WEB_MERCATOR_BOUNDS),
        [f"{tile_x('lon', max_zoom)} AS x", f"{tile_y('lat', max_zoom)} AS y"],
        COUNT_CRIMES,
        COUNT_ARRESTS,
    )
    return aggregate(
        max_zoom_counts.selectExpr(
            "*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom"
        ),
        [
            "zoom",
            *(f"shiftright({axis}, {max_zoom} - zoom) AS tile_{axis}" for axis in "xy"),
        ],
        "sum(crimes) AS crimes",
        "sum(arrests) AS arrests",
    )


def heat_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return crime and arrest counts per tile at zooms 11 to 17, partitioned by zoom."""
    tiles = count_by_tile(read_all_events(spark, data_dir))
    return create_scratch_table(spark, "tiles").replace(tiles, partition_by=["zoom"])


def estimate_kernel_density(events: DataFrame, radius: int = 4) -> DataFrame:
    """Smooth events over the block grid with the quartic kernel (1 - distance^2 / radius^2)^2.

    The kernel is applied to pre-aggregated block counts, and the weights are summed as integers,
    so the result is independent of partitioning.
    """
    block_counts = aggregate(
        events.filter(IN_REGION), BLOCK_COLUMNS, COUNT_CRIMES, COUNT_ARRESTS
    )
    kernel_term = f"({radius**2} - dy * dy - dx * dx)"
    return aggregate(
        explode_to_blocks(block_counts, offsets_within_radius(radius)),
        ["y", "x"],
        f"sum(crimes * {kernel_term} * {kernel_term}) / {radius**4} AS crime_heat",
        f"sum(arrests * {kernel_term} * {kernel_term}) / {radius**4} AS arrest_heat",
    ).selectExpr("*", "(arrest_heat + 1) / (crime_heat + 1) AS heat_ratio")


def smoothed_heat_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kernel-smoothed crime and arrest intensity per block, and their ratio."""
    return estimate_kernel_density(read_all_events(spark, data_dir))
