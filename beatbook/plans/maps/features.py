"""Export the three heat maps and their markers as GeoJSON for rendering in a mapping tool."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from beatbook.feeds import ARREST, CRIME, FEEDS, Feed
from beatbook.operators.grouping import union_all
from beatbook.parallel import run_in_parallel
from beatbook.plans.curation.tables import read_curated
from beatbook.plans.maps.points import heat_points
from beatbook.plans.maps.ratios import map_markers, build_ratio_layer
from beatbook.sources.geojson import read_positions, write_points
from beatbook.sources.scratch import materialize, create_scratch_folder

MAP_LAYERS = (
    "crime_heat_points",
    "arrest_heat_points",
    "ratio_surface",
    "ratio_hotspots",
)


def export_layers(
    spark: SparkSession, layers: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    """Write each layer to a new subfolder named after it.

    Return each layer's feature count and bounding box, computed from the written files.
    """

    def export_layer(name: str) -> DataFrame:
        write_points(layers[name], f"{folder}/{name}")
        return read_positions(spark, f"{folder}/{name}").selectExpr(
            f"'{name}' AS layer",
            "count(*) AS features",
            "min(lon) AS west",
            "min(lat) AS south",
            "max(lon) AS east",
            "max(lat) AS north",
        )

    return union_all(
        run_in_parallel(spark, *(partial(export_layer, name) for name in layers))
    )


def geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all map layers as GeoJSON and return the feature count and bounding box of each."""

    def load_map_data(feed: Feed) -> DataFrame:
        columns = ("area_name", "lat", "lon", feed.offence_label, feed.event_time)
        return materialize(read_curated(spark, data_dir, feed).selectExpr(*columns))

    crimes, arrests = run_in_parallel(
        spark, *(partial(load_map_data, feed) for feed in FEEDS)
    )
    ratios = materialize(build_ratio_layer(crimes, arrests))
    layers = (
        heat_points(crimes, CRIME),
        heat_points(arrests, ARREST),
        ratios,
        map_markers(ratios),
    )
    return export_layers(
        spark, dict(zip(MAP_LAYERS, layers)), create_scratch_folder(spark, "geojson")
    )
