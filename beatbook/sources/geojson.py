"""Point layers as newline-delimited GeoJSON, which QGIS, GDAL and tile builders open directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_GEOMETRY = "geometry struct<coordinates: array<double>>"


def write_points(df: DataFrame, path: str) -> None:
    """Write one Point feature per row to a new directory at `path`.

    `lat` and `lon` become the feature's coordinates, and all other columns become its properties.
    """
    properties = ", ".join(
        column for column in df.columns if column not in ("lat", "lon")
    )
    feature_expr = (
        "struct('Feature' AS type, struct('Point' AS type, array(lon, lat) AS coordinates)"
        f" AS geometry, struct({properties}) AS properties)"
    )
    df.selectExpr(
        f"to_json({feature_expr}, map('ignoreNullFields', 'false'))"
    ).write.text(path)


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read the `lat` and `lon` of every Point feature in a GeoJSON directory."""
    return (
        spark.read.schema(_GEOMETRY)
        .json(path, mode="FAILFAST")
        .selectExpr("geometry.coordinates[1] AS lat", "geometry.coordinates[0] AS lon")
    )
