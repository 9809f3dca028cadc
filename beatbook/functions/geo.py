"""Geospatial expressions for region bounds, the two map grids, map tiles and distances.

A *cell* is a position rounded to four decimals (about 10 m, or one address). A *block* is a
position floored to three decimals (about 100 m).
"""

from __future__ import annotations

# Coordinates outside these inclusive bounds are placeholders or errors.
LAT_BOUNDS = (30, 40)
LON_BOUNDS = (-120, -110)

CELLS_PER_DEGREE = 10_000
BLOCKS_PER_DEGREE = 1_000
EARTH_RADIUS_KM = 6371

IN_REGION = (
    f"(lat >= {LAT_BOUNDS[0]} AND lat <= {LAT_BOUNDS[1]}"
    f" AND lon >= {LON_BOUNDS[0]} AND lon <= {LON_BOUNDS[1]})"
)


def unbounded_cell_index(degrees: str) -> str:
    """Return the cell index as a whole-number double, so that no finite coordinate overflows.

    Ties round away from zero. This uses `rint` and corrects its half-even rounding, because
    Spark's half-up rounding converts every value to a decimal.
    """
    scaled = f"(double({degrees}) * {CELLS_PER_DEGREE})"
    is_tie = f"abs({scaled} - rint({scaled})) = 0.5D"
    return f"if({is_tie}, {scaled} + signum({scaled}) * 0.5D, rint({scaled}) + 0D)"


def cell(degrees: str) -> str:
    """Return the cell index of a coordinate, which must be a valid latitude or longitude."""
    return f"bigint({unbounded_cell_index(degrees)})"


def cell_to_degrees(cell_index: str) -> str:
    """Return the coordinate of a cell's centre."""
    return f"({cell_index} / {CELLS_PER_DEGREE}D)"


def block(degrees: str) -> str:
    """Return the block index of a coordinate, which must be a valid latitude or longitude."""
    return f"int(floor({degrees} * {BLOCKS_PER_DEGREE}D))"


CELL_COLUMNS = (f"{cell('lat')} AS lat_cell", f"{cell('lon')} AS lon_cell")
BLOCK_COLUMNS = (f"{block('lat')} AS y", f"{block('lon')} AS x")


def tile_x(lon: str, zoom: int) -> str:
    """Return the Web Mercator tile column of a longitude."""
    return f"int(floor({2**zoom} * ({lon} + 180) / 360))"


def tile_y(lat: str, zoom: int) -> str:
    """Return the Web Mercator tile row of a latitude, counted from the north."""
    return f"int(floor({2**zoom} * (1 - asinh(tan(radians({lat}))) / pi()) / 2))"


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return the great-circle distance between two points using the haversine formula."""
    lat_term = f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
    lon_term = f"pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    haversine = (
        f"{lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lon_term}"
    )
    return f"(2 * {EARTH_RADIUS_KM} * asin(sqrt({haversine})))"
