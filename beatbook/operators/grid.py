"""Spatial and temporal neighbourhood operations that avoid a range join.

Each row is replicated to the few blocks and periods it can affect, so a regular aggregation or
window function can compute the result. The cost is linear in the input size, regardless of how many
rows fall in one block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import product

from pyspark.sql import DataFrame

Offset = tuple[int, int]

# Offsets of a block and its eight neighbours.
ADJACENT_OFFSETS: tuple[Offset, ...] = tuple(product((-1, 0, 1), repeat=2))

# Key of the plot that contains a row's own block.
PLOT_KEY_EXPRS = {"plot_y": "shiftright(y, 1)", "plot_x": "shiftright(x, 1)"}


def offsets_within_radius(radius: int) -> list[Offset]:
    """Return the offsets of all blocks strictly less than `radius` blocks away."""
    candidates = product(range(-radius, radius + 1), repeat=2)
    return [(dy, dx) for dy, dx in candidates if dy * dy + dx * dx < radius * radius]


def explode_to_blocks(
    df: DataFrame, offsets: Iterable[Offset] = ADJACENT_OFFSETS
) -> DataFrame:
    """Replicate each row per offset, shifting `y` and `x` and adding the offset as `dy` and `dx`."""
    offset_structs = ", ".join(f"struct({dy}, {dx})" for dy, dx in offsets)
    return df.selectExpr(
        "*", f"inline(array({offset_structs})) AS (dy, dx)"
    ).selectExpr("* EXCEPT (y, x)", "y + dy AS y", "x + dx AS x")


def explode_to_plots(df: DataFrame) -> DataFrame:
    """Replicate each row to the four plots (`plot_y`, `plot_x`) that contain or border its block.

    A *plot* is a 2x2 tile of blocks. One window over a plot covers all four of its blocks, so a row
    reaches its nine-block neighbourhood with only four copies; see `adjacent_blocks_window_expr`.
    """
    corners = product((-1, 1), repeat=2)
    plots = (
        f"struct(shiftright(y + {dy}, 1), shiftright(x + {dx}, 1))"
        for dy, dx in corners
    )
    return df.selectExpr("*", f"inline(array({', '.join(plots)})) AS (plot_y, plot_x)")


def adjacent_blocks_window_expr(build_window_expr: Callable[[str], str]) -> str:
    """Return SQL for a window function over only the plot's rows adjacent to the current row.

    `build_window_expr` builds the window function from a filter condition. It is evaluated for each
    block of the plot, and a row in its own plot (`PLOT_KEY_EXPRS`) selects the result for its block.
    """
    window_exprs = (
        build_window_expr(
            f"abs(2 * plot_y + {dy} - y) <= 1 AND abs(2 * plot_x + {dx} - x) <= 1"
        )
        for dy, dx in product((0, 1), repeat=2)
    )
    return f"array({', '.join(window_exprs)})[2 * (y & 1) + (x & 1)]"


def to_period_index(minute: str, period_minutes: int) -> str:
    """Return SQL for the index of the `period_minutes`-long period that contains `minute`."""
    return f"int(floor(({minute}) / {period_minutes}))"


def explode_to_periods(
    df: DataFrame, start: str, end: str, period_minutes: int
) -> DataFrame:
    """Replicate each row to every `period` that overlaps its minutes `start` to `end`, inclusive."""
    periods = f"sequence({to_period_index(start, period_minutes)}, {to_period_index(end, period_minutes)})"
    return df.selectExpr("*", f"explode({periods}) AS period")
