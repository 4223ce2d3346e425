"""Spatial grids that turn proximity searches into equi-joins.

Distance searches use cubes in earth-centred coordinates, so the poles and the date line need no
special handling. Reports use the map cells of :mod:`beatbook.functions.points`.
"""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDING_TOLERANCE_KM = 1e-9


def cube_indexes(position: str, side_km: float) -> list[Column]:
    """Return the x, y and z indexes of the grid cube containing a position."""
    return [F.expr(f"floor({position}.{axis} / {side_km}D)") for axis in "xyz"]


def cube_join_key(position: str, radius_km: float) -> Column:
    """Return the join key of the cube containing a position, in a grid sized for ``radius_km``."""
    return F.xxhash64(*cube_indexes(position, 2 * radius_km))


def explode_neighbour_cubes(position: str, radius_km: float) -> Column:
    """Explode a position into the join keys of the eight cubes its search radius can overlap."""
    axis_indexes = [
        [
            f"floor({position}.{axis} / {2 * radius_km}D - 0.5D) + {offset}"
            for offset in (0, 1)
        ]
        for axis in "xyz"
    ]
    keys_sql = ", ".join(
        f"xxhash64({', '.join(cube)})" for cube in product(*axis_indexes)
    )
    return F.expr(f"explode(array({keys_sql}))")


def bounding_ball(position: str, centre_col: str, radius_col: str) -> list[Column]:
    """Return aggregates for the centre and radius of a group's bounding sphere."""
    bounds = {
        axis: (f"max({position}.{axis})", f"min({position}.{axis})") for axis in "xyz"
    }
    midpoints = ", ".join(
        f"({high} + {low}) / 2 AS {axis}" for axis, (high, low) in bounds.items()
    )
    squared_diagonal = " + ".join(
        f"pow({high} - {low}, 2)" for high, low in bounds.values()
    )
    return [
        F.expr(f"struct({midpoints}) AS {centre_col}"),
        F.expr(
            f"sqrt({squared_diagonal}) / 2 + {ROUNDING_TOLERANCE_KM}D AS {radius_col}"
        ),
    ]


def explode_neighbour_cells(radius_cells: int) -> Column:
    """Explode a row into the ``cell_y`` and ``cell_x`` of each cell in its square neighbourhood.

    ``is_own`` marks the centre cell.
    """
    cells_sql = ", ".join(
        f"struct(cell_y + {dy} AS cell_y, cell_x + {dx} AS cell_x, {dy == dx == 0} AS is_own)"
        for dy, dx in product(range(-radius_cells, radius_cells + 1), repeat=2)
    )
    return F.expr(f"inline(array({cells_sql}))")
