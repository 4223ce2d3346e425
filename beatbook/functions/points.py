"""Validation predicates and grid cells for coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatbook.functions.text import ColumnOrName, to_column

POINT_COLUMNS = ("lat", "lon")
CELL_COLUMNS = ("cell_y", "cell_x")
CELLS_PER_DEGREE = 100

# Planar approximation of the city: km per degree of latitude, and the relative longitude scale.
FLAT_KM_PER_DEGREE = 111.0
FLAT_LON_SCALE = 0.83


def is_valid_coordinate(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check that both coordinates are in range. NaN is invalid."""
    return to_column(lat).between(-90, 90) & to_column(lon).between(-180, 180)


def is_null_island(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check whether the point is (0, 0), the placeholder for an unknown location."""
    return (to_column(lat) == 0) & (to_column(lon) == 0)


def is_usable(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check that the point is valid for distance calculations. One zero coordinate is allowed."""
    return is_valid_coordinate(lat, lon) & ~is_null_island(lat, lon)


def is_located(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check that both coordinates are valid and non-zero, so the point is safe to average."""
    return is_valid_coordinate(lat, lon) & (to_column(lat) != 0) & (to_column(lon) != 0)


def normalise_signed_zeros() -> list[Column]:
    """Return ``lat`` and ``lon`` with -0.0 normalised to 0.0, for bitwise comparisons."""
    return [(F.col(name) + 0.0).alias(name) for name in POINT_COLUMNS]


def grid_cell_columns(cells_per_degree: float = CELLS_PER_DEGREE) -> list[Column]:
    """Return the ``cell_y`` and ``cell_x`` grid indices for ``lat`` and ``lon``."""
    return [
        F.floor(F.col(coord_col) * cells_per_degree).cast("int").alias(cell_col)
        for coord_col, cell_col in zip(POINT_COLUMNS, CELL_COLUMNS)
    ]
