"""Geospatial column expressions for coordinates in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, floor, radians, sequence, sin, sqrt

EARTH_RADIUS_M = 6371000.0

# Relative margin added to the grid search radius so that rounding errors never exclude a neighbour.
ROUNDING_MARGIN = 1e-6


def is_within_degrees(a: Column, b: Column, degrees: float) -> Column:
    """Return whether two coordinates differ by at most `degrees`.

    Compares the absolute difference, which is not equivalent to `BETWEEN` in floating-point
    arithmetic. This matters because some sensors lie exactly on the edge of a bounding box.
    """
    return F.abs(a - b) <= degrees


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Return whether latitude and longitude are in range. Null and NaN coordinates are not valid."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def grid_cell_index(coordinate: Column, cell_size: float) -> Column:
    """Return the index of the grid cell that contains a coordinate."""
    return floor(coordinate / cell_size)


def neighbouring_grid_cells(
    coordinate: Column, radius: float, cell_size: float
) -> Column:
    """Return the indices of all grid cells that contain a point within `radius` of a coordinate."""
    radius *= 1 + ROUNDING_MARGIN
    return sequence(
        grid_cell_index(coordinate - radius, cell_size),
        grid_cell_index(coordinate + radius, cell_size),
    )


def to_cartesian(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to Earth-centred coordinates in metres, avoiding discontinuities at the poles and date line."""
    axis_distance = cos(radians(lat)) * EARTH_RADIUS_M
    return {
        "x": axis_distance * cos(radians(lon)),
        "y": axis_distance * sin(radians(lon)),
        "z": sin(radians(lat)) * EARTH_RADIUS_M,
    }


def great_circle_metres(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the haversine distance between two positions in metres."""
    lat_term = sin(radians(other_lat - lat) / 2) ** 2
    lon_term = sin(radians(other_lon - lon) / 2) ** 2
    haversine = lat_term + cos(radians(lat)) * cos(radians(other_lat)) * lon_term
    return 2 * EARTH_RADIUS_M * asin(sqrt(haversine))
