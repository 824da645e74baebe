"""Grid-based spatial proximity joins that avoid an all-pairs comparison."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, isnotnull, lit, struct, when

from kerbside.functions.geometry import (
    ROUNDING_MARGIN,
    to_cartesian,
    grid_cell_index,
    neighbouring_grid_cells,
    great_circle_metres,
    is_valid_position,
    is_within_degrees,
)
from kerbside.operators.columns import union_by_name
from kerbside.operators.series import OrderedSeries
from kerbside.operators.skew import SkewAwareLookup


class ProximityGraph:
    """A graph linking positions that differ by at most `max_degrees` on each axis.

    Positions are bucketed into grid cells slightly smaller than `max_degrees`. All positions in a
    cell are therefore linked, so each cell is one vertex and only edges between cells are needed.
    """

    def __init__(self, max_degrees: float) -> None:
        self._reach = max_degrees
        self._size = max_degrees * (1 - ROUNDING_MARGIN)

    def cell(self) -> Column:
        """Return the ID of the grid cell containing a row's `lat` and `lon`."""
        return _cell_id(*self._own_cell())

    def linked_cells(self, positions_df: DataFrame) -> DataFrame:
        """Return the cell pairs (`a`, `b`) connected by at least one pair of linked positions.

        Each position emits a probe row for the few cells in range to its north and east. A
        west-to-east sweep line tracks the running minimum and maximum latitude of each cell's
        members, and evaluates each probe at the eastern limit of its range. If any member seen so
        far is in range, then so is one of the two extremes. This costs one sort, regardless of
        cell density.
        """
        lat = col("lat")
        members_df = positions_df.select(
            self.cell().alias("a"),
            col("lon").alias("stop"),
            lit(0).alias("turn"),
            lat.alias("member_lat"),
        )
        sweep = OrderedSeries.ordered_by(
            union_by_name([members_df, self._visits(positions_df)]),
            ["a"],
            ["stop", "turn"],
        )
        running_bounds = sweep.with_running(
            south=(F.min, col("member_lat")), north=(F.max, col("member_lat"))
        )
        is_in_range = is_within_degrees(
            lat, col("south"), self._reach
        ) | is_within_degrees(lat, col("north"), self._reach)
        return (
            running_bounds.to_table()
            .where(isnotnull("b") & is_in_range)
            .select("a", "b")
            .distinct()
        )

    def _own_cell(self) -> tuple[Column, Column]:
        return grid_cell_index(col("lat"), self._size), grid_cell_index(
            col("lon"), self._size
        )

    def _visits(self, positions_df: DataFrame) -> DataFrame:
        lat = col("lat")
        lon = col("lon")
        row = col("row")
        column = col("column")
        source_row, source_column = self._own_cell()
        is_forward_cell = (column > source_column) | (
            (column == source_column) & (row > source_row)
        )
        # `max_lon` is the double nearest to the range limit. The distance check decides whether that
        # bound is inclusive, by sorting the probe after or before members at exactly that longitude.
        max_lon = lon + self._reach + math.ulp(self._reach) / 2
        return (
            positions_df.withColumn(
                "row", explode(neighbouring_grid_cells(lat, self._reach, self._size))
            )
            .withColumn(
                "column", explode(neighbouring_grid_cells(lon, self._reach, self._size))
            )
            .where(is_forward_cell)
            .select(
                _cell_id(row, column).alias("a"),
                max_lon.alias("stop"),
                when(is_within_degrees(max_lon, lon, self._reach), 1)
                .otherwise(-1)
                .alias("turn"),
                self.cell().alias("b"),
                "lat",
            )
        )


def with_nearest_site(
    positions_df: DataFrame, sites_df: DataFrame, radius_m: float
) -> DataFrame:
    """Add `nearest_site_id` and `distance_m` to distinct positions; null beyond the radius.

    Sites are indexed by the 3D grid cells that their radius overlaps, so each position is only
    compared with nearby sites. Ties are broken by the lowest site ID.
    """
    lat, lon = col("lat"), col("lon")
    cell_size = 2 * radius_m
    axes = to_cartesian(lat, lon)
    centres_df = (
        sites_df.where(is_valid_position(lat, lon))
        .groupBy("lat", "lon")
        .agg(F.min("site_id"))
    )
    centres_df = centres_df.toDF("lat", "lon", "nearest_site_id")
    for axis, metres in axes.items():
        centres_df = centres_df.withColumn(
            axis, explode(neighbouring_grid_cells(metres, radius_m, cell_size))
        )
    site_lookup = SkewAwareLookup(
        centres_df.withColumnsRenamed({"lat": "site_lat", "lon": "site_lon"}),
        list(axes),
    )

    distance = great_circle_metres(lat, lon, col("site_lat"), col("site_lon"))
    indexed_df = positions_df.withColumns(
        {axis: grid_cell_index(metres, cell_size) for axis, metres in axes.items()}
    )
    nearest = F.min(struct(distance.alias("distance_m"), "nearest_site_id")).alias(
        "nearest"
    )
    return (
        site_lookup.join(indexed_df, "left", distance <= radius_m)
        .groupBy(*positions_df.columns)
        .agg(nearest)
        .select(*positions_df.columns, "nearest.nearest_site_id", "nearest.distance_m")
    )


def _cell_id(row: Column, column: Column) -> Column:
    return concat_ws("/", row, column)
