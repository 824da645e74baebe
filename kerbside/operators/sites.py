"""Join readings to sites by position, and traffic to sites by crossing name."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from kerbside.functions.geometry import (
    grid_cell_index,
    neighbouring_grid_cells,
    is_within_degrees,
)
from kerbside.model import BOX_HALF_WIDTH
from kerbside.operators.skew import SkewAwareLookup

# Above this many boxes in one grid cell, join fan-out makes per-row assignment too expensive.
_MAX_CHEAP_OVERLAP = 16


class SiteBoxes:
    """A grid index over the bounding boxes of any number of sites, queried with an equi-join.

    Each box is indexed by the few grid cells it overlaps. A row joins on its own cell and is tested
    only against that cell's boxes, which skips distant sites and avoids duplicate matches.
    `extra_keys` lists additional join keys, such as `feed_id`.
    """

    def __init__(
        self,
        sites: DataFrame,
        half_width: float = BOX_HALF_WIDTH,
        extra_keys: Sequence[str] = (),
    ) -> None:
        if not half_width > 0:
            raise ValueError(
                f"the half width of a box must be positive, not {half_width}"
            )
        self._half_width = half_width
        self._cell_size = 4 * half_width
        cells_df = sites.select("site_id", *extra_keys, "lat", "lon")
        for axis in ("lat", "lon"):
            overlapping_cells = neighbouring_grid_cells(
                col(axis), half_width, self._cell_size
            )
            cells_df = cells_df.withColumn(f"_cell_{axis}", explode(overlapping_cells))
        cells_df = cells_df.withColumnsRenamed({"lat": "_site_lat", "lon": "_site_lon"})
        self._cells = SkewAwareLookup(cells_df, [*extra_keys, "_cell_lat", "_cell_lon"])

    @cached_property
    def cheap_per_row(self) -> bool:
        """Whether `assign` runs as a broadcast join with low fan-out."""
        box_counts_df = self._cells.table.groupBy(*self._cells.keys).count()
        return (
            self._cells.fits_broadcast
            and box_counts_df.where(col("count") > _MAX_CHEAP_OVERLAP).isEmpty()
        )

    def assign(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row to every site whose box contains its `lat` and `lon`, adding `site_id`.

        A `left` join also keeps unmatched rows, and `left_anti` returns only those.
        """
        lat, lon = col("lat"), col("lon")
        cell_cols = {
            "_cell_lat": grid_cell_index(lat, self._cell_size),
            "_cell_lon": grid_cell_index(lon, self._cell_size),
        }
        lat_in_range = is_within_degrees(lat, col("_site_lat"), self._half_width)
        lon_in_range = is_within_degrees(lon, col("_site_lon"), self._half_width)
        joined_df = self._cells.join(
            df.withColumns(cell_cols), how, lat_in_range & lon_in_range
        )
        return joined_df.drop(*cell_cols, "_site_lat", "_site_lon")


def with_listed_flag(records_df: DataFrame, site_crossings_df: DataFrame) -> DataFrame:
    """Add `listed`, which is true if the record's crossing is mapped to a site and null otherwise."""
    crossings_df = site_crossings_df.select(
        "location_name", lit(True).alias("listed")
    ).distinct()
    return SkewAwareLookup(crossings_df, ["location_name"]).join(records_df, "left")


def join_crossings_to_sites(
    totals_df: DataFrame, site_crossings_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Join each row to every site mapped to its exact `location_name`, adding `site_id`.

    The mapping may contain duplicates. Pre-aggregate samples to totals per slot, so that busy
    crossings do not skew the join and no salting is needed.
    """
    join_keys = [*extra_keys, "location_name"]
    return totals_df.join(
        site_crossings_df.select("site_id", *join_keys).distinct(), join_keys
    )
