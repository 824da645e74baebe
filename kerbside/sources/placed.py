"""Records partitioned by day and location, so a query for one street and week scans only a few files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, when, xxhash64

from kerbside.functions.geometry import (
    ROUNDING_MARGIN,
    grid_cell_index,
    neighbouring_grid_cells,
    is_valid_position,
)
from kerbside.model import BOX_HALF_WIDTH, Period
from kerbside.operators.sites import SiteBoxes
from kerbside.operators.skew import row_hash, estimate_num_partitions
from kerbside.sources.stored import BatchTable

# Tiles are one degree wide, so there are fewer than 70,000 worldwide.
_TILES_PER_ROW = 1000


class SpatialPartitionedTable:
    """A batch table of rows with `event_time`, `lat` and `lon`, partitioned by day and map tile.

    Rows are sorted by position within each partition, so Parquet statistics can also skip data within
    a tile. Rows without a timestamp or a valid position are kept in a partition with a null day or tile.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self._rows = BatchTable(spark, folder, f"{schema}, day date, tile bigint")

    def next_batch(self) -> int:
        """Return the batch ID following the last committed batch."""
        return self._rows.next_batch()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, superseding any earlier attempt. Skewed tiles are split across multiple tasks."""
        lat, lon = col("lat"), col("lon")
        partition_cols = {
            "day": col("event_time").cast("date"),
            "tile": when(
                is_valid_position(lat, lon),
                grid_cell_index(lat, 1) * _TILES_PER_ROW + grid_cell_index(lon, 1),
            ),
        }
        tiled = df.withColumns(partition_cols).select(*self._rows.columns)
        sort_cols = ["lat", "lon", "event_time"]
        if num_partitions := estimate_num_partitions(df.sparkSession, df.count()):
            # Range partitioning splits few output partitions across tasks. Hashing prevents the many
            # small partitions of outlier dates from landing in a single task.
            balanced = tiled.repartitionByRange(
                num_partitions, xxhash64(*partition_cols), *sort_cols, row_hash(tiled)
            )
        else:
            balanced = tiled.hint("rebalance", *partition_cols)
        self._rows.write(
            balanced.sortWithinPartitions(*partition_cols, *sort_cols),
            batch_id,
            list(partition_cols),
        )

    def read(self) -> DataFrame:
        """Read all rows, without the partition columns."""
        return self._rows.read().drop("day", "tile")

    def of_sites(
        self, sites: DataFrame, period: Period, half_width: float = BOX_HALF_WIDTH
    ) -> DataFrame:
        """Return each row in the period with a valid position, once per `site_id` whose bounding box contains it."""
        padding = half_width * (1 + ROUNDING_MARGIN)
        sites = sites.where(
            (F.abs("lat") <= 90 + padding) & (F.abs("lon") <= 180 + padding)
        )
        site_tiles = sites.withColumn(
            "row", explode(neighbouring_grid_cells(col("lat"), half_width, 1))
        )
        site_tiles = site_tiles.withColumn(
            "column", explode(neighbouring_grid_cells(col("lon"), half_width, 1))
        )
        tile_ids, *bounds = site_tiles.agg(
            collect_set(col("row") * _TILES_PER_ROW + col("column")),
            *[
                bound
                for axis in ("lat", "lon")
                for bound in (F.min(axis) - padding, F.max(axis) + padding)
            ],
        ).first()
        candidates = self._rows.read().where(
            col("day").between(period.first_day, period.last_day)
            & col("tile").isin(tile_ids)
            & col("lat").between(*bounds[:2])
            & col("lon").between(*bounds[2:])
        )
        return SiteBoxes(sites, half_width).assign(candidates).drop("day", "tile")
