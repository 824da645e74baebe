"""Find sensor positions that match no site, and track position changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct

from kerbside.functions.geometry import is_valid_position, is_within_degrees
from kerbside.functions.numbers import finite_or_null
from kerbside.functions.times import parse_time
from kerbside.model import BOX_HALF_WIDTH
from kerbside.operators.columns import with_columns_computed_once, drop_incomplete
from kerbside.operators.proximity import with_nearest_site
from kerbside.operators.series import OrderedSeries, last_in_file_order
from kerbside.operators.sites import SiteBoxes
from kerbside.workspace import materialize


def find_unmatched_positions(
    records_df: DataFrame, sites_df: DataFrame, radius_m: float = 500.0
) -> DataFrame:
    """Return positions outside all site boxes, with record counts and the nearest site in `radius_m`."""
    is_valid = is_valid_position(col("lat"), col("lon"))
    positions_df = (
        records_df.where(is_valid)
        .groupBy("lat", "lon")
        .agg(count("*").alias("records"))
    )
    unmatched_df = SiteBoxes(sites_df.where(is_valid)).assign(positions_df, "left_anti")
    return with_nearest_site(unmatched_df, sites_df, radius_m)


def build_position_history(
    records_df: DataFrame, tolerance: float = BOX_HALF_WIDTH
) -> DataFrame:
    """Build an SCD Type 2 history of each sensor's position.

    A new version starts when a position differs from the previously reported one by more than
    `tolerance` degrees. For duplicate timestamps, the last position in file order is used.
    """
    lat, lon = col("lat"), col("lon")
    located_df = records_df.where(
        finite_or_null(lat).isNotNull() & finite_or_null(lon).isNotNull()
    )
    # A sensor's parameters share one timestamp string, so deduplicating first avoids most parsing.
    deduplicated_df = (
        drop_incomplete(located_df, "sensor_id")
        .groupBy("sensor_id", "ts_text", "lat", "lon", "source_file")
        .agg(F.max("pos").alias("pos"))
    )
    parsed_df = with_columns_computed_once(
        deduplicated_df, valid_from=parse_time(col("ts_text"))
    )
    positions_df = (
        drop_incomplete(parsed_df, "valid_from")
        .groupBy("sensor_id", "valid_from")
        .agg(last_in_file_order(struct(lat, lon)).alias("position"))
        .select("sensor_id", "valid_from", "position.*")
    )

    is_unchanged = is_within_degrees(
        lat, col("last_lat"), tolerance
    ) & is_within_degrees(lon, col("last_lon"), tolerance)
    versions = (
        OrderedSeries.ordered_by(
            materialize(positions_df), ["sensor_id"], ["valid_from"]
        )
        .with_previous(last_lat="lat", last_lon="lon")
        .where(~is_unchanged.eqNullSafe(True))
        .with_running(version_no=(F.sum, lit(1)))
        .with_next(valid_to="valid_from")
    )
    is_current = isnull("valid_to").alias("is_current")
    return versions.to_table().select(
        "sensor_id", "version_no", "valid_from", "valid_to", lat, lon, is_current
    )
