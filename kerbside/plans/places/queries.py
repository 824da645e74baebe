"""Spatial reports on the records and sites in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.places.grouping import group_overlapping_sites, cluster_stations
from kerbside.plans.places.positions import (
    build_position_history,
    find_unmatched_positions,
)
from kerbside.sources.tables import read_table, read_tables, publish_table
from kerbside.workspace import resolve_output_dir


def stray_position_nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensor positions outside all site boxes, with the nearest site within 500 metres."""
    return find_unmatched_positions(
        *read_tables(spark, data_dir, "env_readings", "sites")
    )


def sensor_position_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each sensor's position history, since a move silently changes a site's readings."""
    history_df = build_position_history(read_table(spark, data_dir, "env_readings"))
    return publish_table(
        history_df, resolve_output_dir(spark, output_dir), "sensor_positions"
    )


def discover_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer monitoring stations from the reported coordinates alone."""
    return cluster_stations(read_table(spark, data_dir, "env_readings"))


def site_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites that share readings or traffic and are therefore not independent."""
    return group_overlapping_sites(
        *read_tables(spark, data_dir, "sites", "site_crossings")
    )
