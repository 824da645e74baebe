"""Queries that reconcile and ingest the delivered files in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.model import CAMPAIGNS, DECEMBER
from kerbside.plans.deliveries.landing import READINGS, SAMPLES, LandingZone
from kerbside.plans.deliveries.reconciliation import (
    compute_arrival_delays,
    reconcile_deliveries,
)
from kerbside.sources.manifest import find_missing_deliveries
from kerbside.sources.tables import read_table, read_tables
from kerbside.workspace import resolve_output_dir


def delivery_reconciliation(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Classify each expected or delivered file as missing, unexpected, broken, empty or ok."""
    return reconcile_deliveries(
        *read_tables(spark, data_dir, "delivery_files", "sites"), enforce=enforce
    )


def missing_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing files to request from each feed, without reading file contents."""
    return find_missing_deliveries(
        *read_tables(spark, data_dir, "delivery_files", "sites"), CAMPAIGNS
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's arrival delays, which determine how long its weekly jobs must wait."""
    return compute_arrival_delays(read_table(spark, data_dir, "delivery_files"))


def land_environment_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all environment files and return their typed records, quarantining malformed files."""
    landing_zone = LandingZone(spark, resolve_output_dir(spark, output_dir), READINGS)
    landing_zone.land(read_table(spark, data_dir, "delivery_files"))
    return landing_zone.records()


def landed_site_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store all environment records by day and location, then read each site's December campaign week."""
    landing_zone = LandingZone(spark, resolve_output_dir(spark, output_dir), READINGS)
    landing_zone.land(read_table(spark, data_dir, "delivery_files"))
    return landing_zone.by_place().of_sites(
        read_table(spark, data_dir, "sites"), DECEMBER.period
    )


def land_traffic_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all traffic counter files and return their typed records, quarantining malformed files."""
    landing_zone = LandingZone(spark, resolve_output_dir(spark, output_dir), SAMPLES)
    landing_zone.land(read_table(spark, data_dir, "delivery_files"))
    return landing_zone.records()
