"""Queries over a data directory's unpacked records and published hourly table."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.model import ARCHIVE_WEEK
from kerbside.operators.sites import SiteBoxes
from kerbside.plans.archive.history import HourlyHistory
from kerbside.plans.archive.joined import Archive
from kerbside.plans.archive.published import (
    PublishedHourlyTable,
    export_csv,
    read_published,
    build_week_report,
)
from kerbside.session import run_concurrently
from kerbside.sources.tables import read_table, read_tables
from kerbside.workspace import resolve_output_dir


def archive_hourly_joined(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all ten measures, car count and speed for every site and hour of the archive week."""
    return Archive.read(spark, data_dir).publish(
        ARCHIVE_WEEK, resolve_output_dir(spark, output_dir)
    )


def quarter_hour_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15-minute NO2, PM10 and car counts per site, to show rush-hour peaks that hourly data hides."""
    return Archive.read(spark, data_dir).sparse(timedelta(minutes=15), ["NO2", "PM10"])


def readings_with_recent_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each NO2 reading with its site's trailing 30-minute car count and latest sample time."""
    return Archive.read(spark, data_dir).with_recent_traffic(
        "NO2", timedelta(minutes=30)
    )


def upsert_environment_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and late-arriving environment data into the published hourly table and return it."""
    site_hours, records, sites = read_tables(
        spark, data_dir, "site_hours", "env_readings", "sites"
    )
    published_table = PublishedHourlyTable(
        spark, resolve_output_dir(spark, output_dir), site_hours
    )
    published_table.merge(records, SiteBoxes(sites))
    return published_table.current()


def hourly_history_joined(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the published weeks and the archive week into two bucketed tables and return their join."""
    history = HourlyHistory(spark, f"{resolve_output_dir(spark, output_dir)}/history")
    published_df = read_published(spark, data_dir).withColumnRenamed(
        "hour_start", "datetime"
    )
    archive = Archive.read(spark, data_dir)
    archive_week_dfs = archive.environment_hours(ARCHIVE_WEEK), archive.traffic_hours(
        ARCHIVE_WEEK
    )
    for environment_df, traffic_df in [(published_df, published_df), archive_week_dfs]:
        run_concurrently(
            spark,
            partial(history.environment.replace_weeks, environment_df),
            partial(history.traffic.replace_weeks, traffic_df),
        )
    return history.joined()


def published_week_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each site has all 168 hours of each published week, with null counts per column."""
    return build_week_report(read_published(spark, data_dir))


def export_hourly_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the published table as spreadsheet-compatible CSV and read it back."""
    return export_csv(
        read_table(spark, data_dir, "site_hours"), resolve_output_dir(spark, output_dir)
    )
