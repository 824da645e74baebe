"""Model queries over the published hourly table in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.archive.published import read_published
from kerbside.plans.models.anomalies import rank_unusual_hours
from kerbside.plans.models.day_types import cluster_days
from kerbside.plans.models.forecasts import (
    next_hour_no2,
    virtual_no2_sensor,
    week_ahead_cars,
)
from kerbside.plans.models.weather import normalise_for_weather
from kerbside.sources.tables import publish_table
from kerbside.workspace import resolve_output_dir

# Models are trained on data before this date and evaluated on data from this date onward.
HOLDOUT_START = date(2025, 10, 13)


def no2_virtual_sensor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate NO2 from traffic, weather and time, as a fallback for gas sensor outages."""
    predictions = virtual_no2_sensor(read_published(spark, data_dir), HOLDOUT_START)
    return predictions.report(
        resolve_output_dir(spark, output_dir), "no2_virtual_sensor"
    )


def no2_next_hour_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each site's hourly NO2 from the previous hour's pollution, traffic and weather."""
    predictions = next_hour_no2(read_published(spark, data_dir), HOLDOUT_START)
    return predictions.report(
        resolve_output_dir(spark, output_dir), "no2_next_hour_forecast"
    )


def traffic_week_ahead_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each site's hourly car counts for the coming week."""
    predictions = week_ahead_cars(read_published(spark, data_dir), HOLDOUT_START)
    return predictions.report(
        resolve_output_dir(spark, output_dir), "traffic_week_ahead_forecast"
    )


def traffic_day_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster days into four types by traffic profile and publish the cluster profiles."""
    clustering = cluster_days(read_published(spark, data_dir))
    publish_table(
        clustering.clusters, resolve_output_dir(spark, output_dir), "day_type_profiles"
    )
    return clustering.days.drop("profile")


def weather_normalised_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each site's hourly pollutant values to its average weather."""
    return normalise_for_weather(read_published(spark, data_dir))


def unusual_site_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's hours by multivariate deviation from its baseline."""
    return rank_unusual_hours(read_published(spark, data_dir))
