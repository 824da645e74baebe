"""Analysis queries over the published hourly table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.analysis.associations import (
    compute_traffic_correlations,
    compute_lagged_correlations,
    fit_no2_traffic_regression,
    compute_principal_components,
)
from kerbside.plans.analysis.stretches import find_no2_episodes, interpolate_gaps
from kerbside.plans.analysis.summaries import (
    get_busiest_hours,
    build_daily_summary,
    count_exceedances,
    compute_diurnal_profiles,
)
from kerbside.plans.analysis.towns import compute_excess_over_town
from kerbside.plans.archive.published import read_published
from kerbside.sources.tables import read_table


def diurnal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's weekday and weekend diurnal profiles of car count, speed and main pollutants."""
    return compute_diurnal_profiles(read_published(spark, data_dir))


def daily_pollutant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily means, peaks and maximum eight-hour means, suppressed where hourly coverage is too low."""
    return build_daily_summary(read_published(spark, data_dir))


def guideline_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days each site exceeded the WHO guidelines, assuming micrograms per cubic metre."""
    return count_exceedances(read_published(spark, data_dir))


def peak_traffic_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's ten busiest hours with their speed and air quality."""
    return get_busiest_hours(read_published(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of three or more consecutive hours of high NO2, with their traffic totals."""
    return find_no2_episodes(read_published(spark, data_dir))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interpolated values for gaps of up to three hours; longer gaps are not filled."""
    return interpolate_gaps(read_published(spark, data_dir))


def traffic_pollution_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of each pollutant with the hourly car count, per site."""
    return compute_traffic_correlations(read_published(spark, data_dir))


def lagged_traffic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of NO2 with earlier traffic, for lags of up to six hours."""
    return compute_lagged_correlations(read_published(spark, data_dir))


def no2_traffic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the NO2 increase per 100 cars at each site, controlling for temperature and humidity."""
    return fit_no2_traffic_regression(read_published(spark, data_dir))


def pollutant_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of pollutants and car count, such as exhaust and dust."""
    return compute_principal_components(read_published(spark, data_dir))


def street_excess_over_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's hourly pollutant levels with the median of the other sites in its town."""
    return compute_excess_over_town(
        read_published(spark, data_dir), read_table(spark, data_dir, "sites")
    )
