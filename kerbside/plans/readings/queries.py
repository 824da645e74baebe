"""Reports on the unpacked environment records in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.model import ARCHIVE_WEEK
from kerbside.operators.aggregation import compute_site_file_means
from kerbside.operators.cleaning import (
    get_valid_readings_with_nan,
    sensor_readings,
    get_valid_readings,
)
from kerbside.operators.clipping import compute_sigma_clipped_means
from kerbside.operators.quantiles import compute_approx_quantiles
from kerbside.operators.sites import SiteBoxes
from kerbside.plans.readings.coverage import (
    summarize_file_coverage,
    build_null_report,
    compute_slot_coverage,
    find_multi_file_hours,
)
from kerbside.plans.readings.hygiene import (
    CHANNEL_KEY,
    latest_readings,
    get_rejected_readings,
    detect_spikes,
)
from kerbside.plans.readings.sensor_health import (
    detect_outages,
    compute_sensor_agreement,
    detect_stuck_values,
)
from kerbside.sources.tables import read_table, publish_table
from kerbside.workspace import resolve_output_dir


def site_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed readings, with one row per matching site bounding box."""
    readings_df = _boxes(spark, data_dir).assign(
        get_valid_readings(_read_env_readings(spark, data_dir))
    )
    return readings_df.select(
        "site_id", "source_file", "pos", "sensor_id", "event_time", "measure", "reading"
    )


def reading_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine records excluded from hourly means, each with its rejection reason."""
    rejected_df = get_rejected_readings(
        _read_env_readings(spark, data_dir), _boxes(spark, data_dir)
    )
    return publish_table(
        rejected_df, resolve_output_dir(spark, output_dir), "quarantined_readings"
    )


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last delivered reading per sensor, time and measure, with its duplicate count."""
    return latest_readings(_read_env_readings(spark, data_dir))


def reading_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and error codes: readings over ten MADs from their sensor's daily median."""
    return detect_spikes(_read_env_readings(spark, data_dir))


def file_extent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's records, hours, and readings before or after its time slice."""
    return summarize_file_coverage(_read_env_readings(spark, data_dir))


def hourly_file_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly means per site, measure and file; null where a NaN invalidates the mean."""
    file_means_df = compute_site_file_means(
        get_valid_readings_with_nan(_read_env_readings(spark, data_dir)),
        _boxes(spark, data_dir),
    )
    return file_means_df.select(
        "site_id", "datetime", "measure", "source_file", "file_mean"
    )


def pooled_vs_file_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pooled mean with the mean of file means for hours that span multiple files."""
    return find_multi_file_hours(
        _read_env_readings(spark, data_dir), _boxes(spark, data_dir)
    )


def environment_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive week's null hours and longest gap per site and measure."""
    return build_null_report(
        _read_env_readings(spark, data_dir),
        read_table(spark, data_dir, "sites"),
        ARCHIVE_WEEK,
    )


def approx_slot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ten-second slots with a reading, per day and for the whole archive week."""
    return compute_slot_coverage(
        _read_env_readings(spark, data_dir), _boxes(spark, data_dir), ARCHIVE_WEEK
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensor outages longer than two hours in the archive week."""
    return detect_outages(_read_env_readings(spark, data_dir), ARCHIVE_WEEK)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of three hours or more in which a sensor reports a constant value."""
    return detect_stuck_values(_read_env_readings(spark, data_dir))


def colocated_sensor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between sensors that contribute to a site's hourly mean."""
    return compute_sensor_agreement(
        _read_env_readings(spark, data_dir), _boxes(spark, data_dir)
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p95 and p99 of raw readings per site and measure."""
    probabilities = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    readings_df = site_readings(spark, data_dir)
    return compute_approx_quantiles(
        readings_df, ["site_id", "measure"], "reading", probabilities
    )


def clipped_sensor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean per sensor and measure after three-sigma clipping to convergence."""
    return compute_sigma_clipped_means(
        sensor_readings(_read_env_readings(spark, data_dir)), CHANNEL_KEY, "reading"
    )


def _read_env_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "env_readings")


def _boxes(spark: SparkSession, data_dir: str) -> SiteBoxes:
    return SiteBoxes(read_table(spark, data_dir, "sites"))
