"""Counts and audits for the unpacked counter records in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.model import ARCHIVE_WEEK
from kerbside.operators.counters import compute_file_order_increments
from kerbside.operators.instalments import split_into_file_batches
from kerbside.plans.traffic.audits import (
    find_name_variants,
    get_rejected_samples,
    audit_counter_resets,
    classify_zero_traffic_hours,
)
from kerbside.plans.traffic.incremental import TrafficLoader
from kerbside.plans.traffic.volumes import (
    compare_file_and_event_order,
    aggregate_hourly_by_class,
    prorate_increments,
    rollup,
    compute_speed_percentiles,
)
from kerbside.sources.tables import read_table, publish_table
from kerbside.workspace import resolve_output_dir


def counter_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every car sample with its reset-aware increment, computed in file order."""
    return compute_file_order_increments(
        _read_traffic_samples(spark, data_dir), with_speed=False
    ).select(
        "source_file",
        "pos",
        "location_name",
        "zone_id",
        "event_time",
        "counter_value",
        "previous_value",
        "increment",
        "is_reset",
    )


def traffic_hourly_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean speed and share of each vehicle type per site and hour."""
    return aggregate_hourly_by_class(
        _read_traffic_samples(spark, data_dir), _read_site_crossings(spark, data_dir)
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up car counts and speeds by lane and day, crossing and day, crossing, and the whole network."""
    return rollup(_read_traffic_samples(spark, data_dir))


def traffic_hourly_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly car counts in event-time order with file-order counts, which late samples inflate."""
    return compare_file_and_event_order(_read_traffic_samples(spark, data_dir))


def traffic_prorated_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly car counts for the archive week, prorated to avoid false spikes after reporting gaps."""
    return prorate_increments(_read_traffic_samples(spark, data_dir), ARCHIVE_WEEK)


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each crossing's median and 85th-percentile speed, weighted by car count."""
    return compute_speed_percentiles(
        _read_traffic_samples(spark, data_dir), {"v50": 0.5, "v85": 0.85}
    )


def sample_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the records excluded from car counts, each with its rejection reason."""
    rejected = get_rejected_samples(
        _read_traffic_samples(spark, data_dir), _read_site_crossings(spark, data_dir)
    )
    return publish_table(
        rejected, resolve_output_dir(spark, output_dir), "quarantined_samples"
    )


def counter_reset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each counter's vehicles come from resets, and how many resets are late samples."""
    return audit_counter_resets(_read_traffic_samples(spark, data_dir))


def zero_traffic_hour_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each site's hours with zero cars in the archive week by cause."""
    sites = read_table(spark, data_dir, "sites")
    crossings = _read_site_crossings(spark, data_dir)
    return classify_zero_traffic_hours(
        _read_traffic_samples(spark, data_dir), sites, crossings, ARCHIVE_WEEK
    )


def crossing_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted crossing names and the listed names that differ from them only in spelling."""
    return find_name_variants(
        _read_traffic_samples(spark, data_dir), _read_site_crossings(spark, data_dir)
    )


def incremental_traffic_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Load the counter files in successive runs and return the stored hourly totals."""
    loader = TrafficLoader(spark, resolve_output_dir(spark, output_dir))
    for records in split_into_file_batches(
        _read_traffic_samples(spark, data_dir), "source_file", runs
    ):
        loader.load(records)
    return loader.hours()


def _read_traffic_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_samples")


def _read_site_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_crossings")
