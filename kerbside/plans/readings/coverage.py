"""Coverage and completeness metrics for readings by file, hour and site."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    array_prepend,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    size,
    sort_array,
    try_divide,
    when,
    zip_with,
)

from kerbside.functions.numbers import finite_or_null
from kerbside.functions.times import parse_slice_bounds
from kerbside.model import DAY, MEASURES, Period
from kerbside.operators.aggregation import aggregate_by_slot, compute_site_file_means
from kerbside.operators.cleaning import (
    is_selected_measure,
    get_valid_readings_with_nan,
    parse_readings,
    get_valid_readings,
)
from kerbside.operators.columns import cross_join_values
from kerbside.operators.grid import TimeGrid
from kerbside.operators.sites import SiteBoxes

# Expected interval between sensor readings.
REPORTING_INTERVAL = timedelta(seconds=10)

_BITS_PER_WORD = 64


def summarize_file_coverage(records_df: DataFrame) -> DataFrame:
    """Return per-file counts of records, hours with valid readings, and readings outside the slice."""
    is_valid = is_selected_measure() & finite_or_null(col("reading")).isNotNull()
    parsed_df = parse_readings(records_df).withColumn(
        "event_time", when(is_valid, col("event_time"))
    )
    hourly_df = aggregate_by_slot(
        parsed_df, ["source_file"], [count("*").alias("count")]
    )
    hour = col("datetime")
    start = col("start")
    end = col("end")

    def count_readings_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        hourly_df.withColumns(parse_slice_bounds(col("source_file")))
        .groupBy("source_file", start)
        .agg(
            F.sum("count").alias("records"),
            count_readings_if(hour.isNotNull()).alias("usable"),
            count(hour).alias("hours"),
            F.min(hour).alias("first_hour"),
            F.max(hour).alias("last_hour"),
            when(start.isNotNull(), count_readings_if(hour < start)).alias(
                "before_slice"
            ),
            when(start.isNotNull(), count_readings_if(hour >= end)).alias(
                "after_slice"
            ),
        )
        .drop("start")
    )


def find_multi_file_hours(records_df: DataFrame, site_index: SiteBoxes) -> DataFrame:
    """Return hours that span multiple files, with the pooled mean and the mean of file means."""
    file_means_df = compute_site_file_means(
        get_valid_readings_with_nan(records_df), site_index
    )
    hourly_df = file_means_df.groupBy("site_id", "datetime", "measure").agg(
        count("*").alias("files"),
        count_if("voided").alias("voided_files"),
        F.sum("readings").alias("readings"),
        try_divide(F.sum("reading_sum"), F.sum("readings")).alias("pooled_mean"),
        avg("file_mean").alias("mean_of_file_means"),
    )
    return hourly_df.where(col("files") > 1)


def build_null_report(
    records_df: DataFrame,
    sites_df: DataFrame,
    period: Period,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Count the period's slots with no mean and find the longest gap, per site and measure."""
    grid = TimeGrid.of(period)
    hour = col("datetime")
    readings_df = get_valid_readings_with_nan(records_df, measures).where(
        grid.contains(col("event_time"))
    )
    file_means_df = compute_site_file_means(
        readings_df, SiteBoxes(sites_df), period.step
    )
    covered_df = (
        file_means_df.where(isnotnull("file_mean"))
        .groupBy("site_id", "measure")
        .agg(sort_array(collect_set(grid.offset_of(hour))).alias("offsets"))
    )
    # Set size is bounded by the period's slot count. Gaps occur between offsets and at both ends.
    offsets = coalesce("offsets", array())
    gap_lengths = zip_with(
        array_prepend(offsets, -1),
        array_append(offsets, grid.slots),
        lambda prev_offset, next_offset: next_offset - prev_offset - 1,
    )
    spine_df = cross_join_values(sites_df.select("site_id"), "measure", measures)
    return spine_df.join(covered_df, ["site_id", "measure"], "left").select(
        "site_id",
        "measure",
        (grid.slots - size(offsets)).cast("bigint").alias("null_hours"),
        array_max(gap_lengths).alias("longest_gap_hours"),
        grid.time_at(array_min(offsets)).alias("first_hour"),
        grid.time_at(array_max(offsets)).alias("last_hour"),
    )


def compute_slot_coverage(
    records_df: DataFrame,
    site_index: SiteBoxes,
    period: Period,
    interval: timedelta = REPORTING_INTERVAL,
) -> DataFrame:
    """Compute the daily and overall fraction of slots with a reading, per site and measure.

    Slots form a bitmap of 64-bit words that are OR-ed before the shuffle. This is exact, and
    smaller than a distinct-count sketch of useful precision. The whole period is labelled `week`.
    """
    grid = TimeGrid.of(Period(period.first_day, period.last_day, interval))
    event_time = col("event_time")
    readings_df = site_index.assign(
        get_valid_readings(records_df).where(grid.contains(event_time))
    )
    slot = col("slot")
    bitmask = call_function(
        "shiftleft", lit(1).cast("bigint"), (slot % _BITS_PER_WORD).cast("int")
    )
    bitmap_counts_df = (
        readings_df.withColumn("slot", grid.offset_of(event_time))
        .groupBy(
            "site_id",
            "measure",
            event_time.cast("date").alias("day"),
            floor(slot / _BITS_PER_WORD),
        )
        .agg(count("*").alias("readings"), bit_count(bit_or(bitmask)).alias("slots"))
    )
    periods_df = bitmap_counts_df.withColumn(
        "period", explode(array(col("day").cast("string"), lit("week")))
    )
    totals_df = periods_df.groupBy("site_id", "measure", "period").agg(
        F.sum("readings").alias("readings"), F.sum("slots").alias("slots")
    )
    expected_slots = when(col("period") == "week", grid.slots).otherwise(
        DAY // interval
    )
    return totals_df.withColumn("coverage", col("slots") / expected_slots)
