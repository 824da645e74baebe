"""Aggregate readings and counter increments by time slot, and merge rows in the same slot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    isnan,
    sort_array,
    struct,
    try_divide,
    when,
)

from kerbside.functions.numbers import finite_or_null
from kerbside.functions.times import slot_number, slot_start
from kerbside.model import HOUR, MEASURES
from kerbside.operators.counters import flow_sum_aggs, merge_flows
from kerbside.operators.sites import SiteBoxes, join_crossings_to_sites
from kerbside.workspace import materialize


def aggregate_by_slot(
    df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], step: timedelta = HOUR
) -> DataFrame:
    """Aggregate by `keys` and `datetime`, the start of the slot containing each row's `event_time`."""
    grouped = df.groupBy(*keys, slot_number(col("event_time"), step).alias("datetime"))
    return grouped.agg(*aggs).withColumn("datetime", slot_start(col("datetime"), step))


def compute_file_means(
    readings: DataFrame, keys: Sequence[str], step: timedelta = HOUR
) -> DataFrame:
    """Compute the mean of each measure per slot within each `source_file`.

    Returns `file_mean`, which is null if any reading is NaN, and the count and sum of the
    numeric readings as `readings` and `reading_sum`.
    """
    file_sums = aggregate_by_slot(
        readings, [*keys, "source_file", "measure"], file_sum_aggs(), step
    )
    return file_sums.withColumn("file_mean", file_mean())


def file_sum_aggs() -> list[Column]:
    """Return the aggregate expressions that compute the inputs of `file_mean` from readings."""
    reading = col("reading")
    return [
        count(finite_or_null(reading)).alias("readings"),
        F.sum(finite_or_null(reading)).alias("reading_sum"),
        bool_or(isnan(reading)).alias("voided"),
    ]


def compute_site_file_means(
    readings: DataFrame, boxes: SiteBoxes, step: timedelta = HOUR
) -> DataFrame:
    """Apply `compute_file_means` to the readings in each site's bounding box.

    If there are very many sites, or many overlap, readings are pre-aggregated by position and only
    those partial aggregates are matched to the boxes.
    """
    if boxes.cheap_per_row:
        return compute_file_means(boxes.assign(readings), ["site_id"], step)
    per_position = materialize(compute_file_means(readings, ["lat", "lon"], step))
    grouped = boxes.assign(per_position).groupBy(
        "site_id", "source_file", "measure", "datetime"
    )
    sums = grouped.agg(
        *[agg.alias(name) for name, agg in merged_file_sum_aggs().items()]
    )
    return sums.withColumn("file_mean", file_mean())


def merged_file_sum_aggs() -> dict[str, Column]:
    """Return the aggregates that merge `compute_file_means` rows for the same file, slot and measure."""
    return {
        "readings": F.sum("readings"),
        "reading_sum": F.sum("reading_sum"),
        "voided": bool_or("voided"),
    }


def file_mean() -> Column:
    """Return the mean `reading_sum / readings`, or null if `voided` is set or there are no readings."""
    return when(~col("voided"), try_divide("reading_sum", "readings"))


def pivot_wide(
    file_means: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Pivot to one row per key and slot, with the unweighted mean of each measure's file means.

    Files containing {1, 3} and {8} yield 5, not 4. Conditional aggregation computes the pivot and
    the mean of means in a single shuffle.
    """
    return file_means.groupBy(*keys, "datetime").agg(*measure_mean_aggs(measures))


def measure_mean_aggs(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Return one aggregate per measure that averages its file means, aliased to the measure name."""
    return [
        avg(when(col("measure") == name, col("file_mean"))).alias(name)
        for name in measures
    ]


def aggregate_flows_by_slot(
    increments: DataFrame, keys: Sequence[str], step: timedelta = HOUR
) -> DataFrame:
    """Compute vehicle totals and speed sums per slot, assigning each increment by its sample time."""
    return aggregate_by_slot(increments, keys, flow_sum_aggs(), step)


def aggregate_site_flows(
    increments: DataFrame,
    site_crossings: DataFrame,
    keys: Sequence[str] = (),
    step: timedelta = HOUR,
) -> DataFrame:
    """Compute flow sums per site and slot, pre-aggregating by crossing before the join to sites."""
    per_crossing = aggregate_flows_by_slot(increments, ["location_name", *keys], step)
    return merge_flows(
        join_crossings_to_sites(per_crossing, site_crossings),
        ["site_id", "datetime", *keys],
    )


def collect_hours(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each series' non-key columns into the time-sorted array `hours`. Assumes a bounded period."""
    value_cols = [name for name in df.columns if name not in (*keys, "datetime")]
    return df.groupBy(*keys).agg(
        sort_array(collect_list(struct("datetime", *value_cols))).alias("hours")
    )
