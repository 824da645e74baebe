"""Vehicle counts and speeds by class, by rollup level and with alternative time semantics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, isnull, least, sequence, when

from kerbside.functions.numbers import finite_or_null
from kerbside.functions.text import first_matching_label
from kerbside.functions.times import seconds_between
from kerbside.model import CAR_VEHICLE_TYPE, Period
from kerbside.operators.aggregation import aggregate_by_slot, aggregate_site_flows
from kerbside.operators.cleaning import COUNTER_KEY, get_valid_samples
from kerbside.operators.columns import union_by_name
from kerbside.operators.counters import (
    FLOW_SUM_COLUMNS,
    vehicle_count_expr,
    with_counter_deltas,
    compute_file_order_increments,
    flow_sum_aggs,
    filter_positive_deltas,
    mean_speed_expr,
)
from kerbside.operators.grid import TimeGrid
from kerbside.operators.quantiles import compute_weighted_quantiles
from kerbside.operators.series import FILE_ORDER, OrderedSeries
from kerbside.workspace import materialize


def aggregate_hourly_by_class(
    records: DataFrame, site_crossings: DataFrame
) -> DataFrame:
    """Compute the count, mean speed and share of hourly traffic per site, hour and vehicle type."""
    increments = filter_positive_deltas(
        compute_file_order_increments(records, vehicle_type=None)
    )
    hourly_total = F.sum("vehicles").over(Window.partitionBy("site_id", "datetime"))
    return aggregate_site_flows(increments, site_crossings, ["vehicle_type"]).select(
        "site_id",
        "datetime",
        "vehicle_type",
        "vehicles",
        mean_speed_expr().alias("avg_speed"),
        "vehicles_with_speed",
        (col("vehicles") / hourly_total).alias("share"),
    )


def rollup(records: DataFrame) -> DataFrame:
    """Roll up car counts and weighted mean speed by lane and day, crossing and day, crossing, and overall.

    NaN speeds are ignored; otherwise a single NaN would propagate to the network-wide mean.
    """
    increments = filter_positive_deltas(compute_file_order_increments(records))
    lane_totals = (
        increments.withColumn("speed", finite_or_null(col("speed")))
        .groupBy(
            "location_name", col("event_time").cast("date").alias("day"), "zone_id"
        )
        .agg(*flow_sum_aggs())
    )
    levels = lane_totals.rollup("location_name", "day", "zone_id")
    totals = levels.agg(*[F.sum(name).alias(name) for name in FLOW_SUM_COLUMNS])
    level_conditions = {
        "all": isnull("location_name"),
        "crossing": isnull("day"),
        "crossing_day": isnull("zone_id"),
    }
    return totals.where(col("vehicles") > 0).select(
        first_matching_label(level_conditions, "zone_day").alias("level"),
        "location_name",
        "zone_id",
        "day",
        col("vehicles").alias("cars"),
        mean_speed_expr().alias("avg_speed"),
    )


def compare_file_and_event_order(records: DataFrame) -> DataFrame:
    """Compare car counts per crossing and hour computed in file order and in event-time order.

    In file order, a late sample looks like a counter reset and adds its full counter value.
    `excess_cars` is the resulting overcount.
    """
    samples = materialize(
        get_valid_samples(records, CAR_VEHICLE_TYPE, with_speed=False)
    )
    orderings = {
        "cars_file_order": OrderedSeries.in_file_order(
            samples, COUNTER_KEY, samples.count()
        ),
        "cars_time_order": OrderedSeries.ordered_by(
            samples, COUNTER_KEY, ["event_time", *FILE_ORDER]
        ),
    }
    counts = union_by_name(
        with_counter_deltas(series).select(
            "location_name", "event_time", vehicle_count_expr().alias(name)
        )
        for name, series in orderings.items()
    )
    totals = aggregate_by_slot(
        counts, ["location_name"], [F.sum(name).alias(name) for name in orderings]
    )
    return totals.withColumn(
        "excess_cars", col("cars_file_order") - col("cars_time_order")
    )


def prorate_increments(records: DataFrame, period: Period) -> DataFrame:
    """Count cars per crossing and slot, prorating each increment over the time since the previous sample.

    An increment whose timestamp does not advance stays in its own slot. Intervals are clipped to
    the period first, so even a clock jump of decades explodes into at most the period's slots.
    """
    grid = TimeGrid.of(period)
    start = least("previous_time", "event_time")
    end = col("event_time")
    increments = filter_positive_deltas(
        compute_file_order_increments(records, with_speed=False)
    )
    overlapping = increments.where((start < grid.end) & (end >= grid.start))
    first_slot = grid.offset_of(greatest(start, grid.start))
    last_slot = grid.offset_of(least(end, grid.last))
    slots = overlapping.withColumn("slot", explode(sequence(first_slot, last_slot)))

    slot_start = grid.time_at(col("slot"))
    slot_end = grid.time_at(col("slot") + 1)
    overlap_seconds = seconds_between(greatest(start, slot_start), least(end, slot_end))
    fraction = when(
        start < end, overlap_seconds / seconds_between(start, end)
    ).otherwise(1.0)
    totals = slots.groupBy("location_name", slot_start.alias("datetime")).agg(
        F.sum(col("increment") * fraction).alias("cars")
    )
    return totals.where(col("cars") > 0)


def compute_speed_percentiles(
    records: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute each crossing's speed percentiles, weighting each sample by its car count."""
    speed = col("speed")
    increments = filter_positive_deltas(compute_file_order_increments(records)).where(
        finite_or_null(speed).isNotNull()
    )
    quantiles = compute_weighted_quantiles(
        increments, ["location_name"], speed, col("increment"), probabilities
    )
    return quantiles.withColumnRenamed("total_weight", "cars")
