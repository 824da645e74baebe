"""Sensor health checks: outages, stuck values and agreement between co-located sensors."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from kerbside.functions.times import seconds_between, slot_number
from kerbside.model import HOUR, Period
from kerbside.operators.aggregation import aggregate_by_slot
from kerbside.operators.cleaning import sensor_readings, get_valid_readings
from kerbside.operators.columns import drop_incomplete
from kerbside.operators.grid import TimeGrid
from kerbside.operators.series import FILE_ORDER, OrderedSeries
from kerbside.operators.sites import SiteBoxes
from kerbside.plans.readings.hygiene import CHANNEL_KEY, split_skewed_channels
from kerbside.session import get_max_group_rows
from kerbside.workspace import materialize


def detect_outages(
    records_df: DataFrame, period: Period, gap_threshold: timedelta = 2 * HOUR
) -> DataFrame:
    """Find gaps longer than `gap_threshold` in each sensor's valid readings within the period.

    Such a gap cannot fit inside a slot of that length, so readings are pre-aggregated to each
    slot's first and last timestamp. This keeps window partitions small regardless of data volume.
    """
    grid = TimeGrid.of(period)
    event_time = col("event_time")
    active_slots_df = (
        sensor_readings(records_df)
        .where(grid.contains(event_time))
        .groupBy("sensor_id", slot_number(event_time, gap_threshold))
        .agg(F.min(event_time).alias("gap_end"), F.max(event_time).alias("last_time"))
        .select("sensor_id", "gap_end", "last_time")
    )
    sensors_df = drop_incomplete(records_df, "sensor_id").select("sensor_id").distinct()
    end_sentinels_df = sensors_df.withColumns(
        {"gap_end": grid.end, "last_time": grid.end}
    )
    previous_time = lag("last_time").over(
        Window.partitionBy("sensor_id").orderBy("gap_end")
    )
    start, end = col("gap_start"), col("gap_end")
    gaps_df = active_slots_df.unionByName(end_sentinels_df).withColumn(
        "gap_start", coalesce(previous_time, grid.start)
    )
    return gaps_df.where(end - start > lit(gap_threshold)).select(
        "sensor_id",
        start,
        end,
        seconds_between(start, end).alias("gap_seconds"),
        (end == grid.end).alias("open_ended"),
    )


def detect_stuck_values(
    records_df: DataFrame, min_times: int = 6, min_span: timedelta = 3 * HOUR
) -> DataFrame:
    """Find constant-value runs with at least `min_times` distinct timestamps over `min_span` or more."""
    event_time = col("event_time")
    value = col("reading")
    series = OrderedSeries.of_split(
        split_skewed_channels(records_df), CHANNEL_KEY, ["event_time", *FILE_ORDER]
    )
    is_run_start = ~value.eqNullSafe(col("previous_value"))
    run_rows = series.with_previous(
        previous_value="reading", previous_time="event_time"
    )
    run_rows = run_rows.with_running(run=(F.sum, is_run_start.cast("int"))).to_table()
    if min_times > 1 or min_span > timedelta(0):
        # Drop each run's first row: most runs have only one, and longer runs can recover it from the rest.
        run_rows = run_rows.where(~is_run_start)
    runs_df = run_rows.groupBy(*CHANNEL_KEY, "run").agg(
        F.min(when(is_run_start, event_time).otherwise(col("previous_time"))).alias(
            "run_start"
        ),
        F.max(event_time).alias("run_end"),
        F.min(value).alias("stuck_value"),
        (count_if(~is_run_start) + 1).alias("readings"),
        (count_if(~is_run_start & (event_time != col("previous_time"))) + 1).alias(
            "times"
        ),
    )
    meets_min_span = col("run_end") - col("run_start") >= lit(min_span)
    return runs_df.where((col("times") >= min_times) & meets_min_span).drop(
        "run", "times"
    )


def compute_sensor_agreement(
    records_df: DataFrame, site_index: SiteBoxes, min_hours: int = 12
) -> DataFrame:
    """Compare hourly means for each pair of sensors that share a site for at least `min_hours`.

    To keep the self-join small, readings are first aggregated to hourly means, sensors with too
    few hours are filtered out, and the hour is part of the join key. If an hour would produce too
    many pairs for one task, its sensors are hashed into blocks and each pair of blocks gets its
    own join key, which spreads the work across tasks.
    """
    readings_df = site_index.assign(
        get_valid_readings(drop_incomplete(records_df, "sensor_id"))
    )
    group_keys = ["site_id", "measure"]
    means_df = aggregate_by_slot(
        readings_df, [*group_keys, "sensor_id"], [avg("reading").alias("mean")]
    )
    hour_count = count("*").over(Window.partitionBy(*group_keys, "sensor_id"))
    means_df = means_df.withColumn("hours", hour_count).where(col("hours") >= min_hours)
    sensor_count = count("*").over(Window.partitionBy(*group_keys, "datetime"))
    block_count = ceil(
        sensor_count / get_max_group_rows(records_df.sparkSession) ** 0.5
    )
    means_df = materialize(means_df.withColumn("blocks", block_count))

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return means_df.select(
            *group_keys,
            "datetime",
            col("sensor_id").alias(f"sensor_{suffix}"),
            col("mean").alias(f"mean_{suffix}"),
            pmod(xxhash64("sensor_id"), "blocks").alias(f"block_{suffix}"),
            explode(sequence(lit(0), col("blocks") - 1)).alias(f"block_{other_suffix}"),
        )

    joined_df = build_join_side("a", "b").join(
        build_join_side("b", "a"), [*group_keys, "datetime", "block_a", "block_b"]
    )
    pairs_df = joined_df.where(col("sensor_a") < col("sensor_b"))
    agreement_df = pairs_df.groupBy(*group_keys, "sensor_a", "sensor_b").agg(
        count("*").alias("shared_hours"),
        avg("mean_a").alias("mean_a"),
        avg("mean_b").alias("mean_b"),
        avg(F.abs(col("mean_a") - col("mean_b"))).alias("mean_abs_difference"),
    )
    return agreement_df.where(col("shared_hours") >= min_hours)
