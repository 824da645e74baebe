"""Diurnal profiles, daily statistics and peak traffic hours."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    hour,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from kerbside.functions.times import is_weekend, slot_number, slot_start
from kerbside.model import CARS, POLLUTANTS, SPEED
from kerbside.operators.columns import (
    with_columns_computed_once,
    drop_incomplete,
    cross_join_values,
)

# A mean is null unless at least 75% of its hours have a value.
MIN_HOURS_PER_DAY = 18
RUNNING_HOURS, MIN_RUNNING_HOURS = 8, 6

# Round means before comparing them, so floating-point error cannot cause a false exceedance.
_TIE_DECIMALS = 9

# Short-term levels from the 2021 WHO air quality guidelines: pollutant -> (metric, level in µg/m³).
GUIDELINE_LEVELS = {
    "NO2": ("daily_mean", 25.0),
    "O3": ("max_8h_mean", 100.0),
    "PM10": ("daily_mean", 45.0),
    "PM25": ("daily_mean", 15.0),
}


def compute_diurnal_profiles(hourly_df: DataFrame) -> DataFrame:
    """Average traffic and pollution by site, day type (weekday or weekend) and hour of day."""
    hour_start = col("hour_start")
    cars = col(CARS)
    speed = col(SPEED)
    day_type = (
        when(is_weekend(hour_start), "weekend").otherwise("weekday").alias("day_type")
    )
    weight = when((cars > 0) & speed.isNotNull(), cars)
    return hourly_df.groupBy(
        "site_id", day_type, hour(hour_start).alias("hour_of_day")
    ).agg(
        count("*").alias("hours"),
        avg(cars).alias("mean_cars"),
        (F.sum(weight * speed) / F.sum(weight)).alias("mean_speed"),
        *[avg(name).alias(f"mean_{name.lower()}") for name in ("NO2", "O3", "PM10")],
    )


def build_daily_summary(hourly_df: DataFrame) -> DataFrame:
    """Compute the mean, peak and maximum rolling 8-hour mean per site, day and pollutant.

    The rolling mean is defined for every clock hour, including hours with no input row. A window
    function would skip those hours, so each row is exploded into the eight windows it belongs to.
    """
    slot, hour_offset = col("slot"), col("age")
    slotted_df = with_columns_computed_once(
        hourly_df, slot=slot_number(col("hour_start"))
    )
    rolling_df = (
        cross_join_values(slotted_df, "age", range(RUNNING_HOURS))
        .groupBy("site_id", (slot + hour_offset).alias("slot"))
        .agg(
            *[
                F.max(when(hour_offset == 0, col(name))).alias(name)
                for name in POLLUTANTS
            ],
            *[
                when(count(name) >= MIN_RUNNING_HOURS, avg(name)).alias(
                    f"running_{name}"
                )
                for name in POLLUTANTS
            ],
        )
    )

    def daily_stats_expr(name: str) -> Column:
        value = col(name)
        return struct(
            lit(name).alias("measure"),
            count(value).alias("hours"),
            when(count(value) >= MIN_HOURS_PER_DAY, avg(value)).alias("daily_mean"),
            F.max(value).alias("peak_value"),
            min_by(slot, when(value.isNotNull(), struct(-value, slot))).alias(
                "peak_hour"
            ),
            F.max(f"running_{name}").alias("max_8h_mean"),
        )

    return (
        rolling_df.groupBy("site_id", slot_start(slot).cast("date").alias("day"))
        .agg(array(*map(daily_stats_expr, POLLUTANTS)).alias("figures"))
        .select("site_id", "day", inline("figures"))
        .where(col("hours") > 0)
        .withColumn("peak_hour", slot_start(col("peak_hour")))
    )


def count_exceedances(
    hourly_df: DataFrame, thresholds: Mapping[str, tuple[str, float]] = GUIDELINE_LEVELS
) -> DataFrame:
    """Count days with sufficient data and days above the threshold, per site and pollutant.

    `thresholds` maps each pollutant to a `build_daily_summary` column and its limit, in the same
    units as the input.
    """
    rules = [
        when(
            col("measure") == name,
            struct(col(metric).alias("value"), lit(level).alias("level")),
        )
        for name, (metric, level) in thresholds.items()
    ]
    daily_df = (
        build_daily_summary(hourly_df)
        .withColumn("rule", coalesce(*rules))
        .select("site_id", "measure", "rule.*")
    )
    return (
        drop_incomplete(daily_df, "value")
        .groupBy("site_id", "measure", "level")
        .agg(
            count("*").alias("judged_days"),
            count_if(F.round("value", _TIE_DECIMALS) > col("level")).alias(
                "days_above"
            ),
            F.max("value").alias("worst_value"),
        )
    )


def get_busiest_hours(hourly_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each site's `top_n` hours by car count, along with the site's mean NO2.

    Spark applies the top-N limit within each input partition before the shuffle.
    """
    rank_window = Window.partitionBy("site_id").orderBy(desc(CARS), "hour_start")
    ranked_df = drop_incomplete(hourly_df, CARS).withColumn(
        "place", row_number().over(rank_window)
    )
    top_hours_df = ranked_df.where(col("place") <= top_n).select(
        "site_id",
        "place",
        "hour_start",
        CARS,
        SPEED,
        col("NO2").alias("val_no2"),
        col("PM10").alias("val_pm10"),
    )
    return top_hours_df.join(
        hourly_df.groupBy("site_id").agg(avg("NO2").alias("site_mean_no2")), "site_id"
    )
