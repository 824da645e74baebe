"""Gaps-and-islands analyses of hourly data: high-pollution episodes and short-gap interpolation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, sequence

from kerbside.functions.times import slot_number, slot_start
from kerbside.model import CARS, HIGH_NO2_THRESHOLD, MEASURES
from kerbside.operators.columns import drop_incomplete
from kerbside.operators.series import OrderedSeries


def find_no2_episodes(
    hourly_df: DataFrame, threshold: float = HIGH_NO2_THRESHOLD, min_hours: int = 3
) -> DataFrame:
    """Find runs of consecutive clock hours with NO2 above the threshold, with their traffic totals."""
    high_no2_series = OrderedSeries.ordered_by(
        hourly_df.where(col("NO2") > threshold), ["site_id"], ["hour_start"]
    )
    numbered_df = high_no2_series.with_running(nth=(F.sum, lit(1))).to_table()
    # The slot number minus the row number is constant within a run of consecutive hours.
    episode_id = (slot_number(col("hour_start")) - col("nth")).alias("episode")
    episodes_df = numbered_df.groupBy("site_id", episode_id).agg(
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
        count("*").alias("hours"),
        F.max("NO2").alias("peak_no2"),
        avg("NO2").alias("mean_no2"),
        F.sum(CARS).alias("cars"),
    )
    return episodes_df.where(col("hours") >= min_hours).drop("episode")


def interpolate_gaps(hourly_df: DataFrame, max_hours: int = 3) -> DataFrame:
    """Return a linearly interpolated value for each missing hour in gaps of at most `max_hours`."""
    slotted_df = hourly_df.withColumn("slot", slot_number(col("hour_start")))
    unpivoted_df = drop_incomplete(
        slotted_df.unpivot(["site_id", "slot"], MEASURES, "measure", "value"), "value"
    )
    series = OrderedSeries.ordered_by(unpivoted_df, ["site_id", "measure"], ["slot"])
    lagged_df = series.with_previous(
        slot_before="slot", value_before="value"
    ).to_table()

    gap_hours = col("gap_hours")
    offset = col("nth")
    previous_value = col("value_before")
    return (
        lagged_df.withColumn(
            "gap_hours", (col("slot") - col("slot_before") - 1).cast("int")
        )
        .where(gap_hours.between(1, max_hours))
        .withColumn("nth", explode(sequence(lit(1), gap_hours)))
        .select(
            "site_id",
            "measure",
            slot_start(col("slot_before") + offset).alias("hour_start"),
            gap_hours,
            (
                previous_value
                + (col("value") - previous_value) * offset / (gap_hours + 1)
            ).alias("filled_value"),
        )
    )
