"""Convert cumulative vehicle counters to increments, and aggregate them to totals and weighted speeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, try_divide, when

from kerbside.functions.numbers import finite_or_null
from kerbside.model import CAR_VEHICLE_TYPE
from kerbside.operators.cleaning import COUNTER_KEY, get_valid_samples
from kerbside.operators.series import OrderedSeries

# Additive sums over increments that can be re-aggregated across zones, crossings, hours and batches.
FLOW_SUM_COLUMNS = ("samples", "vehicles", "vehicles_with_speed", "speed_sum")


def with_counter_deltas(
    samples: OrderedSeries, carried: Column | None = None
) -> DataFrame:
    """Add `previous_value`, `previous_time`, `increment` and `is_reset` to a counter's samples.

    The first sample's increment is zero unless `carried` supplies a previous value from earlier samples.
    A decrease means that the counter was reset to zero, so the new value itself is the increment.
    """
    value = col("counter_value")
    previous = col("previous_value")
    is_reset = coalesce(value < previous, lit(False))
    increment = when(is_reset, value).otherwise(coalesce(value - previous, lit(0)))
    lagged = samples.with_previous(
        previous_value="counter_value", previous_time="event_time"
    )
    df = lagged.to_table()
    if carried is not None:
        df = df.withColumn("previous_value", coalesce(previous, carried))
    return df.withColumns({"increment": increment, "is_reset": is_reset})


def compute_file_order_increments(
    records: DataFrame,
    vehicle_type: str | None = CAR_VEHICLE_TYPE,
    with_speed: bool = True,
) -> DataFrame:
    """Compute increments from raw traffic records in file order. `vehicle_type=None` keeps all types."""
    samples = get_valid_samples(records, vehicle_type, with_speed)
    return with_counter_deltas(OrderedSeries.in_file_order(samples, COUNTER_KEY))


def filter_positive_deltas(increments: DataFrame) -> DataFrame:
    """Keep only samples with a positive increment."""
    return increments.where(col("increment") > 0)


def vehicle_count_expr() -> Column:
    """Return a sample's vehicle count: its increment, clamped to a minimum of zero."""
    return greatest("increment", lit(0))


def flow_sum_aggs() -> list[Column]:
    """Return the aggregate expressions that compute `FLOW_SUM_COLUMNS` from increments.

    Vehicles without a speed count towards `vehicles` only. A NaN speed propagates to `speed_sum`,
    making the mean speed null for every group that the sum is later rolled up into.
    """
    vehicles = vehicle_count_expr()
    speed = col("speed")
    vehicles_with_speed = when(finite_or_null(speed).isNotNull(), vehicles).otherwise(0)
    return [
        count("*").alias("samples"),
        F.sum(vehicles).alias("vehicles"),
        F.sum(vehicles_with_speed).alias("vehicles_with_speed"),
        F.sum(when(vehicles > 0, vehicles * speed)).alias("speed_sum"),
    ]


def merge_flows(flows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up `FLOW_SUM_COLUMNS` to the coarser grain defined by `keys`."""
    return flows.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in FLOW_SUM_COLUMNS]
    )


def mean_speed_expr() -> Column:
    """Return the vehicle-weighted mean speed from `FLOW_SUM_COLUMNS`, or null if undefined or non-finite."""
    return finite_or_null(try_divide("speed_sum", "vehicles_with_speed"))
