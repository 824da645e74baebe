"""Regular time grids and utilities for aligning DataFrames to them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from kerbside.functions.times import steps_between, time_literal
from kerbside.model import HOUR, WEEK, Period


@dataclass(frozen=True, eq=False)
class TimeGrid:
    """Evenly spaced time slots. `start` is a column expression, so the grid can vary by row."""

    start: Column
    slots: int
    step: timedelta = HOUR

    @classmethod
    def of(cls, period: Period) -> TimeGrid:
        """Create a grid covering a fixed period."""
        return cls(time_literal(period.start), period.slots, period.step)

    @classmethod
    def own_week(cls) -> TimeGrid:
        """Create a 168-hour grid starting at each row's `week_start`."""
        return cls(col("week_start").cast("timestamp_ntz"), WEEK // HOUR)

    def time_at(self, offset: Column | int) -> Column:
        """Return the start of the slot at the given zero-based offset."""
        return self.start + lit(self.step) * offset

    def offset_of(self, time: Column) -> Column:
        """Return the signed number of whole steps from the start of the grid to `time`."""
        return steps_between(self.start, time, self.step)

    @property
    def last(self) -> Column:
        """The start of the last slot."""
        return self.time_at(self.slots - 1)

    @property
    def end(self) -> Column:
        """The exclusive end of the grid."""
        return self.time_at(self.slots)

    def contains(self, time: Column) -> Column:
        """Return whether `time` falls within `[start, end)`."""
        return (time >= self.start) & (time < self.end)


def build_time_grid(
    keys_df: DataFrame, grid: TimeGrid, time: str = "datetime"
) -> DataFrame:
    """Expand each row of `keys_df`, such as a site, into one row per grid slot."""
    offsets = keys_df.withColumn(time, explode(sequence(lit(0), lit(grid.slots - 1))))
    return offsets.withColumn(time, grid.time_at(col(time)))


def densify(
    df: DataFrame,
    keys_df: DataFrame,
    grid: TimeGrid,
    fill_values: Mapping[str, int | float] | None = None,
    time: str = "datetime",
) -> DataFrame:
    """Align `df` to the grid, returning exactly one row per key in `keys_df` and slot.

    `df` must be unique on `time` and the columns of `keys_df`. Rows that are off the grid or have no
    matching key are dropped. Missing slots are null except for the columns in `fill_values`.
    """
    aligned_df = build_time_grid(keys_df, grid, time).join(
        df, [*keys_df.columns, time], "left"
    )
    return aligned_df.fillna(dict(fill_values)) if fill_values else aligned_df


def join_on_time(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames on `keys` and `datetime`."""
    return left.join(right, [*keys, "datetime"], how)
