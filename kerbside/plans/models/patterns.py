"""Per-site seasonal baselines by day type and hour of day."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    hour,
    log1p,
    signum,
    try_divide,
)

from kerbside.functions.times import is_weekend
from kerbside.operators.columns import cross_join_values
from kerbside.operators.skew import SkewAwareLookup
from kerbside.workspace import materialize

# Indices 0-23 are weekday hours and 24-47 are weekend hours.
_SEASONAL_INDICES = range(48)


class SiteBaselines:
    """Baseline statistics for the given columns by site, day type and hour of day.

    Each column gets `usual_<column>` for the day type and hour, `hourly_<column>` for the hour
    across all days, and the site-wide `mean_<column>` and `count_<column>`. A missing baseline
    falls back to the next coarser level of aggregation.
    """

    def __init__(
        self,
        hours: DataFrame,
        columns: Sequence[str],
        centre: Callable[[str], Column] = avg,
    ) -> None:
        observed_df = hours.groupBy(
            "site_id", _seasonal_index(col("hour_start")).alias("phase")
        ).agg(
            *[centre(name).alias(f"centre_{name}") for name in columns],
            *[F.sum(col(name).cast("double")).alias(f"sum_{name}") for name in columns],
            *[count(name).alias(f"n_{name}") for name in columns],
        )
        spine_df = cross_join_values(
            hours.select("site_id").distinct(), "phase", _SEASONAL_INDICES
        )
        site_window = Window.partitionBy("site_id")
        hour_window = Window.partitionBy("site_id", "hour_of_day")
        stat_exprs = {}
        for name in columns:
            site_mean, hourly_mean = (
                try_divide(
                    F.sum(f"sum_{name}").over(window), F.sum(f"n_{name}").over(window)
                )
                for window in (site_window, hour_window)
            )
            stat_exprs[f"count_{name}"] = F.sum(f"n_{name}").over(site_window)
            stat_exprs[f"mean_{name}"] = site_mean
            stat_exprs[f"hourly_{name}"] = coalesce(hourly_mean, site_mean)
            stat_exprs[f"usual_{name}"] = coalesce(
                f"centre_{name}", hourly_mean, site_mean
            )
        baselines_df = spine_df.join(observed_df, ["site_id", "phase"], "left")
        baselines_df = baselines_df.withColumn(
            "hour_of_day", col("phase") % 24
        ).withColumns(stat_exprs)
        self.table = materialize(baselines_df.select("site_id", "phase", *stat_exprs))
        self._lookup = SkewAwareLookup(self.table, ["site_id", "phase"])

    def attach(self, hours: DataFrame) -> DataFrame:
        """Left join the baselines for each row's site and `hour_start`; unknown sites get nulls."""
        keyed_df = hours.withColumn("phase", _seasonal_index(col("hour_start")))
        return self._lookup.join(keyed_df, "left").drop("phase")


def baseline_deviation(col_name: str) -> Column:
    """Return a column minus its seasonal baseline. Requires `SiteBaselines.attach` first."""
    return col(col_name) - col(f"usual_{col_name}")


def log_baseline_deviation(col_name: str) -> Column:
    """Like `baseline_deviation` on a signed log1p scale, for values that vary multiplicatively."""
    log_observed, log_baseline = (
        signum(column) * log1p(F.abs(column))
        for column in (col_name, f"usual_{col_name}")
    )
    return log_observed - log_baseline


def _seasonal_index(timestamp: Column) -> Column:
    return hour(timestamp) + 24 * is_weekend(timestamp).cast("int")
