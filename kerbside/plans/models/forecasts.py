"""NO2 and traffic models, trained before a cutoff date and evaluated on a holdout from that date.

All three start from the site's seasonal baseline by day type and hour. The NO2 models add a linear
regression pooled across all sites, so a site with little history benefits from the others.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    sqrt,
    try_divide,
)

from kerbside.functions.numbers import finite_or_null
from kerbside.functions.statistics import sketched_median
from kerbside.model import CARS, HOUR, WEATHER, Period
from kerbside.operators.columns import drop_incomplete
from kerbside.operators.grid import TimeGrid, densify
from kerbside.operators.regression import fit_pooled
from kerbside.plans.archive.published import KEY
from kerbside.plans.models.patterns import SiteBaselines, baseline_deviation
from kerbside.sources.tables import publish_table
from kerbside.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HoldoutPredictions:
    """Holdout rows and the names of their actual, naive baseline and model prediction columns."""

    table: DataFrame
    actual: str
    baseline: str
    model: str

    def errors(self) -> DataFrame:
        """Return one row with the evaluated `hours` and the model and baseline MAE and RMSE."""
        metrics = [count(self.actual).alias("hours")]
        for label, prediction_col in {
            "model": self.model,
            "baseline": self.baseline,
        }.items():
            error = col(prediction_col) - col(self.actual)
            metrics.append(avg(F.abs(error)).alias(f"{label}_mae"))
            metrics.append(sqrt(avg(error * error)).alias(f"{label}_rmse"))
        return self.table.agg(*metrics)

    def report(self, output_dir: str, name: str) -> DataFrame:
        """Publish the error metrics to `<name>_errors`, log them, and return the predictions."""
        metrics_df = publish_table(self.errors(), output_dir, f"{name}_errors")
        log.info("held-out errors of %s: %s", name, metrics_df.first().asDict())
        return self.table


def virtual_no2_sensor(
    hours: DataFrame, cutoff: date, min_hours: int = 48
) -> HoldoutPredictions:
    """Estimate NO2 from the cutoff onward using only traffic, weather and time features."""
    baselines = SiteBaselines(hours.where(_is_before(cutoff)), ["NO2", CARS, *WEATHER])
    eligible_df = baselines.attach(hours).where(col("count_NO2") >= min_hours)
    site_mean = col("mean_NO2")
    weather_features = [baseline_deviation(name) for name in WEATHER]
    scaled_traffic = site_mean * try_divide(
        baseline_deviation(CARS), col(f"mean_{CARS}")
    )
    correction = fit_pooled(
        eligible_df.where(_is_before(cutoff)),
        baseline_deviation("NO2"),
        [baseline_deviation(CARS), scaled_traffic, *weather_features],
    )
    predictions_df = eligible_df.where(~_is_before(cutoff)).select(
        *KEY,
        col("NO2").alias("actual_no2"),
        site_mean.alias("baseline_no2"),
        _sanitize_prediction(col("usual_NO2") + correction, site_mean).alias(
            "estimated_no2"
        ),
    )
    return HoldoutPredictions(
        materialize(predictions_df), "actual_no2", "baseline_no2", "estimated_no2"
    )


def next_hour_no2(hours: DataFrame, cutoff: date) -> HoldoutPredictions:
    """Forecast NO2 one hour ahead from the seasonal change and lagged baseline deviations."""
    feature_cols = ["NO2", CARS, *WEATHER]
    baselines = SiteBaselines(hours.where(_is_before(cutoff)), feature_cols)
    lagged_df = baselines.attach(drop_incomplete(hours, "NO2")).select(
        "site_id",
        (col("hour_start") + lit(HOUR)).alias("hour_start"),
        col("NO2").alias("previous_no2"),
        col("usual_NO2").alias("previous_usual"),
        *[baseline_deviation(name).alias(f"departure_{name}") for name in feature_cols],
    )
    current_df = baselines.attach(hours).select(
        *KEY, col("NO2").alias("actual_no2"), "usual_NO2"
    )
    features_df = materialize(current_df.join(lagged_df, KEY))

    previous_no2 = col("previous_no2")
    seasonal_change = col("usual_NO2") - col("previous_usual")
    predictors = [seasonal_change, *[col(f"departure_{name}") for name in feature_cols]]
    predicted_change = fit_pooled(
        features_df.where(_is_before(cutoff)),
        col("actual_no2") - previous_no2,
        predictors,
    )
    forecast = _sanitize_prediction(
        previous_no2 + predicted_change, previous_no2
    ).alias("forecast_no2")
    predictions_df = features_df.where(~_is_before(cutoff)).select(
        *KEY, previous_no2, "actual_no2", forecast
    )
    return HoldoutPredictions(
        predictions_df, "actual_no2", "previous_no2", "forecast_no2"
    )


def week_ahead_cars(
    hours: DataFrame, cutoff: date, min_hours: int = 168
) -> HoldoutPredictions:
    """Forecast a week of car counts from the cutoff, using medians for robustness to past closures."""
    baselines = SiteBaselines(
        hours.where(_is_before(cutoff)), [CARS], centre=sketched_median
    )
    sites_df = (
        baselines.table.where(col(f"count_{CARS}") >= min_hours)
        .select("site_id")
        .distinct()
    )
    actuals_df = hours.where(~_is_before(cutoff)).select(
        *KEY, col(CARS).alias("actual_cars")
    )
    week_df = densify(
        actuals_df, sites_df, TimeGrid.of(Period.week(cutoff)), time="hour_start"
    )
    site_mean = col(f"mean_{CARS}")
    predictions_df = baselines.attach(week_df).select(
        *week_df.columns,
        site_mean.alias("baseline_cars"),
        _sanitize_prediction(col(f"usual_{CARS}"), site_mean).alias("forecast_cars"),
    )
    return HoldoutPredictions(
        materialize(predictions_df), "actual_cars", "baseline_cars", "forecast_cars"
    )


def _is_before(cutoff: date) -> Column:
    return col("hour_start") < lit(cutoff).cast("timestamp_ntz")


def _sanitize_prediction(prediction: Column, fallback: Column) -> Column:
    """Return the first finite value of `prediction`, `fallback` and 0, clamping negatives to 0."""
    return greatest(
        coalesce(finite_or_null(prediction), finite_or_null(fallback)), lit(0.0)
    )
