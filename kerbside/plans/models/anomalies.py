"""Detect hours that deviate from their site's baseline."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lit,
    pandas_udf,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from kerbside.functions.numbers import clamp
from kerbside.functions.statistics import sketched_median
from kerbside.functions.text import first_matching_label
from kerbside.model import CARS, MEASURES, POLLUTANTS, SPEED, TRAFFIC_COLUMNS, WEATHER
from kerbside.operators.columns import with_columns_computed_once
from kerbside.operators.regression import Moments
from kerbside.operators.series import OrderedSeries
from kerbside.operators.skew import SkewAwareLookup
from kerbside.plans.archive.published import KEY
from kerbside.plans.models.patterns import (
    SiteBaselines,
    baseline_deviation,
    log_baseline_deviation,
)
from kerbside.workspace import materialize

VARIABLES = MEASURES + TRAFFIC_COLUMNS
PARTICULATE_MEASURES = ("PM10", "PM100", "PM25")

# An hour is assigned a suspected cause if any absolute z-score exceeds this threshold.
ANOMALY_THRESHOLD = 4.0

# A variable contributes to an anomaly if its absolute z-score exceeds this fraction of the largest one.
_CONTRIBUTION_THRESHOLD = 1 / 3

# 80% of a normal distribution lies within 1.2816 standard deviations of the mean.
_SCALE_QUANTILE, _SCALE_DEVIATIONS = 0.8, 1.2816

# Shrinkage keeps the correlation matrix invertible despite near-collinear variables such as PM sizes.
_SHRINKAGE = 0.1


def rank_unusual_hours(hourly_df: DataFrame) -> DataFrame:
    """Compute an anomaly score for every hour with data, and its rank within the site as `place`.

    Each variable is converted to a robust z-score, using the site's median for that day type and
    hour and a per-site scale. `score` is the Mahalanobis distance of the z-scores, normalized for
    the number of non-null variables. A score near 1 is typical, and an unusual combination scores
    higher than a correlated rise in all variables. `main_variable` has the largest absolute
    z-score. `suspected_cause` is a heuristic label, null unless `ANOMALY_THRESHOLD` is exceeded.
    """
    z_scores_df = materialize(_with_z_scores(hourly_df))
    clipped_z_scores = [
        clamp(_z_score_or_zero(name), -ANOMALY_THRESHOLD, ANOMALY_THRESHOLD)
        for name in VARIABLES
    ]
    correlations = Moments.of(z_scores_df, clipped_z_scores).correlations()

    candidates = [
        struct(
            F.abs(f"z_{name}").alias("size"),
            lit(name).alias("main_variable"),
            col(name).cast("double").alias("observed"),
            col(f"usual_{name}").alias("usual"),
        )
        for name in VARIABLES
    ]
    scored_df = (
        with_columns_computed_once(z_scores_df, main=greatest(*candidates))
        .where(isnotnull("main.size"))
        .select(
            *KEY,
            _mahalanobis(correlations).alias("score"),
            "main.main_variable",
            "main.observed",
            "main.usual",
            _suspected_cause().alias("suspected_cause"),
        )
        .withColumn("descending", -col("score"))
    )
    ordered_scores = OrderedSeries.ordered_by(
        scored_df, ["site_id"], ["descending", "hour_start"], census=hourly_df
    )
    return (
        ordered_scores.with_running(place=(F.sum, lit(1))).to_table().drop("descending")
    )


def _with_z_scores(hourly_df: DataFrame) -> DataFrame:
    """Add a `usual_` baseline column and a `z_` robust z-score column for each variable."""
    with_baselines_df = SiteBaselines(
        hourly_df, VARIABLES, centre=sketched_median
    ).attach(hourly_df)
    # Pair each deviation with a minimum scale, roughly the sensor's resolution.
    deviations = {
        name: (log_baseline_deviation(name), 0.02) for name in (*POLLUTANTS, CARS)
    }
    deviations |= {name: (baseline_deviation(name), 0.5) for name in (*WEATHER, SPEED)}
    scales_df = with_baselines_df.groupBy("site_id").agg(
        *[
            greatest(
                percentile_approx(F.abs(deviation), _SCALE_QUANTILE)
                / _SCALE_DEVIATIONS,
                lit(min_scale),
            ).alias(f"spread_{name}")
            for name, (deviation, min_scale) in deviations.items()
        ]
    )
    return (
        SkewAwareLookup(materialize(scales_df), ["site_id"])
        .join(with_baselines_df)
        .select(
            *KEY,
            *VARIABLES,
            *[f"usual_{name}" for name in VARIABLES],
            *[
                (deviation / col(f"spread_{n}")).alias(f"z_{n}")
                for n, (deviation, _) in deviations.items()
            ],
        )
    )


def _z_score_or_zero(name: str) -> Column:
    return zeroifnull(f"z_{name}")


def _mahalanobis(correlations: np.ndarray) -> Column:
    shrunk_corr = (1 - _SHRINKAGE) * np.nan_to_num(correlations)
    np.fill_diagonal(shrunk_corr, 1.0)

    def compute_distance(z_scores: pd.DataFrame) -> pd.Series:
        # Zeroing a missing variable's value and correlations is exactly equivalent to dropping it.
        is_present = z_scores.notna().to_numpy()
        z_vectors = z_scores.fillna(0.0).to_numpy(dtype=float)[:, :, None]
        masked_corr = np.where(
            is_present[:, :, None] & is_present[:, None, :],
            shrunk_corr,
            np.eye(len(shrunk_corr)),
        )
        squared_distances = (z_vectors * np.linalg.solve(masked_corr, z_vectors)).sum(
            axis=(1, 2)
        )
        return pd.Series(
            np.sqrt(squared_distances / np.maximum(is_present.sum(axis=1), 1))
        )

    return pandas_udf(compute_distance, "double")(
        struct(*[f"z_{name}" for name in VARIABLES])
    )


def _suspected_cause() -> Column:
    main_variable = col("main.main_variable")
    max_abs_z = col("main.size")

    def count_contributors(variables: Sequence[str]) -> Column:
        return sum(
            (F.abs(_z_score_or_zero(name)) > max_abs_z * _CONTRIBUTION_THRESHOLD).cast(
                "int"
            )
            for name in variables
        )

    cause_conditions = {
        "road_closure": _z_score_or_zero(CARS) < -ANOMALY_THRESHOLD,
        "unusual_traffic": main_variable.isin(*TRAFFIC_COLUMNS),
        "unusual_weather": main_variable.isin(*WEATHER),
        "smoke": main_variable.isin(*PARTICULATE_MEASURES)
        & (count_contributors(PARTICULATE_MEASURES) > 1)
        & (col("main.observed") > col("main.usual")),
        "sensor_fault": count_contributors(POLLUTANTS) == 1,
    }
    return when(
        max_abs_z > ANOMALY_THRESHOLD,
        first_matching_label(cause_conditions, "unusual_air"),
    )
