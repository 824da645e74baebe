"""Correlation, regression and principal component analysis of pollutants and traffic."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
)

from kerbside.functions.statistics import correlation
from kerbside.functions.times import slot_number
from kerbside.model import CARS, POLLUTANTS
from kerbside.operators.columns import drop_incomplete, cross_join_values
from kerbside.operators.regression import Moments, fit_per_group
from kerbside.operators.series import OrderedSeries
from kerbside.operators.skew import split_skewed_groups

# Correlations that are equal when rounded to this many decimal places tie for the best lag.
_TIE_DECIMALS = 9

_LOADINGS_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        "variable": pa.string(),
        "loading": pa.float64(),
        "explained_share": pa.float64(),
        "hours": pa.int64(),
    }
)


def compute_traffic_correlations(hours: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compute the Pearson and Spearman correlations between each pollutant and car counts, per site."""
    skew_split = split_skewed_groups(
        drop_incomplete(hours, CARS).select("site_id", CARS, *POLLUTANTS), ["site_id"]
    )
    # The shuffle moves one row per hour, but each task then sorts one row per non-null pollutant value.
    value_count = sum(skew_split.ordinary.agg(*map(count, POLLUTANTS)).first())
    skew_split = replace(
        skew_split, ordinary_rows=max(skew_split.ordinary_rows, value_count)
    )
    series_by_cars = OrderedSeries.of_split(
        skew_split, ["site_id"], [CARS]
    ).with_mean_ranks(
        **{f"{CARS}_rank_{pollutant}": isnotnull(pollutant) for pollutant in POLLUTANTS}
    )
    series_by_value = series_by_cars.subdivided(
        _unpivot_pollutants, ["measure"], ["value"]
    )
    ranked_df = series_by_value.with_mean_rank("value_rank").to_table()
    correlations_df = ranked_df.groupBy("site_id", "measure").agg(
        count("*").alias("hours"),
        correlation(CARS, "value").alias("pearson"),
        correlation(f"{CARS}_rank", "value_rank").alias("spearman"),
    )
    return correlations_df.where(col("hours") >= min_hours)


def _unpivot_pollutants(hours: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null pollutant value, with the car count's rank among that pollutant's hours."""
    pollutant_structs = [
        struct(
            lit(pollutant).alias("measure"),
            col(pollutant).alias("value"),
            col(f"{CARS}_rank_{pollutant}").alias(f"{CARS}_rank"),
        )
        for pollutant in POLLUTANTS
    ]
    # Avoid `unpivot`: Spark would lose track of the partitioning by site and add another shuffle.
    return drop_incomplete(
        hours.select("site_id", CARS, inline(array(*pollutant_structs))), "value"
    )


def compute_lagged_correlations(
    hours: DataFrame, max_lag: int = 6, min_pairs: int = 24
) -> DataFrame:
    """Compute the correlation between NO2 and earlier car counts, per site and lag in clock hours."""
    slot = slot_number(col("hour_start"))
    no2_df = drop_incomplete(hours, "NO2").select("site_id", slot.alias("slot"), "NO2")
    cars_df = drop_incomplete(hours, CARS).select("site_id", slot.alias("slot"), CARS)
    lagged_cars_df = cross_join_values(cars_df, "lag_hours", range(max_lag + 1))
    lagged_cars_df = lagged_cars_df.withColumn("slot", col("slot") + col("lag_hours"))
    # Force a sort-merge join: both sides grow with the input, and the planner's size estimate
    # ignores the rows replicated for each lag.
    correlations_df = (
        no2_df.hint("merge")
        .join(lagged_cars_df, ["site_id", "slot"])
        .groupBy("site_id", "lag_hours")
        .agg(count("*").alias("pairs"), correlation(CARS, "NO2").alias("pearson"))
        .where(col("pairs") >= min_pairs)
    )
    rank_window = Window.partitionBy("site_id").orderBy(
        F.round("pearson", _TIE_DECIMALS).desc(), "lag_hours"
    )
    return correlations_df.withColumn(
        "is_best", (row_number().over(rank_window) == 1) & isnotnull("pearson")
    )


def fit_no2_traffic_regression(hours: DataFrame, min_hours: int = 48) -> DataFrame:
    """Fit a least-squares regression of NO2 on car count (in hundreds), temperature and humidity, per site."""
    predictors = {
        "per_100_cars": col(CARS) / 100,
        "per_ta": col("TA"),
        "per_rh": col("RH"),
    }
    fits_df = fit_per_group(hours, ["site_id"], col("NO2"), predictors)
    return fits_df.withColumnRenamed("observations", "hours").where(
        col("hours") >= min_hours
    )


def compute_principal_components(hours: DataFrame, components: int = 3) -> DataFrame:
    """Compute PCA loadings for pollutants and car counts from their pooled correlation matrix.

    Spark aggregates all complete hourly rows into the 8x8 matrix. Each eigenvector's sign is chosen
    so that its largest-magnitude loading is positive. The result is empty if a variable is constant
    or there are too few complete rows.
    """
    variables = [*POLLUTANTS, "cars"]
    complete_df = drop_incomplete(hours.withColumnRenamed(CARS, "cars"), *variables)
    moments = Moments.of(complete_df, [col(name) for name in variables])
    hour_count = moments.count
    correlation_matrix = moments.correlations()
    rows = []
    if hour_count > len(variables) and np.isfinite(correlation_matrix).all():
        eigenvalues, eigenvectors = np.linalg.eigh(correlation_matrix)
        for component in range(1, components + 1):
            eigenvector, variance_ratio = eigenvectors[:, -component], eigenvalues[
                -component
            ] / len(variables)
            eigenvector = eigenvector * np.sign(
                eigenvector[np.abs(eigenvector).argmax()]
            )
            rows += [
                (component, *entry, variance_ratio, hour_count)
                for entry in zip(variables, eigenvector)
            ]
    loadings = pa.Table.from_pylist(
        [dict(zip(_LOADINGS_SCHEMA.names, row)) for row in rows], _LOADINGS_SCHEMA
    )
    return hours.sparkSession.createDataFrame(loadings)
