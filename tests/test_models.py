"""Test the models for holdout accuracy, recovery of injected effects and data leakage."""

import math
from datetime import date, datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from kerbside.catalog import QUERIES
from kerbside.model import CARS, MEASURES, POLLUTANTS
from kerbside.plans.archive.published import normalize_measure_columns, read_published
from kerbside.plans.models.anomalies import rank_unusual_hours
from kerbside.plans.models.day_types import (
    cluster_days,
    build_day_profiles,
    fill_empty_clusters,
)
from kerbside.plans.models.forecasts import (
    next_hour_no2,
    virtual_no2_sensor,
    week_ahead_cars,
)
from kerbside.plans.models.queries import HOLDOUT_START
from kerbside.plans.models.weather import normalise_for_weather
from tests.builders import hourly_range, collect_sorted_rows, table

THREE_WEEKS = hourly_range(date(2025, 9, 29), 504)


def make_single_site_df(spark, get_overrides):
    """Build a published table of slightly noisy baseline values, overridden by `get_overrides(hour)`."""
    rng, rows = Random(2), []
    for hour in THREE_WEEKS:
        values = {name: rng.gauss(30, 1) for name in MEASURES} | {
            CARS: rng.randint(190, 210)
        }
        rows.append((1, hour, *(values | get_overrides(hour)).values(), 30.0))
    return normalize_measure_columns(table(spark, "site_hours", rows))


@pytest.mark.parametrize(
    ("name", "columns", "error", "limit"),
    [
        (
            "no2_virtual_sensor",
            ["actual_no2", "baseline_no2", "estimated_no2"],
            "rmse",
            0.6,
        ),
        (
            "no2_next_hour_forecast",
            ["actual_no2", "previous_no2", "forecast_no2"],
            "rmse",
            0.85,
        ),
        (
            "traffic_week_ahead_forecast",
            ["actual_cars", "baseline_cars", "forecast_cars"],
            "mae",
            0.3,
        ),
    ],
)
def test_models_beat_baseline_and_report_error_metrics(
    spark, data_dir, tmp_path, name, columns, error, limit
):
    result = QUERIES[name](spark, data_dir, str(tmp_path)).toPandas()
    actual, baseline, predicted = (result[column] for column in columns)
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert result["hour_start"].min() == datetime(2025, 10, 13)

    power = 2 if error == "rmse" else 1
    model_error, baseline_error = (
        ((estimate - actual).abs() ** power).mean() ** (1 / power)
        for estimate in (predicted, baseline)
    )
    assert model_error <= limit * baseline_error
    report = spark.read.parquet(f"{tmp_path}/{name}_errors").first()
    assert (report[f"model_{error}"], report[f"baseline_{error}"]) == pytest.approx(
        (model_error, baseline_error)
    )


@pytest.mark.parametrize(
    ("model", "hidden", "hidden_from", "compared_until"),
    [
        (virtual_no2_sensor, POLLUTANTS, "2025-10-13 00:00", "2025-10-20 00:00"),
        (week_ahead_cars, (*MEASURES, CARS), "2025-10-13 00:00", "2025-10-20 00:00"),
        (next_hour_no2, (*MEASURES, CARS), "2025-10-19 12:00", "2025-10-19 12:00"),
    ],
)
def test_models_have_no_data_leakage(
    spark, awkward_dir, model, hidden, hidden_from, compared_until
):
    hourly_df = read_published(spark, awkward_dir)
    hour_start = col("hour_start")
    factor = when(hour_start >= hidden_from, 3).otherwise(1)
    perturbed_df = hourly_df.withColumns({name: col(name) * factor for name in hidden})

    def predict(df):
        result = model(df, HOLDOUT_START)
        rows = collect_sorted_rows(
            result.table.where(hour_start <= compared_until),
            "site_id",
            "hour_start",
            result.model,
        )
        return [row[2] for row in rows]

    original = predict(hourly_df)
    assert original and all(0 <= value < math.inf for value in original)
    assert predict(perturbed_df) == pytest.approx(original)


def test_day_clusters_have_low_inertia_and_centroids_are_saved(
    spark, data_dir, tmp_path
):
    result = QUERIES["traffic_day_clusters"](spark, data_dir, str(tmp_path))
    days = result.join(
        build_day_profiles(read_published(spark, data_dir)), ["site_id", "day"]
    ).toPandas()
    profiles = np.stack(days["profile"])
    labels = days["cluster"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}

    centroids = np.stack([profiles[labels == n].mean(axis=0) for n in range(4)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert list(days["squared_distance"]) == pytest.approx(
        distances[range(len(days)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        days["squared_distance"].sum()
        <= 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    saved_centroids = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/day_type_profiles"), "cluster", "mean_profile"
    )
    assert np.array([profile for _, profile in saved_centroids]) == pytest.approx(
        centroids
    )


@pytest.mark.parametrize("shapes", [1, 3, 4])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, shapes):
    def single_peak(hour):
        return {CARS: hour.day * (10 ** (hour.day % shapes) if hour.hour == 8 else 1)}

    days = cluster_days(make_single_site_df(spark, single_peak)).days.collect()
    assert len({(row.day.day % shapes, row.cluster) for row in days}) == shapes
    assert len({row.cluster for row in days}) == shapes


def test_empty_clusters_are_filled_with_the_worst_fitting_profiles(spark):
    def two_outlier_days(hour):
        return {
            CARS: {1: 900, 2: 500}.get(hour.day, 10) if hour.hour == hour.day else 10
        }

    single_cluster_df = build_day_profiles(
        make_single_site_df(spark, two_outlier_days)
    ).withColumn("cluster", lit(0))
    clustering = fill_empty_clusters(single_cluster_df, 4)
    assert collect_sorted_rows(clustering.clusters, "cluster", "days") == [
        (0, 19),
        (1, 1),
        (2, 1),
    ]


def test_normalising_removes_a_weather_effect_and_keeps_a_traffic_effect(spark):
    def inject_weather_and_traffic_effects(hour):
        temperature_offset = 8.0 * (6 <= hour.day <= 12) + math.sin(
            hour.toordinal() + hour.hour
        )
        traffic_factor = 0.5 if hour.weekday() == 3 else 1.0
        return {
            "TA": 10 + temperature_offset,
            CARS: int(400 * traffic_factor),
            "NO2": 60 * traffic_factor * 1.05**temperature_offset,
        }

    result = normalise_for_weather(
        make_single_site_df(spark, inject_weather_and_traffic_effects)
    )
    no2 = result.where(col("measure") == "NO2").toPandas()
    is_low_traffic = no2["hour_start"].dt.weekday == 3
    assert (
        no2["normalised"][~is_low_traffic].std()
        < 0.1 * no2["observed"][~is_low_traffic].std()
    )
    assert no2["normalised"][is_low_traffic].mean() / no2["normalised"][
        ~is_low_traffic
    ].mean() == pytest.approx(0.5, 0.02)


def test_injected_anomalies_rank_highest(spark):
    anomalies = {
        THREE_WEEKS[50]: ("smoke", {"PM10": 200.0, "PM100": 220.0, "PM25": 180.0}),
        THREE_WEEKS[210]: ("road_closure", {CARS: 0, "PA": None}),
        THREE_WEEKS[400]: ("sensor_fault", {"O3": 900.0}),
        THREE_WEEKS[300]: ("sensor_fault", {"NO2": -30.0}),
    }
    ranked = rank_unusual_hours(
        make_single_site_df(spark, lambda hour: anomalies.get(hour, ("", {}))[1])
    ).collect()
    assert sorted(row.place for row in ranked) == list(range(1, 505))
    top_anomalies = {
        row.hour_start: row.suspected_cause
        for row in ranked
        if row.place <= len(anomalies)
    }
    assert top_anomalies == {hour: cause for hour, (cause, _) in anomalies.items()}
