"""Test statistics that have no SQL reference against NumPy results computed on full groups."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from kerbside.catalog import QUERIES
from kerbside.crosscheck import build_sql
from kerbside.model import CARS, POLLUTANTS
from kerbside.operators.clipping import compute_sigma_clipped_means
from kerbside.operators.regression import fit_per_group
from tests.builders import collect_sorted_rows, table
from tests.comparison import run_sql


@pytest.fixture(params=["realistic", "awkward"])
def folder(request, data_dir, awkward_dir):
    return data_dir if request.param == "realistic" else awkward_dir


def brute_force_clip(values):
    inliers, iterations = np.array(values), 0
    while len(inliers) > 1:
        is_inlier = np.abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1) + 1e-9
        if is_inlier.all():
            break
        inliers = inliers[is_inlier]
        iterations = iterations + 1
    return len(values), len(inliers), iterations, np.mean(values), inliers.mean()


def test_clipped_sensor_means(spark, folder):
    readings_pdf = (
        run_sql(build_sql("typed_readings"), folder).to_pandas().query("usable")
    )
    groups = readings_pdf.groupby(["sensor_id", "measure"])["reading"]
    result = {
        row[:2]: row[2:]
        for row in QUERIES["clipped_sensor_means"](spark, folder).collect()
    }
    assert result == {
        key: pytest.approx(brute_force_clip(values)) for key, values in groups
    }


def test_sigma_clipping_handles_groups_too_large_for_one_task(cramped):
    rng = Random(5)
    groups = {
        "tailed": [rng.gauss(20, 2) for _ in range(600)] + [-999.0, 1e9, 45.0, 45.0],
        "flat": [rng.random() for _ in range(300)],
        "constant": [0.1] * 400,
        "single": [3.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    result = compute_sigma_clipped_means(
        table(cramped, "key string, x double", rows), ["key"], "x"
    ).collect()
    expected = {
        key: pytest.approx(brute_force_clip(values)) for key, values in groups.items()
    }
    assert {row.key: row[1:] for row in result} == expected


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    readings_pdf = run_sql(build_sql("site_readings"), folder).to_pandas()
    groups = dict(iter(readings_pdf.groupby(["site_id", "measure"])["reading"]))
    result = QUERIES["approx_reading_quantiles"](spark, folder).collect()
    assert len(result) == len(groups)
    for row in result:
        values = groups[row.site_id, row.measure].to_numpy()
        assert row.readings == len(values)
        for quantile, estimate in {0.5: row.p50, 0.95: row.p95, 0.99: row.p99}.items():
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1


def test_no2_regression_matches_numpy_least_squares(spark, folder):
    hourly_pdf = run_sql(build_sql("export_hourly_csv"), folder).to_pandas()
    expected = {}
    for site_id, site_pdf in hourly_pdf.dropna(
        subset=["NO2", CARS, "TA", "RH"]
    ).groupby("site_id"):
        design_matrix = np.column_stack(
            [
                np.ones(len(site_pdf)),
                site_pdf[CARS] / 100,
                site_pdf["TA"],
                site_pdf["RH"],
            ]
        )
        coefficients, rss, rank, _ = np.linalg.lstsq(
            design_matrix, site_pdf["NO2"], rcond=None
        )
        if len(site_pdf) >= 48 and rank == 4:
            r_squared = (
                1 - rss[0] / ((site_pdf["NO2"] - site_pdf["NO2"].mean()) ** 2).sum()
            )
            expected[site_id] = pytest.approx(
                (len(site_pdf), *coefficients, r_squared), rel=1e-8
            )
    result = QUERIES["no2_traffic_regression"](spark, folder).collect()
    assert expected and {row.site_id: row[1:] for row in result} == expected


def test_regression_skips_rank_deficient_groups_and_allows_constant_target(spark):
    rows = []
    for n in range(50):
        a, b = n * 0.1, n * n % 7 * 0.3
        rows += [
            ("flat", a, b, 0.7),
            ("constant", a, 0.1, b),
            ("dependent", a, 3 * a + 1.1, b),
        ]
    df = table(spark, "key string, a double, b double, y double", rows)
    fits_df = fit_per_group(
        df, ["key"], col("y"), {"per_a": col("a"), "per_b": col("b")}
    )
    assert collect_sorted_rows(fits_df) == [
        ("flat", 50, pytest.approx(0.7), 0.0, 0.0, None)
    ]


def test_principal_components_are_the_leading_eigenvectors(spark, folder):
    hourly_pdf = (
        run_sql(build_sql("export_hourly_csv"), folder)
        .to_pandas()
        .rename(columns={CARS: "cars"})
    )
    complete_pdf = hourly_pdf[[*POLLUTANTS, "cars"]].dropna()
    corr_matrix = complete_pdf.corr().to_numpy()
    eigenvalues = sorted(np.linalg.eigvalsh(corr_matrix), reverse=True)
    result_pdf = QUERIES["pollutant_principal_components"](spark, folder).toPandas()
    assert len(result_pdf) == 24 and set(result_pdf["hours"]) == {len(complete_pdf)}
    for component, component_pdf in result_pdf.groupby("component"):
        loadings = component_pdf.set_index("variable")["loading"][
            complete_pdf.columns
        ].to_numpy()
        assert corr_matrix @ loadings == pytest.approx(
            eigenvalues[component - 1] * loadings
        )
        assert loadings @ loadings == pytest.approx(1) and max(loadings, key=abs) > 0
        assert list(component_pdf["explained_share"]) == pytest.approx(
            [eigenvalues[component - 1] / 8] * 8
        )
