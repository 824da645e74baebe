"""Rank correlation parallelism scales with the number of hourly rows."""

import pandas as pd
import pytest

from kerbside.catalog import QUERIES
from kerbside.model import POLLUTANTS
from tests.builders import collect_sorted_rows, write_tables
from tests.examples import published
from tests.scaling.plans import get_physical_plan, get_shuffle_partition_counts


def test_both_rankings_share_one_shuffle_sized_by_row_count(small_tasks, tmp_path):
    hours = [
        published(n, site, cars=n // 2, NO2=-((n // 2) ** 2))
        for site in range(40)
        for n in range(25)
    ]
    input_dir = write_tables(tmp_path, site_hours=hours)
    correlations = QUERIES["traffic_pollution_correlation"](small_tasks, input_dir)
    assert get_shuffle_partition_counts(correlations) == [10]
    expected = [(site, 25, pytest.approx(-1)) for site in range(40)]
    assert collect_sorted_rows(correlations, "site_id", "hours", "spearman") == expected


def test_shuffles_one_row_per_hour_with_partitions_sized_by_value_count(
    small_tasks, tmp_path
):
    hours = [
        published(n, n % 4, cars=n, **dict.fromkeys(POLLUTANTS, n)) for n in range(100)
    ]
    correlations = QUERIES["traffic_pollution_correlation"](
        small_tasks, write_tables(tmp_path, site_hours=hours)
    )
    assert get_shuffle_partition_counts(correlations) == [len(POLLUTANTS)]
    map_side_plan = get_physical_plan(correlations).split("Exchange")[1]
    assert "Expand" not in map_side_plan and "Generate" not in map_side_plan
    assert collect_sorted_rows(correlations, "hours", "spearman") == [
        (25, pytest.approx(1))
    ] * 4 * len(POLLUTANTS)


def test_ranks_cars_over_pairwise_complete_hours_in_long_and_short_histories(
    cramped, tmp_path
):
    def make_values(n):
        return {
            "cars": n * n % 23 if n % 11 else None,
            "CO": n % 7 + n // 40 if n % 3 else None,
            "NO2": n % 5 if n * n % 23 > 8 else float("nan"),
        }

    history_lengths = {1: 400, 2: 90}
    hours = [
        published(n, site, **make_values(n))
        for site, length in history_lengths.items()
        for n in range(length)
    ]
    correlations = QUERIES["traffic_pollution_correlation"](
        cramped, write_tables(tmp_path, site_hours=hours)
    )
    expected = []
    for site, length in history_lengths.items():
        for pollutant in ("CO", "NO2"):
            pairs = pd.DataFrame(map(make_values, range(length)))[
                ["cars", pollutant]
            ].dropna()
            coefficients = [
                pytest.approx(pairs.corr(method).iloc[0, 1])
                for method in ("pearson", "spearman")
            ]
            expected.append((site, pollutant, len(pairs), *coefficients))
    assert collect_sorted_rows(correlations) == expected
