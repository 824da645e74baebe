"""Test cases for the analysis queries over published hourly data."""

import math
from datetime import date

from tests.examples import MONDAY, at, make_example, published

EXAMPLES = [
    make_example(
        "diurnal_profiles",
        "day_type hour_of_day hours mean_cars mean_speed mean_no2",
        [("weekday", 8, 3, 4.0, 40.0, 15.0), ("weekend", 8, 1, None, None, None)],
        site_hours=[
            published(8, cars=3, speed=10.0, NO2=10.0),
            published(32, cars=9, speed=50.0, NO2=math.nan),
            published(104, cars=0, speed=99.0, NO2=20.0),
            published(128, speed=30.0),
        ],
    ),
    make_example(
        "daily_pollutant_summary",
        "day hours daily_mean peak_value peak_hour max_8h_mean",
        # Monday's maximum rolling mean covers its first six hourly values; Tuesday's includes Monday's last seven.
        [
            (MONDAY, 18, 12.0, 28.0, at(6), 16.0),
            (date(2025, 10, 21), 17, None, 2.0, at(24), 9.0),
        ],
        site_hours=[
            *[published(hour, O3=28.0 if hour < 8 else 10.0) for hour in range(6, 24)],
            *[published(hour, O3=2.0) for hour in range(24, 41)],
        ],
    ),
    make_example(
        "guideline_exceedances",
        "measure level judged_days days_above worst_value",
        [("NO2", 25.0, 2, 1, 25.5), ("O3", 100.0, 1, 1, 101.0)],
        site_hours=[
            *[published(hour, NO2=25.0) for hour in range(18)],
            *[published(24 + hour, NO2=25.5) for hour in range(18)],
            *[published(48 + hour, NO2=99.0, O3=101.0) for hour in range(17)],
        ],
    ),
    make_example(
        "peak_traffic_hours",
        "place hour_start traffic_pkw_total site_mean_no2",
        [(1, at(11), 9, 20.0), *[(hour + 2, at(hour), 5, 20.0) for hour in range(9)]],
        site_hours=[
            *[published(hour, cars=5) for hour in range(11)],
            published(11, cars=9, NO2=10.0),
            published(12, NO2=30.0),
        ],
    ),
    make_example(
        "pollution_episodes",
        "first_hour last_hour hours peak_no2 mean_no2 cars",
        [(at(22), at(24), 3, 60.0, 50.0, 7)],
        site_hours=[
            published(21, NO2=40.0),
            published(22, NO2=40.5, cars=7),
            *[
                published(hour, NO2=value)
                for hour, value in [(23, 60.0), (24, 49.5), (26, 99.0), (27, 99.0)]
            ],
        ],
    ),
    make_example(
        "fill_short_gaps",
        "hour_start gap_hours filled_value",
        [(at(2), 3, 12.0), (at(3), 3, 14.0), (at(4), 3, 16.0)],
        site_hours=[
            published(hour, TA=value)
            for hour, value in [(0, None), (1, 10), (3, math.inf), (5, 18), (10, 0)]
        ],
    ),
    make_example(
        "traffic_pollution_correlation",
        "measure hours pearson spearman",
        # For cars 0, 1, 2 and NO2 0, 0, 3, both the Pearson and Spearman correlations are sqrt(3/4).
        [
            ("NO2", 24, 0.75**0.5, 0.75**0.5),
            ("O3", 24, -((12 / 13) ** 0.5), -1.0),
            ("CO", 24, None, None),
        ],
        site_hours=[
            published(
                n,
                cars=n % 3,
                NO2=[0, 0, 3][n % 3],
                O3=[4, 3, 0][n % 3],
                CO=1,
                NO=n or None,
            )
            for n in range(24)
        ],
    ),
    make_example(
        "lagged_traffic_correlation",
        "lag_hours pairs pearson is_best",
        [
            (0, 27, -1.0, False),
            (1, 26, 1.0, True),
            (2, 25, -1.0, False),
            (3, 24, 1.0, False),
        ],
        site_hours=[
            published(hour, cars=hour % 2, NO2=1 - hour % 2) for hour in range(27)
        ],
    ),
    make_example(
        "street_excess_over_town",
        "site_id hour_start other_sites town_level excess",
        [
            *[
                (1, at(0), 3, 20, -10),
                (2, at(0), 3, 20, 0),
                (3, at(0), 3, 20, 0),
                (4, at(0), 3, 20, 70),
            ],
            *[(1, at(1), 2, 5, -4), (2, at(1), 2, 4.5, -2.5), (3, at(1), 2, 1.5, 6.5)],
            (5, at(0), 0, None, None),
        ],
        sites=[(site_id, site_id // 5, 0.0, 0.0) for site_id in range(1, 6)],
        site_hours=[
            *[
                published(0, site_id, NO2=value)
                for site_id, value in enumerate([10, 20, 20, 90, 7, 7], 1)
            ],
            *[
                published(1, site_id, NO2=value)
                for site_id, value in enumerate([1, 2, 8, math.nan], 1)
            ],
        ],
    ),
]
