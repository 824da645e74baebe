"""Test cases for the queries over environment readings."""

from tests.examples import ONE_SITE, at, make_example, to_numbered_rows, measured

SLICE = "feed_1/sensordata_environment_2025-10-20_16-00.json"

EXAMPLES = [
    make_example(
        "reading_rejects",
        "pos reason stops_run",
        [
            (0, "no_position", False),
            (1, "outside_sites", False),
            (2, "unlisted_parameter", False),
            (3, "incomplete", False),
            (4, "bad_timestamp", True),
            (5, "nan_value", False),
            (6, "bad_value", False),
        ],
        sites=ONE_SITE,
        env_readings=to_numbered_rows(
            measured("?", None, param=None, lat=None),
            measured("?", None, param=None, lat=50.365845),
            measured("?", None, param="no2_PT10S"),
            measured("?", None),
            measured("", "n/a"),
            measured(at(), "nan"),
            measured(at(), "12,5"),
            measured(at(), " -999 ", lat=50.365245),
        ),
    ),
    make_example(
        "deduplicate_readings",
        "event_time reading source_file pos surplus revised",
        [(at(10), 3.0, "f", 1, 1, False), (at(11), 7.0, "g", 2, 1, True)],
        env_readings=to_numbered_rows(
            measured("2025-10-20T10:00:00Z", "3"),
            measured("2025-10-20T10:00:00.000Z", "3.0", lat=0.0),
            measured(at(11), 7, file="g"),
            measured(at(11), 8),
            measured(at(11), 9, sensor=None),
        ),
    ),
    make_example(
        "reading_spikes",
        "sensor_id reading day_median day_mad",
        # Using the lower median (6th of 12), the median is 5 and the MAD is 3, so 35 is exactly 10 MADs away.
        [(1, 35.5, 5.0, 3.0)],
        env_readings=to_numbered_rows(
            *[measured(at(1), value) for value in [*range(10), 35]],
            measured("Z2025-10-20", 35.5),
            *[measured(at(23), value, sensor=2) for value in [*range(10), 999]],
            measured(at(24), 5, sensor=2),
            *[measured(at(1), value, sensor=3) for value in [1] * 11 + [999]],
        ),
    ),
    make_example(
        "file_extent_summary",
        "source_file records usable hours first_hour last_hour before_slice after_slice",
        [
            (SLICE, 5, 4, 3, at(15), at(24), 1, 1),
            ("f", 1, 0, 0, None, None, None, None),
        ],
        env_readings=to_numbered_rows(
            *[
                measured(time, 1, file=SLICE)
                for time in (at(16, -1), at(16), at(16.5), at(24), "?")
            ],
            measured(at(), "NaN"),
        ),
    ),
    make_example(
        "pooled_vs_file_means",
        "datetime files voided_files readings pooled_mean mean_of_file_means",
        [(at(0), 2, 0, 3, 4.0, 5.0), (at(1), 2, 1, 2, 6.0, 10.0)],
        sites=ONE_SITE,
        env_readings=to_numbered_rows(
            *[
                measured(at(0), value, file=file)
                for file, value in [("f", 1), ("f", 3), ("g", 8)]
            ],
            *[
                measured(at(1), value, file=file)
                for file, value in [("f", 2), ("f", "NaN"), ("g", 10)]
            ],
            measured(at(2), 1),
        ),
    ),
    make_example(
        "approx_slot_coverage",
        "period readings slots coverage",
        [
            ("2025-10-20", 3, 2, 2 / 8640),
            ("2025-10-26", 1, 1, 1 / 8640),
            ("week", 4, 3, 3 / 60480),
        ],
        sites=ONE_SITE,
        env_readings=to_numbered_rows(
            *[
                measured(time, 1)
                for time in (
                    at(0, -1),
                    at(0),
                    at(0, 9.5),
                    at(0, 10),
                    at(168, -1),
                    at(168),
                )
            ]
        ),
    ),
    make_example(
        "sensor_outages",
        "sensor_id gap_start gap_end gap_seconds open_ended",
        [
            (1, at(2), at(4, 0.5), 7200.5, False),
            (1, at(4, 0.5), at(166), 583199.5, False),
            (2, at(0), at(168), 604800.0, True),
        ],
        env_readings=to_numbered_rows(
            *[measured(time, 1) for time in (at(166), at(2), at(4, 0.5))],
            measured(at(5), "n/a", sensor=2),
        ),
    ),
    make_example(
        "stuck_sensor_runs",
        "sensor_id run_start run_end stuck_value readings",
        [(1, at(0), at(3), 4.0, 7)],
        env_readings=to_numbered_rows(
            *[measured(at(hour), 4) for hour in (0, 0.5, 1, 1, 1.5, 2)],
            *[
                measured(at(hour), value)
                for hour, value in [(2.5, "n/a"), (3, "4.0"), (4, 5), (5, 4)]
            ],
            *[measured(at(hour), 4, sensor=2) for hour in (0, 1, 2, 3, 4, 4)],
            *[measured(at(hour), 4, sensor=3) for hour in (0, 0.5, 1, 1.5, 2, 2.99)],
        ),
    ),
    make_example(
        "colocated_sensor_agreement",
        "sensor_a sensor_b shared_hours mean_a mean_b mean_abs_difference",
        [(1, 2, 12, 10.0, 11.0, 3.0)],
        sites=ONE_SITE,
        env_readings=to_numbered_rows(
            *[measured(at(hour), value) for hour in range(12) for value in (9, 11)],
            *[measured(at(hour), [8, 14][hour % 2], sensor=2) for hour in range(12)],
            *[measured(at(hour), 1, sensor=3) for hour in range(1, 13)],
        ),
    ),
]
