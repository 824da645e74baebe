"""Skew from one high-volume sensor does not make the other sensors' series more expensive to process."""

from datetime import timedelta

from kerbside.plans.readings.sensor_health import detect_stuck_values
from tests.builders import collect_sorted_rows, table
from tests.examples import at, to_numbered_rows, measured
from tests.scaling.plans import get_physical_plan


def test_low_volume_sensors_are_scanned_once_despite_skew(cramped):
    high_volume_rows = [
        measured(at(hour), 7 if 100 <= hour < 350 else hour) for hour in range(400)
    ]
    low_volume_rows = [
        measured(at(hour), value, sensor=2)
        for hour, value in enumerate([1, 2, 2, 2, 2, 2, 2, 3])
    ]
    runs = detect_stuck_values(
        table(
            cramped,
            "env_readings",
            to_numbered_rows(*high_volume_rows, *low_volume_rows, low_volume_rows[1]),
        )
    )
    assert get_physical_plan(runs).count("LeftAnti") == 1
    assert collect_sorted_rows(runs) == [
        (1, "NO2", at(100), at(349), 7.0, 250),
        (2, "NO2", at(1), at(6), 2.0, 7),
    ]


def test_single_reading_counts_as_run_when_thresholds_allow(spark):
    records = table(
        spark,
        "env_readings",
        to_numbered_rows(*map(measured, map(at, range(3)), [1, 2, 2])),
    )
    runs = detect_stuck_values(records, min_times=1, min_span=timedelta(0))
    assert collect_sorted_rows(runs, "run_start", "run_end", "readings") == [
        (at(0), at(0), 1),
        (at(1), at(2), 2),
    ]
