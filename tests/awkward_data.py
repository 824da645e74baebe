"""Small synthetic test tables covering the edge cases that their schemas allow."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from kerbside.model import CAMPAIGNS, MEASURES, Campaign
from tests.builders import (
    LAT,
    LON,
    make_envelope,
    hourly_range,
    make_reading,
    sample,
    write_tables,
)

NAN, INF = math.nan, math.inf

EDGE_CASE_TIMESTAMPS = [
    *[
        "2025-10-21",
        "2025-10-21T08:15",
        "2025-10-21T08:15+02:00",
        "2025-10-21 08:15:00.5-23:00",
    ],
    *[
        "Z2025-10-21TZ08:15:00ZZ",
        "2025-10-26T02:30:00Z",
        "2025-03-30T02:30:00Z",
        "2025-10-27",
    ],
    *[
        "2025-10-26T23:59:59.999999",
        "1969-12-31T23:59:59.5Z",
        "1970-01-01T00:00:00Z",
        "2025-10-20",
    ],
    *[
        "2025-10-21T24:00:00Z",
        "2025-02-30T10:00:00Z",
        "2025-10-21T10:00:60Z",
        "2025-10-21T10",
    ],
    *[
        "2025-10-21T10:00:00.1234567",
        "2025-10-21+02:00",
        " 2025-10-21",
        "2025-10-21T10:00:00\n",
    ],
    *["2025-9-8", "2025", "0000-01-01T00:00:00Z", "21.10.2025 08:15", "now", "", None],
]
EDGE_CASE_NUMBERS = [
    *[
        "3",
        "3.0",
        " 3 ",
        "\t+3.\r\n",
        ".5",
        "-.5e1",
        "1E-3",
        "0",
        "-0",
        "-999",
        "NaN",
        " nan ",
        "NAN",
    ],
    *[
        "1d",
        "1f",
        "0x1p3",
        "Infinity",
        "-inf",
        "1e999",
        "12,5",
        "1_0",
        "1 0",
        "٣",
        ".",
        "-",
        "",
        None,
    ],
]
EDGE_CASE_COUNTERS = [
    *[
        "12.7",
        "-12.7",
        '"12"',
        '"+12"',
        ' " 12 " ',
        "1e2",
        "-1",
        "0",
        "5000000000",
        "12.0",
    ],
    *[
        '"12.7"',
        '""',
        '"n/a"',
        '"12',
        '""12""',
        "1e15",
        "true",
        "null",
        "NaN",
        "[1]",
        "",
        None,
    ],
]
POSITIONS = [
    *[
        (LAT, LON),
        (50.365245, LON),
        (50.365845, LON),
        (50.3657, 8.7429),
        (50.368, 8.7426),
    ],
    *[
        (51.4779, -0.0002),
        (51.4779, 0.0001),
        (51.4782, 0.0004),
        (-16.8, -179.9995),
        (89.999, -170.0),
    ],
    *[
        (None, LON),
        (LAT, None),
        (NAN, LON),
        (INF, INF),
        (95.0, 8.0),
        (0.0, 0.0),
        (1e300, 1e300),
    ],
]
SITES = [
    *[
        (1, 1, LAT, LON),
        (2, 1, 50.3658, 8.743),
        (3, 2, LAT, LON),
        (4, 3, LAT, LON),
        (5, 4, LAT, LON),
    ],
    *[
        (6, 5, LAT, LON),
        (7, 6, LAT, LON),
        (8, 1, 51.4779, 0.0),
        (9, 99, -16.8, 179.9995),
    ],
    *[(10, 1, NAN, LON), (11, 1, INF, INF), (12, 1, 95.0, 8.0), (13, 7, 89.999, 10.0)],
    *[(20 + n, 7, 40 + n * 0.0005, 3 - n * 0.0006) for n in range(12)],
]
CROSSINGS = [
    *[(site, "A") for site in (1, 1, 3, 4, 5, 6, 7, 404)],
    *[
        (1, "Große Straße"),
        (2, "Große Straße"),
        (8, ""),
        (10, "Süd"),
        (13, "Süd"),
        (404, "Süd"),
    ],
    *[(9, "never seen"), (31, "GROSSE STRASSE")],
]
LOCATION_NAMES = [
    "A",
    "Große Straße",
    "Süd",
    "",
    "Süd",
    "grosse\tstrasse",
    "a ",
    "unknown",
    None,
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    """Write all input tables to `data_dir`."""
    rng = Random(seed)
    write_tables(
        data_dir,
        sites=SITES,
        site_crossings=CROSSINGS,
        env_readings=_generate_env_readings(rng),
        traffic_samples=_generate_traffic_samples(rng),
        delivery_files=[
            row for campaign in CAMPAIGNS for row in _generate_deliveries(rng, campaign)
        ],
        hourly_sheets=_generate_sheets(rng),
        site_hours=_generate_site_hours(rng),
    )


def _maybe_edge_case(
    rng: Random, default: object, edge_cases: list, probability: float = 0.12
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _assign_to_files(
    rng: Random, records: list[tuple], file_names: list[str]
) -> list[tuple]:
    """Assign each record a file and position, roughly in order, then shuffle the rows."""
    rows = []
    row_counts = dict.fromkeys(file_names, 0)
    for n, record in enumerate(records):
        name = _maybe_edge_case(
            rng, file_names[n * len(file_names) // len(records)], file_names
        )
        rows.append((name, row_counts[name], *record))
        row_counts[name] += 1
    rng.shuffle(rows)
    return rows


def _generate_env_readings(rng: Random) -> list[tuple]:
    records = []
    parameters = ["NO2_PT10S", "NO2_PT10S", "PM10_PT10S", "TA_PT10S"]
    for n in range(3600):
        time = datetime(2025, 10, 19, 20) + timedelta(
            minutes=10 * (n // 15 + 11 * (n // 900))
        )
        sensor = _maybe_edge_case(rng, rng.choice([1, 1, 2]), [3, 4, None], 0.05)
        position = _maybe_edge_case(
            rng, (LAT + rng.randrange(-3, 4) / 1e4, LON), POSITIONS
        )
        value = _maybe_edge_case(rng, f"{rng.gauss(41, 4):.3f}", EDGE_CASE_NUMBERS)
        if sensor == 2 and 600 < n < 2400:
            value = _maybe_edge_case(rng, rng.choice(["7", "7.0"]), ["8", "n/a"], 0.02)
        param = _maybe_edge_case(
            rng, rng.choice(parameters), ["NO2", "no2_pt10s", "", None], 0.03
        )
        records.append(
            (
                sensor,
                _maybe_edge_case(rng, f"{time:%FT%T}Z", EDGE_CASE_TIMESTAMPS),
                param,
                value,
                *position,
            )
        )
        if n % 7 == 0:
            records.append(
                (1, "1970-01-01T00:00:00Z", "NO2_PT10S", rng.choice("112"), LAT, LON)
            )
    records.append((5, None, None, None, None, None))
    slices = [
        "10-19_16-00",
        "10-20_00-08",
        "10-20_08-16",
        "10-20_16-08",
        "10-21_00-24",
        "10-32_00-08",
    ]
    return _assign_to_files(
        rng,
        records,
        [f"f/e_2025-{time_slice}.json" for time_slice in slices] + ["f/é", "f/😀"],
    )


def _generate_traffic_samples(rng: Random) -> list[tuple]:
    records = []
    for n in range(2500):
        time = datetime(2025, 10, 19, 20) + timedelta(
            minutes=5 * (n // 5 + 40 * (n // 900))
        )
        records.append(
            (
                _maybe_edge_case(
                    rng,
                    f"{time:%FT%T}Z",
                    [*EDGE_CASE_TIMESTAMPS, *["1970-01-01"] * 30],
                    0.3,
                ),
                _maybe_edge_case(rng, "A", LOCATION_NAMES, 0.4),
                _maybe_edge_case(rng, "1", ["2", "", None]),
                _maybe_edge_case(rng, "Car", ["Truck", "car", "Car ", "", None]),
                _maybe_edge_case(rng, str(n // 2 % 500), EDGE_CASE_COUNTERS),
                _maybe_edge_case(rng, f"{rng.uniform(20, 50):.2f}", EDGE_CASE_NUMBERS),
            )
        )
    return _assign_to_files(rng, records, ["t/B", "t/a", "t/～", "t/😀"])


def _generate_deliveries(rng: Random, campaign: Campaign) -> list[tuple]:
    hours = hourly_range(campaign.period.first_day)
    env_files = campaign.environment_files
    edge_case_fields = [
        *[
            {"lat": str(LAT)},
            {"lat": None},
            {"lat": 50.3658, "lon": 8.7429},
            {"lon": True},
        ],
        *[{"sensorId": "1"}, {"sensorId": 1.0}, {"sensorId": [1]}, {"timestamp": None}],
        *[
            {"parameter": "CO_PT1H", "timestamp": "junk"},
            {"value": NAN},
            {"value": True},
            {"x": {}},
        ],
        *[
            {"timestamp": "2025-09-09T01:00+02:00"},
            {"timestamp": "2025-12-07"},
            {"lat": 50, "lon": 8},
        ],
    ]

    def generate_readings() -> list[dict]:
        return [
            make_reading(
                f"{rng.choice(hours[:9]):%FT%H}:20:00Z", rng.choice(MEASURES[:3]), value
            )
            | _maybe_edge_case(rng, {}, edge_case_fields, 0.3)
            for value in [
                _maybe_edge_case(rng, rng.random(), EDGE_CASE_NUMBERS, 0.3)
                for _ in range(12)
            ]
        ]

    def make_traffic_payload(*extra_samples: dict) -> str:
        speeds = [
            _maybe_edge_case(rng, rng.randrange(200, 500) / 10, [None, "NaN", "0"])
            for _ in hours
        ]
        hourly_samples = [
            sample(
                f"{hour:%FT%T}Z", n * 8 % 300 + 1, speed, zoneId=rng.choice([1, "1"])
            )
            for n, (hour, speed) in enumerate(zip(hours, speeds))
        ]
        ignored_samples = [
            sample("junk", 1, type="Bus"),
            sample("junk", None),
            sample(None, "x", "fast"),
        ]
        return make_envelope(
            sample("2025-01-01", 0, "fast"),
            *ignored_samples,
            *hourly_samples,
            *extra_samples,
        )

    files = {
        (feed, name): make_envelope(*generate_readings())
        for feed in range(1, 9)
        for name in env_files
    }
    last_timestamp = f"{hours[-1]:%FT%H}:30:00Z"
    traffic_file = campaign.traffic_file
    files |= {
        (1, traffic_file): make_traffic_payload(sample("junk", 5, locationName="Süd")),
        (1, env_files[0]): '{"message": "no data"}',
        (1, env_files[1]): '\n{"sensordata": null}\n',
        (1, env_files[2].replace(".json", " (1).json")): make_envelope(
            make_reading("junk", "CO", 1)
        ),
        (2, traffic_file): make_traffic_payload(
            sample(last_timestamp, 900.0),
            sample(last_timestamp, 950, "fast"),
            sample(last_timestamp, "12.7"),
        ),
        (2, env_files[3]): make_envelope(*generate_readings())[:-20],
        (2, env_files[4]): make_envelope(*generate_readings()) * 2,
        (3, traffic_file): make_traffic_payload(sample(last_timestamp, 950, "fast")),
        (3, env_files[5]): make_envelope(make_reading("junk", "CO", "n/a")),
        (4, traffic_file): make_traffic_payload(sample("2026-01-01", 999, 30)),
        (5, traffic_file): make_traffic_payload(sample("junk", "n/a")),
        (6, traffic_file): "<html>busy</html>",
        (8, traffic_file): make_traffic_payload(),
    }
    malformed_payloads = [
        "",
        "null",
        "[]",
        '{"sensordata": {}}',
        '{"sensordata": [1]}',
        '{"sensordata": [null]}',
    ]
    files |= {
        (7, name): body
        for name, body in zip(
            env_files[1:], [*malformed_payloads, "{'sensordata': []}"]
        )
    }
    del files[6, env_files[2]], files[6, env_files[6]]
    # Feeds 4 and 5 deliver early in the week, close to their reading times; the rest deliver once it ends.
    return [
        (
            feed,
            name,
            hours[0 if feed in (4, 5) else -1] + timedelta(minutes=rng.randrange(5000)),
            body,
        )
        for (feed, name), body in files.items()
    ]


def _generate_sheets(rng: Random) -> list[tuple]:
    def format_timestamps(
        hours: list[datetime], template: str = "{0:%F %T}"
    ) -> list[str]:
        return [template.format(hour) for hour in hours]

    timestamp_variants = [
        format_timestamps,
        lambda hours: format_timestamps(hours[::-1], " {0:%d.%m.%Y %H:%M}\t"),
        lambda hours: format_timestamps(
            hours, "{0.month}.{0.day}.{0.year} {0.hour}:30"
        ),
        lambda hours: format_timestamps(hours[:50] + hours[49:50] + hours[51:]),
        lambda hours: format_timestamps(
            hours + hours[:3] + [hours[0] - timedelta(hours=1)]
        ),
        lambda hours: format_timestamps(hours[:-8])
        + ["", "sum", "31.2.2025 1:00", "1.1.2025 24:00", *"????"],
        lambda hours: format_timestamps(hours[:100], "{0:%d.%m.%Y %H:%M}")
        + format_timestamps(hours[100:], "{0:%m.%d.%Y %R}"),
        lambda hours: format_timestamps([hour + timedelta(hours=1) for hour in hours]),
        lambda hours: [],
    ]
    headers = {
        "environment": [
            ["datetime", *MEASURES],
            ["WS", *MEASURES[::-1], "datetime", "datetime", ""],
            ["datetime", "CO", "CO", "note", "traffic_pkw_total", "co"],
            ["Zeit", *MEASURES],
        ],
        "traffic": [
            ["datetime", "traffic_pkw_total", "traffic_pkw_avg_speed"],
            ["datetime", "traffic_pkw_total", "traffic_pkw_avg_speed", "note", "CO"],
            ["traffic_pkw_avg_speed", "datetime"],
        ],
        "noise": [["datetime", "CO", "dB"]],
    }
    edge_case_cells = [
        "",
        "n/a",
        "1.5",
        " 2,50 ",
        "1e2",
        ",5",
        "-3,",
        "1e15",
        "NaN",
        '"4"',
        "0",
    ]

    def make_csv(header: list[str], times: list[str]) -> str:
        lines = [";".join(header)]
        for time in times:
            numbers = [
                _maybe_edge_case(rng, str(rng.randrange(90)), edge_case_cells)
                for _ in header
            ]
            cells = [
                time if name in ("datetime", "Zeit") else n
                for name, n in zip(header, numbers)
            ]
            lines.append(
                ";".join(
                    _maybe_edge_case(
                        rng, cells, [cells[:-1], [*cells, "surplus"]], 0.002
                    )
                )
            )
        return rng.choice(["", "\r\n"]) + rng.choice(["\n", "\r\n", "\n\n"]).join(
            [*lines, ""]
        )

    sheets = [
        (0, date(2025, 9, 8), "environment", ""),
        (0, date(2025, 9, 8), "traffic", "\n"),
    ]
    for study in range(1, 15):
        for week in (
            date(2025, 9, 8),
            _maybe_edge_case(rng, date(2025, 12, 6), [date(2025, 3, 24)], 0.3),
        ):
            for kind, header_variants in headers.items():
                times = _maybe_edge_case(
                    rng, rng.choice(timestamp_variants[:3]), timestamp_variants[3:], 0.3
                )(hourly_range(week))
                if rng.random() < (0.1 if kind == "noise" else 0.93):
                    sheets.append(
                        (
                            study,
                            week,
                            kind,
                            make_csv(rng.choice(header_variants), times),
                        )
                    )
    return [(sheet_id, *sheet) for sheet_id, sheet in enumerate(sheets)]


def _generate_site_hours(rng: Random) -> list[tuple]:
    rows = []
    for site, num_hours in {1: 504, 2: 504, 3: 200, 4: 30, 404: 5}.items():
        for hour in hourly_range(date(2025, 9, 29), 504)[-num_hours:]:
            cars = 7 if site == 3 else rng.randrange(30) * 10
            values = [
                float(round(rng.gauss(30 + cars / 10, 5)))
                for _ in range(len(MEASURES) + 1)
            ]
            *measures, speed = [
                _maybe_edge_case(rng, value, [None, NAN, INF, -INF, 0.0])
                for value in values
            ]
            if site == 1 or rng.random() > 0.1:
                rows.append(
                    (
                        site,
                        hour,
                        *measures,
                        _maybe_edge_case(rng, cars, [None], 0.02),
                        speed,
                    )
                )
    return rows
