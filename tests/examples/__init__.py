"""Small synthetic inputs with hand-calculated results, mostly boundary cases for query thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

import pytest

from kerbside.model import MEASURES
from tests.builders import LAT, LON

MONDAY = date(2025, 10, 20)
ONE_SITE = [(1, 1, LAT, LON)]


def make_example(
    query_name: str,
    columns: str,
    expected: Sequence[tuple],
    **tables: Sequence[Sequence],
) -> object:
    """Build a test case from a query name, the columns to check, the expected rows and the input tables."""
    return pytest.param(query_name, columns.split(), expected, tables, id=query_name)


def at(hours: float = 0, seconds: float = 0) -> datetime:
    """Return a timestamp offset from the start of the archive week (midnight on `MONDAY`)."""
    return datetime(2025, 10, 20) + timedelta(hours=hours, seconds=seconds)


def measured(time: object, value: object, **other: object) -> dict:
    """Build an environment record, defaulting to NO2 from sensor 1 at the centre of `ONE_SITE`."""
    defaults = {
        "file": "f",
        "sensor": 1,
        "time": _str_or_none(time),
        "param": "NO2_PT10S",
        "value": _str_or_none(value),
    }
    return defaults | {"lat": LAT, "lon": LON} | other


def make_traffic_record(
    time: object, counter: object, speed: object = None, **other: object
) -> dict:
    """Build a traffic record, defaulting to cars in zone 1 of crossing A."""
    defaults = {
        "file": "f",
        "time": _str_or_none(time),
        "crossing": "A",
        "zone": "1",
        "type": "Car",
    }
    return (
        defaults
        | {"counter": _str_or_none(counter), "speed": _str_or_none(speed)}
        | other
    )


def to_numbered_rows(*records: dict) -> list[tuple]:
    """Convert records to env_readings or traffic_samples rows with a sequential `pos`."""
    return [
        (file, pos, *rest)
        for pos, (file, *rest) in enumerate(record.values() for record in records)
    ]


def published(hour: int, site_id: int = 1, **values: float | None) -> tuple:
    """Build a site_hours row from the given measures, `cars` and `speed`; omitted values are null."""
    return site_id, at(hour), *map(values.get, [*MEASURES, "cars", "speed"])


def _str_or_none(value: object) -> str | None:
    return None if value is None else str(value)
