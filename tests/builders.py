"""Helpers for building test input and reading results."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.releases import VERSIONS_DIR
from kerbside.sources.tables import SCHEMAS

# In double precision, this centre's bounding box includes its southern edge but not its northern one.
LAT, LON = 50.365545, 8.7426

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table; `schema` is a standard table name or a `name type, ...` DDL string."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows, filling missing trailing values with null."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every standard table to `folder` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def read_published_csvs(folder: Path) -> dict[Path, bytes]:
    """Map each CSV file under `folder` to its bytes, excluding staged and archived versions."""
    return {
        file: file.read_bytes()
        for file in sorted(folder.rglob("*.csv"))
        if VERSIONS_DIR not in file.parts
    }


def read_csv_lines(folder: str | Path) -> list[str]:
    """Return the shared header followed by the data lines of each CSV part file, in filename order."""
    parts = [
        path.read_text("utf-8").splitlines()
        for path in sorted(Path(folder).glob("*.csv"))
    ]
    assert len({part[0] for part in parts}) == 1
    return [parts[0][0], *[line for part in parts for line in part[1:]]]


def hourly_range(first_day: date, count: int = 168) -> list[datetime]:
    """Return `count` hourly timestamps starting at midnight on `first_day`."""
    start = datetime(first_day.year, first_day.month, first_day.day)
    return [start + timedelta(hours=n) for n in range(count)]


def make_envelope(*records: dict) -> str:
    """Wrap records in the JSON envelope used by delivered files."""
    return json.dumps({"sensordata": records})


def make_reading(
    timestamp: object, measure: str, value: object, **overrides: object
) -> dict:
    """Build a raw environment record, located at the centre of the test site by default."""
    defaults = {"parameter": f"{measure}_PT10S", "sensorId": 1, "lat": LAT, "lon": LON}
    return {"timestamp": timestamp, "value": value, **defaults, **overrides}


def sample(
    timestamp: object, counter: object, speed: object = None, **overrides: object
) -> dict:
    """Build a raw traffic record, defaulting to cars in zone 1 of crossing A."""
    defaults = {"locationName": "A", "zoneId": 1, "type": "Car"}
    return {
        "timestamp": timestamp,
        "counter": counter,
        "avgSpeed": speed,
        **defaults,
        **overrides,
    }
