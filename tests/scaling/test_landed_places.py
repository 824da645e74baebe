"""Readings are spatially partitioned directly from a landing run's unsorted files."""

import pyarrow.parquet as pq
import pytest

from kerbside.catalog import QUERIES
from kerbside.model import DECEMBER, ENVIRONMENT_PREFIX
from kerbside.sources.placed import SpatialPartitionedTable
from tests.builders import (
    LAT,
    LON,
    make_envelope,
    make_reading,
    collect_sorted_rows,
    table,
    write_tables,
)
from tests.examples import ONE_SITE, at

POSITION_SCHEMA = "lat double, lon double, event_time timestamp_ntz, pos bigint"


def test_empty_and_malformed_files_share_records_file_but_add_no_spatial_partition(
    spark, tmp_path
):
    # The truncated file is synthetic.
    payloads = [
        make_envelope(make_reading(DECEMBER.period.start.isoformat(), "NO2", 5)),
        make_envelope(),
        '{"sensordata": [',
    ]
    files = [
        (1, f"{ENVIRONMENT_PREFIX}{n}.json", at(), payload)
        for n, payload in enumerate(payloads)
    ]
    input_dir = write_tables(tmp_path, delivery_files=files, sites=ONE_SITE)
    readings = QUERIES["landed_site_readings"](spark, input_dir, f"{tmp_path}/zone")
    assert collect_sorted_rows(readings, "site_id", "reading") == [(1, 5.0)]
    for name in ("records", "by_place"):
        assert len(list(tmp_path.glob(f"zone/readings/{name}/**/*.parquet"))) == 1


@pytest.mark.parametrize(
    "place",
    [lambda n: (LAT + n % 7 / 1000, LON, at(n % 24)), lambda n: (None, None, None)],
    ids=["one tile", "no place or time"],
)
def test_skewed_partition_is_sorted_with_bounded_rows_per_task(
    small_tasks, tmp_path, place
):
    df = table(
        small_tasks, POSITION_SCHEMA, [(*place(n), n) for n in range(1000)]
    ).coalesce(1)
    spatial_table = SpatialPartitionedTable(small_tasks, str(tmp_path), POSITION_SCHEMA)
    spatial_table.write(df, 0)
    files = [
        pq.ParquetFile(path).read(["lat", "lon", "event_time"])
        for path in tmp_path.rglob("*.parquet")
    ]
    assert len(files) == 10 and max(map(len, files)) <= 150
    assert all(
        file == file.sort_by([(name, "ascending") for name in file.column_names])
        for file in files
    )
    assert collect_sorted_rows(spatial_table.read()) == collect_sorted_rows(df)


def test_each_additional_task_adds_at_most_one_file(small_tasks, tmp_path):
    rows = [(40.5 + n % 6, LON, at(n % 120), n) for n in range(600)]
    SpatialPartitionedTable(small_tasks, str(tmp_path), POSITION_SCHEMA).write(
        table(small_tasks, POSITION_SCHEMA, rows), 0
    )
    files = list(tmp_path.rglob("*.parquet"))
    assert len({file.name.split("-")[1] for file in files}) == 6
    assert len({file.parent for file in files}) == 30 and len(files) <= 35
