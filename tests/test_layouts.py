"""Spatial partitioning enables partition pruning, and bucketing enables shuffle-free joins."""

from datetime import timedelta

import pytest

from kerbside.model import MEASURES, Period
from kerbside.operators.checks import DataQualityError
from kerbside.plans.archive.history import HourlyHistory
from kerbside.plans.deliveries.landing import READINGS, LandingZone
from kerbside.sources.placed import SpatialPartitionedTable
from tests.builders import make_envelope, make_reading, collect_sorted_rows, table
from tests.examples import MONDAY, at

MEAN_COLUMNS_DDL = ", ".join(
    f"{name} double" for name in (*MEASURES, "traffic_pkw_avg_speed")
)
HOURLY_SCHEMA = f"site_id bigint, datetime timestamp_ntz, traffic_pkw_total bigint, {MEAN_COLUMNS_DDL}"


def count_scanned_files(df):
    """Return the number of files read by each Parquet scan in the physical plan."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [
        leaves.apply(n)
        for n in range(leaves.size())
        if "parquet" in leaves.apply(n).nodeName()
    ]
    return [scan.selectedPartitions().totalNumberOfFiles() for scan in scans]


def test_weekly_read_prunes_partitions_for_site_on_tile_boundary(spark, tmp_path):
    schema = "event_time timestamp_ntz, lat double, lon double"
    locations = [
        (51.4779, -0.0002),
        (51.4779, 0.0003),
        (51.4779, 0.0004),
        *[(40.0 + n, 8.0) for n in range(6)],
    ]
    rows = [
        (at(12 * half_day), *location)
        for half_day in range(-14, 28)
        for location in locations
    ]
    invalid_rows = [
        (None, 51.4779, 0.0),
        (at(), None, 0.0),
        (at(), float("inf"), 1e300),
    ]
    spatial_table = SpatialPartitionedTable(spark, str(tmp_path), schema)
    spatial_table.write(table(spark, schema, rows + invalid_rows), 0)
    assert spatial_table.read().count() == len(rows) + 3

    week_df = spatial_table.of_sites(
        table(spark, "sites", [(1, 1, 51.4779, 0.0)]), Period.week(MONDAY)
    )
    assert collect_sorted_rows(week_df) == [
        (at(12 * half_day), *location, 1)
        for half_day in range(14)
        for location in locations[:2]
    ]
    assert (
        count_scanned_files(week_df) == [7 * 2]
        and len(list(tmp_path.rglob("*.parquet"))) == 21 * 8 + 2
    )


def test_each_landed_run_is_written_to_spatial_table_once(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path), READINGS)
    for values in ([1, 2], [3], []):
        for value in values:
            file = (
                1,
                f"sensordata_environment_{value}",
                at(),
                make_envelope(make_reading(str(at()), "CO", value)),
            )
            zone.land(table(spark, "delivery_files", [file]))
        assert collect_sorted_rows(zone.by_place().read()) == collect_sorted_rows(
            zone.records()
        )
    assert zone.records().count() == 3


def test_bucketed_history_joins_without_shuffle_and_overwrites_by_week(
    cramped, tmp_path
):
    def make_hourly_df(value, *offsets):
        return table(
            cramped,
            HOURLY_SCHEMA,
            [(site, at(offset), value, value) for site in (1, 2) for offset in offsets],
        )

    initial_history = HourlyHistory(cramped, f"{tmp_path}/it's", buckets=3)
    initial_history.environment.replace_weeks(make_hourly_df(1, 0, 1, 168))
    initial_history.traffic.replace_weeks(make_hourly_df(2, 0, 1, 168))
    initial_history.traffic.replace_weeks(make_hourly_df(3, 1, 2))
    with pytest.raises(DataQualityError, match="repeated keys"):
        initial_history.traffic.replace_weeks(make_hourly_df(4, 168, 168))
    for bucketed_table in (initial_history.environment, initial_history.traffic):
        cramped.sql(f"DROP TABLE {bucketed_table._name}")

    history = HourlyHistory(cramped, f"{tmp_path}/it's", buckets=5)
    joined_df = history.joined().select(
        "site_id", "datetime", "CO", "traffic_pkw_total"
    )
    expected = [
        (site, *values)
        for site in (1, 2)
        for values in [(at(1), 1, 3), (at(168), 1, 2)]
    ]
    assert sorted(map(tuple, joined_df.collect())) == expected
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    second_week_df = history.joined(Period.week(MONDAY + timedelta(7)))
    assert second_week_df.count() == 2 and max(count_scanned_files(second_week_df)) <= 2
