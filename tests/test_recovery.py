"""Tests that stateful jobs neither lose nor duplicate data when interrupted or rerun."""

from datetime import datetime

from pyspark.sql.functions import col

from kerbside.crosscheck import build_sql
from kerbside.operators.instalments import split_into_file_batches
from kerbside.operators.sites import SiteBoxes
from kerbside.plans.archive.published import PublishedHourlyTable
from kerbside.plans.deliveries.landing import READINGS, LandingZone
from kerbside.plans.traffic.incremental import TrafficLoader
from kerbside.sources.tables import read_table, read_tables
from tests.builders import make_envelope, make_reading, collect_sorted_rows, table
from tests.comparison import assert_same_rows, run_sql
from tests.stopping import stop_at


def test_landing_zone_ingests_each_file_exactly_once(spark, awkward_dir, tmp_path):
    files_df = read_table(spark, awkward_dir, "delivery_files")
    zone = LandingZone(spark, str(tmp_path), READINGS)
    zone.land(files_df.where(col("feed_id") < 3))
    initial_count = zone.records().count()
    with stop_at(f"{tmp_path}/readings/ledger"):
        zone.land(files_df.where(col("feed_id") < 5))
    assert zone.records().count() == initial_count

    zone.land(files_df)
    zone.land(files_df)
    assert_same_rows(
        zone.records().toArrow(),
        run_sql(build_sql("land_environment_files"), awkward_dir),
    )
    assert collect_sorted_rows(zone.quarantine().groupBy("feed_id").count()) == [
        (2, 4),
        (7, 14),
    ]


def test_repaired_file_is_ingested_exactly_once_into_path_with_glob_characters(
    spark, tmp_path
):
    zone = LandingZone(spark, f"{tmp_path}/out[1]", READINGS)
    file_name = "sensordata_environment_x.json"
    body = make_envelope(make_reading("2025-10-20", "CO", 1))
    # Deliveries of one synthetic file: truncated, complete but with the same receipt time, repaired, and resent.
    for day, payload, expected_count in [
        (1, body[:-5], 0),
        (1, body, 0),
        (2, body, 1),
        (3, body, 1),
    ]:
        zone.land(
            table(
                spark,
                "delivery_files",
                [(1, file_name, datetime(2025, 11, day), payload)],
            )
        )
        assert (zone.records().count(), zone.quarantine().count()) == (
            expected_count,
            1 - expected_count,
        )


def test_traffic_loader_counts_each_file_exactly_once(spark, awkward_dir, tmp_path):
    samples_df = read_table(spark, awkward_dir, "traffic_samples")
    first_batch_df, second_batch_df, _ = split_into_file_batches(
        samples_df, "source_file", 3
    )
    loader = TrafficLoader(spark, str(tmp_path))
    loader.load(first_batch_df)
    before = loader.hours().toArrow()
    with stop_at(f"{tmp_path}/loaded_files"):
        loader.load(second_batch_df)
    assert_same_rows(loader.hours().toArrow(), before)

    restarted_loader = TrafficLoader(spark, str(tmp_path))
    restarted_loader.load(samples_df)
    restarted_loader.load(samples_df)
    expected = run_sql(build_sql("incremental_traffic_load"), awkward_dir)
    assert_same_rows(restarted_loader.hours().toArrow(), expected)


def test_interrupted_or_repeated_merge_leaves_published_values_unchanged(
    spark, awkward_dir, tmp_path
):
    site_hours_df, readings_df, sites_df = read_tables(
        spark, awkward_dir, "site_hours", "env_readings", "sites"
    )
    published_table = PublishedHourlyTable(spark, str(tmp_path), site_hours_df)
    site_index = SiteBoxes(sites_df)
    published_table.merge(readings_df, site_index)
    merged = published_table.current().toArrow()
    with stop_at(f"{tmp_path}/site_hours"):
        published_table.merge(readings_df, site_index)
    assert_same_rows(published_table.current().toArrow(), merged)

    published_table.merge(readings_df, site_index)
    assert_same_rows(
        published_table.current().drop("action").toArrow(),
        merged.drop_columns("action"),
    )
