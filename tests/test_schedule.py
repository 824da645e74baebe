"""Tests for scheduled runs as files arrive and for manifest-based file discovery. All data is synthetic."""

import os
from functools import partial

import pytest

from kerbside.cli import main
from kerbside.model import Campaign, Period
from kerbside.plans.weekly.schedule import ScheduledWeek, catch_up
from kerbside.sources.manifest import build_delivery_manifest, find_in_folder
from tests.builders import (
    LAT,
    LON,
    make_envelope,
    read_published_csvs,
    make_reading,
    collect_sorted_rows,
    sample,
    table,
)
from tests.examples import MONDAY, at
from tests.stopping import stop_at

ONE_DAY = Campaign(Period(MONDAY, MONDAY), ("00-12", "12-00"))
MORNING, EVENING, COUNTERS = ONE_DAY.files
READINGS_PAYLOAD = make_envelope(make_reading(str(at(0)), "CO", 1.5))
SAMPLES_PAYLOAD = make_envelope(sample(str(at(0)), 10), sample(str(at(1)), 14, 30))

# The start of `MONDAY` in the time zone of the test session.
MIDNIGHT_EPOCH_SECONDS = 1_760_911_200


@pytest.fixture
def places(spark):
    sites_df = table(spark, "sites", [(1, 7, LAT, LON), (2, 8, LAT, LON)])
    return sites_df, table(spark, "site_crossings", [(1, "A"), (2, "A")])


def deliver_file(directory, file_name, body, arrival_hour=0):
    directory.mkdir(parents=True, exist_ok=True)
    (directory / file_name).write_text(body)
    os.utime(directory / file_name, (MIDNIGHT_EPOCH_SECONDS + 3600 * arrival_hour,) * 2)


def published_name(site_id, kind):
    return f"{site_id}_{kind}_hourly_2025-10-20_bis_2025-10-20.csv"


def count_files_listed_by_driver(spark):
    return (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED().getCount()
    )


def test_manifest_lookup_finds_files_without_directory_listing(spark, tmp_path):
    deliver_file(tmp_path / "feed_007", MORNING, READINGS_PAYLOAD, 13)
    deliver_file(tmp_path / "feed_007", COUNTERS, "", 30)
    deliver_file(tmp_path / "feed_9", MORNING, "of a feed without sites")
    deliver_file(tmp_path, EVENING, "Straße", 25)
    (tmp_path / "feed_007" / EVENING).mkdir()
    for i in range(20_000):
        (tmp_path / "feed_007" / f"other_{i}.json").write_text("{}")
    sites_df = table(spark, "sites", [(1, 7), (2, 0), (3, 8)])
    listed_before = count_files_listed_by_driver(spark)
    files_df = find_in_folder(
        str(tmp_path), build_delivery_manifest(sites_df, [ONE_DAY])
    )
    assert collect_sorted_rows(files_df) == [
        (0, EVENING, at(25), "Straße"),
        (7, MORNING, at(13), READINGS_PAYLOAD),
        (7, COUNTERS, at(30), ""),
    ]
    # Allow for the few files listed by concurrent queries from other tests.
    assert (
        count_files_listed_by_driver(spark) - listed_before < 10_000
        and files_df.inputFiles() == []
    )
    assert (
        "EvalPython"
        not in files_df.drop("body")._jdf.queryExecution().executedPlan().toString()
    )


def test_each_job_runs_once_after_its_input_files_arrive(places, tmp_path):
    def run_catch_up():
        requested_files.clear()
        return collect_sorted_rows(
            week.catch_up(find_files), "site_id", "kind", "status", "reason", "ready_at"
        )

    def find_files(manifest_df):
        requested_files.update(collect_sorted_rows(manifest_df, "feed_id", "file_name"))
        return find_in_folder(str(raw_dir), manifest_df)

    def get_output_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in output_dir.rglob("*")
            if file.is_file()
        }

    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "out"
    requested_files = set()
    week = ScheduledWeek(*places, ONE_DAY, str(output_dir))
    deliver_file(raw_dir / "feed_7", MORNING, READINGS_PAYLOAD, 13)
    deliver_file(raw_dir / "feed_7", COUNTERS, SAMPLES_PAYLOAD, 26)
    deliver_file(raw_dir / "feed_8", COUNTERS, SAMPLES_PAYLOAD[:-1], 27)
    assert run_catch_up() == [
        (1, "traffic", "ok", None, at(26)),
        (2, "traffic", "broken_file", f"broken_file: {COUNTERS}", at(27)),
    ]

    first_mtimes = get_output_mtimes()
    deliver_file(raw_dir / "feed_7", EVENING, make_envelope(), 40)
    assert run_catch_up() == [
        (1, "environment", "ok", None, at(40)),
        (1, "joined", "ok", None, at(40)),
    ]
    assert first_mtimes.items() < get_output_mtimes().items() and COUNTERS not in {
        name for _, name in requested_files
    }

    second_mtimes = get_output_mtimes()
    assert (
        run_catch_up() == []
        and get_output_mtimes() == second_mtimes
        and requested_files == {(8, MORNING), (8, EVENING)}
    )
    assert collect_sorted_rows(
        week.published(), "file_name", "data_rows", "empty_cells", "last_hour", "cars"
    ) == [
        (published_name(1, "environment"), 24, 239, at(23), None),
        (published_name(1, "joined"), 24, 262, at(23), 4),
        (published_name(1, "traffic"), 24, 23, at(23), 4),
    ]
    joined_lines = (
        (output_dir / "published/2025-10-20" / published_name(1, "joined"))
        .read_text()
        .splitlines()
    )
    assert joined_lines[1:3] == [
        "2025-10-20 00:00:00;1,5;;;;;;;;;;0;",
        "2025-10-20 01:00:00;;;;;;;;;;;4;30,0",
    ]


def test_failed_job_is_retried_only_on_request_and_with_newer_file(places, tmp_path):
    def run_catch_up(retry_failed=True):
        week = ScheduledWeek(
            *places, ONE_DAY, f"{tmp_path}/out", retry_failed=retry_failed
        )
        return collect_sorted_rows(
            week.catch_up(partial(find_in_folder, str(tmp_path))),
            "kind",
            "status",
            "ready_at",
        )

    for name, body in {
        MORNING: READINGS_PAYLOAD,
        EVENING: READINGS_PAYLOAD,
        COUNTERS: SAMPLES_PAYLOAD[:-1],
    }.items():
        deliver_file(tmp_path / "feed_7", name, body, 25)
    assert run_catch_up() == [
        ("environment", "ok", at(25)),
        ("traffic", "broken_file", at(25)),
    ]
    assert run_catch_up() == []
    deliver_file(tmp_path / "feed_7", COUNTERS, "", 26)
    assert run_catch_up() == [("traffic", "broken_file", at(26))]

    before = read_published_csvs(tmp_path)
    deliver_file(tmp_path / "feed_7", COUNTERS, SAMPLES_PAYLOAD, 27)
    deliver_file(tmp_path / "feed_7", MORNING, make_envelope(), 28)
    assert run_catch_up(retry_failed=False) == []
    assert run_catch_up() == [("joined", "ok", at(27)), ("traffic", "ok", at(27))]
    assert (
        run_catch_up() == [] and before.items() < read_published_csvs(tmp_path).items()
    )


def test_catch_up_resumes_interrupted_run(places, tmp_path):
    for name, body in {
        MORNING: READINGS_PAYLOAD,
        EVENING: READINGS_PAYLOAD,
        COUNTERS: SAMPLES_PAYLOAD,
    }.items():
        deliver_file(tmp_path / "feed_7", name, body)
    run_catch_up = partial(catch_up, str(tmp_path), str(tmp_path), *places, [ONE_DAY])
    for batch_id, expected_file_count in [(0, 2), (1, 3)]:
        with stop_at(f"{tmp_path}/finished_jobs/2025-10-20", from_batch=batch_id):
            run_catch_up()
        assert len(read_published_csvs(tmp_path)) == expected_file_count
    before = read_published_csvs(tmp_path)
    assert (
        collect_sorted_rows(run_catch_up(), "kind") == [("joined",)]
        and read_published_csvs(tmp_path) == before
    )
    assert ScheduledWeek(*places, ONE_DAY, str(tmp_path)).jobs().count() == 3


def test_cli_publishes_header_only_csv_for_empty_delivery_in_later_period(
    spark, tmp_path
):
    deliver_file(
        tmp_path, "sensordata_traffix_2025-10-20_2025-10-20.json", make_envelope()
    )
    location_args = [
        "--input",
        str(tmp_path),
        "--output",
        str(tmp_path),
        "--centre",
        "0",
        "0",
    ]
    period_args = [
        "--like",
        "september",
        "--first-day",
        "2025-10-19",
        "--last-day",
        "2025-10-19",
        "--weeks",
        "2",
    ]
    assert main(["catch-up", *location_args, *period_args, "--enforce"]) == 0
    output_file = tmp_path / "published/2025-10-20" / published_name(0, "traffic")
    assert read_published_csvs(tmp_path) == {
        output_file: b"datetime;traffic_pkw_total;traffic_pkw_avg_speed\n"
    }
