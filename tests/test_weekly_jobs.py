"""End-to-end CLI tests for the weekly jobs, from input files to output files."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbside.catalog import QUERIES
from kerbside.cli import main
from kerbside.model import MEASURES
from kerbside.operators.checks import DataQualityError
from kerbside.sources.locale_csv import read_locale_csv
from tests.builders import (
    LAT,
    LON,
    make_arrow_table,
    read_csv_lines,
    make_envelope,
    hourly_range,
    read_published_csvs,
    make_reading,
    collect_sorted_rows,
    sample,
)

DAY = "2025-12-06"
ONE_DAY_ARGS = ["--first-day", DAY, "--last-day", DAY, "--slices", "00-12", "12-00"]
SITE_ARGS = ["--centre", str(LAT), str(LON), "--crossing", "A", "--crossing", "B"]
COUNTER_FILE = f"sensordata_traffic_{DAY}_{DAY}.json"
WEEK_PARTITION = f"week_start={DAY}"
SITE_WEEK_PARTITION = f"{WEEK_PARTITION}/site_id=0"
HOURS = hourly_range(date(2025, 12, 6))
STANDARD_HEADER = ";".join(
    ["datetime", *MEASURES, "traffic_pkw_total", "traffic_pkw_avg_speed"]
)

pytestmark = pytest.mark.usefixtures("spark")


def at(time_of_day):
    return f"{DAY}T{time_of_day}:00Z"


@pytest.fixture
def folders(tmp_path):
    """Write one day of synthetic raw files for one site and return the input and output CLI arguments."""
    morning_json = make_envelope(
        make_reading(at("00:00"), "CO", 1.0),
        make_reading(at("00:59"), "CO", "3.0"),
        make_reading(at("00:10"), "NO2", "n/a"),
        make_reading(at("00:20"), "CO", 99, lat=50.365845),
        make_reading("junk", "CO", 99, parameter="CO_PT1H"),
        make_reading(at("02:00"), "TA", -1.5, lat=50.365245),
        make_reading(at("02:05"), "RH", "NaN"),
        make_reading(at("02:06"), "RH", 40),
    )
    afternoon_json = make_envelope(
        make_reading(at("00:30"), "CO", 8.0), make_reading(at("02:30"), "RH", 60)
    )
    counters_json = make_envelope(
        sample("2025-12-05T23:50:00Z", 100, 30),
        sample(at("00:10"), 110, 30),
        sample(at("00:15"), 5, 20, type="Truck"),
        sample(at("00:20"), 50, 99, zoneId=2),
        sample(at("00:30"), 55, 40, zoneId=2),
        sample(at("00:40"), 114),
        sample(at("01:10"), 114, 25),
        sample(at("01:20"), 900, 50, locationName="C"),
        sample(at("02:05"), 3, 20),
    )
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / f"sensordata_environment_{DAY}_00-12.json").write_text(morning_json)
    (raw_dir / f"sensordata_environment_{DAY}_12-00.json").write_text(afternoon_json)
    (raw_dir / COUNTER_FILE).write_text(counters_json)
    return ["--input", str(raw_dir), "--output", str(tmp_path)]


def run_join_job(tmp_path, preset, environment_timestamps=None):
    """Join two CSVs with extra columns and return the exit code and output lines."""
    timestamps = [f"{hour:%F %T}" for hour in hourly_range(date(2025, 12, 6), 24)]
    rows = [
        f'"calm; ""dry""";{ts};1,5;2,0'
        for ts in environment_timestamps or timestamps[::-1]
    ]
    (tmp_path / "e.csv").write_text("\n".join(["note;datetime;CO;wind m.s", *rows]))
    rows = [f"{ts};;30,5;7" for ts in timestamps]
    header = "datetime;traffic_pkw_total;traffic_pkw_avg_speed;note"
    (tmp_path / "t.csv").write_text("\n".join([header, *rows]))
    input_args = [
        "--environment",
        f"{tmp_path}/e.csv",
        "--traffic",
        f"{tmp_path}/t.csv",
    ]
    exit_code = main(
        [
            "join",
            *input_args,
            "--output",
            str(tmp_path),
            "--like",
            preset,
            "--enforce",
            *ONE_DAY_ARGS,
        ]
    )
    study_dir = tmp_path / "joined/hourly" / WEEK_PARTITION / "study_id=0"
    return exit_code, read_csv_lines(study_dir) if study_dir.exists() else None


def test_weekly_pipeline_writes_one_joined_csv(spark, folders, tmp_path):
    assert main(["week", *folders, *SITE_ARGS, *ONE_DAY_ARGS, "--enforce"]) == 0
    lines = read_csv_lines(tmp_path / "joined/hourly" / SITE_WEEK_PARTITION)
    assert lines[:4] == [
        STANDARD_HEADER,
        "2025-12-06 00:00:00;5,0;;;;;;;;;;19;33,333333",
        "2025-12-06 01:00:00;;;;;;;;;;;0;",
        "2025-12-06 02:00:00;;;;;;;;-1,5;60,0;;3;20,0",
    ]
    assert len(lines) == 25
    summary_df = spark.read.parquet(f"{tmp_path}/environment/summary")
    assert collect_sorted_rows(summary_df, "row_count", "CO_nulls", "NO2_nulls") == [
        (24, 23, 24)
    ]


def test_september_rules_reject_site_with_zero_traffic_hour(spark, folders, tmp_path):
    shutil.copy(
        tmp_path / "raw" / COUNTER_FILE,
        tmp_path / "raw" / COUNTER_FILE.replace("ffic", "ffix"),
    )
    assert (
        main(["week", *folders, *SITE_ARGS, *ONE_DAY_ARGS, "--like", "september"]) == 0
    )
    assert read_csv_lines(tmp_path / "traffic/hourly" / SITE_WEEK_PARTITION)[1:] == [
        "2025-12-06 00:00:00;19;33,333333333333336",
        "2025-12-06 02:00:00;3;20,0",
    ]
    rejected_site = spark.read.parquet(f"{tmp_path}/rejected_sites").first()
    assert (
        rejected_site.stage == "join"
        and "traffic: row_count is 2, expected 24" in rejected_site.reason
    )


def test_missing_file_fails_run_and_removes_previous_output(folders, tmp_path, capsys):
    command = [
        "environment",
        *folders,
        *SITE_ARGS,
        "--measures",
        "CO",
        "--step-minutes",
        "30",
        "--enforce",
    ]
    assert main([*command, *ONE_DAY_ARGS]) == 0
    assert read_csv_lines(tmp_path / "environment/hourly" / SITE_WEEK_PARTITION)[
        1:3
    ] == [
        "2025-12-06 00:00:00;1,0",
        "2025-12-06 00:30:00;5,5",
    ]
    assert main([*command, *ONE_DAY_ARGS, "08-16"]) == 1
    assert (
        f"missing_file, file_name=sensordata_environment_{DAY}_08-16"
        in capsys.readouterr().err
    )
    assert not read_published_csvs(tmp_path / "environment")


@pytest.mark.parametrize("like", ["september", "december"])
def test_rerun_with_all_files_corrupt_clears_stale_rows_and_statuses(
    spark, folders, tmp_path, like
):
    counters_json = make_envelope(
        sample(at("00:00"), 0),
        *[sample(str(hour), 1 + hour.hour) for hour in HOURS[:24]],
    )
    for file_name in (COUNTER_FILE, COUNTER_FILE.replace("ffic", "ffix")):
        (tmp_path / "raw" / file_name).write_text(counters_json)
    command = ["week", *folders, *SITE_ARGS, *ONE_DAY_ARGS, "--like", like, "--enforce"]
    assert main(command) == 0 and len(read_published_csvs(tmp_path)) == 3
    for file in (tmp_path / "raw").iterdir():
        file.write_text("")
    assert main(command) == 1 and not read_published_csvs(tmp_path)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/joined/runs"), "status"
    ) == [("failed",)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/traffic/runs"), "status"
    ) == [("broken_file",)]


def test_failed_run_reports_first_invalid_record(spark, folders, tmp_path):
    records = [sample(at("00:00"), 1), sample("yesterday", 2), sample("today", 3)]
    (tmp_path / "raw" / COUNTER_FILE).write_text(make_envelope(*records))
    assert main(["traffic", *folders, *SITE_ARGS, *ONE_DAY_ARGS]) == 0
    report_df = spark.read.parquet(f"{tmp_path}/traffic/runs/{WEEK_PARTITION}")
    assert collect_sorted_rows(report_df) == [
        (0, "bad_timestamp", COUNTER_FILE, 1, "yesterday")
    ]


@pytest.mark.parametrize("enforce", [[], ["--enforce"]])
def test_stored_report_includes_all_missing_files(
    spark, folders, tmp_path, capsys, enforce
):
    month_args = [
        "--first-day",
        "2025-12-01",
        "--last-day",
        "2025-12-31",
        "--slices",
        "00-12",
        "12-00",
    ]
    (tmp_path / "raw" / "sensordata_traffic_2025-12-01_2025-12-31.json").touch()
    assert main(["deliveries", *folders, *SITE_ARGS, *month_args, *enforce]) == len(
        enforce
    )
    assert f"62 faulty files in {tmp_path}/deliveries" in capsys.readouterr().out
    status_counts_df = (
        spark.read.parquet(f"{tmp_path}/deliveries").groupBy("status").count()
    )
    assert collect_sorted_rows(status_counts_df) == [
        ("broken", 1),
        ("missing", 60),
        ("ok", 2),
        ("unexpected", 1),
    ]


@pytest.mark.parametrize(
    "make", [Path.touch, Path.mkdir], ids=["zero bytes", "no files"]
)
def test_join_fails_on_empty_inputs(tmp_path, make):
    make(tmp_path / "e")
    make(tmp_path / "t")
    input_args = [f"--environment={tmp_path}/e", f"--traffic={tmp_path}/t"]
    assert main(["join", *input_args, f"--output={tmp_path}", "--enforce"]) == 1


def test_individual_jobs_match_archive_job_output(spark, folders, tmp_path):
    for job in ("environment", "traffic"):
        assert main([job, *folders, *SITE_ARGS, *ONE_DAY_ARGS]) == 0
    input_args = [
        f"--{job}={tmp_path}/{job}/hourly/{WEEK_PARTITION}"
        for job in ("environment", "traffic")
    ]
    assert (
        main(["join", "--by-site", *input_args, f"--output={tmp_path}", *ONE_DAY_ARGS])
        == 0
    )

    pq.write_table(
        make_arrow_table([(0, 0, LAT, LON)], "sites"), tmp_path / "sites.parquet"
    )
    pq.write_table(
        make_arrow_table([(0, "A")], "site_crossings"),
        tmp_path / "site_crossings.parquet",
    )
    assert main(["unpack", *folders]) == 0
    assert (
        main(
            ["archive", f"--data={tmp_path}", f"--output={tmp_path}", *ONE_DAY_ARGS[:4]]
        )
        == 0
    )

    archived_df = spark.read.parquet(f"{tmp_path}/archive/joined/{WEEK_PARTITION}")
    joined_df = read_locale_csv(
        spark,
        f"{tmp_path}/joined/hourly/{WEEK_PARTITION}",
        archived_df.schema.simpleString(),
    )
    assert (
        collect_sorted_rows(archived_df) == collect_sorted_rows(joined_df)
        and archived_df.count() == 24
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/archive/quarantine")
    assert collect_sorted_rows(quarantine_df, "kind", "pos", "ts_text") == [
        ("environment", 4, "junk")
    ]


def test_input_directory_is_reconciled_ingested_and_streamed(folders, tmp_path, capsys):
    (tmp_path / "raw" / f"sensordata_environment_{DAY}_00-12 (1).json").write_text("{")
    assert (
        main(["deliveries", *folders[:2], *SITE_ARGS, *ONE_DAY_ARGS, "--enforce"]) == 0
    )
    assert capsys.readouterr().out.count("(1).json|unexpected") == 1
    for _ in range(2):
        assert main(["land", *folders]) == 0
        assert (
            capsys.readouterr().out
            == "10 readings, 1 broken files\n9 samples, 0 broken files\n"
        )
        assert main(["watch", *folders, *SITE_ARGS, *ONE_DAY_ARGS]) == 0
        assert "|0|2025-12-0600:00:00|CO|2|5.0|" in capsys.readouterr().out.replace(
            " ", ""
        )


@pytest.mark.parametrize(
    ("job", "shown", "restated"),
    [
        ("closed", "0rowsin", 2),
        ("overdue", "6rowsin", None),
        ("verdicts", "|ok|8|0|22|", 0),
    ],
)
def test_streaming_jobs_handle_late_arriving_files(
    folders, capsys, job, shown, restated
):
    assert main(["watch", "--job", job, *folders, *SITE_ARGS, *ONE_DAY_ARGS]) == 0
    assert shown in capsys.readouterr().out.replace(" ", "")
    assert main(["compact", "--job", job, *folders[2:], *SITE_ARGS]) == 0
    assert capsys.readouterr().out.startswith("0 shelves")
    if restated is not None:
        assert main(["restate", "--job", job, *folders[2:], *SITE_ARGS]) == 0
        assert capsys.readouterr().out.startswith(f"{restated} restated rows")
        for expected_amendments in (restated, 0):
            assert main(["amend", "--job", job, *folders[2:], *SITE_ARGS]) == 0
            assert capsys.readouterr().out.startswith(
                f"{expected_amendments} new amendments"
            )


def test_strict_join_keeps_all_extra_columns(tmp_path):
    exit_code, lines = run_join_job(tmp_path, "september")
    assert exit_code == 0 and lines[0] == f"{STANDARD_HEADER};note;wind m.s;note"
    assert lines[1] == '2025-12-06 00:00:00;1,5;;;;;;;;;;;30,5;"calm; ""dry""";2,0;7'


def test_strict_join_preserves_text_bytes_and_uses_deterministic_file_name(tmp_path):
    text_values = [
        '"works\n#2 lane shut"',
        '"a\r\n\r\n\nb\r"',
        "#1 ",
        " \t",
        "\\\x00ü\x1f",
        '"""; \n"',
    ] * 4
    rows = "".join(f"{hour};{text}\r\n" for hour, text in zip(HOURS, text_values))
    (tmp_path / "e.csv").write_bytes(f'datetime;"two\nlines"\r\n{rows}'.encode())
    (tmp_path / "t.csv").write_text("\n".join(["datetime", *map(str, HOURS[:24])]))
    input_args = [
        "--environment",
        f"{tmp_path}/e.csv",
        "--traffic",
        f"{tmp_path}/t.csv",
    ]
    assert (
        main(
            [
                "join",
                *input_args,
                "--output",
                str(tmp_path),
                "--like",
                "september",
                *ONE_DAY_ARGS,
            ]
        )
        == 0
    )
    output_file = (
        tmp_path
        / "joined/hourly"
        / WEEK_PARTITION
        / f"study_id=0/0_joined_hourly_{DAY}_bis_{DAY}.csv"
    )
    rows = "".join(
        f"{hour}{';' * 13}{text}\n" for hour, text in zip(HOURS, text_values)
    )
    assert read_published_csvs(tmp_path / "joined") == {
        output_file: f'{STANDARD_HEADER};"two\nlines"\n{rows}'.encode()
    }


def test_aggregating_join_keeps_extra_numeric_columns_and_overwrites_only_target_week(
    spark, tmp_path
):
    other_week_file = tmp_path / "joined/hourly/week_start=2025-09-08/kept.csv"
    other_week_file.parent.mkdir(parents=True)
    other_week_file.write_text("kept")
    exit_code, lines = run_join_job(tmp_path, "december")
    assert exit_code == 0 and lines[0] == f"{STANDARD_HEADER};wind m.s"
    assert lines[1] == "2025-12-06 00:00:00;1,5;;;;;;;;;;0;30,5;2,0"

    exit_code, lines = run_join_job(
        tmp_path, "december", [f"{13 + n}.12.2025 0:00" for n in range(7)]
    )
    assert exit_code == 1 and lines is None and other_week_file.exists()
    report = spark.read.parquet(f"{tmp_path}/joined/runs").first()
    assert (
        report.environment_unread_dates,
        report.traffic_rows,
        report.output_rows,
    ) == (7, 24, 0)
    assert report.environment_unread_examples == [
        f"{13 + n}.12.2025 0:00" for n in range(5)
    ]


def test_each_study_file_has_only_its_own_extra_columns(spark, tmp_path):
    def join_studies(num_studies):
        sheets = []
        for study_id in range(num_studies):
            for kind, extra_column in {
                "environment": f"x{study_id}",
                "traffic": "CO",
            }.items():
                csv_text = "\n".join(
                    [
                        f"{extra_column};datetime",
                        *[f"{study_id},5;{hour}" for hour in HOURS],
                    ]
                )
                sheets.append((len(sheets), study_id, HOURS[0].date(), kind, csv_text))
        pq.write_table(
            make_arrow_table(sheets, "hourly_sheets"),
            tmp_path / "hourly_sheets.parquet",
        )
        QUERIES["combine_sheets_strict"](spark, str(tmp_path), str(tmp_path))
        return {
            file.parent.name: file.read_text().splitlines()
            for file in read_published_csvs(tmp_path)
        }

    assert join_studies(300) == {
        f"study_id={n}": [
            f"{STANDARD_HEADER};x{n};CO",
            *[f"{hour}{';' * 13}{n},5;{n},5" for hour in HOURS],
        ]
        for n in range(300)
    }
    assert list(join_studies(1)) == ["study_id=0"]


@pytest.mark.parametrize(
    ("name", "message"),
    [
        ("delivery_reconciliation", r"(?s)missing files.*file_name=sensordata_"),
        ("sheet_frame_checks", r"(?s)failed checks.*check_name=row_count"),
    ],
)
def test_enforced_reports_raise_data_quality_error(spark, awkward_dir, name, message):
    with pytest.raises(DataQualityError, match=message):
        QUERIES[name](spark, awkward_dir, enforce=True)


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert (
        main(
            [
                "query",
                "peak_traffic_hours",
                "--data",
                awkward_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert (
        "site_mean_no2" in spark.read.parquet(f"{tmp_path}/peak_traffic_hours").columns
    )
