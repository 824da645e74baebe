"""Tests for readers, writers and stored tables, using synthetic files."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, isnull, raise_error, struct
from kerbside.sources import stored as stored_module
from kerbside.sources.envelopes import (
    TRAFFIC_FIELDS,
    read_delivery_folder,
    read_envelopes,
)
from kerbside.sources.folders import numbers_in
from kerbside.sources.locale_csv import (
    CsvDialect,
    read_locale_csv,
    write_locale_csv,
    write_run_files,
)
from kerbside.sources.sheets import read_sheet_files, parse_sheet_rows
from kerbside.sources.stored import BatchTable, KeyedTable, build_day_pruning_filter
from tests.builders import (
    read_csv_lines,
    make_envelope,
    collect_sorted_rows,
    sample,
    table,
)

HOURLY_SCHEMA = "site_id bigint, datetime timestamp_ntz, cars bigint, speed double"


def test_delivery_folder_records_preserve_array_order(spark, tmp_path):
    (tmp_path / "feed_007").mkdir()
    body = make_envelope(sample("t", 12.0), sample("t", "12"), sample("t", 12))
    (tmp_path / "feed_007" / "a+b (1).json").write_text(
        body.replace('"A"', '"Straße"'), "utf-8"
    )
    (tmp_path / "cut.json").write_text(body[:-5])
    (tmp_path / "zero bytes.json").touch()
    records_df = read_envelopes(
        read_delivery_folder(spark, str(tmp_path)), TRAFFIC_FIELDS
    )
    assert collect_sorted_rows(
        records_df,
        "feed_id",
        "file_name",
        "broken",
        "pos",
        "location_name",
        "counter_json",
    ) == [
        (0, "cut.json", True, None, None, None),
        (0, "zero bytes.json", True, None, None, None),
        (7, "a+b (1).json", False, 0, "Straße", "12.0"),
        (7, "a+b (1).json", False, 1, "Straße", '"12"'),
        (7, "a+b (1).json", False, 2, "Straße", "12"),
    ]


def test_trailing_text_after_envelope_marks_file_as_broken(spark):
    body = make_envelope(sample("t", 1))
    suffixes = [
        "",
        '],"x":[1',
        '],"roots":[' + body,
        "]}",
        ',{"seal":"0"}]}',
        "," + body,
        body,
    ]
    files_df = table(
        spark,
        "feed_id bigint, body string",
        enumerate(body + suffix for suffix in suffixes),
    )
    assert collect_sorted_rows(
        read_envelopes(files_df, TRAFFIC_FIELDS).where("NOT broken"), "feed_id"
    ) == [(0,)]


def test_csv_is_sorted_and_round_trips_in_spreadsheet_dialect(spark, tmp_path):
    first_hour = datetime(2025, 3, 30, 1)
    second_hour = datetime(2025, 3, 30, 2)
    hourly_df = table(
        spark,
        HOURLY_SCHEMA,
        [(1, second_hour, 0, math.nan), (1, first_hour, 1234, 33.333333)],
    )
    write_locale_csv(
        table(spark, HOURLY_SCHEMA, [(9, first_hour)]),
        str(tmp_path),
        "out",
        ["site_id"],
    )
    path = write_locale_csv(hourly_df, str(tmp_path), "out", ["site_id"])
    assert read_csv_lines(path) == [
        "site_id;datetime;cars;speed",
        "1;2025-03-30 01:00:00;1234;33,333333",
        "1;2025-03-30 02:00:00;0;",
    ]
    expected = [(1, first_hour, 1234, 33.333333), (1, second_hour, 0, None)]
    assert collect_sorted_rows(read_locale_csv(spark, path, HOURLY_SCHEMA)) == expected


def test_csv_supports_single_file_output_in_custom_dialect(spark, tmp_path):
    rows = [(site_id, datetime(2025, 3, 30), 2, 0.5) for site_id in range(9)]
    dialect = CsvDialect(",", ".")
    path = write_locale_csv(
        table(spark, HOURLY_SCHEMA, rows),
        str(tmp_path),
        "out",
        ["site_id"],
        dialect,
        True,
    )
    (csv_file,) = (tmp_path / "out").glob("*.csv")
    assert csv_file.read_text().splitlines()[:2] == [
        "site_id,datetime,cars,speed",
        "0,2025-03-30 00:00:00,2,0.5",
    ]
    assert (
        collect_sorted_rows(read_locale_csv(spark, path, HOURLY_SCHEMA, dialect))
        == rows
    )


def test_csv_read_fails_when_header_does_not_match_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("speed;cars\n1,5;2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_locale_csv(spark, str(tmp_path), "cars bigint, speed double").collect()


def test_sheet_reader_handles_byte_order_mark(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "datetime;note;CO\r\n\r\nnoon;ok;1,5\r\nlater\r\n", "utf-8-sig"
    )
    parsed_df = parse_sheet_rows(
        read_sheet_files(spark, str(tmp_path), "environment", date(2025, 9, 8)), ["CO"]
    )
    assert collect_sorted_rows(
        parsed_df, "row_no", "datetime_text", "CO", "extra_cells"
    ) == [
        (1, "noon", 1.5, [("note", "ok")]),
        (2, "later", None, [("note", "")]),
    ]


def test_batch_table_reads_only_latest_attempt_of_committed_batches(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), "id bigint")
    assert batch_table.read().collect() == [] and batch_table.next_batch() == 0
    batch_table.write(spark.range(1), 0)
    batch_table.write(spark.range(10, 12), 0)
    with pytest.raises(Exception, match="lost"):
        batch_table.write(spark.range(1).select(raise_error("lost").alias("id")), 1)
    assert (
        collect_sorted_rows(batch_table.read()) == [(10,), (11,)]
        and batch_table.next_batch() == 1
    )


def test_batch_table_finds_latest_batch_without_listing_all_batches(
    spark, tmp_path, monkeypatch
):
    batch_table = BatchTable(spark, f"{tmp_path}/out[1]", "id bigint")
    for batch_id in (5, 250, 12_345):
        batch_table.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert (
        collect_sorted_rows(batch_table.read(since=6)) == [(250,), (12_345,)]
        and batch_table.next_batch(before=250) == 6
    )

    def spy_list_entry_numbers(session, folder, prefix):
        listed_folders.extend([folder] * folder.startswith(batch_table.folder))
        return numbers_in(session, folder, prefix)

    listed_folders = []
    monkeypatch.setattr(stored_module, "numbers_in", spy_list_entry_numbers)
    assert batch_table.next_batch() == 12_346 and len(listed_folders) == 4


def test_day_pruning_filter_keeps_all_sparse_days_and_skips_large_gaps(spark):
    days = [*range(0, 600, 2), 5000]
    filtered_df = spark.range(6000).where(
        build_day_pruning_filter(table(spark, "id bigint", zip(days)))
    )
    assert set(days) <= {day for (day,) in filtered_df.collect()} <= {*range(600), 5000}


def test_keyed_table_full_read_shuffles_only_changes(spark, tmp_path, capsys):
    keyed_table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    keyed_table.upsert(spark.range(100), 0)
    keyed_table.upsert(spark.range(99, 101), 1)
    assert keyed_table.read().count() == 101
    keyed_table.read().explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    schema = "key bigint, value bigint"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    changes_by_batch = {
        0: {1: 1, 2: 2},
        1: {2: None, 3: 3},
        2: {3: 30},
        5: {2: 20},
        6: {},
        7: {1: None},
    }
    expected = {}
    for batch_id, changes in changes_by_batch.items():
        keyed_table.upsert(
            table(spark, schema, changes.items()), batch_id, delete_if=isnull("value")
        )
        assert dict(collect_sorted_rows(keyed_table.read(before=batch_id))) == expected
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
    assert dict(collect_sorted_rows(keyed_table.read())) == expected == {2: 20, 3: 30}
    assert {path.split("batch=")[1][0] for path in keyed_table.read().inputFiles()} == {
        "6",
        "7",
    }


def test_csv_output_is_readable_after_in_place_edit(spark, tmp_path):
    hourly_df = table(spark, HOURLY_SCHEMA, [(7, datetime(2025, 12, 6), 12, 30.5)])
    runs_df = hourly_df.select(
        "site_id", array(struct("datetime", "cars", "speed")).alias("hours")
    )
    write_locale_csv(hourly_df, str(tmp_path), "table", ["site_id"])
    write_run_files(runs_df, f"{tmp_path}/runs", ["site_id"])
    for csv_file in tmp_path.rglob("*.csv"):
        csv_file.write_text(csv_file.read_text().replace("30,5", "41,5"))
    for output_name in ("table", "runs"):
        edited_df = read_locale_csv(spark, f"{tmp_path}/{output_name}", HOURLY_SCHEMA)
        assert collect_sorted_rows(edited_df, "site_id", "cars", "speed") == [
            (7, 12, 41.5)
        ]
