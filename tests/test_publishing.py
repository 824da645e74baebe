"""Tests for atomic publishing and lossless CSV cell parsing. All files are synthetic."""

import csv
import io
import json
import math
from datetime import datetime
from random import Random

import pytest
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    struct,
    transform,
)

from kerbside.functions import cells
from kerbside.sources import named_files, releases
from kerbside.sources.folders import move, qualify_path
from kerbside.sources.locale_csv import (
    EXTENT_FILE,
    read_locale_csv,
    write_locale_csv,
    write_run_files,
)
from kerbside.sources.named_files import resolve_path, publish_file, publish_files
from kerbside.sources.releases import VERSIONS_DIR, releasing
from kerbside.sources.tables import publish_table
from tests.builders import read_published_csvs, collect_sorted_rows, table

HOURLY_SCHEMA = "site_id bigint, datetime timestamp_ntz, speed double"


def release_week(spark, output_dir, car_counts, partition="week=1"):
    """Publish one file per site containing the single value `car_counts[site_id]`."""
    cars_col = lit(car_counts)[col("site_id").cast("int")].cast("bigint").alias("cars")
    runs_df = (
        spark.range(len(car_counts))
        .toDF("site_id")
        .withColumn("hours", array(struct(cars_col)))
    )
    with releasing(spark) as release:
        write_run_files(
            runs_df,
            f"{release.draft(str(output_dir), [partition])}/{partition}",
            ["site_id"],
        )


def read_published_cars(spark, output_dir):
    return collect_sorted_rows(
        read_locale_csv(
            spark, str(output_dir), "week bigint, site_id bigint, cars bigint"
        )
    )


def test_table_survives_failed_write_and_can_be_overwritten_from_itself(
    spark, tmp_path
):
    def publish_report(df):
        return publish_table(df, str(tmp_path), "report/week=1")

    original_df = publish_report(spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publish_report(spark.range(3).select((1 / col("id")).alias("id")))
    assert collect_sorted_rows(publish_report(original_df.where("id > 0"))) == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report")) == [
        (1, 1),
        (2, 1),
    ]
    (archived_dir,) = tmp_path.glob(f"report/{VERSIONS_DIR}/*/week=1")
    assert spark.read.parquet(str(archived_dir)).count() == 3


def test_old_partition_is_kept_on_failure_and_archived_on_success(spark, tmp_path):
    release_week(spark, tmp_path, ["1", "2"])
    release_week(spark, tmp_path, ["9"], "week=2")
    before = read_published_csvs(tmp_path)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        release_week(spark, tmp_path, ["3", "4", "5", "fails"])
    assert read_published_csvs(tmp_path) == before
    assert read_published_cars(spark, tmp_path) == [(1, 0, 1), (1, 1, 2), (2, 0, 9)]

    release_week(spark, tmp_path, ["7"])
    assert read_published_cars(spark, tmp_path) == [(1, 0, 7), (2, 0, 9)]
    archived_files = sorted(tmp_path.glob(f"{VERSIONS_DIR}/*/week=1/*/*.csv"))
    assert [file.read_text() for file in archived_files] == ["cars\n1\n", "cars\n2\n"]


@pytest.mark.parametrize(("moves", "cars"), [(0, 1), (1, 1), (2, 2)])
def test_next_release_recovers_from_crash_between_renames(spark, tmp_path, moves, cars):
    def move_or_fail(*args):
        if len(completed_moves) == moves:
            raise RuntimeError("stopped by the test")
        completed_moves.append(move(*args))

    completed_moves = []
    release_week(spark, tmp_path, ["1"])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(releases, "move", move_or_fail)
        release_week(spark, tmp_path, ["2"])
    releases.Release(spark).draft(str(tmp_path), ["week=1"])
    assert read_published_cars(spark, tmp_path) == [(1, 0, cars)]


def test_publish_file_replaces_content_atomically(spark, tmp_path):
    def write_partial_then_fail(path, content):
        original_write_file(path, content[:2])
        raise OSError("disk full")

    file, original_write_file = tmp_path / "a b%20#?[1]ü.csv", named_files.write_file
    path = qualify_path(spark, str(file))
    assert collect_sorted_rows(
        publish_files(table(spark, "path string, content string", [(path, "old")]))
    ) == [(path,)]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="disk full"
    ):
        patch.setattr(named_files, "write_file", write_partial_then_fail)
        publish_file(path, b"new bytes")
    assert list(tmp_path.iterdir()) == [file] and file.read_bytes() == b"old"
    publish_file(path, b"new bytes")
    assert list(tmp_path.iterdir()) == [file] and file.read_bytes() == b"new bytes"


def test_task_path_resolution_matches_spark(spark, tmp_path):
    equivalent_paths = [str(tmp_path), f"file:{tmp_path}/", f"file://{tmp_path}/x/.."]
    assert {
        resolve_path(qualify_path(spark, path))[1] for path in equivalent_paths
    } == {str(tmp_path)}


def test_csv_export_records_write_metrics_in_extent_file(spark, tmp_path):
    rows = [
        (site_id, datetime(2025, 3, 30, site_id), [None, math.nan, 1.0][site_id % 3])
        for site_id in range(2, 9)
    ]
    for name, export_rows in {"some": rows, "none": []}.items():
        write_locale_csv(
            table(spark, HOURLY_SCHEMA, export_rows), str(tmp_path), name, ["site_id"]
        )
    assert json.loads((tmp_path / "some" / EXTENT_FILE).read_text()) == {
        "row_count": 7,
        "first_time": "2025-03-30T02:00:00",
        "last_time": "2025-03-30T08:00:00",
        "nulls": {"site_id": 0, "datetime": 0, "speed": 4},
    }
    assert json.loads((tmp_path / "none" / EXTENT_FILE).read_text())["row_count"] == 0


def test_cell_parser_round_trips_csv_writer_output(spark):
    rng, cases = Random(1), []
    for _ in range(300):
        buffer, num_columns = io.StringIO(), rng.randint(2, 4)
        values = [
            "".join(rng.choices('a;"\r\n #ü\x00', k=rng.randrange(5)))
            for _ in range(3 * num_columns)
        ]
        rows = [
            values[start : start + num_columns]
            for start in range(0, len(values), num_columns)
        ]
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, delimiter=";", quoting=quoting).writerows(rows)
        cases.append((rng.choice(["", "﻿", "\n\n"]) + buffer.getvalue(), rows))
    cases.append(('"' + 'x""\n' * 300_000 + '";', [['x"\n' * 300_000, ""]]))
    texts_df = table(
        spark, "n bigint, text string", enumerate(text for text, _ in cases)
    ).orderBy("n")
    parsed = texts_df.select(
        transform(cells.records(col("text")), cells.cell_texts)
    ).collect()
    assert [rows for (rows,) in parsed] == [rows for _, rows in cases]


def test_arbitrary_text_can_be_reconstructed_from_raw_cells(spark):
    def rebuild_record(record):
        return concat(
            array_join(cells.split_raw_cells(record), ";"),
            cells.extract_line_ending(record),
        )

    rng, text_col = Random(2), col("text")
    texts = [
        "".join(rng.choices('a;""\r\n ﻿', k=rng.randrange(14))) for _ in range(5000)
    ]
    rebuilt_col = concat_ws(
        "",
        cells.extract_preamble(text_col),
        transform(cells.records(text_col), rebuild_record),
    )
    assert (
        table(spark, "text string", zip(texts))
        .where(~rebuilt_col.eqNullSafe(text_col))
        .collect()
        == []
    )
