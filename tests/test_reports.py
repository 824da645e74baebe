"""Tests that jobs record rejected data in their quarantine tables and reports."""

from kerbside.catalog import QUERIES
from kerbside.crosscheck import build_sql
from tests.builders import collect_sorted_rows
from tests.comparison import run_sql


def run_reference_query(query_name, data_dir):
    return run_sql(build_sql(query_name), data_dir).to_pylist()


def test_repair_join_quarantines_rows_without_timestamp_in_week(
    spark, awkward_dir, tmp_path
):
    joined_df = QUERIES["combine_sheets_repaired"](spark, awkward_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/repaired/quarantine")
    assert collect_sorted_rows(quarantine_df, "sheet_id", "row_no") == sorted(
        (row["sheet_id"], row["row_no"])
        for row in run_reference_query("dated_sheet_rows", awkward_dir)
        if not row["in_week"] and row["kind"] != "noise"
    )
    reasons = collect_sorted_rows(quarantine_df.select("reason").distinct())
    assert reasons == [("no_datetime_column",), ("outside_week",), ("unread_date",)]
    assert (
        spark.read.csv(f"{tmp_path}/repaired/hourly", sep=";", header=True).count()
        == joined_df.count()
    )


def test_every_non_empty_sheet_is_either_resolved_or_rejected(
    spark, awkward_dir, tmp_path
):
    resolved_ids = set(
        collect_sorted_rows(
            QUERIES["resolve_sheet_dates"](spark, awkward_dir, str(tmp_path)),
            "sheet_id",
        )
    )
    rejected_ids = set(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/rejected_sheets"), "sheet_id"
        )
    )
    assert resolved_ids and rejected_ids and not resolved_ids & rejected_ids
    assert resolved_ids | rejected_ids >= {
        (row["sheet_id"],)
        for row in run_reference_query("union_hourly_sheets", awkward_dir)
    }
