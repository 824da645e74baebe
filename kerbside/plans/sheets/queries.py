"""Jobs and reports for the hourly sheets in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.model import DECEMBER, SEPTEMBER, JoinRules
from kerbside.operators.date_order import get_invalid_date_examples, score_date_orders
from kerbside.operators.grid import TimeGrid
from kerbside.plans.archive.published import read_published
from kerbside.plans.sheets.combining import (
    compare_weeks,
    repair_and_join,
    build_sheet_join_job,
    union_sheets,
)
from kerbside.plans.sheets.inspection import (
    SHEET_KEY,
    build_column_report,
    parse_dated_rows,
    check_time_coverage,
    find_hour_defects,
    resolve_dates,
)
from kerbside.sources.sheets import parse_sheet_rows
from kerbside.sources.tables import read_table
from kerbside.workspace import resolve_output_dir


def union_hourly_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all sheets into one typed table, keeping unknown columns as name=cell pairs."""
    return union_sheets(_read_hourly_sheets(spark, data_dir))


def sheet_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sheet's missing and extra columns, and whether the expected columns are in order."""
    return build_column_report(_read_hourly_sheets(spark, data_dir))


def sheet_frame_checks(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Run seven checks per sheet to verify that it covers a full week without gaps or duplicates."""
    return check_time_coverage(_read_hourly_sheets(spark, data_dir), enforce)


def sheet_date_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score day-first and month-first parsing against each sheet's week, and report the better fit."""
    sheets = _read_hourly_sheets(spark, data_dir)
    return score_date_orders(
        parse_sheet_rows(sheets),
        SHEET_KEY,
        TimeGrid.own_week(),
        sheets.select(*SHEET_KEY),
    )


def resolve_sheet_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each row's hour for sheets whose dates all parse with a single date order."""
    return resolve_dates(
        _read_hourly_sheets(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def invalid_date_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's first five unparseable dates and the total number of them."""
    rows = parse_dated_rows(_read_hourly_sheets(spark, data_dir))
    return get_invalid_date_examples(
        rows.where(rows["datetime_text"].isNotNull()), SHEET_KEY
    )


def sheet_hour_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hours that make a sheet fail validation: missing, duplicated or outside its week."""
    return find_hour_defects(_read_hourly_sheets(spark, data_dir))


def sheet_join_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict join's status and all failure reasons for each study and week."""
    sheets = _read_hourly_sheets(spark, data_dir)
    runs = build_sheet_join_job(sheets, sheets, JoinRules.STRICT).run_status()
    return runs.select(
        "study_id",
        "week_start",
        "status",
        "failures",
        "environment_rows",
        "traffic_rows",
    )


def combine_sheets_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join hourly rows for studies whose two sheets contain each hour of the week exactly once."""
    sheets = _read_hourly_sheets(spark, data_dir)
    return (
        build_sheet_join_job(sheets, sheets, JoinRules.STRICT)
        .run(resolve_output_dir(spark, output_dir))
        .hourly
    )


def combine_sheets_collapsing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join hourly rows for studies whose month-first sheets cover the week after merging duplicates."""
    sheets = _read_hourly_sheets(spark, data_dir)
    target_dir = resolve_output_dir(spark, output_dir)
    return (
        build_sheet_join_job(sheets, sheets, JoinRules.COLLAPSING)
        .run(target_dir)
        .hourly
    )


def combine_sheets_repaired(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join hourly rows for every study with both sheets, merging duplicates and filling gaps."""
    return repair_and_join(
        _read_hourly_sheets(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def season_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each study's September and December means for each column."""
    weeks = {
        "september": SEPTEMBER.period.first_day,
        "december": DECEMBER.period.first_day,
    }
    return compare_weeks(_read_hourly_sheets(spark, data_dir), weeks)


def _read_hourly_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_sheets")
