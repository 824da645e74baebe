"""Data quality reports for hourly sheets before they are joined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from kerbside.functions.text import first_matching_label
from kerbside.operators.checks import (
    Check,
    build_check_report,
    summarize_time_coverage,
    require_checks_passed,
    build_time_coverage_checks,
)
from kerbside.operators.columns import union_by_name
from kerbside.operators.date_order import resolve_date_order
from kerbside.operators.grid import TimeGrid, build_time_grid
from kerbside.sources.sheets import VALUE_COLUMNS, parse_sheet_headers, parse_sheet_rows
from kerbside.sources.tables import publish_table
from kerbside.workspace import materialize

SHEET_KEY = ["sheet_id"]


def parse_dated_rows(sheets: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Parse all sheet rows, adding the hour as `datetime` using each sheet's best-fitting date order.

    Sheets are repartitioned while they are still compact text to avoid shuffling the parsed rows.
    """
    rows = parse_sheet_rows(sheets.repartition(*SHEET_KEY), columns)
    return resolve_date_order(rows, SHEET_KEY, TimeGrid.own_week())


def build_column_report(sheets: DataFrame) -> DataFrame:
    """Report each sheet's missing and extra columns against the expected columns for its kind."""
    expected = coalesce(
        *[
            when(col("kind") == kind, lit(["datetime", *columns]))
            for kind, columns in VALUE_COLUMNS.items()
        ]
    )
    missing = array_except(expected, "header")
    return parse_sheet_headers(sheets.where(col("kind").isin(*VALUE_COLUMNS))).select(
        "sheet_id",
        missing.alias("missing_columns"),
        F.filter("header", lambda name: ~array_contains(expected, name)).alias(
            "extra_columns"
        ),
        (F.slice("header", 1, size(expected)) == expected).alias("in_order"),
        (size(missing) == 0).alias("passed"),
    )


def check_time_coverage(sheets: DataFrame, enforce: bool = False) -> DataFrame:
    """Check that each sheet covers a full week without gaps or duplicates, and return the report.

    With `enforce`, failed checks raise a `DataQualityError` that lists them.
    """
    summary = summarize_time_coverage(
        parse_dated_rows(sheets), SHEET_KEY, owners=parse_sheet_headers(sheets)
    )
    has_datetime = Check("has_datetime", array_contains("header", "datetime"), 1)
    report = build_check_report(
        summary,
        SHEET_KEY,
        [has_datetime, *build_time_coverage_checks(TimeGrid.own_week())],
    )
    if enforce:
        require_checks_passed(report, "the hourly sheets")
    return report


def find_hour_defects(sheets: DataFrame) -> DataFrame:
    """Find the hours in each sheet that are missing, duplicated or outside its week."""
    week = TimeGrid.own_week()
    row_count = col("row_count")
    hour_key = ["sheet_id", "week_start", "datetime"]
    actual = (
        parse_dated_rows(sheets)
        .where(isnotnull("datetime"))
        .select(*hour_key, "row_no")
    )
    expected = build_time_grid(sheets.select("sheet_id", "week_start"), week)
    counts = (
        union_by_name([actual, expected])
        .groupBy(*hour_key)
        .agg(count("row_no").alias("row_count"))
    )
    defect = first_matching_label(
        {
            "outside": ~week.contains(col("datetime")),
            "missing": row_count == 0,
            "repeated": row_count > 1,
        }
    )
    defects = counts.select("sheet_id", "datetime", defect.alias("defect"), row_count)
    return defects.where(isnotnull("defect"))


def resolve_dates(sheets: DataFrame, output_dir: str) -> DataFrame:
    """Return each row's hour for sheets whose dates all parse in the best-fitting date order.

    The remaining sheets are listed in the `rejected_sheets` table with a rejection reason.
    """
    unparsed_count = count_if(isnull("datetime")).over(Window.partitionBy(*SHEET_KEY))
    rows = materialize(
        parse_dated_rows(sheets).select(
            "sheet_id",
            "row_no",
            "datetime",
            "date_order",
            TimeGrid.own_week().contains(col("datetime")).alias("in_week"),
            unparsed_count.alias("unread_rows"),
        )
    )
    reason = first_matching_label(
        {
            "no_datetime_column": ~array_contains("header", "datetime"),
            "unread_dates": col("unread_rows") > 0,
        }
    )
    sheet_status = parse_sheet_headers(sheets).join(
        rows.where(col("row_no") == 1), SHEET_KEY, "left"
    )
    sheet_status = sheet_status.select(
        "sheet_id", reason.alias("reason"), "unread_rows"
    )
    publish_table(
        sheet_status.where(isnotnull("reason")), output_dir, "rejected_sheets"
    )
    return rows.where(col("unread_rows") == 0).drop("unread_rows")
