"""Union sheets, join environment and traffic sheets by study and week, and compare two weeks."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    concat_ws,
    count,
    inline,
    isnotnull,
    isnull,
    size,
    transform,
    try_divide,
    when,
)

from kerbside.functions.text import first_matching_label
from kerbside.model import (
    CARS,
    ENVIRONMENT,
    MEASURES,
    TRAFFIC,
    TRAFFIC_COLUMNS,
    JoinRules,
    Period,
)
from kerbside.operators.aggregation import collect_hours
from kerbside.operators.grid import TimeGrid, densify
from kerbside.plans.sheets.inspection import parse_dated_rows
from kerbside.plans.weekly.join import JoinJob, merge_hours, rows_of_sheets
from kerbside.plans.weekly.runs import period_file_name, collect_week_partition_names
from kerbside.session import run_concurrently
from kerbside.sources.locale_csv import write_run_files
from kerbside.sources.releases import releasing
from kerbside.sources.sheets import VALUE_COLUMNS, parse_sheet_rows
from kerbside.workspace import materialize

RUN_KEY = ["study_id", "week_start"]


def union_sheets(sheets_df: DataFrame) -> DataFrame:
    """Union all sheets into the standard schema, keeping extra cells as name=cell pairs."""
    rows_df = parse_sheet_rows(
        sheets_df.select("sheet_id", "body"), MEASURES + TRAFFIC_COLUMNS
    )
    extra_pairs = transform(
        "extra_cells", lambda extra: concat_ws("=", extra["name"], extra["cell"])
    )
    return rows_df.withColumn("extra_cells", extra_pairs)


def build_sheet_join_job(
    environment_df: DataFrame,
    traffic_df: DataFrame,
    rules: JoinRules,
    period: Period | None = None,
) -> JoinJob:
    """Build the sheet join job. A study whose sheets do not cover the period produces no rows."""
    kind = col("kind")
    sheets_df = environment_df.where(kind == ENVIRONMENT).unionByName(
        traffic_df.where(kind == TRAFFIC)
    )
    return JoinJob(rows_of_sheets(sheets_df, "study_id"), "study_id", rules, period)


def repair_and_join(sheets_df: DataFrame, output_dir: str) -> DataFrame:
    """Build 168 hourly rows for each study and week with both sheets, regardless of data quality.

    Duplicate hours are merged and missing hours filled. Rows without a timestamp in the week go
    to `<output_dir>/repaired/quarantine`, and one CSV per study and week to the sibling `hourly`.
    """
    job_dir = f"{output_dir}/repaired"
    week_grid = TimeGrid.own_week()
    sheets_df = sheets_df.where(col("kind").isin(*VALUE_COLUMNS))
    kind_counts_df = sheets_df.groupBy(*RUN_KEY).agg(
        size(collect_set("kind")).alias("kinds")
    )
    complete_runs_df = kind_counts_df.where(col("kinds") == len(VALUE_COLUMNS)).select(
        *RUN_KEY
    )

    reason = first_matching_label(
        {
            "no_datetime_column": isnull("datetime_text"),
            "unread_date": isnull("datetime"),
            "outside_week": ~week_grid.contains(col("datetime")),
        }
    )
    rows_df = parse_dated_rows(sheets_df, MEASURES + TRAFFIC_COLUMNS).drop(
        "extra_cells"
    )
    rows_df = materialize(rows_df.withColumn("reason", reason))
    rejected_df = rows_df.where(isnotnull("reason"))
    quarantine_df = rejected_df.select(
        "week_start", "sheet_id", "row_no", "reason", "datetime_text"
    )

    merged_df = merge_hours(rows_df.where(isnull("reason")), RUN_KEY)
    fill_values = {CARS: 0, "environment_rows": 0, "traffic_rows": 0}
    weekly_df = materialize(
        collect_hours(
            densify(merged_df, complete_runs_df, week_grid, fill_values), RUN_KEY
        )
    )

    partition_names = collect_week_partition_names(sheets_df)
    file_name = period_file_name("study_id", "repaired")
    with releasing(sheets_df.sparkSession) as release:
        hourly_path, quarantine_path = (
            release.draft(f"{job_dir}/{subdir}", partition_names)
            for subdir in ("hourly", "quarantine")
        )
        run_concurrently(
            sheets_df.sparkSession,
            lambda: write_run_files(
                weekly_df, hourly_path, ["week_start", "study_id"], file_name
            ),
            lambda: quarantine_df.write.parquet(
                quarantine_path, partitionBy="week_start"
            ),
        )
    return weekly_df.select(*RUN_KEY, inline("hours"))


def compare_weeks(sheets_df: DataFrame, weeks: Mapping[str, date]) -> DataFrame:
    """Compare the hour counts and means of two labelled weeks per study and column.

    Hours are weighted equally, regardless of their row counts. `ratio` is the second week's mean
    divided by the first's. Columns are omitted unless they have values in both weeks.
    """
    kind = col("kind")
    week_start = col("week_start")
    rows_df = parse_dated_rows(
        sheets_df.where(week_start.isin(*weeks.values())), MEASURES + TRAFFIC_COLUMNS
    )
    mean_exprs = {
        name: avg(when(kind == sheet_kind, col(name))).alias(name)
        for sheet_kind, col_names in VALUE_COLUMNS.items()
        for name in col_names
    }
    hourly_df = (
        rows_df.where(TimeGrid.own_week().contains(col("datetime")))
        .groupBy(*RUN_KEY, "datetime")
        .agg(*mean_exprs.values())
        .unpivot(RUN_KEY, list(mean_exprs), "column_name", "value")
    )
    values_by_week = {
        label: when(week_start == day, col("value")) for label, day in weeks.items()
    }
    stats_df = hourly_df.groupBy("study_id", "column_name").agg(
        *[
            count(value).alias(f"{label}_hours")
            for label, value in values_by_week.items()
        ],
        *[avg(value).alias(f"{label}_mean") for label, value in values_by_week.items()],
    )
    first_mean_col, second_mean_col = (f"{label}_mean" for label in weeks)
    comparable_df = stats_df.where(
        isnotnull(first_mean_col) & isnotnull(second_mean_col)
    )
    return comparable_df.withColumn(
        "ratio", try_divide(second_mean_col, first_mean_col)
    )
