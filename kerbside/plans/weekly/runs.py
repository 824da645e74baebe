"""Shared helpers for the weekly jobs: per-site run status and validated CSV output.

A job processes all sites at once and aggregates each to one row with its status and `hours`, the
array that is written as its CSV file. A site with invalid input gets an error status and no file,
and never affects the rows of another site.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    date_add,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from kerbside.functions.text import first_matching_label
from kerbside.model import Period
from kerbside.operators.checks import (
    build_check_report,
    summarize_hour_arrays,
    require_columns,
    require_no_violations,
    require_checks_passed,
    build_time_coverage_checks,
)
from kerbside.operators.columns import union_by_name
from kerbside.operators.grid import TimeGrid
from kerbside.session import run_concurrently, get_shuffle_partitions
from kerbside.sources.envelopes import Field, read_envelopes
from kerbside.sources.locale_csv import write_run_files
from kerbside.sources.releases import releasing
from kerbside.workspace import materialize

STATUS_OK = "ok"

_DELIVERY_ERRORS = ["missing_file", "broken_file"]
_OUTPUTS = ("hourly", "runs", "summary")


@dataclass(frozen=True)
class WeeklyOutput:
    """Output of a weekly job: its hourly table and two reports with one row per site."""

    hourly: DataFrame
    csv_path: str
    runs: DataFrame
    summary: DataFrame


def week_partition_name(week_start: date) -> str:
    """Return the name of a week's output partition, which a rerun of that week overwrites."""
    return f"week_start={week_start}"


def week_partition_path(base_path: str, week_start: date) -> str:
    """Return the directory of a week's output partition."""
    return f"{base_path}/{week_partition_name(week_start)}"


def collect_week_partition_names(df: DataFrame) -> list[str]:
    """Collect the partition name of each distinct `week_start`. The result is small: one per calendar week."""
    return [
        week_partition_name(day)
        for (day,) in df.select("week_start").distinct().collect()
    ]


def period_file_name(
    id_column: str, kind: Column | str, period: Period | None = None
) -> Column:
    """Build a stable output file name, such as `7_traffic_hourly_2025-09-08_bis_2025-09-14.csv`.

    Without a period, the name covers the week beginning at each row's `week_start`.
    """
    week_bounds = col("week_start"), date_add("week_start", 6)
    date_range = concat_ws(
        "_bis_",
        *((lit(period.first_day), lit(period.last_day)) if period else week_bounds),
    )
    return concat(
        concat_ws("_", id_column, lit(kind), lit("hourly"), date_range), lit(".csv")
    )


def read_expected_records(
    files: DataFrame, file_names: Sequence[str], fields: Sequence[Field]
) -> DataFrame:
    """Read the records of the named files across all feeds, with a marker row for each malformed file."""
    expected_files = files.where(col("file_name").isin(list(file_names)))
    return read_envelopes(
        expected_files.withColumnRenamed("file_name", "source_file"), fields
    )


def error_location(
    file_name: Column, pos: Column | None = None, bad_text: Column | None = None
) -> Column:
    """Build a struct of an error's `file_name` and optional record `pos` and `bad_text`. Null without a file."""
    record_fields = [
        lit(pos).cast("bigint").alias("pos"),
        lit(bad_text).cast("string").alias("bad_text"),
    ]
    return when(
        file_name.isNotNull(), struct(file_name.alias("file_name"), *record_fields)
    )


def record_error_location(bad_text: Column) -> Column:
    """Build the `error_location` from a row's `source_file` and `bad_pos`; null if `bad_text` is null."""
    return when(
        bad_text.isNotNull(),
        error_location(col("source_file"), col("bad_pos"), bad_text),
    )


def with_delivery_errors(
    sites: DataFrame, files: DataFrame, file_names: Sequence[str], parsed: DataFrame
) -> DataFrame:
    """Return each site with the error location of its feed's first `missing_file` and first `broken_file`."""
    received_files = files.where(col("file_name").isin(list(file_names))).select(
        "feed_id", "file_name"
    )
    malformed_files = parsed.where("broken").select("feed_id", "source_file")
    per_feed = (
        union_by_name([received_files, malformed_files])
        .groupBy("feed_id")
        .agg(
            collect_set("file_name").alias("arrived"),
            error_location(F.min("source_file")).alias("broken_file"),
        )
    )
    missing_names = array_except(lit(list(file_names)), coalesce("arrived", array()))
    return sites.join(per_feed, "feed_id", "left").select(
        "site_id",
        error_location(array_min(missing_names)).alias("missing_file"),
        "broken_file",
    )


def repartition_by_run(df: DataFrame, *run_keys: str) -> DataFrame:
    """Repartition by run across all shuffle partitions, since each run incurs the overhead of writing a file."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *run_keys)


def aggregate_runs(
    df: DataFrame,
    aggregates: Sequence[Column],
    hour_entry: Column,
    check_columns: Sequence[str],
) -> DataFrame:
    """Aggregate to one row per site, with its `hours` array and the minimum of each check column.

    `aggregates` combine the rows of each `datetime`. `hour_entry` builds the array element from the
    results, or is null to omit that time slot.
    """
    min_exprs = [
        F.min(name).alias(name) for name in [*_DELIVERY_ERRORS, *check_columns]
    ]
    hourly = repartition_by_run(
        df.groupBy("site_id", "datetime").agg(*aggregates, *min_exprs), "site_id"
    )
    return hourly.groupBy("site_id").agg(
        sort_array(collect_list(hour_entry)).alias("hours"), *min_exprs
    )


def evaluate_run_status(
    runs: DataFrame, error_columns: Sequence[str], **run_checks: Column
) -> DataFrame:
    """Return each site's `status` (its first error, if any), the error location and its `hours`.

    Each of `error_columns` names both a status and the column holding its first error location.
    `run_checks` come last and cover failures not tied to a single file. Failed runs have null `hours`.
    """
    error_columns = [*_DELIVERY_ERRORS, *error_columns]
    status = first_matching_label(
        {name: isnotnull(name) for name in error_columns} | run_checks, STATUS_OK
    )
    with_status = runs.withColumns(
        {"status": status, "blame": coalesce(*error_columns)}
    )
    hours = when(col("status") == STATUS_OK, col("hours")).alias("hours")
    return with_status.select("site_id", "status", "blame.*", hours)


def unpivot_errors(df: DataFrame, error_columns: Sequence[str]) -> DataFrame:
    """Unpivot error location columns into one row per site, record and `reason`."""
    errors = df.unpivot(
        ["site_id", "feed_id"], list(error_columns), "reason", "blame"
    ).where(isnotnull("blame"))
    return errors.select(
        "site_id", "feed_id", "blame.file_name", "blame.pos", "reason", "blame.bad_text"
    )


def error_message_expr() -> Column:
    """Format a row of `evaluate_run_status` as a message: its status and the offending file, record and text."""
    record_label = concat(lit("record "), col("pos").cast("string"))
    return concat_ws(": ", "status", "file_name", record_label, "bad_text")


def require_successful(runs: DataFrame) -> None:
    """Raise a `DataQualityError` listing the failed runs of a report, if there are any."""
    require_no_violations(runs.where(col("status") != STATUS_OK), "failed runs")


def validate_run_hours(
    runs: DataFrame, value_columns: Sequence[str], period: Period | None
) -> DataFrame:
    """Materialize `evaluate_run_status` output and validate its columns and, given a period, its time coverage."""
    runs = materialize(runs)
    require_columns(
        runs.select(inline("hours")), ["datetime", *value_columns], "the hourly table"
    )
    if period:
        summary = summarize_hour_arrays(
            runs.where(col("status") == STATUS_OK), ["site_id"]
        )
        report = build_check_report(
            summary, ["site_id"], build_time_coverage_checks(TimeGrid.of(period))
        )
        require_checks_passed(report, "the hourly table")
    return runs


def publish(
    runs: DataFrame,
    kind: str,
    value_columns: Sequence[str],
    period: Period,
    output_dir: str,
) -> WeeklyOutput:
    """Stage the period's CSV files and two reports, then replace the existing ones under `<output_dir>/<kind>`."""
    job_dir = f"{output_dir}/{kind}"
    partition = week_partition_name(period.first_day)
    report = runs.drop("hours")
    summary = summarize_hour_arrays(
        runs.where(col("status") == STATUS_OK), ["site_id"], value_columns
    )
    with releasing(runs.sparkSession) as release:
        staging_dirs = {
            name: f"{release.draft(f'{job_dir}/{name}', [partition])}/{partition}"
            for name in _OUTPUTS
        }
        name = period_file_name("site_id", kind, period)
        run_concurrently(
            runs.sparkSession,
            lambda: write_run_files(runs, staging_dirs["hourly"], ["site_id"], name),
            lambda: report.write.parquet(staging_dirs["runs"]),
            lambda: summary.write.parquet(staging_dirs["summary"]),
        )
    hourly = runs.select("site_id", inline("hours"))
    return WeeklyOutput(hourly, f"{job_dir}/hourly/{partition}", report, summary)
