"""Completeness checks, upserts and CSV export for the published hourly table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, size, when

from kerbside.functions.numbers import finite_or_null
from kerbside.functions.times import floor_time
from kerbside.model import CARS, MEASURES, SPEED, TRAFFIC_COLUMNS, WEEK
from kerbside.operators.aggregation import pivot_wide, compute_site_file_means
from kerbside.operators.checks import (
    summarize_time_coverage,
    failed_checks_expr,
    null_count_aggs,
    require_unique_key,
    build_time_coverage_checks,
)
from kerbside.operators.cleaning import get_valid_readings_with_nan
from kerbside.operators.grid import TimeGrid
from kerbside.operators.sites import SiteBoxes
from kerbside.sources.locale_csv import read_locale_csv, write_locale_csv
from kerbside.sources.stored import KeyedTable
from kerbside.sources.tables import PUBLISHED_COLUMNS, SCHEMAS, read_table
from kerbside.workspace import materialize

KEY = ["site_id", "hour_start"]


def normalize_measure_columns(site_hours: DataFrame) -> DataFrame:
    """Rename published columns to their measure names and replace non-finite values with null."""
    measure_cols = [
        finite_or_null(col(column)).alias(name)
        for name, column in PUBLISHED_COLUMNS.items()
    ]
    return site_hours.select(
        *KEY, *measure_cols, CARS, finite_or_null(col(SPEED)).alias(SPEED)
    )


def read_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published table from `data_dir` and apply `normalize_measure_columns`."""
    return normalize_measure_columns(read_table(spark, data_dir, "site_hours"))


def export_csv(site_hours: DataFrame, output_dir: str) -> DataFrame:
    """Write the published table as CSV to the `hourly_export` directory and read it back."""
    export_df = normalize_measure_columns(site_hours).withColumnRenamed(
        "hour_start", "datetime"
    )
    path = write_locale_csv(export_df, output_dir, "hourly_export", ["site_id"])
    return read_locale_csv(
        site_hours.sparkSession, path, export_df.schema.simpleString()
    )


def build_week_report(hourly_df: DataFrame) -> DataFrame:
    """Report time coverage, a `complete` flag and per-column null counts for each site and week.

    Weeks start on Monday. `hourly_df` is the output of `normalize_measure_columns`.
    """
    with_week_df = hourly_df.withColumn(
        "week_start", floor_time(col("hour_start"), WEEK).cast("date")
    )
    null_counts = null_count_aggs(MEASURES + TRAFFIC_COLUMNS)
    coverage_df = summarize_time_coverage(
        with_week_df, ["site_id", "week_start"], also=null_counts, time="hour_start"
    )
    is_complete = (
        size(failed_checks_expr(build_time_coverage_checks(TimeGrid.own_week()))) == 0
    )
    return coverage_df.withColumn("complete", is_complete).drop("timed_rows", "hours")


class PublishedHourlyTable:
    """A separately stored copy of the hourly table, initialized from `site_hours`.

    Each merge writes only the affected rows and commits atomically, so an interrupted merge
    cannot lose published rows.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, site_hours: DataFrame
    ) -> None:
        schema = f"{SCHEMAS['site_hours']}, action string, merge_no bigint"
        self._table = KeyedTable(
            spark, f"{output_dir}/site_hours", schema, KEY, time="hour_start"
        )
        if self._table.next_batch() == 0:
            cleaned_cols = {
                name: finite_or_null(col(name))
                for name in (*PUBLISHED_COLUMNS.values(), SPEED)
            }
            self._store(
                site_hours.withColumns(cleaned_cols).withColumn("action", lit("kept"))
            )

    def merge(self, records: DataFrame, site_index: SiteBoxes) -> None:
        """Upsert the hourly means of environment records. Rerunning leaves the measures unchanged.

        New non-null values overwrite the published ones; the row's other values are preserved.
        """
        file_means_df = compute_site_file_means(
            get_valid_readings_with_nan(records), site_index
        )
        updates_df = pivot_wide(
            file_means_df.where(isnotnull("file_mean")), ["site_id"]
        )
        updates_df = materialize(updates_df.withColumnRenamed("datetime", "hour_start"))
        merged_cols = {
            column: coalesce(finite_or_null(col(name)), column)
            for name, column in PUBLISHED_COLUMNS.items()
        }
        action = when(isnull("action"), "inserted").otherwise("updated")
        joined_df = updates_df.join(
            self._table.read(only=updates_df.select(*KEY)), KEY, "left"
        )
        self._store(
            materialize(
                joined_df.withColumns(merged_cols | {"action": action}).drop(*MEASURES)
            )
        )

    def current(self) -> DataFrame:
        """Return the current snapshot, with `action` showing how the latest merge affected each row."""
        in_latest_merge = col("merge_no") == self._table.next_batch() - 1
        action = when(in_latest_merge, col("action")).otherwise("kept")
        return self._table.read().withColumn("action", action).drop("merge_no")

    def _store(self, df: DataFrame) -> None:
        require_unique_key(df, KEY, "the hourly table")
        merge_no = self._table.next_batch()
        self._table.upsert(df.withColumn("merge_no", lit(merge_no)), merge_no)
