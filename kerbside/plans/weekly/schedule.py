"""Run the weekly jobs on a schedule, once per site, as soon as their input files have arrived.

A per-week ledger records finished jobs, both successful and failed. A run looks only for the files of
pending jobs, publishes those that are due, and appends to the ledger last. An interrupted run is
therefore recovered by the next one, and a run that finds no new input writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_position,
    bool_or,
    col,
    collect_set,
    concat,
    count_if,
    every,
    explode,
    flatten,
    get,
    isnull,
    lit,
    size,
    transform,
    when,
)

from kerbside.functions.cells import cell_texts, records
from kerbside.functions.times import parse_time
from kerbside.model import (
    BOX_HALF_WIDTH,
    CAMPAIGNS,
    CAR_VEHICLE_TYPE,
    CARS,
    ENVIRONMENT,
    MEASURES,
    TRAFFIC,
    Campaign,
)
from kerbside.operators.columns import (
    with_columns_computed_once,
    cross_join_values,
    union_by_name,
)
from kerbside.plans.weekly.environment import EnvironmentJob
from kerbside.plans.weekly.join import JOINED, JoinJob, rows_of_sheets
from kerbside.plans.weekly.runs import STATUS_OK, error_message_expr, period_file_name
from kerbside.plans.weekly.traffic import TrafficJob
from kerbside.session import run_concurrently, get_shuffle_partitions
from kerbside.sources.folders import qualify_path
from kerbside.sources.locale_csv import format_run_csv
from kerbside.sources.manifest import find_in_folder
from kerbside.sources.named_files import publish_files, with_content
from kerbside.sources.stored import BatchTable
from kerbside.workspace import materialize

# Returns the delivered files listed in a manifest; see `find_in_folder` and `find_in_table`.
FileFinder = Callable[[DataFrame], DataFrame]

_LEDGER_SCHEMA = "site_id bigint, kind string, status string, reason string, file_name string, ready_at timestamp_ntz"


@dataclass
class ScheduledWeek:
    """Schedules a campaign's three jobs for all sites, writing to `<output_dir>/published/<first day>`.

    With `retry_failed`, a run also checks the input files of failed environment and traffic jobs, and
    retries a job if one of its files was received after all the inputs of its failed attempts.
    """

    sites: DataFrame
    site_crossings: DataFrame
    campaign: Campaign
    output_dir: str
    half_width: float = BOX_HALF_WIDTH
    measures: Sequence[str] = MEASURES
    vehicle_type: str = CAR_VEHICLE_TYPE
    retry_failed: bool = False

    def catch_up(self, finder: FileFinder) -> DataFrame:
        """Run the jobs that are due and return their rows from `jobs`.

        The environment and traffic jobs are due when all their files have arrived, even if malformed.
        The join is due when both have succeeded. A successful job is never rerun.
        """
        first_batch = self._ledger.next_batch()
        due_jobs = self._due(finder)
        if kinds := [kind for (kind,) in due_jobs.select("kind").distinct().collect()]:
            actions = [
                partial(self._run, kind, due_jobs.where(col("kind") == kind), finder)
                for kind in kinds
            ]
            self._ledger.write(
                union_by_name(run_concurrently(due_jobs.sparkSession, *actions)),
                first_batch,
            )
        joinable = self._joinable()
        if not joinable.isEmpty():
            self._ledger.write(self._join(joinable), self._ledger.next_batch())
        return self.jobs(first_batch)

    def jobs(self, since_batch: int = 0) -> DataFrame:
        """Return one row per job attempt, with `status`, `ready_at`, and `file_name` or the failure `reason`."""
        week_start = lit(self.campaign.period.first_day).alias("week_start")
        return self._ledger.read(since_batch).select(
            "site_id", week_start, *self._ledger.columns[1:]
        )

    def published(self) -> DataFrame:
        """Summarize each published file's current content: rows, empty cells, first and last hour, total cars."""
        files = self._opened(self.jobs().where(col("status") == STATUS_OK))
        rows = transform(F.slice("lines", 2, size("lines")), cell_texts)
        files = with_columns_computed_once(
            files, header=cell_texts(get("lines", 0)), rows=rows
        )

        def parse_column(name: str, parse: Callable[[Column], Column]) -> Column:
            index = array_position("header", name).cast("int") - 1
            return array_compact(
                transform(transform("rows", lambda row: get(row, index)), parse)
            )

        cars = parse_column(CARS, lambda cell: cell.try_cast("bigint"))
        files = with_columns_computed_once(
            files, hours=parse_column("datetime", parse_time), cars=cars
        )
        total_cars = aggregate("cars", lit(0).cast("bigint"), lambda acc, x: acc + x)
        return files.select(
            *("site_id", "week_start", "kind", "file_name", "ready_at"),
            size("rows").cast("bigint").alias("data_rows"),
            size(F.filter(flatten("rows"), lambda cell: cell == ""))
            .cast("bigint")
            .alias("empty_cells"),
            array_min("hours").alias("first_hour"),
            array_max("hours").alias("last_hour"),
            when(size("cars") > 0, total_cars).alias("cars"),
        )

    @cached_property
    def _ledger(self) -> BatchTable:
        folder = f"{self.output_dir}/finished_jobs/{self.campaign.period.first_day}"
        return BatchTable(self.sites.sparkSession, folder, _LEDGER_SCHEMA)

    def _path(self) -> Column:
        folder = f"{self.output_dir}/published/{self.campaign.period.first_day}"
        return concat(
            lit(f"{qualify_path(self.sites.sparkSession, folder)}/"), "file_name"
        )

    def _expected_names(self) -> Column:
        names = when(col("kind") == ENVIRONMENT, lit(self.campaign.environment_files))
        return names.otherwise(lit([self.campaign.traffic_file]))

    def _find_files(self, jobs: DataFrame, finder: FileFinder) -> DataFrame:
        feeds = jobs.select("feed_id", "kind").distinct()
        files = finder(
            feeds.select("feed_id", explode(self._expected_names()).alias("file_name"))
        )
        return files.where(col("file_name").isin(self.campaign.files))

    def _due(self, finder: FileFinder) -> DataFrame:
        """Return the site, `kind` and `ready_at` of each pending job whose input files have all arrived."""
        jobs = cross_join_values(self.sites, "kind", [ENVIRONMENT, TRAFFIC])
        attempts = self._ledger.read().groupBy("site_id", "kind")
        is_final = bool_or((col("status") == STATUS_OK) | lit(not self.retry_failed))
        attempt_summary = attempts.agg(
            F.max("ready_at").alias("tried_at"), is_final.alias("is_final")
        )
        pending_jobs = jobs.join(attempt_summary, ["site_id", "kind"], "left").where(
            "is_final IS NOT TRUE"
        )
        kind = when(col("file_name") == self.campaign.traffic_file, TRAFFIC).otherwise(
            ENVIRONMENT
        )
        files_by_feed = self._find_files(pending_jobs, finder).groupBy(
            "feed_id", kind.alias("kind")
        )
        feeds = files_by_feed.agg(
            collect_set("file_name").alias("names"),
            F.max("received_at").alias("ready_at"),
        )
        complete_feeds = feeds.where(
            size("names") == size(self._expected_names())
        ).drop("names")
        has_new_files = isnull("tried_at") | (col("ready_at") > col("tried_at"))
        return materialize(
            pending_jobs.join(complete_feeds, ["feed_id", "kind"]).where(has_new_files)
        )

    def _run(self, kind: str, due_jobs: DataFrame, finder: FileFinder) -> DataFrame:
        files = self._find_files(due_jobs, finder)
        sites = due_jobs.select(self.sites.columns)
        if kind == ENVIRONMENT:
            job = EnvironmentJob(
                files, sites, self.campaign, self.half_width, self.measures
            )
        else:
            job = TrafficJob(
                files, sites, self.site_crossings, self.campaign, self.vehicle_type
            )
        return self._publish(
            kind,
            job.checked_runs().withColumn("reason", error_message_expr()),
            due_jobs,
        )

    def _joinable(self) -> DataFrame:
        """Return the sites with two successful jobs and no join attempt, with their latest `ready_at`."""
        is_due = (count_if(col("status") == STATUS_OK) == 2) & every(
            col("kind") != JOINED
        )
        attempts = self._ledger.read().groupBy("site_id")
        return attempts.agg(
            F.max("ready_at").alias("ready_at"), is_due.alias("is_due")
        ).where("is_due")

    def _join(self, due_jobs: DataFrame) -> DataFrame:
        """Run the join job on the published files, which may come from different runs."""
        period = self.campaign.period
        inputs = cross_join_values(
            due_jobs.select("site_id"), "kind", [ENVIRONMENT, TRAFFIC]
        )
        inputs = inputs.withColumn(
            "file_name", period_file_name("site_id", col("kind"), period)
        )
        key_columns = {"sheet_id": col("site_id"), "week_start": lit(period.first_day)}
        sheets = (
            self._opened(inputs)
            .select("site_id", "kind", "lines")
            .withColumns(key_columns)
        )
        rows = rows_of_sheets(sheets, "site_id")
        runs = JoinJob(
            rows, "site_id", self.campaign.join_rules, period, self.measures
        ).checked_runs()
        return self._publish(
            JOINED, runs.withColumn("reason", array_join("failures", "; ")), due_jobs
        )

    def _publish(self, kind: str, runs: DataFrame, due_jobs: DataFrame) -> DataFrame:
        """Publish the files of the successful runs and return ledger rows for all runs."""
        succeeded = col("status") == STATUS_OK
        result_columns = {
            "kind": lit(kind),
            "file_name": when(
                succeeded, period_file_name("site_id", kind, self.campaign.period)
            ),
            "reason": when(~succeeded, col("reason")),
        }
        runs = runs.withColumns(result_columns)
        file_columns = self._path().alias("path"), format_run_csv(runs).alias("content")
        publish_files(runs.where(succeeded).select(*file_columns))
        return runs.join(due_jobs.select("site_id", "ready_at"), "site_id").select(
            self._ledger.columns
        )

    def _opened(self, files: DataFrame) -> DataFrame:
        """Read the published file for each `file_name` and add its `lines`."""
        repartitioned = files.repartition(
            get_shuffle_partitions(files.sparkSession), "file_name"
        )
        loaded = with_content(repartitioned.withColumn("path", self._path()))
        return with_columns_computed_once(
            loaded, lines=records(col("content").cast("string"))
        )


def catch_up(
    input_dir: str,
    output_dir: str,
    sites: DataFrame,
    site_crossings: DataFrame,
    campaigns: Sequence[Campaign] = CAMPAIGNS,
) -> DataFrame:
    """Run the due jobs for a directory of delivered files and return the jobs that finished."""
    weeks = [
        ScheduledWeek(sites, site_crossings, campaign, output_dir)
        for campaign in campaigns
    ]
    return catch_up_weeks(weeks, partial(find_in_folder, input_dir))


def catch_up_weeks(weeks: Sequence[ScheduledWeek], finder: FileFinder) -> DataFrame:
    """Run the due jobs of several weeks concurrently and return the jobs that finished."""
    actions = [partial(week.catch_up, finder) for week in weeks]
    return union_by_name(run_concurrently(weeks[0].sites.sparkSession, *actions))
