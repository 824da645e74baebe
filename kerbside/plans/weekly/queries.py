"""Weekly jobs for the delivered files in a data directory.

Without `output_dir`, a job writes to a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from kerbside.functions.times import time_literal
from kerbside.model import CAMPAIGNS, DECEMBER, SEPTEMBER
from kerbside.operators.columns import union_by_name
from kerbside.plans.weekly.schedule import ScheduledWeek, catch_up_weeks
from kerbside.session import run_concurrently
from kerbside.sources.manifest import find_in_table
from kerbside.sources.tables import read_tables
from kerbside.workspace import resolve_output_dir


def catch_up_weekly_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the deliveries through three scheduled runs and return the contents of each published file."""
    files, sites, site_crossings = _read_inputs(spark, data_dir)
    target_dir = resolve_output_dir(spark, output_dir)
    weeks = [
        ScheduledWeek(sites, site_crossings, campaign, target_dir)
        for campaign in CAMPAIGNS
    ]
    cutoffs = (
        files.agg(percentile_approx("received_at", [1 / 3, 2 / 3])).first()[0] or []
    )
    snapshots = [
        files.where(col("received_at") <= time_literal(cutoff)) for cutoff in cutoffs
    ]
    for received_files in [*snapshots, files]:
        catch_up_weeks(weeks, partial(find_in_table, received_files))
    return union_by_name(week.published() for week in weeks)


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "delivery_files", "sites", "site_crossings")
