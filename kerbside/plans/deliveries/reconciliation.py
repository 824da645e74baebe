"""Reconcile delivered files against the manifest of expected deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, lit

from kerbside.functions.text import first_matching_label
from kerbside.functions.times import parse_coverage_end, seconds_between
from kerbside.model import CAMPAIGNS, DAY, HOUR, Campaign
from kerbside.operators.checks import require_no_violations
from kerbside.operators.columns import with_columns_computed_once, drop_incomplete
from kerbside.sources.envelopes import count_records
from kerbside.sources.manifest import (
    FILE_KEY,
    build_delivery_manifest,
    find_missing_deliveries,
)


def reconcile_deliveries(
    files: DataFrame,
    sites: DataFrame,
    campaigns: Sequence[Campaign] = CAMPAIGNS,
    enforce: bool = False,
) -> DataFrame:
    """Return one row per expected or delivered file, with its `status` and number of `records`.

    Files are expected from every feed that serves a site. If `enforce` is set, missing files raise
    a `DataQualityError` that lists them, before any file contents are read.
    """
    if enforce:
        require_no_violations(
            find_missing_deliveries(files, sites, campaigns), "missing files"
        )
    manifest_df = build_delivery_manifest(sites, campaigns).withColumn(
        "expected", lit(True)
    )
    status_conditions = {
        "missing": isnull("arrived"),
        "unexpected": isnull("expected"),
        "broken": isnull("records"),
        "empty": col("records") == 0,
    }
    status = first_matching_label(status_conditions, "ok").alias("status")
    joined_df = manifest_df.join(
        count_records(files).withColumn("arrived", lit(True)), FILE_KEY, "full"
    )
    return joined_df.select(*FILE_KEY, status, "received_at", "records")


def compute_arrival_delays(
    files: DataFrame, late_threshold: timedelta = DAY
) -> DataFrame:
    """Summarize, per feed, the delay between the end of a file's coverage period and its arrival.

    File contents are not read. Files with no time slice or period in their name are excluded.
    `late_files` counts those delayed by more than `late_threshold`.
    """
    coverage_end = parse_coverage_end(col("file_name"))
    delay_hours = col("delay")
    delays_df = with_columns_computed_once(
        files,
        delay=seconds_between(coverage_end, col("received_at")) / HOUR.total_seconds(),
    )
    return (
        drop_incomplete(delays_df, "delay")
        .groupBy("feed_id")
        .agg(
            count("*").alias("files"),
            count_if(delay_hours > late_threshold / HOUR).alias("late_files"),
            avg(delay_hours).alias("mean_delay_hours"),
            F.max(delay_hours).alias("max_delay_hours"),
        )
    )
