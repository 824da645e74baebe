"""Audit vehicle counts for rejected records, false resets, reporting gaps and misspelled names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from kerbside.functions.text import first_matching_label, fold_name
from kerbside.model import CAR_VEHICLE_TYPE, Period
from kerbside.operators.aggregation import aggregate_flows_by_slot
from kerbside.operators.cleaning import COUNTER_KEY, parse_samples
from kerbside.operators.columns import drop_incomplete, is_complete
from kerbside.operators.counters import (
    vehicle_count_expr,
    compute_file_order_increments,
)
from kerbside.operators.grid import TimeGrid, build_time_grid
from kerbside.operators.series import FILE_ORDER
from kerbside.operators.sites import join_crossings_to_sites, with_listed_flag


def get_rejected_samples(
    records: DataFrame, site_crossings: DataFrame, vehicle_type: str = CAR_VEHICLE_TYPE
) -> DataFrame:
    """Return the records excluded from site counts, each with the first check it fails.

    `stops_run` flags the only error that fails a weekly run instead of being skipped.
    """
    reason = first_matching_label(
        {
            "unlisted_crossing": isnull("listed"),
            "other_type": ~col("vehicle_type").eqNullSafe(vehicle_type),
            "incomplete": ~is_complete("ts_text", "counter_json", "zone_id"),
            "bad_counter": isnull("counter_value"),
            "bad_timestamp": isnull("event_time"),
        }
    )
    samples = parse_samples(
        with_listed_flag(records, site_crossings), with_speed=False
    ).withColumn("reason", reason)
    stops_run = (col("reason") == "bad_timestamp").alias("stops_run")
    return samples.where(isnotnull("reason")).select(
        *FILE_ORDER, "reason", stops_run, "location_name", "ts_text", "counter_json"
    )


def audit_counter_resets(records: DataFrame) -> DataFrame:
    """Summarize each counter's resets, how many occur on out-of-order samples, and the vehicles resets add."""
    is_reset = col("is_reset")
    is_out_of_order = col("event_time") < col("previous_time")
    increments = compute_file_order_increments(
        records, vehicle_type=None, with_speed=False
    )
    return increments.groupBy(*COUNTER_KEY).agg(
        count("*").alias("samples"),
        count_if(is_reset).alias("falls"),
        count_if(is_out_of_order).alias("backward_samples"),
        count_if(is_reset & is_out_of_order).alias("backward_falls"),
        F.sum(vehicle_count_expr()).alias("vehicles"),
        F.sum(when(is_reset, vehicle_count_expr()).otherwise(0)).alias(
            "vehicles_from_falls"
        ),
        F.max("increment").alias("largest_increment"),
    )


def classify_zero_traffic_hours(
    records: DataFrame, sites: DataFrame, site_crossings: DataFrame, period: Period
) -> DataFrame:
    """Classify each site and slot with zero cars by cause, distinguishing no traffic from missing data."""
    flows = aggregate_flows_by_slot(
        compute_file_order_increments(records), ["location_name"], period.step
    )
    site_flows = (
        join_crossings_to_sites(flows, site_crossings)
        .groupBy("site_id", "datetime")
        .agg(
            count("*").alias("reporting_crossings"), F.sum("vehicles").alias("vehicles")
        )
    )
    distinct_crossings = site_crossings.select("site_id", "location_name").distinct()
    crossing_counts = distinct_crossings.groupBy("site_id").agg(
        count("*").alias("listed_crossings")
    )
    slots = build_time_grid(
        sites.select("site_id").join(crossing_counts, "site_id", "left"),
        TimeGrid.of(period),
    )
    slots = slots.join(site_flows, ["site_id", "datetime"], "left").fillna(0)

    listed = col("listed_crossings")
    reporting = col("reporting_crossings")
    causes = {
        "no_crossing": listed == 0,
        "silent": reporting == 0,
        "partly_silent": reporting < listed,
    }
    cause = first_matching_label(causes, "quiet").alias("cause")
    return slots.where(col("vehicles") == 0).select(
        "site_id", "datetime", listed, reporting, cause
    )


def find_name_variants(records: DataFrame, site_crossings: DataFrame) -> DataFrame:
    """Find crossing names that no site lists, and suggest a listed name that matches after normalization."""
    name = col("location_name")
    listed = site_crossings.select(name).distinct()
    candidates = (
        listed.withColumn("folded", fold_name(name))
        .groupBy("folded")
        .agg(F.min(name).alias("listed_name"), count("*").alias("candidates"))
    )
    name_counts = (
        drop_incomplete(records, "location_name")
        .groupBy(name)
        .agg(count("*").alias("records"))
    )
    unlisted = name_counts.join(listed, "location_name", "left_anti").withColumn(
        "folded", fold_name(name)
    )
    return (
        unlisted.join(candidates, "folded", "left")
        .drop("folded")
        .fillna({"candidates": 0})
    )
