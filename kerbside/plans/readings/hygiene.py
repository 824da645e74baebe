"""Identify records to exclude from means: invalid records, duplicates and spikes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnan,
    isnotnull,
    isnull,
    left,
    lit,
    replace,
    struct,
)

from kerbside.functions.text import first_matching_label
from kerbside.operators.cleaning import (
    filter_parameters,
    is_selected_measure,
    sensor_readings,
    parse_readings,
)
from kerbside.operators.columns import drop_incomplete, is_complete
from kerbside.operators.quantiles import with_median_and_mad
from kerbside.operators.series import FILE_ORDER
from kerbside.operators.sites import SiteBoxes
from kerbside.operators.skew import SkewSplit, SkewAwareLookup, split_skewed_groups
from kerbside.workspace import materialize

CHANNEL_KEY = ["sensor_id", "measure"]


def split_skewed_channels(
    records_df: DataFrame, group_keys: Sequence[str] = CHANNEL_KEY
) -> SkewSplit:
    """Split valid readings into skewed and non-skewed groups, by default per sensor and measure."""
    filtered_df = filter_parameters(drop_incomplete(records_df, "sensor_id", "ts_text"))
    return split_skewed_groups(filtered_df, group_keys).transform(sensor_readings)


def get_rejected_readings(records_df: DataFrame, site_index: SiteBoxes) -> DataFrame:
    """Return records excluded from hourly means, each with its first failed validation check.

    `stops_run` flags the only error that fails a weekly run instead of being skipped.
    """
    # Check distinct positions so that a record inside several bounding boxes is not duplicated.
    unmatched_df = site_index.assign(
        records_df.select("lat", "lon").distinct(), "left_anti"
    )
    unmatched_lookup = SkewAwareLookup(
        materialize(unmatched_df.withColumn("outside", lit(True))), ["lat", "lon"]
    )
    reason = first_matching_label(
        {
            "no_position": ~is_complete("lat", "lon"),
            "outside_sites": col("outside"),
            "unlisted_parameter": ~is_selected_measure().eqNullSafe(True),
            "incomplete": ~is_complete("ts_text", "value_text"),
            "bad_timestamp": isnull("event_time"),
            "nan_value": isnan("reading"),
            "bad_value": isnull("reading"),
        }
    )
    validated_df = parse_readings(unmatched_lookup.join(records_df, "left")).withColumn(
        "reason", reason
    )
    stops_run = (col("reason") == "bad_timestamp").alias("stops_run")
    rejected_df = validated_df.where(isnotnull("reason"))
    return rejected_df.select(
        *FILE_ORDER, "reason", stops_run, "ts_text", "param", "value_text"
    )


def latest_readings(records_df: DataFrame) -> DataFrame:
    """Deduplicate readings by sensor, event time and measure, keeping the last in file order.

    `surplus` counts the dropped duplicates, and `revised` flags whether the values differed.
    """
    grouped = sensor_readings(records_df).groupBy("sensor_id", "event_time", "measure")
    return grouped.agg(
        F.max(struct(*FILE_ORDER, "reading")).alias("last"),
        (count("*") - 1).alias("surplus"),
        (F.min("reading") != F.max("reading")).alias("revised"),
    ).select(
        "sensor_id",
        "event_time",
        "measure",
        "last.reading",
        "last.source_file",
        "last.pos",
        "surplus",
        "revised",
    )


def detect_spikes(
    records_df: DataFrame, mad_threshold: float = 10.0, min_readings: int = 12
) -> DataFrame:
    """Return readings more than `mad_threshold` MADs from their sensor's daily median.

    Days with fewer than `min_readings` or a median absolute deviation (MAD) of zero are skipped.
    """
    # A valid timestamp starts with its date, so group sizes can be computed without parsing.
    dated_df = records_df.withColumn("day", left(replace("ts_text", lit("Z")), lit(10)))
    with_stats_df = with_median_and_mad(
        split_skewed_channels(dated_df, [*CHANNEL_KEY, "day"]),
        [*CHANNEL_KEY, "day"],
        "reading",
    )
    median, mad = col("median"), col("mad")
    is_outlier = F.abs(col("reading") - median) > mad_threshold * mad
    return with_stats_df.where(
        (col("group_size") >= min_readings) & (mad > 0) & is_outlier
    ).select(
        *FILE_ORDER,
        *CHANNEL_KEY,
        "event_time",
        "reading",
        median.alias("day_median"),
        mad.alias("day_mad"),
    )
