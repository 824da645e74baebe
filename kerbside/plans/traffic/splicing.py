"""Reconcile late-arriving samples with their counters' sequences without a full recomputation.

While a file is missing, its vehicles are all attributed to the next sample, and any vehicles before a
reset within that file are lost. A late sample can only change its own count and that of the next
sample in file order. It is therefore enough to keep the first and last counted sample of each segment,
where a segment is one counter's samples in one file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by

from kerbside.functions.numbers import finite_or_null
from kerbside.operators.cleaning import COUNTER_KEY
from kerbside.operators.columns import union_by_name
from kerbside.operators.counters import vehicle_count_expr, with_counter_deltas
from kerbside.operators.series import FILE_ORDER, OrderedSeries
from kerbside.operators.skew import SkewAwareLookup
from kerbside.workspace import materialize, materialize_as_files

SAMPLE_SCHEMA = (
    "location_name string, zone_id string, vehicle_type string, source_file string, pos bigint, "
    "event_time timestamp_ntz, counter_value bigint, speed double"
)
SEGMENT_SCHEMA = f"{SAMPLE_SCHEMA}, issued bigint, last_pos bigint, last_value bigint"

_SEGMENT_KEY = [*COUNTER_KEY, "source_file"]
_VALUE_COLUMNS = ["event_time", "counter_value", "speed"]


def build_segments(increments: DataFrame) -> DataFrame:
    """Return the first sample, its emitted count (`issued`), and the last position and value per counter and file."""
    return (
        increments.withColumn("issued", vehicle_count_expr())
        .groupBy(*_SEGMENT_KEY)
        .agg(
            *_first_row_aggs(["pos", *_VALUE_COLUMNS, "issued"], "pos"),
            F.max("pos").alias("last_pos"),
            max_by("counter_value", "pos").alias("last_value"),
        )
    )


def find_uncounted_samples(rejected: DataFrame, segments: DataFrame) -> DataFrame:
    """Find rejected samples outside every segment (never counted), deduplicated to their earliest `turn`."""
    ranges = segments.select(*_SEGMENT_KEY, col("pos").alias("first_pos"), "last_pos")
    in_range = col("pos").between(col("first_pos"), col("last_pos"))
    by_sample = (
        SkewAwareLookup(ranges, _SEGMENT_KEY)
        .join(rejected, "left_anti", in_range)
        .groupBy(*_SEGMENT_KEY, "pos")
    )
    return by_sample.agg(*_first_row_aggs(_VALUE_COLUMNS, "turn"))


def reconcile_late_samples(late_samples: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the samples whose `vehicles` differ from `issued` after inserting the late samples.

    Adding the differences to the emitted increments matches a full recomputation in file order, for
    any grouping. `is_late` distinguishes a late sample from the sample that follows one.
    """
    late_samples = materialize_as_files(late_samples)
    counter_lookup = SkewAwareLookup(
        materialize(late_samples.select(*COUNTER_KEY).distinct()), COUNTER_KEY
    )
    affected_segments = materialize_as_files(counter_lookup.join(segments, "left_semi"))
    ends = affected_segments.where(col("last_pos") > col("pos")).select(
        *_SEGMENT_KEY,
        col("last_pos").alias("pos"),
        col("last_value").alias("counter_value"),
    )
    starts = affected_segments.drop("last_pos", "last_value").withColumn(
        "is_late", lit(False)
    )
    late_rows = late_samples.withColumns({"issued": lit(0), "is_late": lit(True)})
    recomputed = with_counter_deltas(
        OrderedSeries.in_file_order(
            union_by_name([starts, ends, late_rows]), COUNTER_KEY
        )
    )
    # Segment ends only supply the previous counter value. Their `issued` is null, so this filter drops them.
    return recomputed.where(vehicle_count_expr() != col("issued")).select(
        *FILE_ORDER,
        *("location_name", "zone_id", "event_time", "is_late", "issued"),
        vehicle_count_expr().alias("vehicles"),
        finite_or_null(col("speed")).alias("speed"),
    )


def _first_row_aggs(columns: Sequence[str], order_by: str) -> list[Column]:
    """Build per-column aggregates for a group's first row. A single struct would make Spark sort all rows."""
    return [min_by(name, order_by).alias(name) for name in columns]
