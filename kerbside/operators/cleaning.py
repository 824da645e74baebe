"""Parse the string fields of raw environment and traffic records into typed columns.

Unparseable fields become null instead of raising. Each job decides whether to skip the record,
quarantine it or fail the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, lit, replace

from kerbside.functions.numbers import parse_counter, parse_measure
from kerbside.functions.times import parse_time
from kerbside.model import MEASURES, PARAMETER_SUFFIX
from kerbside.operators.columns import with_columns_computed_once, drop_incomplete

COUNTER_KEY = ("location_name", "zone_id", "vehicle_type")


def is_selected_measure(measures: Sequence[str] = MEASURES) -> Column:
    """Return whether `param` exactly matches one of the measures at the ten-second sampling interval."""
    return col("param").isin([measure + PARAMETER_SUFFIX for measure in measures])


def with_measure(records: DataFrame) -> DataFrame:
    """Add `measure`, the record's parameter name without its suffix."""
    return records.withColumn("measure", replace("param", lit(PARAMETER_SUFFIX)))


def filter_parameters(
    records: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Filter records to the given measures and add the `measure` column, without parsing values."""
    return with_measure(records.where(is_selected_measure(measures)))


def parse_readings(records: DataFrame) -> DataFrame:
    """Add `event_time` and `reading` to environment records. A reading may be NaN."""
    return with_columns_computed_once(
        records,
        event_time=parse_time(col("ts_text")),
        reading=parse_measure(col("value_text")),
    )


def get_valid_readings_with_nan(
    records: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return readings of the given measures that have a valid timestamp and a numeric or NaN value."""
    parsed_df = parse_readings(filter_parameters(records, measures))
    return drop_incomplete(parsed_df, "event_time", "reading").drop(
        "ts_text", "param", "value_text"
    )


def get_valid_readings(
    records: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return readings of the given measures that have a valid timestamp and a numeric, non-NaN value."""
    return get_valid_readings_with_nan(records, measures).where(~isnan("reading"))


def sensor_readings(records: DataFrame) -> DataFrame:
    """Return valid readings that have a `sensor_id`, without the coordinate columns."""
    return get_valid_readings(drop_incomplete(records, "sensor_id")).drop("lat", "lon")


def parse_samples(records: DataFrame, with_speed: bool = True) -> DataFrame:
    """Add `event_time`, `counter_value` and optionally `speed` to traffic records. A speed may be NaN."""
    parsed_cols = {
        "event_time": parse_time(col("ts_text")),
        "counter_value": parse_counter(col("counter_json")),
    }
    if with_speed:
        parsed_cols["speed"] = parse_measure(col("speed_text"))
    return with_columns_computed_once(records, **parsed_cols)


def get_valid_samples(
    records: DataFrame, vehicle_type: str | None = None, with_speed: bool = True
) -> DataFrame:
    """Return samples that have a complete counter key, a valid timestamp and a valid counter value.

    If `vehicle_type` is given, only exact matches are kept. An invalid speed never drops a sample.
    """
    if vehicle_type is not None:
        records = records.where(col("vehicle_type") == vehicle_type)
    parsed_df = parse_samples(drop_incomplete(records, *COUNTER_KEY), with_speed)
    valid_df = drop_incomplete(parsed_df, "event_time", "counter_value")
    return valid_df.drop("ts_text", "counter_json", "speed_text")
