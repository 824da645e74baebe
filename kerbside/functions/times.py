"""Column expressions for wall-clock timestamps.

All timestamps are `timestamp_ntz`. Unlike `date_trunc` or `to_timestamp`, these expressions never use
the session time zone, so results are identical in every zone, including across
daylight saving time (DST) transitions.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    timestamp_seconds,
    unix_micros,
    weekday,
    when,
)

from kerbside.model import DAY, HOUR

# Origin for slot numbering: midnight on a Monday, before any parseable timestamp.
_ORIGIN = datetime(1, 1, 1)
_EPOCH = datetime(1970, 1, 1)

_YEAR = r"(?!0000)\d{4}"
_ISO_TIME = rf"\A({_YEAR}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d(?::\d\d(?:\.\d{{1,6}})?)?))(?:[+-]\d\d:\d\d)?\z"
# Fast path: nearly all timestamps use this format, which is much cheaper to match.
_COMMON_TIME_PATTERN = r"\A[1-9]\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d\d\d)?+Z?+\z"
_DAY = r"(?<day>\d\d?)"
_MONTH = r"(?<month>0?[1-9]|1[0-2])"
_SLICE_IN_NAME = r"_(\d{4}-\d\d-\d\d)_([01]\d|2[0-3])-([01]\d|2[0-3])\.json\z"
_LAST_DAY_IN_NAME = r"_\d{4}-\d\d-\d\d_(\d{4}-\d\d-\d\d)\.json\z"


class DateOrder(Enum):
    """Order of day and month in an ambiguous spreadsheet date such as `08.09.2025 7:00`."""

    DAY_FIRST = "day_first"
    MONTH_FIRST = "month_first"


def time_literal(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse ISO 8601 text as `timestamp_ntz`, ignoring `Z` and UTC offsets. Return null if invalid."""
    local_text = when(
        text.rlike(_COMMON_TIME_PATTERN), substring_index(text, "Z", 1)
    ).otherwise(regexp_extract(replace(text, lit("Z")), _ISO_TIME, 1))
    return nullif(local_text, lit("")).try_cast("timestamp_ntz")


def parse_dotted_time(text: Column, date_order: DateOrder) -> Column:
    """Parse a timestamp in `d.M.yyyy H:mm` or `M.d.yyyy H:mm` format. Return null if invalid."""
    first_field, second_field = (
        (_DAY, _MONTH) if date_order is DateOrder.DAY_FIRST else (_MONTH, _DAY)
    )
    pattern = (
        rf"\A{first_field}\.{second_field}\.(?<year>{_YEAR}) (?<clock>\d\d?:\d\d)\z"
    )
    year_first = regexp_replace(text, pattern, "${year}-${month}-${day} ${clock}")
    return when(text.rlike(pattern), year_first).try_cast("timestamp_ntz")


def parse_slice_bounds(file_name: Column) -> dict[str, Column]:
    """Parse the slice `start` and `end` from a name like `..._2025-12-06_16-00.json`; null if invalid."""
    day, start_hour, end_hour = (
        regexp_extract(file_name, _SLICE_IN_NAME, group) for group in (1, 2, 3)
    )
    start, end = (
        parse_time(format_string("%sT%s:00", day, hour))
        for hour in (start_hour, end_hour)
    )
    return {"start": start, "end": end + lit(DAY) * (end_hour == "00").cast("int")}


def parse_period_end(file_name: Column) -> Column:
    """Return midnight after the last day in a name like `..._2025-12-06_2025-12-12.json`; null if invalid."""
    return parse_time(regexp_extract(file_name, _LAST_DAY_IN_NAME, 1)) + lit(DAY)


def parse_coverage_end(file_name: Column) -> Column:
    """Parse the slice or period end (the earliest possible delivery time) from a file name; null if invalid."""
    return coalesce(parse_slice_bounds(file_name)["end"], parse_period_end(file_name))


def to_instant(timestamp: Column) -> Column:
    """Interpret a `timestamp_ntz` as UTC. Watermarks require zoned timestamps, and UTC has no DST."""
    return timestamp_seconds((timestamp - time_literal(_EPOCH)).cast("decimal(18,6)"))


def from_instant(instant: Column) -> Column:
    """Convert an instant back to `timestamp_ntz`. Inverse of `to_instant`."""
    return time_literal(_EPOCH) + lit(timedelta(microseconds=1)) * unix_micros(instant)


def steps_between(start: Column, end: Column, step: timedelta = HOUR) -> Column:
    """Return the signed number of whole `step` intervals from `start` to `end`."""
    seconds = (end - start).cast("bigint")
    return call_function("div", seconds, lit(int(step.total_seconds())))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed number of seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def slot_number(timestamp: Column, step: timedelta = HOUR) -> Column:
    """Return the index of the time slot that contains a timestamp. Consecutive slots differ by one."""
    return steps_between(time_literal(_ORIGIN), timestamp, step)


def slot_start(slot_index: Column, step: timedelta = HOUR) -> Column:
    """Return the start timestamp of the slot with the given index."""
    return time_literal(_ORIGIN) + lit(step) * slot_index


def floor_time(timestamp: Column, step: timedelta = HOUR) -> Column:
    """Truncate a timestamp to the start of its slot. Days start at midnight and weeks on Monday."""
    return slot_start(slot_number(timestamp, step), step)


def is_weekend(timestamp: Column) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday."""
    return weekday(timestamp.cast("date")) >= 5
