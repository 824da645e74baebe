"""Parse delivered JSON files, each a single object whose `sensordata` key holds an array of records.

Jobs take deliveries as a DataFrame with one row per file (`feed_id`, `file_name`, `received_at`,
`body`), so a malformed file is reported as a row instead of raising an exception that fails every
feed's run. `read_delivery_folder` builds that DataFrame from files in storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    replace,
    schema_of_variant,
    substring_index,
    to_json,
    url_decode,
    when,
)

from kerbside.operators.columns import with_columns_computed_once
from kerbside.sources.folders import read_files

RECORDS_KEY = "sensordata"


@dataclass(frozen=True)
class Field:
    """Maps a JSON record key to an output column, with its declared type and conversion function."""

    key: str
    column: str
    json_type: str = "string"
    convert: Callable[[Column], Column] = lambda value: value


def _unquote_nan(text: Column) -> Column:
    # Python gateways write NaN as a bare token, which Spark renders with quotes around it.
    return when(text == '"NaN"', "NaN").otherwise(text)


def _parse_json_number(value: Column) -> Column:
    # Strings keep their quotes when serialized to JSON, so only numeric values cast successfully.
    return to_json(value).try_cast("double")


def _parse_json_integer(value: Column) -> Column:
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def _to_json_literal(value: Column) -> Column:
    # A variant serializes 12.0 as 12, but the strict traffic rules distinguish the two.
    literal = to_json(value)
    is_zero_scale = schema_of_variant(value).endswith(",0)")
    return when(is_zero_scale, concat(literal, lit(".0"))).when(
        literal != "null", literal
    )


# Column names match the env_readings and traffic_samples tables.
SENSOR_FIELD = Field("sensorId", "sensor_id", "variant", _parse_json_integer)
ENVIRONMENT_FIELDS = (
    Field("timestamp", "ts_text"),
    Field("parameter", "param"),
    Field("value", "value_text", "string", _unquote_nan),
    Field("lat", "lat", "variant", _parse_json_number),
    Field("lon", "lon", "variant", _parse_json_number),
)
TRAFFIC_FIELDS = (
    Field("timestamp", "ts_text"),
    Field("locationName", "location_name"),
    Field("zoneId", "zone_id"),
    Field("type", "vehicle_type"),
    Field("counter", "counter_json", "variant", _to_json_literal),
    Field("avgSpeed", "speed_text", "string", _unquote_nan),
)


def read_delivery_folder(
    spark: SparkSession, folder: str, feed_id: int = 0, as_stream: bool = False
) -> DataFrame:
    """Read the UTF-8 files under a directory as a batch or streaming DataFrame with one row per file.

    Files in a directory named `feed_<number>` belong to that feed, and all others to `feed_id`.
    A file is opened only if a job selects it by name and uses its `body`; it is read whole, so it must
    be under 2 GB. Zero-byte files count as malformed, have no `received_at`, and are omitted from streams.
    """
    return read_files(spark, folder, as_stream).select(
        extract_feed_id(col("file_path"), feed_id).alias("feed_id"),
        extract_file_name(col("file_path")).alias("file_name"),
        col("modified_at").alias("received_at"),
        "body",
    )


def extract_feed_id(uri: Column, default: int) -> Column:
    """Extract the feed ID from a file's parent directory `feed_<number>`, falling back to `default`."""
    id_text = nullif(regexp_extract(uri, r"/feed_(\d+)/[^/]+\z", 1), lit(""))
    return coalesce(id_text.try_cast("bigint"), lit(default))


def extract_file_name(uri: Column) -> Column:
    """Extract the decoded file name from a percent-encoded URI."""
    return url_decode(replace(substring_index(uri, "/", -1), lit("+"), lit("%2B")))


def parse_envelopes(files: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace each file's `body` with the parsed `records` array, which is null if the file is malformed.

    The whole file is malformed unless it is exactly one JSON object whose records are absent,
    null or an array of objects.
    """
    record_ddl = ", ".join(f"`{field.key}`: {field.json_type}" for field in fields)
    schema = (
        f"roots array<struct<{RECORDS_KEY}: array<struct<{record_ddl}>>, seal: string>>"
    )
    # The parser stops after the first value. Wrapping the body forces it to read to the end, so trailing
    # content also invalidates the file. A random sentinel surrounds the body, so content that closes
    # the wrapper early cannot pass as valid.
    sentinel = uuid.uuid4().hex
    sentinel_json = f'{{"seal":"{sentinel}"}}'
    wrapped = concat(
        lit(f'{{"roots":[{sentinel_json},'), "body", lit(f",{sentinel_json}]}}")
    )
    options = {"columnNameOfCorruptRecord": "error", "allowSingleQuotes": "false"}
    parsed = with_columns_computed_once(
        files, _json=from_json(wrapped, f"{schema}, error string", options)
    )

    json = col("_json")
    leading, root, trailing = (get(json["roots"], index) for index in range(3))
    records = coalesce(root[RECORDS_KEY], array())
    is_valid = (
        json["error"].isNull()
        & (leading["seal"] == sentinel)
        & (trailing["seal"] == sentinel)
        & root.isNotNull()
        & forall(records, isnotnull)
    )
    return with_columns_computed_once(parsed, records=when(is_valid, records)).drop(
        "body", "_json"
    )


def count_records(files: DataFrame) -> DataFrame:
    """Replace each file's `body` with its record count in `records`, which is null if the file is malformed."""
    return parse_envelopes(files, ()).withColumn(
        "records", array_size("records").cast("bigint")
    )


def read_envelopes(files: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Explode files into one row per record, with the file's columns, the array index `pos` and the fields.

    A file without records yields one row with a null `pos`; `broken` distinguishes malformed from empty.
    """
    parsed = parse_envelopes(files, fields).withColumn("broken", isnull("records"))
    file_columns = [name for name in parsed.columns if name != "records"]
    records = parsed.select(
        *file_columns, posexplode_outer("records").alias("pos", "record")
    )
    field_exprs = {
        field.column: field.convert(col("record")[field.key]) for field in fields
    }
    return with_columns_computed_once(records, **field_exprs).select(
        *file_columns, col("pos").cast("bigint"), *field_exprs
    )
