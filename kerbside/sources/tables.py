"""Schemas, readers and writers for the Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.model import CARS, MEASURES, SPEED
from kerbside.sources.folders import literal
from kerbside.sources.releases import releasing

# Maps each measure to its column in the published hourly table.
PUBLISHED_COLUMNS = {measure: f"val_{measure.lower()}" for measure in MEASURES}

SCHEMAS = {
    "sites": "site_id bigint, feed_id bigint, lat double, lon double",
    "site_crossings": "site_id bigint, location_name string",
    "delivery_files": "feed_id bigint, file_name string, received_at timestamp_ntz, body string",
    "env_readings": (
        "source_file string, pos bigint, sensor_id bigint, ts_text string, param string, "
        "value_text string, lat double, lon double"
    ),
    "traffic_samples": (
        "source_file string, pos bigint, ts_text string, location_name string, zone_id string, "
        "vehicle_type string, counter_json string, speed_text string"
    ),
    "hourly_sheets": "sheet_id bigint, study_id bigint, week_start date, kind string, body string",
    "site_hours": (
        "site_id bigint, hour_start timestamp_ntz, "
        + "".join(f"{column} double, " for column in PUBLISHED_COLUMNS.values())
        + f"{CARS} bigint, {SPEED} double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in the data folder. It may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data folder using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(literal(table_path(data_dir, name)))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the same data folder."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table to a path that does not exist yet, and read it back."""
    df.write.parquet(path)
    return _read_with_same_schema(df, path)


def publish_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Publish a DataFrame as the Parquet table `name`, and read it back.

    Any existing table stays in place until the new one is fully written, and is then archived by the
    `Release`. A failed write therefore loses no data, and `df` may be derived from the table it replaces.
    """
    parent, folder_name = f"{output_dir}/{name}".rsplit("/", 1)
    with releasing(df.sparkSession) as release:
        df.write.parquet(f"{release.draft(parent, [folder_name])}/{folder_name}")
    return _read_with_same_schema(df, f"{parent}/{folder_name}")


def _read_with_same_schema(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(literal(path))
