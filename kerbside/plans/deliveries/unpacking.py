"""Build a data directory's raw record tables from delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string, isnotnull
from pyspark.sql.types import StructType

from kerbside.plans.deliveries.landing import READINGS, SAMPLES
from kerbside.sources.envelopes import read_envelopes
from kerbside.sources.tables import SCHEMAS, read_table


def unpack_deliveries(files: DataFrame, data_dir: str) -> None:
    """Write `delivery_files` and unpack well-formed files into `env_readings` and `traffic_samples`.

    Unlike landing, this preserves raw field values so that audits can inspect invalid data.
    Raises an error if a table already exists instead of overwriting it.
    """
    files.write.parquet(f"{data_dir}/delivery_files.parquet")
    files = read_table(files.sparkSession, data_dir, "delivery_files")
    source_file = format_string("feed_%06d/%s", "feed_id", "file_name")
    for name, kind in {"env_readings": READINGS, "traffic_samples": SAMPLES}.items():
        records = read_envelopes(
            kind.own_files(files).withColumn("source_file", source_file), kind.fields
        )
        columns = StructType.fromDDL(SCHEMAS[name]).names
        records.where(isnotnull("pos")).select(*columns).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
