"""Bucketed hourly tables that can be joined to each other on site and hour without a shuffle."""

from __future__ import annotations

import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.functions.times import floor_time
from kerbside.model import WEEK
from kerbside.operators.checks import require_unique_key
from kerbside.sources.folders import make_folder, numbers_in, qualify_path
from kerbside.sources.releases import releasing
from kerbside.workspace import materialize

KEY = ["site_id", "datetime"]


class BucketedHourlyTable:
    """A table with one row per site and hour and the given `columns`, partitioned by week starting Monday.

    Spark reads bucketing metadata only from the catalog, so opening a table registers it there. The bucket
    count is part of the table's path, and an existing table keeps the count it was created with.
    """

    def __init__(
        self, spark: SparkSession, folder: str, columns: str, buckets: int
    ) -> None:
        self._spark = spark
        (self.buckets,) = numbers_in(spark, folder, "buckets_") or [buckets]
        self._location = location = qualify_path(
            spark, f"{folder}/buckets_{self.buckets}"
        )
        self._name = f"hours_{sha256(location.encode()).hexdigest()[:24]}"
        make_folder(spark, location)
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self._name}
                (site_id bigint, datetime timestamp_ntz, {columns}, week_start date)
            USING parquet PARTITIONED BY (week_start)
            CLUSTERED BY (site_id, datetime) SORTED BY (site_id, datetime) INTO {self.buckets} BUCKETS
            LOCATION '{escaped_location}'
            """)
        spark.catalog.recoverPartitions(self._name)

    def replace_weeks(self, hourly: DataFrame) -> None:
        """Overwrite the week partitions present in `hourly`, once all new rows have been staged."""
        with_week = hourly.withColumn(
            "week_start", floor_time(col("datetime"), WEEK).cast("date")
        )
        df = materialize(with_week.to(self.read().schema))
        require_unique_key(df, KEY, "the hourly table")
        partitions = [
            f"week_start={day}"
            for (day,) in df.select("week_start").distinct().collect()
        ]
        writer = (
            df.repartition(self.buckets, *KEY)
            .write.bucketBy(self.buckets, *KEY)
            .sortBy(*KEY)
        )
        with releasing(self._spark) as release:
            # Bucketed writes require a catalog table. It is external, so dropping it keeps its files.
            staging_table = f"draft_{uuid.uuid4().hex}"
            staging_dir = release.draft(self._location, partitions)
            writer.saveAsTable(
                staging_table, "parquet", partitionBy="week_start", path=staging_dir
            )
            self._spark.sql(f"DROP TABLE {staging_table}")
        self._spark.catalog.recoverPartitions(self._name)

    def read(self) -> DataFrame:
        """Read the whole table, including `week_start`, which can be filtered on for partition pruning."""
        return self._spark.table(self._name)
