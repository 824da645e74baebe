"""Full hourly history, stored so that environment and traffic data can be loaded independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.model import CARS, ENVIRONMENT, MEASURES, SPEED, TRAFFIC, WEEK, Period
from kerbside.operators.grid import TimeGrid, join_on_time
from kerbside.session import get_shuffle_partitions
from kerbside.sources.bucketed import BucketedHourlyTable


class HourlyHistory:
    """Co-bucketed `environment` and `traffic` tables, with one bucket per shuffle partition by default.

    A week can be overwritten in either table without affecting the other. There is no materialized
    join to maintain, because each join task reads both sides from the same bucket.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        environment_schema = ", ".join(f"`{name}` double" for name in MEASURES)
        traffic_schema = f"{CARS} bigint, {SPEED} double"
        buckets = buckets or get_shuffle_partitions(spark)
        self.environment = BucketedHourlyTable(
            spark, f"{folder}/{ENVIRONMENT}", environment_schema, buckets
        )
        self.traffic = BucketedHourlyTable(
            spark, f"{folder}/{TRAFFIC}", traffic_schema, self.environment.buckets
        )

    def joined(self, period: Period | None = None, how: str = "inner") -> DataFrame:
        """Return measures, car count and speed per site and hour, optionally filtered to `period`."""
        dfs = [self.environment.read(), self.traffic.read()]
        if period:
            week_start = col("week_start")
            overlaps_period = (week_start > period.first_day - WEEK) & (
                week_start <= period.last_day
            )
            dfs = [
                df.where(
                    overlaps_period & TimeGrid.of(period).contains(col("datetime"))
                )
                for df in dfs
            ]
        return join_on_time(*[df.drop("week_start") for df in dfs], ["site_id"], how)
