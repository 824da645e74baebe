"""Streaming jobs for counter records. Batches must arrive in file order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from kerbside.functions.numbers import finite_or_null
from kerbside.model import CAR_VEHICLE_TYPE, CARS, SPEED
from kerbside.operators.aggregation import (
    file_mean,
    merged_file_sum_aggs,
    pivot_wide,
    compute_site_file_means,
    aggregate_site_flows,
)
from kerbside.operators.cleaning import (
    is_selected_measure,
    get_valid_readings_with_nan,
    get_valid_samples,
)
from kerbside.operators.columns import union_by_name
from kerbside.operators.counters import (
    FLOW_SUM_COLUMNS,
    filter_positive_deltas,
    mean_speed_expr,
)
from kerbside.operators.grid import join_on_time
from kerbside.operators.series import FILE_ORDER
from kerbside.operators.sites import SiteBoxes
from kerbside.plans.traffic.incremental import CounterStateStore
from kerbside.session import run_concurrently
from kerbside.sources.stored import BatchTable, KeyedTable
from kerbside.streaming.inbox import Source
from kerbside.streaming.job import StreamJob
from kerbside.workspace import materialize

INCREMENT_SCHEMA = (
    "source_file string, pos bigint, location_name string, zone_id string, "
    "event_time timestamp_ntz, increment bigint, is_reset boolean, speed double"
)

_HOUR_KEYS = ["site_id", "datetime"]
_HOUR_KEY_SCHEMA = "site_id bigint, datetime timestamp_ntz"


class CounterIncrements(StreamJob):
    """Appends every positive increment as its sample arrives."""

    def __init__(
        self, spark: SparkSession, folder: str, vehicle_type: str = CAR_VEHICLE_TYPE
    ) -> None:
        super().__init__(spark, folder)
        self._vehicle_type = vehicle_type
        self._counters = CounterStateStore(spark, f"{folder}/counters")
        self._increments = BatchTable(spark, f"{folder}/increments", INCREMENT_SCHEMA)

    def sources(self) -> list[Source]:
        return [_traffic_samples_source(self._vehicle_type)]

    def transform(self, records: DataFrame) -> DataFrame:
        return get_valid_samples(records, self._vehicle_type)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = filter_positive_deltas(
            self._counters.advance(materialize(batch_df), batch_id)
        )
        increments = increments.withColumn("speed", finite_or_null(col("speed")))
        self.append(self._increments, increments, batch_id, "event_time")

    def result(self) -> DataFrame:
        return self._increments.read()


class HourlyStreamJoin(StreamJob):
    """Maintains an hourly table of pollutants and car counts from the reading and counter streams.

    Each side merges its batch into stored sums, and the join is recomputed from those sums for every
    hour affected by either side. The streams can therefore progress independently, and no raw
    records are buffered in join state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        site_index: SiteBoxes,
        site_crossings: DataFrame,
        measures: Sequence[str] = ("NO2", "PM10"),
    ) -> None:
        super().__init__(spark, folder)
        self._boxes = site_index
        self._crossings = site_crossings
        self._measures = measures
        self._counters = CounterStateStore(spark, f"{folder}/counters")

        def create_hourly_table(
            name: str, columns_ddl: str, *extra_keys: str
        ) -> KeyedTable:
            schema = f"{_HOUR_KEY_SCHEMA}, {columns_ddl}"
            keys = [*_HOUR_KEYS, *extra_keys]
            return KeyedTable(spark, f"{folder}/{name}", schema, keys, time="datetime")

        self._file_sums = create_hourly_table(
            "file_sums",
            "source_file string, measure string, readings bigint, reading_sum double, voided boolean",
            "source_file",
            "measure",
        )
        self._flows = create_hourly_table(
            "flows",
            "samples bigint, vehicles bigint, vehicles_with_speed bigint, speed_sum double",
        )
        measures_ddl = "".join(f"`{name}` double, " for name in measures)
        self._joined = create_hourly_table(
            "joined", f"{measures_ddl}{CARS} bigint, {SPEED} double"
        )

    def sources(self) -> list[Source]:
        readings = Source(
            "env_readings",
            is_selected_measure(self._measures),
            FILE_ORDER,
            ["sensor_id"],
        )
        return [readings, _traffic_samples_source(CAR_VEHICLE_TYPE)]

    def transform(self, readings: DataFrame, samples: DataFrame) -> DataFrame:
        return union_by_name(
            [
                get_valid_readings_with_nan(readings, self._measures),
                get_valid_samples(samples, CAR_VEHICLE_TYPE),
            ]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df, is_reading = materialize(batch_df), isnotnull("measure")
        batch_aggregates = run_concurrently(
            self.spark,
            lambda: self._add_readings(batch_df.where(is_reading), batch_id),
            lambda: self._add_samples(batch_df.where(~is_reading), batch_id),
        )
        affected_hours = union_by_name(
            df.select(*_HOUR_KEYS) for df in batch_aggregates
        )
        file_means = self._file_sums.read(batch_id + 1, affected_hours).withColumn(
            "file_mean", file_mean()
        )
        environment = pivot_wide(file_means, ["site_id"], self._measures)
        traffic = self._flows.read(batch_id + 1, affected_hours).select(
            *_HOUR_KEYS, col("vehicles").alias(CARS), mean_speed_expr().alias(SPEED)
        )
        # A late NaN can invalidate the only mean of an hour that is already in the table.
        all_measures_null = coalesce(*self._measures).isNull()
        self._joined.upsert(
            join_on_time(environment, traffic, ["site_id"]),
            batch_id,
            delete_if=all_measures_null,
        )

    def result(self) -> DataFrame:
        return self._joined.read()

    def _add_readings(self, readings: DataFrame, batch_id: int) -> DataFrame:
        batch_sums = materialize(compute_site_file_means(readings, self._boxes))
        self._file_sums.merge(batch_sums, batch_id, **merged_file_sum_aggs())
        return batch_sums

    def _add_samples(self, samples: DataFrame, batch_id: int) -> DataFrame:
        batch_flows = materialize(
            aggregate_site_flows(
                self._counters.advance(samples, batch_id), self._crossings
            )
        )
        self._flows.merge(
            batch_flows, batch_id, **{name: F.sum(name) for name in FLOW_SUM_COLUMNS}
        )
        return batch_flows


def _traffic_samples_source(vehicle_type: str) -> Source:
    return Source("traffic_samples", col("vehicle_type") == vehicle_type, FILE_ORDER)
