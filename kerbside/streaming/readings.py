"""Streaming jobs for environment records, which may arrive in any order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    window,
)

from kerbside.functions.times import slot_number
from kerbside.model import DAY, HIGH_NO2_THRESHOLD, HOUR
from kerbside.operators.cleaning import (
    is_selected_measure,
    sensor_readings,
    get_valid_readings,
)
from kerbside.operators.series import FILE_ORDER
from kerbside.operators.sites import SiteBoxes
from kerbside.operators.skew import (
    SkewAwareLookup,
    split_skewed_groups,
    estimate_num_partitions,
)
from kerbside.sources.stored import BatchTable, KeyedTable, build_day_pruning_filter
from kerbside.streaming.inbox import Source
from kerbside.streaming.job import StreamJob
from kerbside.workspace import materialize, materialize_as_files

_SENSOR_DAY_KEYS = ["day", "sensor_id"]


class DistinctReadings(StreamJob):
    """Deduplicates and appends readings, no matter how late a gateway resends them.

    `dropDuplicates` would keep every reading ever seen in executor state and send all duplicates of a
    hot key to one task. Instead, each batch is deduplicated against the stored table: it reads only the
    files for its days and is compared only with the stored readings for its sensors and hours.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "sensor_id bigint, event_time timestamp_ntz, measure string, reading double, day bigint"
        self._readings = BatchTable(spark, f"{folder}/readings", schema)

    def sources(self) -> list[Source]:
        return [_sensor_readings_source()]

    def transform(self, records: DataFrame) -> DataFrame:
        readings = sensor_readings(records).withColumn(
            "day", slot_number(col("event_time"), DAY)
        )
        return readings.select(*self._readings.columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize_as_files(batch_df)
        split = split_skewed_groups(batch_df, _SENSOR_DAY_KEYS)
        prededuplicated = (
            batch_df
            if split.crowded is None
            else split.ordinary.unionByName(split.crowded.distinct())
        )
        candidates = prededuplicated.withColumn("is_new", lit(True))
        if batch_id > 0:
            candidates = candidates.unionByName(
                self._known(batch_df, batch_id).withColumn("is_new", lit(False))
            )
        # A single shuffle both co-locates duplicates and clusters the readings by day for the write.
        num_partitions = estimate_num_partitions(
            self.spark, split.ordinary_rows + split.crowded_rows
        )
        keys = [*_SENSOR_DAY_KEYS, "event_time", "measure"]
        partitioned = (
            candidates.repartitionByRange(num_partitions, *keys)
            if num_partitions
            else candidates.repartitionByRange(*keys)
        )
        deduplicated = partitioned.groupBy(*batch_df.columns).agg(
            bool_and("is_new").alias("is_new")
        )
        self._readings.write(deduplicated.where("is_new"), batch_id, ["day"])

    def result(self) -> DataFrame:
        return self._readings.read().drop("day")

    def _known(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored readings for the sensors and hours present in the batch."""
        # A bitmask instead of a row per hour keeps the lookup small enough to avoid shuffling stored readings.
        hour = (slot_number(col("event_time")) % (DAY // HOUR)).cast("int")
        hour_bit = call_function("shiftleft", lit(1), hour)
        hour_masks = materialize(
            batch_df.groupBy(*_SENSOR_DAY_KEYS).agg(bit_or(hour_bit).alias("hours"))
        )
        stored = self._readings.read(before=batch_id).where(
            build_day_pruning_filter(hour_masks.select("day"))
        )
        return SkewAwareLookup(hour_masks, _SENSOR_DAY_KEYS).join(
            stored, "left_semi", col("hours").bitwiseAND(hour_bit) != 0
        )


class No2Alerts(StreamJob):
    """Maintains alerts for one-hour sliding windows in which most of a site's NO2 readings exceed `threshold`.

    An alert is retracted if later data leaves the high readings without a majority.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        site_index: SiteBoxes,
        threshold: float = HIGH_NO2_THRESHOLD,
        min_readings: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self._boxes = site_index
        self._threshold = threshold
        self._min_readings = min_readings
        schema = (
            "site_id bigint, window_start timestamp_ntz, readings bigint, high_readings bigint, "
            "mean_no2 double"
        )
        self._alerts = KeyedTable(
            spark, f"{folder}/alerts", schema, ["site_id", "window_start"]
        )

    def sources(self) -> list[Source]:
        return [
            Source(
                "env_readings", is_selected_measure(["NO2"]), FILE_ORDER, ["sensor_id"]
            )
        ]

    def transform(self, records: DataFrame) -> DataFrame:
        windows = (
            self._boxes.assign(get_valid_readings(records, ["NO2"]))
            .groupBy("site_id", window("event_time", "60 minutes", "15 minutes"))
            .agg(
                count("*").alias("readings"),
                count_if(col("reading") > self._threshold).alias("high_readings"),
                avg("reading").alias("mean_no2"),
            )
        )
        # Counts only increase, so a window below these minimums has never raised an alert to retract.
        meets_min_counts = (
            least(col("readings"), 2 * col("high_readings") - 1) >= self._min_readings
        )
        return windows.where(meets_min_counts).withColumn(
            "window_start", col("window.start")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.upsert(
            batch_df, batch_id, delete_if=2 * col("high_readings") <= col("readings")
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


class SensorSessions(StreamJob):
    """Sessionizes each sensor's readings, ending a session after more than `gap` of inactivity.

    A session window would require a watermark or rewrite all sessions in every batch. Instead, each batch
    is aggregated to one interval per sensor and `gap`-sized time bucket, and these few intervals are merged
    with the stored sessions within `gap` of them. A late reading can therefore merge two sessions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = 2 * HOUR
    ) -> None:
        super().__init__(spark, folder)
        self._gap = gap
        schema = "sensor_id bigint, first_time timestamp_ntz, last_time timestamp_ntz, readings bigint"
        self._sessions = KeyedTable(
            spark, f"{folder}/sessions", schema, ["sensor_id", "first_time"]
        )

    def sources(self) -> list[Source]:
        return [_sensor_readings_source()]

    def transform(self, records: DataFrame) -> DataFrame:
        return sensor_readings(records).select("sensor_id", "event_time")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        event_time = col("event_time")
        new_intervals = materialize(
            batch_df.groupBy(
                "sensor_id", slot_number(event_time, self._gap).alias("slot")
            )
            .agg(
                F.min(event_time).alias("first_time"),
                F.max(event_time).alias("last_time"),
                count("*").alias("readings"),
            )
            .drop("slot")
        )
        merge_bounds = new_intervals.groupBy("sensor_id").agg(
            (F.min("first_time") - lit(self._gap)).alias("reach_from"),
            (F.max("last_time") + lit(self._gap)).alias("reach_to"),
        )
        overlaps_bounds = (col("last_time") >= col("reach_from")) & (
            col("first_time") <= col("reach_to")
        )
        stored = SkewAwareLookup(merge_bounds, ["sensor_id"]).join(
            self._sessions.read(batch_id), "left_semi", overlaps_bounds
        )
        intervals = new_intervals.withColumn("is_new", lit(True)).unionByName(
            stored.withColumn("is_new", lit(False))
        )
        self._sessions.upsert(
            self._changes(intervals), batch_id, delete_if=col("absorbed")
        )

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _changes(self, intervals: DataFrame) -> DataFrame:
        """Return sessions containing a new interval, plus the stored sessions merged into them (`absorbed`)."""
        sensor_window = Window.partitionBy("sensor_id").orderBy("first_time", "is_new")
        prior_max_end = F.max("last_time").over(
            sensor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = coalesce(
            col("first_time") - prior_max_end > lit(self._gap), lit(True)
        )
        session_window = Window.partitionBy("sensor_id", "session")
        session_columns = {
            "last_time": F.max("last_time").over(session_window),
            "readings": F.sum("readings").over(session_window),
            "changed": bool_or("is_new").over(session_window),
            "absorbed": ~col("opens") & ~col("is_new"),
        }
        return (
            intervals.withColumn("opens", is_session_start)
            .withColumn("session", count_if("opens").over(sensor_window))
            .withColumns(session_columns)
            .where((col("opens") & col("changed")) | col("absorbed"))
        )


def _sensor_readings_source() -> Source:
    return Source(
        "env_readings",
        is_selected_measure() & isnotnull("sensor_id"),
        FILE_ORDER,
        ["lat", "lon"],
    )
