"""Count vehicles incrementally, persisting each counter's last value between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from kerbside.functions.times import floor_time
from kerbside.model import CAR_VEHICLE_TYPE
from kerbside.operators.cleaning import COUNTER_KEY, get_valid_samples
from kerbside.operators.columns import union_by_name
from kerbside.operators.counters import vehicle_count_expr, with_counter_deltas
from kerbside.operators.series import OrderedSeries, last_in_file_order
from kerbside.operators.skew import SkewAwareLookup
from kerbside.sources.stored import BatchTable, KeyedTable
from kerbside.workspace import materialize

_COUNTER_SCHEMA = (
    "location_name string, zone_id string, vehicle_type string, counter_value bigint"
)
_HOUR_KEY = ["location_name", "zone_id", "datetime"]
_HOUR_SCHEMA = (
    "location_name string, zone_id string, datetime timestamp_ntz, "
    "samples bigint, cars bigint, last_counter_value bigint"
)


class CounterStateStore:
    """Persists the last value of every counter between numbered batches of samples.

    State never expires, because evicting a counter would lose its next increment. It is stored in
    a table rather than in per-key streaming state so that the samples of a hot key can still be
    distributed across many tasks.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._last_values = KeyedTable(spark, folder, _COUNTER_SCHEMA, COUNTER_KEY)

    def advance(self, samples: DataFrame, batch_id: int) -> DataFrame:
        """Update the state and return the increments for the next batch in file order.

        Idempotent: replaying a batch starts from the same state and returns the same increments.
        """
        last_value = last_in_file_order("counter_value").alias("counter_value")
        new_state = materialize(samples.groupBy(*COUNTER_KEY).agg(last_value))
        previous_state = self._last_values.read(
            before=batch_id, only=new_state.select(*COUNTER_KEY)
        )
        self._last_values.upsert(new_state, batch_id)
        # State rows have a null source file, so they sort before every sample of their counter.
        combined = union_by_name(
            [samples, previous_state.withColumn("pos", lit(-1).cast("bigint"))]
        )
        return with_counter_deltas(
            OrderedSeries.in_file_order(combined, COUNTER_KEY)
        ).where(col("pos") >= 0)


class TrafficLoader:
    """Incrementally loads files into hourly totals per crossing and lane.

    A counter's files must be loaded in file name order. Each run writes the counter state and hourly
    totals first, then commits by recording its files. Uncommitted runs are ignored, so retrying an
    interrupted run never double-counts a file.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, vehicle_type: str = CAR_VEHICLE_TYPE
    ) -> None:
        self._vehicle_type = vehicle_type
        self._counters = CounterStateStore(spark, f"{output_dir}/counters")
        self._hours = KeyedTable(
            spark, f"{output_dir}/hours", _HOUR_SCHEMA, _HOUR_KEY, time="datetime"
        )
        self._loaded = BatchTable(
            spark, f"{output_dir}/loaded_files", "source_file string"
        )

    def load(self, records: DataFrame) -> None:
        """Load the records from files that no previous run has loaded."""
        batch_id = self._loaded.next_batch()
        new_files = materialize(
            records.select("source_file").distinct().subtract(self._loaded.read())
        )
        records = SkewAwareLookup(new_files, ["source_file"]).join(records, "left_semi")
        samples = get_valid_samples(records, self._vehicle_type, with_speed=False)
        increments = self._counters.advance(samples, batch_id)
        by_hour = increments.withColumn(
            "datetime", floor_time(col("event_time"))
        ).groupBy(*_HOUR_KEY)
        batch_totals = by_hour.agg(
            count("*").alias("samples"),
            F.sum(vehicle_count_expr()).alias("cars"),
            last_in_file_order("counter_value").alias("newer_value"),
        )
        self._hours.merge(
            materialize(batch_totals),
            batch_id,
            samples=F.sum("samples"),
            cars=F.sum("cars"),
            last_counter_value=coalesce(
                F.max("newer_value"), F.max("last_counter_value")
            ),
        )
        self._loaded.write(new_files, batch_id)

    def hours(self) -> DataFrame:
        """Return the hourly totals as of the last committed run."""
        return self._hours.read(before=self._loaded.next_batch())
