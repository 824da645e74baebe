"""Count vehicles from counter files that may arrive late or be delivered more than once.

Processing an old file in arrival order makes its counters decrease, which is treated as a reset and adds
their full value. To prevent this, Spark's keyed state tracks a high-water mark per counter: the file,
position and value of its last accepted sample. Only samples past the high-water mark are counted.

Raw samples bypass the stateful operator, which sends all rows of a key to a single task. The scan
pre-aggregates them to the last sample per counter and arrival, and the operator emits the high-water mark
in effect before that arrival. Samples are then validated against these marks in blocks, across many tasks.

Rejected samples and the boundaries of accepted segments are persisted. `corrections` computes the effect
of a late file from these two small tables, without reading the increments.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kerbside.functions.numbers import finite_or_null
from kerbside.functions.times import to_instant, floor_time
from kerbside.model import CAR_VEHICLE_TYPE
from kerbside.operators.cleaning import COUNTER_KEY, get_valid_samples
from kerbside.operators.columns import union_by_name
from kerbside.operators.counters import (
    vehicle_count_expr,
    with_counter_deltas,
    filter_positive_deltas,
)
from kerbside.operators.series import FILE_ORDER, OrderedSeries
from kerbside.operators.skew import SkewAwareLookup
from kerbside.plans.deliveries.landing import SAMPLES
from kerbside.plans.traffic import splicing
from kerbside.session import run_concurrently, add_package_to_worker_path
from kerbside.sources.envelopes import TRAFFIC_FIELDS, read_envelopes
from kerbside.sources.stored import BatchTable, KeyedTable
from kerbside.sources.tables import SCHEMAS
from kerbside.streaming.amendments import AmendedJob
from kerbside.streaming.counters import INCREMENT_SCHEMA
from kerbside.streaming.inbox import Source
from kerbside.workspace import materialize, materialize_as_files

# The traffic_samples records, each with the `turn` (arrival order) of its file.
ARRIVALS_TABLE = "traffic_arrivals"
ARRIVALS_SCHEMA = f"turn bigint, {SCHEMAS['traffic_samples']}"

_ARRIVAL_KEY = ["turn", "source_file"]
_COUNT_COLUMNS = ("accepted", "refused", "cars")
_HIGH_WATER_MARK_COLUMNS = ["mark_file", "mark_pos", "mark_value"]
_STATE_SCHEMA = "mark_file string, mark_pos bigint, mark_value bigint"
_PRIOR_WATERMARK_SCHEMA = (
    "location_name string, zone_id string, vehicle_type string, turn bigint, source_file string, "
    + _STATE_SCHEMA
)
_PRIOR_WATERMARK_COLUMNS = pd.Index(
    [*COUNTER_KEY, *_ARRIVAL_KEY, *_HIGH_WATER_MARK_COLUMNS]
)
_FILE_STATUS_SCHEMA = "source_file string, turn bigint, verdict string, accepted bigint, refused bigint, cars bigint"
_AMENDMENT_SCHEMA = (
    "source_file string, pos bigint, location_name string, zone_id string, "
    "event_time timestamp_ntz, speed double, change bigint"
)


class TrafficFileValidator(AmendedJob):
    """Appends the increments of accepted samples and records a status for each file arrival.

    A sample is rejected if its counter has already accepted it or a later one in file order. An arrival is
    `repeated` if the file was received before, `late` if any of its samples is rejected, and `ok` otherwise.
    Files may arrive in any order. Batches must be ordered by `turn` and may end partway through a file.
    An amendment is a signed `change` to a sample's vehicle count, to be added to any total that includes it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, vehicle_type: str = CAR_VEHICLE_TYPE
    ) -> None:
        super().__init__(spark, folder, _AMENDMENT_SCHEMA)
        self._vehicle_type = vehicle_type
        self._increments = BatchTable(
            spark, f"{folder}/increments", f"turn bigint, {INCREMENT_SCHEMA}"
        )
        self._verdicts = KeyedTable(
            spark, f"{folder}/verdicts", _FILE_STATUS_SCHEMA, ["source_file", "turn"]
        )
        self._refused = BatchTable(
            spark, f"{folder}/refused", f"turn bigint, {splicing.SAMPLE_SCHEMA}"
        )
        self._stretches = BatchTable(
            spark, f"{folder}/stretches", splicing.SEGMENT_SCHEMA
        )

    def sources(self) -> list[Source]:
        return [
            Source(
                ARRIVALS_TABLE,
                lit(True),
                [*_ARRIVAL_KEY, "pos"],
                own_schema=ARRIVALS_SCHEMA,
            )
        ]

    def transform(self, records: DataFrame) -> DataFrame:
        add_package_to_worker_path(self.spark)
        samples = get_valid_samples(records, self._vehicle_type)
        by_counter = _prededuplicate_rows(
            samples, [*COUNTER_KEY, *_ARRIVAL_KEY], ["pos", "counter_value"]
        ).groupBy(*COUNTER_KEY)
        high_water_marks = by_counter.applyInPandasWithState(
            _advance_watermark,
            _PRIOR_WATERMARK_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        # Include the arrivals themselves so that a file with no valid samples still gets a status.
        return union_by_name(
            [
                samples,
                high_water_marks,
                _prededuplicate_rows(records, _ARRIVAL_KEY, ["pos"]).drop("pos"),
            ]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Parquet lets us read the few high-water mark and arrival rows without scanning all samples.
        batch_df = materialize_as_files(batch_df)
        join_keys = [*COUNTER_KEY, *_ARRIVAL_KEY]
        high_water_marks = SkewAwareLookup(
            batch_df.where(isnotnull("mark_file")).select(
                *join_keys, *_HIGH_WATER_MARK_COLUMNS
            ),
            join_keys,
        )
        samples = high_water_marks.join(
            batch_df.where(isnotnull("pos")).drop(*_HIGH_WATER_MARK_COLUMNS), "left"
        )
        # A null high-water mark sorts before every position.
        is_new = struct(*FILE_ORDER) > struct("mark_file", "mark_pos")
        samples = samples.withColumn("is_new", is_new).drop("mark_file", "mark_pos")
        if not high_water_marks.fits_broadcast:
            # Materialize so that each consumer below does not repeat the join's shuffle and sort.
            samples = materialize_as_files(samples)
        series = OrderedSeries.in_file_order(
            samples.where("is_new"), COUNTER_KEY, batch_df.count()
        )
        accepted = materialize_as_files(
            with_counter_deltas(series, carried=col("mark_value"))
        )
        rejected = samples.where(~col("is_new"))
        count_dfs = [
            accepted.select(
                *_ARRIVAL_KEY,
                lit(1).alias("accepted"),
                vehicle_count_expr().alias("cars"),
            ),
            rejected.select(*_ARRIVAL_KEY, lit(1).alias("refused")),
        ]
        increments = filter_positive_deltas(accepted).withColumn(
            "speed", finite_or_null(col("speed"))
        )
        run_concurrently(
            self.spark,
            lambda: self.append(self._increments, increments, batch_id, "event_time"),
            lambda: self._refused.write(rejected, batch_id),
            lambda: self._stretches.write(splicing.build_segments(accepted), batch_id),
            lambda: self._judge(
                batch_df.where(isnull("vehicle_type")).select(*_ARRIVAL_KEY),
                count_dfs,
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        return self._verdicts.read()

    def increments(self) -> DataFrame:
        """Return the positive increments of all accepted samples."""
        return self._increments.read()

    def refused(self) -> DataFrame:
        """Return every rejected sample, once for each `turn` in which it arrived."""
        return self._refused.read()

    def corrections(self) -> DataFrame:
        """Return the samples whose `vehicles` would differ from the `issued` count if no file had been late.

        Reads as of the last committed micro-batch, so it is safe to call while the stream is running.
        """
        return self._spliced(self.committed_batches())

    def changes(self, since: int, before: int) -> DataFrame:
        # An uncounted sample precedes its counter's high-water mark, so samples accepted later cannot change its effect.
        affected_counters = SkewAwareLookup(
            materialize(
                self._refused.read(since, before).select(*COUNTER_KEY).distinct()
            ),
            COUNTER_KEY,
        )

        def compute_signed_changes(num_batches: int, sign: int) -> DataFrame:
            change = sign * (col("vehicles") - col("issued"))
            return self._spliced(num_batches, affected_counters).withColumn(
                "change", change
            )

        signed_changes = union_by_name(
            run_concurrently(
                self.spark,
                lambda: compute_signed_changes(before, 1),
                lambda: compute_signed_changes(since, -1),
            )
        )
        by_sample = signed_changes.groupBy(
            *FILE_ORDER, "location_name", "zone_id", "event_time", "speed"
        )
        return by_sample.agg(F.sum("change").alias("change")).where(col("change") != 0)

    def amended(self) -> DataFrame:
        """Return `issued_cars` and the amended `cars` for each lane and hour where either is positive."""
        issued = self._increments.read(before=self.committed_batches())
        entries = union_by_name([issued, self.amendments()]).fillna(
            0, ["increment", "change"]
        )
        by_lane_hour = entries.groupBy(
            "location_name", "zone_id", floor_time(col("event_time")).alias("datetime")
        )
        totals = by_lane_hour.agg(
            F.sum("increment").alias("issued_cars"),
            F.sum(col("increment") + col("change")).alias("cars"),
        )
        return totals.where(greatest("issued_cars", "cars") > 0)

    def _spliced(
        self, num_batches: int, counters: SkewAwareLookup | None = None
    ) -> DataFrame:
        stored_dfs = [
            table.read(before=num_batches) for table in (self._refused, self._stretches)
        ]
        rejected, segments = (
            [counters.join(df, "left_semi") for df in stored_dfs]
            if counters
            else stored_dfs
        )
        return splicing.reconcile_late_samples(
            splicing.find_uncounted_samples(rejected, segments), segments
        )

    def _judge(
        self, arrivals: DataFrame, count_dfs: Sequence[DataFrame], batch_id: int
    ) -> None:
        prior_statuses = self._verdicts.read(
            batch_id, only=arrivals.select("source_file")
        )
        combined = union_by_name(
            [arrivals.withColumn("is_current", lit(True)), prior_statuses, *count_dfs]
        )
        count_aggs = [
            coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS
        ]
        arrival_totals = combined.groupBy(*_ARRIVAL_KEY).agg(
            *count_aggs, bool_or("is_current").alias("is_current")
        )
        is_redelivery = col("turn") > F.min("turn").over(
            Window.partitionBy("source_file")
        )
        status = (
            when(is_redelivery, "repeated")
            .when(col("refused") > 0, "late")
            .otherwise("ok")
        )
        self._verdicts.upsert(
            arrival_totals.withColumn("verdict", status).where("is_current"), batch_id
        )


def parse_arrivals(files: DataFrame) -> DataFrame:
    """Parse delivered counter files into records, using the receipt time in microseconds as `turn`.

    A copy such as `... (1).json` counts as a redelivery of the original. Malformed files are ignored.
    """
    original_name = regexp_replace("file_name", r" \(\d+\)(?=\.json\z)", "")
    arrival_columns = {
        "turn": unix_micros(to_instant(col("received_at"))),
        "source_file": format_string("feed_%d/%s", "feed_id", original_name),
        "pos": coalesce("pos", lit(0)),
    }
    records = read_envelopes(SAMPLES.own_files(files), TRAFFIC_FIELDS).where(
        ~col("broken")
    )
    return records.withColumns(arrival_columns).select(
        *arrival_columns, *[field.column for field in TRAFFIC_FIELDS]
    )


def _prededuplicate_rows(
    df: DataFrame, key_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Partially deduplicate a stream without a shuffle, keeping the highest `pos` per key in each Arrow batch."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch).sort_by("pos").group_by(key_columns, use_threads=False)
            )
            latest = groups.aggregate([(name, "last") for name in value_columns])
            latest = latest.rename_columns(
                {f"{name}_last": name for name in value_columns}
            )
            yield from latest.select(batch.schema.names).to_batches()

    projected = df.select(*key_columns, *value_columns)
    return projected.mapInArrow(deduplicate_batches, projected.schema.simpleString())


def _advance_watermark(
    counter: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Advance a counter's high-water mark over a batch and emit the mark preceding each arrival, if any."""
    last_samples = {}
    for pdf in parts:
        for arrival_order, file, *sample in zip(
            *[pdf[name].tolist() for name in (*_ARRIVAL_KEY, "pos", "counter_value")]
        ):
            last_samples[arrival_order, file] = max(
                sample, last_samples.get((arrival_order, file), sample)
            )
    high_water_mark, prior_marks = state.getOption, []
    for (arrival_order, file), (pos, value) in sorted(last_samples.items()):
        if high_water_mark:
            prior_marks.append((*counter, arrival_order, file, *high_water_mark))
        if not high_water_mark or (file, pos) > high_water_mark[:2]:
            high_water_mark = file, pos, value
    state.update(high_water_mark)
    if prior_marks:
        yield pd.DataFrame(prior_marks, columns=_PRIOR_WATERMARK_COLUMNS, dtype=object)
