"""Ingest delivered JSON files into Parquet once, so downstream jobs do not have to reparse them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, isnan, isnull

from kerbside.functions.numbers import finite_or_null
from kerbside.functions.text import first_matching_label
from kerbside.model import ENVIRONMENT_PREFIX, MISSPELT_TRAFFIC_PREFIX, TRAFFIC_PREFIX
from kerbside.operators.cleaning import parse_readings, parse_samples
from kerbside.operators.skew import SkewAwareLookup
from kerbside.sources.envelopes import (
    ENVIRONMENT_FIELDS,
    SENSOR_FIELD,
    TRAFFIC_FIELDS,
    Field,
    read_envelopes,
)
from kerbside.sources.folders import list_entry_names
from kerbside.sources.manifest import FILE_KEY
from kerbside.sources.placed import SpatialPartitionedTable
from kerbside.sources.stored import BatchTable
from kerbside.workspace import materialize

LANDED = "landed"
EMPTY = "empty"
QUARANTINED = "quarantined"

_FILE_SCHEMA = "feed_id bigint, file_name string, received_at timestamp_ntz"


@dataclass(frozen=True)
class RecordKind:
    """The file name prefixes, source fields, parser and typed schema for one kind of record."""

    name: str
    prefixes: Sequence[str]
    fields: Sequence[Field]
    add_types: Callable[[DataFrame], DataFrame]
    schema: str

    def own_files(self, files: DataFrame) -> DataFrame:
        """Filter to files whose name starts with one of the prefixes, including unexpected deliveries."""
        return files.where(reduce(or_, map(col("file_name").startswith, self.prefixes)))


def _parse_landed_readings(records: DataFrame) -> DataFrame:
    reading_cols = {
        "reading": finite_or_null(col("reading")),
        "is_nan": isnan("reading"),
    }
    return parse_readings(records).withColumns(reading_cols)


def _parse_landed_samples(records: DataFrame) -> DataFrame:
    speed_cols = {"speed": finite_or_null(col("speed")), "speed_is_nan": isnan("speed")}
    return parse_samples(records).withColumns(speed_cols)


READINGS = RecordKind(
    name="readings",
    prefixes=[ENVIRONMENT_PREFIX],
    fields=[SENSOR_FIELD, *ENVIRONMENT_FIELDS],
    add_types=_parse_landed_readings,
    schema=(
        "sensor_id bigint, event_time timestamp_ntz, param string, reading double, is_nan boolean, "
        "lat double, lon double"
    ),
)
SAMPLES = RecordKind(
    name="samples",
    prefixes=[TRAFFIC_PREFIX, MISSPELT_TRAFFIC_PREFIX],
    fields=TRAFFIC_FIELDS,
    add_types=_parse_landed_samples,
    schema=(
        "event_time timestamp_ntz, location_name string, zone_id string, vehicle_type string, "
        "counter_value bigint, speed double, speed_is_nan boolean"
    ),
)


class LandingZone:
    """Storage for one kind of record, its quarantined files and a ledger of processed files.

    Each batch parses the files missing from the ledger and writes their records and any malformed
    file entries to one table, distinguished by `outcome`. The ledger write commits the batch, so
    reruns and restarts never ingest a file twice. A quarantined file is retried when it is
    redelivered.
    """

    def __init__(self, spark: SparkSession, output_dir: str, kind: RecordKind) -> None:
        self._kind = kind
        base_dir = f"{output_dir}/{kind.name}"
        record_schema = f"{_FILE_SCHEMA}, pos bigint, {kind.schema}, outcome string"
        self._unpacked = BatchTable(spark, f"{base_dir}/records", record_schema)
        self._ledger = BatchTable(
            spark, f"{base_dir}/ledger", f"{_FILE_SCHEMA}, outcome string"
        )
        spatial_schema = f"feed_id bigint, file_name string, pos bigint, {kind.schema}"
        self._placed = SpatialPartitionedTable(
            spark, f"{base_dir}/by_place", spatial_schema
        )

    def land(self, files: DataFrame) -> None:
        """Ingest newly delivered files of this record kind."""
        batch_id = self._ledger.next_batch()
        files = self._kind.own_files(files).select(*FILE_KEY, "received_at", "body")
        if batch_id > 0:
            # Find the pending file keys first to keep file contents out of the ledger join's shuffle.
            files = SkewAwareLookup(materialize(self._unsettled(files)), FILE_KEY).join(
                files, "left_semi"
            )

        outcome = first_matching_label(
            {QUARANTINED: col("broken"), EMPTY: isnull("pos")}, LANDED
        )
        records = self._kind.add_types(read_envelopes(files, self._kind.fields))
        # Partitioning by outcome would force each task to sort all its records before writing.
        self._unpacked.write(records.withColumn("outcome", outcome), batch_id)
        is_first_in_file = isnull("pos") | (col("pos") == 0)
        self._ledger.write(
            self._unpacked.read(batch_id, batch_id + 1).where(is_first_in_file),
            batch_id,
        )

    def records(self) -> DataFrame:
        """Return all landed records, with `pos` giving each record's position in its source file."""
        return self._landed(0, self._ledger.next_batch()).drop("received_at", "outcome")

    def by_place(self) -> SpatialPartitionedTable:
        """Append any new batches to the readings table partitioned by day and location, and return it."""
        start_batch = self._placed.next_batch()
        end_batch = self._ledger.next_batch()
        if start_batch < end_batch:
            self._placed.write(self._landed(start_batch, end_batch), end_batch - 1)
        return self._placed

    def quarantine(self) -> DataFrame:
        """Return the feed and name of each malformed file that has no valid redelivery."""
        return self._attempts().where("only_broken").select(*FILE_KEY)

    def _attempts(self) -> DataFrame:
        all_attempts_failed = bool_and(col("outcome") == QUARANTINED).alias(
            "only_broken"
        )
        return (
            self._ledger.read()
            .groupBy(*FILE_KEY)
            .agg(all_attempts_failed, F.max("received_at").alias("tried"))
        )

    def _unsettled(self, files: DataFrame) -> DataFrame:
        """Return the keys of files that are not in the ledger, or are quarantined and since redelivered."""
        received_at = col("received_at")
        last_received_at = col("tried")
        is_newer = coalesce(received_at > last_received_at, received_at.isNotNull())
        file_status_df = files.drop("body").join(self._attempts(), FILE_KEY, "left")
        return file_status_df.where(
            isnull("only_broken") | (col("only_broken") & is_newer)
        ).select(*FILE_KEY)

    def _landed(self, start_batch: int, end_batch: int) -> DataFrame:
        """Read the landed records of batches in the range [start_batch, end_batch).

        The oldest batches may be partitioned by outcome, in which case they are read separately.
        """
        table = self._unpacked
        first_unpartitioned_batch = start_batch
        for batch_id, batch_dir in sorted(table.batches(start_batch, end_batch)):
            if any(
                name.endswith(".parquet")
                for name in list_entry_names(table.spark, batch_dir)
            ):
                break
            first_unpartitioned_batch = batch_id + 1
        df = table.read(first_unpartitioned_batch, end_batch)
        if start_batch < first_unpartitioned_batch:
            df = df.unionByName(table.read(start_batch, first_unpartitioned_batch))
        return df.where(col("outcome") == LANDED)
