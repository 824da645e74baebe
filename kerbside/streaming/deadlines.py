"""Alerts for overdue files, which must fire even when a feed sends no data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, isnull, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kerbside.functions.times import to_instant, parse_coverage_end, from_instant
from kerbside.model import CAMPAIGNS, HOUR, Campaign
from kerbside.operators.checks import require_no_violations
from kerbside.operators.columns import union_by_name
from kerbside.session import add_package_to_worker_path
from kerbside.sources.folders import literal, make_folder
from kerbside.sources.manifest import FILE_KEY, build_delivery_manifest
from kerbside.sources.stored import BatchTable
from kerbside.streaming.deliveries import RECEIPT_ORDER
from kerbside.streaming.inbox import Source
from kerbside.streaming.job import StreamJob
from kerbside.workspace import materialize

OVERDUE, WITHDRAWN = "overdue", "withdrawn"

# Times are in microseconds. A notice holds the file's deadline if `is_owed`, and its arrival time otherwise.
_NOTICE_SCHEMA = "feed_id bigint, file_name string, micros bigint, is_owed boolean"
_EVENT_SCHEMA = "feed_id bigint, file_name string, event string, micros bigint"
_PENDING_FILES_SCHEMA = (
    "debts array<struct<file_name: string, deadline: bigint, is_reported: boolean>>"
)


class OverdueFiles(StreamJob):
    """Logs an `overdue` event when a file misses its deadline, and a `withdrawn` event if it arrives later.

    The deadline is the end of the file's slice or period plus `grace_period`, and is compared with the
    latest `received_at` across all feeds. Expected files are also streamed as input, so even a feed
    that never sends data has keyed state with a timeout at its next deadline. A file is removed from state
    when it arrives. Sites and campaigns may be added on restart, before their first files arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sites: DataFrame,
        campaigns: Sequence[Campaign] = CAMPAIGNS,
        grace_period: timedelta = 6 * HOUR,
    ) -> None:
        super().__init__(spark, folder)
        self._sites = sites
        self._campaigns = campaigns
        self._wait = grace_period
        schema = (
            "feed_id bigint, file_name string, event string, event_time timestamp_ntz"
        )
        self._log = BatchTable(spark, f"{folder}/log", schema)

    def sources(self) -> list[Source]:
        return [Source("delivery_files", lit(True), RECEIPT_ORDER, ["body"])]

    def transform(self, files: DataFrame) -> DataFrame:
        add_package_to_worker_path(self.spark)
        received = files.select(
            *FILE_KEY, unix_micros(to_instant(col("received_at"))).alias("micros")
        )
        is_expected = col("file_name").isin(
            [name for campaign in self._campaigns for name in campaign.files]
        )
        arrivals = received.where(is_expected).withColumn("is_owed", lit(False))
        # Watermarks have millisecond precision. Round up so the watermark passes a deadline exactly when `received_at` does.
        heartbeats = received.select(
            timestamp_micros(col("micros") + 999).alias("clock")
        )
        # Notices have a null `clock` so that Spark never drops them as late data.
        notices = union_by_name([self._owed(), arrivals, heartbeats]).withWatermark(
            "clock", "0 seconds"
        )
        events = (
            notices.where(isnull("clock"))
            .groupBy("feed_id")
            .applyInPandasWithState(
                _track_deadlines,
                _EVENT_SCHEMA,
                _PENDING_FILES_SCHEMA,
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        return events.withColumn("event_time", from_instant(timestamp_micros("micros")))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.append(self._log, batch_df, batch_id, "event_time")

    def result(self) -> DataFrame:
        return self._log.read()

    def outstanding(self) -> DataFrame:
        """Return the currently overdue files, each with its `deadline`."""
        is_open = every(col("event") == OVERDUE).alias("is_open")
        files = (
            self.result()
            .groupBy(*FILE_KEY)
            .agg(F.min("event_time").alias("deadline"), is_open)
        )
        return files.where("is_open").drop("is_open")

    def _owed(self) -> DataFrame:
        """Persist the deadlines of newly expected files and return a stream of all deadlines."""
        folder = f"{self.folder}/owed"
        make_folder(self.spark, folder)
        stored = self.spark.read.schema(_NOTICE_SCHEMA).parquet(literal(folder))
        deadline = to_instant(parse_coverage_end(col("file_name")) + lit(self._wait))
        new_files = build_delivery_manifest(self._sites, self._campaigns).join(
            stored, FILE_KEY, "left_anti"
        )
        new_files = materialize(
            new_files.withColumns(
                {"micros": unix_micros(deadline), "is_owed": lit(True)}
            )
        )
        if not new_files.isEmpty():
            require_no_violations(
                new_files.where(isnull("micros")).select(*FILE_KEY),
                "names without a deadline",
            )
            new_files.write.parquet(folder, "append")
        return self.spark.readStream.schema(_NOTICE_SCHEMA).parquet(literal(folder))


def _track_deadlines(
    feed: tuple, notices: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a feed's pending files from its notices, emit overdue and withdrawn events, and set the timeout."""
    pending = {
        name: (deadline, is_reported)
        for name, deadline, is_reported in (state.getOption or [[]])[0]
    }
    arrivals = []
    events = []
    watermark_micros = state.getCurrentWatermarkMs() * 1000
    for pdf in notices:
        for name, time, is_deadline in zip(
            *[pdf[column].tolist() for column in ("file_name", "micros", "is_owed")]
        ):
            if is_deadline:
                pending[name] = time, False
            else:
                arrivals.append((time, name))

    for time, name in sorted(arrivals):
        deadline, is_reported = pending.pop(name, (time, False))
        if time > deadline and not is_reported:
            events.append((*feed, name, OVERDUE, deadline))
        if time > deadline or is_reported:
            events.append((*feed, name, WITHDRAWN, time))
    for name, (deadline, is_reported) in pending.items():
        if deadline < watermark_micros and not is_reported:
            events.append((*feed, name, OVERDUE, deadline))
            pending[name] = deadline, True

    if pending:
        state.update(([(name, *entry) for name, entry in pending.items()],))
        if upcoming_deadlines := [
            deadline for deadline, is_reported in pending.values() if not is_reported
        ]:
            state.setTimeoutTimestamp(min(upcoming_deadlines) // 1000)
    else:
        state.remove()
    if events:
        yield pd.DataFrame(events, columns=[*FILE_KEY, "event", "micros"])
