"""A file source for feeding streaming jobs one micro-batch at a time."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from kerbside.sources.tables import SCHEMAS
from tests.builders import LAT, LON, make_arrow_table


class MicroBatchFeed:
    """A streaming source directory to which tests write one Parquet file per micro-batch."""

    def __init__(self, spark: SparkSession, parent_dir: Path, schema: str) -> None:
        self.folder = parent_dir / "feed"
        self.schema = schema
        self.folder.mkdir()
        reader = spark.readStream.schema(SCHEMAS.get(schema, schema)).option(
            "maxFilesPerTrigger", 1
        )
        self.stream = reader.parquet(str(self.folder))

    def drop(self, rows: Iterable[Sequence]) -> None:
        """Write `rows` as the next micro-batch."""
        batch_number = len(os.listdir(self.folder)) + 1
        pq.write_table(
            make_arrow_table(rows, self.schema), self.folder / f"{batch_number}.parquet"
        )
        os.utime(self.folder / f"{batch_number}.parquet", (batch_number, batch_number))

    def drop_no2(self, *readings: tuple[str, str]) -> None:
        """Write a micro-batch of NO2 readings for one sensor from (time of day, value) pairs."""
        self.drop(
            ("file", 0, 1, f"2025-10-20T{time_of_day}", "NO2_PT10S", value, LAT, LON)
            for time_of_day, value in readings
        )
