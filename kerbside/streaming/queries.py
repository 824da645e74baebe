"""Streaming jobs, backfilled from the tables in a data directory over several micro-batches.

When rerun with the same `output_dir`, a job resumes where it stopped and processes newly added
rows. Without `output_dir`, each call starts an independent job under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.sites import SiteBoxes
from kerbside.sources.tables import read_table, read_tables
from kerbside.streaming.counters import CounterIncrements, HourlyStreamJoin
from kerbside.streaming.deadlines import OverdueFiles
from kerbside.streaming.readings import DistinctReadings, No2Alerts, SensorSessions
from kerbside.workspace import resolve_output_dir


def _get_stream_dir(spark: SparkSession, output_dir: str | None, job: str) -> str:
    return f"{resolve_output_dir(spark, output_dir)}/streams/{job}"
