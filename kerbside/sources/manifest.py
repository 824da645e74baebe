"""Build the manifest of expected feed files, locate delivered files, and detect missing ones."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, timestamp_millis
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.model import Campaign
from kerbside.operators.columns import cross_join_values
from kerbside.operators.skew import SkewAwareLookup
from kerbside.session import add_package_to_worker_path, get_shuffle_partitions
from kerbside.sources.folders import qualify_path
from kerbside.sources.named_files import resolve_path, with_content
from kerbside.workspace import materialize

FILE_KEY = ["feed_id", "file_name"]

_FOUND_FILE_SCHEMA = pa.schema(
    {
        "feed_id": pa.int64(),
        "file_name": pa.string(),
        "path": pa.string(),
        "size": pa.int64(),
        "modified_ms": pa.int64(),
    }
)

# Maximum zero-padded width of the feed ID in a folder name.
_FEED_DIGITS = 10

# Approximate number of JSON bytes parsed per task.
_TASK_BYTES = 2**26


def build_delivery_manifest(
    sites: DataFrame, campaigns: Sequence[Campaign]
) -> DataFrame:
    """Return one row per expected campaign file for each feed that serves a site."""
    file_names = sorted({name for campaign in campaigns for name in campaign.files})
    return cross_join_values(
        sites.select("feed_id").distinct(), "file_name", file_names
    )


def find_missing_deliveries(
    files: DataFrame, sites: DataFrame, campaigns: Sequence[Campaign]
) -> DataFrame:
    """Return the expected files that were not delivered, without reading any file content."""
    return build_delivery_manifest(sites, campaigns).join(
        files.select(*FILE_KEY), FILE_KEY, "left_anti"
    )


def find_in_table(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Filter a table of delivered files to those listed in the manifest."""
    return SkewAwareLookup(manifest.select(*FILE_KEY), FILE_KEY).join(
        files, "left_semi"
    )


def find_in_folder(folder: str, manifest: DataFrame, feed_id: int = 0) -> DataFrame:
    """Return the manifest files found in a delivery folder as a table of delivered files.

    Each feed's files are stored in `<folder>/feed_<number>`; files for `feed_id` may also be directly
    in `folder`. Tasks look up each file by name instead of listing folders, so the cost does not grow
    with files from other weeks and no file names are collected to the driver. A file is opened only
    if its `body` is used.
    """
    spark = manifest.sparkSession
    add_package_to_worker_path(spark)
    by_feed = manifest.repartition(get_shuffle_partitions(spark), "feed_id").groupBy(
        "feed_id"
    )
    expected = by_feed.agg(collect_set("file_name").alias("names"))
    probe = partial(_probe_files, qualify_path(spark, folder), feed_id)
    found = materialize(
        expected.mapInArrow(probe, from_arrow_schema(_FOUND_FILE_SCHEMA))
    )
    num_partitions = max(
        get_shuffle_partitions(spark),
        (found.agg(F.sum("size")).first()[0] or 0) // _TASK_BYTES,
    )
    return with_content(found.repartition(num_partitions, *FILE_KEY)).select(
        *FILE_KEY,
        timestamp_millis("modified_ms").cast("timestamp_ntz").alias("received_at"),
        col("content").cast("string").alias("body"),
    )


def _probe_files(
    folder: str, loose_feed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_path(folder)
    for batch in batches:
        for feed_id, names in zip(*batch.to_pydict().values()):
            candidates = dict.fromkeys(
                f"/feed_{feed_id:0{digits + 1}}" for digits in range(_FEED_DIGITS)
            )
            subdirs = [
                path
                for path in candidates
                if filesystem.get_file_info(root + path).type == FileType.Directory
            ]
            rows = {}
            for subdir in subdirs + [""] * (feed_id == loose_feed):
                for name, info in zip(
                    names,
                    filesystem.get_file_info(
                        [f"{root}{subdir}/{name}" for name in names]
                    ),
                ):
                    if info.is_file and name not in rows:
                        row = (
                            feed_id,
                            name,
                            f"{folder}{subdir}/{name}",
                            info.size,
                            info.mtime_ns // 10**6,
                        )
                        rows[name] = dict(zip(_FOUND_FILE_SCHEMA.names, row))
            yield pa.RecordBatch.from_pylist(list(rows.values()), _FOUND_FILE_SCHEMA)
