"""Read and write files by explicit path from within Spark tasks.

Spark's built-in writers generate their own file names, and its readers list folders on the driver.
Here, a DataFrame specifies the files in a `path` column, qualified by `folders.qualify_path`.
Paths may point to a folder mounted on every node, or to HDFS, S3 or GCS.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from kerbside.session import add_package_to_worker_path
from kerbside.workspace import materialize


def resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to its file system and the path within that file system."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)([\w+.-]+):(?://([^/]*))?(/.*)?", path
    ).groups("")
    filesystem, root = _get_file_system(scheme, authority)
    return filesystem, root.rstrip("/") + uri_path


def read_file(path: str) -> bytes | None:
    """Return a file's bytes, or None if it does not exist."""
    filesystem, fs_path = resolve_path(path)
    try:
        with filesystem.open_input_stream(fs_path, compression=None) as stream:
            return stream.readall()
    except FileNotFoundError:
        return None


def write_file(path: str, content: bytes) -> None:
    """Write a file non-atomically. Use only for paths that have no readers yet."""
    filesystem, fs_path = resolve_path(path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    with filesystem.open_output_stream(fs_path, compression=None) as stream:
        stream.write(content)


def publish_file(path: str, content: bytes) -> None:
    """Write a file atomically, so readers see either the complete old file or the complete new one."""
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem, temp_fs_path = resolve_path(temp_path)
    try:
        write_file(temp_path, content)
        filesystem.move(temp_fs_path, f"{posixpath.dirname(temp_fs_path)}/{name}")
    finally:
        if filesystem.get_file_info(temp_fs_path).is_file:
            filesystem.delete_file(temp_fs_path)


def with_content(files: DataFrame, name: str = "content") -> DataFrame:
    """Add a column with the bytes at each `path`, or null if missing. Files are opened only if it is used."""

    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            for path in paths.to_pylist():
                yield pa.array([read_file(path)], pa.binary())

    add_package_to_worker_path(files.sparkSession)
    return files.withColumn(name, arrow_udf(read_contents, "binary")("path"))


def write_files(files: DataFrame) -> None:
    """Call `write_file` with each row's `path` and `content`. Intended for staging the output of a `Release`."""
    _with_file_writes(files, write_file).write.format("noop").mode("append").save()


def publish_files(files: DataFrame) -> DataFrame:
    """Call `publish_file` with each row's `path` and `content`, and return the rows without `content`."""
    return materialize(_with_file_writes(files, publish_file))


def _with_file_writes(
    files: DataFrame, write_fn: Callable[[str, bytes], None]
) -> DataFrame:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                write_fn(path.as_py(), content.as_py())
            yield batch.drop_columns("content")

    add_package_to_worker_path(files.sparkSession)
    binary_files = files.withColumn("content", col("content").cast("binary"))
    return binary_files.mapInArrow(write_partition, files.drop("content").schema)


@cache
def _get_file_system(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
