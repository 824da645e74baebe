"""List, read and rename files and directories on any file system that Spark supports."""

from __future__ import annotations

import re
from contextlib import closing

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, regexp_extract, regexp_replace

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# On local mounts, Hadoop would write a checksum next to each file and reject the file once it is edited.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a directory's files and subdirectories; empty if the directory does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(path)]
        if fs.isDirectory(path)
        else []
    )


def numbers_in(spark: SparkSession, folder: str, prefix: str = "") -> list[int]:
    """List the numeric suffixes of directory entries named `<prefix><number>`, in ascending order."""
    matches = [
        re.fullmatch(rf"{prefix}(\d+)", name)
        for name in list_entry_names(spark, folder)
    ]
    return sorted(int(match[1]) for match in matches if match)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with the scheme, host and working directory that Spark's readers and writers would use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory, failing if the destination exists."""
    (fs, src), (_, dst) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"cannot move {path} to {new_path}")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if the path exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by `write_text_file`, or return None if there is no such file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def scan_files(
    spark: SparkSession, path: str, name_glob: str = "*", as_stream: bool = False
) -> DataFrame:
    """Recursively load files matching `name_glob` from a path or glob as `binaryFile`; skips empty files."""
    reader = spark.readStream.schema(_BINARY_FILE_SCHEMA) if as_stream else spark.read
    options = {"recursiveFileLookup": "true", "pathGlobFilter": name_glob}
    return (
        reader.format("binaryFile").options(**options, **NO_CHECKSUM_OPTIONS).load(path)
    )


def list_paths(spark: SparkSession, folder: str, name_glob: str = "*") -> DataFrame:
    """Return the qualified `path` of each non-empty file under a directory that matches `name_glob`."""
    return scan_files(spark, literal(folder), name_glob).select("path")


def read_files(
    spark: SparkSession, path: str, as_stream: bool = False, with_empty: bool = True
) -> DataFrame:
    """Read the `file_path`, `modified_at` and UTF-8 `body` of each file at or under a path or glob.

    A file is opened only if its `body` is used. Spark skips zero-byte files, so streams never include
    them. With `with_empty`, a batch read adds them from the driver's listing, with a null `modified_at`.
    """
    files = scan_files(spark, path, as_stream=as_stream)
    non_empty = files.select(
        col("_metadata.file_path").alias("file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        col("content").cast("string").alias("body"),
    )
    if as_stream or not with_empty:
        return non_empty
    all_paths = spark.createDataFrame(
        pa.table({"uri": pa.array(files.inputFiles(), pa.string())})
    )
    all_paths = all_paths.select(
        regexp_replace("uri", r"\A(\w+):///", "$1:/").alias("file_path")
    )
    empty = all_paths.join(
        non_empty.select("file_path"), "file_path", "left_anti"
    ).withColumn("body", lit(""))
    return non_empty.unionByName(empty, allowMissingColumns=True)


def extract_id_from_path(uri: Column, entity: str) -> Column:
    """Extract the ID from the last path segment that starts like `site_7` or `site_id=7`; null if none does."""
    id_text = regexp_extract(uri, rf".*/{entity}_(?:id=)?(-?\d+)", 1)
    return nullif(id_text, lit("")).try_cast("bigint")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path`, since PySpark cannot list directories or see marker files."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
