"""Binary file I/O for tasks on shared storage: a mounted directory, HDFS, S3 or GCS.

Call `qualify_path` on the driver first, so that tasks and Spark resolve a path to the same location.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

from kerbside.sources.named_files import resolve_path


def open_file(url: str) -> pa.NativeFile:
    """Open a file for sequential reading, without decompression."""
    filesystem, path = resolve_path(url)
    return filesystem.open_input_stream(path, compression=None)


def list_files(directory: str) -> list[str]:
    """List committed files recursively, or return an empty list if the directory does not exist."""
    filesystem, path = resolve_path(directory.rstrip("/"))
    entries = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=True)
    )
    committed_paths = [
        entry.path
        for entry in entries
        if entry.is_file and not entry.base_name.startswith(".")
    ]
    return sorted(
        directory.rstrip("/") + file_path.removeprefix(path)
        for file_path in committed_paths
    )


def require_empty_folder(directory: str) -> None:
    """Raise if the directory already contains files, as they would mix with the new output."""
    if list_files(directory):
        raise FileExistsError(f"{directory} already holds files")


@contextmanager
def publishing(url: str) -> Iterator[pa.NativeFile]:
    """Open an output stream that is committed to `url` only after the write completes.

    Each task attempt writes its own hidden temporary file, and the first to finish wins.
    The content must therefore be identical across attempts.
    """
    filesystem, path = resolve_path(url)
    directory, filename = posixpath.split(path)
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    filesystem.create_dir(directory)
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            yield stream
        if not filesystem.get_file_info(path).is_file:
            filesystem.move(temp_path, path)
    finally:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)
