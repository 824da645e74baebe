"""Replace entire output folders, such as a week's CSV files and reports, only after all writes succeed.

Spark's overwrite mode clears a folder before writing, so a failed job leaves neither the old output
nor the new. A release instead writes to staging folders and then renames them into place. The previous
output is archived in the sibling folder `_versions/<release timestamp>`, since users may have annotated
those files; cleanup is left to a retention policy. Spark's readers skip that folder.

Multiple folders cannot be renamed atomically. A journal listing all of them is therefore first written
beside each one, and renaming the first staging folder is the commit point. When recovery finds a journal,
it publishes the remaining staging folders if the first is gone, and otherwise rolls the release back.

Renaming a folder is atomic on HDFS and mounted disks, but copies its files on an object store.
Each folder supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from threading import Lock
from typing import NamedTuple

from pyspark.sql import SparkSession

from kerbside.sources.folders import (
    exists,
    make_folder,
    move,
    list_entry_names,
    qualify_path,
    read_text_file,
    write_text_file,
)

VERSIONS_DIR = "_versions"

_OUTGOING = f"{VERSIONS_DIR}/outgoing"
_PENDING = f"{VERSIONS_DIR}/pending"


class _FolderSwap(NamedTuple):
    """The target (`place`), staging (`draft`), archive (`shelf`) and journal paths of one released folder."""

    parent: str
    name: str
    version: str

    def at(self, subdir: str) -> str:
        return f"{self.parent}/{subdir}/{self.name}"

    @property
    def place(self) -> str:
        return f"{self.parent}/{self.name}"

    @property
    def draft(self) -> str:
        return self.at(f"{VERSIONS_DIR}/{self.version}/draft")

    @property
    def shelf(self) -> str:
        return self.at(f"{VERSIONS_DIR}/{self.version}")

    @property
    def journal(self) -> str:
        return f"{self.shelf}.journal"


class Release:
    """A set of output folders that are replaced in a single commit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._version = _generate_version_id()
        self._swaps: list[_FolderSwap] = []
        self._lock = Lock()

    def draft(self, parent: str, names: Sequence[str]) -> str:
        """Return a staging folder for `parent` and register the named subfolders for publishing.

        A registered subfolder that is never written is published empty. Other subfolders of `parent` are unchanged.
        """
        parent = qualify_path(self._spark, parent)
        with self._lock:
            for name in names:
                _recover(self._spark, parent, name)
                self._swaps.append(_FolderSwap(parent, name, self._version))
        return f"{parent}/{VERSIONS_DIR}/{self._version}/draft"

    def commit(self) -> None:
        """Publish the staged folders. If interrupted, `recover` or the next release publishes all or none."""
        journaled_swaps = self._swaps if len(self._swaps) > 1 else []
        for swap in self._swaps:
            make_folder(self._spark, swap.draft)
        for swap in journaled_swaps:
            write_text_file(self._spark, swap.journal, json.dumps(self._swaps))
            move(self._spark, swap.journal, swap.at(_PENDING))
        for swap in self._swaps:
            _publish(self._spark, swap)
        for swap in journaled_swaps:
            move(self._spark, swap.at(_PENDING), swap.journal)


@contextmanager
def releasing(spark: SparkSession) -> Iterator[Release]:
    """Yield a release and commit it on exit, unless the block raises an exception."""
    release = Release(spark)
    yield release
    release.commit()


def recover(spark: SparkSession, parent: str) -> list[str]:
    """Complete or roll back interrupted releases under `parent`, and return the affected subfolder names.

    Recovery only performs renames, including in other parent folders of the same release.
    No job may be writing to any of these folders.
    """
    parent = qualify_path(spark, parent)
    names = sorted(
        {
            name
            for subdir in (_PENDING, _OUTGOING)
            for name in list_entry_names(spark, f"{parent}/{subdir}")
        }
    )
    for name in names:
        _recover(spark, parent, name)
    return names


def _recover(spark: SparkSession, parent: str, name: str) -> None:
    recovery_swap = _FolderSwap(parent, name, f"{_generate_version_id()}-recovered")
    if journal := read_text_file(spark, recovery_swap.at(_PENDING)):
        swaps = [_FolderSwap(*entry) for entry in json.loads(journal)]
        is_committed = not exists(spark, swaps[0].draft)
        # A folder without this journal is not yet, or no longer, part of the release and may have a newer one.
        pending_swaps = [
            swap
            for swap in swaps
            if read_text_file(spark, swap.at(_PENDING)) == journal
        ]
        for swap in pending_swaps:
            _archive_or_restore(spark, swap)
            if is_committed and exists(spark, swap.draft):
                _publish(spark, swap)
        for swap in pending_swaps:
            move(spark, swap.at(_PENDING), swap.journal)
    _archive_or_restore(spark, recovery_swap)


def _publish(spark: SparkSession, swap: _FolderSwap) -> None:
    """Move a staged folder to its target. A complete version always remains at the target or in `outgoing`."""
    try:
        if exists(spark, swap.place):
            move(spark, swap.place, swap.at(_OUTGOING))
        move(spark, swap.draft, swap.place)
    finally:
        _archive_or_restore(spark, swap)


def _archive_or_restore(spark: SparkSession, swap: _FolderSwap) -> None:
    """Archive the outgoing folder, or restore it if nothing replaced it."""
    if exists(spark, swap.at(_OUTGOING)):
        move(
            spark,
            swap.at(_OUTGOING),
            swap.shelf if exists(spark, swap.place) else swap.place,
        )


def _generate_version_id() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
