"""Fault injection helper that simulates a job crash at a chosen write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from kerbside.sources.stored import BatchTable


@contextmanager
def stop_at(
    folder: str, after_write: bool = False, from_batch: int = 0
) -> Iterator[None]:
    """Inject a failure just before or after a `BatchTable` write and assert that the enclosed job raises it."""
    original_write = BatchTable.write

    def write_or_fail(
        self: BatchTable, df: object, batch_id: int, *args: object
    ) -> None:
        should_fail = self.folder == folder and batch_id >= from_batch
        if after_write or not should_fail:
            original_write(self, df, batch_id, *args)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(BatchTable, "write", write_or_fail)
        yield
