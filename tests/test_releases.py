"""Tests that multi-directory releases stay atomic when the job or its recovery crashes at any step."""

from contextlib import contextmanager, suppress
from itertools import count

import pytest

from kerbside.cli import main
from kerbside.sources import releases
from kerbside.sources.folders import move
from kerbside.sources.named_files import write_file
from kerbside.sources.releases import VERSIONS_DIR, Release, recover, releasing

PARTS = ("hourly", "runs", "summary")

# Each directory takes five renames: two for the journal, two for the old content and one for the draft.
RENAME_COUNT = 5 * len(PARTS)
COMMIT_RENAME_STEP = len(PARTS) + 2


def publish(spark, folder, content, parts=PARTS):
    with releasing(spark) as release:
        for part in parts:
            write_file(
                f"{release.draft(f'{folder}/{part}', ['week'])}/week/file",
                content.encode(),
            )


def published(folder):
    return [file.read_text() for file in sorted(folder.glob("*/week/file"))]


@contextmanager
def killed_after(renames):
    def move_or_fail(*args):
        if next(rename_counter) >= renames:
            raise InterruptedError
        move(*args)

    rename_counter = count()
    with pytest.MonkeyPatch.context() as patch, suppress(InterruptedError):
        patch.setattr(releases, "move", move_or_fail)
        yield


@pytest.mark.parametrize("renames", range(RENAME_COUNT))
def test_next_job_on_any_directory_rolls_entire_release_back_or_forward(
    spark, tmp_path, renames
):
    publish(spark, tmp_path, "old")
    with killed_after(renames):
        publish(spark, tmp_path, "new")
    Release(spark).draft(f"{tmp_path}/{PARTS[renames % 3]}", ["week"])
    is_committed = renames >= COMMIT_RENAME_STEP
    assert published(tmp_path) == ["new" if is_committed else "old"] * 3
    archived_contents = [
        file.read_text() for file in tmp_path.glob(f"*/{VERSIONS_DIR}/*/week/file")
    ]
    assert archived_contents == (["old"] * 3 if is_committed else [])
    publish(spark, tmp_path, "newer")
    assert published(tmp_path) == ["newer"] * 3 and not list(
        tmp_path.glob(f"*/{VERSIONS_DIR}/pending/*")
    )


def test_recovery_completes_when_interrupted_after_each_rename(spark, tmp_path):
    with killed_after(len(PARTS) + 1):
        publish(spark, tmp_path, "first")
    assert published(tmp_path) == ["first"]
    for _ in range(5):
        with killed_after(1):
            recover(spark, f"{tmp_path}/summary")
    assert (
        published(tmp_path) == ["first"] * 3
        and recover(spark, f"{tmp_path}/summary") == []
    )


@pytest.mark.parametrize(("renames", "others"), [(1, "old"), (RENAME_COUNT - 1, "new")])
def test_stale_journal_does_not_roll_back_later_release(
    spark, tmp_path, capsys, renames, others
):
    publish(spark, tmp_path, "old")
    with killed_after(renames):
        publish(spark, tmp_path, "new")
    publish(spark, tmp_path, "later", ["runs"])
    assert [main(["recover", "--folder", f"{tmp_path}/{part}"]) for part in PARTS] == [
        0
    ] * 3
    assert capsys.readouterr().out.count("1 recovered") == 1
    assert published(tmp_path) == [others, "later", others]
