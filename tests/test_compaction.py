"""Compaction preserves a table's rows while reducing the number of directories read."""

import pytest

from kerbside.sources import stored
from kerbside.sources.stored import BatchTable
from tests.builders import collect_sorted_rows

BATCH_IDS = [0, 1, 3, 4, 5, 6]


@pytest.fixture
def numbers(spark, tmp_path, monkeypatch):
    """Return a table partitioned into nested ranges of four and two batches, each batch holding its ID twice."""
    monkeypatch.setattr(
        stored, "_SHELVES", (("from_4", 4), ("from_2", 2), ("batch", 1))
    )
    table = BatchTable(spark, str(tmp_path), "n bigint")
    for batch_id in [0, *BATCH_IDS]:
        append(table, batch_id)
    return table


def append(table, batch_id):
    table.write(
        table.spark.range(2, numPartitions=1).selectExpr(f"{batch_id} AS n"), batch_id
    )


def count_input_dirs(table):
    return len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()})


def expected(batch_ids):
    return sorted([(batch_id,) for batch_id in batch_ids] * 2)


def test_compaction_preserves_range_reads_and_recompacts_merged_partitions(numbers):
    assert count_input_dirs(numbers) == 6
    assert (numbers.compact(), numbers.compact(), count_input_dirs(numbers)) == (
        2,
        0,
        3,
    )
    for start, end in [(0, 9), (1, 3), (1, 5), (5, 7), (2, 2)]:
        assert collect_sorted_rows(numbers.read(start, end)) == expected(
            n for n in BATCH_IDS if start <= n < end
        )

    append(numbers, 6)
    append(numbers, 8)
    assert (numbers.compact(), count_input_dirs(numbers), numbers.next_batch()) == (
        1,
        3,
        9,
    )
    assert collect_sorted_rows(numbers.read()) == expected([*BATCH_IDS, 8])


def test_incomplete_compaction_is_ignored_and_retried(numbers, tmp_path):
    incomplete_dir = tmp_path / "from_4=0/_merged/attempt=0"
    incomplete_dir.mkdir(parents=True)
    # Simulate a truncated file left by a killed task.
    (incomplete_dir / "part-0.parquet").write_text("PAR1")
    assert collect_sorted_rows(numbers.read()) == expected(BATCH_IDS)
    assert numbers.compact() == 2 and collect_sorted_rows(numbers.read()) == expected(
        BATCH_IDS
    )


def test_compacting_empty_table_is_noop(spark, tmp_path):
    assert BatchTable(spark, str(tmp_path), "n bigint").compact() == 0
