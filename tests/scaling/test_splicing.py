"""Late samples are reconciled without redundant sorts or joins."""

from kerbside.plans.traffic.splicing import (
    SAMPLE_SCHEMA,
    SEGMENT_SCHEMA,
    find_uncounted_samples,
    reconcile_late_samples,
)
from tests.builders import collect_sorted_rows, table
from tests.examples import at
from tests.scaling.plans import get_physical_plan

COUNTER_KEY = ("A", "1", "Car")


def test_deduplication_keeps_entire_first_row_and_segments_are_joined_once(spark):
    duplicates = [
        (5, *COUNTER_KEY, "b", 0, at(2), 99, 30.0),
        (4, *COUNTER_KEY, "b", 0, at(1), 12, None),
    ]
    counted_rows = [
        (*COUNTER_KEY, "a", 0, at(0), 10, None, 0, 0, 10),
        (*COUNTER_KEY, "c", 0, at(3), 15, None, 5, 0, 15),
    ]
    segments_df = table(spark, SEGMENT_SCHEMA, counted_rows)
    uncounted_df = find_uncounted_samples(
        table(spark, f"turn bigint, {SAMPLE_SCHEMA}", duplicates), segments_df
    )
    assert "SortAggregate" not in get_physical_plan(uncounted_df)
    reconciled_df = reconcile_late_samples(uncounted_df, segments_df)
    assert "Join" not in get_physical_plan(reconciled_df)
    changes = collect_sorted_rows(
        reconciled_df, "source_file", "issued", "vehicles", "speed"
    )
    assert changes == [("b", 0, 2, None), ("c", 5, 3, None)]
