"""Sort parallelism scales with the number of samples."""

from kerbside.plans.traffic.volumes import compare_file_and_event_order
from tests.builders import collect_sorted_rows, table
from tests.examples import at, make_traffic_record, to_numbered_rows
from tests.scaling.plans import get_shuffle_partition_counts


def test_file_and_event_order_sort_partitions_scale_with_sample_count(small_tasks):
    crossings = sorted(map(str, range(250)))
    samples = [
        make_traffic_record(at(0, 60 * n), n, crossing=name)
        for name in crossings
        for n in (10, 30, 20, 40)
    ]
    hourly_df = compare_file_and_event_order(
        table(small_tasks, "traffic_samples", to_numbered_rows(*samples))
    )
    assert get_shuffle_partition_counts(hourly_df).count(10) == 2
    assert collect_sorted_rows(hourly_df) == [
        (name, at(0), 60, 30, 30) for name in crossings
    ]
