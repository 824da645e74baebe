"""Sigma clipping parallelism scales with the number of readings."""

from kerbside.operators.clipping import compute_sigma_clipped_means
from tests.builders import collect_sorted_rows, table
from tests.scaling.plans import get_shuffle_partition_counts


def test_shuffle_partitions_scale_with_row_count(small_tasks):
    rows = [(key, value) for key in range(50) for value in [*[float(key)] * 19, 1000.0]]
    means = compute_sigma_clipped_means(
        table(small_tasks, "key bigint, reading double", rows), ["key"], "reading"
    )
    assert get_shuffle_partition_counts(means) == [10]
    assert collect_sorted_rows(means.drop("raw_mean")) == [
        (key, 20, 19, 1, key) for key in range(50)
    ]
