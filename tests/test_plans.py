"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from kerbside.catalog import QUERIES
from tests.builders import write_tables
from tests.examples import at, to_numbered_rows, measured


def get_final_plan(spark, data_dir, query_name):
    result_df = QUERIES[query_name](spark, data_dir)
    result_df.toArrow()
    return (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def test_site_readings_uses_broadcast_join_and_parses_once(spark, data_dir):
    plan = get_final_plan(spark, data_dir, "site_readings")
    assert count_shuffles(plan) == 0 and "BroadcastHashJoin" in plan
    assert "PushedFilters: [In(param" in plan
    assert plan.count("regexp_extract") == 1


def test_counter_samples_are_shuffled_and_sorted_once(spark, data_dir):
    plan = get_final_plan(spark, data_dir, "counter_increments")
    full_sorts = [
        line for line in plan.splitlines() if " Sort [" in line and "pos#" in line
    ]
    assert (
        len(full_sorts) == 1
        and "SortAggregate" not in plan
        and "partial_max_by" in plan
    )
    assert "speed_text" not in plan


def test_sheet_join_validation_uses_one_shuffle(spark, data_dir):
    assert count_shuffles(get_final_plan(spark, data_dir, "sheet_join_verdicts")) == 1


def test_long_evenly_sampled_series_does_not_trigger_skew_handling(cramped, tmp_path):
    month_rows = to_numbered_rows(
        *[
            measured(at(quarter_hour / 4), quarter_hour % 7)
            for quarter_hour in range(30 * 96)
        ]
    )
    plan = get_final_plan(
        cramped, write_tables(tmp_path, env_readings=month_rows), "reading_spikes"
    )
    assert count_shuffles(plan) == 1 and "ExistingRDD" not in plan


def test_sheet_date_resolution_uses_one_shuffle(spark, data_dir):
    assert count_shuffles(get_final_plan(spark, data_dir, "invalid_date_examples")) == 1


def test_missing_file_detection_does_not_read_file_contents(spark, data_dir):
    assert "body" not in get_final_plan(spark, data_dir, "missing_delivery_files")


def test_rank_limit_is_applied_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_final_plan(spark, data_dir, "peak_traffic_hours"),
    )


@pytest.mark.parametrize(
    "name",
    [
        "quarter_hour_joined",
        "zero_traffic_hour_causes",
        "stray_position_nearest_site",
        "sensor_outages",
    ],
)
def test_grid_and_neighbour_queries_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, data_dir, name
):
    plan = get_final_plan(spark, data_dir, name)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )
