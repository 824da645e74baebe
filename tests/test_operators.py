"""Unit tests for the DataFrame operators, using hand-computed expected values."""

import math
from datetime import date, datetime, timedelta
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from kerbside.model import Campaign, Period
from kerbside.operators import checks
from kerbside.operators.aggregation import (
    aggregate_flows_by_slot,
    compute_file_means,
    pivot_wide,
)
from kerbside.operators.columns import align_to_schema, drop_incomplete, union_by_name
from kerbside.operators.counters import compute_file_order_increments, mean_speed_expr
from kerbside.operators.date_order import resolve_date_order, score_date_orders
from kerbside.operators.grid import TimeGrid, densify
from kerbside.operators.instalments import split_into_file_batches
from kerbside.plans.readings.coverage import build_null_report
from kerbside.plans.traffic.volumes import (
    compare_file_and_event_order,
    prorate_increments,
)
from tests.builders import LAT, LON, hourly_range, collect_sorted_rows, table

DAY = Period(date(2025, 12, 6), date(2025, 12, 6))
HOURS = hourly_range(DAY.first_day, 25)


def samples(spark, *time_counter_pairs):
    rows = [
        ("file", pos, f"2025-12-06T{time_of_day}", "A", "1", "Car", str(counter))
        for pos, (time_of_day, counter) in enumerate(time_counter_pairs)
    ]
    return table(spark, "traffic_samples", rows)


def test_hourly_mean_averages_file_means_and_excludes_files_with_nan(spark):
    values = [("a", 1.0), ("a", 3.0), ("b", 8.0), ("c", 100.0), ("c", math.nan)]
    schema = (
        "source_file string, reading double, measure string, event_time timestamp_ntz"
    )
    readings_df = table(spark, schema, [(*value, "CO", HOURS[0]) for value in values])
    assert collect_sorted_rows(
        pivot_wide(compute_file_means(readings_df, []), [], ["CO", "NO"])
    ) == [(HOURS[0], 5.0, None)]


def test_late_sample_is_treated_as_reset_only_in_file_order(spark):
    samples_df = samples(
        spark, ("00:10", 10), ("00:30", 30), ("00:20", 20), ("00:40", 40)
    )
    assert collect_sorted_rows(
        compute_file_order_increments(samples_df), "pos", "increment", "is_reset"
    ) == [
        (0, 0, False),
        (1, 20, False),
        (2, 20, True),
        (3, 20, False),
    ]
    assert collect_sorted_rows(
        compare_file_and_event_order(samples_df), "cars_file_order", "cars_time_order"
    ) == [(60, 30)]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 50), st.integers(0, 90)), min_size=20),
    st.integers(1, 5),
)
def test_monotonic_counter_sums_to_last_minus_first_for_any_partitioning(
    spark, steps, num_partitions
):
    counts = list(accumulate(increment for increment, _ in steps))
    speeds = [speed for _, speed in steps]
    rows = [
        (
            f"file {n // 7:03}",
            n % 7,
            "2025-12-06",
            "A",
            "1",
            "Car",
            str(count),
            str(speed),
        )
        for n, (count, speed) in enumerate(zip(counts, speeds))
    ]
    samples_df = table(spark, "traffic_samples", rows).repartition(
        num_partitions, "counter_json"
    )
    flows_df = aggregate_flows_by_slot(compute_file_order_increments(samples_df), [])
    vehicles, speed = flows_df.select("vehicles", mean_speed_expr()).first()
    assert vehicles == counts[-1] - counts[0] and min(speeds[1:]) <= speed <= max(
        speeds[1:]
    )


def test_increment_is_prorated_over_its_interval(spark):
    samples_df = samples(spark, ("00:40", 0), ("01:10", 30), ("02:00", 35))
    assert collect_sorted_rows(prorate_increments(samples_df, DAY)) == [
        ("A", HOURS[0], 20.0),
        ("A", HOURS[1], 15.0),
    ]


def test_null_report_uses_period_step(spark):
    rows = [
        ("file", n, 1, f"2025-12-06T00:{n}", "CO_PT10S", "1", LAT, LON)
        for n in (10, 40)
    ]
    half_hourly_period = Period(DAY.first_day, DAY.last_day, timedelta(minutes=30))
    sites_df = table(spark, "sites", [(1, 1, LAT, LON)])
    report_df = build_null_report(
        table(spark, "env_readings", rows), sites_df, half_hourly_period, ["CO"]
    )
    assert collect_sorted_rows(report_df) == [
        (1, "CO", 46, 46, HOURS[0], HOURS[0] + half_hourly_period.step)
    ]


def test_densify_fills_gaps_drops_off_grid_rows_and_is_idempotent(spark):
    schema = "site_id bigint, datetime timestamp_ntz, cars bigint, speed double"
    sparse_df = table(
        spark,
        schema,
        [(1, HOURS[1], 5, 30.0), (1, HOURS[24], 9, 9.0), (2, HOURS[1], 9)],
    )
    sites_df = table(spark, "site_id bigint", [(1,)])
    dense_df = densify(sparse_df, sites_df, TimeGrid.of(DAY), {"cars": 0})
    expected = [
        (1, hour, *((5, 30.0) if hour == HOURS[1] else (0, None)))
        for hour in HOURS[:24]
    ]
    assert (
        collect_sorted_rows(dense_df)
        == collect_sorted_rows(densify(dense_df, sites_df, TimeGrid.of(DAY)))
        == expected
    )


@pytest.mark.parametrize(
    ("hours", "failed"),
    [
        (HOURS[:24], set()),
        (HOURS[:23], {"row_count", "last_hour"}),
        (HOURS[1:], {"first_hour", "last_hour"}),
        ([*HOURS[:5], HOURS[4], *HOURS[6:24]], {"surplus_rows"}),
        ([*HOURS[:5], None, *HOURS[6:24]], {"unread_dates"}),
        ([], {"not_empty", "row_count", "first_hour", "last_hour"}),
    ],
)
def test_time_coverage_checks_report_every_failure(spark, hours, failed):
    df = table(
        spark, "site_id bigint, datetime timestamp_ntz", [(1, hour) for hour in hours]
    )
    summary_df = checks.summarize_time_coverage(
        df, ["site_id"], table(spark, "site_id bigint", [(1,)])
    )
    report_df = checks.build_check_report(
        summary_df, ["site_id"], checks.build_time_coverage_checks(TimeGrid.of(DAY))
    )
    assert {row.check_name for row in report_df.collect() if not row.passed} == failed


def test_enforced_checks_report_violating_rows_and_total_count(spark):
    keys_df = table(spark, "id bigint", [(1,), (2,), (2,), (None,)])
    with pytest.raises(
        checks.DataQualityError, match=r"\(2\):\n  id=None, count=1\n  id=2, count=2"
    ):
        checks.require_unique_key(keys_df, ["id"], "the table")
    with pytest.raises(checks.DataQualityError, match=r"too many \(70\)") as exc_info:
        checks.require_no_violations(spark.range(70), "too many")
    assert (
        exc_info.value.offenders.count()
        == spark.read.parquet(exc_info.value.path).count()
        == 70
    )
    assert str(exc_info.value).endswith(exc_info.value.path)
    with pytest.raises(checks.DataQualityError, match="lacks the columns datetime"):
        checks.require_columns(keys_df, ["id", "datetime"], "the table")


def test_date_order_is_resolved_per_file(spark):
    texts_by_file = {
        1: ["08.09.2025 00:00", "13.09.2025 01:00"],
        2: ["08.09.2025 00:00", "09.13.2025 01:00"],
        3: ["01.02.2025 00:00"],
        4: ["junk"],
        5: ["2025-09-14 23:30"],
    }
    rows = [
        (file_id, text) for file_id, texts in texts_by_file.items() for text in texts
    ]
    rows = table(spark, "file bigint, datetime_text string", rows)
    week_grid = TimeGrid.of(Period.week(date(2025, 9, 8)))
    assert collect_sorted_rows(
        score_date_orders(rows, ["file"], week_grid, rows.select("file").distinct())
    ) == [
        (1, 22, 1, "day_first", 0),
        (2, 11, 12, "month_first", 0),
        (3, 1, 1, "day_first", 0),
        (4, -10000, -10000, "day_first", 1),
        (5, 1, 1, "day_first", 0),
    ]
    mixed_order_df = resolve_date_order(rows, ["file"], week_grid).where(
        col("file") == 2
    )
    assert collect_sorted_rows(mixed_order_df, "datetime") == [
        (datetime(2025, 8, 9),),
        (datetime(2025, 9, 13, 1),),
    ]


def test_aligns_columns_to_schema_and_unions_by_name(spark):
    df = table(spark, "note string, CO double", [("x", 1.0)]).toDF("a.b", "CO")
    aligned_df = align_to_schema(df, "CO double, PA double")
    assert aligned_df.columns == ["CO", "PA", "a.b"]
    assert union_by_name([aligned_df, df]).collect() == [(1.0, None, "x")] * 2


def test_drop_incomplete_keeps_zero_nan_and_empty_strings(spark):
    df = table(
        spark,
        "a string, b double",
        [("", 0.0), ("x", math.nan), (None, 1.0), ("x", None)],
    )
    assert drop_incomplete(df, "a", "b").count() == 2


@pytest.mark.parametrize(
    ("files", "expected"),
    [("", [""]), ("ab", ["a", "b"]), ("fedcbaa", ["aab", "cd", "ef"])],
)
def test_batches_contain_whole_files_in_order(spark, files, expected):
    batches = split_into_file_batches(table(spark, "file string", files), "file", 3)
    assert [
        "".join(name for (name,) in collect_sorted_rows(batch_df))
        for batch_df in batches
    ] == expected


def test_period_and_campaign_reject_invalid_arguments():
    assert Period.week(DAY.first_day, timedelta(minutes=15)).slots == 672
    with pytest.raises(ValueError, match="before its start"):
        Period(date(2025, 1, 2), date(2025, 1, 1))
    with pytest.raises(ValueError, match="divide a day"):
        Period.week(DAY.first_day, timedelta(minutes=7))
    with pytest.raises(ValueError, match="distinct slices"):
        Campaign(DAY, ("00-12", "00-12"))
