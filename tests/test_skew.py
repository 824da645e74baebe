"""Tests that skew-aware operators match plain windows and joins while splitting or salting hot keys."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead

from kerbside.operators.aggregation import compute_site_file_means
from kerbside.operators.cleaning import get_valid_readings_with_nan
from kerbside.operators.series import OrderedSeries
from kerbside.operators.sites import SiteBoxes
from kerbside.operators.skew import SkewAwareLookup, split_skewed_groups
from kerbside.session import get_max_group_rows
from tests.builders import LAT, LON, collect_sorted_rows, table

SCHEMA = "key string, source_file string, pos bigint, time bigint, value bigint"


def make_skewed_df(spark):
    """Build a DataFrame where most rows share one key and file, and about half share one time value."""
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot"] * 20 + ["a", "b"]),
            rng.choice(["big"] * 8 + ["early", "late"]),
            pos,
            rng.choice([500, rng.randrange(1000)]),
            rng.choice([None, *range(-5, 20)]),
        )
        for pos in range(1500)
    ]
    return table(spark, SCHEMA, [*rows, ("lone", "big", 1500, 1, 1)])


def in_file_order(rows):
    return OrderedSeries.in_file_order(rows, ["key"])


def in_time_order(rows):
    return OrderedSeries.ordered_by(rows, ["key"], ["time", "pos"])


@pytest.mark.parametrize("make", [in_file_order, in_time_order])
def test_split_series_matches_plain_window(cramped, make):
    df = make_skewed_df(cramped)
    value_col = col("value")
    series = make(df)
    window = Window.partitionBy("key").orderBy(*series.order)
    window_exprs = {
        "before": lag(value_col),
        "after": lead(value_col),
        "total": F.sum(value_col),
        "top": F.max(value_col),
    }
    expected_df = df.withColumns(
        {name: expr.over(window) for name, expr in window_exprs.items()}
    )

    result = series.with_previous(before="value").with_next(after="value")
    result = result.with_running(total=(F.sum, value_col), top=(F.max, value_col))
    assert collect_sorted_rows(result.to_table()) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("make", [in_file_order, in_time_order])
def test_block_size_stays_within_tolerance_of_group_row_limit(cramped, make):
    series = make(make_skewed_df(cramped))
    max_block_rows = (
        series.rows.groupBy(*series.keys, *series.block)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_block_rows <= 1.5 * get_max_group_rows(cramped)


def test_tied_rows_share_their_mean_rank(cramped):
    df = make_skewed_df(cramped)
    ranked_pdf = (
        OrderedSeries.ordered_by(df, ["key"], ["time"])
        .with_mean_rank("rank")
        .to_table()
        .toPandas()
    )
    assert list(ranked_pdf["rank"]) == list(ranked_pdf.groupby("key")["time"].rank())


def test_only_skewed_groups_are_split_out(spark, cramped):
    split = split_skewed_groups(make_skewed_df(cramped), ["key"])
    assert collect_sorted_rows(split.crowded.select("key").distinct()) == [("hot",)]
    assert split.ordinary.count() + split.crowded_rows == 1501
    assert split_skewed_groups(make_skewed_df(spark), ["key"]).crowded is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(cramped, how):
    df = make_skewed_df(cramped).unionByName(
        table(cramped, SCHEMA, [(None, "big", 1501)])
    )
    lookup_df = table(
        cramped,
        "key string, limit bigint",
        [("hot", 3), ("hot", 9), ("a", 0), (None, 1)],
    )
    exceeds_limit = col("value") > col("limit")
    expected_df = df.join(
        lookup_df.toDF("other", "limit"),
        (col("key") == col("other")) & exceeds_limit,
        how,
    )
    assert collect_sorted_rows(
        SkewAwareLookup(lookup_df, ["key"]).join(df, how, exceeds_limit)
    ) == collect_sorted_rows(expected_df.drop("other"))


def test_salting_supports_map_and_variant_columns(cramped):
    df = cramped.range(400).selectExpr(
        "'hot' AS key", "struct(map('a', id)) AS m", "id::variant AS v"
    )
    assert (
        SkewAwareLookup(table(cramped, "key string", [("hot",)]), ["key"])
        .join(df)
        .count()
        == 400
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, cramped, capsys):
    for session, expect_salted in ((spark, False), (cramped, True)):
        lookup = SkewAwareLookup(
            table(session, "key string, note string", [("hot", "x" * 1000)]), ["key"]
        )
        assert lookup.size_in_bytes > 1000
        lookup.join(make_skewed_df(session)).explain()
        assert ("_salt" in capsys.readouterr().out) is expect_salted


def test_readings_are_preaggregated_before_joining_overlapping_sites(spark):
    site_index = SiteBoxes(
        table(spark, "sites", [(site_id, 1, LAT, LON) for site_id in range(40)])
    )
    assert not site_index.cheap_per_row
    records = [
        ("file", n, 1, "2025-10-20", "CO_PT10S", str(n), LAT + n % 2 / 1e4, LON)
        for n in range(5)
    ]
    means_df = compute_site_file_means(
        get_valid_readings_with_nan(table(spark, "env_readings", records)), site_index
    )
    assert collect_sorted_rows(means_df, "site_id", "readings", "file_mean") == [
        (site_id, 5, 2.0) for site_id in range(40)
    ]
