"""Separate local street pollution from the town-wide background level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, row_number, when

from kerbside.model import CARS, POLLUTANTS
from kerbside.operators.columns import drop_incomplete
from kerbside.operators.skew import SkewAwareLookup


def compute_excess_over_town(hourly_df: DataFrame, sites: DataFrame) -> DataFrame:
    """Compare each pollutant value with `town_level`, the median of the feed's other sites that hour.

    The leave-one-out median needs no self-join. Values are sorted once per town, hour and pollutant.
    Excluding one shifts the median by at most one position, so the three middle values are enough
    to compute it for every site.
    """
    enriched_df = SkewAwareLookup(sites.select("site_id", "feed_id"), ["site_id"]).join(
        hourly_df
    )
    long_df = enriched_df.unpivot(
        ["site_id", "hour_start", "feed_id", CARS], POLLUTANTS, "measure", "observed"
    )
    town_window = Window.partitionBy("feed_id", "hour_start", "measure")
    rank = col("place")
    peer_count = col("other_sites")
    ranked_df = drop_incomplete(long_df, "observed").withColumns(
        {
            "place": row_number().over(town_window.orderBy("observed")),
            "other_sites": count("*").over(town_window) - 1,
        }
    )

    def peer_value_expr(peer_rank: Column) -> Column:
        value_at_rank, next_value = (
            F.max(when(rank == peer_rank + n, col("observed"))).over(town_window)
            for n in (0, 1)
        )
        return when(rank > peer_rank, value_at_rank).otherwise(next_value)

    lower = peer_value_expr(ceil(peer_count / 2))
    upper = peer_value_expr(floor(peer_count / 2) + 1)
    return ranked_df.withColumn("town_level", lower / 2 + upper / 2).select(
        "site_id",
        "hour_start",
        "measure",
        "feed_id",
        "observed",
        col(CARS).alias("cars"),
        peer_count,
        "town_level",
        F.round(col("observed") - col("town_level"), 6).alias("excess"),
    )
