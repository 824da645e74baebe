"""Cluster nearby positions into stations and overlapping sites into groups by connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct, when

from kerbside.functions.geometry import is_valid_position
from kerbside.functions.numbers import finite_or_null
from kerbside.model import BOX_HALF_WIDTH
from kerbside.operators.columns import union_by_name
from kerbside.operators.components import with_component
from kerbside.operators.proximity import ProximityGraph
from kerbside.operators.skew import SkewAwareLookup
from kerbside.workspace import materialize


def cluster_stations(
    records_df: DataFrame, max_distance: float = BOX_HALF_WIDTH
) -> DataFrame:
    """Cluster reported positions into stations, transitively linking those within `max_distance`.

    A station is identified by its minimum (lat, lon). Its centre is its records' mean position.
    """
    lat = col("lat")
    lon = col("lon")
    count = col("count")
    graph = ProximityGraph(max_distance)
    position_counts_df = (
        records_df.where(is_valid_position(lat, lon))
        .groupBy(lat, lon, "sensor_id")
        .count()
    )
    position_counts_df = materialize(
        position_counts_df.withColumn("cell", graph.cell())
    )
    edges_df = graph.linked_cells(position_counts_df.select(lat, lon).distinct())
    anchor = F.min(struct(lat, lon))
    return (
        with_component(position_counts_df, "cell", edges_df)
        .groupBy("component")
        .agg(
            anchor["lat"].alias("anchor_lat"),
            anchor["lon"].alias("anchor_lon"),
            count_distinct(lat, lon).alias("positions"),
            F.sum(count).alias("records"),
            count_distinct("sensor_id").alias("sensors"),
            (F.sum(lat * count) / F.sum(count)).alias("centre_lat"),
            (F.sum(lon * count) / F.sum(count)).alias("centre_lon"),
        )
        .drop("component")
    )


def group_overlapping_sites(
    sites_df: DataFrame,
    site_crossings_df: DataFrame,
    half_width: float = BOX_HALF_WIDTH,
) -> DataFrame:
    """Group sites that share readings or traffic, directly or transitively.

    Sites are connected if their bounding boxes overlap or they list the same crossing. Each
    crossing connects its sites to one hub, avoiding a pairwise explosion when it is widely shared.
    """
    graph = ProximityGraph(2 * half_width)
    has_position = (
        finite_or_null(col("lat")).isNotNull() & finite_or_null(col("lon")).isNotNull()
    )
    node_id = when(has_position, graph.cell()).otherwise(col("site_id").cast("string"))
    nodes_df = sites_df.select("site_id", node_id.alias("a"))

    crossing_nodes_df = SkewAwareLookup(nodes_df, ["site_id"]).join(site_crossings_df)
    hub_lookup = SkewAwareLookup(
        crossing_nodes_df.groupBy("location_name").agg(F.min("a").alias("b")),
        ["location_name"],
    )
    edges_df = (
        hub_lookup.join(crossing_nodes_df)
        .select("a", "b")
        .unionByName(graph.linked_cells(sites_df.where(has_position)))
    )
    members_df = materialize(
        with_component(nodes_df, "a", edges_df).select("site_id", "component")
    )

    group_crossings_df = (
        SkewAwareLookup(members_df, ["site_id"])
        .join(site_crossings_df)
        .select("component", "location_name")
    )
    groups_df = (
        union_by_name([members_df, group_crossings_df])
        .groupBy("component")
        .agg(
            F.min("site_id").alias("group_id"),
            F.count("site_id").alias("group_sites"),
            count_distinct("location_name").alias("group_crossings"),
        )
    )
    return (
        SkewAwareLookup(materialize(groups_df), ["component"])
        .join(members_df)
        .drop("component")
    )
