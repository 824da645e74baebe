"""Test connected components and station clustering against brute-force implementations."""

from itertools import combinations
from random import Random

import pytest

from kerbside.operators.components import connected_components
from kerbside.plans.places.grouping import cluster_stations
from kerbside.session import MAX_GROUP_ROWS
from tests.builders import collect_sorted_rows, table


def brute_force_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_connected_components_handles_chain_star_and_isolated_pairs(
    spark, links_per_task
):
    spark = spark.newSession()
    spark.conf.set(MAX_GROUP_ROWS, links_per_task)
    edges = [(n, n + 1) for n in range(120)] + [(500, 500 + n) for n in range(200)]
    edges += [(900, 901), (901, 900), (902, 903)]
    components = {}
    for node, component in connected_components(
        table(spark, "a bigint, b bigint", edges)
    ).collect():
        components.setdefault(component, set()).add(node)
    nodes = {node for edge in edges for node in edge}
    assert set(map(frozenset, components.values())) == brute_force_components(
        nodes, edges
    )
    assert all(component in members for component, members in components.items())


def test_connected_components_ignores_self_loops(spark):
    assert connected_components(table(spark, "a bigint, b bigint", [(1, 1)])).isEmpty()


@pytest.mark.parametrize("lattice", [1e-4, 1e-6])
def test_station_clusters_match_brute_force_transitive_closure(spark, lattice):
    # On the coarse grid, many pairs are exactly at the distance threshold, up to rounding error.
    rng, extent = Random(3), round(0.003 / lattice)
    positions = {
        tuple(
            round(centre + rng.randint(-extent, extent) * lattice, 6)
            for centre in origin
        )
        for origin in [(50.365545, 8.7426), (0.0, 0.0), (-33.9, -70.6)]
        for _ in range(250)
    }
    edges = [
        (a, b)
        for a, b in combinations(positions, 2)
        if abs(a[0] - b[0]) <= 0.0003 and abs(a[1] - b[1]) <= 0.0003
    ]
    expected = sorted(
        (*min(cluster), len(cluster))
        for cluster in brute_force_components(positions, edges)
    )
    positions_df = table(spark, "lat double, lon double, sensor_id bigint", positions)
    assert (
        collect_sorted_rows(
            cluster_stations(positions_df), "anchor_lat", "anchor_lon", "positions"
        )
        == expected
    )
