"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from kerbside.operators.skew import SkewAwareLookup
from kerbside.session import get_max_group_rows
from kerbside.workspace import materialize_as_files


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edge columns `a` and `b`.

    Returns `node` and `component`, where `component` is a representative node of the component.
    Nodes that only have self-loops are omitted.

    Each iteration merges every node into its neighbour with the lowest pseudo-random rank. This
    shrinks the graph by a constant factor, so even a long chain takes O(log n) iterations, each on
    the contracted graph. Once the remaining edges fit within the per-task row limit, a single task
    labels them.
    """
    contractions: list[DataFrame] = []
    for iteration in count():
        edges = materialize_as_files(_normalize_edges(edges))
        if edges.count() <= get_max_group_rows(edges.sparkSession):
            break
        contractions.append(
            materialize_as_files(_select_representatives(edges, iteration))
        )
        representatives = SkewAwareLookup(contractions[-1], ["node"])
        for endpoint in ("a", "b"):
            edges = representatives.join(edges.withColumnRenamed(endpoint, "node"))
            edges = edges.drop("node").withColumnRenamed("component", endpoint)

    labels = materialize_as_files(_label_components_single_task(edges))
    while contractions:
        label_lookup = SkewAwareLookup(labels.toDF("component", "final"), ["component"])
        joined_df = label_lookup.join(contractions.pop(), "left")
        final_label = coalesce("final", "component").alias("component")
        labels = materialize_as_files(joined_df.select("node", final_label))
    return labels


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the `component` of each row's node. An isolated node is its own component."""
    labels = SkewAwareLookup(
        connected_components(edges).withColumnRenamed("node", node_col), [node_col]
    )
    return labels.join(df, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.where(col("a") != col("b")).select(*endpoints).distinct()


def _label_components_single_task(edges: DataFrame) -> DataFrame:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def label_components(table: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            np.concatenate([table["a"], table["b"]]), return_inverse=True
        )
        roots = np.arange(len(nodes))
        while True:
            min_roots, max_roots = np.sort(roots[endpoints].reshape(2, -1), axis=0)
            if (min_roots == max_roots).all():
                return pa.table({"node": nodes, "component": nodes[roots]})
            np.minimum.at(roots, max_roots, min_roots)
            while (roots != roots[roots]).any():
                roots = roots[roots]

    id_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.coalesce(1)
        .groupBy()
        .applyInArrow(label_components, f"node {id_type}, component {id_type}")
    )


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    def rank_expr(node_col: str) -> Column:
        return xxhash64(lit(iteration), node_col)

    min_rank_node = when(rank_expr("a") <= rank_expr("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_rank_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", rank_expr("offer")).alias("component")
    )
