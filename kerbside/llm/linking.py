"""Connect similar members within groups of any size, without enumerating all pairs.

Each task clusters one block of a group, comparing a member only with those not yet in its
cluster. So n near-duplicates take about n comparisons and produce n - 1 edges.

A large group is hash-partitioned into blocks, and a few anchor members are replicated to every block so
that the dominant cluster gets one label throughout. Its members need no further comparison with each other.
The remaining members, the outliers, are then compared with all members, two blocks per task, so every
similar pair within a group ends up connected. That step is quadratic in the number of outliers, so
callers can supply a fallback for groups that have many.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from kerbside.operators.skew import SkewAwareLookup
from kerbside.workspace import materialize_as_files

BLOCK_BYTES = 2**20

# Tests one member of a block for similarity against each of several candidates.
SimilarityPredicate = Callable[[int, np.ndarray], np.ndarray]
# Builds that predicate from the block's payloads.
Matcher = Callable[[pa.Array], SimilarityPredicate]

_ANCHORS = 8

# Groups with more outlier blocks than this use the fallback linker, if there is one.
_FEW_BLOCKS = 2


def build_spanning_edges(
    members: DataFrame,
    matcher: Matcher,
    block_bytes: int = BLOCK_BYTES,
    fallback_linker: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as all similar pairs within each group.

    `members` has integer `group` and `node` columns and a binary `payload`. A node may be in many groups.
    `fallback_linker`, if given, builds the edges for groups with many outliers instead.
    """
    members = materialize_as_files(members)
    large_groups = materialize_as_files(
        _compute_group_sizes(members, "group").where(col("bytes") > block_bytes)
    )
    num_blocks = _block_count(col("bytes"), col("size"), block_bytes)
    members = (
        SkewAwareLookup(large_groups, ["group"])
        .join(members, "left")
        .withColumn("blocks", num_blocks)
    )
    is_sampled = pmod(xxhash64("node", "group"), "size") < _ANCHORS
    is_anchor = (col("blocks") > 1) & (is_sampled | (col("node") == col("group")))
    block_ids = when(is_anchor, _index_range(col("blocks"))).otherwise(
        array(_assign_block(col("blocks")))
    )
    block_members = members.select(
        "group",
        explode(block_ids).alias("block"),
        "node",
        col("node").alias("label"),
        "payload",
        is_anchor.alias("is_anchor"),
        (col("blocks") > 1).alias("is_unfinished"),
    )
    labelled = materialize_as_files(_label_blocks(block_members, matcher))
    unfinished = labelled.where(col("payload").isNotNull())
    plans = materialize_as_files(_plan_outlier_blocks(unfinished, block_bytes))
    use_fallback = (col("stray_blocks") > _FEW_BLOCKS) & lit(
        fallback_linker is not None
    )
    num_fallback_groups, num_pairwise_groups = plans.agg(
        count_if(use_fallback), count_if(~use_fallback)
    ).first()
    if num_pairwise_groups:
        block_pairs = _pair_outlier_blocks(
            SkewAwareLookup(plans.where(~use_fallback), ["group"]).join(unfinished)
        )
        labelled = labelled.union(_label_blocks(block_pairs, matcher))
    edges = labelled.select(col("node").alias("a"), col("label").alias("b"))
    if num_fallback_groups:
        fallback_members = SkewAwareLookup(plans.where(use_fallback), ["group"]).join(
            members, "left_semi"
        )
        edges = edges.unionByName(
            fallback_linker(fallback_members.select("group", "node", "payload"))
        )
    return edges.where("a != b")


def merge_classes(labels: np.ndarray, is_similar: SimilarityPredicate) -> np.ndarray:
    """Merge clusters connected by any similar pair; each merged cluster takes its first member's label."""
    merged = labels.copy()
    unvisited = np.arange(len(labels))
    while unvisited.size:
        label = labels[unvisited[0]]
        in_cluster = labels[unvisited] == label
        stack = unvisited[in_cluster].tolist()
        unvisited = unvisited[~in_cluster]
        while stack and unvisited.size:
            matches = unvisited[is_similar(stack.pop(), unvisited)]
            if matches.size:
                in_cluster = np.isin(labels[unvisited], labels[matches])
                merged[unvisited[in_cluster]] = label
                stack += unvisited[in_cluster].tolist()
                unvisited = unvisited[~in_cluster]
    return merged


def _label_blocks(block_members: DataFrame, matcher: Matcher) -> DataFrame:
    """Assign cluster labels within each block, anchors first. Only unfinished groups keep their payloads."""

    def label_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [("is_anchor", "descending"), ("node", "ascending"), ("label", "ascending")]
        )
        payloads = block["payload"].combine_chunks()
        labels = merge_classes(block["label"].to_numpy(), matcher(payloads))
        retained_payloads = pc.if_else(block["is_unfinished"], payloads, None)
        return pa.table(
            {
                "group": block["group"],
                "node": block["node"],
                "label": labels,
                "payload": retained_payloads,
            }
        )

    schema = "group bigint, node bigint, label bigint, payload binary"
    return block_members.groupBy("group", "block").applyInArrow(label_block, schema)


def _plan_outlier_blocks(labelled: DataFrame, block_bytes: int) -> DataFrame:
    """Return the largest cluster's label (`core`) and the core and outlier block counts per group with outliers."""
    core = F.max(struct("bytes", "size", "label"))
    outlier_bytes = F.sum("bytes") - core["bytes"]
    num_outliers = F.sum("size") - core["size"]
    cluster_sizes = _compute_group_sizes(labelled, "group", "label")
    plans = cluster_sizes.groupBy("group").agg(
        core["label"].alias("core"),
        _block_count(core["bytes"], core["size"], block_bytes).alias("core_blocks"),
        when(
            num_outliers > 0, _block_count(outlier_bytes, num_outliers, block_bytes)
        ).alias("stray_blocks"),
    )
    return plans.dropna()


def _pair_outlier_blocks(members: DataFrame) -> DataFrame:
    """Pair each outlier block with every block in the same group."""
    is_core = col("label") == col("core")
    core_blocks = col("core_blocks")
    outlier_blocks = col("stray_blocks")
    block_id = when(is_core, outlier_blocks + _assign_block(core_blocks)).otherwise(
        _assign_block(outlier_blocks)
    )
    partner_ids = _index_range(
        when(is_core, outlier_blocks).otherwise(outlier_blocks + core_blocks)
    )
    paired = members.withColumn("partner", explode(partner_ids))
    pair_id = least(block_id, "partner") * (outlier_blocks + core_blocks) + greatest(
        block_id, "partner"
    )
    flags = [is_core.alias("is_anchor"), lit(False).alias("is_unfinished")]
    return paired.select(
        "group", pair_id.alias("block"), "node", "label", "payload", *flags
    )


def _compute_group_sizes(members: DataFrame, *keys: str) -> DataFrame:
    return members.groupBy(*keys).agg(
        F.sum(length("payload")).alias("bytes"), F.count("*").alias("size")
    )


def _block_count(total_bytes: Column, num_members: Column, block_bytes: int) -> Column:
    """Return the number of blocks: at least one, and capped so that each gets several members."""
    return greatest(
        least(ceil(total_bytes / block_bytes), floor(num_members / 4)), lit(1)
    )


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _index_range(count: Column) -> Column:
    return sequence(lit(0).cast("bigint"), count - 1)
