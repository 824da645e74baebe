"""Build a Merkle tree manifest with a root hash for the dataset and an inclusion proof per document.

Each document is a leaf. While a level has more than one node, each group of `fan_out` consecutive nodes
(the last may be smaller) gets a parent, the SHA-256 of their concatenated hex hashes. The root of each
source's tree is its subroot, and the subroots are combined into the dataset root in the same way. This
allows releases to be compared by source and documents to be verified independently.

The base-`fan_out` digits of a node's rank encode its path to the root. A block contains the nodes whose
ranks differ only in the last few digits. Aggregating over these digits one at a time nests a block into
a single struct that stores each node with its siblings, so exploding it yields the proofs without a
join. The block roots become the nodes of the next tier, which is hundreds of times smaller.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_join,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    every,
    inline,
    isnull,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
    when,
)

from kerbside.functions.text import quoted_col
from kerbside.llm.ranks import with_rank
from kerbside.operators.columns import union_by_name
from kerbside.operators.skew import SkewAwareLookup
from kerbside.workspace import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_COLUMNS = ("subroot", "root", "proof")


@dataclass(frozen=True)
class TreeShape:
    """The number of children per node and of levels nested in one row. Only `fan_out` affects hashes."""

    fan_out: int = 3
    block_levels: int = 6

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "a tree needs at least two children per node and one level per block"
            )


def leaf_hash(fields: Sequence[Column]) -> Column:
    """Hash the fields, encoding each as `<UTF-8 byte length>:<text>`, or as `-` if null."""
    texts = [field.cast("string") for field in fields]
    length_prefixed = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    ]
    return sha2(concat(*[coalesce(text, lit("-")) for text in length_prefixed]), 256)


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    note: Column | None = None,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return each document's `doc_id`, `source`, `leaf`, `subroot`, `root`, `proof` and optional `note`.

    A proof has one step per level from leaf to root, holding the concatenated hashes of the siblings
    `before` and `after` the node. Sources are ordered bytewise, and their leaves by `doc_id` (nulls
    first), then by hash. Texts are hashed during the scan and never shuffled.

    Every row becomes a leaf, including duplicates, and null hashes differently from an empty string.
    A source's only leaf is also its subroot, and a dataset's only subroot is also its root. Empty input
    has no root and produces no rows. Texts are hashed in full regardless of length, and extra columns
    are ignored regardless of name.
    """
    return _build_manifest_from_leaves(
        documents, leaf_hash([quoted_col(name) for name in fields]), shape, note
    )


def update_manifest(
    manifest: DataFrame,
    changed: DataFrame,
    removed: DataFrame | None = None,
    fields: Sequence[str] = LEAF_FIELDS,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Build the next release's manifest, equivalent to `build_manifest`, without reading unchanged texts.

    `changed` documents are upserted by `doc_id`, replacing all entries with that ID across sources.
    IDs in `removed` are deleted unless they are also in `changed`. ID matching is null-safe.
    Any input may be empty. Notes are dropped, and edge cases are handled as in `build_manifest`.
    """
    key = struct(
        col("doc_id").cast(manifest.schema["doc_id"].dataType).alias("id")
    ).alias("key")
    keys_df = union_by_name(
        df.select(key) for df in (changed, removed) if df is not None
    )
    existing_df = manifest.select("doc_id", "source", "leaf", key)
    unchanged_df = (
        SkewAwareLookup(materialize(keys_df.distinct()), ["key"])
        .join(existing_df, "left_anti")
        .drop("key")
    )
    upserts_df = changed.select(
        "doc_id",
        "source",
        leaf_hash([quoted_col(name) for name in fields]).alias("leaf"),
    )
    return _build_manifest_from_leaves(
        unchanged_df.unionByName(upserts_df), col("leaf"), shape
    )


def is_manifest_complete(
    manifest: DataFrame, root: str, shape: TreeShape = TreeShape()
) -> bool:
    """Check whether the manifest's leaves reproduce `root`. Return False for an empty manifest.

    A proof only shows inclusion, so `verify_documents` cannot detect a document that was dropped or
    duplicated along with its manifest entry. This check detects both without reading any text.
    """
    rebuilt = (
        _build_manifest_from_leaves(manifest, col("leaf"), shape).select("root").first()
    )
    return rebuilt is not None and rebuilt.root == root


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf hash and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling hashes in a proof, level by level and from left to right."""
    siblings = transform(proof, lambda step: concat(step["before"], step["after"]))
    return sha2(array_join(siblings, ""), 256)


def verify_documents(
    documents: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = LEAF_FIELDS,
) -> DataFrame:
    """Return the `status` of each `doc_id` in either input: intact, changed, missing or unlisted.

    Only `root` is trusted, so an entry whose proof does not reproduce it cannot verify a document. Rows
    sharing an ID, including null, are intact if their hashes and counts match the verified entries.
    """
    actual_df = documents.select(
        "doc_id", leaf_hash([quoted_col(name) for name in fields]).alias("leaf")
    )
    has_valid_proof = compute_root_from_proof(col("leaf"), col("proof")).eqNullSafe(
        root
    )
    combined_df = union_by_name(
        [actual_df, manifest.select("doc_id", "leaf", has_valid_proof.alias("proven"))]
    )
    leaf_counts_df = combined_df.groupBy("doc_id", "leaf").agg(
        count_if(isnull("proven")).alias("held"),
        count("proven").alias("listed"),
        count_if("proven").alias("proven"),
    )
    status = (
        when(F.sum("listed") == 0, "unlisted")
        .when(F.sum("held") == 0, "missing")
        .when(every(col("held") == col("proven")), "intact")
        .otherwise("changed")
    )
    return leaf_counts_df.groupBy("doc_id").agg(status.alias("status"))


def compare_releases(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two manifests' subroots and return a `status` per `source`: same, changed, added or removed.

    Both must have been built with the same fields and fan-out. A null source is compared like any other.
    """
    combined_df = union_by_name(
        [
            old.select("source", col("subroot").alias("old")),
            new.select("source", "subroot"),
        ]
    )
    before, after = F.max("old"), F.max("subroot")
    status = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(before == after, "same")
    )
    return combined_df.groupBy("source").agg(
        status.otherwise("changed").alias("status")
    )


def _build_manifest_from_leaves(
    df: DataFrame, leaf: Column, shape: TreeShape, note: Column | None = None
) -> DataFrame:
    """Build a manifest from rows with `doc_id` and `source`, using `leaf` as each row's hash."""
    # A null source maps to the empty string. Prefixing all other sources keeps it distinct and sorted first.
    tree_key = coalesce(concat(lit("/"), "source"), lit(""))
    item = struct("doc_id", "source", *([] if note is None else [note.alias("note")]))
    leaves_df = df.select(
        tree_key.alias("tree"), "doc_id", leaf.alias("hash"), item.alias("item")
    )

    def init_root_proof(root_df: DataFrame) -> DataFrame:
        empty_proof = array().cast("array<struct<before: string, after: string>>")
        return root_df.withColumns(
            {"subroot": col("hash"), "root": col("hash"), "proof": empty_proof}
        )

    def add_subroot_proofs(subroots_df: DataFrame) -> DataFrame:
        dataset_tree_df = subroots_df.select(
            col("tree").alias("name"), lit("").alias("tree"), "hash", "item"
        )
        proofs_df = _build_proofs(
            with_rank(dataset_tree_df, "tree", ["name"]), shape, init_root_proof
        )
        return proofs_df.withColumn("subroot", col("hash"))

    proofs_df = _build_proofs(
        with_rank(leaves_df, "tree", ["doc_id", "hash"]), shape, add_subroot_proofs
    )
    return proofs_df.select("item.*", col("hash").alias("leaf"), *_PROOF_COLUMNS)


def _build_proofs(
    nodes_df: DataFrame, shape: TreeShape, prove_roots: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each node's `item`, `hash` and proof columns, given its `tree` and `rank`.

    `prove_roots` adds the proof columns to the root of each tree.
    """
    blocks = materialize(_nest_subtrees(nodes_df, shape))
    roots = blocks.select(
        "item.tree", col("item.block").alias("rank"), "node.hash", "item"
    )
    proofs = (
        prove_roots(roots)
        if roots.where(col("rank") > 0).isEmpty()
        else _build_proofs(roots, shape, prove_roots)
    )
    grouped = union_by_name([blocks, proofs.select("item", *_PROOF_COLUMNS)]).groupBy(
        "item"
    )
    return _flatten_subtrees(
        grouped.agg(
            *[any_value(name, True).alias(name) for name in ("node", *_PROOF_COLUMNS)]
        ),
        shape,
    )


def _nest_subtrees(nodes_df: DataFrame, shape: TreeShape) -> DataFrame:
    """Return one row per block, with its key as `item` and its root `node` (`hash` and nested `children`)."""

    def shift_rank(num_digits: int) -> Column:
        return call_function("div", col("rank"), lit(shape.fan_out**num_digits))

    digits = {
        f"digit_{n}": (shift_rank(n) % shape.fan_out).cast("int")
        for n in range(shape.block_levels)
    }
    node_cols = {
        **digits,
        "block": shift_rank(shape.block_levels),
        "node": struct("hash", "item"),
    }
    level_df = (
        nodes_df.withColumns(node_cols)
        .select("tree", *node_cols)
        .repartition("tree", "block")
    )
    group_keys = [*digits, "block"]
    for digit in digits:
        group_keys.remove(digit)
        siblings = array_sort(
            collect_list(struct(digit, "node")), lambda a, b: a[digit] - b[digit]
        )
        grouped_df = level_df.groupBy("tree", *group_keys).agg(
            siblings["node"].alias("children")
        )
        # A single-node group is the tree's root only if it is the first group of its level.
        is_root = (size("children") == 1) & (sum(map(col, group_keys)) == 0)
        hashes = array_join("children.hash", "")
        parent_hash = when(is_root, hashes).otherwise(sha2(hashes, 256))
        level_df = grouped_df.withColumn(
            "node", struct(parent_hash.alias("hash"), "children")
        )
    return level_df.select(struct("tree", "block").alias("item"), "node")


def _flatten_subtrees(blocks_df: DataFrame, shape: TreeShape) -> DataFrame:
    """Explode the output of `_nest_subtrees`, prepending each node's sibling hashes to its parent's proof."""

    def build_child_proof(child: Column, index: Column) -> Column:
        hashes = col("node.children.hash")
        siblings = {
            "before": F.slice(hashes, 1, index),
            "after": F.slice(hashes, index + 2, shape.fan_out),
        }
        step = struct(
            *[array_join(side, "").alias(name) for name, side in siblings.items()]
        )
        is_root = child["hash"] == col("node.hash")
        proof = when(is_root, col("proof")).otherwise(concat(array(step), "proof"))
        return struct(child.alias("node"), proof.alias("proof"))

    level_df = blocks_df
    for _ in range(shape.block_levels):
        level_df = level_df.select(
            "subroot", "root", inline(transform("node.children", build_child_proof))
        )
    return level_df.select("node.item", "node.hash", *_PROOF_COLUMNS)
