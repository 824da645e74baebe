"""Merkle trees over a text's paragraphs and sections, using only built-in Spark functions.

Each line is a paragraph. A section ends after an empty line or after a paragraph whose hash starts
with 0 or 1 (one in eight). Boundaries are content-defined rather than positional, so inserting a
paragraph changes only the section that contains it. Equal root hashes imply equal texts.

The leaves are the sentences of each paragraph. An edit can therefore be located within a long
paragraph, or in a text without line breaks, and unchanged sentences still count as shared.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    length,
    lit,
    posexplode,
    replace,
    rtrim,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from kerbside.operators.columns import union_by_name
from kerbside.workspace import materialize

# Sentence delimiters; full-width punctuation has no trailing space.
_SENTENCE_ENDS = (". ", "! ", "? ", "。", "！", "？")


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and the Merkle `tree` for every row, including rows with null or duplicate ids."""
    return documents.select("doc_id", merkle_tree(col("text")).alias("tree"))


def merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree as a struct of `root` and `sections`. Null is treated as an empty string.

    A section has the zero-based index of its `first` paragraph and its `paragraphs`, each with `n_chars`
    and `sentences`, which also have `n_chars`. Every node has a `hash` (hex SHA-256 with a different
    prefix per level) and a `weight`: the length for a sentence, otherwise the sum of child weights plus 1.
    """

    def build_sentence(content: Column) -> Column:
        sizes = [length(content).alias(name) for name in ("weight", "n_chars")]
        return struct(_node_hash("L", rtrim(content)).alias("hash"), *sizes)

    def build_paragraph(sentences: Column) -> Column:
        # Sentence hashes exclude trailing spaces, but the lengths in their keys account for them.
        digest = _node_hash("P", array_join(_keys(sentences), ""))
        n_chars = _array_sum(sentences["n_chars"])
        sizes = (n_chars + 1).alias("weight"), n_chars.alias("n_chars")
        return struct(digest.alias("hash"), *sizes, sentences.alias("sentences"))

    def build_root(sections: Column) -> Column:
        root = _node_hash("R", array_join(sections["hash"], ""))
        return struct(root.alias("root"), sections.alias("sections"))

    lines = split(coalesce(text, lit("")), "\n")
    leaves = transform(
        lines, lambda line: transform(_split_sentences(line), build_sentence)
    )
    return _evaluate_once(
        _evaluate_once(transform(leaves, build_paragraph), _split_sections), build_root
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of two trees' weight in shared subtrees, comparing top-down.

    A node in both trees counts as shared with its full weight and is not expanded. A node in only one tree
    is unmatched, and its children are compared at the next level. Duplicate nodes count once. The result
    is 1 only for equal texts, and 0 for texts with no sentence or empty line in common.
    """
    weights = _compare_nodes(
        array(left["sections"], right["sections"]), ["paragraphs", "sentences"]
    )
    similarity = _evaluate_once(
        weights, lambda totals: totals[0] / (totals[0] + totals[1] + 2)
    )
    return when(left["root"] == right["root"], 1.0).otherwise(similarity)


def first_difference(left: Column, right: Column) -> Column:
    """Return the index of the first paragraph where two texts differ, or null if they are equal.

    Only the first differing section is expanded.
    """

    def find_first_mismatch(left_nodes: Column, right_nodes: Column) -> Column:
        hash_matches = zip_with(
            left_nodes["hash"], right_nodes["hash"], lambda a, b: a.eqNullSafe(b)
        )
        return (array_position(hash_matches, False) - 1).cast("int")

    def find_paragraph_index(section_index: Column) -> Column:
        left_section = get(left["sections"], section_index)
        right_section = get(right["sections"], section_index)
        offset = coalesce(
            find_first_mismatch(
                left_section["paragraphs"], right_section["paragraphs"]
            ),
            lit(0),
        )
        return coalesce(left_section["first"], right_section["first"]) + offset

    return when(
        left["root"] != right["root"],
        _evaluate_once(
            find_first_mismatch(left["sections"], right["sections"]),
            find_paragraph_index,
        ),
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the paragraphs that differ between two outputs of `fingerprint_documents`.

    The columns are `doc_id`, `change` (`removed` or `added`), and the `section`, `paragraph` and `n_chars`
    from the version containing the paragraph. Trees are compared top-down, expanding only subtrees missing
    from the other version. Moved paragraphs are therefore not reported, and a document on only one side
    is reported in full. Rows with the same id are compared as one document; null ids are excluded.
    """
    edits = _find_edited_paragraphs(before, after)
    return edits.select(
        "doc_id", "change", "section", "paragraph", "leaf.n_chars"
    ).distinct()


def locate_edited_sentences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each differing `sentence` and its `n_chars`; the sentence-level version of `locate_edits`.

    A sentence that only moved between the edited paragraphs of its document is not reported.
    """
    location_cols = ["doc_id", "change", "section", "paragraph"]
    sentences = posexplode("leaf.sentences").alias("sentence", "node")
    edits = _find_unmatched_nodes(
        _find_edited_paragraphs(before, after).select(*location_cols, sentences),
        "node.hash",
    )
    return edits.select(*location_cols, "sentence", "node.n_chars").distinct()


def _find_edited_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    roots = union_by_name(
        trees.select("doc_id", lit(change).alias("change"), "tree").dropna(
            subset="doc_id"
        )
        for change, trees in (("removed", before), ("added", after))
    )
    sections = _find_unmatched_nodes(roots, "tree.root").select(
        "doc_id", "change", posexplode("tree.sections").alias("section", "node")
    )
    paragraphs = _find_unmatched_nodes(sections, "node.hash").select(
        "doc_id",
        "change",
        "section",
        "node.first",
        posexplode("node.paragraphs").alias("place", "leaf"),
    )
    return _find_unmatched_nodes(paragraphs, "leaf.hash").withColumn(
        "paragraph", col("first") + col("place")
    )


def _find_unmatched_nodes(nodes: DataFrame, hash_col: str) -> DataFrame:
    """Return the nodes whose hash is missing from the other version of their document."""
    nodes = materialize(nodes.withColumn("hash", col(hash_col)))
    opposite_change = (
        when(col("change") == "added", "removed").otherwise("added").alias("change")
    )
    return nodes.join(
        nodes.select("doc_id", "hash", opposite_change),
        ["doc_id", "hash", "change"],
        "left_anti",
    )


def _split_sentences(paragraph: Column) -> Column:
    """Split after each sentence delimiter. Inserting newlines first is far cheaper than a regex lookbehind."""
    for delimiter in _SENTENCE_ENDS:
        paragraph = replace(paragraph, lit(delimiter), lit(f"{delimiter}\n"))
    return array_remove(split(paragraph, "\n"), "")


def _split_sections(paragraphs: Column) -> Column:
    def is_section_end(position: Column) -> Column:
        paragraph = element_at(paragraphs, position)
        return (
            (position == size(paragraphs))
            | (paragraph["n_chars"] == 0)
            | (paragraph["hash"] < "2")
        )

    def build_section(start: Column, end: Column) -> Column:
        children = transform(
            sequence(start + 1, end), lambda position: element_at(paragraphs, position)
        )
        digest = _node_hash("S", array_join(children["hash"], ""))
        weight = (_array_sum(children["weight"]) + 1).alias("weight")
        return struct(
            digest.alias("hash"),
            weight,
            start.alias("first"),
            children.alias("paragraphs"),
        )

    def build_sections(ends: Column) -> Column:
        return zip_with(
            F.slice(array_prepend(ends, 0), 1, size(ends)), ends, build_section
        )

    return _evaluate_once(
        F.filter(sequence(lit(1), size(paragraphs)), is_section_end), build_sections
    )


def _compare_nodes(node_arrays: Column, child_fields: Sequence[str]) -> Column:
    """Return the shared and unmatched weight of two node arrays, recursing through `child_fields`."""

    def sum_weights(nodes: Column, keys: Column) -> Column:
        shared_weight = _total_weight(array_intersect(keys[0], keys[1]))
        if not child_fields:
            return array(
                shared_weight,
                sum(_total_weight(array_except(keys[n], keys[1 - n])) for n in (0, 1)),
            )

        def descend(unmatched: Column) -> Column:
            child_weights = _compare_nodes(
                transform(unmatched, lambda side: flatten(side[child_fields[0]])),
                child_fields[1:],
            )
            level_weights = array(
                shared_weight, size(unmatched[0]) + size(unmatched[1])
            )
            return zip_with(level_weights, child_weights, lambda a, b: a + b)

        return _evaluate_once(
            array(*[_subtract_nodes(nodes[n], keys[n], keys[1 - n]) for n in (0, 1)]),
            descend,
        )

    return _evaluate_once(
        node_arrays,
        lambda nodes: _evaluate_once(
            transform(nodes, _keys), lambda keys: sum_weights(nodes, keys)
        ),
    )


def _subtract_nodes(nodes: Column, keys: Column, other_keys: Column) -> Column:
    """Return one node for each distinct key missing from `other_keys`.

    Each of `keys` is suffixed with its node index, so it sorts right after any match in the combined array.
    """

    def filter_unmatched(sorted_keys: Column) -> Column:
        def is_first_unmatched(entry: Column, index: Column) -> Column:
            follows_match = get(sorted_keys, index - 1).startswith(
                substring_index(entry, "@", 1)
            )
            return entry.contains("@") & ((index == 0) | ~follows_match)

        return F.filter(sorted_keys, is_first_unmatched)

    indexed_keys = transform(keys, lambda key, index: concat_ws("@", key, index))
    unmatched_keys = _evaluate_once(
        sort_array(concat(indexed_keys, other_keys)), filter_unmatched
    )
    return transform(
        unmatched_keys,
        lambda entry: get(nodes, substring_index(entry, "@", -1).cast("int")),
    )


def _keys(nodes: Column) -> Column:
    """Encode each node as a `weight:hash` string, since array set functions are fast only on atomic types."""
    return transform(nodes, lambda node: concat_ws(":", node["weight"], node["hash"]))


def _total_weight(keys: Column) -> Column:
    return _array_sum(
        transform(keys, lambda key: substring_index(key, ":", 1).cast("bigint"))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda total, value: total + value)


def _node_hash(level_prefix: str, content: Column) -> Column:
    return sha2(concat(lit(level_prefix), content), 256)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`; inside a lambda, Spark would recompute it per element."""
    return transform(array(value), func)[0]
