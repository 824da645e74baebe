"""Merkle trees match a pure-Python reference, and tree diffs locate edits."""

import hashlib
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from kerbside.llm.merkle import (
    fingerprint_documents,
    first_difference,
    tree_similarity,
    locate_edited_sentences,
    locate_edits,
    merkle_tree,
)
from kerbside.operators.columns import with_columns_computed_once
from tests.builders import table
from tests.llm.corpus import count_row_occurrences, make_documents, generate_text

LINES = [f"paragraph {number}" for number in range(60)]


def digest(content):
    return hashlib.sha256(content.encode()).hexdigest()


def reference_node(level, children, content):
    return (
        digest(level + "".join(content)),
        1 + sum(weight for _, weight, _ in children),
        tuple(children),
    )


def reference_tree(text):
    """Build a Merkle tree as nested (hash, weight, children) tuples."""
    sections = [[]]
    for line in (text or "").split("\n"):
        sentences = filter(None, re.split("(?<=[.!?] )|(?<=[。！？])", line))
        leaves = [
            (digest("L" + sentence.rstrip(" ")), len(sentence), ())
            for sentence in sentences
        ]
        sections[-1].append(
            reference_node(
                "P",
                leaves,
                [f"{weight}:{leaf_hash}" for leaf_hash, weight, _ in leaves],
            )
        )
        if not line or sections[-1][-1][0][0] in "01":
            sections.append([])
    nodes = [
        reference_node("S", paragraphs, [node[0] for node in paragraphs])
        for paragraphs in sections
        if paragraphs
    ]
    return reference_node("R", nodes, [node[0] for node in nodes])


def reference_root(text):
    return reference_tree(text)[0]


def reference_similarity(left_text, right_text):
    left, right, shared_weight, unmatched_weight = (
        {reference_tree(left_text)},
        {reference_tree(right_text)},
        0,
        0,
    )
    while left or right:
        shared_weight += sum(weight for _, weight, _ in left & right)
        unmatched_weight += sum(
            1 if children else weight for _, weight, children in left ^ right
        )
        unmatched_nodes = left - right, right - left
        left, right = (
            {child for _, _, children in side for child in children}
            for side in unmatched_nodes
        )
    return shared_weight / (shared_weight + unmatched_weight)


def test_root_hashes_match_reference_without_python_udfs(odd, capsys):
    rows, df = odd
    trees = fingerprint_documents(df)
    assert count_row_occurrences(trees, "doc_id", "tree.root") == Counter(
        (doc_id, reference_root(text)) for doc_id, text in rows
    )
    trees.explain()
    assert "Python" not in capsys.readouterr().out
    assert locate_edits(trees, trees).count() == 0


def test_similarity_and_first_difference(spark):
    text = "\n".join(LINES)
    cases = [
        (text, text, 1.0, None),
        (None, "", 1.0, None),
        ("one", "two", 0.0, 0),
        ("", "one", 0.0, 0),
        # Shared weight: 5 for "same", 1 each for the empty line and the section. Unmatched: 6 per side.
        ("same\n\nold", "same\n\nnew", 7 / 19, 2),
        ("same\n", "same\n\nnew", 7 / 14, 2),
        ("a\n\nb\n", "b\n\na\n", 8 / 10, 0),
        # Shared weight: 9 for the first sentence. Unmatched per side: 4 for the second, 3 for its ancestors.
        ("It held. Old.", "It held. New!", 9 / 23, 0),
        (text, text + "\nmore", pytest.approx(0.99, abs=0.01), 60),
        (
            text,
            text.replace("paragraph 41", "changed"),
            pytest.approx(0.97, abs=0.01),
            41,
        ),
    ]
    pairs = table(spark, "a string, b string", cases)
    trees = with_columns_computed_once(
        pairs, ours=merkle_tree(col("a")), theirs=merkle_tree(col("b"))
    )
    left, right = col("ours"), col("theirs")
    actual = trees.select(
        tree_similarity(left, right), first_difference(left, right)
    ).collect()
    assert [tuple(row) for row in actual] == [case[2:] for case in cases]


def test_similarity_matches_reference_traversal(spark):
    rng = Random(1)
    fragments = ["One. ", "Two! ", "three", "Four.  ", "五。", "\n", "\n", "\n\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(200)]
    texts.append(generate_text(1, 200_000))
    cases = [
        (text, text[: len(text) // 2] + other[:50])
        for text, other in zip(texts[1:], texts)
    ]
    pairs = table(spark, "a string, b string", cases)
    trees = with_columns_computed_once(
        pairs, ours=merkle_tree(col("a")), theirs=merkle_tree(col("b"))
    )
    actual = trees.select(tree_similarity(col("ours"), col("theirs"))).collect()
    assert [value for (value,) in actual] == [
        reference_similarity(*case) for case in cases
    ]


def test_insertion_is_located_and_changes_few_sections(spark):
    lines = [f"paragraph {number}" for number in range(200)]
    edited = [*lines[:3], "inserted", *lines[3:50], "rewritten", *lines[51:]]
    before = fingerprint_documents(
        make_documents(spark, [(1, "\n".join(lines)), (2, "same"), (3, "gone")])
    )
    after = fingerprint_documents(
        make_documents(spark, [(1, "\n".join(edited)), (2, "same"), (None, "new")])
    )
    assert sorted(
        count_row_occurrences(
            locate_edits(before, after), "doc_id", "change", "paragraph", "n_chars"
        )
    ) == [
        (1, "added", 3, 8),
        (1, "added", 51, 9),
        (1, "removed", 50, 12),
        (3, "removed", 0, 4),
    ]
    old_hashes, new_hashes = (
        {section.hash for section in trees.first().tree.sections}
        for trees in (before, after)
    )
    assert len(old_hashes) > 5 and len(old_hashes - new_hashes) == 2


def test_locates_edited_sentences_within_paragraph(spark):
    old_rows = [
        (1, "Title\nOne. Two? Three! Four."),
        (2, "一。二。"),
        (3, "Same."),
        (3, "Same."),
        (4, None),
    ]
    new_rows = [
        (1, "Title\nOne. Two? Other! Four. More"),
        (2, "一。三四。"),
        (3, "Same."),
        (4, ""),
        (None, "x"),
    ]
    before, after = (
        fingerprint_documents(make_documents(spark, rows))
        for rows in (old_rows, new_rows)
    )
    edits = locate_edited_sentences(before, after)
    assert sorted(
        count_row_occurrences(
            edits, "doc_id", "change", "paragraph", "sentence", "n_chars"
        ).elements()
    ) == [
        (1, "added", 1, 2, 7),
        (1, "added", 1, 4, 4),
        (1, "removed", 1, 2, 7),
        (2, "added", 0, 1, 3),
        (2, "removed", 0, 1, 2),
    ]
