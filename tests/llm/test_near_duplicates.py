"""Near-duplicate groups match a brute-force comparison, even when a group is split across many tasks."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from kerbside.llm.hyperminhash import (
    band_keys,
    band_length,
    estimate_jaccard,
    may_reach_threshold,
    compute_sketches,
)
from kerbside.llm.linking import merge_classes, build_spanning_edges
from kerbside.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from kerbside.llm.prefix_filter import group_by_rare_shingles
from kerbside.llm.queries import near_duplicate_groups
from kerbside.operators.components import connected_components
from tests.llm.corpus import (
    count_row_occurrences,
    make_documents,
    generate_text,
    read_table_rows,
)


def brute_force_near_duplicates(rows, width):
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if (
            left
            and 4 / 5 <= len(right) / len(left) <= 5 / 4
            and component[left_id] != component[right_id]
        ):
            if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                low, high = sorted([component[left_id], component[right_id]])
                component = {
                    doc_id: low if label == high else label
                    for doc_id, label in component.items()
                }
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in component.items()
    )


def make_overlapping_sketches(rng, union_size, similarity):
    hashes = rng.integers(0, 2**64, union_size, np.uint64)
    n_exclusive = round(union_size * (1 - similarity) / 2)
    return compute_sketches([hashes[n_exclusive:], hashes[: union_size - n_exclusive]])


@pytest.mark.parametrize("union", [40, 1000, 50_000])
@pytest.mark.parametrize("similarity", [0.0, 0.5, 0.8, 1.0])
def test_corrected_jaccard_estimates_are_unbiased(union, similarity):
    rng = np.random.default_rng(1)
    pairs = [make_overlapping_sketches(rng, union, similarity) for _ in range(60)]
    estimates = [estimate_jaccard(pair[0], pair[1:]) for pair in pairs]
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.007)


@pytest.mark.parametrize("union", [10, 100, 3000])
def test_pairs_at_threshold_share_lsh_band_and_pass_sketch_filter(union):
    rng = np.random.default_rng(2)
    for _ in range(500):
        pair = make_overlapping_sketches(rng, union, 0.8)
        keys = band_keys(pair, band_length(0.8))
        assert (keys[0] == keys[1]).any() and may_reach_threshold(
            pair[0], pair[1:], 0.8
        ).all()
    keys = band_keys(make_overlapping_sketches(rng, union, 0.0), band_length(0.8))
    assert not set(keys[0]) & set(keys[1])


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    larger, smaller = (
        np.array([3 << 55 | bits << 47], np.uint64) for bits in (0b01000000, 0b00110100)
    )
    first, second, combined = compute_sketches(
        [larger, smaller, np.concatenate([larger, smaller])]
    )
    assert (first[3], second[3], np.count_nonzero(combined)) == (0x2F, 0x35, 1)
    assert (combined == np.maximum(first, second)).all()


def test_each_duplicate_is_compared_once():
    compared = []

    def is_similar(_, candidates):
        compared.extend(candidates)
        return np.ones(len(candidates), bool)

    assert (
        set(merge_classes(np.arange(1000), is_similar)) == {0} and len(compared) == 999
    )


def test_splitting_group_into_blocks_preserves_connectivity_and_bounds_task_size(spark):
    def make_matcher(payloads):
        assert len(payloads) < 150
        positions = np.array([int(payload) for payload in payloads.to_pylist()])
        return (
            lambda index, candidates: abs(positions[candidates] - positions[index]) <= 1
        )

    # Many nodes at one position, a chain adjacent to them, a separate chain, and isolated nodes.
    positions = [0] * 400 + [*range(1, 30), *range(100, 130), *range(200, 300, 5)]
    rows = [(1, node, b"%03d" % position) for node, position in enumerate(positions)]
    members = spark.createDataFrame(rows, "group bigint, node bigint, payload binary")
    components = connected_components(
        build_spanning_edges(members, make_matcher, block_bytes=120)
    )
    assert sorted(count_row_occurrences(components, "component").values()) == [30, 429]


def test_near_threshold_edits_match_brute_force_with_small_blocks(cramped):
    rng, rows = Random(3), []
    for doc_id in rng.sample(range(1000), 240):
        words = generate_text(rng.choice([0, 0, 0, 1, 2]), 45).split()
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
        rows.append((doc_id, " ".join(words)))
    rows += [
        (1001, "a b c d e"),
        (1002, "A\tb  c\nd E f"),
        (1003, "g h i j"),
        (1004, "g h i j k"),
    ]
    result_df = find_near_duplicates(
        make_documents(cramped, rows), width=2, block_bytes=12_000
    )
    expected = brute_force_near_duplicates(rows, 2)
    assert count_row_occurrences(result_df.drop("n_rows")) == expected
    assert (1002, 5, 1001, False) in expected and (1004, 4, 1004, True) in expected


def make_templated_doc(doc_id, n_unique_words):
    return doc_id, " ".join(
        [generate_text(0, 100), *[f"own{doc_id}.{n}" for n in range(n_unique_words)]]
    )


def collect_prefix_groups(spark, rows, width):
    members = make_documents(spark, rows).selectExpr(
        "doc_id AS node", "CAST(text AS binary) AS payload"
    )
    groups = defaultdict(set)
    for group, node in count_row_occurrences(
        group_by_rare_shingles(members, width, 0.8), "group", "node"
    ):
        groups[group].add(node)
    return list(groups.values())


def test_prefix_filter_groups_templated_docs_only_with_near_duplicates(spark):
    rows = [make_templated_doc(doc_id, 20) for doc_id in range(300)]
    assert collect_prefix_groups(spark, [*rows, (1000, rows[7][1] + " more")], 5) == [
        {7, 1000}
    ]


def test_prefix_filter_has_no_false_negatives(spark):
    rng = Random(4)
    shingle_sets = [
        set(rng.sample("abcdefghijklm", rng.randint(1, 10))) for _ in range(300)
    ]
    groups = collect_prefix_groups(spark, enumerate(map(" ".join, shingle_sets)), 1)
    all_pairs = combinations(enumerate(shingle_sets), 2)
    similar_pairs = [
        {a, b}
        for (a, left), (b, right) in all_pairs
        if 5 * len(left & right) >= 4 * len(left | right)
    ]
    assert len(similar_pairs) > 100 and all(
        any(pair <= group for group in groups) for pair in similar_pairs
    )


def test_many_templated_docs_match_brute_force(spark):
    rows = [make_templated_doc(doc_id, 10 + doc_id % 30) for doc_id in range(300)]
    rows += [(1000 + doc_id, f"{text} more") for doc_id, text in rows[::25]]
    result_df = find_near_duplicates(make_documents(spark, rows), block_bytes=10_000)
    assert count_row_occurrences(
        result_df.drop("n_rows")
    ) == brute_force_near_duplicates(rows, 5)


def test_five_word_shingle_groups_match_brute_force(spark, data_dir):
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    assert count_row_occurrences(
        find_near_duplicates(make_documents(spark, rows)).drop("n_rows")
    ) == brute_force_near_duplicates(rows, 5)


def test_keeps_one_row_per_group_for_edge_case_rows(odd):
    rows, df = odd
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    dropped = Counter(
        [
            (7, generate_text(1, 60)),
            (8, generate_text(1, 60)),
            (9, generate_text(2, 30)),
        ]
    )
    assert (
        count_row_occurrences(deduplicated_df, "doc_id", "text")
        == Counter(rows) - dropped
    )


def test_near_duplicate_groups_query_matches_brute_force(spark, data_dir):
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    expected = brute_force_near_duplicates(rows, 2)
    assert count_row_occurrences(near_duplicate_groups(spark, data_dir)) == expected
    assert sum(is_kept for *_, is_kept in expected) < len({text for _, text in rows})
