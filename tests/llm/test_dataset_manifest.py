"""Test that the manifest matches an in-memory reference Merkle tree and detects dataset changes."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from kerbside.llm.dataset_manifest import (
    TreeShape,
    build_manifest,
    compare_releases,
    compute_root_from_proof,
    is_manifest_complete,
    update_manifest,
    verify_documents,
)
from tests import builders
from tests.llm.corpus import EDGE_CASE_ROWS, count_row_occurrences, make_documents
from tests.llm.plain import digest, hash_row, reference_manifest


def collect_manifest_entries(manifest):
    return Counter(
        (*row[:-1], tuple(map(tuple, row.proof))) for row in manifest.collect()
    )


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(3, 2), TreeShape(2, 3)])
def test_manifest_matches_reference_at_level_and_block_boundaries(spark, shape):
    sizes = {
        None: 2,
        "": 1,
        "Z": 3,
        "a": 4,
        "é": 9,
        "￿": 10,
        "𝒳": 27,
        "b": 28,
        "c": 82,
        "hot": 730,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (n * 7919 % 1009 - 500, f"text {n}", "en", source, n)
        for n, source in enumerate(sources)
    ]
    manifest = build_manifest(make_documents(spark, rows).repartition(5), shape=shape)
    assert collect_manifest_entries(manifest) == Counter(
        reference_manifest(rows, shape.fan_out)
    )
    assert manifest.where(
        compute_root_from_proof(col("leaf"), col("proof")) != col("root")
    ).isEmpty()
    assert "Join" not in manifest._jdf.queryExecution().executedPlan().toString()


def test_manifest_includes_all_edge_case_rows(odd):
    rows, df = odd
    df = df.withColumns(
        dict.fromkeys(["hash", "item", "leaf", "note", "rank", "root"], lit(1))
    )
    assert collect_manifest_entries(build_manifest(df)) == Counter(
        reference_manifest([(*row, None, None, None) for row in rows])
    )


def test_single_document_root_equals_leaf_hash(spark):
    leaf = digest("2:-1", "2:ü", "-", "1:0", "0:")
    assert leaf == hash_row(-1, "ü", None, 0, "")
    manifest = build_manifest(
        make_documents(spark, [(-1, "", None, "ü", 0)]), note=lit("mine")
    )
    assert [tuple(row) for row in manifest.collect()] == [
        (-1, "ü", "mine", leaf, leaf, leaf, [])
    ]


def test_compare_releases_reports_status_per_source(spark):
    def build_release(text_by_source):
        return build_manifest(
            make_documents(
                spark,
                [(1, text, "en", source, 1) for source, text in text_by_source.items()],
            )
        )

    old = build_release({None: "a", "web": "b", "news": "c"})
    new = build_release({None: "a", "web": "B", "": "d"})
    expected = {None: "same", "web": "changed", "news": "removed", "": "added"}
    assert count_row_occurrences(compare_releases(old, new)) == Counter(
        expected.items()
    )


def test_verify_documents_trusts_only_the_root_hash(spark):
    original_rows = EDGE_CASE_ROWS[:11]
    manifest = build_manifest(make_documents(spark, original_rows)).cache()
    root = manifest.first().root
    tampered_rows = [
        *original_rows[1:7],
        (1, ""),
        (3, " \t\r\n"),
        (4, "Two"),
        (5, "New"),
    ]
    forged_leaf = when(
        col("doc_id") == 4, hash_row(4, None, None, None, "Two")
    ).otherwise(col("leaf"))
    report = verify_documents(
        make_documents(spark, tampered_rows, True),
        manifest.withColumn("leaf", forged_leaf),
        root,
    )
    assert dict(count_row_occurrences(report).keys()) == {
        **dict.fromkeys([None, 3, 8, 9], "intact"),
        **dict.fromkeys([1, 4, 7], "changed"),
        2: "missing",
        5: "unlisted",
    }


def make_leaves_df(spark, rows):
    leaves = [
        (doc_id, source, hash_row(doc_id, source, lang, n_chars, text))
        for doc_id, text, lang, source, n_chars in rows
    ]
    return builders.table(spark, "doc_id bigint, source string, leaf string", leaves)


def test_incremental_update_matches_full_rebuild(cramped):
    old_rows = [(n, f"text {n}", "en", "ab"[n % 2], 1) for n in range(12)] + [
        (None, "no id", None, None, 1)
    ] * 2
    upsert_rows = [
        (1, "moved", "en", "a", 1),
        (None, None, None, "c", 0),
        *[(40, "", "de", None, 0)] * 2,
    ]
    deletes_df = make_documents(cramped, [(1,), (2,), (2,), (99,)], clashing=True)
    new_rows = [row for row in old_rows if row[0] not in (1, 2, None)] + upsert_rows
    manifest = update_manifest(
        make_leaves_df(cramped, old_rows),
        make_documents(cramped, upsert_rows, clashing=True),
        deletes_df,
    )
    assert collect_manifest_entries(manifest) == Counter(reference_manifest(new_rows))


@pytest.mark.parametrize("ids", [[3, 1, 2], [1, 3], [1, 2, 3, 3], []])
def test_completeness_check_detects_missing_or_duplicate_entries(spark, ids):
    rows_by_id = {n: (n, f"text {n}", "en", "web", 6) for n in (1, 2, 3)}
    root = next(iter(reference_manifest(list(rows_by_id.values()))))[4]
    manifest = make_leaves_df(spark, [rows_by_id[n] for n in ids])
    assert is_manifest_complete(manifest, root, TreeShape(3, 2)) is (
        sorted(ids) == list(rows_by_id)
    )
