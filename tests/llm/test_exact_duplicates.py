"""Trie-based deduplication matches a dict-based reference, even with spills and groups split across tasks."""

import re
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit, spark_partition_id

from kerbside.crosscheck import build_sql
from kerbside.llm import exact_duplicates
from kerbside.llm.exact_duplicates import (
    TrieLimits,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from kerbside.llm.patricia import ENTRY_BYTES, PatriciaTrie
from kerbside.llm.queries import exact_duplicate_owners
from tests.comparison import assert_same_rows
from tests.llm.corpus import count_row_occurrences, make_documents, generate_text
from tests.llm.plain import digest

SKEWED_DOCS = [
    *[(1000 - n, "the same" + " \t\n"[: n % 3 + 1] + "text") for n in range(300)],
    *[
        (n, generate_text(1, 20) + generate_text(n % 150, 5)[: n % 150])
        for n in range(400)
    ],
]


def reference_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    keep_ids = {
        text: min(set(ids) - {None}, default=None) for text, ids in groups.items()
    }
    return Counter(
        (doc_id, keep_ids[text], len(ids), doc_id == keep_ids[text], digest(text))
        for text, ids in groups.items()
        for doc_id in ids
    )


@given(st.lists(st.text("ab\x00", max_size=6).map(str.encode)), st.integers(0, 12))
def test_trie_retains_or_spills_all_copies_of_a_key(keys, max_entries):
    trie = PatriciaTrie()
    max_bytes = max_entries * ENTRY_BYTES
    spilled_counts = Counter()
    for index, key in enumerate(keys):
        if terminal := trie.insert(key):
            terminal.add(index, -index, 1)
        else:
            spilled_counts[key] += 1
        spilled_counts.update(
            {text: spilled.copies for text, spilled in trie.spill(max_bytes)}
        )
        retained = [len(text) + ENTRY_BYTES for text, _ in trie.items()]
        assert len(retained) == 1 or 0 < sum(retained) <= max_bytes
    retained = dict(trie.items())
    assert spilled_counts + Counter(
        {key: entry.copies for key, entry in retained.items()}
    ) == Counter(keys)
    assert not retained.keys() & spilled_counts.keys()
    assert all(entry.smallest_id == -max(entry.members) for entry in retained.values())


def test_deduplicates_edge_case_rows(odd):
    rows, df = odd
    expected = reference_exact_duplicates(rows)
    assert count_row_occurrences(find_exact_duplicates(df)) == expected
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert count_row_occurrences(deduplicated_df, "doc_id") == Counter(
        (row[0],) for row in expected.elements() if row[3]
    )


def test_preserves_map_columns_when_dropped_ids_exceed_broadcast_threshold(cramped):
    df = make_documents(cramped, [(1, "a"), (2, "a"), (3, "b")]).withColumn(
        "meta", expr("map('n', doc_id)")
    )
    assert count_row_occurrences(drop_exact_duplicates(df), "meta.n") == Counter(
        [(1,), (3,)]
    )


def test_normalizes_only_ascii_whitespace_runs(spark):
    texts = [
        "a b",
        "a\x0b\x0c b",
        "a\nb",
        "a  b",
        " a b",
        "\ta b",
        "a b ",
        "A b",
        "a\xa0b",
        "a\x85b",
        "ab",
    ]
    result_df = find_exact_duplicates(make_documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    assert [row.keep_id for row in result_df.collect()] == [
        0,
        0,
        0,
        0,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
    ]


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_skewed_group_is_split_and_merged(request, session):
    df = make_documents(request.getfixturevalue(session), SKEWED_DOCS)
    assert count_row_occurrences(
        find_exact_duplicates(df, TrieLimits(copies=3))
    ) == reference_exact_duplicates(SKEWED_DOCS)


def test_merges_split_groups_with_duplicate_or_null_ids(spark):
    rows = [(None, "same"), (7, "same"), (None, "other")] * 100
    df = make_documents(spark, rows).repartition(9)
    assert count_row_occurrences(
        find_exact_duplicates(df, TrieLimits(copies=8))
    ) == reference_exact_duplicates(rows)


@pytest.mark.parametrize("member", ["id", "7L", "bigint(NULL)"])
def test_hot_key_is_spread_across_partitions(spark, member):
    texts = spark.range(8000, numPartitions=40).selectExpr(
        f"{member} AS member", "binary('same') AS text"
    )
    partitioned_df = exact_duplicates._deal(texts, TrieLimits(), seed=0)
    assert (
        max(
            count_row_occurrences(
                partitioned_df.select(spark_partition_id().alias("task"))
            ).values()
        )
        < 4000
    )


def test_single_partition_spills_without_merging_distinct_texts(spark, monkeypatch):
    def repartition_to_one(texts, limits, seed):
        passes.append(seed)
        return texts.repartition(1).withColumn("is_split", lit(False))

    passes = []
    monkeypatch.setattr(exact_duplicates, "_deal", repartition_to_one)
    result_df = find_exact_duplicates(
        make_documents(spark, SKEWED_DOCS), TrieLimits(trie_bytes=80 * ENTRY_BYTES)
    )
    assert (
        count_row_occurrences(result_df) == reference_exact_duplicates(SKEWED_DOCS)
        and len(passes) > 2
    )


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(build_sql("exact_duplicate_owners")))
    assert_same_rows(exact_duplicate_owners(spark, data_dir).toArrow(), expected)
