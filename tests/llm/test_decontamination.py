"""Contamination results match a reference search, whether the benchmark or only its filter is broadcast."""

import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import decontamination
from kerbside.llm import words as word_module
from kerbside.llm.decontamination import (
    BroadcastLimits,
    WindowSet,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from kerbside.llm.queries import benchmark_overlap
from kerbside.llm.tables import SCHEMAS
from kerbside.llm.words import ALPHANUMERIC, Words
from kerbside.workspace import materialize_as_files
from tests.builders import table
from tests.llm.corpus import (
    count_row_occurrences,
    make_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

parametrize_limits = pytest.mark.parametrize(
    "limits", [BroadcastLimits(), BroadcastLimits(1)], ids=["set", "filter"]
)


def reference_search(rows, items, width):
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    windows = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            windows[words[start : start + width]].add(item_id)
    lengths = set(map(len, windows))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := windows.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), *sorted(
            map(str, matched_ids - {None})
        )


def collect_hits(df):
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, *row.item_ids) for row in df.collect()
    )


@pytest.mark.parametrize(
    "limits", [BroadcastLimits(), BroadcastLimits(100), BroadcastLimits(100, 8)]
)
def test_overlapping_and_short_windows_match_reference(spark, limits):
    rng = Random(1)

    def random_text(n_words):
        return "".join(
            rng.choice("aAbcéÉ7") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [
        (rng.choice([None, *range(8, 13)]), random_text(n))
        for n in (0, 2, 3, 4, 5, 9, 12, 20) * 2
    ]
    rows = [(doc_id, random_text(rng.randrange(60))) for doc_id in range(100)]
    benchmark = table(spark, SCHEMAS["benchmark"], items)
    result_df = find_contamination(
        make_documents(spark, rows), benchmark, width=4, limits=limits
    )
    assert collect_hits(result_df) == Counter(reference_search(rows, items, 4))


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        word_module, "mix", lambda values: np.zeros(len(values), np.uint64)
    )
    windows = WindowSet(["1", "2"], pa.array(["a b", "c d"]), width=2)
    starts, _, matches = windows.occurrences(
        Words(pa.array(["x a c d a", "b"]), ALPHANUMERIC)
    )
    assert starts.tolist() == [2] and windows.item_ids(matches) == {"2"}


@parametrize_limits
def test_spans_use_code_point_offsets_and_are_removed(spark, limits):
    df = make_documents(
        spark, [(1, "𝒳é: One, TWO three four! Stay one two three", "en", "web", 43)]
    )
    benchmark = table(spark, SCHEMAS["benchmark"], [(1, "one two three four")])
    assert find_contamination(df, benchmark, 3, limits).first().spans == [
        (4, 23),
        (30, 43),
    ]
    assert remove_contaminated_spans(df, benchmark, 3, limits).first() == (
        1,
        "𝒳é: ! Stay ",
        "en",
        "web",
        11,
    )


def test_large_benchmark_scans_corpus_once_without_materializing_text(
    spark, tmp_path, monkeypatch
):
    def spy_materialize(df):
        materialized.append((df.inputFiles(), materialize_as_files(df)))
        return materialized[-1][1]

    materialized = []
    rows = [(n, generate_text(n, 2000)) for n in range(50)]
    monkeypatch.setattr(decontamination, "materialize_as_files", spy_materialize)
    make_documents(spark, rows).write.parquet(f"{tmp_path}/corpus")
    corpus = spark.read.parquet(f"{tmp_path}/corpus")
    items = [(n, generate_text(n, 30)) for n in range(48, 90)]
    result_df = find_contamination(
        corpus, table(spark, SCHEMAS["benchmark"], items), limits=BroadcastLimits(1)
    )
    assert collect_hits(result_df) == Counter(reference_search(rows, items, 10))
    (scan_df,) = [
        df
        for input_files, df in materialized
        if set(input_files) & set(corpus.inputFiles())
    ]
    assert not set(result_df.inputFiles()) & set(corpus.inputFiles())
    assert sum(len(row.candidates) for row in scan_df.collect()) < 200


@parametrize_limits
def test_handles_edge_case_documents_and_benchmark_items(spark, odd, limits):
    rows, df = odd
    suffix = generate_text(4, 200_000)[-200:]
    items = [
        (1, generate_text(1, 20)),
        (1, generate_text(1, 20)),
        (None, "ONE"),
        (2, None),
        (3, "?!"),
        (4, suffix),
    ]
    benchmark = with_conflicting_columns(table(spark, SCHEMAS["benchmark"], items))
    expected = list(reference_search(rows, items, 10))
    assert collect_hits(find_contamination(df, benchmark, 10, limits)) == Counter(
        expected
    )

    clean_rows = Counter(row for row, hits in zip(rows, expected) if not hits[2])
    filtered_df = drop_contaminated(df, benchmark, 10, limits)
    stripped_df = remove_contaminated_spans(df, benchmark, 10, limits)
    assert filtered_df.dtypes == stripped_df.dtypes == df.dtypes
    assert (
        count_row_occurrences(filtered_df, "doc_id", "text")
        == count_row_occurrences(stripped_df, "doc_id", "text") & Counter(rows)
        == clean_rows
    )
    assert (
        drop_contaminated(df, benchmark.limit(0)).count()
        == stripped_df.count()
        == len(rows)
    )


def test_benchmark_overlap_query_matches_reference(spark, data_dir):
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    items = read_table_rows(data_dir, "benchmark", "item_id", "text")
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, *item_ids in reference_search(rows, items, 10)
    )
    assert count_row_occurrences(
        benchmark_overlap(spark, data_dir)
    ) == expected and any(row[-1] for row in expected)
