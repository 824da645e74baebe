"""Every token is packed exactly once, without gaps, and each chunk's placement minimizes the sum of squares."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbside.llm.packing import SumOfSquaresPacker, build_sequences, pack_documents
from kerbside.llm.queries import packed_pieces
from tests.llm.corpus import (
    count_row_occurrences,
    make_documents,
    ids_to_bytes,
    library_ids,
    generate_text,
    read_table_rows,
)


def reference_chunks(rows, tokenizer, capacity):
    for doc_id, text in rows:
        ids = [*library_ids(tokenizer, text), 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), ids_to_bytes(chunk)


def get_sequence_lengths(packed_df):
    lengths = defaultdict(int)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@given(st.lists(st.integers(1, 12), max_size=80))
def test_placement_minimizes_sum_of_squares_over_open_sequences(lengths):
    def placement_cost(fill_levels, sequence, length):
        level_counts = Counter(
            level + length * (index == sequence)
            for index, level in enumerate(fill_levels)
        )
        return sum(count**2 for level, count in level_counts.items() if 0 < level < 12)

    packer, fill_levels = SumOfSquaresPacker(12), []
    for length in lengths:
        costs = {
            n: placement_cost(fill_levels, n, length)
            for n, level in enumerate(fill_levels)
            if level + length <= 12
        }
        sequence, offset = packer.place(length)
        if costs:
            assert (
                costs[sequence] == min(costs.values())
                and offset == fill_levels[sequence]
            )
            fill_levels[sequence] += length
        else:
            assert (sequence, offset) == (len(fill_levels), 0)
            fill_levels.append(length)


@pytest.mark.parametrize("length", [0, 13])
def test_rejects_empty_or_oversized_chunk(length):
    with pytest.raises(ValueError, match="does not fit"):
        SumOfSquaresPacker(12).place(length)


def test_edge_case_rows_are_chunked_and_packed_across_pools(odd, word_tokenizer):
    rows, df = odd
    packed_df = pack_documents(
        df, word_tokenizer, end_id=1, capacity=500, pool_bytes=500_000
    )
    expected = Counter(reference_chunks(rows, word_tokenizer, 500))
    assert (
        count_row_occurrences(packed_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    assert all(length <= 500 for length in get_sequence_lengths(packed_df))
    assert build_sequences(packed_df).count() == len(get_sequence_lengths(packed_df))


def test_layout_is_unchanged_by_coalescing_or_omitting_token_ids(spark, word_tokenizer):
    df = make_documents(
        spark, [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(200)]
    )
    packed_df = pack_documents(
        df, word_tokenizer, end_id=1, capacity=128, pool_bytes=5000
    )
    assert (
        count_row_occurrences(packed_df.coalesce(1)) == count_row_occurrences(packed_df)
        and max(get_sequence_lengths(packed_df.coalesce(1))) == 128
    )
    assert count_row_occurrences(
        pack_documents(df, word_tokenizer, 1, 128, 5000, with_ids=False)
    ) == count_row_occurrences(packed_df.drop("ids"))


def test_sequences_contain_their_chunks_regardless_of_input_order(
    spark, word_tokenizer, capsys
):
    rows = [(doc_id, generate_text(doc_id % 7, doc_id % 7 * 3)) for doc_id in range(30)]
    packed_df = pack_documents(
        make_documents(spark, rows), word_tokenizer, end_id=1, capacity=32
    )
    assert count_row_occurrences(packed_df) == count_row_occurrences(
        pack_documents(make_documents(spark, rows[::-1]), word_tokenizer, 1, 32)
    )
    sequences = {row.sequence_id: row for row in build_sequences(packed_df).collect()}
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id
    pack_documents(make_documents(spark, rows), word_tokenizer, end_id=1).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_corpus_packing_is_near_optimal(spark, data_dir, word_tokenizer):
    packed_df = packed_pieces(spark, data_dir)
    chunks = reference_chunks(
        read_table_rows(data_dir, "documents", "doc_id", "text"), word_tokenizer, 4096
    )
    expected = Counter((*metadata, zlib.crc32(ids)) for *metadata, ids in chunks)
    assert (
        count_row_occurrences(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    lengths = get_sequence_lengths(packed_df)
    assert max(lengths) == 4096 and len(lengths) <= sum(lengths) // 4096 + 2
