"""Token files round-trip losslessly in doc_id order and encode the most frequent tokens in the fewest bytes."""

import json
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbside.llm import varbyte
from kerbside.llm.id_ranges import IdRanges
from kerbside.llm.queries import stored_token_ids
from kerbside.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import make_documents, ids_to_bytes, library_ids, read_table_rows


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_varbyte_round_trip(values):
    assert (
        varbyte.decode(
            *varbyte.encode(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


def test_varbyte_encodes_one_to_four_byte_values():
    control, data = varbyte.encode(np.array([255, 256, 65536, 2**24], np.uint32))
    assert (control, data.hex()) == (
        bytes([0b11100100]),
        "ff" + "0001" + "000001" + "00000001",
    )
    with pytest.raises(ValueError, match="do not describe"):
        varbyte.decode(control, data[:-1], 4)


def test_ranges_preserve_order_of_sparse_ids(spark):
    ids = [None, *sorted((-3) ** power for power in range(39))]
    df = make_documents(spark, [(doc_id,) for doc_id in ids])
    ranges = IdRanges.of(df, mean_rows=4)
    range_ids = [range_id for (range_id,) in df.select(ranges.number()).collect()]
    assert range_ids == sorted(range_ids) and set(range_ids) == set(
        range(len(ranges.firsts))
    ) > {0, 1, 2}


def test_edge_case_rows_round_trip_in_order(spark, odd, byte_tokenizer, tmp_path):
    rows, df = odd
    write_token_files(
        df, str(tmp_path), byte_tokenizer, end_id=70_000, shard_documents=2
    )
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert Counter((row.doc_id, row.ids) for row in stored_rows) == Counter(
        (doc_id, ids_to_bytes([*library_ids(byte_tokenizer, text), 70_000]))
        for doc_id, text in rows
    )
    sort_keys = [(row.doc_id is not None, row.doc_id) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(row.n_tokens for row in stored_rows)
    )
    with pytest.raises(FileExistsError):
        write_token_files(df, str(tmp_path), byte_tokenizer, end_id=0)


def test_rejects_corrupt_or_empty_shard(spark, byte_tokenizer, tmp_path):
    write_token_files(
        make_documents(spark, [(1, "some words")]),
        str(tmp_path),
        byte_tokenizer,
        end_id=0,
    )
    shard = tmp_path / "shard-000000.tokens"
    # Simulate corruption by overwriting the last byte, then by emptying the file.
    for content, message in (
        (shard.read_bytes()[:-1] + b"\x07", "is damaged"),
        (b"", "does not hold"),
    ):
        shard.write_bytes(content)
        with pytest.raises(Exception, match=message):
            read_token_files(spark, str(tmp_path)).collect()


def test_frequency_rank_encoding_stores_corpus_compactly(
    spark, data_dir, byte_tokenizer, tmp_path
):
    expected, start, frequencies = [], 0, Counter()
    for doc_id, text in sorted(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    ):
        ids = [*library_ids(byte_tokenizer, text), 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(ids_to_bytes(ids))))
        start += len(ids)
        frequencies.update(ids)
    assert (
        sorted(stored_token_ids(spark, data_dir, str(tmp_path)).collect()) == expected
    )

    index = json.loads((tmp_path / "index.json").read_text())
    frequencies_by_rank = [frequencies[token] for token in index["ids_by_rank"]]
    assert frequencies_by_rank == sorted(frequencies_by_rank, reverse=True)
    assert (
        sum(shard.stat().st_size for shard in tmp_path.glob("*.tokens")) < 1.5 * start
    )
