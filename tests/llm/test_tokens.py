"""Per-word encoding matches the tokenizers library, and incremental rollups match a full recount."""

import json
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbside.llm import token_rollups, tokens
from kerbside.llm.token_rollups import (
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from kerbside.llm.tokens import CachingEncoder, get_tokenizer_path
from tests.builders import table
from tests.llm.corpus import count_row_occurrences, library_ids, generate_text
from tests.stopping import stop_at

WHITESPACE_CHARS = " \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000"
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aZs1'.,!-<=\u0301\u0338éΣİ²中𝒳",
    "  ",
    "'ll",
    "<|endoftext|>",
]
TOKEN_COUNT_SCHEMA = (
    "source string, lang string, tokenizer string, n_tokens bigint, n_bytes bigint"
)


@cache
def encoder(path):
    return CachingEncoder(Path(path).read_text("utf-8"))


def encode_to_lists(text_encoder, texts):
    ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
    )
)
def test_token_ids_match_tokenizers_library(name, texts):
    path = get_tokenizer_path(name)
    assert encode_to_lists(encoder(path), texts) == [
        library_ids(path, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(word_tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_WORDS", 150)
    small_cache_encoder = CachingEncoder(Path(word_tokenizer).read_text("utf-8"))
    for text in (
        generate_text(1, 100),
        generate_text(1, 110),
        generate_text(2, 100),
        generate_text(3, 900),
        generate_text(1, 100),
    ):
        assert encode_to_lists(small_cache_encoder, [text]) == [
            library_ids(word_tokenizer, text)
        ]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(byte_tokenizer):
    config = json.loads(Path(byte_tokenizer).read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    expected = Tokenizer.from_str(json.dumps(config)).encode("one, two.").ids
    assert encode_to_lists(CachingEncoder(json.dumps(config)), ["one, two."]) == [
        expected
    ]


def test_counts_tokens_for_every_row_and_tokenizer(odd, byte_tokenizer, word_tokenizer):
    rows, df = odd
    counts = count_tokens(df, [byte_tokenizer, word_tokenizer]).collect()
    actual = Counter(
        (row.doc_id, row.tokenizer.split("@")[0], row.n_tokens, row.n_bytes)
        for row in counts
    )
    assert actual == Counter(
        (
            doc_id,
            Path(path).stem,
            len(library_ids(path, text)),
            len((text or "").encode()),
        )
        for doc_id, text in rows
        for path in (byte_tokenizer, word_tokenizer)
    )


def test_totals_reflect_inserts_updates_and_deletes_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_rollups, "_SNAPSHOT_EVERY", 2)
    web = ("web", "en", "v1", 10, 40)
    book = ("book", "en", "v1", 5, 20)
    unknown = (None, None, "v1", 0, 0)

    def make_counts(*rows):
        return table(spark, TOKEN_COUNT_SCHEMA, rows)

    rollup = TokenRollup(spark, str(tmp_path))
    assert not count_row_occurrences(rollup.totals())
    batches = [
        build_insert_deltas(
            make_counts(web, web, book, unknown, ("web", "en", "v2", 8, 40))
        ),
        build_update_deltas(make_counts(web), make_counts(("web", "de", "v1", 12, 44))),
        build_delete_deltas(make_counts(book)),
        build_insert_deltas(make_counts()),
    ]
    assert all(
        [rollup.commit(deltas, batch_id) for batch_id, deltas in enumerate(batches)]
    )
    assert set(count_row_occurrences(rollup.totals())) == {
        ("web", "en", "v1", 1, 10, 40),
        ("web", "de", "v1", 1, 12, 44),
        ("web", "en", "v2", 1, 8, 40),
        (None, None, "v1", 1, 0, 0),
    }
    assert {("web", "en", "v1", 2, 20, 80), ("book", "en", "v1", 1, 5, 20)} < set(
        count_row_occurrences(rollup.totals(as_of=0))
    )


def test_commit_is_idempotent_across_failures_and_retries(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    deltas = build_insert_deltas(
        table(spark, TOKEN_COUNT_SCHEMA, [("web", "en", "v1", 10, 40)])
    )
    with stop_at(str(tmp_path)):
        rollup.commit(deltas, 0)
    with stop_at(str(tmp_path), after_write=True):
        rollup.commit(deltas, 0)
    assert not TokenRollup(spark, str(tmp_path)).commit(deltas, 0)
    with pytest.raises(ValueError, match="batch 1 must be committed before batch 2"):
        rollup.commit(deltas, 2)
    assert list(count_row_occurrences(rollup.totals())) == [
        ("web", "en", "v1", 1, 10, 40)
    ]
