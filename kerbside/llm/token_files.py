"""Store a tokenised corpus in ascending `doc_id` order, encoding frequent tokens in fewer bytes.

Token ids are mapped to their corpus-wide frequency rank and encoded with `varbyte`, so the 256 most
frequent take one byte. The folder's `index.json` is written last and lists `ids_by_rank` and each
shard's `name`, `start` and `n_tokens`. A shard is a sequence of blocks, with little-endian integers:

    header     b"KTK1", documents u32, tokens u32, data bytes u32, CRC-32 of the block body u32
    documents  per document: doc_id i64, null id flag u8, tokens u32
    control    one byte per four tokens
    data       one to four bytes per token
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.llm import varbyte
from kerbside.llm.batches import binaries, map_batches, offsets_of, runs, slices
from kerbside.llm.files import open_file, publishing, require_empty_folder
from kerbside.llm.id_ranges import IdRanges
from kerbside.llm.tokens import ID_TYPE, SharedTokenizer
from kerbside.sources.folders import qualify_path
from kerbside.workspace import materialize

_MAGIC = b"KTK1"
_HEADER = struct.Struct("<4sIIII")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
_SHARD_SCHEMA = pa.schema(
    {"name": pa.string(), "start": pa.int64(), "n_tokens": pa.int64()}
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_documents: int = 2000,
) -> None:
    """Tokenise every document, append `end_id`, and write the shards to a new or empty folder.

    A null or empty text yields only `end_id`. All rows are written: null ids sort first, and rows
    with the same id are adjacent in a deterministic order. Shards average `shard_documents`
    documents, or more if the shard count would otherwise exceed `MAX_RANGES`.
    """
    folder = qualify_path(documents.sparkSession, folder)
    require_empty_folder(folder)
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)
    vocab_size = max(tokenizer.id_count, end_id + 1)
    codec = _ShuffleCodec(vocab_size)
    compressed = tokenizer.column(
        col("text"), codec.pack, "struct<n_tokens: bigint, ids: binary>", end_id
    )
    shard = IdRanges.of(documents, shard_documents).number()
    tokens_df = documents.select(
        shard.alias("shard"), col("doc_id").cast("bigint"), compressed.alias("packed")
    )
    tokens_df = materialize(tokens_df.select("shard", "doc_id", "packed.*"))

    ids_by_rank = np.argsort(
        -_count_token_frequencies(tokens_df, codec, vocab_size), kind="stable"
    )
    ranks_by_id = np.argsort(ids_by_rank).astype(ID_TYPE)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, blocks in groupby(_iter_blocks(batches), itemgetter(0)):
            entry = {"name": f"shard-{shard_id:06d}.tokens", "n_tokens": 0}
            with publishing(f"{folder}/{entry['name']}") as stream:
                for _, block in blocks:
                    ranks = ranks_by_id.take(codec.unpack(block))
                    stream.write(_encode_block(block, ranks))
                    entry["n_tokens"] += len(ranks)
            yield pa.RecordBatch.from_pylist([entry])

    sorted_df = tokens_df.repartition("shard").sortWithinPartitions(
        "shard", "doc_id", "ids"
    )
    shards = (
        map_batches(sorted_df, write_shards, "name string, n_tokens bigint")
        .toArrow()
        .sort_by("name")
    )
    shards = shards.append_column(
        "start", pa.array(offsets_of(shards["n_tokens"].to_numpy())[:-1])
    )
    index = {
        "tokenizer": tokenizer.version,
        "end_id": end_id,
        "shards": shards.to_pylist(),
    }
    with publishing(f"{folder}/index.json") as stream:
        stream.write(json.dumps(index | {"ids_by_rank": ids_by_rank.tolist()}).encode())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and original `ids`.

    A corrupt or truncated shard fails the job.
    """
    folder = qualify_path(spark, folder)
    with open_file(f"{folder}/index.json") as stream:
        index = json.loads(stream.read())
    ids_by_rank = np.array(index["ids_by_rank"], ID_TYPE)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            start = shard["start"]
            for entries, ranks in _decode_blocks(f"{folder}/{shard['name']}"):
                offsets = offsets_of(entries["n_tokens"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            entries["doc_id"].copy(), mask=entries["is_null"].copy()
                        ),
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": binaries(ids_by_rank.take(ranks), offsets),
                    }
                )
                start += len(ranks)
            if start != shard["start"] + shard["n_tokens"]:
                raise ValueError(
                    f"{shard['name']} does not hold the tokens that the index lists"
                )

    shards = spark.createDataFrame(pa.Table.from_pylist(index["shards"], _SHARD_SCHEMA))
    return map_batches(
        shards, read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class _ShuffleCodec:
    """Compresses token ids between tokenising and writing, as they are both materialised and shuffled."""

    def __init__(self, vocab_size: int) -> None:
        self._type = np.dtype("<u2") if vocab_size <= 2**16 else ID_TYPE

    def pack(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        compressor, ids = zstandard.ZstdCompressor(level=1), ids.astype(self._type)
        compressed = [
            compressor.compress(ids[start:end].tobytes())
            for start, end in pairwise(offsets)
        ]
        return pa.StructArray.from_arrays(
            [np.diff(offsets), pa.array(compressed)], ["n_tokens", "ids"]
        )

    def unpack(self, block: pa.RecordBatch) -> np.ndarray:
        decompressor = zstandard.ZstdDecompressor()
        return np.frombuffer(
            b"".join(map(decompressor.decompress, block["ids"].to_pylist())), self._type
        )


def _count_token_frequencies(
    tokens_df: DataFrame, codec: _ShuffleCodec, vocab_size: int
) -> np.ndarray:
    """Count each token id's occurrences across all documents, pre-aggregating within each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for start, end in slices(batch["n_tokens"].to_numpy()):
                counts += np.bincount(
                    codec.unpack(batch[start:end]), minlength=vocab_size
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        map_batches(tokens_df, count_partition, "id bigint, count bigint")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return frequencies


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (shard id, block) pairs of about a million tokens each from rows sorted by shard."""
    for batch in batches:
        for shard_start, shard_end in runs(batch["shard"].to_numpy()):
            shard = batch[shard_start:shard_end]
            for start, end in slices(shard["n_tokens"].to_numpy()):
                yield shard["shard"][0].as_py(), shard[start:end]


def _encode_block(block: pa.RecordBatch, ranks: np.ndarray) -> bytes:
    entries = np.empty(len(block), _DOCUMENT_DTYPE)
    entries["doc_id"] = block["doc_id"].fill_null(0).to_numpy()
    entries["is_null"] = block["doc_id"].is_null().to_numpy(zero_copy_only=False)
    entries["n_tokens"] = block["n_tokens"].to_numpy()
    control, data = varbyte.encode(ranks)
    body = entries.tobytes() + control + data
    return (
        _HEADER.pack(_MAGIC, len(block), len(ranks), len(data), zlib.crc32(body)) + body
    )


def _decode_blocks(path: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    with open_file(path) as stream:
        while header := stream.read(_HEADER.size):
            magic, n_documents, n_tokens, data_bytes, checksum = _HEADER.unpack(header)
            sizes = (
                n_documents * _DOCUMENT_DTYPE.itemsize,
                (n_tokens + 3) // 4,
                data_bytes,
            )
            entries, control, data = map(stream.read, sizes)
            if magic != _MAGIC or checksum != zlib.crc32(entries + control + data):
                raise ValueError(f"{path} is damaged")
            yield np.frombuffer(entries, _DOCUMENT_DTYPE), varbyte.decode(
                control, data, n_tokens
            )
