"""Read WARC archives: reassemble segmented records across files, validate them and decode their payloads."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    length,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kerbside.functions.text import first_matching_label
from kerbside.llm.batches import map_rows
from kerbside.llm.files import list_files, open_file
from kerbside.llm.warc_format import decode_body, parse_records, split_http
from kerbside.operators.columns import union_by_name
from kerbside.operators.skew import SkewAwareLookup
from kerbside.sources.folders import qualify_path
from kerbside.workspace import materialize

# Maps each column to the WARC header field it is read from.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
}
_SEGMENT_FIELDS = {
    "origin_id": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_HEADER_COLUMNS = ["path", *_FIELDS]


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of each `.warc` and `.warc.gz` file in a folder."""
    paths = [
        path
        for path in list_files(qualify_path(spark, folder))
        if path.endswith((".warc", ".warc.gz"))
    ]
    return spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))


def read_archives(files: DataFrame) -> DataFrame:
    """Read the files returned by `find_archives` or `write_archives` into one row per logical record.

    Returns `path`, `record_id`, `record_type`, `page_id`, `url`, `date`, `content_type`,
    `declared_digest`, `n_segments`, `status` and `payload`. The payload is null for revisits until
    `resolve_revisits` is applied, and for records with a status other than `ok`: `missing_segment`,
    `conflicting_segments`, `length_mismatch`, `broken_chunks` or `digest_mismatch`. A corrupt file
    yields the records before the corruption, plus one row with the status `unreadable`.

    Files are streamed three times instead of being materialised: to validate segments, to reassemble
    them, and to read the unsegmented records, which are never shuffled.
    """
    paths = files.select("path")
    paths = paths.repartitionByRange(max(1, paths.count()), "path")
    unsegmented = _scan_records(paths, segments=False).withColumn("n_segments", lit(1))
    merged = reassemble_segments(_scan_records(paths, segments=True))
    schema = f"{_string_columns_ddl(_HEADER_COLUMNS)}, n_segments int, status string, payload binary"
    records = map_rows(
        unsegmented.select(merged.columns).union(merged),
        lambda rows: map(_decode_record, rows),
        schema,
    )
    return records.withColumn("page_id", col("page_id").try_cast("bigint"))


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each origin's segments in segment-number order, and validate the total length.

    Origins are validated first using only segment numbers, lengths and hashes, and blocks are collected
    only for valid ones. This bounds each group to the size of one record, even if a faulty crawler gave
    a million records the same id. Segments archived twice are deduplicated, and all segments without
    an id collapse into one row with the status `missing_segment`.
    """
    segment_number = col("number").try_cast("int")
    segments = segments.select(
        coalesce("origin_id", "record_id", lit("")).alias("origin"),
        segment_number.alias("number"),
        when(segment_number == 1, struct(*_HEADER_COLUMNS)).alias("head"),
        col("total_length").try_cast("bigint").alias("total_length"),
        "block",
    )
    invalid = materialize(_verify_origins(segments).where(col("status") != "ok"))
    valid = _concat_blocks(
        SkewAwareLookup(invalid.select("origin"), ["origin"]).join(
            segments, "left_anti"
        )
    )
    records = union_by_name([valid, invalid]).select(
        "origin", "head.*", "n_segments", "status", "block"
    )
    return records.withColumn("record_id", nullif("origin", lit(""))).drop("origin")


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `inherited_cols` from the valid response with the same digest.

    Adds `refers_to`, that response's `page_id` (the smallest if several match). An unmatched revisit
    gets the status `missing_original`. To shuffle less data, derive the columns you need from the
    payloads first, and inherit those instead.
    """
    records = materialize(records)
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    responses = records.where(
        (col("record_type") == "response") & (col("status") == "ok")
    )
    revisit_digests = SkewAwareLookup(
        materialize(revisits.select("declared_digest").distinct()), ["declared_digest"]
    )
    originals = revisit_digests.join(responses, "left_semi").groupBy("declared_digest")
    originals = materialize(
        originals.agg(F.min(struct("page_id", *inherited_cols)).alias("original"))
    )
    updates = {name: col("original")[name] for name in inherited_cols} | {
        "refers_to": col("original.page_id"),
        "status": when(col("original").isNull(), "missing_original").otherwise(
            col("status")
        ),
    }
    resolved = (
        SkewAwareLookup(originals, ["declared_digest"])
        .join(revisits, "left")
        .withColumns(updates)
    )
    return records.where(~is_revisit).unionByName(
        resolved.drop("original"), allowMissingColumns=True
    )


def _verify_origins(segments: DataFrame) -> DataFrame:
    """Compute each origin's `head`, `n_segments` and `status` using only fixed-size aggregates."""
    metadata = segments.withColumns(
        {"length": length("block"), "hash": xxhash64("block")}
    ).drop("block")
    header_aggs = [
        F.min("head").alias("head"),
        F.max("total_length").alias("total_length"),
    ]
    deduplicated = metadata.groupBy("origin", "number").agg(
        *header_aggs,
        F.max("length").alias("length"),
        (F.min("hash") != F.max("hash")).alias("is_forked"),
    )
    n_segments = count("*").cast("int")
    is_contiguous = (count_if(col("number") >= 1) == n_segments) & (
        F.max("number") == n_segments
    )
    error_conditions = {
        "missing_segment": (col("origin") == "")
        | F.max("total_length").isNull()
        | ~is_contiguous,
        "conflicting_segments": bool_or("is_forked"),
        "length_mismatch": F.sum("length") != F.max("total_length"),
    }
    status = first_matching_label(error_conditions, "ok").alias("status")
    return deduplicated.groupBy("origin").agg(
        F.min("head").alias("head"), n_segments.alias("n_segments"), status
    )


def _concat_blocks(valid_segments: DataFrame) -> DataFrame:
    # Casting to string preserves the bytes, and lets Spark collect them in a set and concatenate them in one step.
    part = struct("number", col("block").cast("string").alias("block"))
    parts = sort_array(collect_set(part)).alias("parts")
    records = valid_segments.groupBy("origin").agg(F.min("head").alias("head"), parts)
    block = array_join("parts.block", "").cast("binary").alias("block")
    n_segments = size("parts").alias("n_segments")
    return records.select(
        "origin", "head", n_segments, lit("ok").alias("status"), block
    )


def _scan_records(paths: DataFrame, segments: bool) -> DataFrame:
    """Read physical records: only segments if `segments` is true, otherwise only unsegmented records."""

    def scan_partition(files: Iterator[dict]) -> Iterator[dict]:
        for file in files:
            for record in _read_file(file["path"]):
                if (record.get("number") is not None) == segments:
                    yield record

    return map_rows(
        paths,
        scan_partition,
        f"{_string_columns_ddl([*_HEADER_COLUMNS, *_SEGMENT_FIELDS, 'status'])}, block binary",
    )


def _read_file(path: str) -> Iterator[dict]:
    field_by_column = _FIELDS | _SEGMENT_FIELDS
    with open_file(path) as raw_file:
        stream = (
            gzip.open(raw_file) if path.endswith(".gz") else io.BufferedReader(raw_file)
        )
        try:
            for fields, block in parse_records(stream):
                record = {
                    column: fields.get(name) for column, name in field_by_column.items()
                }
                yield record | {"path": path, "status": "ok", "block": block}
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
            yield {"path": path, "status": "unreadable"}


def _decode_record(record: dict) -> dict:
    block = record.pop("block")
    if record["status"] != "ok" or record["record_type"] == "revisit":
        return record
    is_http = (record["content_type"] or "").lower().startswith("application/http")
    header, body = split_http(block) if is_http else (b"", block)
    try:
        payload = decode_body(header, body)
    except ValueError:
        return record | {"status": "broken_chunks"}
    # Crawlers disagree on whether the digest covers the transfer encoding, so accept either.
    if not any(
        _matches_digest(content, record["declared_digest"])
        for content in (payload, body)
    ):
        return record | {"status": "digest_mismatch"}
    return record | {"payload": payload}


def _matches_digest(content: bytes, declared_digest: str | None) -> bool:
    """Check content against a hex or Base32 digest. A missing digest or unknown algorithm counts as a match."""
    algorithm, _, expected = (declared_digest or "").lower().rstrip("=").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected == digest.hex() or expected == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _string_columns_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in names)
