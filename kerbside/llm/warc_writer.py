"""Write pages as WARC archives, deduplicating payloads with revisit records and segmenting large records."""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, struct, when

from kerbside.llm.batches import map_rows
from kerbside.llm.files import publishing, require_empty_folder
from kerbside.llm.warc_format import encode_chunked, format_record
from kerbside.operators.skew import SkewAwareLookup
from kerbside.sources.folders import qualify_path
from kerbside.workspace import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


@dataclass(frozen=True)
class ArchiveLayout:
    """Size thresholds for payload chunking, record segmentation and file rollover."""

    chunk_bytes: int = 4096
    segment_bytes: int = 8192
    # Roll over to a new file at this size, even between two segments of a record.
    file_bytes: int = 10**9
    # Smaller payloads are not deduplicated, as a revisit record would save no space.
    min_revisit_bytes: int = 100


def write_archives(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page to an empty folder, and return each file's `path` and `n_records`.

    The payload is the UTF-8 encoded `html`, or empty if null. Among pages with the same payload, the one
    with the smallest `page_id` is a response and the others are revisits. Every row is written, including
    duplicates, and rows that tie for the smallest id are all responses. Null ids sort last, and the
    header field for a null id or URL is omitted. Each record is a separate gzip member.
    """
    folder = qualify_path(pages.sparkSession, folder)
    require_empty_folder(folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        prefix = f"{folder}/part-{TaskContext.get().partitionId():05d}"
        members = (
            gzip.compress(record, compresslevel=1, mtime=0)
            for index, page in enumerate(rows)
            for record in _format_page_records(
                page, uuid.uuid5(uuid.NAMESPACE_URL, f"{prefix}#{index}"), date, layout
            )
        )
        for file_index, first_member in enumerate(members):
            file_info = {"path": f"{prefix}-{file_index:04d}.warc.gz", "n_records": 0}
            with publishing(file_info["path"]) as stream:
                for member in chain([first_member], members):
                    stream.write(member)
                    file_info["n_records"] += 1
                    if stream.tell() >= layout.file_bytes:
                        break
            yield file_info

    # Sort deterministically so that a retried task writes identical files.
    sorted_pages = _join_original_pages(pages, layout).sortWithinPartitions(
        "page_id", "url", "digest"
    )
    return materialize(
        map_rows(sorted_pages, write_partition, "path string, n_records bigint")
    )


def _join_original_pages(pages: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Add the first page of each duplicated payload as `original`, found by shuffling digests, not payloads."""
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    by_digest = pages.where(length("payload") >= layout.min_revisit_bytes).groupBy(
        "digest"
    )
    first_page = F.min(when(col("page_id").isNotNull(), struct("page_id", "url")))
    originals = by_digest.agg(
        when(count("*") > 1, first_page).alias("original")
    ).dropna()
    return SkewAwareLookup(materialize(originals), ["digest"]).join(pages, "left")


def _format_page_records(
    page: dict, record_id: uuid.UUID, date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    """Serialise a page as a revisit record, or as a response followed by any continuation records."""
    common_fields = {"WARC-Date": date, "WARC-Target-URI": page["url"]}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        **common_fields,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    original = page["original"]
    if original and original["page_id"] != page["page_id"]:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": _REVISIT_PROFILE}
        yield format_record(
            fields | {"WARC-Refers-To-Target-URI": original["url"]}, _HTTP_HEADER
        )
        return
    block = _HTTP_HEADER + encode_chunked(page["payload"], layout.chunk_bytes)
    size = layout.segment_bytes
    yield format_record(
        fields | {"WARC-Segment-Number": 1 if len(block) > size else None}, block[:size]
    )
    for segment_number, start in enumerate(range(size, len(block), size), 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid5(record_id, str(segment_number)).urn}>",
            **common_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + size >= len(block) else None
            ),
        }
        yield format_record(continuation_fields, block[start : start + size])
