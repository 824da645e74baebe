"""Serialise and parse individual WARC 1.1 records (ISO 28500) and chunked HTTP bodies (RFC 9112)."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")

# Maximum size of a single read, since a corrupt file may declare an arbitrary length.
_READ_BYTES = 2**20


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting fields that are None and percent-encoding control characters in the rest."""
    lines = ["WARC/1.1"]
    for name, value in {**fields, "Content-Length": len(block)}.items():
        if value is not None:
            lines.append(
                f"{name}: {_CONTROL_CHARACTER.sub(lambda match: quote(match[0]), str(value))}"
            )
    return b"%b\r\n\r\n%b\r\n\r\n" % ("\r\n".join(lines).encode(), block)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields, with lowercased names, and its block. Raises `ValueError` on malformed input."""
    while line := stream.readline(_READ_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("expected the start of a record")
        fields = _read_fields(stream)
        yield fields, _read_block(stream, int(fields.get("content-length", "")))


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Apply chunked transfer encoding to a payload."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its header and body."""
    header, *body = _HEADER_END.split(message, maxsplit=1)
    return header, b"".join(body)


def decode_body(header: bytes, body: bytes) -> bytes:
    """Strip chunk sizes, extensions and trailers from a body if its header declares chunked encoding.

    Raises `ValueError` if the chunk framing is malformed.
    """
    if not _CHUNKED.search(header):
        return body
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : end])
        position = end + 2
    raise ValueError(f"broken chunk at byte {position}")


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to the next empty line, unfolding lines that start with a space or tab."""
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t" and name is not None:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    if not line:
        raise ValueError("the header is cut off")
    return fields


def _read_block(stream: BinaryIO, length: int) -> bytes:
    parts, remaining = [], length
    while remaining > 0 and (part := stream.read(min(remaining, _READ_BYTES))):
        parts.append(part)
        remaining -= len(part)
    if remaining or stream.readline(_READ_BYTES).strip():
        raise ValueError(f"the block does not end after its {length} bytes")
    return b"".join(parts)
