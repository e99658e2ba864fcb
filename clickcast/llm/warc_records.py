"""Parse and serialise WARC (ISO 28500) records, and recover them from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 31
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE.pattern)
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
READ_BYTES = 1 << 14
MAX_HEADER_BYTES = 1 << 22
MAX_RECORD_BYTES = 1 << 28


@dataclass(frozen=True)
class Record:
    """A validated record. If it is compressed, its offsets are those of its gzip member."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class Gap:
    """A byte range with no valid record, and the first validation error in it."""

    start: int
    end: int
    reason: str


class CorruptRecordError(Exception):
    """Raised when the bytes at an offset are not a valid record or gzip member."""


def format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def decode_digest(header_value: str) -> bytes | None:
    """Decode a Base32 or hex digest header. Return None if it is in neither encoding."""
    value = header_value.partition(":")[2].upper()
    try:
        is_hex = len(value) in (40, 64)
        return (
            bytes.fromhex(value)
            if is_hex
            else base64.b32decode(value + "=" * (-len(value) % 8))
        )
    except ValueError:
        return None


def gzip_member(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialise a record as a standalone gzip member, adding length and block digest headers."""
    digest = format_sha1_digest(hashlib.sha1(block).digest())
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    head = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = b"".join([head.encode(), BLANK_LINE, block, BLANK_LINE])
    return zlib.compress(record, compression_level, GZIP_WINDOW)


def parse_headers(head: bytes) -> dict[str, str]:
    """Parse WARC or HTTP headers into a dict with lower-cased keys, skipping the first line."""
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}


def _read_record(file: pa.NativeFile, start: int, max_bytes: int) -> Record:
    head = file.read_at(READ_BYTES, start)
    if not VERSION_LINE.match(head):
        raise CorruptRecordError("no version line")
    if BLANK_LINE not in head:
        head = file.read_at(MAX_HEADER_BYTES, start)
    head, terminator, _ = head.partition(BLANK_LINE)
    # A second version line means the header was truncated and runs into the next record.
    if (
        not terminator
        or VERSION_LINE.search(head, 1)
        and head.count(b"\r\nWARC-Type:") > 1
    ):
        raise CorruptRecordError("truncated header")
    headers = parse_headers(head)
    if not all(name in headers for name in REQUIRED_HEADERS):
        raise CorruptRecordError("missing header")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise CorruptRecordError("bad length")

    length = int(headers["content-length"])
    block_start = start + len(head) + len(BLANK_LINE)
    end = block_start + length + len(BLANK_LINE)
    if end > file.size():
        raise CorruptRecordError("truncated record")
    if file.read_at(len(BLANK_LINE), end - len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("bad length")
    if length > max_bytes:
        raise CorruptRecordError("too large")
    block = file.read_at(length, block_start)
    expected = headers.get("warc-block-digest", "")
    algo = expected.partition(":")[0].lower()
    if algo in ("sha1", "sha256") and hashlib.new(
        algo, block
    ).digest() != decode_digest(expected):
        raise CorruptRecordError("block digest mismatch")
    return Record(start, end, headers, block)


def _inflate(file: pa.NativeFile, start: int, max_bytes: int) -> tuple[bytes, int]:
    """Decompress a gzip member, verifying its checksum, and return its content and end offset."""
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    content = bytearray()
    position = start
    while not decompressor.eof:
        chunk = file.read_at(READ_BYTES, position)
        if not chunk:
            raise CorruptRecordError("truncated member")
        position += len(chunk)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptRecordError("corrupt member") from error
        if len(content) > max_bytes:
            raise CorruptRecordError("too large")
    return bytes(content), position - len(decompressor.unused_data)


def _read_at(
    file: pa.NativeFile, start: int, max_bytes: int, inflate: bool
) -> list[Record | Gap]:
    if not inflate or file.read_at(len(GZIP_MAGIC), start) != GZIP_MAGIC:
        return [_read_record(file, start, max_bytes)]
    content, end = _inflate(file, start, max_bytes)
    entries = list(recover_records(pa.BufferReader(content), max_bytes, inflate=False))
    if not any(isinstance(entry, Record) for entry in entries):
        raise CorruptRecordError(entries[0].reason if entries else "empty member")
    return [replace(entry, start=start, end=end) for entry in entries]


def _next_candidate(file: pa.NativeFile, position: int) -> int:
    """Return the offset of the next gzip header or version line, or the file size if none."""
    while position < file.size():
        # Overlap reads so that a marker spanning a chunk boundary is not missed.
        if match := RECORD_START.search(file.read_at(READ_BYTES + 16, position)):
            return position + match.start()
        position += READ_BYTES
    return file.size()


def recover_records(
    file: pa.NativeFile, max_bytes: int = MAX_RECORD_BYTES, inflate: bool = True
) -> Iterator[Record | Gap]:
    """Yield records and gaps that together cover every byte of a plain, gzipped or mixed file.

    After a validation error, scanning resumes at the next byte. The gap ends at the first gzip
    member or version line that passes all checks.
    """
    position, gap, size = 0, None, file.size()
    while position < size:
        try:
            entries = _read_at(file, position, max_bytes, inflate)
        except CorruptRecordError as error:
            gap = gap or Gap(position, size, str(error))
            position = _next_candidate(file, position + 1)
            continue
        if gap:
            yield replace(gap, end=position)
        yield from entries
        position, gap = entries[-1].end, None
    if gap:
        yield gap
