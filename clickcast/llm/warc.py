"""Write web pages to WARC archives and read archives that may be corrupt."""

from __future__ import annotations

import itertools
import logging
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha1, when
from pyspark.sql.pandas.types import from_arrow_schema

from clickcast.llm.frames import with_group_totals
from clickcast.llm.task_files import open_file, publish
from clickcast.llm.warc_records import (
    BLANK_LINE,
    MAX_RECORD_BYTES,
    Gap,
    Record,
    decode_digest,
    gzip_member,
    format_sha1_digest,
    parse_headers,
    recover_records,
)
from clickcast.sources.files import FileSystemClient

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
BATCH_BYTES = 4 << 20
ENTRIES_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "stated_bytes": pa.int64(),
        "stated_digest": pa.binary(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _page_record(page: dict, date: str, compression_level: int) -> bytes:
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": format_sha1_digest(bytes.fromhex(page["digest"])),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    if is_revisit:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["refers_to"], page["digest"])
        headers["Refers-To-Page-ID"] = page["refers_to"]
    head = HTTP_HEAD % len(page["payload"]) + BLANK_LINE
    return gzip_member(
        headers, head if is_revisit else head + page["payload"], compression_level
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compression_level: int = 6,
) -> DataFrame:
    """Write one WARC record per page (page_id, url, html), with one archive per partition.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is stored as a response record and the others as revisit records that refer to it. Each
    record is a separate gzip member. The folder must be new or empty. Returns the manifest
    (archive, n_records, n_bytes), which is saved in `_manifest` and marks the folder as complete.

    Each row produces one record, so rows that tie for the largest id are all responses. A null id
    ranks lowest, null html is written as empty and a null url as `about:blank`. Whitespace and
    non-ASCII characters in urls are percent-encoded. An empty table produces no archives, and extra
    columns are ignored.
    """
    fs_client = FileSystemClient(pages.sparkSession)
    if fs_client.names(folder):
        raise FileExistsError(folder)
    folder = fs_client.qualified(folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(k, 256) for batch in batches for k in range(0, len(batch), 256)
        )
        rows = (page for chunk in chunks for page in chunk.to_pylist())
        if (first := next(rows, None)) is None:
            return
        archive = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        n_records = n_bytes = 0
        with publish(archive) as stream:
            for page in itertools.chain([first], rows):
                n_records += 1
                n_bytes += stream.write(_page_record(page, date, compression_level))
        entry = {"archive": archive, "n_records": n_records, "n_bytes": n_bytes}
        yield pa.RecordBatch.from_pylist([entry])

    payload = coalesce("html", lit("")).cast("binary")
    url = col("url").cast("binary")
    df = pages.select(
        "page_id", url, payload.alias("payload"), sha1(payload).alias("digest")
    )
    df = with_group_totals(df, "digest", "page_id", F.max("page_id").alias("last"))
    has_max_id = col("page_id").eqNullSafe(col("last"))
    is_revisit = ~has_max_id & (length("payload") >= min_revisit_bytes)
    df = df.withColumn("refers_to", when(is_revisit, col("last")))
    manifest = df.mapInArrow(
        write_partition, "archive string, n_records long, n_bytes long"
    )
    manifest.write.parquet(f"{folder}/_manifest")
    return pages.sparkSession.read.schema(manifest.schema).parquet(
        f"{folder}/_manifest/part-*"
    )


def _parse_int64(text: str | None) -> int | None:
    try:
        number = int(text)
    except (TypeError, ValueError):
        return None
    return number if -(2**63) <= number < 2**63 else None


def _record_fields(record: Record) -> dict:
    headers = record.headers
    payload = record.block
    http_headers = {}
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(BLANK_LINE)
        http_headers = parse_headers(head)
    return {
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int64(headers.get("page-id")),
        "refers_to": _parse_int64(headers.get("refers-to-page-id")),
        "stated_bytes": _parse_int64(http_headers.get("content-length")),
        "stated_digest": decode_digest(headers.get("warc-payload-digest", "")) or None,
        "headers": headers,
        "payload": payload,
    }


def _entries(archive: str, max_record_bytes: int) -> Iterator[dict]:
    with open_file(archive) as file:
        for entry in recover_records(file, max_record_bytes):
            location = {"archive": archive, "start": entry.start, "end": entry.end}
            if isinstance(entry, Gap):
                logging.getLogger("clickcast.warc").warning(
                    "quarantined in %s: %s", archive, entry
                )
                yield location | {"damage": entry.reason}
            else:
                yield location | _record_fields(entry)


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read archives from a file, folder or glob pattern, recovering every intact record.

    Returns the columns of ENTRIES_SCHEMA. A row with a null `damage` is a valid record. Any other
    row is a quarantined gap: the byte range [start, end) of the archive and the check that failed.
    Validation covers the gzip checksum, version line, required headers, length and block digest.
    A revisit record has an empty payload and declares the size and digest of the original.

    Each task streams its files, holding one gzip member in memory at a time. A member or record
    larger than `max_record_bytes` is reported as a gap. An empty file or folder produces no rows.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        rows, n_bytes = [], 0
        for entry in (
            entry for path in paths for entry in _entries(path, max_record_bytes)
        ):
            rows.append(entry)
            n_bytes += 1000 + len(entry.get("payload", b""))
            if n_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, ENTRIES_SCHEMA)
                rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, ENTRIES_SCHEMA)

    paths_df = spark.read.format("binaryFile").load(path).select("path")
    return paths_df.mapInArrow(read_partition, from_arrow_schema(ENTRIES_SCHEMA))


def recover_archives(spark: SparkSession, path: str, output: str) -> None:
    """Convert archives in one pass to a new Parquet dataset partitioned by `kind` (record, gap)."""
    kind = when(col("damage").isNull(), "record").otherwise("gap")
    read_archives(spark, path).withColumn("kind", kind).write.partitionBy(
        "kind"
    ).parquet(output)
