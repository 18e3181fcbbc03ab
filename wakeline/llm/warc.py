"""Read records from web archives in the WARC format (ISO 28500)."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WARC_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "target_uri": "warc-target-uri",
    "warc_date": "warc-date",
    "profile": "warc-profile",
    "truncated": "warc-truncated",
}
_HTTP_SCHEMA_DDL = (
    "status int, headers array<struct<name: string, value: string>>, payload binary"
)
_HTTP_ARROW_TYPES = {
    "status": pa.int32(),
    "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
    "payload": pa.binary(),
}

_BATCH_BYTES = 1 << 22
_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})[^\n]*")
_BLANK_LINE = re.compile(rb"\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")


def parse_archives(files: DataFrame) -> DataFrame:
    """Parse the plain or gzipped WARC files in the `content` column, as loaded by Spark's `binaryFile` source.

    Each record has `record_id`, `warc_type`, `target_uri`, `warc_date`, `profile` and `truncated` (the truncation
    reason), each null if absent. HTTP response records also have `status`, `headers` and `payload`.
    Bytes between records are skipped, incomplete records are marked as truncated, and corrupt gzip data causes
    the rest of that file to be skipped. Null or empty content yields no records.
    """
    schema = pa.schema(
        dict.fromkeys(_WARC_HEADER_FIELDS, pa.string()) | _HTTP_ARROW_TYPES
    )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for content in (
            content for batch in batches for content in batch["content"].drop_null()
        ):
            for record in _iter_records(content.as_py()):
                rows.append(record)
                buffered_bytes += len(record["payload"]) + 1000
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    records = files.select("content").mapInArrow(
        parse_partition,
        ", ".join(
            [*(f"{name} string" for name in _WARC_HEADER_FIELDS), _HTTP_SCHEMA_DDL]
        ),
    )
    return records.withColumn("warc_date", F.try_to_timestamp("warc_date"))


def _iter_records(content: bytes) -> Iterator[dict]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        return


def _read_record(stream: BinaryIO) -> dict:
    header_lines = []
    while (line := stream.readline()).strip():
        header_lines.append(line)
    fields = {
        name.lower(): value for name, value in _parse_headers(b"".join(header_lines))
    }
    length = fields.get("content-length", "")
    length = int(length) if re.fullmatch(r"[0-9]{1,10}", length) else 0
    block = stream.read(length)
    record = {
        column: fields.get(name) for column, name in _WARC_HEADER_FIELDS.items()
    } | {"payload": block}
    if len(block) < length:
        record["truncated"] = "unspecified"
    if status_match := _STATUS_LINE.match(block):
        headers, *payload = _BLANK_LINE.split(block[status_match.end() :], maxsplit=1)
        record |= {
            "status": int(status_match[1]),
            "headers": _parse_headers(headers),
            "payload": b"".join(payload),
        }
    return record


def _parse_headers(raw_headers: bytes) -> list[tuple[str, str]]:
    lines = (
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(
            " ", raw_headers.decode(errors="replace")
        ).split("\n")
    )
    return [(name.strip(), value.strip()) for name, colon, value in lines if colon]
