"""Splittable reader of gzip-compressed WARC archives.

An archive holds one gzip member per record. Each task gets a byte range,
scans it for the gzip magic number, and accepts a place as the start of a
record only if it decodes to a WARC header, since the magic number also occurs
inside compressed data. A task owns the records that start in its range and
reads past the range's end to finish the last one, so every record is read
exactly once, whatever the range size.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from panelforge.llm.byte_ranges import cut_into_ranges, open_file
from panelforge.llm.common import ship

RANGE_BYTES = 8 << 20
READ_BYTES = 256 << 10
MAGIC = b"\x1f\x8b\x08"
RECORDS_PER_BATCH = 200

RECORD_SCHEMA = pa.schema([
    ("path", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
    ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("payload", pa.binary())])
RECORD_DDL = ("path string, offset long, record_type string, record_id string, target_uri string, refers_to string, "
              "payload_bytes long, payload_digest string, payload binary")


def sha1_base32(payload: bytes) -> str:
    """A payload's digest as WARC headers write it, without the algorithm's name."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(file, size: int, start: int) -> tuple[bytes, int] | None:
    """The decoded gzip member at ``start`` and the offset after it; None if there is no WARC record."""
    decoder, parts, at = zlib.decompressobj(wbits=31), [], start
    got = b""
    while at < size and not decoder.eof:
        block = file.read_at(min(READ_BYTES if parts else 4096, size - at), at)
        at += len(block)
        try:
            parts.append(decoder.decompress(block))
        except zlib.error:
            return None
        if len(got) < 5:
            got = b"".join(parts)[:5]
            if not b"WARC/".startswith(got[:5]) or (len(got) < 5 and decoder.eof):
                return None
    return (b"".join(parts), at - len(decoder.unused_data)) if decoder.eof else None


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(data: bytes) -> dict:
    """The fields of one record. A revisit's payload is null, and its size and digest are those its headers state."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _headers(head)
    block = rest[:int(warc.get("content-length", 0))]
    http: dict[str, str] = {}
    if block.startswith(b"HTTP/"):
        lines, _, block = block.partition(b"\r\n\r\n")
        http = _headers(lines)
    record = {"record_type": warc.get("warc-type"), "record_id": warc.get("warc-record-id"),
              "target_uri": warc.get("warc-target-uri"), "refers_to": warc.get("warc-refers-to")}
    if record["record_type"] == "revisit":
        stated = warc.get("warc-payload-digest", "").rpartition(":")[2] or None
        length = int(http["content-length"]) if "content-length" in http else None
        return record | {"payload_bytes": length, "payload_digest": stated, "payload": None}
    return record | {"payload_bytes": len(block), "payload_digest": sha1_base32(block), "payload": block}


def records_in_range(file, size: int, start: int, end: int) -> Iterator[tuple[int, dict]]:
    """Offset and fields of every record that starts in [start, end)."""
    at = start
    while at < end:
        found = _member(file, size, at) if file.read_at(min(3, size - at), at) == MAGIC else None
        if found:
            yield at, parse_record(found[0])
            at = found[1]
            continue
        at += 1
        while at < end:  # the magic number may begin in this range and end in the next
            place = file.read_at(min(READ_BYTES, end - at) + 2, at).find(MAGIC)
            if place >= 0:
                at += place
                break
            at += min(READ_BYTES, end - at)


def read_warc(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives listed in ``files`` (``path``, ``length``).

    Bytes that belong to no record are passed over. An empty list of files
    gives no rows; a record cut off by the end of its file is left out.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows = []
                with open_file(row["path"]) as file:
                    for offset, record in records_in_range(file, file.size(), row["start"], row["end"]):
                        rows.append({"path": row["path"], "offset": offset} | record)
                        if len(rows) >= RECORDS_PER_BATCH:
                            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    return cut_into_ranges(files, range_bytes).mapInArrow(read, RECORD_DDL)


ship(__name__)
