"""Writes web pages as WARC archives, where equal payloads are stored once.

Of the pages with equal payloads, the one with the largest id becomes a response
record; the others become revisit records that refer to it and have headers only.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.byte_ranges import open_file
from panelforge.llm.common import ship, stored
from panelforge.llm.warc import sha1_base32
from panelforge.sources.stored import folder_for_run


def record(page_id: int, url: str | None, html: bytes, response: int) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit with headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http + html if response == page_id else http
    more = "" if response == page_id else f"WARC-Refers-To: <urn:page:{response}>\r\n"
    head = (f"WARC/1.1\r\nWARC-Type: {'response' if response == page_id else 'revisit'}\r\n"
            f"WARC-Record-ID: <urn:page:{page_id}>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
            f"WARC-Target-URI: {' '.join((url or '').split())}\r\n{more}WARC-Payload-Digest: sha1:{sha1_base32(html)}\r\n"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n").encode()
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def with_response(pages: DataFrame) -> DataFrame:
    """``page_id, url, html`` (as bytes) and in ``response`` the id of the page that holds the same payload. A null html is empty."""
    pages = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("html"))
    same = F.sha2("html", 256)
    # Only payloads that occur several times are joined, so the pages stay where they are while these are few.
    repeated = stored(pages.groupBy(same.alias("same")).agg(F.max("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    return (pages.withColumn("same", same).join(repeated, "same", "left")
            .select("page_id", "url", "html", F.coalesce("first", "page_id").alias("response")))


def write_warc(pages: DataFrame) -> DataFrame:
    """Writes an archive per task and lists the finished ones as ``path, length``.

    A task that is repeated writes a new file, and only finished files are
    listed, so a lost executor leaves no record twice.
    """
    folder = folder_for_run(pages.sparkSession, create=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, length = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        with open_file(name, write=True) as file:
            for batch in batches:
                for row in batch.to_pylist():
                    length += file.write(record(**row))
        yield pa.record_batch([pa.array([name]), pa.array([length], pa.int64())], names=["path", "length"])

    return stored(with_response(pages).mapInArrow(write, "path string, length long"))


ship(__name__)
