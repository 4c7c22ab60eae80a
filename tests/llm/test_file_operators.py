"""Reading of archives and token files, cut into ranges of many sizes."""

from __future__ import annotations

import gzip

import numpy as np
import pytest

from panelforge.llm.byte_ranges import files_in
from panelforge.llm.token_counts import count_tokens
from panelforge.llm.warc import read_warc, sha1_base32


def _record(number: int, kind: str, payload: bytes, more: str = "") -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{number}>\r\n{more}Content-Length: {len(block)}\r\n\r\n".encode()
    return gzip.compress(head + block + b"\r\n\r\n", 1)


@pytest.mark.parametrize("range_bytes", [700, 5000, 1 << 20])
def test_every_record_is_read_once(spark, tmp_path, range_bytes):
    # Payloads hold gzip members themselves, so the magic number also occurs inside records.
    rng = np.random.default_rng(4)
    payloads = [b"", b"\x1f\x8b\x08" * 50, *[gzip.compress(rng.bytes(int(n))) for n in rng.integers(1, 9000, 30)]]
    records = [_record(i, "response", p) for i, p in enumerate(payloads)]
    records.append(_record(99, "revisit", payloads[1], f"WARC-Refers-To: <urn:page:1>\r\nWARC-Payload-Digest: sha1:{sha1_base32(payloads[1])}\r\n"))
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records[:10]) + b"junk" + b"".join(records[10:]))
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    got = {r["record_id"]: r for r in read_warc(files_in(spark, str(tmp_path)), range_bytes).collect()}
    assert len(got) == len(records)
    for i, p in enumerate(payloads):
        r = got[f"<urn:page:{i}>"]
        assert (r["payload"], r["payload_bytes"], r["payload_digest"]) == (p, len(p), sha1_base32(p))
    revisit = got["<urn:page:99>"]
    assert (revisit["record_type"], revisit["refers_to"], revisit["payload"]) == ("revisit", "<urn:page:1>", None)
    assert (revisit["payload_bytes"], revisit["payload_digest"]) == (150, sha1_base32(payloads[1]))


@pytest.mark.parametrize("block_bytes", [2, 6, 100, 1 << 20])
def test_token_counts_across_blocks(spark, tmp_path, block_bytes):
    lengths = [0, 5, 0, 0, 120, 1, 33]
    tokens = np.concatenate([np.append(np.arange(n) % 7, 9) for n in lengths] + [np.array([1, 2])]).astype("<u2")
    (tmp_path / "t.bin").write_bytes(tokens.tobytes())
    (tmp_path / "none.bin").write_bytes(b"")
    got = sorted((r["ordinal"], r["n_tokens"], r["first_token"]) for r in count_tokens(files_in(spark, str(tmp_path)), 9, block_bytes=block_bytes).collect())
    starts = np.cumsum([0, *[n + 1 for n in lengths]])[:-1]
    assert got == [(i, n, int(s)) for i, (n, s) in enumerate(zip(lengths, starts))]
