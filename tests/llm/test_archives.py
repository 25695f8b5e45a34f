"""Archives as other tools write them, made up for the test, some deliberately damaged."""

from __future__ import annotations

import base64
import gzip
import hashlib
import time

import pytest

from reglink.llm import warc


def record(payload: bytes, digest: str | None = None, kind: str = "response", http: str = "", block_digest: str | None = None) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http}Content-Length: {len(payload)}\r\n\r\n".encode() + payload
    lines = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:0b1c>", "WARC-Target-URI: http://example.org/"]
    lines += [f"WARC-Payload-Digest: {digest}"] if digest else []
    lines += [f"WARC-Block-Digest: {block_digest}"] if block_digest else []
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def base32(kind: str, data: bytes) -> str:
    return f"{kind}:{base64.b32encode(hashlib.new(kind, data).digest()).decode()}"


def rows(data: bytes) -> list[dict]:
    return [dict(zip(warc.COLUMNS, r, strict=True)) for r in warc.salvage(data)]


@pytest.mark.parametrize("digest", [
    base32("sha1", b"page"), f"sha1:{hashlib.sha1(b'page').hexdigest()}", base32("sha256", b"page"), "blake3:abc", "md5:" + hashlib.md5(b"page").hexdigest(),
])
def test_records_with_other_digests_are_read(digest):
    (row,) = rows(record(b"page", digest))
    assert row["gap"] is None and row["payload"] == b"page"
    assert row["payload_digest"] == hashlib.sha256(b"page").hexdigest()


@pytest.mark.parametrize("digest", [base32("sha1", b"other"), "sha1:not base 32", "sha256:00"])
def test_wrong_digests_give_a_gap(digest):
    good = record(b"kept")
    bad = record(b"page", digest)
    assert [(r["gap"], r["size"]) for r in rows(good + bad + good)] == [(None, len(good)), ("payload of another digest", len(bad)), (None, len(good))]


def test_block_digests_and_chunked_payloads():
    block = b"HTTP/1.1 200 OK\r\nContent-Length: 4\r\n\r\npage"
    assert rows(record(b"page", block_digest=base32("sha1", block)))[0]["gap"] is None
    assert rows(record(b"page", block_digest=base32("sha1", b"page")))[0]["gap"] == "block of another digest"
    chunked = record(b"4\r\npage\r\n0\r\n\r\n", base32("sha1", b"page"), http="Transfer-Encoding: chunked\r\n")
    assert rows(chunked)[0]["gap"] is None


def test_revisits_keep_the_digest_they_were_given():
    (row,) = rows(record(b"", base32("sha1", b"page"), kind="revisit"))
    assert (row["payload"], row["payload_digest"]) == (None, base32("sha1", b"page"))


def test_time_of_compressed_archives_grows_with_their_size():
    member = gzip.compress(record(hashlib.sha512(b"x").digest() * 200), 1)
    noise = bytes(range(256)) * 40

    def taken(count: int) -> float:
        data = (member + noise) * count
        begun = time.process_time()
        found = rows(data)
        assert sum(r["gap"] is None for r in found) == count
        return time.process_time() - begun

    taken(10)
    assert taken(6000) < 12 * max(taken(1500), 0.02)


def test_large_payloads_get_files_of_their_own(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 50_000)
    pages = spark.createDataFrame([(i, f"http://example.org/{i}", f"{i}" * 15_000) for i in range(9)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{scratch_dir}/warc")
    found = warc.read_archives(spark, f"{scratch_dir}/warc").select("path", "page_id", "gap").collect()
    assert sorted(r.page_id for r in found) == list(range(9)) and len({r.path for r in found}) >= 3
    warc.write_archives(pages.limit(0), f"{scratch_dir}/none")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0
