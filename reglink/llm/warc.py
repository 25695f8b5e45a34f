"""Web archives in WARC format: a writer with revisit records and a salvaging reader.

Records are built by DataFrame expressions and written by Spark's text sink, so archives can
lie in any store that Spark writes to. A page whose payload is stored under a smaller page id
becomes a revisit record, which names the stored record and keeps size and digest.

The reader checks every record. When one fails, it searches for the next version line or gzip
member, whichever comes first, goes on from there and reports the bytes it left out as a gap.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reglink.llm.columns import stored

#: Payloads under this size are always stored in full.
LEAST_REVISIT = 100
END = "\r\n\r\n"
#: Most records and, by the largest payload, bytes in a file. A file is read by one task as a whole.
PER_FILE, FILE_BYTES = 1000, 1 << 29
#: Most bytes of a record beside its payload and address.
HEAD_BYTES = 1 << 10
PAGE_URN = "urn:x-page:"

RECORD = (
    "offset bigint, size bigint, gap string, record_type string, page_id bigint, url string, "
    "payload_bytes bigint, payload_digest string, refers_to bigint, payload binary"
)
COLUMNS = [c.split()[0] for c in RECORD.split(", ")]


def write_archives(pages: DataFrame, path: str, crawled: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) to a new folder.

    Null payloads are empty. Of equal payloads of at least ``LEAST_REVISIT`` bytes, the one with
    the smallest page id is stored in full, as are rows that repeat its id.
    """
    body = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    found = pages.select("page_id", "url", body.alias("body")).withColumn("digest", F.sha2("body", 256))
    # Kept as a table, so that the planner knows its size and need not shuffle the pages for a few.
    repeated = stored(
        found.where(F.octet_length("body") >= LEAST_REVISIT)
        .groupBy(F.struct("digest").alias("d")).agg(F.min("page_id").alias("first_page"), F.count("*").alias("n"))
        .where("n > 1").select("d.digest", "first_page"),
        "repeated-payloads",
    )
    joined = found.join(repeated, "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first_page"), F.lit(False))
    size = F.octet_length("body").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(END))
    block = F.concat(http.cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("body")))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))
    urn = lambda column: F.concat(F.lit(f"<{PAGE_URN}"), F.col(column).cast("string"), F.lit(">"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        line("WARC-Record-ID", urn("page_id")),
        F.lit(f"\r\nWARC-Date: {crawled}"),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            line("WARC-Refers-To", urn("first_page")),
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(END),
    )
    largest = found.agg(F.max(F.octet_length("body") + F.coalesce(F.octet_length("url") * 3, F.lit(0)))).first()[0] or 0
    per_file = max(1, min(PER_FILE, FILE_BYTES // (largest + HEAD_BYTES)))
    # The sink ends every value with the two line ends that close a record.
    joined.select(F.concat(head.cast("binary"), block).cast("string").alias("value")).write.option("lineSep", END).option(
        "maxRecordsPerFile", per_file
    ).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives in a folder, compressed or not.

    A gap is a row with ``gap`` set to the reason; ``offset`` and ``size`` say which bytes of
    ``path`` were left out. In compressed archives they count compressed bytes. A revisit has
    no payload but the size and digest of the one it refers to. Digests are checked if their kind
    is known. ``payload_digest`` is SHA-256 in hex for every stored payload whose record has a
    digest; a revisit has the one it was given, with its kind unless that is SHA-256.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                rows = list(salvage(content.as_py()))
                columns = list(zip(*rows, strict=True)) or [()] * len(COLUMNS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(rows), pa.string()), *[pa.array(c, t) for c, t in zip(columns, TYPES, strict=True)]],
                    names=["path", *COLUMNS],
                )

    return files.mapInArrow(read, f"path string, {RECORD}")


TYPES = [{"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]] for c in RECORD.split(", ")]
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"
#: Compressed bytes that are read at a time, so that a member costs what it holds.
FED = 1 << 14
#: Digests that are checked; a record with another kind is taken as it is.
_KNOWN = {"sha1", "sha256", "sha512", "md5"}
#: Where reading can go on after damage.
_START = re.compile(_VERSION.pattern + b"|" + re.escape(_MEMBER))


def _gap(begin: int, end: int, why: str) -> tuple:
    return (begin, end - begin, why, *[None] * (len(COLUMNS) - 3))


def salvage(data: bytes) -> Iterator[tuple]:
    """Rows of ``COLUMNS`` for an archive's records, and for the gaps between those that pass."""
    at = 0
    while at < len(data):
        row = _member(data, at) if data.startswith(_MEMBER, at) else _record(data, at)
        if isinstance(row, str):
            after = _START.search(data, at + 1)
            end = after.start() if after else len(data)
            yield _gap(at, end, row)
            at = end
        elif isinstance(row, tuple):
            yield row
            at += row[1]
        else:
            yield from row
            at += row[0][1]


def _member(data: bytes, at: int) -> list[tuple] | str:
    """Rows of the gzip member that starts at ``at``, or why there are none."""
    member, parts, end = zlib.decompressobj(31), [], at
    view = memoryview(data)
    try:
        while not member.eof and end < len(data):
            parts.append(member.decompress(view[end : end + FED]))
            end += len(view[end : end + FED])
    except zlib.error:
        return "damaged gzip member"
    if not member.eof:
        return "damaged gzip member"
    text = b"".join(parts)
    # A compressed payload inside a damaged plain record is a member too, but holds no record.
    if not _VERSION.search(text):
        return "gzip member without a record"
    size = end - at - len(member.unused_data)
    return [(at, size, *row[2:]) for row in _records(text)]


def _records(data: bytes) -> Iterator[tuple]:
    at = 0
    while at < len(data):
        row = _record(data, at)
        if isinstance(row, tuple):
            yield row
            at += row[1]
            continue
        after = _VERSION.search(data, at + 1)
        end = after.start() if after else len(data)
        yield _gap(at, end, row)
        at = end


def _record(data: bytes, at: int) -> tuple | str:
    """The record that starts at ``at``, or why there is none."""
    close = data.find(b"\r\n\r\n", at) if _VERSION.match(data, at) else -1
    if close < 0:
        return "no version line"
    fields = {}
    for line in data[at:close].split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        fields[name.strip().lower()] = value.strip().decode("utf-8", "replace")
    length = fields.get(b"content-length", "")
    if not length.isdecimal():
        return "no content length"
    begin, end = close + 4, close + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        return "block of another length"
    kind, told = fields.get(b"warc-type"), fields.get(b"warc-payload-digest")
    block = data[begin:end]
    if _differs(fields.get(b"warc-block-digest"), block):
        return "block of another digest"
    payload, size, chunked = block, len(block), False
    if fields.get(b"content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
        if kind == "revisit" and length:
            size = int(length[1])
        # Some writers take the digest after joining the chunks.
        chunked = re.search(rb"(?im)^transfer-encoding:.*chunked", head) is not None
    digest = told and told.removeprefix("sha256:")
    if kind == "revisit":
        payload = None
    elif not chunked and _differs(told, payload):
        return "payload of another digest"
    elif told:
        digest = hashlib.sha256(payload).hexdigest()
    return (
        at, end + 4 - at, None, kind, _page(fields.get(b"warc-record-id")), fields.get(b"warc-target-uri"),
        size, digest, _page(fields.get(b"warc-refers-to")), payload,
    )


def _differs(told: str | None, data: bytes) -> bool:
    """Whether a digest such as ``sha1:<base 32>`` or ``sha256:<hex>`` is of a known kind and not that of ``data``."""
    kind, _, value = (told or "").partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in _KNOWN:
        return False
    found = hashlib.new(kind, data)
    try:
        given = bytes.fromhex(value) if len(value) == 2 * found.digest_size else base64.b32decode(value.upper() + "=" * (-len(value) % 8))
    except (ValueError, binascii.Error):
        return True
    return given != found.digest()


def _page(urn: str | None) -> int | None:
    found = re.fullmatch(rf"<{PAGE_URN}(-?\d+)>", urn or "")
    return int(found[1]) if found else None
