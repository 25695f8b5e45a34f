"""Attachment ingest: idempotent appends and the binary file reader."""

from __future__ import annotations

import datetime as dt
import json
import os

from reglink.operators.ingest import ingest_attachments
from reglink.sources.files import read_attachment_files, read_manifest
from reglink.sources.schemas import SCHEMAS


def test_ingest_skips_stored_pairs_and_is_idempotent(spark):
    ts = dt.datetime(2024, 5, 1, 10, 0)
    # Made-up report attachments; pair (m1, 1) arrives twice with different content.
    incoming = spark.createDataFrame(
        [("m1", 1, "a.txt", ts, b"one"), ("m1", 1, "a.txt", ts, b"uno"), ("m1", 2, "b.txt", ts, b""),
         ("m2", 1, "Übersicht.txt", ts, b"\x00\xff")],
        SCHEMAS["attachment"],
    )
    stored = spark.createDataFrame([("m2", 1, "old.txt", ts, b"old")], SCHEMAS["attachment"])
    once = ingest_attachments(incoming, stored)
    rows = {(r.mail_uid, r.attachment_id): r for r in once.collect()}
    assert set(rows) == {("m1", 1), ("m1", 2), ("m2", 1)}
    assert rows[("m2", 1)].payload == bytearray(b"old")
    assert rows[("m1", 2)].payload == bytearray(b"")
    assert rows[("m1", 1)].payload in (bytearray(b"one"), bytearray(b"uno"))
    twice = ingest_attachments(incoming, once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_read_attachment_files(spark, scratch_dir):
    files = os.path.join(scratch_dir, "files")
    os.makedirs(files)
    # Made-up files and manifest of a mail drop.
    with open(os.path.join(files, "r1.bin"), "wb") as fh:
        fh.write(b"report one")
    with open(os.path.join(files, "r2.bin"), "wb") as fh:
        fh.write(b"")
    manifest = os.path.join(scratch_dir, "manifest.json")
    with open(manifest, "w") as fh:
        for uid, n, name, f in [("m1", 1, "rapport 1.xlsx", "r1.bin"), ("m1", 2, "leer.txt", "r2.bin"),
                                ("m9", 1, "missing.txt", "r9.bin")]:
            fh.write(json.dumps({"mail_uid": uid, "attachment_id": n, "filename": name,
                                 "mail_timestamp": "2024-05-01T10:00:00", "file": f}) + "\n")
    got = read_attachment_files(spark, files, read_manifest(spark, manifest))
    rows = sorted((r.mail_uid, r.attachment_id, r.filename, bytes(r.payload)) for r in got.collect())
    assert rows == [("m1", 1, "rapport 1.xlsx", b"report one"), ("m1", 2, "leer.txt", b"")]
