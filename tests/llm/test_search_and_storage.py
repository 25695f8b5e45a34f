"""Fingerprints, repeats, tokens, vectors and archives against brute force and round trips."""

from __future__ import annotations

import gzip
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reglink.llm import byte_bpe, repeats, simhash, top_k, warc
from reglink.llm.suffix_array import suffix_array
from reglink.operators.components import connected_components

DOCS = "doc_id long, text string"


def test_suffix_array_equals_sorting():
    rng = random.Random(1)
    for _ in range(500):
        text = [rng.randint(1, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 30))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])
    assert suffix_array([]) == []


def removed_by_hand(texts, length=200):
    seen: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] = seen.get(t[i : i + length], 0) + 1
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append(bytes(np.frombuffer(t, np.uint8)[~gone]))
    return out


@pytest.mark.parametrize("crowd", [20_000, 2])
def test_repeats_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choice("abcdefghij klmné") for _ in range(n))
    shared = [noise(260) for _ in range(5)]
    texts = [noise(rng.randint(0, 300)) + rng.choice(shared)[rng.randint(0, 70) :] + noise(rng.randint(0, 200)) for _ in range(50)]
    texts += ["a" * 500, "ab" * 300, "c" * 199, "d" * 200, shared[0] * 3, None, "", texts[0]]
    rows = list(enumerate(texts)) + [(0, texts[0]), (None, texts[1])]
    got = repeats.remove_repeats(spark.createDataFrame(rows, DOCS + "")).collect()
    want = removed_by_hand([(r.text or "").encode() for r in got])
    assert [bytes(r.kept) for r in got] == want
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in got)


def test_repeats_of_whole_characters_and_empty_tables(spark):
    text = "x" + "é" * 150
    docs = spark.createDataFrame([(1, text), (2, "yé" + text[3:])], DOCS)
    left = repeats.remove_repeats(docs, whole_characters=True).select(F.col("kept").cast("string")).collect()
    assert all("�" not in r[0] for r in left)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choice(words) for _ in range(200)) for _ in range(30)]
    for base in list(texts[:10]):
        changed = base.split()
        changed[rng.randrange(200)] = "other"
        texts.append(" ".join(changed))
    texts += [None, "", " \n", "A b", "a B", texts[0]]
    got = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    prints = {r.doc_id: r.simhash & (1 << 64) - 1 for r in got}
    assert prints == {i: simhash.fingerprint(t) for i, t in enumerate(texts)}
    lowest = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            lowest[i] = min(lowest[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in got} == lowest


def test_a_crowded_bit_block_is_split_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    values = [(1 << a) | (1 << b) for a in range(20) for b in range(a)]
    found = connected_components(simhash.links(spark.createDataFrame([(v,) for v in values], "simhash long")))
    assert {r.node for r in found.collect()} == set(values)
    assert found.select("component").distinct().count() == 1


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(101)}, 200: 200, 201: 200}


def test_tokens_merge_by_rank_and_decode(spark):
    ranks = {bytes([i]): i for i in range(256)}
    for token in ("th", "he", "the", " the", "in", "ing", "aa", "aaaa", "ab", "abab", "é"):
        ranks[token.encode()] = len(ranks)

    def merged(piece: bytes) -> list[int]:
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while True:
            best = min(((ranks.get(a + b, 1 << 30), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))), default=(1 << 30, 0))
            if best[0] == 1 << 30:
                return [ranks[p] for p in parts]
            parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]

    texts = ["the thing  in\n the  ", "a" * 301, "ab" * 200 + "é", None, "", " \n x\0y", "in the abababa"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    encoded = byte_bpe.encode_documents(docs, ranks)
    split = byte_bpe.ByteBPE(ranks).find_pieces
    for row in byte_bpe.decode_documents(encoded, ranks).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == [i for p in split(row.text or "") for i in merged(p.encode())]
        assert bytes(row.decoded) == (row.text or "").encode()


def test_top_k_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in rng.integers(-2, 3, 4) / 2]) for i in range(60)]
    odd = [(100, None), (101, [1.0, None, 0.0, 0.0]), (102, [float("nan")] * 4), (103, [1.0]), (None, [1.0] * 4), (150, [1e15] * 4)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    usable = {i: [int(np.floor(256 * x)) for x in v] for i, v in [*vectors, odd[-1]]}
    want = []
    small = {i: v for i, v in usable.items() if i != 150}
    got = top_k.top_k(df.where("vec_id <> 150 OR vec_id IS NULL"), F.col("vec_id") % 10 == 0, k=5)
    for q in [i for i in small if i % 10 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(small[q], v, strict=True)), i) for i, v in small.items() if i != q)
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert top_k.top_k(df.limit(0), F.lit(True)).count() == 0


def test_archives_round_trip_and_revisits(spark, scratch_dir):
    body = "<p>" + "same é " * 30
    pages = [(5, "http://a/ b", body), (3, "http://b", body), (9, None, body), (4, "u", "short"), (6, "u", "short"), (7, "u", None), (8, "u", "WARC/1.1\r\n\r\n\r\n" * 9)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/archives")
    got = {r.page_id: r for r in warc.read_archives(spark, f"{scratch_dir}/archives").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        3: ("response", None), 5: ("revisit", 3), 9: ("revisit", 3), **{i: ("response", None) for i in (4, 6, 7, 8)}
    }
    for i, _, html in pages:
        data = (html or "").encode()
        assert got[i].gap is None and got[i].payload_bytes == len(data)
        assert got[i].payload is None or bytes(got[i].payload) == data


def record(page: int, body: bytes) -> bytes:
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{warc.PAGE_URN}{page}>\r\nContent-Length: {len(body)}\r\n\r\n"
    return head.encode() + body + b"\r\n\r\n"


def test_damaged_archives_are_salvaged():
    # Archives with bytes damaged on purpose.
    one, two, three = record(1, b"aaa"), record(2, b"bbb"), record(3, b"ccc")
    broken = one + two.replace(b"Length: 3", b"Length: 9") + three
    rows = list(warc.salvage(broken))
    assert [(r[0], r[1], r[4]) for r in rows] == [(0, len(one), 1), (len(one), len(two), None), (len(one + two), len(three), 3)]
    members = [gzip.compress(x) for x in (one, two, three)]
    members[1] = members[1][:15] + b"\x00\xff\x00" + members[1][18:]
    rows = list(warc.salvage(b"".join(members)))
    assert [r[4] for r in rows if r[2] is None] == [1, 3]
    assert sum(r[1] for r in rows) == sum(map(len, members))
    assert list(warc.salvage(b"")) == []


def test_a_damaged_start_does_not_hide_later_records():
    # Archives with bytes damaged on purpose.
    plain = [record(i, b"page %d" % i) for i in range(4)]
    packed = [gzip.compress(x) for x in plain]
    for parts in ([b"\x00\x00" + packed[0][2:], *packed[1:]], [b"XX" + plain[0][2:], packed[1], plain[2], packed[3]]):
        rows = list(warc.salvage(b"".join(parts)))
        assert [r[4] for r in rows if r[2] is None] == [1, 2, 3]
        assert sum(r[1] for r in rows) == sum(map(len, parts))


def test_top_k_of_empty_vectors_and_several_groups(spark, monkeypatch):
    monkeypatch.setattr(top_k, "GROUP", 8)
    monkeypatch.setattr(top_k, "HANDFUL", 1)
    monkeypatch.setattr(top_k, "SHARD", 7)
    monkeypatch.setattr(top_k, "QUERIES", 3)
    rng = random.Random(3)
    rows = [(i, [rng.choice([0.0, 0.5, -0.25, 1.0]) for _ in range(rng.choice([0, 2, 3]))]) for i in range(60)] + [(60, None), (61, [1.0, None])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    want = []
    for i, a in rows[:60]:
        if i % 4 == 0:
            near = sorted((-sum(int(256 * x) * int(256 * y) for x, y in zip(a, b)), j) for j, b in rows[:60] if j != i and len(a) == len(b))
            want += [(i, n + 1, j, -s) for n, (s, j) in enumerate(near[:5])]
    assert sorted(map(tuple, top_k.top_k(vectors, F.col("vec_id") % 4 == 0).collect())) == want
    assert top_k.top_k(vectors.limit(0), F.col("vec_id") % 4 == 0).count() == 0
