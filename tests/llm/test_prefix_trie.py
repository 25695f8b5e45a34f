"""The prefix trie against one built turn by turn, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from reglink.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, DEPTH string"


def by_hand(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, said in convs.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    out = []
    for path, found in members.items():
        below = [p for p in members if p[: len(path)] == path]
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(map(str, sorted(c for c in found if len(convs[c]) == len(path))))
        out.append((
            min(found), len(path), min(members[path[:-1]]) if path else None, len(found),
            sum(len(p) == len(path) + 1 for p in below), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=lambda r: (r[1], r[0]))


def built(spark, rows, ids, parts):
    turns = spark.createDataFrame(rows, TURNS).repartition(parts)
    trie = prefix_trie.prefix_trie(turns, spark.createDataFrame([(i, "x") for i in ids], "conv_id long, role string"))
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in prefix_trie.digests_of_ends(trie.ends).collect()}
    none = hashlib.sha256(b"").hexdigest()
    return sorted(((*r, digests.get((r.conv_id, r.depth), none)) for r in trie.nodes.collect()), key=lambda r: (r[1], r[0]))


@pytest.mark.parametrize("widest", [prefix_trie.WIDEST, 4])
def test_trie_equals_brute_force(spark, monkeypatch, widest):
    monkeypatch.setattr(prefix_trie, "WIDEST", widest)
    rng = random.Random(3)
    convs = {i: [(rng.choice("ua"), rng.choice(["", "é", "hello", "x" * 9])) for _ in range(rng.randint(0, 5))] for i in range(-3, 60)}
    convs |= {i: convs[5] + [("u", "more")] * 3 for i in range(70, 90)}
    convs[100] = [("u", str(i % 7)) for i in range(300)]
    convs[101] = convs[100][:200]
    rows = [(c, t if t else None, r or None, x or None, "d") for c, said in convs.items() for t, (r, x) in enumerate(said)]
    assert built(spark, rows, convs, 5) == by_hand(convs)


def test_tables_without_turns(spark):
    assert built(spark, [], [], 1) == []
    assert built(spark, [], [4, 2, None], 1) == by_hand({4: [], 2: []})
    assert built(spark, [(None, 1, "u", "a", "")], [], 1) == []


def test_equal_rows_are_turns_of_their_own(spark):
    assert built(spark, [(1, 1, "u", "a", "")] * 3, [1], 2) == by_hand({1: [("u", "a")] * 3})
