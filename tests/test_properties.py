"""Properties checked against plain-Python definitions on generated input."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reglink.functions.keys import like_contains_pattern, text_key
from reglink.operators import matching
from reglink.sources.schemas import SCHEMAS

ALPHABET = " \t\n\x0b\f\r.-_%\\abXYäÖé "


def python_text_key(s):
    return None if s is None else re.sub(r"[ \t\n\x0b\f\r.-]", "", s.lower())


def python_like(text, pattern):
    """SQL LIKE with backslash as escape: ``%`` any run, ``_`` one character."""
    if text is None or pattern is None:
        return None
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.fullmatch("".join(out), text, flags=re.S) is not None


texts = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12))


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=50, max_size=200))
def test_text_key_matches_definition(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r.i: r.k for r in df.select("i", text_key("s").alias("k")).collect()}
    assert got == {i: python_text_key(v) for i, v in enumerate(values)}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(texts, st.one_of(st.none(), st.text(alphabet="ab_%\\", max_size=5))), min_size=50, max_size=200))
def test_contains_pattern_matches_brute_force(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, town string, loc string")
    got = {r.i: r.m for r in df.select("i", F.like(F.col("town"), like_contains_pattern("loc")).alias("m")).collect()}
    want = {i: (None if a is None or b is None else python_like(a, "%" + b + "%")) for i, (a, b) in enumerate(pairs)}
    assert got == want


def test_strict_match_on_a_hot_address_matches_brute_force(spark):
    # Made-up register and contacts; a third of the subscriptions type one address.
    rng = random.Random(7)
    streets = [(i, f"Weg {i}", f"W{i}" if i % 3 else None) for i in range(1, 6)]
    towns = ["Tal", "Tal ZH", "Berg", "_al", "", None]
    entrances = []
    for e in range(100, 160):
        entrances.append((e, e % 4, rng.randint(1, 5), rng.choice(["1", "2", "2A", None]),
                          rng.choice([8400, 8401, None]), rng.choice(towns), rng.random() < 0.8))
    entrances += [(98, 0, 2, "2", 8400, "Tal", True), (99, 3, 2, "2", 8400, "Berg", False)]
    buildings = [(0, "existing"), (1, "demolished"), (2, None), (3, "projected"), (3, "unusable")]
    subs = []
    for s in range(1, 301):
        if s % 3 == 0:
            street, number, zip_, city = "Weg 2", "2", "8400", "Tal"
        else:
            n = rng.randint(1, 5)
            street = rng.choice([f"Weg {n}", f"W{n}", f"weg-{n}", None])
            number, zip_ = rng.choice(["1", "2", "2a", " 2A ", None]), rng.choice(["8400", "840012", "8401", 8400, None])
            city = rng.choice(["Tal", "Talbrugg", "Berg", "xal", None])
        contact = json.dumps({"street": street, "streetNumber": number, "zip": zip_, "city": city})
        subs.append((s, "RUNNING", contact if s % 17 else None, dt.datetime(2024, 1, 1)))
    street_df = spark.createDataFrame(streets, SCHEMAS["street"])
    building_df = spark.createDataFrame(buildings, SCHEMAS["building"])
    entrance_df = spark.createDataFrame(entrances, SCHEMAS["entrance"])
    sub_df = spark.createDataFrame(subs, SCHEMAS["subscription"])
    register = matching.register_keys(entrance_df, building_df, street_df)
    got = {r.subscription_id: r.egaid for r in matching.match_strict(sub_df, register).collect()}

    usable = {b for b, status in buildings if status is not None and status not in matching.EXCLUDED_STATUSES}
    names = {i: (python_text_key(n), python_text_key(a)) for i, n, a in streets}
    want = {}
    for sid, _, contact, _ in subs:
        c = json.loads(contact) if contact else {}
        text = lambda v: None if v is None else str(v)
        street_key, town_key = python_text_key(text(c.get("street"))), python_text_key(text(c.get("city")))
        house = None if c.get("streetNumber") is None else text(c["streetNumber"]).lower().strip(" ")
        zip_key = None if c.get("zip") is None else text(c["zip"])[:4]
        best = None
        for egaid, egid, esid, hn, pc, loc, _ in entrances:
            if egid not in usable or hn is None or pc is None or None in (street_key, house, zip_key):
                continue
            if zip_key != str(pc) or house != hn.lower().strip(" ") or street_key not in names[esid]:
                continue
            if loc is None or town_key is None or not python_like(town_key, "%" + python_text_key(loc) + "%"):
                continue
            best = egaid if best is None else min(best, egaid)
        want[sid] = best
    assert got == want
    assert sum(1 for v in want.values() if v is not None) >= 100
