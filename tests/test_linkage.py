"""Match probabilities against counting and fitting over every single pair, on made-up rows."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest

from reglink.operators import linkage, matching
from reglink.sources.schemas import SCHEMAS

REGISTER = (
    "egaid long, street_name string, street_abbreviation string, location string, house_number string, "
    "postal_code string, is_official boolean"
)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def pattern(sub, entrance):
    _, street, town, house, _ = sub
    _, name, short, location, number, _, _ = entrance
    distance = min((edits(street, s) for s in (name, short) if s is not None), default=9) if street is not None else 9
    return (
        "same" if distance == 0 else "near" if distance <= 2 else "other",
        "same" if house is not None and house == number else "other",
        "same" if town is not None and location is not None and location in town else "other",
    )


def fitted(counts, rounds):
    """Expectation maximisation written out for one list of pairs."""
    total = sum(counts.values())
    share = lambda i, v, weigh: sum(weigh(p) * n for p, n in counts.items() if p[i] == v)
    levels = (("same", "near", "other"), ("same", "other"), ("same", "other"))
    u = [{v: share(i, v, lambda p: 1) / total for v in vs} for i, vs in enumerate(levels)]
    m = [{"same": 0.9, "near": 0.05, "other": 0.05}, {"same": 0.9, "other": 0.1}, {"same": 0.9, "other": 0.1}]
    p = 0.001

    def weight(x):
        a, b = p, 1 - p
        for i in range(3):
            a, b = a * m[i][x[i]], b * u[i][x[i]]
        return a / (a + b) if a else 0

    for _ in range(rounds):
        w = {x: weight(x) for x in counts}
        whole = sum(w[x] * n for x, n in counts.items())
        m = [{v: share(i, v, w.get) / whole for v in vs} for i, vs in enumerate(levels)]
        p = whole / total
    return weight


@pytest.mark.parametrize("seed", [1, 2])
def test_probabilities_equal_those_of_listed_pairs(spark, seed):
    rng = random.Random(seed)
    streets = ["bahnhofstrasse", "bahnhofstrase", "bahnhofstr", "seeweg", "seweg", "", "a", "abc", None]
    pick = lambda *options: rng.choice(options)
    subs = [(i, rng.choice(streets), pick("talbrugg", "talbruggzh", "oberdorf", None), pick("1", "2", "3", None), pick("8400", "8400", "9000", None)) for i in range(80)]
    register = [
        (i, rng.choice(streets), rng.choice(streets), pick("talbrugg", "oberdorf", "", None), pick("1", "2", "3", None), pick("8400", "8400", "9000", None), True)
        for i in range(90)
    ]
    keys = spark.createDataFrame(subs, "id long, street_name string, locality string, house_number string, postal_code string")
    known = spark.createDataFrame(register, REGISTER)
    pairs = {(s[0], e[0]): pattern(s, e) for s in subs for e in register if s[4] is not None and s[4] == e[5]}
    levels = linkage.street_levels(keys, known)
    counts = linkage.pattern_counts(keys, known, levels)
    assert {p: n for p, n in counts.items() if n} == Counter(pairs.values())
    weight = fitted(counts, 50)
    got = {(r.subscription_id, r.egaid): r.probability for r in linkage.link_probabilities(keys, known, levels, linkage.estimate(counts, 50)).collect()}
    assert got.keys() == {k for k, p in pairs.items() if p[0] != "other" and p[1] == "same"}
    for pair, found in got.items():
        want = weight(pairs[pair])
        assert found == pytest.approx(want if want >= 1e-6 else 0, abs=1e-12)


def test_true_matches_stand_out(spark):
    """Addresses typed as in a sparse register are far more common than by chance, so they score high."""
    rng = random.Random(8)
    streets = ["".join(rng.choices("abcdefghijklm", k=9)) for _ in range(100)]
    places = rng.sample([(s, str(n)) for s in streets for n in range(100)], 1000)
    register = [(i, street, None, "talbrugg", house, "8400", True) for i, (street, house) in enumerate(places)]
    typed = [
        (i, "RUNNING", json.dumps({"street": places[i][0], "streetNumber": places[i][1], "zip": "8400", "city": "Talbrugg"}), None)
        for i in range(0, 1000, 7)
    ]
    keys = matching.subscription_keys(spark.createDataFrame(typed, SCHEMAS["subscription"]))
    known = spark.createDataFrame(register, REGISTER)
    levels = linkage.street_levels(keys, known)
    model = linkage.estimate(linkage.pattern_counts(keys, known, levels))
    found = {(r.subscription_id, r.egaid): r.probability for r in linkage.link_probabilities(keys, known, levels, model).collect()}
    assert all(found[i, i] > 0.8 for i in range(0, 1000, 7))


def test_no_pairs(spark):
    keys = matching.subscription_keys(spark.createDataFrame([], SCHEMAS["subscription"]))
    known = spark.createDataFrame([], REGISTER)
    levels = linkage.street_levels(keys, known)
    counts = linkage.pattern_counts(keys, known, levels)
    assert not any(counts.values())
    assert linkage.link_probabilities(keys, known, levels, linkage.estimate(counts)).count() == 0


def test_keys_are_never_broadcast(spark):
    """Small files may hold many rows, so neither parts of keys nor street levels go to every task."""
    keys = spark.createDataFrame([(1, "seeweg", "talbrugg", "1", "8400")], "id long, street_name string, locality string, house_number string, postal_code string")
    known = spark.createDataFrame([(1, "seeweg", None, "talbrugg", "1", "8400", True)], REGISTER)
    levels = linkage.street_levels(keys, known)
    model = linkage.estimate(linkage.pattern_counts(keys, known, levels))
    for frame in (levels, linkage.link_probabilities(keys, known, levels, model)):
        assert "Broadcast" not in frame._jdf.queryExecution().executedPlan().toString()
