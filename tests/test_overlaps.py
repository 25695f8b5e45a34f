"""Overlapping contracts and persons against comparing every pair, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from reglink.operators import overlaps, persons
from reglink.sources.schemas import SCHEMAS

FIRST = dt.date(2020, 1, 1)


def test_overlaps_equal_comparing_every_pair(spark):
    rng = random.Random(5)
    day = lambda n: FIRST + dt.timedelta(days=n)
    terms, circuits = {}, []
    for i in range(400):
        start, length = rng.choice([0, 1, 100, rng.randint(0, 3000)]), rng.choice([-1, 0, 0, 30, 365, rng.randint(0, 900)])
        provider, site = rng.choice([1, 1, 2]), rng.choice([1, 2, 3, None])
        terms[i] = (provider, "ab"[site - 1] if site in (1, 2) else None, start, start + length)
        fields = {"circ_org_effective_rfs": str(day(start)), "circuit_contract_expiry": str(day(start + length))}
        circuits.append((i, f"C{i % 50}", "active", provider, 1, site, json.dumps(fields)))
    circuits += [(900, "C", "active", 1, 1, 1, None), (901, "C", "active", 1, 1, 1, "{}")]
    sites = spark.createDataFrame([(1, "A", "a", None, None, None), (2, "Z", "b", None, None, None), (3, "A", None, None, None, None)], SCHEMAS["termination"])
    want = []
    for i, (provider, site, start, end) in terms.items():
        near = [
            (-(min(end, e) - max(start, s) + 1), j)
            for j, (p, at, s, e) in terms.items()
            if j != i and site and (p, at) == (provider, site) and start <= end and s <= e and start <= e and s <= end
        ]
        if near:
            want.append((i, provider, site, len(near), min(near)[1], -min(near)[0]))
    got = overlaps.overlapping_contracts(spark.createDataFrame(circuits, SCHEMAS["circuit"]), sites)
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == want


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_persons_equal_chains_of_close_names(spark):
    rng = random.Random(9)
    firsts, lasts = ["anna", "ana", "hanna", "an", "jo", "max"], ["meier", "maier", "mayer", "may", "keller", "kelr", "x"]
    people = [(i, rng.choice([1, 1, 2]), rng.choice(firsts), rng.choice(lasts)) for i in range(60)]
    typed = lambda first, last: (rng.choice([first, first.upper()]), f" {last}")
    rows = [(i, egaid, first, last, typed(first, last)) for i, egaid, first, last in people]
    contacts = spark.createDataFrame(
        rows, "subscription_id long, egaid long, first_name string, last_name string, spelling struct<f:string,l:string>"
    )
    person = {i: i for i, *_ in rows}
    for _ in rows:
        for i, at, first, last, _ in rows:
            for j, there, other, name, _ in rows:
                if at == there and edits(first, other) <= 1 and edits(last, name) <= 2:
                    person[i] = person[j] = min(person[i], person[j])
    want = []
    for i in person:
        own = [r for r in rows if person[r[0]] == person[i]]
        if len(own) > 1:
            want.append((i, person[i], len(own), len({r[4] for r in own})))
    assert sorted(map(tuple, persons.similar_contacts(contacts).collect())) == want


def test_contacts_need_an_address_and_a_name(spark):
    register = spark.createDataFrame(
        [(7, "seeweg", None, "talbrugg", "1", "8400", True)],
        "egaid long, street_name string, street_abbreviation string, location string, house_number string, postal_code string, is_official boolean",
    )
    home = {"street": "Seeweg", "streetNumber": "1", "zip": "8400", "city": "Talbrugg"}
    said = [
        home | {"firstName": "Anna-Lena", "lastName": "Meier"}, home | {"firstName": "annalena", "lastName": "MEIER"},
        home | {"firstName": " ", "lastName": "Meier"}, home | {"lastName": "Meier"},
        home | {"firstName": "Anna", "lastName": "Meier", "city": "Oberdorf"},
    ]
    subscription = spark.createDataFrame([(i, None, json.dumps(c), None) for i, c in enumerate(said)], SCHEMAS["subscription"])
    found = persons.similar_contacts(persons.named_contacts(subscription, register))
    assert sorted(map(tuple, found.collect())) == [(0, 0, 2, 2), (1, 0, 2, 2)]
    assert persons.similar_contacts(persons.named_contacts(subscription.limit(0), register)).count() == 0
