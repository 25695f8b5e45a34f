"""Hand-made address cases for the matchers and the coverage and duplicate reports.

The streets, towns and contacts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from reglink.operators import coverage, maintenance, matching
from reglink.sources.schemas import SCHEMAS

RUN_TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _contact(street, number, zip_, city):
    return json.dumps(
        {"firstName": "F", "lastName": "L", "street": street, "streetNumber": number, "zip": zip_, "city": city},
        ensure_ascii=False,
    )


@pytest.fixture(scope="module")
def register_tables(spark):
    street = spark.createDataFrame(
        [(10, "Obere Waldstrasse", "Obere Waldstr."), (11, "Seeweg", "Seeweg"), (12, "Rue de l'Église", None)],
        SCHEMAS["street"],
    )
    building = spark.createDataFrame(
        [(1, "existing"), (2, "demolished"), (3, None), (4, "demolished"), (4, "existing")],
        SCHEMAS["building"],
    )
    entrance = spark.createDataFrame(
        [
            (100, 1, 10, "5", 8000, "Zürich", False),
            (101, 1, 10, "5", 8000, "Zürich", True),
            (102, 1, 11, "5", 8000, "Zürich", True),
            (103, 2, 11, "7", 8000, "Zürich", True),
            (104, 3, 11, "9", 8000, "Zürich", True),
            (105, 4, 12, "2A", 1200, "Genève", True),
            (106, 1, 11, None, 8000, "Zürich", True),
            (107, 1, 11, None, 8000, "Zürich", True),
        ],
        SCHEMAS["entrance"],
    )
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    subs = [
        (1, "RUNNING", _contact("OBERE WALD-STRASSE", "5", "8000", "Zürich"), ts),
        (2, "RUNNING", _contact("Obere Waldstr.", "5", "800012", "Zürich ZH"), ts),
        (3, "RUNNING", _contact("Seeweg", "5", "8000", "Bern"), ts),
        (4, "RUNNING", _contact("Seeweg", "7", "8000", "Zürich"), ts),
        (5, "ENDED", _contact("Seeweg", "9", "8000", "Zürich"), ts),
        (6, "RUNNING", _contact("rue de l'église", "2a", "1200", "Genève"), ts),
        (7, "RUNNING", _contact("rue de l'église", "2 a", "1200", "Genève"), ts),
        (8, "RUNNING", _contact("Seeweg", "5", "CH-8000", "Zürich"), ts),
        (9, "RUNNING", None, ts),
    ]
    subscription = spark.createDataFrame(subs, SCHEMAS["subscription"])
    empty_link = spark.createDataFrame([], SCHEMAS["link"])
    register = matching.register_keys(entrance, building, street)
    return dict(street=street, building=building, entrance=entrance, subscription=subscription,
                link=empty_link, register=register)


def _pairs(df):
    return sorted(tuple(r) for r in df.collect())


def test_usable_buildings(register_tables):
    assert sorted(r.egid for r in matching.usable_buildings(register_tables["building"]).collect()) == [1, 4]


def test_register_does_not_repeat_entrances(register_tables):
    ids = [r.egaid for r in register_tables["register"].collect()]
    assert sorted(ids) == [100, 101, 102, 105, 106, 107]


def test_match_strict(register_tables):
    t = register_tables
    got = dict(_pairs(matching.match_strict(t["subscription"], t["register"])))
    assert got == {1: 100, 2: 100, 3: None, 4: None, 5: None, 6: 105, 7: None, 8: None, 9: None}


def test_match_relaxed(register_tables):
    t = register_tables
    got = _pairs(matching.match_relaxed(t["subscription"], t["link"], t["register"]))
    assert got == [(1, 100), (1, 101), (2, 100), (2, 101), (3, 102), (6, 105)]


def test_single_claim_and_pending_without_official(register_tables):
    t = register_tables
    single = sorted(r.egaid for r in matching.single_claim_entrances(t["subscription"], t["link"], t["register"]).collect())
    assert single == [102, 105]
    without = sorted(r.subscription_id for r in matching.pending_without_official(
        t["subscription"], t["link"], t["register"]).collect())
    assert without == [4, 5, 7, 8, 9]


def test_ambiguous_and_disagreements(register_tables):
    t = register_tables
    amb = _pairs(matching.ambiguous_subscriptions(t["subscription"], t["link"], t["register"]))
    assert amb == [(1, 2, 100, 101), (2, 2, 100, 101)]
    dis = _pairs(matching.strict_relaxed_disagreements(t["subscription"], t["register"]))
    assert dis == [(3, "Bern", 1, 102)]


def test_append_refuses_ambiguous_by_default(register_tables):
    t = register_tables
    pairs = matching.match_relaxed(t["subscription"], t["link"], t["register"])
    with pytest.raises(maintenance.AmbiguousMatchError):
        maintenance.append_matches(t["link"], pairs, RUN_TS)
    got = maintenance.append_matches(t["link"], pairs, RUN_TS, on_ambiguous="min")
    assert sorted((r.subscription_id, r.egaid) for r in got.collect()) == [(1, 100), (2, 100), (3, 102), (6, 105)]


def test_coverage_after_strict_upsert(register_tables):
    t = register_tables
    link = maintenance.upsert_matches(t["link"], matching.match_strict(t["subscription"], t["register"]), RUN_TS)
    failed = sorted(r.subscription_id for r in coverage.failed_running(t["subscription"], link).collect())
    unresolved = sorted(r.subscription_id for r in coverage.unresolved_running(t["subscription"], link).collect())
    assert failed == unresolved == [3, 4, 7, 8, 9]
    attempted = sorted(r.subscription_id for r in coverage.attempted_running(t["subscription"], link).collect())
    assert attempted == [1, 2, 3, 4, 6, 7, 8, 9]
    assert matching.pending_subscriptions(t["subscription"], link).count() == 0
    assert matching.match_relaxed(t["subscription"], link, t["register"]).count() == 0


def test_pending_with_contact(register_tables):
    t = register_tables
    got = sorted(r.subscription_id for r in coverage.pending_with_contact(t["subscription"], t["link"]).collect())
    assert got == [1, 2, 3, 4, 5, 6, 7, 8]


def test_like_wildcards_and_backslashes(spark):
    # Made-up register localities with LIKE wildcards and backslashes.
    street = spark.createDataFrame([(1, "Weg", None)], SCHEMAS["street"])
    building = spark.createDataFrame([(1, "existing")], SCHEMAS["building"])
    rows = [
        (10, 1, 1, "1", 1000, "a_c", True),
        (11, 1, 1, "2", 1000, "", True),
        (12, 1, 1, "3", 1000, None, True),
        (13, 1, 1, "4", 1000, "a\\xc", True),
        (14, 1, 1, "5", 1000, "a\\%c", True),
    ]
    entrance = spark.createDataFrame(rows, SCHEMAS["entrance"])
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    subs = spark.createDataFrame(
        [
            (1, "RUNNING", _contact("Weg", "1", "1000", "abc"), ts),
            (2, "RUNNING", _contact("Weg", "2", "1000", "anything"), ts),
            (3, "RUNNING", _contact("Weg", "3", "1000", "anything"), ts),
            (4, "RUNNING", _contact("Weg", "4", "1000", "axc"), ts),
            (5, "RUNNING", _contact("Weg", "5", "1000", "abc"), ts),
            (6, "RUNNING", _contact("Weg", "5", "1000", "a%c"), ts),
            (7, "RUNNING", _contact("Weg", "2", "1000", None), ts),
        ],
        SCHEMAS["subscription"],
    )
    register = matching.register_keys(entrance, building, street)
    got = dict(_pairs(matching.match_strict(subs, register)))
    assert got == {1: 10, 2: 11, 3: None, 4: 13, 5: None, 6: 14, 7: None}


def test_street_key_variants_do_not_double(spark):
    street = spark.createDataFrame([(1, "See-Weg", "seeweg")], SCHEMAS["street"])
    building = spark.createDataFrame([(1, "existing")], SCHEMAS["building"])
    entrance = spark.createDataFrame([(10, 1, 1, "1", 1000, "Ort", True)], SCHEMAS["entrance"])
    subs = spark.createDataFrame(
        [(1, "RUNNING", _contact("Seeweg", "1", "1000", "Ort"), dt.datetime(2024, 1, 1))],
        SCHEMAS["subscription"],
    )
    link = spark.createDataFrame([], SCHEMAS["link"])
    register = matching.register_keys(entrance, building, street)
    assert _pairs(matching.match_relaxed(subs, link, register)) == [(1, 10)]


def test_subscription_keys_ignore_ascii_case(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = [
        (1, "RUNNING", _contact(" Obere-Wald str. ", " 12 A ", "CH-8400", "Talbrugg ZH"), ts),
        (2, "RUNNING", _contact(" OBERE-WALD STR. ", " 12 a ", "CH-8400", "TALBRUGG zh"), ts),
    ]
    got = [tuple(r)[1:] for r in matching.subscription_keys(spark.createDataFrame(rows, SCHEMAS["subscription"])).collect()]
    assert got == [("oberewaldstr", "talbruggzh", "12 a", "CH-8")] * 2


def test_subscription_keys_of_odd_contacts(spark):
    # Made-up contacts: escaped letters, numbers, tabs, no-break spaces and broken JSON.
    ts = dt.datetime(2024, 1, 1)
    rows = [
        (1, None, '{"street":"R\\u00f6mer\\tweg","streetNumber":12,"zip":8400,"city":"Tal"}', ts),
        (2, None, '{"street":"Am\u00a0See","streetNumber":"1","zip":"8400","city":"Tal"}', ts),
        (3, None, '{"street":"Weg","zip":"84', ts),
        (4, None, '{"street":"Weg"}}', ts),
        (5, None, None, ts),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["subscription"])
    got = {r.id: tuple(r)[1:] for r in matching.subscription_keys(df).collect()}
    assert got[1] == ("römerweg", "tal", "12", "8400")
    assert got[2] == ("am\u00a0see", "tal", "1", "8400")
    assert got[3] == got[4] == got[5] == (None, None, None, None)


def test_street_key_collisions_and_locality_hazards(spark):
    # Made-up register: two streets share the key "seeweg" at postal code 1000.
    street = spark.createDataFrame(
        [(1, "See-Weg", None), (2, "Seeweg", "S.weg"), (3, "Bergstrasse", "Seeweg")], SCHEMAS["street"]
    )
    building = spark.createDataFrame([(1, "existing")], SCHEMAS["building"])
    entrance = spark.createDataFrame(
        [
            (10, 1, 1, "1", 1000, "Ort", True),
            (11, 1, 2, "2", 1000, "O_t", True),
            (12, 1, 3, "3", 2000, "", True),
            (13, 1, 2, "4", 1000, "a\\b", True),
            (14, 1, 3, None, 1000, "Ort", True),
        ],
        SCHEMAS["entrance"],
    )
    reg = matching.register_keys(entrance, building, street, carry=("esid", "locality"))
    got = sorted(tuple(r) for r in matching.street_key_collisions(reg).collect())
    assert got == [("1000", "seeweg", 2, 3, 1, 2)]
    hazards = {r.egaid: (r.matches_any_town, r.has_wildcard, r.has_backslash)
               for r in matching.locality_pattern_hazards(reg).collect()}
    assert hazards == {11: (False, True, False), 12: (True, False, False), 13: (False, False, True)}


def test_house_number_near_misses(spark):
    # Made-up register: one street with entrances "12a", "7 B" and "3".
    street = spark.createDataFrame([(1, "Seeweg", "S.weg")], SCHEMAS["street"])
    building = spark.createDataFrame([(1, "existing")], SCHEMAS["building"])
    entrance = spark.createDataFrame(
        [
            (10, 1, 1, "12a", 1000, "Ort", True),
            (11, 1, 1, "7 B", 1000, "Ort", False),
            (12, 1, 1, "3", 1000, "Ort", True),
            (13, 1, 1, "12A ", 1000, "Ort", True),
        ],
        SCHEMAS["entrance"],
    )
    subscription = spark.createDataFrame(
        [
            (1, "RUNNING", _contact("Seeweg", "12 a", "1000", "Ort"), None),
            (2, "RUNNING", _contact("S. Weg", "7B", "1000", "Ort"), None),
            (3, "RUNNING", _contact("Seeweg", "3", "1000", "Ort"), None),
            (4, "RUNNING", _contact("Seeweg", "12\ta", "1000", "Ort"), None),
            (5, "RUNNING", _contact("Seeweg", "12 a", "1000", "Ort"), None),
            (6, "RUNNING", _contact("Seeweg", None, "1000", "Ort"), None),
            (7, "RUNNING", _contact("Seeweg", "12 a", "2000", "Ort"), None),
            (8, "RUNNING", None, None),
        ],
        "id bigint, state string, contact string, updated_at timestamp",
    )
    link = spark.createDataFrame([(5, None, None)], SCHEMAS["link"])
    register = matching.register_keys(entrance, building, street, carry=("house_number",))
    got = sorted(tuple(r) for r in matching.house_number_near_misses(subscription, link, register).collect())
    assert got == [
        (1, 10, "12 a", "12a"),
        (1, 13, "12 a", "12A "),
        (2, 11, "7B", "7 B"),
        (4, 10, "12\ta", "12a"),
        (4, 13, "12\ta", "12A "),
    ]
