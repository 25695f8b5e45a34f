"""Coverage, lookup, contract and quality reports on small made-up tables with expected rows written out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from reglink.operators import contracts, coverage, lookups, matching, quality
from reglink.plans import jobs
from reglink.sources.schemas import SCHEMAS


def contact(street, number, zip_, city):
    return json.dumps({"street": street, "streetNumber": number, "zip": zip_, "city": city})


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def street(spark):
    return spark.createDataFrame([(1, "Seeweg", "Seew."), (2, "Bergweg", None)], SCHEMAS["street"])


@pytest.fixture(scope="module")
def entrance(spark):
    return spark.createDataFrame(
        [
            (10, 100, 1, "5", 8000, "Tal", True),
            (11, 100, 1, "5", 8000, "Tal", False),
            (12, 100, 2, "7", 8000, "Tal", True),
        ],
        SCHEMAS["entrance"],
    )


@pytest.fixture(scope="module")
def subscription(spark):
    # Made-up contacts, one for each way in which a link can be missing.
    return spark.createDataFrame(
        [
            (1, "RUNNING", contact("Seeweg", "5", "8000", "Tal"), None),
            (2, "RUNNING", contact("Seeweg", "5", "8000", "Tal"), None),
            (3, "RUNNING", contact("Bergweg", "7", "8000", "Tal"), None),
            (4, "ENDED", None, None),
            (5, "RUNNING", None, None),
            (6, "RUNNING", '{"street":"Seeweg"} "more"', None),
            (7, "RUNNING", '{"street":"Seeweg","zip":"8000"}', None),
            (8, "RUNNING", contact("Talweg", "5", "8000", "Tal"), None),
            (9, "RUNNING", contact("Seeweg", "5", "8000", "Oberdorf"), None),
        ],
        SCHEMAS["subscription"],
    )


@pytest.fixture(scope="module")
def link(spark):
    # Subscription 3 failed; entrance 999 and subscriptions 20 to 22 are not in their tables.
    return spark.createDataFrame(
        [(1, 10, None), (2, 10, None), (3, None, None), (20, 999, None), (21, 11, None), (22, 999, None)],
        SCHEMAS["link"],
    )


def test_unmatched_by_reason(spark, subscription, link, entrance, street):
    building = spark.createDataFrame([(100, "existing")], SCHEMAS["building"])
    register = matching.register_keys(entrance, building, street)
    assert rows(matching.unmatched_by_reason(subscription, link, register)) == [
        (3, "matchable", 1),
        (5, "no_contact", 0),
        (6, "malformed_contact", 0),
        (7, "missing_field", 0),
        (8, "no_candidate", 0),
        (9, "city_mismatch", 2),
    ]


def test_matches_with_entrance(link, entrance):
    got = coverage.matches_with_entrance(link, entrance).select("subscription_id", "egaid", "entrance_egaid", "house_number")
    assert rows(got) == [
        (1, 10, 10, "5"), (2, 10, 10, "5"), (20, 999, None, None), (21, 11, 11, "5"), (22, 999, None, None),
        (3, None, None, None),
    ]


def test_match_state_summary(subscription, link):
    assert rows(coverage.match_state_summary(subscription, link)) == [
        ("ENDED", "pending", 1), ("RUNNING", "failed", 1), ("RUNNING", "matched", 2), ("RUNNING", "pending", 5),
    ]


def test_postal_code_match_rates(subscription, link):
    assert rows(coverage.postal_code_match_rates(subscription, link)) == [("8000", 6, 2, 2 / 6), (None, 3, 0, 0.0)]


def test_standardised_addresses(subscription, link, entrance, street):
    address = ("Seeweg", "5", "8000", "Tal", "Seeweg", "5", 8000, "Tal")
    assert rows(coverage.standardised_addresses(subscription, link, entrance, street)) == [
        (1, 10, *address), (2, 10, *address),
    ]


def test_entrances_with_many_links(link, entrance):
    assert rows(coverage.entrances_with_many_links(link, entrance)) == [
        (10, 2, True, 8000, "Tal"), (999, 2, False, None, None),
    ]


def test_matches_to_unofficial(link, entrance):
    assert rows(coverage.matches_to_unofficial(link, entrance)) == [(21, 11, 1)]


def test_lookups(link, entrance, street):
    exact = lookups.lookup_exact(entrance, street, "Seeweg", "5", 8000)
    assert [r[0] for r in rows(exact)] == [10, 11]
    assert rows(lookups.lookup_exact(entrance, street, "seeweg", "5", 8000)) == []
    typed = lookups.lookup_normalised(entrance, street, "SEEW", " 5 ", "800012")
    assert [r[0] for r in rows(typed)] == [10]
    assert [r[0] for r in rows(lookups.matches_for_entrance(link, 10))] == [1, 2]


def test_expiring_contracts_per_provider(spark):
    fields = lambda day, charge: json.dumps({"circuit_contract_expiry": day, "circ_org_mrc": charge})
    circuit = spark.createDataFrame(
        [
            (1, "A", "active", 1, 1, None, fields("2025-04-01", 10.5)),
            (2, "B", "active", 1, 1, None, fields("2025-04-30", None)),
            (3, "C", "active", 1, 1, None, fields("2025-05-01", 2)),
            (4, "D", "active", 7, 1, None, fields("2025-04-01", 3)),  # provider that is not listed
            (5, "E", "active", 1, 1, None, fields("2030-01-01", 99)),
        ],
        SCHEMAS["circuit"],
    )
    provider = spark.createDataFrame([(1, "Linie")], SCHEMAS["provider"])
    day = dt.date(2025, 3, 22)
    assert rows(contracts.expiring_by_provider_month(circuit, provider, day)) == [
        (1, "Linie", dt.date(2025, 4, 1), 2), (1, "Linie", dt.date(2025, 5, 1), 1), (7, None, dt.date(2025, 4, 1), 1),
    ]
    assert rows(contracts.expiring_contract_charges(circuit, provider, day)) == [
        (1, "Linie", 3, 2, Decimal("12.50")), (7, None, 1, 1, Decimal("3.00")),
    ]


def test_contact_quarantine(subscription):
    clean, malformed = quality.split_contacts(subscription)
    assert [r.id for r in malformed.collect()] == [6]
    assert sorted(r.id for r in clean.collect()) == [1, 2, 3, 4, 5, 7, 8, 9]


def test_users_are_added_for_new_contact_names(spark, scratch_dir):
    name = lambda first, last: json.dumps({"firstName": first, "lastName": last})
    contacts = [name("Ann", "Alt"), name("Bo", "Neu"), name("Bo", "Neu"), name("Cy", None), None]
    spark.createDataFrame(
        [(i, "RUNNING", c, None) for i, c in enumerate(contacts)], SCHEMAS["subscription"]
    ).write.parquet(f"{scratch_dir}/subscription.parquet")
    spark.createDataFrame([(4, "Ann Alt", True, None)], SCHEMAS["app_user"]).write.parquet(f"{scratch_dir}/app_user.parquet")
    got = jobs.append_user_ids(spark, scratch_dir).select("id", "name", "is_superuser")
    assert rows(got) == [(4, "Ann Alt", True), (5, "Bo Neu", False)]
