"""Merging, history, misspelt streets and cost schedules on made-up rows with expected results."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from reglink.operators import contracts, history, merging, spelling
from reglink.plans import jobs
from reglink.sources.schemas import SCHEMAS

REGISTER = (
    "egaid long, street_name string, street_abbreviation string, location string, house_number string, "
    "postal_code string, is_official boolean, raw_name string"
)


def entrance(egaid, name, short=None, town="talbrugg", house="1", postal="8400", official=False):
    return (egaid, name, short, town, house, postal, official, name)


def contact(street, house="1", postal="8400", city="Talbrugg"):
    return json.dumps({"street": street, "streetNumber": house, "zip": postal, "city": city})


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def edits(a, b):
    """Edit distance by the plain table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_entrances_merge_along_chains(spark):
    register = spark.createDataFrame(
        [
            entrance(1, "a", "b"), entrance(2, "b", "c", official=True), entrance(3, "c", "d"), entrance(4, None, "d"),
            entrance(5, "a", town="oberdorf"), entrance(6, "a", house="2"), entrance(7, "a", town=None),
            entrance(8, "a", town=None), entrance(9, None), entrance(10, None),
            entrance(12, "z"), entrance(11, "z"), entrance(13, "z", house=None),
        ],
        REGISTER,
    )
    merges = merging.entrance_merge_map(register)
    assert rows(merges) == [(1, 2, 4), (11, 11, 2), (12, 11, 2), (2, 2, 4), (3, 2, 4), (4, 2, 4)]
    links = spark.createDataFrame(
        [(1, 4, day(0)), (2, 2, day(0)), (3, None, day(0)), (4, 99, day(0)), (5, 12, day(0))], SCHEMAS["link"]
    )
    moved = merging.move_links(links, merges, day(9))
    assert rows(moved) == [(1, 2, day(9)), (2, 2, day(0)), (3, None, day(0)), (4, 99, day(0)), (5, 11, day(9))]
    assert rows(merging.move_links(moved, merges, day(20))) == rows(moved)
    assert merging.entrance_merge_map(register.limit(0)).count() == 0


def test_link_history_periods(spark):
    register = spark.createDataFrame([entrance(1, "a"), entrance(2, "b")], REGISTER)
    subscription = spark.createDataFrame([(1, "RUNNING", contact("a"), day(3)), (3, None, None, day(0))], SCHEMAS["subscription"])
    hour = dt.timedelta(hours=1)
    changes = spark.createDataFrame(
        [
            (1, "RUNNING", contact("b"), day(3), day(9)),          # the stored row of that date counts
            (1, "RUNNING", contact("A"), day(1), day(1)),
            (1, "RUNNING", contact("b"), day(5), day(5)),
            (1, "RUNNING", contact("b"), day(5) + hour, day(6)),
            (1, "RUNNING", contact("a"), day(5) + 2 * hour, day(6)),
            (1, "RUNNING", contact("a"), day(5) + 2 * hour, day(6)),  # sent twice
            (2, "ENDED", None, day(1), day(1)), (2, "ENDED", contact("x"), day(2), day(2)),
            (2, "ENDED", contact("b"), day(4), day(4)), (2, "ENDED", contact("a"), day(4), day(5)),
        ],
        SCHEMAS["subscription_change"],
    )
    assert rows(history.link_history(subscription, changes, register)) == [
        (1, 1, day(1), day(5)), (1, 1, day(5) + 2 * hour, None), (1, 2, day(5), day(5) + 2 * hour),
        (2, 1, day(4), None), (2, None, day(1), day(4)), (3, None, day(0), None),
    ]


def test_last_period_is_the_match_after_all_changes(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    last = jobs.link_history(spark, folder).where("valid_to is null").select("subscription_id", "egaid")
    merged = jobs.subscription_apply_changes(spark, folder)
    t = jobs.Tables(spark, folder)
    assert rows(last) == rows(jobs.matching.match_strict(merged, jobs._register(t)))


def test_close_keys_share_a_part():
    """Any key within two edits is met by one of few readings; each reading costs a row for every key."""
    def edited(words):
        return {w[:i] + c + w[i + n:] for w in words for i in range(len(w) + 1) for n in (0, 1) for c in ("", "a", "b")}

    def meet(typed, known):
        cut = [len(known) * p // 3 for p in range(4)]
        return any(
            len(typed) + more == len(known) and cut[p] + s >= 0 and cut[p + 1] + s <= len(typed)
            and typed[cut[p] + s:cut[p + 1] + s] == known[cut[p]:cut[p + 1]]
            for more, p, s in spelling.READINGS
        )

    words = ["".join(w) for n in range(8) for w in product("ab", repeat=n)]
    assert all(meet(typed, known) for known in words for typed in edited(edited([known])))
    assert len(spelling.READINGS) == 19


def test_close_streets_equal_brute_force(spark):
    rng = random.Random(5)
    words = ["", "a", "ab", "é", "seeweg", "bahnhofstrasse"] + [
        "".join(rng.choice("abé") for _ in range(rng.randrange(12))) for _ in range(120)
    ]
    typed, known = sorted(set(words[::2])), sorted(set(words[1::2] + ["seweg", "bahnhofstrase", "bahnofstrassee"]))
    left = spark.createDataFrame([("8400", "1", w) for w in typed], "postal_code string, house_number string, street_name string")
    right = spark.createDataFrame([("8400", "1", w) for w in known], "postal_code string, house_number string, street_key string")
    got = {(r.street_name, r.street_key): r.distance for r in spelling.close_streets(left, right).collect()}
    assert got == {(a, b): edits(a, b) for a in typed for b in known if edits(a, b) <= 2}


def test_misspelt_street_candidates(spark):
    register = spark.createDataFrame(
        [entrance(1, "seeweg", "seew"), entrance(2, "seeweg", town="oberdorf"), entrance(3, "bergweg"), entrance(4, "seeweg", house="2")],
        REGISTER,
    )
    texts = {1: "See Wg", 2: "Seeweg", 3: "Sewe", 4: "Seweg", 5: "Seweg", 6: "Seweg", 7: None}
    subscription = spark.createDataFrame(
        [(i, "ENDED" if i == 4 else "RUNNING", contact(s), day(0)) for i, s in texts.items()], SCHEMAS["subscription"]
    )
    link = spark.createDataFrame([(5, 3, day(0)), (6, None, day(0))], SCHEMAS["link"])
    assert rows(spelling.misspelt_street_candidates(subscription, link, register)) == [
        (1, 1, 1, "See Wg", "seeweg"), (1, 2, 1, "See Wg", "seeweg"),
        (3, 1, 2, "Sewe", "seeweg"), (3, 2, 2, "Sewe", "seeweg"),
        (6, 1, 1, "Seweg", "seeweg"), (6, 2, 1, "Seweg", "seeweg"),
    ]


def test_cost_schedule(spark):
    def circuit(i, provider, start, end, mrc=None, otc=None):
        fields = {"circ_org_effective_rfs": start, "circuit_contract_expiry": end, "circ_org_mrc": mrc, "circ_org_otc": otc}
        return (i, f"C{i}", "active", provider, 1, None, json.dumps(fields))

    circuits = spark.createDataFrame(
        [
            circuit(1, 1, "2024-01-31", "2024-03-01", 10, 5.5), circuit(2, 1, "2024-02-10", "2024-02-10", "2.25"),
            circuit(3, 1, "2024-02-11", "2024-02-10", 100, 100), circuit(4, 1, None, "2024-02-10", 100),
            circuit(5, 9, "2024-12-31", "2025-01-01", None, 7),
        ],
        SCHEMAS["circuit"],
    )
    provider = spark.createDataFrame([(1, "Netz AG")], SCHEMAS["provider"])
    d = Decimal
    assert rows(contracts.contract_cost_schedule(circuits, provider)) == [
        (1, dt.date(2024, 1, 1), "Netz AG", 1, d("10.00"), d("5.50")),
        (1, dt.date(2024, 2, 1), "Netz AG", 2, d("12.25"), None),
        (1, dt.date(2024, 3, 1), "Netz AG", 1, d("10.00"), None),
        (9, dt.date(2024, 12, 1), None, 1, None, d("7.00")),
        (9, dt.date(2025, 1, 1), None, 1, None, None),
    ]


@pytest.mark.parametrize("job", ["expiring_contracts", "expiry_report", "expiring_contract_charges", "expand_custom_fields", "contract_cost_schedule"])
def test_custom_fields_are_parsed_once(spark, data_dir, job):
    plan = getattr(jobs, job)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_maintenance_runs_go_on_from_the_last_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = jobs.link_maintenance_runs(spark, folder)
    t = jobs.Tables(spark, folder)
    final = jobs.matching.match_strict(jobs.subscription_apply_changes(spark, folder), jobs._register(t))
    assert rows(got.join(final, "subscription_id", "left_semi").select("subscription_id", "egaid")) == rows(final)
    stamps = {r[0] for r in got.select(F.year("updated_at")).distinct().collect()}
    assert {2024, 2025, 2026} <= stamps
