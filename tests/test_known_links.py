"""Links in two times and monthly growth, on made-up rows, against going through every time."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from reglink.operators import bitemporal, growth
from reglink.plans import jobs
from reglink.sources.schemas import SCHEMAS

REGISTER = (
    "egaid long, street_name string, street_abbreviation string, location string, house_number string, "
    "postal_code string, is_official boolean"
)
STREETS = {1: "a", 2: "b", None: "x"}


def day(n):
    return None if n is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def contact(street, postal="8400"):
    return json.dumps({"street": street, "streetNumber": "1", "zip": postal, "city": "Talbrugg"})


def periods(versions):
    """Periods of ``{date: egaid}``."""
    found = []
    for at in sorted(versions):
        if not found or found[-1][0] != versions[at]:
            if found:
                found[-1][2] = at
            found.append([versions[at], at, None])
    return {tuple(p) for p in found}


def known_links(stored, changes):
    """Every period and span of one subscription, by working out the history at each time of knowledge."""
    times = sorted({at for at, _ in stored} | {received for _, received, _ in changes})
    open_since, rows = {}, []
    for time in times:
        latest = {}
        for at, received, egaid in sorted(changes, key=lambda c: c[1]):
            if received <= time:
                latest[at] = egaid
        latest |= {at: egaid for at, egaid in stored if at <= time}
        now = periods(latest)
        rows += [(*p, since, time) for p, since in open_since.items() if p not in now]
        open_since = {p: open_since.get(p, time) for p in now}
    return rows + [(*p, since, None) for p, since in open_since.items()]


def test_known_links_equal_the_history_at_each_time(spark):
    rng = random.Random(3)
    stored, changes, want = [], [], []
    for i in range(300):
        own = [(rng.randrange(12), rng.choice(list(STREETS)))] if rng.random() < 0.7 else []
        arrivals = rng.sample(range(30), rng.randrange(0 if own else 1, 14))
        feed = [(rng.randrange(12), received, rng.choice(list(STREETS))) for received in arrivals]
        stored += [(i, "RUNNING", contact(STREETS[e]), day(at)) for at, e in own]
        changes += [(i, "ENDED", contact(STREETS[e]), day(at), day(received)) for at, received, e in feed for _ in range(rng.choice([1, 1, 2]))]
        want += [(i, e, *map(day, times)) for e, *times in known_links(own, feed)]
    rng.shuffle(changes)
    register = spark.createDataFrame([(e, s, None, "talbrugg", "1", "8400", True) for e, s in STREETS.items() if e], REGISTER)
    subscription = spark.createDataFrame(stored, SCHEMAS["subscription"])
    feed = spark.createDataFrame(changes, SCHEMAS["subscription_change"])
    got = bitemporal.links_as_known(subscription, feed, register)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert bitemporal.links_as_known(subscription.limit(0), feed.limit(0), register).count() == 0


def test_changes_without_an_arrival_time_are_known_from_the_start(spark):
    register = spark.createDataFrame([(1, "a", None, "talbrugg", "1", "8400", True)], REGISTER)
    subscription = spark.createDataFrame([(5, None, None, day(4))], SCHEMAS["subscription"])
    feed = spark.createDataFrame([(5, None, contact("a"), day(2), None)], SCHEMAS["subscription_change"])
    got = sorted(map(tuple, bitemporal.links_as_known(subscription, feed, register).collect()), key=repr)
    assert got == sorted([(5, 1, day(2), None, None, day(4)), (5, 1, day(2), day(4), day(4), None), (5, None, day(4), None, day(4), None)], key=repr)


def test_spans_that_no_later_version_reaches_are_not_kept():
    spans = []
    for n in range(5):
        bitemporal.replace_spans(spans, n, [(n, n)])
    assert spans == [(n, n, n) for n in range(5)]
    assert bitemporal.replace_spans(spans, 9, [(3, 3)]) == [(4, 4, 9, 4, None)]
    assert spans == [(0, 0, 0), (1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 3, 9)]


def test_links_known_now_are_the_link_history(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    now = jobs.links_as_known(spark, folder).where("known_to is null").drop("known_from", "known_to")
    history = jobs.link_history(spark, folder)
    assert sorted(map(tuple, now.collect()), key=repr) == sorted(map(tuple, history.collect()), key=repr)


def test_growth_of_moving_subscriptions(spark):
    on = lambda month, n=1: dt.datetime(2024, month, n)
    row = lambda i, state, postal, at, received=None: (i, state, contact("a", postal), at, received or at)
    changes = [
        row(1, "RUNNING", "8400", on(1)), row(1, "ENDED", "8400", on(3)), row(1, "RUNNING", "8400", on(3, 9)),
        row(2, "RUNNING", "8400", on(1, 5)), row(2, "RUNNING", "9000", on(2)), row(2, "running", "9000", on(4)),
        row(3, "RUNNING", "1", on(2), on(2, 2)), row(3, "RUNNING", None, on(2), on(2, 3)),
        row(4, "RUNNING", "8400", on(1), on(9)), row(5, "RUNNING", "8400", None, on(1)),
    ]
    stored = [(4, "ENDED", None, on(1))]
    got = growth.subscriber_growth(
        spark.createDataFrame(stored, SCHEMAS["subscription"]), spark.createDataFrame(changes, SCHEMAS["subscription_change"])
    )
    first = lambda month: dt.date(2024, month, 1)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([
        (first(1), "8400", 2, 2, 0, 0, 0), (first(2), "8400", 1, 0, 0, 0, 1), (first(2), "9000", 1, 0, 0, 1, 0),
        (first(2), None, 1, 1, 0, 0, 0), (first(4), "9000", 0, 0, 1, 0, 0),
    ], key=repr)


def test_moves_in_and_out_are_equal_each_month(spark, data_dir):
    got = jobs.subscriber_growth(spark, f"{data_dir}/sf0.01")
    months = got.groupBy("month").agg(F.sum("moved_in").alias("came"), F.sum("moved_out").alias("went"))
    assert months.count() > 12 and months.where("came <> went").count() == 0
