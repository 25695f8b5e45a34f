"""Match rates kept by signed counts equal those counted anew, after every run."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from reglink.operators import coverage, maintenance, rates
from reglink.plans import jobs
from reglink.sources.schemas import SCHEMAS


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_counts_after_each_run_equal_counting_anew(spark):
    rng = random.Random(8)
    day = lambda n: dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)
    contact = lambda: rng.choice([None, "{", *[json.dumps({"zip": z}) for z in ("8400", "8400 Talbrugg", "9000", "1")]])
    subscription = spark.createDataFrame([(i, "RUNNING", contact(), day(rng.randrange(20))) for i in range(60)], SCHEMAS["subscription"])
    link = spark.createDataFrame([(i, rng.choice([None, 5]), day(0)) for i in range(0, 90, 2)], SCHEMAS["link"])
    feed = [(rng.randrange(90), "ENDED", contact(), day(rng.randrange(20)), day(rng.randrange(30))) for _ in range(200)]
    feed += feed[:20] + [(3, "ENDED", json.dumps({"zip": "77"}), day(40), None)]
    changes = spark.createDataFrame(feed, SCHEMAS["subscription_change"])
    counts = rates.first_counts(subscription, link)
    for since, until in [(None, day(6)), (day(6), day(7)), (day(7), day(7)), (day(7), day(25)), (day(25), None)]:
        counts = rates.add_counts(counts, rates.count_changes(subscription, link, changes, since, until)).checkpoint()
        due = changes if until is None else changes.where(changes.received_at < until)
        anew = coverage.postal_code_match_rates(maintenance.apply_subscription_changes(subscription, due), link)
        assert rows(rates.with_rate(counts)) == rows(anew)
    assert rates.with_rate(rates.first_counts(subscription.limit(0), link)).count() == 0


def test_short_tables_give_the_same_counts(spark):
    """Of changes with equal times, the one with the greatest state and contact counts, not the greatest postal code."""
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    contact = lambda city, code: json.dumps({"city": city, "zip": code})
    subscription = spark.createDataFrame([(1, "RUNNING", contact("a", "8400 Talbrugg"), day), (2, "RUNNING", "{", day)], SCHEMAS["subscription"])
    feed = [(3, "ENDED", contact("b", "1000"), day, day), (3, "ENDED", contact("a", "9000"), day, day), (4, "A", contact("z", "9000"), day, None), (4, "B", None, day, None)]
    changes = spark.createDataFrame(feed, SCHEMAS["subscription_change"])
    link = spark.createDataFrame([(1, 5, day)], SCHEMAS["link"])
    short, short_changes = rates.short_subscriptions(subscription), rates.short_changes(changes)
    assert "city" not in str(short.union(short_changes.drop("received_at")).collect())
    assert rows(rates.first_counts(short, link)) == rows(rates.first_counts(subscription, link))
    counts = rows(rates.count_changes(short, link, short_changes, None, None))
    assert counts == rows(rates.count_changes(subscription, link, changes, None, None))
    assert ("1000", 1, 0) in counts


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_rates_after_all_runs(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    merged = jobs.subscription_apply_changes(spark, folder)
    assert rows(jobs.match_rates_incremental(spark, folder)) == rows(coverage.postal_code_match_rates(merged, jobs.Tables(spark, folder).link))
