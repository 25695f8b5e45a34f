"""Laws the jobs keep on the full test tables, including the ones with odd rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reglink.operators import coverage, ingest, maintenance, matching
from reglink.plans import jobs
from reglink.sources.schemas import SCHEMAS
from reglink.sources.tables import Tables

RUN = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="module")
def t(spark, folder):
    return Tables(spark, folder)


def _set(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_strict_match_has_one_row_per_subscription_and_ignores_links(spark, t):
    register = matching.register_keys(t.entrance, t.building, t.street)
    strict = matching.match_strict(t.subscription, register)
    assert strict.count() == t.subscription.count() == strict.select("subscription_id").distinct().count()
    # The link table plays no part: the job result equals the operator run without it.
    assert _set(strict) == _set(jobs.match_strict(spark, t.root))


def test_unresolved_is_failed_plus_pending_running(t):
    unresolved = {r.subscription_id for r in coverage.unresolved_running(t.subscription, t.link).collect()}
    failed = {r.subscription_id for r in coverage.failed_running(t.subscription, t.link).collect()}
    pending = {r.id for r in t.subscription.where(F.col("state") == "RUNNING")
               .join(t.link.select(F.col("subscription_id").alias("id")), "id", "left_anti").collect()}
    assert unresolved == failed | pending and not failed & pending


def test_strict_refresh_twice_changes_nothing(spark, t):
    once = jobs.strict_match_refresh(spark, t.root)
    register = matching.register_keys(t.entrance, t.building, t.street)
    again = maintenance.upsert_matches(once, matching.match_strict(t.subscription, register), RUN)
    assert _set(again) == _set(once)
    assert once.count() == once.select("subscription_id").distinct().count()


def test_relaxed_append_keeps_links_and_adds_each_id_once(spark, t):
    out = jobs.relaxed_match_append(spark, t.root)
    assert out.count() == out.select("subscription_id").distinct().count()
    stored = set(map(tuple, t.link.collect()))
    assert stored <= set(map(tuple, out.collect()))


def test_change_merge_twice_changes_nothing(spark, t):
    once = maintenance.apply_subscription_changes(t.subscription, t.subscription_change)
    again = maintenance.apply_subscription_changes(once, t.subscription_change)
    assert _set(again) == _set(once)


def test_attachment_ingest_twice_changes_nothing(spark, t):
    empty = spark.createDataFrame([], SCHEMAS["attachment"])
    once = ingest.ingest_attachments(t.attachment, empty)
    twice = ingest.ingest_attachments(t.attachment, once)
    assert _set(twice) == _set(once)
    assert once.count() == t.attachment.select("mail_uid", "attachment_id").distinct().count()


def test_renumbered_ids_are_one_to_n(spark, t):
    ids = sorted(r.id for r in jobs.renumber_user_ids(spark, t.root).collect())
    assert ids == list(range(1, t.app_user.count() + 1))


@pytest.mark.parametrize("name", ["duplicate_listing", "duplicate_neighbours", "duplicate_entrances",
                                  "duplicate_entrance_listing"])
def test_listings_are_sorted_by_postal_code(spark, t, name):
    codes = [r.postal_code for r in getattr(jobs, name)(spark, t.root).collect()]
    present = [c for c in codes if c is not None]
    assert present == sorted(present)
    assert codes[: len(present)] == present
