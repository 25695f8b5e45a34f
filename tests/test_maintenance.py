"""Upserts, conditional updates, snapshots and change merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reglink.operators import maintenance
from reglink.sources.schemas import SCHEMAS
from reglink.sources.snapshots import SnapshotTable

OLD = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
RUN = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def _rows(df):
    return {r.subscription_id: (r.egaid, _naive(r.updated_at)) for r in df.collect()}


@pytest.fixture()
def stored(spark):
    return spark.createDataFrame(
        [(2, 100, OLD), (3, None, OLD), (4, 100, OLD), (5, None, OLD), (6, 100, OLD), (7, 100, OLD)],
        SCHEMAS["link"],
    )


@pytest.fixture()
def incoming(spark):
    return spark.createDataFrame(
        [(1, 100), (8, None), (2, 100), (3, None), (4, 101), (5, 100), (6, None)],
        "subscription_id bigint, egaid bigint",
    )


def test_upsert_cases(stored, incoming):
    got = _rows(maintenance.upsert_matches(stored, incoming, RUN))
    run, old = _naive(RUN), _naive(OLD)
    assert got == {
        1: (100, run),
        8: (None, run),
        2: (100, old),
        3: (None, old),
        4: (101, run),
        5: (100, run),
        6: (None, run),
        7: (100, old),
    }


def test_upsert_twice_changes_nothing_more(stored, incoming):
    once = maintenance.upsert_matches(stored, incoming, RUN)
    later = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    assert _rows(maintenance.upsert_matches(once, incoming, later)) == _rows(once)


def test_upsert_rejects_repeated_incoming_ids(spark, stored, scratch_dir):
    dup = spark.createDataFrame([(1, 100), (1, 101)], "subscription_id bigint, egaid bigint")
    store = SnapshotTable(spark, f"{scratch_dir}/link")
    store.write(stored)
    with pytest.raises(Exception, match="repeated incoming subscription id"):
        store.write(maintenance.upsert_matches(store.read(), dup, RUN))
    assert store.latest().version == 1
    assert _rows(store.read()) == _rows(stored)


def test_snapshots_keep_previous_state_readable(spark, stored, scratch_dir):
    store = SnapshotTable(spark, f"{scratch_dir}/link")
    first = store.write(stored)
    second = store.write(stored.where("subscription_id < 5"))
    assert [s.version for s in store.snapshots()] == [1, 2]
    assert store.read().count() == 3
    assert spark.read.parquet(first.path).count() == 6
    assert second.path.endswith("v00000002")


def test_link_change_preview(stored, incoming):
    got = {r.subscription_id: r.action for r in maintenance.link_change_preview(stored, incoming).collect()}
    assert got == {1: "insert", 8: "insert", 2: "unchanged", 3: "unchanged", 4: "update", 5: "update",
                   6: "update", 7: "untouched"}


def test_update_where_leaves_null_conditions_alone(spark):
    users = spark.createDataFrame([(1, False), (2, False), (None, False)], "id bigint, is_superuser boolean")
    got = maintenance.update_where(users, F.col("id") == 2, {"is_superuser": True})
    assert sorted((r.id or 0, r.is_superuser) for r in got.collect()) == [(0, False), (1, False), (2, True)]


def test_apply_changes_latest_wins_and_is_idempotent(spark):
    t = lambda d, h=0: dt.datetime(2025, 1, d, h, tzinfo=dt.timezone.utc)
    subs = spark.createDataFrame(
        [(1, "RUNNING", "a", t(5)), (2, "RUNNING", "b", t(5)), (3, "ENDED", "c", t(5))], SCHEMAS["subscription"]
    )
    changes = spark.createDataFrame(
        [
            (1, "ENDED", "a2", t(6), t(6, 1)),
            (1, "PENDING", "a3", t(4), t(20)),
            (2, "ENDED", "b2", t(5), t(5, 2)),
            (4, None, None, t(7), t(7)),
            (4, "RUNNING", "d", t(3), t(3)),
            (3, "CANCELLED", "c2", t(8), t(8, 1)),
            (3, "CANCELLED", "c2", t(8), t(8, 1)),
        ],
        SCHEMAS["subscription_change"],
    )
    once = maintenance.apply_subscription_changes(subs, changes)
    got = {r.id: (r.state, r.contact, _naive(r.updated_at)) for r in once.collect()}
    assert got == {
        1: ("ENDED", "a2", _naive(t(6))),
        2: ("RUNNING", "b", _naive(t(5))),
        3: ("CANCELLED", "c2", _naive(t(8))),
        4: (None, None, _naive(t(7))),
    }
    again = maintenance.apply_subscription_changes(once, changes)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_create_insert_and_fetch_users(spark, scratch_dir):
    from reglink.operators.lookups import lookup_by_key
    from reglink.sources.schemas import USERS_SCHEMA

    store = SnapshotTable(spark, f"{scratch_dir}/users")
    store.create_empty(USERS_SCHEMA)
    # Made-up user names.
    store.write(maintenance.insert_values(store.read(USERS_SCHEMA), [("Ann Example",), ("Ben Example",)]))
    users = store.read(USERS_SCHEMA)
    assert sorted(map(tuple, users.collect())) == [(1, "Ann Example"), (2, "Ben Example")]
    assert [tuple(r) for r in lookup_by_key(users, "id", 1).collect()] == [(1, "Ann Example")]
    store.write(maintenance.insert_values(store.read(USERS_SCHEMA), [("Cleo Example",)]))
    assert lookup_by_key(store.read(USERS_SCHEMA), "id", 3).first().name == "Cleo Example"
    assert store.read(USERS_SCHEMA).schema["id"].dataType.simpleString() == "int"


@pytest.mark.parametrize("small", [True, False])
def test_upsert_few_equals_full_upsert(spark, stored, incoming, small):
    extra_stored = stored.withColumn("_applied", F.lit(OLD).cast("timestamp"))
    extra_incoming = incoming.withColumn("_applied", F.lit(RUN).cast("timestamp"))
    want = maintenance.upsert_matches(extra_stored, extra_incoming, RUN, extra=("_applied",))
    got = maintenance.upsert_few(extra_stored, extra_incoming, small, RUN, extra=("_applied",))
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.columns == want.columns


def test_upsert_few_broadcasts_only_the_incoming_ids(spark, stored, incoming):
    plan = maintenance.upsert_few(stored, incoming, True, RUN)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_split_by_ids_keeps_every_row_once(spark, stored, incoming):
    for small in (True, False):
        touched, untouched = maintenance.rows_of_ids(stored, incoming, "subscription_id", small)
        assert sorted(r.subscription_id for r in touched.collect()) == [2, 3, 4, 5, 6]
        assert sorted(r.subscription_id for r in untouched.collect()) == [7]


def test_broadcast_limit_reads_the_session_setting(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for text, want in [("10MB", 10 * 1024 ** 2), ("10485760b", 10485760), ("-1", -1), ("64k", 65536)]:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", text)
            assert maintenance.broadcast_limit(spark) == want
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert not maintenance.ids_fit_broadcast(spark, 1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1MB")
        assert maintenance.ids_fit_broadcast(spark, 1000)
        assert not maintenance.ids_fit_broadcast(spark, 10 ** 6)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
