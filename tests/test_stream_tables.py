"""The stream jobs read change tables stored as folders, and go on where they stopped."""

from __future__ import annotations

import os

import pytest

from reglink.functions.json import expand_json_fields
from reglink.plans import jobs
from reglink.sources.snapshots import SnapshotTable
from reglink.sources.tables import Tables

TABLES = ("subscription", "subscription_change", "link", "entrance", "building", "street")


def rows(df):
    return sorted(map(tuple, df.drop("updated_at").collect()), key=repr)


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    """The same tables as single files and as folders of several part files."""
    single = os.path.join(data_dir, "sf0.001")
    parts = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        Tables(spark, single)[name].repartition(3).write.parquet(f"{parts}/{name}.parquet")
    return single, parts


def test_subscription_stream_reads_folder_tables(spark, folders):
    single, parts = folders
    want = rows(jobs.subscription_apply_changes(spark, single))
    assert rows(jobs.subscription_stream_merge(spark, parts)) == want
    assert rows(jobs.subscription_stream_merge(spark, single)) == want


def test_match_stream_reads_folder_tables(spark, folders):
    single, parts = folders
    assert rows(jobs.match_stream(spark, parts)) == rows(jobs.match_stream(spark, single))


def test_jobs_go_on_from_their_state(spark, folders, scratch_dir):
    _, parts = folders
    first = rows(jobs.subscription_stream_merge(spark, parts, state=f"{scratch_dir}/merge"))
    assert rows(jobs.subscription_stream_merge(spark, parts, state=f"{scratch_dir}/merge")) == first
    assert len([d for d in os.listdir(f"{scratch_dir}/merge/subscription") if d.startswith("v")]) == 2
    links = jobs.strict_match_refresh(spark, parts, state=f"{scratch_dir}/refresh")
    again = jobs.strict_match_refresh(spark, parts, state=f"{scratch_dir}/refresh")
    assert sorted(map(tuple, links.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    assert len([d for d in os.listdir(f"{scratch_dir}/refresh/link") if d.startswith("v")]) == 2


def test_only_numbers_and_numeric_strings_become_decimals(spark):
    df = spark.createDataFrame([('{"a":true}',), ('{"a":"1.5"}',), ('{"a":2}',), ('{"a":[1]}',)], "j string")
    got = [r[0] for r in expand_json_fields(df, "j", {"a": "decimal(18,2)"}).collect()]
    assert [None if v is None else float(v) for v in got] == [None, 1.5, 2.0, None]


def test_old_snapshots_of_the_same_writer_go(spark, scratch_dir):
    SnapshotTable(spark, scratch_dir).write(spark.range(1))
    store = SnapshotTable(spark, scratch_dir)
    for n in range(2, 6):
        store.write(spark.range(n))
        store.keep_last(2)
    assert [s.version for s in store.snapshots()] == [1, 4, 5]
    assert store.read().count() == 5
    with pytest.raises(ValueError):
        store.keep_last(0)
