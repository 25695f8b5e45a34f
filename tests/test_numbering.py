"""Dense numbering, renumbering and appends with serial ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reglink.operators.integrity import renumber_ids
from reglink.operators.maintenance import append_with_ids
from reglink.operators.numbering import dense_number
from reglink.sources.schemas import SCHEMAS


def _users(spark, n):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1000 - i, f"user {i % 37}", False, base + dt.timedelta(hours=i % 50)) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMAS["app_user"])


def test_numbering_is_dense_and_independent_of_partitioning(spark):
    users = _users(spark, 500)
    results = []
    for parts in (1, 3, 8):
        got = renumber_ids(users.repartition(parts), "id", ["created_at", "id"])
        results.append(sorted((r.id, r.old_id) for r in got.collect()))
    assert results[0] == results[1] == results[2]
    assert [i for i, _ in results[0]] == list(range(1, 501))
    expected = [r.id for r in users.orderBy("created_at", "id").collect()]
    assert [old for _, old in results[0]] == expected


def test_numbering_spreads_over_partitions(spark):
    numbered = dense_number(spark.range(1000).withColumnRenamed("id", "k"), ["k"], num_partitions=4)
    assert numbered.rdd.getNumPartitions() > 1
    assert sorted(r.id for r in numbered.collect()) == list(range(1, 1001))


def test_append_with_ids_continues_after_max_or_starts_at_one(spark):
    empty = spark.createDataFrame([], "id int, name string")
    names = spark.createDataFrame([("b",), ("a",), ("é",)], "name string")
    first = append_with_ids(empty, names, "id", ["name"], id_type="int")
    assert sorted((r.id, r.name) for r in first.collect()) == [(1, "a"), (2, "b"), (3, "é")]
    more = append_with_ids(first, spark.createDataFrame([("c",)], "name string"), "id", ["name"], id_type="int")
    assert sorted(r.id for r in more.collect()) == [1, 2, 3, 4]
    assert more.where(F.col("name") == "c").first().id == 4
