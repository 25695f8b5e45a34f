"""A hot address: exact strict matches, and a join that adaptive execution can split."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from reglink.operators import matching

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

N_SUBS = 40000
N_STREETS = 500


@pytest.fixture()
def skew_conf(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _contact(street, number="1", zip_code="8000", city="Zurich"):
    return json.dumps({"street": street, "streetNumber": number, "zip": zip_code, "city": city})


def _inputs(spark):
    """Half of all subscriptions type one address; the rest spread over other streets.

    Register entrance 0 is the hot address, entrance i (1 <= i < N_STREETS) is on street i.
    Entrance N_STREETS shares the hot address in another town, so the hot address has two
    candidates and the strict match must pick by town. Made-up addresses for the test.
    """
    hot = F.to_json(F.struct(F.lit("Hot Street").alias("street"), F.lit("1").alias("streetNumber"),
                             F.lit("8000").alias("zip"), F.lit("Zurich").alias("city")))
    spread = F.to_json(F.struct(F.concat(F.lit("Street "), F.col("id").cast("string")).alias("street"),
                                F.lit("1").alias("streetNumber"), F.lit("8000").alias("zip"),
                                F.lit("Zurich").alias("city")))
    subs = spark.range(N_SUBS).select("id", F.when(F.col("id") % 2 == 0, hot).otherwise(spread).alias("contact"))
    odd = spark.createDataFrame(
        [(N_SUBS, None), (N_SUBS + 1, "{not json"), (N_SUBS + 2, _contact("Hot Street", city="Bern")),
         (N_SUBS + 3, _contact("Hot Street", number=None)), (N_SUBS + 4, _contact("Hot Street", city="Basel"))],
        "id bigint, contact string",
    )
    register = spark.range(N_STREETS + 1).select(
        F.col("id").alias("egaid"),
        F.when(F.col("id").isin(0, N_STREETS), "hotstreet")
        .otherwise(F.concat(F.lit("street"), F.col("id").cast("string"))).alias("street_name"),
        F.lit(None).cast("string").alias("street_abbreviation"),
        F.when(F.col("id") == N_STREETS, "basel").otherwise("zurich").alias("location"),
        F.lit("1").alias("house_number"),
        F.lit("8000").alias("postal_code"),
        F.lit(True).alias("is_official"),
    )
    return subs.unionByName(odd), register


def _expected(i: int):
    if i < N_SUBS:
        if i % 2 == 0:
            return 0
        return i if i < N_STREETS else None
    return {N_SUBS + 4: N_STREETS}.get(i)


def test_strict_match_on_a_hot_address_is_exact_and_split(spark, skew_conf):
    subs, register = _inputs(spark)
    df = matching.match_strict(subs, register)
    rows = df.collect()
    assert len(rows) == N_SUBS + 5
    assert {r.subscription_id: r.egaid for r in rows} == {i: _expected(i) for i in range(N_SUBS + 5)}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan


def test_candidate_counts_on_a_hot_address(spark, skew_conf):
    subs, register = _inputs(spark)
    got = {
        r.id: (r.candidates, r.min_egaid, r.max_egaid)
        for r in matching.address_candidates(matching.subscription_keys(subs), register).collect()
    }
    assert got[0] == (2, 0, N_STREETS)
    assert got[N_SUBS + 2] == (2, 0, N_STREETS)
    assert got[1] == (1, 1, 1)
    assert got[N_STREETS + 1] == (0, None, None)
    assert got[N_SUBS] == (0, None, None)
    assert got[N_SUBS + 3] == (0, None, None)


def test_candidate_review_on_a_hot_address_is_exact_and_split(spark, skew_conf):
    subs, register = _inputs(spark)
    register = register.withColumn("raw_locality", F.initcap("location"))
    link = spark.createDataFrame([], "subscription_id bigint, egaid bigint")
    df = matching.candidate_review(subs, link, register)
    rows = df.collect()
    hot = N_SUBS // 2 + 2  # even ids, plus the Bern and Basel rows; the row without a number has no key
    spread = N_STREETS // 2
    assert len(rows) == 2 * hot + spread
    assert {r.candidates for r in rows if r.egaid in (0, N_STREETS)} == {2}
    assert {r.candidates for r in rows if r.egaid not in (0, N_STREETS)} == {1}
    assert sum(r.city_matches for r in rows if r.egaid == N_STREETS) == 1
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan


def test_stale_links_of_a_hot_building_are_exact_and_split(spark, skew_conf):
    from reglink.operators.coverage import stale_links

    # Building 0 is demolished and holds three quarters of all links. Building 1 has a usable row next
    # to an excluded one, building 2 only a NULL status, building 3 is missing.
    building = spark.createDataFrame(
        [(0, "demolished"), (1, "unusable"), (1, "existing"), (2, None)] + [(b, "existing") for b in range(4, 50)],
        "egid bigint, status string",
    )
    entrance = spark.range(200).select(F.col("id").alias("egaid"), (F.col("id") % 50).alias("egid"))
    link = spark.range(N_SUBS).select(
        F.col("id").alias("subscription_id"),
        F.when(F.col("id") % 4 != 0, F.lit(0)).otherwise(F.col("id") % 200).alias("egaid"),
    )
    df = stale_links(link, entrance, building)
    got = sorted((r.subscription_id, r.egid, r.reason) for r in df.collect())
    want = []
    for i in range(N_SUBS):
        egid = 0 if i % 4 != 0 else (i % 200) % 50
        if egid in (0, 2):
            want.append((i, egid, "not_usable"))
        elif egid == 3:
            want.append((i, egid, "no_building"))
    assert got == sorted(want)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert any("SortMergeJoin(skew=true) [egid" in line for line in plan.splitlines())


def test_single_claim_entrances_at_a_hot_register_address(spark, skew_conf):
    # Three quarters of all register entrances share one address that one subscription types.
    register = spark.range(N_SUBS).select(
        F.col("id").alias("egaid"),
        F.when(F.col("id") % 4 != 0, F.lit("hotstreet"))
        .otherwise(F.concat(F.lit("street"), F.col("id").cast("string"))).alias("street_name"),
        F.lit(None).cast("string").alias("street_abbreviation"),
        F.lit("zurich").alias("location"),
        F.lit("1").alias("house_number"),
        F.lit("8000").alias("postal_code"),
        F.lit(True).alias("is_official"),
    )
    subs = spark.createDataFrame(
        [(1, _contact("Hot Street")), (2, _contact("Street 4")), (3, _contact("Street 8")),
         (4, _contact("Street 8")), (5, None)],
        "id bigint, contact string",
    )
    link = spark.createDataFrame([], "subscription_id bigint, egaid bigint")
    df = matching.single_claim_entrances(subs, link, register)
    got = sorted(r.egaid for r in df.collect())
    assert got == sorted([i for i in range(N_SUBS) if i % 4 != 0] + [4])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan


def test_relaxed_pairs_on_a_hot_address_are_exact_and_split(spark, skew_conf):
    subs, register = _inputs(spark)
    # More rows on the hot address, so that it holds about three quarters of all rows.
    more = spark.range(10 ** 6, 10 ** 6 + N_SUBS).select("id", F.lit(_contact("Hot Street")).alias("contact"))
    subs = subs.unionByName(more)
    link = spark.createDataFrame([(1, None, None)], "subscription_id bigint, egaid bigint, updated_at timestamp")
    df = matching.match_relaxed(subs, link, register)
    got = sorted((r.subscription_id, r.egaid) for r in df.collect())
    want = []
    for i in list(range(N_SUBS)) + [N_SUBS + 2, N_SUBS + 4] + list(range(10 ** 6, 10 ** 6 + N_SUBS)):
        if i % 2 == 0 or i >= N_SUBS:
            want += [(i, 0), (i, N_STREETS)]
        elif i < N_STREETS and i != 1:
            want.append((i, i))
    assert got == sorted(want)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan


def test_pending_without_official_on_a_hot_address_is_exact_and_split(spark, skew_conf):
    subs, register = _inputs(spark)
    # More rows on the hot address, so that it holds about three quarters of all rows.
    more = spark.range(10 ** 6, 10 ** 6 + N_SUBS).select("id", F.lit(_contact("Hot Street")).alias("contact"))
    subs = subs.unionByName(more)
    # Only the hot address and street 1 have official entrances.
    register = register.withColumn("is_official", F.col("egaid").isin(0, 1))
    link = spark.createDataFrame([(3, None, None)], "subscription_id bigint, egaid bigint, updated_at timestamp")
    df = matching.pending_without_official(subs, link, register)
    got = sorted(r.subscription_id for r in df.collect())
    hot = {i for i in range(N_SUBS) if i % 2 == 0} | {N_SUBS + 2, N_SUBS + 4} | set(range(10 ** 6, 10 ** 6 + N_SUBS))
    everyone = set(range(N_SUBS + 5)) | set(range(10 ** 6, 10 ** 6 + N_SUBS))
    assert got == sorted(everyone - hot - {1, 3})
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan
