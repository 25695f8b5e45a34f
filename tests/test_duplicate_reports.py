"""Duplicate reports on a small made-up register with expected rows written out by hand."""

from __future__ import annotations

import pytest

from reglink.operators import coverage, matching
from reglink.sources.schemas import SCHEMAS


@pytest.fixture(scope="module")
def street(spark):
    return spark.createDataFrame([(1, "Seeweg", None), (2, "Seeweg", "Seew."), (3, "Bergweg", None)], SCHEMAS["street"])


@pytest.fixture(scope="module")
def entrance(spark):
    return spark.createDataFrame(
        [
            (10, 100, 1, "5", 8000, "Talbrugg", True),
            (11, 100, 2, "5", 8000, "Talbrugg", True),   # same address on a street of the same name
            (12, 101, 1, "5", 8000, "Talbrugg", False),  # same street and place, not official
            (13, 101, 3, "5", 8000, "Talbrugg", True),   # same place, other street
            (14, 102, 1, "5", 8000, "Oberdorf", True),   # other locality
            (15, 102, 3, None, 8000, "Talbrugg", True),  # no house number
            (16, 103, 3, None, 8000, "Talbrugg", True),
            (17, 103, 99, "5", 8000, "Talbrugg", True),  # street that is not listed
        ],
        SCHEMAS["entrance"],
    )


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_building_subscription_counts(spark, entrance):
    subscription = spark.createDataFrame(
        [(1, "RUNNING", None, None), (2, "ENDED", None, None), (3, "RUNNING", None, None)],
        "id long, state string, contact string, updated_at timestamp",
    )
    link = spark.createDataFrame(
        [(1, 10, None), (2, 10, None), (3, 11, None), (4, None, None), (5, 999, None), (6, 12, None)],
        "subscription_id long, egaid long, updated_at timestamp",
    )
    got = rows(coverage.building_subscription_counts(link, entrance, subscription))
    assert got == [(100, 2, 3, 2), (101, 1, 1, 0)]


def test_localities_that_match_any_town(spark):
    register = spark.createDataFrame(
        [(1, "%", "%"), (2, "%%", "%%"), (3, "", ""), (4, "a%", "a%"), (5, "a", "a")],
        "egaid long, raw_locality string, location string",
    )
    got = {r.egaid: r.matches_any_town for r in matching.locality_pattern_hazards(register).collect()}
    assert got == {1: True, 2: True, 3: True, 4: False}
