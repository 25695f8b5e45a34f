"""Physical plans of the heavy jobs: no Cartesian products, no Python, pushed filters."""

from __future__ import annotations

import os

import pytest

from reglink.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "name",
    ["match_strict", "match_relaxed", "single_claim_entrances", "pending_without_official", "ambiguous_subscriptions",
     "strict_relaxed_disagreements", "candidate_review", "unmatched_by_reason", "link_change_preview",
     "duplicate_records", "duplicate_neighbours", "foreign_key_audit", "expiry_report", "quality_summary"],
)
def test_no_cartesian_product_or_python(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plan holds {bad}"


def test_lookup_filters_reach_the_scan(spark, folder):
    plan = _plan(jobs.lookup_exact(spark, folder))
    assert "PushedFilters: [IsNotNull(house_number), IsNotNull(postal_code), EqualTo(house_number" in plan


def test_scans_read_only_needed_columns(spark, folder):
    plan = _plan(jobs.match_strict(spark, folder))
    assert "ReadSchema: struct<id:bigint,contact:string>" in plan
