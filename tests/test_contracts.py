"""Contract expiry cutoff, strict dates and charges."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reglink.operators import contracts
from reglink.sources.schemas import SCHEMAS


def _circuits(spark, payloads):
    rows = [(i, f"CID{i}", "active", 1, 1, None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, SCHEMAS["circuit"])


def test_cutoff_adds_months_before_days(spark):
    got = spark.range(1).select(contracts.contract_cutoff("2024-03-22", 3.5).alias("d")).first().d
    assert got == dt.date(2024, 7, 7)


def test_expiry_bounds(spark):
    payloads = [
        json.dumps({"circuit_contract_expiry": "2024-07-07"}),
        json.dumps({"circuit_contract_expiry": "2024-07-08"}),
        json.dumps({"circuit_contract_expiry": "2020-01-01"}),
        json.dumps({"circuit_contract_expiry": None}),
        "{}",
        None,
    ]
    got = contracts.expiring_contracts(_circuits(spark, payloads), "2024-03-22")
    assert sorted(r.id for r in got.collect()) == [0, 2]


@pytest.mark.parametrize("bad", ["", "2024-02-30", "2024-07", "07.07.2024", "2024-7-7"])
def test_invalid_dates_fail_by_default_and_read_as_null_on_request(spark, bad):
    df = _circuits(spark, [json.dumps({"circuit_contract_expiry": bad}), json.dumps({"circuit_contract_expiry": "2024-01-01"})])
    with pytest.raises(Exception, match="invalid contract expiry"):
        contracts.with_contract_expiry(df).collect()
    got = {r.id: r.circuit_contract_expiry for r in contracts.with_contract_expiry(df, on_invalid="null").collect()}
    assert got == {0: None, 1: dt.date(2024, 1, 1)}
    listed = [(r.id, r.raw_value) for r in contracts.invalid_contract_dates(df).collect()]
    assert listed == [(0, bad)]


def test_custom_fields_types(spark):
    payloads = [
        '{"circ_org_mrc": 1810.715, "circ_org_otc": "12.5", "circ_org_effective_rfs": "2023-03-23"}',
        '{"circ_org_mrc": "abc", "circ_org_otc": 38025, "circ_org_potential_rfs": "2023-02-30"}',
        '{"circ_org_mrc": null',
    ]
    got = {r.id: r for r in contracts.expand_custom_fields(_circuits(spark, payloads)).collect()}
    assert got[0].circ_org_mrc == Decimal("1810.72")
    assert got[0].circ_org_otc == Decimal("12.50")
    assert got[0].circ_org_effective_rfs == dt.date(2023, 3, 23)
    assert got[1].circ_org_mrc is None and got[1].circ_org_otc == Decimal("38025.00")
    assert got[1].circ_org_potential_rfs is None
    assert all(v is None for k, v in got[2].asDict().items() if k != "id")


def test_charges_count_json_numbers_only(spark):
    payloads = ['{"circ_org_mrc": 10.005}', '{"circ_org_mrc": "20"}', '{"circ_org_mrc": null}', '{}']
    provider = spark.createDataFrame([(1, "P")], SCHEMAS["provider"])
    got = contracts.provider_recurring_charges(_circuits(spark, payloads), provider).first()
    assert (got.circuits, got.priced, got.monthly_total) == (4, 1, Decimal("10.01"))


def test_customer_total_spent(spark):
    customers = spark.createDataFrame([(1, "a", 0, 0.0, "x"), (2, "b", 0, 0.0, "x")], SCHEMAS["customer"])
    orders = spark.createDataFrame(
        [(1, 1, "F", 2.675, None, "1"), (2, 1, "F", 1.0, None, "1"), (3, 9, "F", 5.0, None, "1")], SCHEMAS["orders"]
    )
    got = {r.id: r.total_spent for r in contracts.customer_total_spent(customers, orders).collect()}
    assert got == {1: Decimal("3.68"), 2: None}


def test_expiry_report_joins(spark):
    payload = json.dumps({"circuit_contract_expiry": "2024-01-01"})
    circuits = spark.createDataFrame(
        [(1, "A", "active", 1, 1, 10, payload), (2, "B", "active", 9, 1, 10, payload),
         (3, "C", "active", 1, 1, None, payload), (4, "D", "active", 1, 1, 99, payload)],
        SCHEMAS["circuit"],
    )
    provider = spark.createDataFrame([(1, "P")], SCHEMAS["provider"])
    ctype = spark.createDataFrame([(1, "T")], SCHEMAS["circuit_type"])
    term = spark.createDataFrame([(10, "A", "S", 1000, None, "port")], SCHEMAS["termination"])
    got = {r.cid: r.site for r in contracts.expiry_report(circuits, provider, ctype, term, "2024-03-22").collect()}
    assert got == {"A": "S", "C": None, "D": None}
