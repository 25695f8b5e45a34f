"""Circuit contract expiry, charges and customer spend.

Expiry and charges live in the circuit's custom-field JSON. The expiry is read as strict
``yyyy-MM-dd`` text naming a real day. By default an expiry text that is present but not
such a date fails the job, as a database cast would; ``on_invalid="null"`` reads it as NULL
instead. Provider and circuit-type tables are small dimensions; the planner broadcasts them
after checking their size against the broadcast threshold, as it does for terminations,
which grow with the data and are shuffled once they pass it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reglink.functions.dates import contract_cutoff, strict_date
from reglink.functions.json import CUSTOM_FIELDS, custom_fields, variant_decimal

# Horizon of the expiry report: contracts ending within three and a half months.
DEFAULT_HORIZON_MONTHS = 3.5

EXPIRY_KEY = "circuit_contract_expiry"


def with_custom_fields(circuit: DataFrame) -> DataFrame:
    """``circuit`` with its parsed custom fields as ``_custom``, unless it has them already.

    The fields come out of a one-element ``inline``. Filters on them stay above it, so the JSON
    is parsed once per row and not again in each filter.
    """
    if "_custom" in circuit.columns:
        return circuit
    parsed = custom_fields("custom_field_data").alias("_custom")
    return circuit.select("*", F.inline(F.array(F.struct(parsed))))


def _expiry_text() -> Column:
    return F.col("_custom").getField(EXPIRY_KEY)


def expiry_date(on_invalid: str = "error") -> Column:
    """The contract expiry of each row of ``with_custom_fields`` as a date."""
    if on_invalid not in ("error", "null"):
        raise ValueError("on_invalid must be 'error' or 'null'")
    raw = _expiry_text()
    parsed = strict_date(raw)
    if on_invalid == "null":
        return parsed
    bad = F.raise_error(
        F.concat(F.lit("invalid contract expiry '"), raw, F.lit("' in circuit "), F.col("id").cast("string"))
    )
    return F.when(raw.isNotNull() & parsed.isNull(), bad.cast("date")).otherwise(parsed)


def with_contract_expiry(circuit: DataFrame, on_invalid: str = "error") -> DataFrame:
    """All circuit columns behind the contract expiry read from the custom fields."""
    return with_custom_fields(circuit).select(expiry_date(on_invalid).alias(EXPIRY_KEY), *circuit.columns)


def invalid_contract_dates(circuit: DataFrame) -> DataFrame:
    """Circuits whose expiry text is present but not a strict real date."""
    raw = _expiry_text()
    return with_custom_fields(circuit).where(raw.isNotNull() & strict_date(raw).isNull()).select(
        "id", "cid", raw.alias("raw_value")
    )


def split_contract_dates(circuit: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean expiry table (valid or absent expiry) and the quarantined circuits."""
    raw = _expiry_text()
    bad = raw.isNotNull() & strict_date(raw).isNull()
    parsed = with_custom_fields(circuit)
    clean = with_contract_expiry(parsed.where(~bad), on_invalid="null").select(EXPIRY_KEY, *circuit.columns)
    return clean, parsed.where(bad).select(*circuit.columns)


def expiring_contracts(
    circuit: DataFrame,
    as_of: Column | _dt.date | str | None = None,
    months: float = DEFAULT_HORIZON_MONTHS,
    on_invalid: str = "error",
) -> DataFrame:
    """Circuits whose contract ended or ends by ``as_of`` plus ``months`` (inclusive).

    There is no lower bound, so long-ended contracts are kept; NULL expiry is dropped.
    """
    df = with_contract_expiry(circuit, on_invalid)
    return df.where(F.col(EXPIRY_KEY) <= contract_cutoff(as_of, months))


def expiry_report(
    circuit: DataFrame,
    provider: DataFrame,
    circuit_type: DataFrame,
    termination: DataFrame,
    as_of: Column | _dt.date | str | None = None,
    months: float = DEFAULT_HORIZON_MONTHS,
    on_invalid: str = "error",
) -> DataFrame:
    """Expiring contracts with provider, type and all A-side termination columns.

    A missing provider or type drops the circuit; a missing termination does not.
    """
    exp = expiring_contracts(circuit, as_of, months, on_invalid).select(
        "cid", EXPIRY_KEY, "status", "provider_id", "type_id", "termination_a_id"
    )
    prov = provider.select(F.col("id").alias("provider_id"), F.col("name").alias("provider"))
    ctype = circuit_type.select(F.col("id").alias("type_id"), F.col("name").alias("type"))
    j = exp.join(prov, "provider_id").join(ctype, "type_id")
    j = j.join(termination, j.termination_a_id == termination.id, "left")
    return j.select("cid", EXPIRY_KEY, "provider", "type", "status", *[termination[c] for c in termination.columns])


def expand_custom_fields(circuit: DataFrame) -> DataFrame:
    """The six custom fields as typed columns behind the id: charges as decimals, the rest as dates."""
    return with_custom_fields(circuit).select("id", *typed_custom_fields())


def typed_custom_fields() -> list[Column]:
    """The custom fields of each row of ``with_custom_fields`` under their keys: charges as decimals, the rest as dates."""
    cols = []
    for key, type_name in CUSTOM_FIELDS.items():
        raw = F.col("_custom").getField(key)
        value = variant_decimal(raw, type_name) if type_name.startswith("decimal") else strict_date(raw)
        cols.append(value.alias(key))
    return cols


def contract_cost_schedule(circuit: DataFrame, provider: DataFrame) -> DataFrame:
    """Charges per provider and calendar month, for circuits with a start and a later end.

    A circuit runs in every month from that of its start to that of its end and is charged for
    whole months; its one-time charge falls in the first. NULL charges are skipped. Circuits are
    summed per provider, first and last month before they are spread over months, so the rows
    spread do not grow with the number of circuits.
    """
    start, end = "circ_org_effective_rfs", EXPIRY_KEY
    typed = with_custom_fields(circuit).select("provider_id", *typed_custom_fields()).where(F.col(start) <= F.col(end))
    spans = typed.groupBy(
        "provider_id", F.trunc(start, "month").alias("first"), F.trunc(end, "month").alias("last")
    ).agg(
        F.count("*").alias("circuits"), F.sum("circ_org_mrc").alias("recurring"), F.sum("circ_org_otc").alias("one_time")
    )
    months = spans.select("*", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    agg = months.groupBy("provider_id", "month").agg(
        F.sum("circuits").alias("circuits"),
        F.sum("recurring").cast("decimal(28,2)").alias("recurring"),
        F.sum(F.when(F.col("month") == F.col("first"), F.col("one_time"))).cast("decimal(28,2)").alias("one_time"),
    )
    return _with_provider_name(agg, provider, "provider").select(
        "provider_id", "month", "provider", "circuits", "recurring", "one_time"
    )


def monthly_charge(numbers_only: bool = True) -> Column:
    """The monthly charge in each row of ``with_custom_fields`` as decimal(18,2), from a JSON number by default."""
    return variant_decimal(F.col("_custom").getField("circ_org_mrc"), numbers_only=numbers_only)


def _with_provider_name(df: DataFrame, provider: DataFrame, name_col: str) -> DataFrame:
    prov = provider.select(F.col("id").alias("provider_id"), F.col("name").alias(name_col))
    return df.join(prov, "provider_id", "left")


def provider_recurring_charges(circuit: DataFrame, provider: DataFrame, status: str = "active") -> DataFrame:
    """Monthly recurring charges of circuits in one status, per provider id.

    The grouping is partially aggregated before the shuffle, so a provider with a third of
    the circuits costs one combined row per task.
    """
    charged = with_custom_fields(circuit.where(F.col("status") == status)).select("provider_id", monthly_charge().alias("_mrc"))
    agg = charged.groupBy("provider_id").agg(
        F.count("*").alias("circuits"),
        F.count("_mrc").alias("priced"),
        F.sum("_mrc").cast("decimal(18,2)").alias("monthly_total"),
    )
    return _with_provider_name(agg, provider, "name").select(
        "provider_id", "name", "circuits", "priced", "monthly_total"
    )


def expiring_by_provider_month(
    circuit: DataFrame,
    provider: DataFrame,
    as_of: Column | _dt.date | str | None = None,
    months: float = DEFAULT_HORIZON_MONTHS,
    on_invalid: str = "error",
) -> DataFrame:
    """Expiring contracts counted per provider and expiry month."""
    exp = expiring_contracts(circuit, as_of, months, on_invalid)
    agg = exp.groupBy("provider_id", F.trunc(EXPIRY_KEY, "month").alias("expiry_month")).agg(
        F.count("*").alias("contracts")
    )
    return _with_provider_name(agg, provider, "provider").select(
        "provider_id", "provider", "expiry_month", "contracts"
    )


def expiring_contract_charges(
    circuit: DataFrame,
    provider: DataFrame,
    as_of: Column | _dt.date | str | None = None,
    months: float = DEFAULT_HORIZON_MONTHS,
    on_invalid: str = "error",
) -> DataFrame:
    """Monthly charges at stake in expiring contracts, per provider."""
    exp = expiring_contracts(with_custom_fields(circuit), as_of, months, on_invalid).select(
        "provider_id", monthly_charge().alias("_mrc")
    )
    agg = exp.groupBy("provider_id").agg(
        F.count("*").alias("contracts"),
        F.count("_mrc").alias("priced"),
        F.sum("_mrc").cast("decimal(18,2)").alias("monthly_total"),
    )
    return _with_provider_name(agg, provider, "provider").select(
        "provider_id", "provider", "contracts", "priced", "monthly_total"
    )


def customer_total_spent(
    customers: DataFrame,
    orders: DataFrame,
    amount: str = "o_totalprice",
    customer_key: str = "c_custkey",
    order_customer_key: str = "o_custkey",
) -> DataFrame:
    """Total order value per customer, NULL (not 0) for customers without orders.

    Each amount is rounded half up to cents first; orders are summed per customer before
    the join, so the join sees one row per customer.
    """
    cents = F.round(F.col(amount).cast("decimal(38,10)"), 2).cast("decimal(18,2)")
    totals = orders.groupBy(F.col(order_customer_key).alias("id")).agg(
        F.sum(cents).cast("decimal(18,2)").alias("total_spent")
    )
    return customers.select(F.col(customer_key).alias("id")).join(totals, "id", "left")
