"""Contact validation and a one-table overview of data-quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglink.functions.json import is_json_object
from reglink.operators.contracts import invalid_contract_dates
from reglink.operators.duplicates import PLACE, duplicate_groups, official_duplicates, with_street


def malformed_contact() -> F.Column:
    """True for a non-NULL contact that is not one well-formed JSON object."""
    return F.col("contact").isNotNull() & ~F.coalesce(is_json_object("contact"), F.lit(False))


def split_contacts(subscription: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Subscriptions with a valid or NULL contact, and those set aside as malformed.

    Objects with missing, extra or null keys are valid; values are not checked.
    """
    flagged = subscription.withColumn("_malformed", malformed_contact())
    clean = flagged.where(~F.col("_malformed")).drop("_malformed")
    quarantined = flagged.where(F.col("_malformed")).drop("_malformed")
    return clean, quarantined


def _metrics(df: DataFrame, names: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.select(F.expr(f"stack({len(names)}, {pairs}) AS (metric, value)")).select(
        "metric", F.col("value").cast("bigint").alias("value")
    )


def quality_summary(
    subscription: DataFrame, link: DataFrame, entrance: DataFrame, street: DataFrame, circuit: DataFrame
) -> DataFrame:
    """Named data-quality counts, one row per metric, all present even when 0.

    ``pending``, ``failed`` and ``matched`` count subscriptions, so they add up to
    ``subscriptions``; link rows of unknown subscriptions are left out of them.
    """
    linked = link.select(F.col("subscription_id").alias("id"), "egaid", F.lit(True).alias("_linked"))
    subs = subscription.select("id", "contact").join(linked, "id", "left").agg(
        F.count("*").alias("subscriptions"),
        F.count_if(F.col("_linked").isNull()).alias("pending"),
        F.count_if(F.col("_linked").isNotNull() & F.col("egaid").isNull()).alias("failed"),
        F.count_if(F.col("egaid").isNotNull()).alias("matched"),
        F.count_if(malformed_contact()).alias("malformed_contacts"),
    )
    dups = official_duplicates(entrance, street).agg(F.count("*").alias("official_duplicate_groups"))
    # Rows in repeated groups, counted as the sum of group sizes: no join back to the rows.
    keys = [*PLACE, "name"]
    complete = with_street(entrance, street).where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    recs = duplicate_groups(complete, keys, "_n").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("duplicate_records")
    )
    bad_dates = invalid_contract_dates(circuit).agg(F.count("*").alias("invalid_contract_dates"))
    present = link.where(F.col("egaid").isNotNull()).select("egaid")
    dangling = present.join(entrance.select("egaid"), "egaid", "left_anti").agg(
        F.count("*").alias("dangling_links")
    )
    return (
        _metrics(subs, ["subscriptions", "pending", "failed", "matched", "malformed_contacts"])
        .unionByName(_metrics(dups, ["official_duplicate_groups"]))
        .unionByName(_metrics(recs, ["duplicate_records"]))
        .unionByName(_metrics(bad_dates, ["invalid_contract_dates"]))
        .unionByName(_metrics(dangling, ["dangling_links"]))
    )
