"""Reports on how far subscriptions are linked.

A subscription is *pending* (no link row), *failed* (a link row with NULL ``egaid``) or
*matched* (a link row with an ``egaid``, even one that points at no entrance). "Running"
means ``state = 'RUNNING'``, case-sensitive. Contact columns are the six raw JSON values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglink.functions.json import contact_columns, contact_fields, with_contact
from reglink.functions.keys import zip_key
from reglink.operators.matching import EXCLUDED_STATUSES

RUNNING = "RUNNING"


def _running(subscription: DataFrame) -> DataFrame:
    return subscription.where(F.col("state") == RUNNING)


def _link_rows(link: DataFrame) -> DataFrame:
    return link.select(F.col("subscription_id").alias("id"), "egaid")


def failed_running(subscription: DataFrame, link: DataFrame) -> DataFrame:
    """Running subscriptions whose link row has a NULL ``egaid``, with contact columns."""
    failed = _link_rows(link).where(F.col("egaid").isNull())
    j = with_contact(_running(subscription).join(failed, "id"))
    return j.select(F.col("id").alias("subscription_id"), "egaid", *contact_columns(F.col("_contact")))


def attempted_running(subscription: DataFrame, link: DataFrame) -> DataFrame:
    """Running subscriptions with any link row, failed ones included."""
    j = with_contact(_running(subscription).join(_link_rows(link), "id"))
    return j.select(F.col("id").alias("subscription_id"), "egaid", *contact_columns(F.col("_contact")))


def pending_with_contact(subscription: DataFrame, link: DataFrame) -> DataFrame:
    """Subscriptions in any state with a non-NULL contact and no link row."""
    j = with_contact(
        subscription.where(F.col("contact").isNotNull()).join(_link_rows(link).select("id"), "id", "left_anti")
    )
    return j.select(F.col("id").alias("subscription_id"), *contact_columns(F.col("_contact")))


def unresolved_running(subscription: DataFrame, link: DataFrame) -> DataFrame:
    """Running subscriptions that are pending or failed: the manual linking work list.

    A left join keeps both kinds; an anti join to all link rows would lose the failed ones.
    """
    j = with_contact(_running(subscription).join(_link_rows(link), "id", "left").where(F.col("egaid").isNull()))
    return j.select(F.col("id").alias("subscription_id"), *contact_columns(F.col("_contact")), "egaid")


def matches_with_entrance(link: DataFrame, entrance: DataFrame) -> DataFrame:
    """Every link row with the columns of its entrance, NULL when failed or dangling."""
    e = entrance.withColumnRenamed("egaid", "entrance_egaid")
    j = link.join(e, link.egaid == e.entrance_egaid, "left")
    return j.select(
        "subscription_id", "egaid", "updated_at", "entrance_egaid", "egid", "esid",
        "house_number", "postal_code", "locality", "is_official",
    )


def match_state(egaid_col: str = "egaid", present_col: str = "_linked"):
    return (
        F.when(F.col(present_col).isNull(), "pending")
        .when(F.col(egaid_col).isNull(), "failed")
        .otherwise("matched")
    )


def _with_match_state(subscription: DataFrame, link: DataFrame) -> DataFrame:
    linked = link.select(
        F.col("subscription_id").alias("id"), "egaid", F.lit(True).alias("_linked")
    )
    return subscription.join(linked, "id", "left").withColumn("match_state", match_state())


def match_state_summary(subscription: DataFrame, link: DataFrame) -> DataFrame:
    """Subscriptions counted per raw state and match state."""
    return (
        _with_match_state(subscription, link)
        .groupBy("state", "match_state")
        .agg(F.count("*").alias("subscriptions"))
    )


def postal_code_match_rates(subscription: DataFrame, link: DataFrame) -> DataFrame:
    """Share of subscriptions linked to an entrance, per typed postal-code key.

    Grouping combines partial counts on the map side, so a hot postal code costs no more
    than any other.
    """
    keyed = subscription.select("id", zip_key(contact_fields().getField("zip")).alias("postal_code"))
    linked = link.select(F.col("subscription_id").alias("id"), "egaid")
    j = keyed.join(linked, "id", "left")
    agg = j.groupBy("postal_code").agg(
        F.count("*").alias("subscriptions"),
        F.count("egaid").alias("matched"),
    )
    return agg.withColumn("match_rate", F.col("matched").cast("double") / F.col("subscriptions"))


def building_subscription_counts(link: DataFrame, entrance: DataFrame, subscription: DataFrame) -> DataFrame:
    """Linked entrances, link rows and running subscriptions per building id.

    Links are counted per entrance before the join, so an entrance with very many links joins
    as one row. Entrance ids are unique in the register, which makes a distinct count needless.
    """
    running = _running(subscription).select(F.col("id").alias("subscription_id"), F.lit(1).alias("_run"))
    links = link.where(F.col("egaid").isNotNull()).join(running, "subscription_id", "left")
    per_entrance = links.groupBy("egaid").agg(F.count("*").alias("_links"), F.count("_run").alias("_running"))
    return per_entrance.join(entrance.select("egaid", "egid"), "egaid").groupBy("egid").agg(
        F.count("*").alias("entrances"),
        F.sum("_links").alias("subscriptions"),
        F.sum("_running").alias("running"),
    )


def standardised_addresses(
    subscription: DataFrame, link: DataFrame, entrance: DataFrame, street: DataFrame
) -> DataFrame:
    """Each linked subscription's typed address beside its register address."""
    c = F.col("_contact")
    typed = with_contact(subscription.select("id", "contact")).select(
        F.col("id").alias("subscription_id"),
        c.street.alias("typed_street"),
        c.streetNumber.alias("typed_number"),
        c.zip.alias("typed_zip"),
        c.city.alias("typed_city"),
    )
    reg = entrance.select("egaid", "esid", "house_number", "postal_code", "locality").join(
        street.select("esid", F.col("name").alias("street")), "esid"
    )
    return (
        link.where(F.col("egaid").isNotNull())
        .select("subscription_id", "egaid")
        .join(typed, "subscription_id")
        .join(reg, "egaid")
        .select(
            "subscription_id", "egaid", "typed_street", "typed_number", "typed_zip", "typed_city",
            "street", "house_number", "postal_code", "locality",
        )
    )


def entrances_with_many_links(link: DataFrame, entrance: DataFrame) -> DataFrame:
    """Entrances linked to two or more subscriptions, with their place when known."""
    counts = (
        link.where(F.col("egaid").isNotNull())
        .groupBy("egaid")
        .agg(F.count("*").alias("links"))
        .where(F.col("links") >= 2)
    )
    e = entrance.select(F.col("egaid").alias("_e"), "postal_code", "locality")
    j = counts.join(e, counts.egaid == e._e, "left")
    return j.select("egaid", "links", F.col("_e").isNotNull().alias("known"), "postal_code", "locality")


def stale_links(link: DataFrame, entrance: DataFrame, building: DataFrame) -> DataFrame:
    """Links to entrances whose building is missing (``no_building``) or not usable.

    A building is usable when any of its rows has a set status outside the excluded ones,
    as in ``usable_buildings``; one partial aggregation per building gives that flag. It is
    grouped by the id as a struct, so the join on ``egid`` reads both sides straight from a
    shuffle and adaptive execution can split a building holding many links.
    """
    st = F.col("status")
    status = (
        building.groupBy(F.struct("egid").alias("_b"))
        .agg(F.max(st.isNotNull() & ~st.isin(*EXCLUDED_STATUSES)).alias("_usable"))
        .select("_b.egid", "_usable", F.lit(True).alias("_known"))
    )
    j = (
        link.where(F.col("egaid").isNotNull())
        .select("subscription_id", "egaid")
        .join(entrance.select("egaid", "egid"), "egaid")
        .join(status, "egid", "left")
        .where(~F.coalesce(F.col("_usable"), F.lit(False)))
    )
    reason = F.when(F.col("_known").isNull(), "no_building").otherwise("not_usable")
    return j.select("subscription_id", "egaid", "egid", reason.alias("reason"))


def matches_to_unofficial(link: DataFrame, entrance: DataFrame) -> DataFrame:
    """Links to non-official entrances, with the number of official ones at the same address.

    Official entrances are first counted per address, so the join emits one row per link.
    The count is grouped by the address as a struct, so the join reads both sides straight
    from a shuffle and adaptive execution can split an address holding many links.
    """
    keys = ["esid", "house_number", "postal_code"]
    official = (
        entrance.where(F.col("is_official"))
        .groupBy(F.struct(*keys).alias("_address"))
        .agg(F.count("*").alias("alternatives"))
        .select("_address.*", "alternatives")
    )
    linked = link.select("subscription_id", "egaid").join(
        entrance.where(~F.col("is_official")).select("egaid", *keys), "egaid"
    )
    j = linked.join(official, keys, "left")
    return j.select("subscription_id", "egaid", F.coalesce(F.col("alternatives"), F.lit(0)).cast("bigint").alias("alternatives"))
