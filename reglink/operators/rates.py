"""Match rates kept current from the change feed, by adding what changed to stored counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reglink.functions.json import contact_fields
from reglink.functions.keys import zip_key
from reglink.operators.maintenance import apply_subscription_changes


def _received_before(time: dt.datetime | None) -> Column:
    """Changes that arrived before ``time``; None means all, those without an arrival time too."""
    return F.lit(True) if time is None else F.coalesce(F.col("received_at") < F.lit(time), F.lit(False))


def _only_postal_code(contact: str) -> Column:
    """A contact that holds nothing but the postal code, as far as it is compared."""
    return F.to_json(F.struct(zip_key(contact_fields(contact).getField("zip")).alias("zip")))


def short_subscriptions(subscription: DataFrame) -> DataFrame:
    """Subscriptions with what match rates need: no state, and of the contact only the postal code."""
    return subscription.select("id", F.lit(None).cast("string").alias("state"), _only_postal_code("contact").alias("contact"), "updated_at")


def short_changes(changes: DataFrame) -> DataFrame:
    """Changes with what match rates need, like :func:`short_subscriptions`.

    Of changes to one subscription with equal times the one that counts is chosen here, as that
    takes the whole state and contact.
    """
    chosen = changes.groupBy("id", "changed_at", "received_at").agg(F.max(F.struct("state", "contact")).alias("c"))
    return chosen.select("id", F.lit(None).cast("string").alias("state"), _only_postal_code("c.contact").alias("contact"), "changed_at", "received_at")


def signed_counts(subscription: DataFrame, link: DataFrame) -> DataFrame:
    """``postal_code, subscriptions, matched``, where each subscription counts by its ``sign``."""
    areas = subscription.select("id", "sign", zip_key(contact_fields().getField("zip")).alias("postal_code"))
    links = link.select(F.col("subscription_id").alias("id"), "egaid")
    return areas.join(links, "id", "left").groupBy("postal_code").agg(
        F.sum("sign").alias("subscriptions"), F.sum(F.when(F.col("egaid").isNotNull(), F.col("sign")).otherwise(0)).alias("matched")
    )


def first_counts(subscription: DataFrame, link: DataFrame) -> DataFrame:
    """Counts of the stored subscriptions, before any change."""
    return signed_counts(subscription.withColumn("sign", F.lit(1)), link)


def count_changes(
    subscription: DataFrame, link: DataFrame, changes: DataFrame, since: dt.datetime | None, until: dt.datetime | None
) -> DataFrame:
    """What the changes received from ``since`` up to ``until`` add to the counts, or take from them.

    ``since`` is None for the first time, ``until`` for the last. Only subscriptions with such a
    change are read: as they stood before they count minus one, as they stand after plus one. Both
    states come from the stored rows and all changes received by then, so late and resent changes
    count as they would if all had come at once, and no table of subscriptions is rewritten.
    """
    arrived = changes.where(_received_before(until))
    fresh = arrived if since is None else arrived.where(~_received_before(since))
    touched = fresh.select("id").distinct()
    stored, arrived = subscription.join(touched, "id", "left_semi"), arrived.join(touched, "id", "left_semi")
    after = apply_subscription_changes(stored, arrived)
    before = stored if since is None else apply_subscription_changes(stored, arrived.where(_received_before(since)))
    both = before.select("id", "contact", F.lit(-1).alias("sign")).union(after.select("id", "contact", F.lit(1)))
    return signed_counts(both, link)


def add_counts(counts: DataFrame, more: DataFrame) -> DataFrame:
    """The sum of both, without areas that no subscription is left in."""
    return counts.union(more).groupBy("postal_code").agg(
        F.sum("subscriptions").alias("subscriptions"), F.sum("matched").alias("matched")
    ).where("subscriptions > 0")


def with_rate(counts: DataFrame) -> DataFrame:
    """``postal_code, subscriptions, matched, match_rate``."""
    return counts.withColumn("match_rate", F.col("matched").cast("double") / F.col("subscriptions"))
