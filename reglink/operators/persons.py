"""Subscriptions that one person holds at one address, even where the name is spelt differently.

Names are compared once for an entrance, whatever the number of subscriptions, and only where an
entrance has several. Distinct last names and distinct first names that are close are found by
shared parts, and people whose names are close in both are linked. Persons are the connected
components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglink.functions.keys import text_key
from reglink.operators.components import connected_components
from reglink.operators.duplicates import duplicate_rows
from reglink.operators.matching import address_candidates, subscription_keys
from reglink.operators.spelling import close_streets
from reglink.sources.workdir import checkpoint_root

#: Edits by which the first and the last names of one person may differ.
FIRST_EDITS, LAST_EDITS = 1, 2
NAME = ("egaid", "first_name", "last_name")


def named_contacts(subscription: DataFrame, register: DataFrame) -> DataFrame:
    """``subscription_id, egaid``, name keys and the names as typed, where address and name are known."""
    keys = subscription_keys(subscription, keep=("firstName", "lastName"))
    return address_candidates(keys, register).select(
        F.col("id").alias("subscription_id"), F.col("strict_egaid").alias("egaid"),
        text_key("raw_firstName").alias("first_name"), text_key("raw_lastName").alias("last_name"),
        F.struct("raw_firstName", "raw_lastName").alias("spelling"),
    ).where("egaid IS NOT NULL AND first_name <> '' AND last_name <> ''")


def _close(names: DataFrame, column: str, edits: int) -> DataFrame:
    """Pairs of names at an entrance within so many edits, equal ones included."""
    known = names.select("egaid", F.col(column).alias("street_key"))
    pairs = close_streets(names.select("egaid", F.col(column).alias("street_name")), known, place=("egaid",))
    return pairs.where(F.col("distance") <= edits).select(
        "egaid", F.col("street_name").alias(column), F.col("street_key").alias(f"other_{column}")
    )


def similar_contacts(contacts: DataFrame) -> DataFrame:
    """``subscription_id, person_id, members, spellings`` for each person with several subscriptions.

    ``contacts`` comes from :func:`named_contacts`. Subscriptions of one entrance belong together
    when their first names are within one edit and their last names within two; chains count.
    ``person_id`` is the person's smallest subscription and ``spellings`` the number of ways in
    which the name was typed.
    """
    checkpoint_root(contacts.sparkSession)
    names = duplicate_rows(contacts.select(*NAME).distinct(), ["egaid"])
    other = names.select("egaid", *[F.col(c).alias(f"other_{c}") for c in NAME[1:]])
    links = (
        names.join(_close(names, "last_name", LAST_EDITS), ["egaid", "last_name"])
        .join(_close(names, "first_name", FIRST_EDITS), ["egaid", "first_name"])
        .join(other, list(other.columns))
        .select(F.struct(*NAME).alias("a"), F.struct("egaid", *[F.col(f"other_{c}").alias(c) for c in NAME[1:]]).alias("b"))
    )
    groups = connected_components(links).withColumnRenamed("component", "person")
    people = contacts.withColumn("node", F.struct(*NAME)).join(groups, "node", "left").select(
        "subscription_id", "spelling", F.coalesce("person", "node").alias("person")
    )
    # Grouped by a struct around the person, so that the join reads both sides from a shuffle.
    persons = people.groupBy(F.struct("person").alias("g")).agg(
        F.min("subscription_id").alias("person_id"), F.count("*").alias("members"), F.count_distinct("spelling").alias("spellings")
    ).where("members > 1").select("g.person", "person_id", "members", "spellings")
    return people.join(persons, "person").select("subscription_id", "person_id", "members", "spellings")
