"""Register entrances that are one address, and the links that move when they are merged.

Two entrances are one address when house number, postal code and locality keys are equal and
they share a street key, be it a name or an abbreviation. Chains count, so groups are the
connected components of street keys at one place. The links between street keys are made
distinct first: an address with very many entrances gives a handful of them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reglink.operators.components import connected_components
from reglink.operators.maintenance import _ts
from reglink.sources.workdir import checkpoint_root

PLACE = ("postal_code", "house_number", "location")


def entrance_merge_map(register: DataFrame) -> DataFrame:
    """``egaid, keep_egaid, members`` for each entrance that shares its address with another.

    The smallest official entrance is kept, or the smallest of all if none is official.
    Entrances without a house number, postal code, locality or street equal no other.
    """
    def node(street: Column) -> Column:
        return F.struct(*PLACE, street.alias("street_key"))

    checkpoint_root(register.sparkSession)
    name, short = F.col("street_name"), F.col("street_abbreviation")
    placed = register.dropna(subset=list(PLACE)).where(F.coalesce(name, short).isNotNull())
    groups = connected_components(
        placed.where(name != short).select(node(name).alias("a"), node(short).alias("b")).distinct()
    )
    keyed = placed.select("egaid", "is_official", node(F.coalesce(name, short)).alias("node"))
    grouped = keyed.join(groups, "node", "left").select(
        "egaid", "is_official", F.coalesce("component", "node").alias("address")
    )
    # Grouped by a struct around the address, so that the join below reads both of its sides
    # from a shuffle and a crowded address can be split across tasks.
    kept = grouped.groupBy(F.struct("address").alias("_g")).agg(
        F.coalesce(F.min(F.when(F.col("is_official"), F.col("egaid"))), F.min("egaid")).alias("keep_egaid"),
        F.count("*").alias("members"),
    ).where("members > 1").select("_g.address", "keep_egaid", "members")
    return grouped.join(kept, "address").select("egaid", "keep_egaid", "members")


def move_links(link: DataFrame, merges: DataFrame, run_ts: Column | _dt.datetime | None = None) -> DataFrame:
    """The link table with each merged entrance replaced by the one kept, stamped ``run_ts``."""
    moved = merges.where("egaid <> keep_egaid").select("egaid", "keep_egaid")
    return link.join(moved, "egaid", "left").select(
        "subscription_id",
        F.coalesce("keep_egaid", "egaid").alias("egaid"),
        F.when(F.col("keep_egaid").isNotNull(), _ts(run_ts)).otherwise(F.col("updated_at")).alias("updated_at"),
    )
