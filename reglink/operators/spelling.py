"""Register entrances for typed addresses whose street is misspelt.

Street keys within two edits of each other are found without comparing all streets of a place.
A register key is cut into three parts. Two edits leave one part intact, at most two characters
from where it was, so both keys share that part and a join on it finds every such pair. Of the
places where an intact part may stand, only those are read that leave enough edits for both
sides of it. Only distinct keys take part, so a crowded address is compared once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reglink.operators.matching import _complete, address_candidates, register_address_keys, subscription_keys

MAX_EDITS = 2
PLACE = ("postal_code", "house_number")
#: How a known key may share a part with a typed one: by how much it is longer, the part, and how far
#: the part has moved. Some intact part has at most as many edits before it as parts, and the others after it.
READINGS = [
    (more, part, shift)
    for more in range(-MAX_EDITS, MAX_EDITS + 1) for part in range(MAX_EDITS + 1) for shift in range(-part, part + 1)
    if abs(shift + more) <= MAX_EDITS - part
]


def _part(text: Column, length: Column, part: int, shift: int = 0) -> Column:
    """Part ``part`` of a key of ``length`` characters, read from ``text`` moved by ``shift``.

    NULL where it would reach over an end of ``text``.
    """
    parts = MAX_EDITS + 1
    start = F.floor(length * part / parts).cast("int")
    size = F.floor(length * (part + 1) / parts).cast("int") - start
    first = start + shift
    inside = (length >= 0) & (first >= 0) & (first + size <= F.length(text))
    return F.when(
        inside, F.struct(length.alias("length"), F.lit(part).alias("part"), F.substring(text, first + 1, size).alias("piece"))
    )


def close_streets(typed: DataFrame, known: DataFrame, place: Sequence[str] = PLACE) -> DataFrame:
    """Pairs of ``street_name`` (typed) and ``street_key`` (known) at one place, with their distance.

    The distance counts insertions, deletions and substitutions of one character. Both sides are
    merged from a shuffle: parts of stored keys take many times the space of the compressed file
    that the planner would judge a broadcast by.
    """
    parts = range(MAX_EDITS + 1)
    name, key = F.col("street_name"), F.col("street_key")
    pieces = [_part(name, F.length(name) + more, part, shift) for more, part, shift in READINGS]
    left = typed.select(*place, name).distinct().select(
        "*", F.explode(F.array_distinct(F.array_compact(F.array(*pieces)))).alias("shared")
    )
    right = known.select(*place, key).distinct().select(
        "*", F.explode(F.array(*[_part(key, F.length(key), p) for p in parts])).alias("shared")
    )
    return (
        left.join(right.hint("merge"), [*place, "shared"])
        .select(*place, "street_name", "street_key", F.levenshtein(name, key, MAX_EDITS).alias("distance"))
        .where("distance >= 0")
        .distinct()
    )


def misspelt_street_candidates(subscription: DataFrame, link: DataFrame, register: DataFrame) -> DataFrame:
    """Entrances within two edits of the typed street, for running subscriptions without a match.

    Takes those that have no linked entrance and whose address meets no register entrance.
    Postal code and house number must be equal; the town is ignored. ``register`` must carry the
    street name (``register_keys(..., carry=("name",))``). Output: ``subscription_id, egaid,
    distance, typed_street, street``.
    """
    linked = link.where(F.col("egaid").isNotNull()).select(F.col("subscription_id").alias("id"))
    running = subscription.where(F.col("state") == "RUNNING").join(linked, "id", "left_anti")
    keys = _complete(subscription_keys(running, keep=("street",)))
    lonely = address_candidates(keys, register).where("candidates = 0").select(
        "id", *PLACE, "street_name", "raw_street"
    )
    known = register_address_keys(register).select("egaid", *PLACE, "street_key", "raw_name")
    close = close_streets(lonely, known)
    return (
        lonely.join(close, [*PLACE, "street_name"])
        .join(known, [*PLACE, "street_key"])
        .groupBy(F.col("id").alias("subscription_id"), "egaid")
        .agg(
            F.min("distance").alias("distance"),
            F.first("raw_street").alias("typed_street"),
            F.first("raw_name").alias("street"),
        )
    )
