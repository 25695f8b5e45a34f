"""How likely each candidate pair of subscription and entrance is a true match.

The estimate comes from the data alone. Each pair of a postal code is seen only as a pattern: does
the street agree, nearly agree or differ, and do house number and town agree? Expectation
maximisation then finds the share of true matches, and how often each field agrees among them,
that explain the number of pairs with each pattern.

A large town has billions of pairs, so pairs are counted and never listed. Both sides are grouped
to distinct values first, and pairs that agree in something come from joins on it. What remains
follows by subtraction from the number of all pairs. Only pairs worth a review are put out.

Joins are merges of two shuffled sides. The tables are read from compressed files, whose size says
little about the memory that a broadcast of their rows would take.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reglink.functions.keys import like_contains_pattern
from reglink.operators.spelling import close_streets

SAME, NEAR, OTHER = "same", "near", "other"
#: What each field of a pair can show.
LEVELS = ((SAME, NEAR, OTHER), (SAME, OTHER), (SAME, OTHER))
Pattern = tuple[str, str, str]

#: Where the estimate starts: the share of true matches, and how often fields agree among them.
START_SHARE = 0.001
START_RATES = ({SAME: 0.9, NEAR: 0.05, OTHER: 0.05}, {SAME: 0.9, OTHER: 0.1}, {SAME: 0.9, OTHER: 0.1})
ROUNDS = 1000
#: Smaller probabilities are given as 0.
LEAST = 0.000001


@dataclass(frozen=True)
class MatchModel:
    """The ``share`` of true matches, and by field the rate of each level among them and among the rest."""

    share: float
    matches: tuple[Mapping[str, float], ...]
    rest: tuple[Mapping[str, float], ...]

    def probability(self, pattern: Pattern) -> float:
        """The probability that a pair with this pattern is a true match."""
        true, false = self.share, 1 - self.share
        for level, among, rest in zip(pattern, self.matches, self.rest, strict=True):
            true, false = true * among[level], false * rest[level]
        return true / (true + false) if true else 0.0


def street_levels(keys: DataFrame, register: DataFrame) -> DataFrame:
    """``postal_code, typed_street, street_name, street_abbreviation, street``: streets that agree.

    ``street`` is 'same' where the typed key equals the name or the abbreviation, and 'near' where
    it is within two edits of either. Each combination of keys is compared once for a postal code.
    """
    names = register.select("postal_code", "street_name", "street_abbreviation").where("postal_code IS NOT NULL").distinct()
    known = names.select("*", F.explode(F.array_distinct(F.array_compact(F.array("street_name", "street_abbreviation")))).alias("street_key"))
    typed = keys.where("street_name IS NOT NULL")
    close = close_streets(typed, known, place=("postal_code",)).withColumnRenamed("street_name", "typed_street")
    return (
        close.join(known.hint("merge"), ["postal_code", "street_key"])
        .groupBy("postal_code", "typed_street", "street_name", "street_abbreviation")
        .agg(F.when(F.min("distance") == 0, SAME).otherwise(NEAR).alias("street"))
    )


def _same_town() -> Column:
    return F.coalesce(F.like("city", like_contains_pattern(F.col("location"))), F.lit(False))


def _counted(pairs: DataFrame, *by: str) -> DataFrame:
    """The number of pairs, and of those whose town agrees, from rows that stand for ``n * m`` pairs."""
    pairs_of = (F.col("n") * F.col("m")).cast("decimal(38,0)")
    return pairs.groupBy(*by).agg(F.sum(pairs_of).alias("pairs"), F.sum(F.when(_same_town(), pairs_of)).alias("same_town"))


def pattern_counts(keys: DataFrame, register: DataFrame, levels: DataFrame) -> dict[Pattern, int]:
    """How many pairs of equal postal code show each pattern.

    ``keys`` are ``subscription_keys``, ``levels`` the ``street_levels`` of both tables.
    """
    typed = keys.where("postal_code IS NOT NULL").groupBy("postal_code", "house_number", "street_name", F.col("locality").alias("city")).agg(F.count("*").alias("n"))
    known = register.where("postal_code IS NOT NULL").groupBy(
        "postal_code", "house_number", "street_name", "street_abbreviation", "location"
    ).agg(F.count("*").alias("m"))
    found: dict[tuple[str | None, bool], tuple[int, int]] = {}
    for place in (["postal_code"], ["postal_code", "house_number"]):
        same_house = len(place) == 2
        left = typed.groupBy(*place, "street_name", "city").agg(F.sum("n").alias("n"))
        right = known.groupBy(*place, "street_name", "street_abbreviation", "location").agg(F.sum("m").alias("m"))
        any_street = left.groupBy(*place, "city").agg(F.sum("n").alias("n")).join(
            right.groupBy(*place, "location").agg(F.sum("m").alias("m")).hint("merge"), place
        )
        row = _counted(any_street).first()
        found[None, same_house] = int(row.pairs or 0), int(row.same_town or 0)
        agree = left.withColumnRenamed("street_name", "typed_street").join(levels.hint("merge"), ["postal_code", "typed_street"])
        for row in _counted(_at_street(agree, right, place), "street").collect():
            found[row.street, same_house] = int(row.pairs), int(row.same_town or 0)

    # From "at least these agree" to exact patterns: by town, then by house number, then by street.
    by_town = {key: {SAME: town, OTHER: pairs - town} for key, (pairs, town) in found.items()}
    at_least = lambda street, house, town: by_town.get((street, house), {SAME: 0, OTHER: 0})[town]
    counts = {}
    for town in LEVELS[2]:
        for street in (SAME, NEAR, None):
            counts[street, SAME, town] = at_least(street, True, town)
            counts[street, OTHER, town] = at_least(street, False, town) - at_least(street, True, town)
        for house in LEVELS[1]:
            counts[OTHER, house, town] = counts.pop((None, house, town)) - counts[SAME, house, town] - counts[NEAR, house, town]
    return counts


def _at_street(typed: DataFrame, known: DataFrame, place: list[str]) -> DataFrame:
    """Rows of ``typed``, which has ``street_levels``, with those of ``known`` at that street."""
    left, right = typed.alias("l"), known.alias("r")
    same = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in place]
    same += [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("street_name", "street_abbreviation")]
    columns = [F.col(f"r.{c}") for c in known.columns] + [F.col(f"l.{c}") for c in typed.columns if c not in known.columns]
    return left.join(right.hint("merge"), same).select(*columns)


def estimate(counts: Mapping[Pattern, int], rounds: int = ROUNDS) -> MatchModel:
    """Fit the model to the number of pairs with each pattern.

    Rates among the rest are each level's share of all pairs and stay as they are. Without any
    pair the start values are returned.
    """
    total = sum(counts.values())
    if not total:
        return MatchModel(START_SHARE, START_RATES, START_RATES)

    def rates(weights: Mapping[Pattern, float]) -> tuple[dict[str, float], ...]:
        whole = sum(weights.values())
        return tuple({level: sum(w for p, w in weights.items() if p[i] == level) / whole for level in LEVELS[i]} for i in range(len(LEVELS)))

    model = MatchModel(START_SHARE, START_RATES, rates(counts))
    for _ in range(rounds):
        matched = {pattern: n * model.probability(pattern) for pattern, n in counts.items()}
        if not sum(matched.values()):
            break
        model = MatchModel(sum(matched.values()) / total, rates(matched), model.rest)
    return model


def link_probabilities(keys: DataFrame, register: DataFrame, levels: DataFrame, model: MatchModel) -> DataFrame:
    """``subscription_id, egaid, probability`` for each pair with a close street and the same house number."""
    patterns = [p for p in product(*LEVELS) if p[0] != OTHER and p[1] == SAME]
    chance = F.coalesce(*[
        F.when((F.col("street") == street) & (_same_town() == (town == SAME)), F.lit(p if p >= LEAST else 0.0))
        for street, house, town in patterns for p in [model.probability((street, house, town))]
    ])
    typed = keys.where("postal_code IS NOT NULL AND house_number IS NOT NULL").select(
        F.col("id").alias("subscription_id"), "postal_code", "house_number", F.col("street_name").alias("typed_street"), F.col("locality").alias("city")
    )
    known = register.select("egaid", "postal_code", "house_number", "street_name", "street_abbreviation", "location")
    pairs = _at_street(typed.join(levels.hint("merge"), ["postal_code", "typed_street"]), known, ["postal_code", "house_number"])
    return pairs.select("subscription_id", "egaid", chance.alias("probability"))
