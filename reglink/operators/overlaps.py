"""Circuits that may be paid for twice: same provider, same site, terms that overlap.

Circuits with the same term are counted first, so a site is compared by its different terms, not
by its circuits. A term is put into every bin of days that it touches and meets the terms that
start in that bin. Each pair of terms then meets once, where the later one starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reglink.operators.contracts import EXPIRY_KEY, typed_custom_fields, with_custom_fields

#: Days in a bin: about the time by which terms differ.
BIN_DAYS = 90
TERM = ("provider_id", "site", "start", "end")


def contract_terms(circuit: DataFrame, termination: DataFrame) -> DataFrame:
    """``id, provider_id, site, start, end`` of circuits with an A-side site, a start and no earlier end."""
    typed = with_custom_fields(circuit).select("id", "provider_id", "termination_a_id", *typed_custom_fields())
    sites = termination.where("site IS NOT NULL").select(F.col("id").alias("termination_a_id"), "site")
    dated = typed.select("id", "provider_id", "termination_a_id", F.col("circ_org_effective_rfs").alias("start"), F.col(EXPIRY_KEY).alias("end"))
    return dated.where("start <= end").join(sites, "termination_a_id").select("id", *TERM)


def _bin(day: Column) -> Column:
    return F.floor(F.unix_date(day) / BIN_DAYS).cast("int")


def overlapping_contracts(circuit: DataFrame, termination: DataFrame) -> DataFrame:
    """``id, provider_id, site, overlaps, other_id, shared_days`` for circuits that overlap another.

    ``overlaps`` counts the other circuits of the provider at the site that share a day with this
    one, both ends included. ``other_id`` shares the most days, ``shared_days``; ties go to the
    smallest id.
    """
    circuits = contract_terms(circuit, termination)
    # Grouped by a struct, so that the joins below read both sides from a shuffle and can be split.
    terms = circuits.groupBy(F.struct(*TERM).alias("t")).agg(F.count("*").alias("n"), F.min("id").alias("first_id")).select("t.*", "n", "first_id")
    second = (
        circuits.join(terms.where("n > 1"), list(TERM)).where("id > first_id")
        .groupBy(F.struct(*TERM).alias("t")).agg(F.min("id").alias("second_id")).select("t.*", "second_id")
    )
    early = terms.withColumn("bin", F.explode(F.sequence(_bin(F.col("start")), _bin(F.col("end")))))
    late = terms.select("provider_id", "site", *[F.col(c).alias(f"late_{c}") for c in ("start", "end", "n", "first_id")], _bin(F.col("start")).alias("bin"))
    later = (F.col("late_start") > F.col("start")) | ((F.col("late_start") == F.col("start")) & (F.col("late_end") > F.col("end")))
    shared = (F.date_diff(F.least("end", "late_end"), "late_start") + 1).cast("bigint")
    seen_from = lambda start, end, n, other: F.struct(
        F.col(start).alias("start"), F.col(end).alias("end"), F.col(n).alias("others"), F.struct("shared", (-F.col(other)).alias("id")).alias("near")
    )
    pairs = early.join(late, ["provider_id", "site", "bin"]).where(later & (F.col("late_start") <= F.col("end"))).withColumn("shared", shared)
    both = F.inline(F.array(seen_from("start", "end", "late_n", "late_first_id"), seen_from("late_start", "late_end", "n", "first_id")))
    met = pairs.select("provider_id", "site", both).groupBy(F.struct(*TERM).alias("t")).agg(
        F.sum("others").alias("others"), F.max("near").alias("near")
    ).select("t.*", "others", "near")
    twin = F.when(F.col("id") == F.col("first_id"), F.col("second_id")).otherwise(F.col("first_id"))
    length = (F.date_diff("end", "start") + 1).cast("bigint")
    best = F.array_max(F.array("near", F.when(F.col("n") > 1, F.struct(length.alias("shared"), (-twin).alias("id")))))
    return (
        circuits.join(terms, list(TERM)).join(second, list(TERM), "left").join(met, list(TERM), "left")
        .select("id", "provider_id", "site", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("overlaps"), best.alias("best"))
        .where("overlaps > 0")
        .select("id", "provider_id", "site", "overlaps", (-F.col("best.id")).alias("other_id"), F.col("best.shared").alias("shared_days"))
    )
